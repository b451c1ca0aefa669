"""dealtrail: turn captured property-deal registry pages into a clean, deduplicated deal table.

Every step is a plain DataFrame -> DataFrame (or Column -> Column) function, so the work is
planned by Catalyst and runs on executors. The modules are:

- ``functions``: column expressions (cell access, fingerprints, typed parsing, file names).
- ``sources``: readers for the stored tables, HTML pages, CSV bodies and snapshot files.
- ``operators``: the row-level and set-level steps of a collection (filters, history expansion,
  joins, first-wins dedup, page walks, audits).
- ``plans``: whole jobs composed from the operators, each taking a session and a table folder.
- ``streaming``: Structured Streaming forms of the incremental jobs.
- ``sinks``: CSV and snapshot writers.
"""

__version__ = "0.1.0"
