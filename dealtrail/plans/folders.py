"""Jobs over real folders of old files: one typed table of all exports, and every deal that a file still holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtrail.operators import snapshots as S
from dealtrail.plans.exports import DOUBLE_PATTERN, LONG_PATTERN, source_tag
from dealtrail.schema import HEBREW_HEADERS, KEY_FIELDS, NEIGHBORHOOD_HEADER, RECORD_FIELDS
from dealtrail.session import stored
from dealtrail.sources.folders import csv_folder, text_files
from dealtrail.sources.snapshots import parse_snapshots

ROW_COLUMNS = ["folder", "file_name", "line_no", "neighborhood"]
RESULT_MAPS = {"long": "longs", "double": "doubles", "string": "texts"}
SQL_TYPES = {"long": "bigint", "double": "double", "string": "string"}


def lossless_types(rows: DataFrame, names: DataFrame) -> DataFrame:
    """column_name and type (long, double or string) of each column, such that no value is changed.

    A column is numeric if all its non-empty values are, but a leading zero that a number would lose and a
    whole number beyond 64 bits make it a string column.
    """
    value = F.col("value")
    whole = value.rlike(r"^-?[0-9]+\z")
    kinds = rows.select(F.explode("fields").alias("column_name", "value")).filter("value != ''").groupBy("column_name").agg(
        F.bool_and(value.rlike(LONG_PATTERN)).alias("long"), F.bool_and(value.rlike(DOUBLE_PATTERN)).alias("double"),
        F.bool_or(value.rlike("^-?0[0-9]") | (whole & value.try_cast("bigint").isNull())).alias("changed"))
    kind = F.when(F.col("changed"), "string").when(F.coalesce("long", F.lit(True)), "long").when(F.col("double"), "double").otherwise("string")
    return names.join(kinds, "column_name", "left").select("column_name", kind.alias("type"))


def table_columns(names: list[str]) -> dict[str, str]:
    """Column of each header name in the combined table: the name itself, with ``_`` appended where another
    column has it already (letter case does not tell columns apart) or where it is empty."""
    taken, columns = set(ROW_COLUMNS), {}
    for name in sorted(names):
        column = name or "_"
        while column.lower() in taken:
            column += "_"
        taken.add(column.lower())
        columns[name] = column
    return columns


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def typed_exports(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Combine all CSV files below ``path`` into the Parquet table ``table`` with one typed column per header name.

    Returns its rows with their non-empty fields by type: folder, file_name, line_no, neighborhood (from the
    file name), longs, doubles and texts. White space and words such as NA are kept; only empty fields are null.
    """
    rows, names = csv_folder(spark, path)
    # One row per column of the table.
    types = dict(lossless_types(rows, names.filter(F.col("column_name") != NEIGHBORHOOD_HEADER)).collect())
    columns = table_columns([*types])
    field = lambda n: F.nullif(F.col("fields")[n], F.lit("")).try_cast(SQL_TYPES[types[n]])
    rows.withColumn("neighborhood", source_tag("file_name")).select(
        *ROW_COLUMNS, *[field(n).alias(c) for n, c in columns.items()]).write.parquet(table)

    def held(kind: str) -> Column:
        own = [n for n in columns if types[n] == kind]
        keys = F.array(*map(F.lit, own)).cast("array<string>")
        values = F.array(*[_column(columns[n]) for n in own]).cast(f"array<{SQL_TYPES[kind]}>")
        return F.map_filter(F.map_from_arrays(keys, values), lambda _, v: v.isNotNull()).alias(RESULT_MAPS[kind])

    return spark.read.parquet(table).select(*ROW_COLUMNS, *map(held, RESULT_MAPS))


def recover_old_files(spark: SparkSession, snapshots: str, exports: str, saved_at: DataFrame, report: str) -> DataFrame:
    """Every deal that a snapshot file below ``snapshots`` or a CSV file below ``exports`` still holds.

    ``saved_at`` tells when each file was saved (file_name, modified_at), as copying files changes their times. One
    row per distinct neighborhood and key: the other fields (each the last saved non-empty value), the number
    of ``files`` with the deal, when it was ``first_saved`` and ``last_saved``, and whether it is ``in_newest``, the
    snapshot that a collection would go on from. Snapshot files that can't be read are written to ``report``
    with the reason.
    """
    parsed = stored(parse_snapshots(text_files(spark, snapshots)), "parsed-snapshots")
    S.unusable(parsed).write.parquet(report)
    newest = S.latest_per_neighborhood(parsed).select(F.col("file_name").alias("_newest"))
    usable = S.usable(parsed).join(newest, F.col("file_name") == F.col("_newest"), "left")
    text = lambda record, f: F.coalesce(record[HEBREW_HEADERS[f]], F.lit("")).alias(f)
    from_snapshots = usable.select("neighborhood", "file_name", F.col("_newest").isNotNull().alias("in_newest"), F.explode("records").alias("_r")).select(
        "neighborhood", "file_name", "in_newest", *[text(F.col("_r"), f) for f in RECORD_FIELDS])
    path = F.when(F.col("folder") == "", F.col("file_name")).otherwise(F.concat_ws("/", "folder", "file_name"))
    from_exports = csv_folder(spark, exports)[0].select(
        source_tag("file_name").alias("neighborhood"), path.alias("file_name"), F.lit(False).alias("in_newest"),
        *[text(F.col("fields"), f) for f in RECORD_FIELDS])

    key, others = ["neighborhood", *KEY_FIELDS], [f for f in RECORD_FIELDS if f not in KEY_FIELDS]
    records = from_snapshots.unionByName(from_exports).join(saved_at.select("file_name", "modified_at"), "file_name", "left")
    last = lambda f: F.max(F.when(F.col(f) != "", F.struct("modified_at", f))).alias(f)
    per_file = records.groupBy(*key, "file_name").agg(
        F.max("modified_at").alias("modified_at"), F.bool_or("in_newest").alias("in_newest"), *map(last, others))
    deals = per_file.groupBy(*key).agg(
        F.count(F.lit(1)).alias("files"), F.min("modified_at").alias("first_saved"), F.max("modified_at").alias("last_saved"),
        F.bool_or("in_newest").alias("in_newest"), *[F.max(f)[f].alias(f) for f in others])
    return deals.select("neighborhood", *RECORD_FIELDS, "files", "first_saved", "last_saved", "in_newest")
