"""Streaming release of the browser-walk prefix of each run, as its pages arrive.

Pages may arrive late and out of order. Per run, the state keeps the pages seen so far; page p is
released once pages 1..p are all known, each loaded with a table, every earlier page links onward
and p is within the cap. The walk only moves forward, so a released page is never withdrawn, and
once it stops (a page without a next button, a failed or tableless page, or the cap) the run's
state shrinks to a done flag and later pages are ignored. State is per run, whose size is bounded
by the registry's pagination.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dealtrail.operators.pages import has_main_table
from dealtrail.schema import MAX_PAGES
from dealtrail.session import stored

# ``latest`` is the last arrival among the released pages.
STATE_SCHEMA = "pages array<int>, good array<boolean>, nexts array<boolean>, arrivals array<bigint>, released int, latest bigint, done boolean"
OUTPUT_SCHEMA = "run_id long, page_num int, arrived_us long, released_us long"


def walk_prefix(pages: dict[int, tuple[bool, bool]], released: int, max_pages: int) -> tuple[list[int], int, bool]:
    """Pages newly reached after ``released`` given the known pages {p: (good, has_next)}.

    Returns (new pages, last released page, walk finished).
    """
    out = []
    p = released + 1
    while True:
        if p > max_pages:
            return out, p - 1, True
        if p not in pages:
            return out, p - 1, False
        good, has_next = pages[p]
        if not good:
            return out, p - 1, True
        out.append(p)
        if not has_next:
            return out, p, True
        p += 1


def _release(max_pages: int):
    def release(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        run_id = int(key[0])
        if state.exists:
            *known, released, latest, done = state.get
        else:
            known, released, latest, done = [[]] * 4, 0, 0, False
        pages = {int(p): (bool(g), bool(n), int(t)) for p, g, n, t in zip(*(x or [] for x in known), strict=True)}
        for pdf in batches:
            if done:
                continue
            for p, g, n, t in zip(pdf["page_num"], pdf["good"], pdf["has_next"], pdf["at"], strict=True):
                p, g, n, t = int(p), bool(g), bool(n), int(t)
                if p <= released:
                    continue
                old = pages.get(p)
                pages[p] = (g and old[0], n and old[1], min(t, old[2])) if old else (g, n, t)
        new = []
        if not done:
            new, released, done = walk_prefix({p: x[:2] for p, x in pages.items()}, released, max_pages)
        times = []
        for p in new:
            latest = max(latest, pages[p][2])
            times.append(latest)
        keep = [] if done else sorted(q for q in pages if q > released)
        state.update((keep, *([pages[q][k] for q in keep] for k in range(3)), released, latest, done))
        yield pd.DataFrame({"run_id": [run_id] * len(new), "page_num": new, "arrived_us": [pages[p][2] for p in new], "released_us": times})

    return release


def stream_page_prefix(page_stream: DataFrame, runs: DataFrame, row_pages: DataFrame,
                       max_pages: int = MAX_PAGES) -> DataFrame:
    """Released pages of a stream of page captures: run_id, page_num, arrived_us and released_us.

    A page arrives with its first copy and is released when it and all pages before it have arrived, both
    in microseconds by the capture times, so they do not depend on how rows fall into batches.
    ``runs`` (static) gives each run's storage; ``row_pages`` (static) holds once each (run_id,
    page_num) that has rows, which is what a table means for a cell run. For an HTML run the page's HTML must
    hold the result table.
    """
    # Every batch joins them again, and both grow with the collection: shuffled joins keep them from being
    # copied whole to each machine. Page HTML is reduced to a flag first, so it is not shuffled.
    with_rows = row_pages.select("run_id", "page_num").withColumn("_rows", F.lit(True)).hint("merge")
    table = F.when(F.col("storage") == "cells", F.coalesce("_rows", F.lit(False))).otherwise(F.col("_html_table"))
    pages = (
        page_stream.select("run_id", "page_num", "load_ok", "has_next", "captured_at", has_main_table("html").alias("_html_table"))
        .join(with_rows, ["run_id", "page_num"], "left")
        .join(runs.select("run_id", "storage").hint("merge"), "run_id")
        .select("run_id", "page_num", (F.col("load_ok") & table).alias("good"), "has_next", F.unix_micros("captured_at").alias("at"))
    )
    # Ship this module's state function by value, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return pages.groupBy("run_id").applyInPandasWithState(
        _release(max_pages), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def run_page_prefix_stream(spark, source_dir: str, runs: DataFrame, row_pages: DataFrame, out_dir: str,
                           max_pages: int = MAX_PAGES, max_files_per_trigger: int = 1) -> DataFrame:
    """Run the release stream over page-capture files in ``source_dir`` until caught up; return all releases.

    The pages with rows are listed once before the stream starts, so no batch scans all rows again.
    """
    row_pages = stored(row_pages.select("run_id", "page_num").distinct(), "pages-with-rows")
    schema = "neighborhood string, run_id long, page_num int, html string, load_ok boolean, has_next boolean, captured_at timestamp"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    out = f"{out_dir.rstrip('/')}/released"
    q = (stream_page_prefix(stream, runs, row_pages, max_pages).writeStream.format("parquet").outputMode("append")
         .option("path", out).option("checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out)


def release_latency(released: DataFrame, trigger_s: int = 3600) -> DataFrame:
    """Pages arrived and released per trigger of ``trigger_s`` seconds (UTC clock), those still waiting at
    its end and the longest wait in seconds among the pages released in it."""
    def event(at: str, arrived: int, let_go: int, waited: Column) -> Column:
        return F.struct(F.col(at).alias("at"), F.lit(arrived).alias("arrived"), F.lit(let_go).alias("released"), waited.alias("waited"))

    waited = (F.col("released_us") - F.col("arrived_us")) / 1e6
    events = released.select(F.inline(F.array(event("arrived_us", 1, 0, F.lit(None).cast("double")), event("released_us", 0, 1, waited))))
    step = trigger_s * 1_000_000
    triggers = events.groupBy(F.timestamp_micros(F.col("at") - F.pmod("at", F.lit(step))).alias("trigger_start")).agg(
        F.sum("arrived").alias("arrived"), F.sum("released").alias("released"), F.max("waited").alias("max_delay_s"))
    # One row per trigger is left, few enough to run through in order.
    waiting = F.sum(F.col("arrived") - F.col("released")).over(Window.orderBy("trigger_start"))
    return triggers.select("trigger_start", "arrived", "released", waiting.alias("waiting"), "max_delay_s")
