"""Streaming ingest of captured runs into an append-only deal table.

Input is a folder of run bundles: Parquet files whose rows are the captures of whole runs, one
``kind`` per source table (``run``, ``page``, ``row``, ``panel``), in the order in which runs arrive.

Two streams follow each other. The first runs the batch collection plan over each micro-batch (page
walk, history, first-wins) and keeps the deals found, one file per write task, visible as soon as the
task ends; a batch that is replayed adds the same deals again, which changes nothing. The second holds
each deal until no earlier run can arrive any more and then appends it to the deal table, once.

A run that arrives later than allowed is kept apart. What it would have changed goes to a corrections
table, so the deal table is never reopened.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from dealtrail.operators.dedup import first_per_key
from dealtrail.plans.collection import COLLECTION_ORDER, cells_candidates, first_wins, select_runs
from dealtrail.session import stored
from dealtrail.streaming.release import first_deals

BUNDLE_SCHEMA = StructType([
    StructField("kind", StringType()),
    StructField("run_id", LongType()),
    StructField("neighborhood", StringType()),
    StructField("area_id", StringType()),
    StructField("mode", StringType()),
    StructField("storage", StringType()),
    StructField("started_at", TimestampType()),
    StructField("first_load_ok", BooleanType()),
    StructField("page_num", IntegerType()),
    StructField("html", StringType()),
    StructField("load_ok", BooleanType()),
    StructField("has_next", BooleanType()),
    StructField("captured_at", TimestampType()),
    StructField("row_idx", IntegerType()),
    StructField("cells", ArrayType(StringType())),
    StructField("has_arrow", BooleanType()),
    StructField("error", StringType()),
    StructField("detail_cells", ArrayType(StringType())),
    StructField("detail_status", StringType()),
])

RUN_COLUMNS = ["run_id", "neighborhood", "area_id", "mode", "storage", "started_at", "first_load_ok"]
PAGE_COLUMNS = ["neighborhood", "run_id", "page_num", "html", "load_ok", "has_next", "captured_at"]
ROW_COLUMNS = ["neighborhood", "run_id", "page_num", "row_idx", "cells", "has_arrow", "error"]
PANEL_COLUMNS = ["neighborhood", "run_id", "page_num", "row_idx", "detail_cells", "detail_status"]

INGEST_COLUMNS = ["neighborhood", "record_hash", "deal_date", "price", "run_id", "page_num", "row_idx",
                  "deal_idx", "started_at"]

_DEAL = [
    StructField("record_hash", StringType()), StructField("deal_date", StringType()),
    StructField("price", StringType()), StructField("run_id", LongType()), StructField("page_num", IntegerType()),
    StructField("row_idx", IntegerType()), StructField("deal_idx", IntegerType()),
    StructField("started_at", TimestampType()), StructField("neighborhood", StringType()),
]

# The tables of an ingest, read with their schemas so that partition values keep their types.
TABLES = {
    "found": StructType([*_DEAL, StructField("late", BooleanType())]),
    "runs": StructType([StructField("run_id", LongType()), StructField("started_at", TimestampType()),
                        StructField("arrived_at", TimestampType()), StructField("late", BooleanType()), StructField("batch", LongType())]),
    "deals": StructType(_DEAL),
    "corrections": StructType([*_DEAL, StructField("replaced_run_id", LongType())]),
}

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Rows of a finished write task become visible at once, not when the whole write ends.
PUBLISH_PER_TASK = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def _as_bundle(df: DataFrame, kind: str) -> DataFrame:
    cols = set(df.columns)
    return df.select(*[
        (F.lit(kind) if f.name == "kind" else F.col(f.name) if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in BUNDLE_SCHEMA.fields
    ])


def bundle_runs(capture_runs: DataFrame, page_captures: DataFrame, row_captures: DataFrame,
                panel_captures: DataFrame) -> DataFrame:
    """All captures of the given runs as bundle rows, with the run's ``started_at`` on every row.

    Writing this table partitioned into files of whole runs gives the ingest stream its input.
    """
    runs = capture_runs.select(*RUN_COLUMNS)
    starts = runs.select("run_id", F.col("started_at").alias("_start"))
    parts = [
        _as_bundle(runs, "run"),
        _as_bundle(page_captures.select(*PAGE_COLUMNS), "page"),
        _as_bundle(row_captures.select(*ROW_COLUMNS), "row"),
        _as_bundle(panel_captures.select(*PANEL_COLUMNS), "panel"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.join(starts, "run_id").withColumn("started_at", F.col("_start")).drop("_start").select(
        *[f.name for f in BUNDLE_SCHEMA.fields]
    )


def split_bundle(batch: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(runs, pages, rows, panels) of a batch of bundle rows."""
    k = F.col("kind")
    return (
        batch.filter(k == "run").select(*RUN_COLUMNS),
        batch.filter(k == "page").select(*PAGE_COLUMNS),
        batch.filter(k == "row").select(*ROW_COLUMNS),
        batch.filter(k == "panel").select(*PANEL_COLUMNS),
    )


def _if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, empty before anything was written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class IngestStream:
    """The ingest: bundle files at ``source_dir`` (a folder or a glob of folders), tables and
    checkpoints in ``out_dir``. A new object for the same folders goes on where the last one stopped.

    ``allowed_delay`` is how many seconds after a run's start others may have started before it arrives and still
    wait for it. ``commit_every`` is about the most new deals of a neighborhood that one write task holds
    back; raise it (to 100,000 or more) where a batch brings many millions of deals.
    """

    def __init__(self, spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int = 1,
                 commit_every: int = 100, allowed_delay: int = 7 * 86_400):
        self.spark, self.source_dir, self.out = spark, source_dir, out_dir.rstrip("/")
        self.max_files, self.commit_every, self.allowed_delay = max_files_per_trigger, commit_every, allowed_delay

    def _table(self, name: str) -> DataFrame:
        return _if_exists(self.spark, f"{self.out}/{name}", TABLES[name])

    def _with_lateness(self, runs: DataFrame, pages: DataFrame, batch_id: int) -> DataFrame:
        """``runs`` that have pages, with ``late``: a run that started more than the allowed delay later
        arrived before. A run arrives with its last page."""
        arrival = pages.groupBy("run_id", "page_num").agg(F.min("captured_at").alias("at")).groupBy("run_id").agg(F.max("at").alias("arrived_at"))
        before = self._table("runs").filter(F.col("batch") < batch_id).agg(F.max("started_at")).first()[0]
        # One row per run of the batch.
        earlier = Window.orderBy(F.unix_micros("arrived_at")).rangeBetween(Window.unboundedPreceding, -1)
        newest = F.greatest(F.max("started_at").over(earlier), F.lit(before).cast("timestamp"))
        gap = F.unix_micros(newest) - F.unix_micros("started_at")
        return runs.join(arrival, "run_id").withColumn("late", F.coalesce(gap > self.allowed_delay * 1_000_000, F.lit(False)))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Keep the deals of one micro-batch, on-time and late runs apart."""
        batch = batch.persist()
        try:
            runs, pages, rows, panels = split_bundle(batch)
            timed = stored(self._with_lateness(runs, pages, batch_id), "timed-runs")
            deals = cells_candidates(select_runs(runs, None, mode=None, storage="cells"), pages, rows, panels)
            found = first_per_key(deals.join(timed.select("run_id", "late"), "run_id"), ["late", "neighborhood", "record_hash"], COLLECTION_ORDER)
            found = stored(found.select(*INGEST_COLUMNS, "late"), "found-deals")
        finally:
            batch.unpersist()
        most = found.groupBy("neighborhood").count().agg(F.max("count")).first()[0] or 0
        # Fingerprints are spread evenly; some room is left for chance.
        (found.repartitionByRange(most * 5 // 4 // self.commit_every + 1, "record_hash").write.options(**PUBLISH_PER_TASK)
            .partitionBy("late").mode("append").parquet(f"{self.out}/found"))
        timed.select("run_id", "started_at", "arrived_at", "late", F.lit(batch_id).cast("bigint").alias("batch")).write.mode("append").parquet(f"{self.out}/runs")

    def run(self) -> None:
        """Process all available input and append to the deal table what is settled."""
        self.collect()
        self.release()

    def collect(self, stop_after_batches: int | None = None) -> None:
        """Keep the deals of all available input, or stop after some batches to test restarts."""
        src = (self.spark.readStream.schema(BUNDLE_SCHEMA).option("maxFilesPerTrigger", self.max_files)
               .parquet(self.source_dir))
        writer = src.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.out}/_checkpoint/collect")
        if stop_after_batches is None:
            writer.trigger(availableNow=True).start().awaitTermination()
            return
        q = writer.trigger(processingTime="0 seconds").start()
        try:
            while True:
                q.awaitTermination(0.5)
                progress = q.recentProgress
                done = sum(1 for p in progress if p.get("numInputRows", 0) > 0)
                idle = progress and not q.status["isDataAvailable"] and not q.status["isTriggerActive"]
                if done >= stop_after_batches or idle or not q.isActive:
                    break
        finally:
            q.stop()

    def release(self) -> None:
        """Append to the deal table what no earlier run can change any more.

        All deals found since the last time form one batch, so none can be overtaken by the watermark.
        """
        session = self.spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", self.spark.conf.get("spark.sql.shuffle.partitions"))
        session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
        found = session.readStream.schema(TABLES["found"]).parquet(f"{self.out}/found").filter("not late")
        (first_deals(found.drop("late"), self.allowed_delay).select(*INGEST_COLUMNS).writeStream.format("parquet").outputMode("append")
            .partitionBy("neighborhood").option("path", f"{self.out}/deals").option("checkpointLocation", f"{self.out}/_checkpoint/release")
            .trigger(availableNow=True).start().awaitTermination())

    def close(self) -> None:
        """End the ingest: release all deals that still wait, and add the corrections.

        Every run that arrives afterwards is late. Closing again adds the corrections of these.
        """
        last = self._table("runs").agg(F.max("started_at").alias("at")).filter("at is not null")
        end = stored(last.select((F.col("at") + F.make_dt_interval(secs=F.lit(self.allowed_delay + 60))).alias("started_at")), "end")
        end.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "started_at" else F.col("started_at") for f in TABLES["found"]
                     if f.name != "late"], F.lit(False).alias("late")).write.partitionBy("late").mode("append").parquet(f"{self.out}/found")
        end.select(F.lit(None).cast("bigint").alias("run_id"), "started_at", F.col("started_at").alias("arrived_at"), F.lit(False).alias("late"),
                   F.lit(-1).cast("bigint").alias("batch")).write.mode("append").parquet(f"{self.out}/runs")
        self.release()
        known = self._table("corrections")
        late = first_wins(self._table("found").filter("late")).select(*INGEST_COLUMNS).join(known, ["neighborhood", "record_hash"], "left_anti")
        kept = self._table("deals").select("neighborhood", "record_hash", F.col("run_id").alias("replaced_run_id"), F.struct(*COLLECTION_ORDER).alias("_kept"))
        new = late.join(kept, ["neighborhood", "record_hash"], "left").filter(F.col("_kept").isNull() | (F.struct(*COLLECTION_ORDER) < F.col("_kept")))
        stored(new.select(*INGEST_COLUMNS, "replaced_run_id"), "new-corrections").write.mode("append").parquet(f"{self.out}/corrections")

    def corrections(self) -> DataFrame:
        """Deals that late runs add or put in place of a stored one, whose run is ``replaced_run_id``."""
        return self._table("corrections")

    def deals(self) -> DataFrame:
        """The deal table with the corrections applied: per neighborhood and hash the first deal in
        collection order."""
        new = self.corrections()
        return self._table("deals").select(*INGEST_COLUMNS).join(new, ["neighborhood", "record_hash"], "left_anti").unionByName(new.select(*INGEST_COLUMNS))

    def daily(self) -> DataFrame:
        """New deals per neighborhood and capture day (UTC date of the run's start)."""
        day = F.date_from_unix_date(F.floor(F.unix_micros("started_at") / 86_400_000_000).cast("int"))
        return self.deals().groupBy("neighborhood", day.alias("day")).agg(F.count(F.lit(1)).alias("new_deals"))

    def run_summary(self) -> DataFrame:
        """Per neighborhood: deals in the table and runs contributing at least one."""
        return self.deals().groupBy("neighborhood").agg(
            F.count(F.lit(1)).alias("deals"), F.count_distinct("run_id").alias("runs")
        )
