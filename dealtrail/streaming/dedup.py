"""Streaming distinct of deal fingerprints per neighborhood.

The deal table is read as a file stream; each fingerprint (the stored hash, or the recomputed one
where NULL) is emitted once per neighborhood by a stateful ``dropDuplicates`` whose state lives in
the checkpoint, so a restart neither forgets nor repeats keys. The state never expires: an old
deal is always accepted, so a watermark on the deal date would be wrong. The file sink commits
each batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtrail.functions.fingerprint import record_hash
from dealtrail.schema import KEY_FIELDS
from dealtrail.session import fresh_output


def distinct_fingerprints(deals: DataFrame) -> DataFrame:
    """(neighborhood, record_hash) of a deal stream, first occurrence only."""
    fp = F.coalesce(F.col("record_hash"), record_hash(*KEY_FIELDS))
    return deals.select("neighborhood", fp.alias("record_hash")).dropDuplicates(["neighborhood", "record_hash"])


def run_stream_dedup(spark: SparkSession, source_dir: str, out_dir: str, glob: str | None = None,
                     bytes_per_trigger: int = 4 << 30) -> DataFrame:
    """Run the dedup stream over Parquet files in ``source_dir`` until caught up; return the result.

    Every batch opens the whole state, so a batch takes files up to ``bytes_per_trigger``, however many they are.
    """
    static = spark.read.option("pathGlobFilter", glob).parquet(source_dir) if glob else spark.read.parquet(source_dir)
    reader = spark.readStream.schema(static.schema).option("maxBytesPerTrigger", bytes_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    out = f"{out_dir.rstrip('/')}/fingerprints"
    q = (distinct_fingerprints(reader.parquet(source_dir)).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out)


def stream_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct fingerprints per neighborhood of the stored deal table read as a stream."""
    out, table = fresh_output(spark, "stream-dedup"), f"{folder.rstrip('/')}/deal_store.parquet"
    # A stream reads folders: the table's own, or its parent when the table is a single file.
    if any(f.endswith("/deal_store.parquet") for f in spark.read.parquet(table).inputFiles()):
        return run_stream_dedup(spark, folder, out, glob="deal_store.parquet")
    return run_stream_dedup(spark, table, out)


def remembered_fingerprints(spark: SparkSession, out_dir: str) -> DataFrame:
    """(neighborhood, record_hash) of every fingerprint in the saved state of a dedup stream that has stopped."""
    return spark.read.format("statestore").load(f"{out_dir.rstrip('/')}/_checkpoint").select("key.neighborhood", "key.record_hash")


def state_check(remembered: DataFrame, deals: DataFrame, emitted_again: DataFrame) -> DataFrame:
    """Compare a dedup stream's state with the deals that it read, per neighborhood.

    Counts fingerprints remembered, stored, missing from the state, extra in it, and emitted again when
    the stream met the same deals once more; the last three are 0 when nothing was lost.
    """
    fp = F.coalesce(F.col("record_hash"), record_hash(*KEY_FIELDS)).alias("record_hash")
    flag = lambda df, name: df.select("neighborhood", "record_hash", *[F.lit(name == n).alias(n) for n in ("state", "table", "again")])
    rows = flag(remembered, "state").unionByName(flag(deals.select("neighborhood", fp), "table")).unionByName(flag(emitted_again, "again"))
    each = rows.groupBy("neighborhood", "record_hash").agg(*[F.bool_or(n).alias(n) for n in ("state", "table")], F.count_if("again").alias("again"))
    return each.groupBy("neighborhood").agg(
        F.count_if("state").alias("remembered"), F.count_if("table").alias("stored"), F.count_if(F.expr("table and not state")).alias("missing"),
        F.count_if(F.expr("state and not table")).alias("extra"), F.sum("again").alias("emitted_again"))
