"""Restarting a stopped collection: restore its state, add what is new, save the state again.

State comes from stored snapshot files and from snapshots that an earlier resume saved; the newest
valid one of each neighborhood counts, whichever form it has.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtrail.functions.fingerprint import record_hash
from dealtrail.operators import snapshots as S
from dealtrail.operators.dedup import anti_join_seen, dedup_by_key
from dealtrail.operators.ordering import ordinal_within
from dealtrail.plans.collection import COLLECTION_ORDER, first_wins
from dealtrail.plans.incremental import candidates_of
from dealtrail.plans.snapshots import newest_snapshots, parsed_once, restored_records
from dealtrail.schema import KEY_FIELDS, RECORD_FIELDS
from dealtrail.session import fresh_output, stored
from dealtrail.sinks import snapshots as saved
from dealtrail.sources.tables import read_table

RESUME_COLUMNS = ["neighborhood", "record_hash", "source", *KEY_FIELDS]

# Restored records come first, in their order, then new deals in collection order.
RESUME_ORDER = ["_new", "pos", *COLLECTION_ORDER]


@dataclass
class State:
    """What a collection knows of each neighborhood.

    ``picks``: the snapshot restored (neighborhood, file_name, snapshot_ts, snapshot_num).
    ``records``: its records in list order (neighborhood, file_name, snapshot_num, pos, record).
    ``seen``: distinct fingerprints that are not collected again (neighborhood, record_hash).
    ``unusable``: snapshot files that can't be restored, with the reason.
    """

    picks: DataFrame
    records: DataFrame
    seen: DataFrame
    unusable: DataFrame


def restore(files: DataFrame, saved_path: str | None = None) -> State:
    """State from the newest valid snapshot per neighborhood among ``files`` and those saved under
    ``saved_path``. An object without stored fingerprints has seen nothing; a bare list has seen its
    records."""
    spark = files.sparkSession
    parsed = parsed_once(files)
    picks = stored(newest_snapshots(parsed, saved_path), "picked-snapshots")
    seen = S.snapshot_seen_set(parsed.join(picks, "file_name", "left_semi"))
    if saved_path:
        seen = seen.unionByName(saved.saved_hashes(spark, saved_path, picks)).distinct()
    records = stored(restored_records(parsed, picks, saved_path), "restored-records")
    return State(picks, records, stored(seen, "restored-hashes"), S.unusable(parsed))


def new_deals(state: State, candidates: DataFrame) -> DataFrame:
    """Candidates whose fingerprint the state has not seen, first per (neighborhood, record_hash)."""
    return first_wins(anti_join_seen(candidates, state.seen))


def resumed_deals(state: State, fresh: DataFrame) -> DataFrame:
    """Restored records (``source`` snapshot) and new deals (``capture``), one per key, first wins."""
    restored = state.records.select(
        "neighborhood", F.lit("snapshot").alias("source"), "pos", *[S.field("record", f).alias(f) for f in RECORD_FIELDS], F.lit(0).alias("_new")
    ).withColumn("record_hash", record_hash(*KEY_FIELDS))
    added = fresh.select("neighborhood", "record_hash", F.lit("capture").alias("source"), *RECORD_FIELDS, *COLLECTION_ORDER, F.lit(1).alias("_new"))
    return dedup_by_key(restored.unionByName(added, allowMissingColumns=True), order=RESUME_ORDER)


def save_state(state: State, fresh: DataFrame, path: str, now: datetime | None = None) -> DataFrame:
    """Save a snapshot of every neighborhood with new deals and return the manifest.

    It holds the restored records, repeats included, then the new deals, and all fingerprints seen.
    Its number is one above the restored one's, and it is dated after every restored one.
    """
    ts = (now or datetime.now(timezone.utc)).replace(microsecond=0, tzinfo=None)
    last = state.picks.agg(F.max("snapshot_ts")).first()[0]
    ts = max(ts, last + timedelta(seconds=1)) if last else ts
    number = F.coalesce("snapshot_num", F.lit(0)) + 1
    names = fresh.select("neighborhood").distinct().join(state.picks.select("neighborhood", "snapshot_num"), "neighborhood", "left").select(
        "neighborhood", saved.snapshot_file_name(F.col("neighborhood"), ts, number).alias("file_name"))
    held = state.records.groupBy("neighborhood").agg(F.count(F.lit(1)).alias("_held"))
    added = ordinal_within(fresh, ["neighborhood"], COLLECTION_ORDER, "_place").join(held, "neighborhood", "left").select(
        "neighborhood", (F.coalesce("_held", F.lit(0)) + F.col("_place") - 1).alias("pos"), saved.as_record().alias("record"))
    records = state.records.select("neighborhood", "pos", "record").unionByName(added)
    hashes = state.seen.unionByName(fresh.select("neighborhood", "record_hash"))
    return saved.save_snapshots(records.join(names, "neighborhood"), hashes.join(names, "neighborhood"), path)


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("neighborhood").agg(F.count(F.lit(1)).alias(name))


def _zero(name: str) -> F.Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)


def resume_audit(state: State, candidates: DataFrame, fresh: DataFrame, resumed: DataFrame) -> DataFrame:
    """Per neighborhood: existing (restored), new, duplicates skipped, removed by key dedup, total."""
    out = _count(state.records, "existing").join(_count(candidates, "candidates"), "neighborhood", "full_outer")
    for df, name in ((fresh, "new"), (resumed, "total")):
        out = out.join(_count(df, name), "neighborhood", "left")
    out = out.select("neighborhood", *[_zero(n) for n in ("existing", "candidates", "new", "total")])
    return out.select("neighborhood", "existing", "new", (F.col("candidates") - F.col("new")).alias("duplicates"),
                      (F.col("existing") + F.col("new") - F.col("total")).alias("removed"), "total")


def resume(files: DataFrame, candidates: DataFrame, out_dir: str, saved_path: str | None = None) -> DataFrame:
    """Resume a collection and write its deals, audit, report of bad files and new snapshots under
    ``out_dir``; return the deals."""
    spark = files.sparkSession
    state = restore(files, saved_path)
    fresh = stored(new_deals(state, candidates), "new-deals")
    resumed_deals(state, fresh).write.parquet(f"{out_dir}/deals")
    deals = spark.read.parquet(f"{out_dir}/deals")
    resume_audit(state, candidates, fresh, deals).write.parquet(f"{out_dir}/audit")
    state.unusable.write.parquet(f"{out_dir}/bad_snapshot_files")
    save_state(state, fresh, f"{out_dir}/snapshots")
    return deals.select(*RESUME_COLUMNS)


def resume_collection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every neighborhood's restored deals and the listed neighborhoods' newly captured ones."""
    candidates = stored(candidates_of(spark, folder, "id", work_list=True), "candidates")
    return resume(read_table(spark, folder, "snapshot_files"), candidates, fresh_output(spark, "resume"))


def resume_cycle(files: DataFrame, candidates: DataFrame, path: str) -> DataFrame:
    """Resume, save, restore what was saved and resume again with the same captures.

    Per neighborhood: restored_num (0 without a snapshot), added, saved_num (NULL without new deals),
    then records and hashes restored from the saved snapshots, and added_again, which is 0 when
    nothing was lost.
    """
    spark = files.sparkSession
    state = restore(files)
    fresh = stored(new_deals(state, candidates), "new-deals")
    manifest = save_state(state, fresh, path)
    again = restore(files, path)
    out = state.picks.select("neighborhood", F.col("snapshot_num").alias("restored_num")).join(_count(fresh, "added"), "neighborhood", "full_outer")
    for part in (manifest.select("neighborhood", F.col("version").alias("saved_num")), _count(again.records, "records"),
                 _count(again.seen, "hashes"), _count(new_deals(again, candidates), "added_again")):
        out = out.join(part, "neighborhood", "left")
    return out.select("neighborhood", _zero("restored_num"), _zero("added"), "saved_num", _zero("records"), _zero("hashes"), _zero("added_again"))


def resume_cycle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether restoring, collecting, saving and restoring again loses or repeats a deal."""
    candidates = stored(candidates_of(spark, folder, "id", work_list=True), "candidates")
    return resume_cycle(read_table(spark, folder, "snapshot_files"), candidates, fresh_output(spark, "resume-cycle"))
