"""Results do not depend on how the data is partitioned."""

import re

import pytest

from dealtrail.plans import collection, store
from tests.conftest import rows_of_spark


@pytest.fixture
def partitions(spark):
    old = spark.conf.get("spark.sql.shuffle.partitions")

    def use(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))

    yield use
    spark.conf.set("spark.sql.shuffle.partitions", old)


@pytest.mark.parametrize("job", [collection.collect_by_id, collection.collect_by_search, store.arrival_order_job,
                                 store.neighborhood_price_stats_job, store.dedup_by_key_job])
def test_partition_count_does_not_change_results(spark, tables, partitions, job):
    partitions(3)
    few = rows_of_spark(job(spark, tables))
    partitions(61)
    many = rows_of_spark(job(spark, tables))
    assert few == many


def test_ordinal_exact_when_one_group_holds_every_row(spark):
    from dealtrail.operators.ordering import ordinal_within

    n = 20000
    df = spark.range(n).selectExpr("'hot' AS g", "id * 7 % 20011 AS k", "id")
    got = ordinal_within(df, ["g"], ["k"])
    rows = got.select("k", "ordinal").collect()
    assert sorted(r.ordinal for r in rows) == list(range(1, n + 1))
    by_k = sorted(rows, key=lambda r: r.k)
    assert [r.ordinal for r in by_k] == list(range(1, n + 1))
    plan = got._jdf.queryExecution().executedPlan().toString()
    # Rows are spread by the leading order column, not by the group alone.
    assert re.search(r"hashpartitioning\([^)]*k#", plan)


def test_lower_median_with_a_hot_group(spark):
    import random

    from dealtrail.plans.store import lower_median

    rnd = random.Random(5)
    rows = [("hot", rnd.randint(1, 500)) for _ in range(5000)] + [(f"g{i % 7}", rnd.randint(1, 50)) for i in range(301)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r.m for r in lower_median(df, ["g"], "v", "m").collect()}
    want = {}
    for g in {g for g, _ in rows}:
        vals = sorted(v for gg, v in rows if gg == g)
        want[g] = vals[(len(vals) + 1) // 2 - 1]
    assert got == want


def test_ordinals_keep_every_row_and_its_other_columns(spark):
    """More rows than a range sampler looks at, with a payload that a count would not need."""
    from pyspark.sql import functions as F

    from dealtrail.operators.ordering import ordinal_within

    n = 200_000
    df = spark.range(n, numPartitions=16).select(
        F.lit("hot").alias("g"), (F.col("id") % 97).alias("run"), F.xxhash64("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    got = ordinal_within(df, ["g"], ["run", "k"])
    first = got.agg(F.count("*"), F.count_distinct("ordinal"), F.min("ordinal"), F.max("ordinal")).first()
    assert tuple(first) == (n, n, 1, n)
    assert got.select("run", "k", "ordinal").orderBy("ordinal").toPandas().sort_values(["run", "k"])["ordinal"].is_monotonic_increasing


def test_main_table_pattern(spark):
    from dealtrail.operators.pages import has_main_table

    cases = {"<div class=mainTable>": True, "<div CLASS='x mainTable'>": True, "<div data-class='mainTable'>": False,
             '<div class="mainTable__row">': False, "<div class=mainTable__row>": False}
    rows = spark.createDataFrame([(k,) for k in cases], "html string")
    assert {r[0]: r[1] for r in rows.select("html", has_main_table("html")).collect()} == cases


def test_number_patterns_reject_a_trailing_line_feed():
    import re

    from dealtrail.plans.exports import DOUBLE_PATTERN, LONG_PATTERN

    for pattern in (LONG_PATTERN, DOUBLE_PATTERN):
        p = re.compile(pattern.replace(r"\z", r"\Z"))
        assert p.search("5") and not p.search("5\n")
