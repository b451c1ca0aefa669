from dealtrail.plans import collection
from dealtrail.plans.collection_sql import COLLECT_BY_ID_SQL, COLLECT_BY_SEARCH_SQL
from tests.conftest import assert_same_rows, duck


def test_collect_by_id_matches_sql(spark, tables):
    df = collection.collect_by_id(spark, tables)
    assert df.count() > 0
    assert_same_rows(df, duck(tables), COLLECT_BY_ID_SQL)


def test_collect_by_search_matches_sql(spark, tables):
    df = collection.collect_by_search(spark, tables)
    assert_same_rows(df, duck(tables), COLLECT_BY_SEARCH_SQL)


def test_collect_keys_unique(spark, sf001):
    df = collection.collect_by_id(spark, sf001)
    assert df.count() == df.select("neighborhood", "record_hash").distinct().count()
