"""Buildings, comparable sales, conflicting prices, completed details and page release times."""
from datetime import datetime

from dealtrail.functions.fingerprint import record_hash
from dealtrail.plans import catalog, walk
from dealtrail.schema import KEY_FIELDS
from dealtrail.sources.tables import read_table


def _sales(spark, rows):
    return spark.createDataFrame(rows, "neighborhood string, address string, deal_date string, price string, parcel string, deal_idx int")


def test_details_come_from_the_first_opened_listing(spark, sf01):
    store = read_table(spark, sf01, "deal_store")
    empty = {c: None for c in catalog.DETAILS}
    one = store.limit(1).collect()[0].asDict() | empty
    wanted = spark.createDataFrame([one], store.schema)
    base = {**one, "record_hash": wanted.select(record_hash(*KEY_FIELDS)).first()[0], "deal_idx": 0}
    # Made-up captures: the first has no details, the second is a history copy, the fourth is later.
    seen = [{**base, "started_at": datetime(2020, 1, k + 1), "build_year": year, "price_per_sqm": year, "building_floors": year, "deal_idx": idx}
            for k, (year, idx) in enumerate([(None, 0), ("1", 1), ("", 0), ("3", 0)])]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in store.schema) + ", started_at timestamp"
    captured = spark.createDataFrame([tuple(r[c] for c in [*store.columns, "started_at"]) for r in seen], schema)
    got = catalog.backfill_details(wanted, captured).collect()
    assert [(r.build_year, r.filled) for r in got] == [("", True)]
    assert [r.filled for r in catalog.backfill_details(wanted, captured.limit(0)).collect()] == [False]


def test_catalog_holds_every_stored_deal_once(spark, tables):
    deals = catalog.deal_catalog_job(spark, tables)
    keys = ["neighborhood", *KEY_FIELDS]
    assert deals.select(*keys).distinct().count() == deals.count()
    stored = read_table(spark, tables, "deal_store").select(*keys).na.fill("").distinct()
    assert deals.filter("in_store").count() == stored.count()


def test_city_dataset_report_adds_up(spark, tables, tmp_path):
    deals = catalog.city_dataset(read_table(spark, tables, "snapshot_files"), read_table(spark, tables, "areas"),
                                 catalog.captured_deals(spark, tables, listed=True), str(tmp_path))
    report = spark.read.parquet(f"{tmp_path}/report").collect()
    assert sum(r.rows for r in report) == deals.count() == spark.read.parquet(f"{tmp_path}/deals").count()
    assert all(r.total_in == r.total_out for r in report)
