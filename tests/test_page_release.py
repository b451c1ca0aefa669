"""The page-release stream on small made-up runs."""

from datetime import datetime, timedelta

from dealtrail.streaming.pages import release_latency, run_page_prefix_stream, stream_page_prefix

PAGES = "neighborhood string, run_id bigint, page_num int, html string, load_ok boolean, has_next boolean, captured_at timestamp"


def test_pages_wait_for_earlier_ones_also_across_a_restart(spark, tmp_path):
    start = datetime(2025, 3, 1, 10, 50)
    at = lambda minutes: start + timedelta(minutes=minutes)
    # Run 1: page 2 comes an hour and a half late; page 4 fails to load, so page 5 is never reached.
    # Run 2: one page, stored twice. Minutes after 10:50, in the order in which the files arrive.
    arrivals = [(1, 1, 0, True), (2, 1, 5, True), (1, 3, 15, True), (2, 1, 20, True), (1, 4, 30, False), (1, 5, 40, True), (1, 2, 90, True)]
    runs = spark.createDataFrame([(1, "cells"), (2, "cells")], "run_id bigint, storage string")
    with_rows = spark.createDataFrame([(r, p) for r, p, *_ in arrivals], "run_id bigint, page_num int")
    out = str(tmp_path)
    for part in (arrivals[:4], arrivals[4:]):
        for run, page, minutes, ok in part:
            row = [("a", run, page, None, ok, run == 1, at(minutes))]
            spark.createDataFrame(row, PAGES).coalesce(1).write.mode("append").parquet(f"{out}/source")
        released = run_page_prefix_stream(spark, f"{out}/source", runs, with_rows, out, max_files_per_trigger=2)
    assert sorted((r.run_id, r.page_num) for r in released.collect()) == [(1, 1), (1, 2), (1, 3), (2, 1)]
    got = [tuple(r)[1:] for r in release_latency(released).selectExpr("unix_micros(trigger_start)", "arrived", "released", "waiting", "max_delay_s").orderBy(
        "unix_micros(trigger_start)").collect()]
    assert got == [(2, 2, 0, 0.0), (1, 0, 1, None), (1, 2, 0, 75 * 60.0)]


def test_runs_and_their_pages_are_not_copied_to_every_machine(spark, tmp_path, capsys):
    runs = spark.createDataFrame([(1, "cells"), (2, "html"), (3, "html")], "run_id bigint, storage string")
    with_rows = spark.createDataFrame([(1, 1)], "run_id bigint, page_num int")
    table, at = '<div class="mainTable"></div>', datetime(2025, 3, 1)
    spark.createDataFrame([("a", run, page, html, True, True, at) for run, page, html in (
        (1, 1, None), (1, 2, table), (2, 1, table), (3, 1, "<p></p>"), (4, 1, table))], PAGES).write.parquet(f"{tmp_path}/source")
    released = stream_page_prefix(spark.readStream.schema(PAGES).parquet(f"{tmp_path}/source"), runs, with_rows)
    query = released.writeStream.format("memory").queryName("released_pages").trigger(availableNow=True).start()
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert sorted((r.run_id, r.page_num) for r in spark.table("released_pages").collect()) == [(1, 1), (2, 1)]
