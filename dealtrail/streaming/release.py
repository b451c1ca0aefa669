"""Keyed state that gives each deal once, from the first run that shows it.

Runs arrive in about the order of their start. A deal is held back until no earlier run can come any more,
then released and never looked at again, so the table behind it only grows and has no repeats.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

PLACE = ["start_us", "run_id", "page_num", "row_idx", "deal_idx"]
HELD = "start_us bigint, run_id bigint, page_num int, row_idx int, deal_idx int, deal_date string, price string, released boolean"
RELEASED = ("neighborhood string, record_hash string, deal_date string, price string, run_id bigint, page_num int, row_idx int, "
            "deal_idx int, start_us bigint")


class FirstDeal(StatefulProcessor):
    """State per (neighborhood, record_hash): the first copy so far, then only that it was released."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getValueState("held", HELD)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        held = self.held.get()
        first = min((tuple(r[c] for c in [*PLACE, "deal_date", "price"]) for r in rows), key=lambda x: x[: len(PLACE)])
        # Rows without a key only carry the time on.
        if key[1] is not None and not (held and (held[7] or tuple(held[: len(PLACE)]) <= first[: len(PLACE)])):
            if held:
                self.handle.deleteTimer(held[0] // 1000)
            self.held.update((*first, False))
            self.handle.registerTimer(first[0] // 1000)
        yield from ()

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        start, run, page, row, deal, date, price, _ = self.held.get()
        self.held.update((start, run, page, row, deal, None, None, True))
        yield Row(neighborhood=key[0], record_hash=key[1], deal_date=date, price=price, run_id=run, page_num=page, row_idx=row, deal_idx=deal, start_us=start)

    def close(self) -> None:
        pass


def first_deals(deals: DataFrame, allowed_delay: int) -> DataFrame:
    """The first deal per (neighborhood, record_hash) of a stream, in order of ``started_at`` and place.

    A deal is released when a run has been seen that started more than ``allowed_delay`` seconds later.
    The state store must be RocksDB.
    """
    # A second more than allowed, since watermarks are kept in milliseconds.
    timed = deals.withColumn("start_us", F.unix_micros("started_at")).withWatermark("started_at", f"{allowed_delay + 1} seconds")
    # Ship this module's state function by value, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    out = timed.groupBy("neighborhood", "record_hash").transformWithState(FirstDeal(), RELEASED, "Append", "EventTime")
    return out.withColumn("started_at", F.timestamp_micros("start_us")).drop("start_us")
