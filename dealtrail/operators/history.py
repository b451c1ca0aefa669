"""Expansion of a listing into itself and its earlier sales.

A detail panel lists earlier sales from position 8 on as (date, price) pairs, newest first. The
walk over the pairs is a take-while: pairs after the stop are ignored even when they are full.
Two stop rules exist:

- ``date``: stop at the first pair with an empty date (collection by id).
- ``pair``: stop only at a pair whose date and price are both empty (collection by search); an
  empty date or price in a pair is then inherited from the listing.

Everything is an array expression evaluated per row, so there is no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtrail.functions.cells import cell_at
from dealtrail.schema import HISTORY_OFFSET

DATE_RULE = "date"
PAIR_RULE = "pair"


def history_rule_for_mode(mode: Column | str) -> Column:
    """History rule of a capture run's mode: ``id`` stops at an empty date, ``search`` at an empty pair."""
    m = F.col(mode) if isinstance(mode, str) else mode
    return F.when(m == "search", F.lit(PAIR_RULE)).otherwise(F.lit(DATE_RULE))


def history_pairs(detail_cells: Column, rule: Column, offset: int = HISTORY_OFFSET) -> Column:
    """Array of stripped (date, price) pairs before the stop, as structs ``d`` and ``p``.

    One pair past the end of the array is generated, so a stop always exists.
    """
    n = F.greatest(F.ceil((F.size(detail_cells) - offset) / 2), F.lit(0)).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), n),
        lambda k: F.struct(
            cell_at(detail_cells, k * 2 + offset).alias("d"),
            cell_at(detail_cells, k * 2 + offset + 1).alias("p"),
        ),
    )
    stops = F.transform(
        pairs,
        lambda x: F.when(rule == PAIR_RULE, (x["d"] == "") & (x["p"] == "")).otherwise(x["d"] == ""),
    )
    return F.slice(pairs, 1, F.array_position(stops, True).cast("int") - 1)


def explode_history(
    listings: DataFrame,
    rule: Column | str = DATE_RULE,
    offset: int = HISTORY_OFFSET,
    with_sources: bool = False,
) -> DataFrame:
    """One row per deal: the listing (``deal_idx`` 0) then one copy per earlier sale (1, 2, ...).

    ``listings`` holds ``deal_date``, ``price``, ``detail_status`` and ``detail_cells``. Only an
    ``ok`` panel gives history. A copy keeps every other field of the listing, including the
    detail fields, and takes the pair's date and price, or the listing's when empty. With
    ``with_sources`` the output also tells where each copy's date and price came from.
    """
    rule_col = F.lit(rule) if isinstance(rule, str) else rule
    ok = (F.col("detail_status") == "ok") & F.col("detail_cells").isNotNull()
    kept = F.when(ok, history_pairs(F.col("detail_cells"), rule_col, offset)).otherwise(
        F.array().cast("array<struct<d:string,p:string>>")
    )
    base = F.struct(
        F.col("deal_date").alias("deal_date"),
        F.col("price").alias("price"),
        F.lit(None).cast("string").alias("date_from"),
        F.lit(None).cast("string").alias("price_from"),
    )
    copies = F.transform(
        kept,
        lambda x: F.struct(
            F.when(x["d"] != "", x["d"]).otherwise(F.col("deal_date")).alias("deal_date"),
            F.when(x["p"] != "", x["p"]).otherwise(F.col("price")).alias("price"),
            F.when(x["d"] != "", F.lit("own")).otherwise(F.lit("listing")).alias("date_from"),
            F.when(x["p"] != "", F.lit("own")).otherwise(F.lit("listing")).alias("price_from"),
        ),
    )
    others = [c for c in listings.columns if c not in ("deal_date", "price")]
    out = listings.select(
        *others, F.posexplode(F.concat(F.array(base), copies)).alias("deal_idx", "_deal")
    ).select(
        *others,
        F.col("deal_idx").cast("int").alias("deal_idx"),
        F.col("_deal.deal_date").alias("deal_date"),
        F.col("_deal.price").alias("price"),
        *([F.col("_deal.date_from").alias("date_from"), F.col("_deal.price_from").alias("price_from")]
          if with_sources else []),
    )
    return out
