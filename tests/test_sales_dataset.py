"""The sales dataset against a plain grouping of the same records."""

from collections import defaultdict

from dealtrail.plans.captured import captured_deals
from dealtrail.plans.sales import SALE_FIELDS, sale_records, sales
from dealtrail.session import stored
from dealtrail.sources.tables import read_table


def test_each_sale_once_with_the_fields_of_its_best_record(spark, tables):
    records = stored(sale_records(read_table(spark, tables, "deal_store"), captured_deals(spark, tables)), "sale-records")
    groups, left_out = defaultdict(list), 0
    for r in records.collect():
        parts = (r.parcel or "").split("-")
        usable = r.sale_date is not None and r.price_ils is not None and len(parts) == 3 and all(parts)
        assert usable == (r.reason is None)
        left_out += not usable
        if usable:
            groups[r.parcel, r.sale_date].append(r)
    assert left_out and any(len({x.price_ils for x in g}) > 1 for g in groups.values())
    got = sales(records).collect()
    assert len(got) == len(groups)
    for s in got:
        g = groups[s.parcel, s.sale_date]
        trust = lambda x: (x.deal_idx > 0, x.captured, x.started_at or 0, x.run_id, x.page_num, x.row_idx, x.deal_idx)
        best = min(g, key=lambda x: trust(x) if x.captured else (x.deal_idx > 0, 0, 0, x.run_id, x.page_num, x.row_idx, x.deal_idx))
        assert all(s[f] == best[f] for f in SALE_FIELDS)
        assert s.ppsqm == (best.price_ils / best.area if best.area and best.area > 0 else None)
        assert (s.prices, s.neighborhoods) == (len({x.price_ils for x in g}), len({x.neighborhood for x in g}))
