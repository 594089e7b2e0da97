"""Every order once, erased customers, traced reports and forecasts, each against plain Python."""

from collections import Counter, defaultdict
from datetime import date

import pytest
from loomhouse.plans.erasure import CUTOFF, ORDERS_OF, PERSONAL, RECORDS, records_to_erase, without_personal_data
from loomhouse.plans.forecast import forecast_orders
from loomhouse.sources.tables import Tables
from tests.helpers import data_dir


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_erasure_takes_whole_persons(spark, scale):
    t = Tables.at(spark, data_dir(scale))
    recent = {table: {r["customer_id"] for r in rows(t[orders]) if not r["order_created_date"] or r["order_created_date"] >= CUTOFF}
              for table, orders in ORDERS_OF.items()}
    records, root = [], {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for table, id_col in RECORDS.items():
        for n, r in enumerate(rows(t[table])):
            name, _, birthday, email = (r[c] for c in PERSONAL)
            keys = [("record", table, n)]
            if (email or "").strip(" "):
                keys.append(("email", email.strip(" ").lower()))
            if (name or "").strip(" ") and birthday:
                keys.append(("name", name.strip(" "), birthday))
            for k in keys[1:]:
                root[find(k)] = find(keys[0])
            active = r["customer_id"] in recent[table] if table in recent else not r["order_created_date"] or r["order_created_date"] >= CUTOFF
            records.append((keys[0], table, r[id_col], active, any(r[c] is not None for c in PERSONAL)))
    stay = {find(k) for k, _, _, active, _ in records if active}
    want = Counter((table, i) for k, table, i, _, filled in records if filled and find(k) not in stay)
    erased = records_to_erase(t)
    assert Counter(map(tuple, erased.collect())) == want and want
    after = t.with_frames(**without_personal_data(t, erased))
    for table in RECORDS:
        assert after[table].count() == t[table].count() and after[table].columns == t[table].columns
    if scale != "odd":  # its rows repeat their ids
        assert records_to_erase(after).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecasts_beat_recent_means(spark, scale):
    fact = Tables.at(spark, data_dir(scale))["f_orders"]
    counts = Counter((r.craftsman_id, 12 * r.order_created_date.year + r.order_created_date.month - 1)
                     for r in fact.select("craftsman_id", "order_created_date").collect() if r.order_created_date)
    last = max(m for _, m in counts)
    begun = {c: min(m for x, m in counts if x == c) for c in {c for c, _ in counts}} if scale == "sf0.001" else None
    got = forecast_orders(fact).collect()
    own = base = 0
    for r in got:
        month = 12 * int(r.report_period[:4]) + int(r.report_period[5:]) - 1
        assert last - 2 <= month <= last + 1 and r.forecast_orders >= 0
        assert r.actual_orders == (counts[r.craftsman_id, month] if month <= last else None)
        if month <= last:
            own += abs(r.forecast_orders - r.actual_orders)
            base += abs(sum(counts[r.craftsman_id, month - i] for i in (1, 2, 3)) / 3 - r.actual_orders)
    assert own <= base
    if begun:
        assert len(got) == sum(b < m for b in begun.values() for m in range(last - 2, last + 2))


def test_nothing_to_forecast(spark):
    fact = Tables.at(spark, data_dir("sf0.001"))["f_orders"].where("order_created_date is null")
    assert forecast_orders(fact).count() == 0


def test_cutoff_is_a_parameter(spark):
    assert records_to_erase(Tables.at(spark, data_dir("sf0.001")), date(2000, 1, 1)).where("table_name = 'craft_market_wide'").count() == 0
