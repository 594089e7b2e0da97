"""Price history and merged copies of members."""

import collections
import datetime as dt
from decimal import Decimal

from loomhouse.plans.duplicates import DIMENSIONS, extra_copies, merge_duplicate_members, merge_duplicate_members_job
from loomhouse.sources.tables import Tables
from tests.helpers import data_dir, rows_of_spark


def test_copies_are_merged_once(spark):
    for scale in ("sf0.01", "odd"):
        t = Tables.at(spark, data_dir(scale))
        kept = {}
        for table, id_col in DIMENSIONS.items():
            groups = collections.defaultdict(list)
            for r in t[table].collect():
                row = r.asDict()
                groups[tuple(v for c, v in row.items() if c not in (id_col, "load_dttm"))].append(row[id_col])
            kept[id_col] = {i: min(ids) for ids in groups.values() for i in ids}
        facts = {}
        for r in sorted(t["f_orders"].collect()):
            row = r.asDict() | {c: kept[c].get(r[c], r[c]) for c in kept}
            facts.setdefault(tuple(v for c, v in row.items() if c not in ("order_id", "load_dttm")), tuple(row.values()))
        merged = merge_duplicate_members(t)
        assert sorted(map(tuple, merged["f_orders"].collect()), key=str) == sorted(facts.values(), key=str)
        for table, id_col in DIMENSIONS.items():
            assert extra_copies(merged[table], id_col).count() == 0
    once = rows_of_spark(merge_duplicate_members_job(spark, data_dir("sf0.001"), dt.datetime(2032, 1, 1)))
    assert rows_of_spark(merge_duplicate_members_job(spark, data_dir("sf0.001"), dt.datetime(2032, 1, 2))) == once
