"""Order changes against a comparison of plain dictionaries."""

import pyarrow.parquet as pq

from loomhouse.plans.source_diff import ORDER_TABLES, source_order_changes_job
from tests.helpers import data_dir


def test_order_changes(spark):
    base, want = data_dir("sf0.001"), {}
    for number, table in ORDER_TABLES.items():
        before, after = ({r["order_id"]: r for r in pq.read_table(f"{base}/{table}{s}.parquet").to_pylist()}
                         for s in ("", "_later"))
        for key in before.keys() | after.keys():
            if key not in before or key not in after:
                want[number, key] = ("removed" if key in before else "added", [])
            elif before[key] != after[key]:
                want[number, key] = ("changed", sorted(c for c in before[key] if before[key][c] != after[key][c]))
    rows = source_order_changes_job(spark, base).collect()
    assert len(rows) == len(want)
    assert {(r.source_no, r.order_id): (r.change, r.changed_columns) for r in rows} == want
    assert {change for change, _ in want.values()} == {"added", "changed", "removed"}
