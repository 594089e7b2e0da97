"""Results of streaming aggregations, kept as the rows that each batch changed."""

import os

import pytest

from loomhouse.sources.store import WarehouseStore
from loomhouse.streaming.common import WHOLE, GroupedResult, batch_version, exactly_once


@pytest.mark.parametrize("merge_every", [2, 100])
def test_newest_row_of_each_group(spark, scratch, merge_every):
    schema = "name string, month int, n long"
    root = os.path.join(scratch, f"grouped-{merge_every}")
    kept = GroupedResult(WarehouseStore(spark, root), ["name", "month"], merge_every)
    assert kept.read(spark.createDataFrame([], schema)).count() == 0
    want = {}
    for batch_id in range(12):
        rows = [("a", batch_id % 5, batch_id), (None, 1, 10 * batch_id), ("b", None, None if batch_id % 2 else batch_id)]
        want |= {row[:2]: row[2] for row in rows}
        step = exactly_once(kept.store, kept.add)
        step(spark.createDataFrame(rows, schema), batch_id)
        # A replayed batch changes nothing.
        step(spark.createDataFrame([("a", 0, -1)], schema), batch_id)
    # A later reader of the same folder sees the same rows.
    for reader in (kept, GroupedResult(WarehouseStore(spark, root), ["name", "month"])):
        assert {(r.name, r.month): r.n for r in reader.read(spark.createDataFrame([], schema)).collect()} == want
    merged = {r[0] for r in kept.store.committed_records() if r[2] == WHOLE}
    assert merged == ({batch_version(i) for i in range(2, 12, 2)} if merge_every == 2 else set())
