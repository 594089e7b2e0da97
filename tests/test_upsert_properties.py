"""The upsert against a plain statement of its rules, on generated tables."""

import datetime as dt
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from loomhouse.operators.merge import upsert

OLD = dt.datetime(2024, 1, 1)
RUN = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
DIM = StructType([StructField("id", LongType()), StructField("name", StringType()),
                  StructField("birthday", DateType()), StructField("email", StringType()),
                  StructField("load_dttm", TimestampType())])
CAND = StructType(DIM.fields[1:4])

names = st.sampled_from(["a", "b", "A", "a ", None])
days = st.sampled_from([dt.date(2000, 1, 1), dt.date(2000, 2, 29), None])
emails = st.sampled_from(["x@e", "X@E", "y@e", None])
person = st.tuples(names, days, emails)


def expected(target, cands):
    """(kept rows, inserted rows without ids) or None when the merge must fail."""
    kept = []
    for tid, n, b, e, stamp in target:
        hits = [c for c in cands if n is not None and b is not None and c[0] == n and c[1] == b]
        if len(hits) > 1:
            return None
        if hits:
            ne = hits[0][2]
            changed = e is not None and ne is not None and e != ne
            kept.append((tid, n, b, ne if changed else e, RUN.replace(tzinfo=None) if changed else stamp))
        else:
            kept.append((tid, n, b, e, stamp))
    keys = {(n, b) for _, n, b, _, _ in target if n is not None and b is not None}
    inserted = [(n, b, e) for n, b, e in cands if n is None or b is None or (n, b) not in keys]
    return kept, inserted


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(person, max_size=5), st.lists(person, max_size=6, unique=True))
def test_upsert_follows_the_merge_rules(spark, target_people, cands):
    target = [(i + 1, n, b, e, OLD) for i, (n, b, e) in enumerate(target_people)]
    out = upsert(spark.createDataFrame(target, DIM), spark.createDataFrame(cands, CAND),
                 keys=["name", "birthday"], tracked=["email"], id_col="id", run_ts=RUN)
    want = expected(target, cands)
    if want is None:
        with pytest.raises(PySparkException):
            out.collect()
        return
    rows = [tuple(r) for r in out.collect()]
    kept, inserted = want
    old_ids = {t[0] for t in target}
    assert Counter(r for r in rows if r[0] in old_ids) == Counter(kept)
    new = [r for r in rows if r[0] not in old_ids]
    assert Counter(r[1:4] for r in new) == Counter(inserted)
    assert all(r[4] == RUN.replace(tzinfo=None) for r in new)
    assert sorted(r[0] for r in new) == list(range(len(target) + 1, len(target) + 1 + len(new)))
