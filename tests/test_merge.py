"""Edge cases of the keyed upsert, surrogate ids and multi-column updates."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from loomhouse.operators.merge import (
    append_with_next_id,
    assign_surrogate_ids,
    merge_conflicts,
    update_where,
    upsert,
)

UTC = dt.timezone.utc
OLD = dt.datetime(2024, 1, 1, tzinfo=UTC)
RUN = dt.datetime(2025, 1, 1, tzinfo=UTC)
D = dt.date.fromisoformat

DIM = StructType([StructField("id", LongType()), StructField("name", StringType()),
                  StructField("birthday", DateType()), StructField("email", StringType()),
                  StructField("load_dttm", TimestampType())])
CAND = StructType(DIM.fields[1:4])


def _upsert(spark, target, cands):
    t = spark.createDataFrame(target, DIM)
    c = spark.createDataFrame(cands, CAND)
    return upsert(t, c, keys=["name", "birthday"], tracked=["email"], id_col="id", run_ts=RUN)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_change_to_or_from_null_is_ignored(spark):
    # Made-up persons for the test.
    out = _upsert(spark, [(1, "a", D("2000-01-01"), None, OLD), (2, "b", D("2000-01-01"), "b@x", OLD)],
                  [("a", D("2000-01-01"), "a@x"), ("b", D("2000-01-01"), None)])
    assert _rows(out) == [(1, "a", D("2000-01-01"), None, OLD.replace(tzinfo=None)),
                          (2, "b", D("2000-01-01"), "b@x", OLD.replace(tzinfo=None))]


def test_real_change_moves_value_and_stamp(spark):
    out = _upsert(spark, [(1, "a", D("2000-01-01"), "old@x", OLD)], [("a", D("2000-01-01"), "new@x")])
    assert _rows(out) == [(1, "a", D("2000-01-01"), "new@x", RUN.replace(tzinfo=None))]


def test_null_key_is_inserted_again(spark):
    out = _upsert(spark, [(1, "a", None, "a@x", OLD)], [("a", None, "a@x")])
    rows = _rows(out)
    assert len(rows) == 2 and rows[1][0] == 2


def test_target_only_rows_stay(spark):
    out = _upsert(spark, [(5, "gone", D("1999-09-09"), "g@x", OLD)], [])
    assert _rows(out) == [(5, "gone", D("1999-09-09"), "g@x", OLD.replace(tzinfo=None))]


def test_new_key_with_two_candidates_inserts_both(spark):
    out = _upsert(spark, [], [("n", D("2001-01-01"), "1@x"), ("n", D("2001-01-01"), "2@x")])
    assert sorted(r[0] for r in _rows(out)) == [1, 2]


def test_existing_key_with_two_candidates_fails(spark):
    out = _upsert(spark, [(1, "a", D("2000-01-01"), "a@x", OLD)],
                  [("a", D("2000-01-01"), "a@x"), ("a", D("2000-01-01"), "A@X")])
    with pytest.raises(PySparkException):
        out.collect()


def test_empty_target_ids_start_at_one(spark):
    out = _upsert(spark, [], [("a", D("2000-01-01"), "a@x"), ("b", D("2000-01-01"), "b@x")])
    assert sorted(r[0] for r in _rows(out)) == [1, 2]


def test_ids_do_not_depend_on_partitioning(spark):
    rows = [(f"p{i}", D("2000-01-01"), f"{i}@x") for i in range(300)]
    base = spark.createDataFrame([(10, "z", D("1990-01-01"), "z@x", OLD)], DIM)
    one = assign_surrogate_ids(spark.createDataFrame(rows, CAND).coalesce(1), base, "id",
                               ["name", "birthday", "email"], buckets=16)
    many = assign_surrogate_ids(spark.createDataFrame(rows, CAND).repartition(7), base, "id",
                                ["name", "birthday", "email"], buckets=16)
    assert _rows(one) == _rows(many)
    ids = [r[-1] for r in one.collect()]
    assert sorted(ids) == list(range(11, 311))


def test_merge_conflicts_flags_target_keys(spark):
    t = spark.createDataFrame([(1, "a", D("2000-01-01"), "a@x", OLD)], DIM)
    c = spark.createDataFrame([("a", D("2000-01-01"), "1"), ("a", D("2000-01-01"), "2"),
                               ("b", D("2000-01-01"), "1"), ("b", D("2000-01-01"), "2"),
                               ("c", None, "1"), ("c", None, "2")], CAND)
    got = {(r.name, r.candidates, r.in_target) for r in merge_conflicts(t, c, ["name", "birthday"]).collect()}
    assert got == {("a", 2, True), ("b", 2, False)}


def test_update_reads_the_old_row_twice_applied(spark):
    schema = StructType([StructField("status", StringType()), StructField("done_at", DateType())])
    df = spark.createDataFrame([("created", None)], schema)
    done = F.col("status") == "done"
    step = {"done_at": F.when(done, F.lit(None).cast("date")).otherwise(F.lit(D("2025-01-01"))),
            "status": F.when(done, F.lit("delivery")).otherwise(F.lit("done"))}
    once = update_where(df, F.lit(True), step)
    assert once.collect()[0] == ("done", D("2025-01-01"))
    twice = update_where(once, F.lit(True), step)
    assert twice.collect()[0] == ("delivery", None)


def test_append_with_next_id_on_empty_table(spark):
    schema = StructType([StructField("id", LongType()), StructField("day", DateType())])
    out = append_with_next_id(spark.createDataFrame([], schema), {"day": "2024-10-03"}, ["id"])
    assert out.collect() == [(1, D("2024-10-03"))]


def test_null_safe_option_matches_null_keys_and_null_changes(spark):
    t = spark.createDataFrame([(1, "a", None, None, OLD)], DIM)
    c = spark.createDataFrame([("a", None, "a@x")], CAND)
    out = upsert(t, c, keys=["name", "birthday"], tracked=["email"], id_col="id", run_ts=RUN,
                 null_safe=True)
    assert _rows(out) == [(1, "a", None, "a@x", RUN.replace(tzinfo=None))]


def test_strict_option_rejects_new_key_with_two_candidates(spark):
    t = spark.createDataFrame([], DIM)
    c = spark.createDataFrame([("n", D("2001-01-01"), "1@x"), ("n", D("2001-01-01"), "2@x")], CAND)
    out = upsert(t, c, keys=["name", "birthday"], tracked=["email"], id_col="id", run_ts=RUN,
                 strict_new_keys=True)
    with pytest.raises(PySparkException):
        out.collect()
    nulls = spark.createDataFrame([("n", None, "1@x"), ("n", None, "2@x")], CAND)
    ok = upsert(t, nulls, keys=["name", "birthday"], tracked=["email"], id_col="id", run_ts=RUN,
                strict_new_keys=True)
    assert len(ok.collect()) == 2


def test_append_rows_fills_missing_columns(spark):
    from loomhouse.operators.merge import append_rows

    t = spark.createDataFrame([(1, "a", D("2000-01-01"), "a@x", OLD)], DIM)
    rows = spark.createDataFrame([(2, "b")], "id int, name string")
    out = append_rows(t, rows)
    assert out.schema == t.schema
    assert _rows(out)[1] == (2, "b", None, None, None)


def test_rows_with_null_keys_are_spread(spark):
    """They match nothing, so the merge needn't bring them together."""
    target = spark.createDataFrame([(i, None, "old", None) for i in range(1, 5)], "id bigint, k string, v string, load_dttm timestamp")
    candidates = spark.createDataFrame([(None, str(i)) for i in range(1000)], "k string, v string")
    merged = upsert(target, candidates, keys=["k"], tracked=["v"], id_col="id", run_ts=RUN)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "_new_k" in line]
    assert dealt and all("_spread" in line for line in dealt)
    rows = merged.collect()
    assert len(rows) == 1004 and sorted(r.id for r in rows) == list(range(1, 1005))


def test_numbering_shuffles_new_rows_once(spark):
    rows = spark.createDataFrame([("a", "x"), ("b", "y")], "k string, v string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows reused shuffles before it runs
    try:
        ids = assign_surrogate_ids(rows, spark.createDataFrame([(5,)], "id bigint"), "id", ["k", "v"])
        plan = ids._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("- Exchange hashpartitioning(_b") == 1 and "- ReusedExchange" in plan
