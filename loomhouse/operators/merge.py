"""Keyed upserts and surrogate keys for Parquet tables.

Parquet has no row-level ``MERGE``; a merge is a pure function from the old
table and the candidate rows to the new table. A left join of the target
with the candidates on the merge key gives every existing row, updated under
the change rules where matched; an anti join of the candidates with the
target's keys gives the rows to insert, which get fresh surrogate ids; the
union is written as a new table version.

NULLs follow three different rules, on purpose:

* candidates are de-duplicated with NULLs equal (``distinct``),
* merge keys never match on NULL (plain ``=`` join), so such rows are
  inserted again by every load,
* a change to or from NULL is not a change (:func:`value_changed`).
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomhouse.functions import lit_like, value_changed

# Buckets used to number new rows in parallel: each bucket is numbered by one
# task (about a million rows per bucket for ten billion new rows), and the
# per-bucket offset table has at most this many rows and is broadcast.
ID_BUCKETS = 8192

_NEW = "_new_"
_SPREAD = "_spread"


class MergeConflictError(RuntimeError):
    """A target row matches several candidates, so the merge is ambiguous."""


def assign_surrogate_ids(new_rows: DataFrame, existing: DataFrame, id_col: str,
                         order_cols: list[str], buckets: int = ID_BUCKETS) -> DataFrame:
    """Number ``new_rows`` after the largest id in ``existing``.

    Ids are unique, above every existing id (from 1 for an empty table) and a
    pure function of the row values, so the same input gets the same ids on
    every run and under any partitioning. No global window is used: rows are
    hashed into ``buckets`` groups, numbered within their group by
    (hash, values), and shifted by the running total of smaller groups,
    which is computed on a table of at most ``buckets`` rows.
    """
    h = F.xxhash64(*[F.col(c) for c in order_cols])
    # Never NULL, and Spark has to know: it would filter the numbered rows alone
    # for NULL buckets, and then shuffle all rows a second time for the sizes.
    rows = new_rows.withColumn("_h", h).withColumn("_b", F.coalesce(F.pmod(F.col("_h"), F.lit(buckets)), F.lit(0)))
    order = [F.col("_h")] + [F.col(c).asc_nulls_first() for c in order_cols]
    bucket = Window.partitionBy("_b")
    # Bucket sizes come from the same window as the numbering, so the size
    # table below reads the numbering's shuffle instead of recomputing the
    # new rows.
    numbered = (rows.withColumn("_rn", F.row_number().over(bucket.orderBy(*order)))
                .withColumn("_cnt", F.count(F.lit(1)).over(bucket)))
    counts = numbered.where(F.col("_rn") == 1).select("_b", "_cnt")
    # At most `buckets` rows: a single-partition running sum is cheap here.
    running = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_b", F.coalesce(F.sum("_cnt").over(running), F.lit(0)).alias("_off"))
    base = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).scalar()
    return (numbered.drop("_cnt").join(F.broadcast(offsets), "_b")
            .withColumn(id_col, (base + F.col("_off") + F.col("_rn")).cast("bigint"))
            .drop("_h", "_b", "_rn", "_off"))


def _guard(matched: Column, multiplicity: Column, value: Column, what: str,
           key: Mapping[str, Column]) -> Column:
    """``value``, or an error that names the key if several candidates share it."""
    named = F.to_json(F.struct(*[c.alias(k) for k, c in key.items()]), {"ignoreNullFields": "false"})
    message = F.concat(F.lit(f"merge conflict: a {what} row matches several candidates: "), named)
    return F.when(matched & (multiplicity > 1), F.raise_error(message)).otherwise(value)


def upsert(target: DataFrame, candidates: DataFrame, *, keys: list[str], tracked: list[str],
           id_col: str, run_ts: datetime, stamp_col: str = "load_dttm",
           buckets: int = ID_BUCKETS, what: str = "target",
           existing_ids: DataFrame | None = None, null_safe: bool = False,
           strict_new_keys: bool = False) -> DataFrame:
    """Merge distinct ``candidates`` into ``target`` and return the new table.

    * A target row matches a candidate when every key column is equal and
      non-NULL.
    * A matched row takes each ``tracked`` value from the candidate only when
      both values are non-NULL and differ; its stamp becomes ``run_ts`` when
      any tracked column changed.
    * A target row matching two or more candidates fails the job (the error is
      raised inside the plan, so nothing downstream is written).
    * Candidates matching nothing are inserted with new ids and ``run_ts``;
      several candidates of one new key are all inserted.
    * Target rows without candidates are kept unchanged.

    ``candidates`` must hold the key and tracked columns plus any other
    target columns to insert; it is expected to be distinct already. New ids
    start above the largest id of ``existing_ids`` (default: ``target``).

    Options: ``null_safe`` makes NULL keys match NULL keys and counts a
    change to or from NULL as a change; ``strict_new_keys`` also fails when
    a new key has several candidates instead of inserting them all.
    """
    columns = target.columns
    payload = [c for c in columns if c not in (id_col, stamp_col)]
    cand = candidates.select(*[F.col(c).alias(_NEW + c) for c in payload])
    new_keys = [_NEW + k for k in keys]
    if not null_safe:
        target = _spread_null_keys(target, keys, [id_col])
        cand = _spread_null_keys(cand, new_keys, cand.columns)
    together = new_keys if null_safe else [*new_keys, _SPREAD]
    cand = (cand.withColumn("_matched", F.lit(True))
            .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*together))))
    # Existing rows: every target row once, or once per matching candidate.
    joined = target.join(cand, _key_condition(target, cand, keys, null_safe), "left")

    matched = F.col("_matched").isNotNull()

    def differs(old: Column, new: Column) -> Column:
        return ~old.eqNullSafe(new) if null_safe else value_changed(old, new)

    changed = F.lit(False)
    for c in tracked:
        changed = changed | differs(F.col(c), F.col(_NEW + c))

    kept = joined.select(*[
        _guard(matched, F.col("_n"), F.col(id_col), what, {k: F.col(k) for k in keys}).alias(id_col)
        if c == id_col else
        F.when(matched & changed, F.lit(run_ts)).otherwise(F.col(c)).alias(c) if c == stamp_col else
        F.when(matched & differs(F.col(c), F.col(_NEW + c)), F.col(_NEW + c)).otherwise(F.col(c)).alias(c)
        if c in tracked else F.col(c)
        for c in columns])

    # New rows: candidates whose key matches no target row; only the target's
    # key columns are read for this.
    target_keys = target.select(*keys, *([] if null_safe else [_SPREAD]))
    fresh = cand.join(target_keys, _key_condition(target_keys, cand, keys, null_safe), "left_anti")
    fresh = fresh.select(*[F.col(_NEW + c).alias(c) for c in payload], *(["_n"] if strict_new_keys else []))
    numbered = assign_surrogate_ids(fresh, target if existing_ids is None else existing_ids,
                                    id_col, payload, buckets)
    if strict_new_keys:
        # The guard wraps a column that is written, so it cannot be pruned. It comes after the
        # numbering, whose shuffle is read twice and would report the error twice.
        one_key = F.lit(True)  # NULL keys are only equal where ``null_safe`` says so
        for k in [] if null_safe else keys:
            one_key = one_key & F.col(k).isNotNull()
        first = payload[0]
        numbered = numbered.withColumn(first, _guard(one_key, F.col("_n"), F.col(first), what,
                                                     {k: F.col(k) for k in keys}))
    inserted = numbered.select(*[
        F.lit(run_ts).cast("timestamp").alias(c) if c == stamp_col else F.col(c) for c in columns])
    return kept.unionByName(inserted)


def _key_condition(target: DataFrame, cand: DataFrame, keys: list[str],
                   null_safe: bool = False) -> Column:
    cond = None
    for k in keys:
        term = target[k].eqNullSafe(cand[_NEW + k]) if null_safe else target[k] == cand[_NEW + k]
        cond = term if cond is None else cond & term
    return cond if null_safe else cond & (target[_SPREAD] == cand[_SPREAD])


def _spread_null_keys(df: DataFrame, keys: list[str], by: list[str]) -> DataFrame:
    """Add a column that is 0 for whole keys and differs between rows with a NULL in their key.

    Such rows match nothing, but would all meet in one task where a join or a
    window deals rows out by their keys alone.
    """
    whole = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    return df.withColumn(_SPREAD, F.when(whole, F.lit(0).cast("long")).otherwise(F.xxhash64(*by)))


def new_rows(target: DataFrame, candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Candidates that match no target row (a NULL key never matches)."""
    cond = None
    for k in keys:
        term = candidates[k] == target[k]
        cond = term if cond is None else cond & term
    return candidates.join(target, cond, "left_anti")


def matched_pairs(target: DataFrame, candidates: DataFrame, keys: list[str],
                  prefix: str = "new_") -> DataFrame:
    """Every (target row, candidate) pair with equal non-NULL keys; candidate
    columns are prefixed."""
    cand = candidates.select(*[F.col(c).alias(prefix + c) for c in candidates.columns])
    cond = None
    for k in keys:
        term = target[k] == cand[prefix + k]
        cond = term if cond is None else cond & term
    return target.join(cand, cond, "inner")


def merge_conflicts(target: DataFrame, candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Non-NULL keys shared by two or more candidates, with ``in_target`` true
    when a target row has that key (the merge would then be ambiguous)."""
    non_null = None
    for k in keys:
        term = F.col(k).isNotNull()
        non_null = term if non_null is None else non_null & term
    shared = (candidates.where(non_null).groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("candidates")).where(F.col("candidates") > 1))
    present = target.select(*keys).where(non_null).distinct().withColumn("in_target", F.lit(True))
    return (shared.join(present, keys, "left")
            .withColumn("in_target", F.coalesce(F.col("in_target"), F.lit(False))))


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """A multi-column ``UPDATE``: every assignment reads the old row.

    All new values are computed in one projection, so an assignment never
    sees another assignment's result. Rows where ``condition`` is false or
    NULL are unchanged.
    """
    return df.withColumns({c: F.when(condition, e).otherwise(F.col(c))
                           for c, e in assignments.items()})


def append_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``INSERT ... VALUES`` with a column list: columns the rows lack are NULL,
    values are cast to the table's types."""
    schema = table.schema
    aligned = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in rows.columns
                            else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    return table.unionByName(aligned)


def append_with_next_id(table: DataFrame, values: Mapping[str, object],
                        id_cols: list[str]) -> DataFrame:
    """Append one row whose ``id_cols`` are each the column maximum plus 1
    (1 when the table is empty or all NULL); other values are cast to the
    column types."""
    spark = table.sparkSession
    schema = table.schema
    def next_id(c: str) -> Column:
        return table.agg((F.coalesce(F.max(c), F.lit(0)) + 1).cast(schema[c].dataType)).scalar()

    row = spark.range(1).select(*[
        next_id(f.name).alias(f.name) if f.name in id_cols
        else lit_like(values.get(f.name), f.dataType).alias(f.name) for f in schema.fields])
    return table.unionByName(row)
