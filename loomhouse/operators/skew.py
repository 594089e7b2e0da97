"""Equi-joins for keys that may hold a large share of all rows.

A craftsman can own a third of all orders. In a sort-merge join on the
craftsman all of those rows meet in one task. A salted join spreads them: a
sketch of the large side's keys, a subquery of the same plan, finds the few
that fill more than one task's share. Rows of such a key get a salt, from a
hash of their own columns (so a retried task sends every row to the same
place), and its rows on the small side are repeated once per salt value. Every
large-side row still meets exactly one copy of each matching row, so the
result is that of a plain join, and other keys are not copied.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The sketch reports this many keys. Any other has a share below one in HOT_KEYS + 1,
# which adaptive execution can split.
HOT_KEYS = 32
_TRACKED = 1024
# A stream's keys can't be counted ahead, so all of them are spread over this many tasks.
STREAM_SALTS = 16
SALT = "_salt"


def hot_key_splits(rows: DataFrame, key: Column, tasks: int) -> Column:
    """A map from each hot ``key`` (a 64-bit hash) to how many tasks its rows fill."""
    top = rows.select(key.alias("k")).agg(
        F.expr(f"approx_top_k(k, {HOT_KEYS}, {_TRACKED})").alias("top"), F.count(F.lit(1)).alias("n"))
    return top.select(F.expr(
        f"map_from_entries(transform(filter(top, x -> x.count * {tasks} > n), "
        f"x -> struct(x.item, cast(ceil(x.count * {tasks} / n) as int))))")).scalar()


def salted_join(big: DataFrame, small: DataFrame, on: list[str] | Mapping[str, str], how: str = "inner", *,
                salt_by: list[str], null_safe: bool = False, tasks: int | None = None) -> DataFrame:
    """``big.join(small, on, how)`` with the rows of hot keys spread over several tasks.

    ``on`` lists shared columns, or maps columns of ``big`` to those of ``small``
    (``null_safe``: NULL matches NULL). ``how`` is one of inner, left, left_semi
    or left_anti (joins that keep or drop large-side rows; the small side is only
    matched). ``salt_by`` names the columns of ``big`` that tell a key's rows
    apart. ``tasks`` is what all rows are spread over, by default the number of
    shuffle partitions.
    """
    pairs = dict(on) if isinstance(on, Mapping) else {c: c for c in on}
    big_key, small_key = (F.xxhash64(*[side[c] for c in columns]) for side, columns in ((big, pairs), (small, pairs.values())))
    if big.isStreaming:
        big_splits = small_splits = F.lit(STREAM_SALTS)
    else:
        splits = hot_key_splits(big, big_key, tasks or int(big.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        big_splits, small_splits = F.coalesce(splits[big_key], F.lit(1)), F.coalesce(splits[small_key], F.lit(1))
    b = big.withColumn(SALT, F.pmod(F.xxhash64(*salt_by), big_splits).cast("int"))
    s = small.withColumn(SALT, F.explode(F.sequence(F.lit(0), small_splits - 1)))
    if not isinstance(on, Mapping):
        return b.join(s, [*on, SALT], how).drop(SALT)
    equal = [b[x].eqNullSafe(s[y]) if null_safe else b[x] == s[y] for x, y in pairs.items()]
    return b.join(s, reduce(Column.__and__, equal) & (b[SALT] == s[SALT]), how).drop(s[SALT]).drop(SALT)
