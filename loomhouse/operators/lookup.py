"""Surrogate-key lookups: equality joins from source attributes to a dimension."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomhouse.operators.skew import salted_join


def lookup(df: DataFrame, dim: DataFrame, on: Mapping[str, str], id_col: str, as_col: str,
           *, dim_filter: Column | None = None, how: str = "inner",
           salt_by: list[str] | None = None, null_safe: bool = False) -> DataFrame:
    """Attach ``dim[id_col]`` as ``as_col`` where every ``df[a] == dim[b]``
    for ``on = {a: b}``.

    Equality is exact and a NULL on either side never matches, so with
    ``how='inner'`` such rows drop out (``null_safe`` lets NULL match NULL); a row matching several dimension rows
    appears once per match. Only the id and join columns of the dimension are
    read, so the scan is pruned to them. The join strategy is left to the
    optimizer: adaptive execution broadcasts a dimension whose measured size
    is under the broadcast threshold and otherwise splits skewed partitions
    of a sort-merge join. ``salt_by`` also spreads hot keys explicitly (see
    :mod:`loomhouse.operators.skew`), such as a craftsman who may own a large
    share of all rows; it names the columns that tell a key's rows apart.
    """
    side = dim if dim_filter is None else dim.where(dim_filter)
    renamed = {a: f"_lk_{as_col}_{i}" for i, a in enumerate(on)}
    side = side.select(F.col(id_col).alias(as_col), *[F.col(b).alias(renamed[a]) for a, b in on.items()])
    if salt_by:
        joined = salted_join(df, side, renamed, how, salt_by=salt_by, null_safe=null_safe)
    else:
        equal = [df[a].eqNullSafe(side[b]) if null_safe else df[a] == side[b] for a, b in renamed.items()]
        joined = df.join(side, reduce(Column.__and__, equal), how)
    return joined.drop(*renamed.values())
