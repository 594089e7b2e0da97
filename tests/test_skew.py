"""Salted joins give the plain join's result, with one key holding most rows."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from loomhouse.operators.skew import SALT, hot_key_splits, salted_join


@pytest.fixture
def big(spark):
    """Key 17 has most rows, and a third have no key."""
    return spark.range(5000).select(F.col("id").alias("row"),
                                    F.when(F.col("id") % 3 == 0, F.lit(None))
                                    .when(F.col("id") < 3500, F.lit(17)).otherwise(F.col("id") % 50)
                                    .cast("bigint").alias("k"))


def counted(df, columns):
    return collections.Counter(map(tuple, df.select(*columns).collect()))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_equals_plain_join(spark, big, how, null_safe):
    small = spark.createDataFrame([(17, "hot"), (1, "a"), (1, "a2"), (2, "b"), (None, "null")], "k2 bigint, v string")
    plain = big.join(small, big["k"].eqNullSafe(small["k2"]) if null_safe else big["k"] == small["k2"], how)
    salted = salted_join(big, small, {"k": "k2"}, how, salt_by=["row"], null_safe=null_safe, tasks=8)
    assert salted.columns == plain.columns
    assert counted(salted, plain.columns) == counted(plain, plain.columns)
    if not null_safe:
        named = small.withColumnRenamed("k2", "k")
        plain, salted = big.join(named, "k", how), salted_join(big, named, ["k"], how, salt_by=["row"], tasks=8)
        assert counted(salted, plain.columns) == counted(plain, plain.columns)


def test_only_hot_keys_are_split(spark, big):
    splits = spark.range(1).select(hot_key_splits(big, F.xxhash64("k"), 100).alias("s")).first().s
    counts = {r.h: r.n for r in big.groupBy(F.xxhash64("k").alias("h")).agg(F.count("*").alias("n")).collect()}
    # Two keys fill more than one of 100 tasks.
    assert splits == {h: math.ceil(n / 50) for h, n in counts.items() if n > 50} and len(splits) == 2


def test_empty_sides(spark, big):
    small = big.limit(0).select("k", F.lit("x").alias("v"))
    assert salted_join(big, small, ["k"], "left", salt_by=["row"]).count() == 5000
    assert salted_join(big.limit(0), small, ["k"], salt_by=["row"]).count() == 0
    assert SALT not in salted_join(big, small, ["k"], salt_by=["row"]).columns
