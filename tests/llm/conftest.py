import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table; columns named like results must not get in the way."""
    schema = StructType([StructField("doc_id", LongType()), StructField("text", StringType()),
                         StructField("kept", StringType()), StructField("spans", StringType())])
    return lambda rows: spark.createDataFrame([(i, t, "x", "y") for i, t in rows], schema)


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls, blanks, repeated rows and ids, copies, near copies and shared passages."""
    passage = " ".join(WORDS[:60])
    base = " ".join(WORDS[100:260])
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, base), (6, base), (6, base), (7, base.replace("w150", "other")),
            (8, f"É begin\n{passage} end one"), (9, f"Another start {passage}  more\nlines"), (10, passage + " " + passage),
            (11, " ".join(WORDS[300:340]) + "."), (12, "ONE"), (None, "no id here"), (13, "x" * 700), (14, "日本 " * 90)]
