"""Schema-first readers for the six source tables and the warehouse tables.

A table named ``t`` lives at ``{base}/t.parquet`` (a file or a directory of
part files). Readers always pass the explicit schema from
:mod:`loomhouse.schemas`, so Parquet footers are not sampled for inference and
column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loomhouse.schemas import ALL_SCHEMAS, SOURCE_SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one Parquet table with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Lazy access to named tables: each name maps to a path or a DataFrame.

    ``Tables.at(spark, base)`` resolves every known table under one folder;
    ``with_frames`` overrides single tables with DataFrames already in hand
    (for example a freshly loaded dimension), which is how later stages of a
    load read the output of earlier ones without touching the stored copy.
    """

    def __init__(self, spark: SparkSession, paths: Mapping[str, str],
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.paths = dict(paths)
        self.frames = dict(frames or {})

    @classmethod
    def at(cls, spark: SparkSession, base: str) -> Tables:
        return cls(spark, {name: table_path(base, name) for name in ALL_SCHEMAS})

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        return read_table(self.spark, self.paths[name], ALL_SCHEMAS[name])

    def with_frames(self, **frames: DataFrame) -> Tables:
        return Tables(self.spark, self.paths, {**self.frames, **frames})

    def with_paths(self, **paths: str) -> Tables:
        frames = {k: v for k, v in self.frames.items() if k not in paths}
        return Tables(self.spark, {**self.paths, **paths}, frames)


# Sources that are exported again at a later date, as ``<table>_later``. The
# persons of source 3 have one export, which belongs to both dates.
EXPORTED_LATER = ["craft_market_wide", "craft_market_masters_products",
                  "craft_market_orders_customers", "craft_market_orders"]


def later_tables(spark: SparkSession, base: str) -> Tables:
    """The tables under ``base`` with the sources as they stood at the later date."""
    return Tables.at(spark, base).with_paths(**{t: table_path(base, f"{t}_later") for t in EXPORTED_LATER})


def read_wide_source(tables: Tables) -> DataFrame:
    """Source 1: the one-table source."""
    return tables["craft_market_wide"]


def read_split_source(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Source 2: (catalogue, orders)."""
    return tables["craft_market_masters_products"], tables["craft_market_orders_customers"]


def read_normalized_source(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Source 3: (craftsmen, customers, orders)."""
    return (tables["craft_market_craftsmans"], tables["craft_market_customers"],
            tables["craft_market_orders"])


def import_files(spark: SparkSession, path: str, schema: StructType, *,
                 keep_ids: bool = True, sep: str = ",") -> DataFrame:
    """Bulk-load delimited source files with a header into a source schema.

    The first column of every source is its row id. With ``keep_ids`` the
    file's ids are kept, which is required for tables whose ids other tables
    refer to (source 3 persons, the source 2 catalogue). Without it the file's
    first column is skipped and ids are generated from the row content, stable
    across runs and partitionings (see
    :func:`loomhouse.operators.merge.assign_surrogate_ids`).

    Files follow RFC 4180: values may be quoted and then hold separators, line
    breaks and doubled quotes; backslashes are plain characters. Nothing
    between two separators is NULL, a pair of quotes is an empty text. A large
    file is read by many tasks (see :mod:`loomhouse.sources.records`).
    """
    from loomhouse.sources.records import read_records

    # Spark takes texts equal to ``nullValue`` for NULL, quoted ones too; this one has characters that are none.
    options = {"sep": sep, "mode": "FAILFAST", "multiLine": "true", "quote": '"', "escape": '"', "nullValue": "\uffff\ufffe"}
    # Taken out by ``inline``, so that a record is parsed once and not again for each of its columns.
    df = read_records(spark, path).select(F.inline(F.array(F.from_csv("record", schema.toDDL(), options))))
    if keep_ids:
        return df
    from loomhouse.operators.merge import assign_surrogate_ids

    id_col = schema.fieldNames()[0]
    rest = [c for c in schema.fieldNames() if c != id_col]
    body = df.drop(id_col)
    empty = spark.createDataFrame([], schema)
    with_ids = assign_surrogate_ids(body, empty, id_col, rest)
    return with_ids.select(*[F.col(c) for c in schema.fieldNames()])


# Nothing refers to the ids of these tables, so an import numbers their rows anew.
ORDER_TABLES = ["craft_market_wide", "craft_market_orders_customers", "craft_market_orders"]


def import_sources(spark: SparkSession, files: Mapping[str, str], out: str, sep: str = ",") -> Tables:
    """Import delimited files of the source tables and write them as Parquet under ``out``.

    ``files`` maps each source table to a file, a folder or a pattern. Orders
    get new ids; the catalogue and the persons keep theirs, because orders
    refer to them. ``out`` is a new folder, ready for a load.
    """
    for name, path in files.items():
        imported = import_files(spark, path, SOURCE_SCHEMAS[name], keep_ids=name not in ORDER_TABLES, sep=sep)
        imported.write.parquet(table_path(out, name))
    return Tables.at(spark, out)
