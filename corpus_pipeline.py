"""Turns a table of raw documents into packed training sequences.

Each stage reads the documents its predecessor kept and changed. ``run``
writes every stage's result to the shared folder before the next one starts, so a
lost executor never costs more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.llm import jaccard_join, packing, phrase_dedup, quality_rules, secret_scan
from loomhouse.llm.text import read_documents
from loomhouse.sources.store import materialize

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80


def _with_text(docs: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The given columns of ``docs``, with a new text and its length."""
    changed = docs.withColumn("text", text)
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast("long"))
    return changed.select(*columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejected documents go; the others lose the lines that fail."""
    return _with_text(quality_rules.judge_documents(docs).where("kept"), docs.columns, F.col("clean_text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones stays."""
    return jaccard_join.keep_one_of_each(docs, SHINGLE_WORDS, SIMILAR_PERCENT)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages that still occur more than once are cut out of every document."""
    return _with_text(phrase_dedup.remove_repeated_phrases(docs), docs.columns, F.col("kept_text"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets are replaced by a mark."""
    return _with_text(secret_scan.scan_secrets(docs), docs.columns, F.col("masked_text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all training sequences, with their token ids."""
    return packing.packed_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
