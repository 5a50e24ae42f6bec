"""From raw documents to packed training sequences.

Each stage works on all that the one before has kept. ``run`` writes every stage's documents to the shared
folder before the next one starts, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import mixing, near_dedup, packing, quality, repeats
from ledgerline.llm.storage import read_table, saved


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that break a quality rule or come from a host that mostly does."""
    return quality.kept_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves one document of each group of near duplicates."""
    return near_dedup.one_of_each(docs)


def long_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of over 50 words that occur elsewhere too out of the texts."""
    return repeats.remaining_documents(docs, window=250, least_words=50)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes and repeats documents so that the sources have their target weights."""
    return mixing.mixed(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenizes the documents and cuts them into sequences that need no padding."""
    return packing.packed(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("long repeats", long_repeats),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
