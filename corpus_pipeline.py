"""A corpus prepared for training: bad, repeated and near-duplicate text removed, then packed.

Every stage takes the documents that the one before kept, and all but the last
return documents with the same columns.  The last returns where each piece of
text goes in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerflow.llm import line_dedup, packing, quality, repeats, simhash
from layerflow.llm.queries import BYTE_BPE
from layerflow.llm.staging import staged, tokenizer_file
from layerflow.sources.tables import load_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good_documents(docs, load_table(spark, folder, "labels"))


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that repeat an earlier one."""
    return line_dedup.remove_repeated_lines(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document has."""
    return repeats.remove_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place what is left in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file(BYTE_BPE))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_lines),
    ("near duplicates", drop_copies),
    ("repeated passages", drop_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``; each one's result is stored before the next."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
