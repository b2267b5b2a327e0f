"""Turns raw documents into encoded training text, stage by stage.

Each stage takes ``(spark, docs, folder)``, works on all documents that the stage
before it left, and returns a DataFrame; ``folder`` holds the other tables.  ``run``
writes what a stage returns as Parquet and hands it, read back, to the next, so
a lost executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.common import stored, table
from shelfwise.llm.exact_dedup import drop_exact_copies
from shelfwise.llm.jobs import byte_vocabulary
from shelfwise.llm.mixing import mixed
from shelfwise.llm.near_dedup import drop_near_copies
from shelfwise.llm.quality_model import drop_poor_texts
from shelfwise.llm.trie_bpe import encoded_documents


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the language model finds as likely as trusted texts."""
    return drop_poor_texts(docs, table(spark, folder, "labels"))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_copies(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target mix of domains takes them."""
    return mixed(docs, table(spark, folder, "labels"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, with digests to verify them."""
    return encoded_documents(docs, byte_vocabulary(), with_ids=True)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", keep_one_exact_copy),
    ("near dedup", keep_one_near_copy),
    ("domain mix", mix_domains),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
