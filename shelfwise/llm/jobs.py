"""Ready-to-run corpus jobs over a folder of text tables; each takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.common import table
from shelfwise.llm.credentials import secret_spans
from shelfwise.llm.exact_dedup import exact_groups
from shelfwise.llm.lattice_links import vector_links
from shelfwise.llm.mixing import mixing_rates
from shelfwise.llm.near_dedup import near_groups
from shelfwise.llm.page_text import main_texts
from shelfwise.llm.quality_model import quality_verdicts
from shelfwise.llm.shuffled_shards import shard_digests
from shelfwise.llm.trie_bpe import encoded_documents


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    return exact_groups(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its component of texts that share 85 % of their three-word shingles."""
    return near_groups(table(spark, folder, "documents"), shingle=3, percent=85).drop("text_key")


def byte_vocabulary(tokenizer_dir: str | None = None) -> str:
    """The byte-level vocabulary in the folder of tokenizers (default: ``TOKENIZER_DIR``)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text they decode to."""
    return encoded_documents(table(spark, folder, "documents"), byte_vocabulary(tokenizer_dir))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's perplexity and whether it is within the limit of its language."""
    return quality_verdicts(table(spark, folder, "documents"), table(spark, folder, "labels"))


def domain_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's domain probabilities and the rate at which it enters the target mix."""
    return mixing_rates(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts, a digest of the strong matches, and all spans."""
    return secret_spans(table(spark, folder, "documents"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's near-duplicates by cosine, and its component."""
    return vector_links(table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's main text."""
    return main_texts(table(spark, folder, "pages"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in sixteen shuffled shards of equal row counts."""
    return shard_digests(table(spark, folder, "documents"))
