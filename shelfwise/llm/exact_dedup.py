"""Exact duplicates by deterministic block naming.

Each text is cut into blocks of a fixed length.  The distinct blocks of the
whole corpus are sorted and numbered, so equal blocks, and no others, have the
same integer name.  Adjacent names are then paired and the distinct pairs
numbered in the same way, until every document has a single name.  Two documents
have the same name after the same number of levels exactly when their texts are
equal: names number contents, so there are no collisions.

Only the first level handles text.  It moves every distinct block through one
shuffle, where copies collapse before they are sent, and proves on the way that
the 128-bit fingerprints of this corpus's blocks are distinct; after that the
fingerprint stands for the block.  Should two blocks ever share a fingerprint,
the level is repeated with another seed.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import keep_rows, single_spaced, stored

BLOCK_CHARS = 4096


def _fingerprint(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("a"),
                    F.xxhash64(F.lit(2 * seed + 1), block).alias("b"))


def _numbered(keys: DataFrame, *by: str) -> DataFrame:
    """Distinct ``keys`` with an integer ``name`` that follows their sort order."""
    return stored(keys.repartitionByRange(*by).sortWithinPartitions(*by)
                  .withColumn("name", F.monotonically_increasing_id()), "block-names")


def _text_key(text: Column) -> Column:
    return F.unhex(F.sha2(single_spaced(text), 256))


def _first_level(docs: DataFrame, block_chars: int) -> tuple[DataFrame, DataFrame]:
    """Documents with their block fingerprints, and the names of these."""
    text = single_spaced(F.col("text"))
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    rows = (docs.select("doc_id", text.alias("text"))
            .withColumn("blocks", F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(cut)))
    for seed in count():
        blocks = rows.select(F.explode("blocks").alias("block")) \
            .select("block", _fingerprint(F.col("block"), seed).alias("f")).distinct()
        names = _numbered(blocks.groupBy("f").agg(F.count(F.lit(1)).alias("blocks")), "f")
        if names.where("blocks > 1").isEmpty():
            break
    marked = rows.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.unhex(F.sha2("text", 256)).alias("text_key"),
        F.transform("blocks", lambda b: _fingerprint(b, seed)).alias("parts"))
    return stored(marked, "block-documents"), names


def name_documents(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its text's identity.

    Returns ``row`` (a number for the row), ``doc_id``, ``text_key`` (SHA-256 of
    the single-spaced text), ``level`` and ``name``; equal (``level``, ``name``)
    means equal single-spaced texts.  Null texts count as empty, null and repeated
    ids keep their rows, other columns are ignored, and no rows give no rows.
    """
    marked, names = _first_level(docs, block_chars)
    parts = marked.select("row", F.posexplode("parts").alias("at", "f"))
    current = stored(parts.join(names, "f").select("row", "at", "name"), "block-level")
    done = []
    for level in count():
        lengths = current.groupBy("row").agg(F.max("at").alias("last"), F.min("name").alias("name"))
        done.append(lengths.where("last = 0").select("row", F.lit(level).alias("level"), "name"))
        longer = current.join(lengths.where("last > 0").select("row"), "row", "left_semi")
        pairs = stored(
            longer.groupBy("row", F.expr("at div 2").alias("at"))
            .agg(F.max(F.expr("if(at % 2 = 0, name, null)")).alias("left"),
                 # Names are not negative, so -1 marks a last name without a partner.
                 F.coalesce(F.max(F.expr("if(at % 2 = 1, name, null)")), F.lit(-1)).alias("right")),
            "block-pairs")
        if pairs.isEmpty():
            break
        named = _numbered(pairs.select("left", "right").distinct(), "left", "right")
        current = stored(pairs.join(named, ["left", "right"]).select("row", "at", "name"), "block-level")
    identity = done[0]
    for more in done[1:]:
        identity = identity.unionByName(more)
    return marked.select("row", "doc_id", "text_key").join(identity, "row")


def exact_groups(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Columns: ``doc_id``, ``keep_id`` (the id of the row that stays, the smallest
    of the group; null ids come last), ``group_size``, ``kept`` and
    ``text_sha256``.  If rows repeat the smallest id, exactly one of them stays.
    """
    named = stored(name_documents(docs, block_chars), "block-identities")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    groups = stored(named.groupBy("level", "name")
                    .agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
                    .where("group_size > 1"), "block-groups")
    size = F.coalesce("group_size", F.lit(1).cast("long"))
    return named.join(groups, ["level", "name"], "left").select(
        "doc_id", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        size.alias("group_size"), F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("text_key")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    groups = stored(exact_groups(docs, block_chars), "exact-groups")
    key = F.unhex("text_sha256")
    kept = groups.where("kept").select("doc_id", key.alias("key"))
    copies = groups.where("doc_id <=> keep_id").groupBy("doc_id", key.alias("key")) \
        .agg(F.count(F.lit(1)).alias("copies"))
    counted = kept.alias("k").join(copies.alias("c"), F.expr("k.key = c.key and k.doc_id <=> c.doc_id")) \
        .select("k.doc_id", "k.key", "copies")
    return keep_rows(docs, stored(counted, "exact-kept"), _text_key(F.col("text")))
