"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles.  Each set gets 192 minima of random
hash functions.  Groups of six minima form 32 band keys, which name the candidates; of each
minimum only four bits are kept, packed into twelve integers, and the share of
equal four-bit values, corrected for the values that agree by chance, estimates the Jaccard
similarity of a candidate pair.  Pairs that the estimate cannot rule out are
confirmed on the full shingle sets.

Texts with the same words form one node.  Nodes that share band keys, directly or
through others, form a family; all links lie within families.  A group of
thousands of near copies has millions of linked pairs, but its component needs only
a chain of links.  So a family is split into chunks of bounded size, its nodes
stream past each chunk, and a node is compared with the parts of a chunk that are
not known to be connected, until it links with each part or all estimates are used up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import keep_rows, stored
from shelfwise.llm.components import components

BANDS, ROWS, BITS = 32, 6, 4
HASHES = BANDS * ROWS
LANES = HASHES // 64
#: An estimate this far below the threshold is four standard errors away.
SLACK = 0.11
#: How many nodes, and shingles together, a task holds at once.
CHUNK_NODES, CHUNK_SHINGLES = 2_000, 4_000_000
SKETCH = "doc_id long, text_key binary, words_key binary, n_shingles long, bands array<long>, bits array<long>"


def _words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers after which every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Sketcher:
    """Turns texts into word hashes, shingle hashes, band keys and packed bits."""

    def __init__(self, shingle: int):
        draw = np.random.default_rng(20_260_101)
        self.factor = draw.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.shift = draw.integers(0, 2**32, HASHES, dtype=np.uint32)
        self.place = draw.integers(1, 2**63, shingle, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.sign = draw.integers(1, 2**63, 256, dtype=np.uint64)
        self.base = int(draw.integers(1, 2**62)) * 2 + 1
        self.shingle = shingle
        self.powers = self.inverse = np.ones(1, dtype=np.uint64)

    def words(self, text: str | None) -> np.ndarray:
        """A 64-bit hash of each word: a polynomial in its bytes, from running sums over the text."""
        units = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower() + b" ", dtype=np.uint8)
        if len(self.powers) < len(units):
            many = np.full(2 * len(units), self.base, dtype=np.uint64)
            back = np.full(2 * len(units), pow(self.base, -1, 2**64), dtype=np.uint64)
            many[0] = back[0] = 1
            self.powers, self.inverse = np.cumprod(many), np.cumprod(back)
        blank = (units == 32) | ((units >= 9) & (units <= 13))
        edges = np.flatnonzero(np.diff(blank, prepend=True))  # starts and ends of words in turn
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.sign[units] * self.powers[:len(units)])])
        return _mixed((sums[edges[1::2]] - sums[edges[::2]]) * self.inverse[edges[::2]])

    def shingles(self, words: np.ndarray) -> np.ndarray:
        n = max(1, len(words) - self.shingle + 1)
        total = np.zeros(n, dtype=np.uint64)
        for i, factor in enumerate(self.place[:len(words)]):
            total += words[i:i + n] * factor
        total = np.sort(_mixed(total))
        return total[np.diff(total, prepend=~total[:1]) != 0]

    def sketch(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        high = (shingles >> np.uint64(32)).astype(np.uint32)
        low = np.full(HASHES, np.iinfo(np.uint32).max)
        for start in range(0, len(high), 256):  # small enough for a processor's cache
            part = high[start:start + 256, None] * self.factor
            part += self.shift
            np.minimum(low, part.min(axis=0), out=low)
        low = _mixed(low.astype(np.uint64))
        keys = np.arange(BANDS, dtype=np.uint64)
        for column in low.reshape(BANDS, ROWS).T:
            keys = _mixed(keys ^ column)
        planes = [np.packbits(((low >> np.uint64(i)) & np.uint64(1)).astype(np.uint8)) for i in range(BITS)]
        return keys.view(np.int64), np.concatenate(planes).view(np.int64)


def _sketches(docs: DataFrame, shingle: int) -> DataFrame:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with np.errstate(over="ignore"):
            sketcher = _Sketcher(shingle)
            for frame in frames:
                rows = []
                for text in frame["text"]:
                    words = sketcher.words(text)
                    keys = (hashlib.md5((text or "").encode("utf-8", "surrogatepass")).digest(),
                            hashlib.md5(words.tobytes()).digest())
                    if len(words):
                        shingles = sketcher.shingles(words)
                        rows.append((*keys, len(shingles), *sketcher.sketch(shingles)))
                    else:
                        rows.append((*keys, 0, None, None))
                out = pd.DataFrame(rows, columns=["text_key", "words_key", "n_shingles", "bands", "bits"])
                out.insert(0, "doc_id", frame["doc_id"].array)
                yield out

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, SKETCH)


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _estimates(bits: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard similarities of one node with others, from the packed bits of their minima."""
    differ = np.bitwise_or.reduce((others ^ bits).reshape(-1, BITS, LANES), axis=1)
    equal = 1 - np.bitwise_count(differ.view(np.uint64)).sum(axis=1) / HASHES
    chance = 2.0 ** -BITS
    return (equal - chance) / (1 - chance)


class _Chunk:
    """The nodes that a task holds, with the parts of them that are connected so far."""

    def __init__(self):
        self.ids = self.parts = np.empty(0, dtype=np.int64)
        self.bits = np.empty((0, BITS * LANES), dtype=np.int64)
        self.sets: list[np.ndarray] = []

    def add(self, ids: np.ndarray, bits: np.ndarray, sets: list[np.ndarray]) -> None:
        self.ids = np.concatenate([self.ids, ids])
        self.parts = np.arange(len(self.ids))
        self.bits = np.concatenate([self.bits, bits])
        self.sets += sets

    def links(self, node: int, bits: np.ndarray, shingles: np.ndarray, percent: int) -> list[int]:
        """A smaller node that ``node`` is linked with from each part that has one."""
        similar = _estimates(bits, self.bits)
        likely = np.flatnonzero((similar >= percent / 100 - SLACK) & (self.ids < node))
        found: dict[int, int] = {}
        for i in likely[np.argsort(-similar[likely])]:
            if self.parts[i] not in found:
                both = len(np.intersect1d(shingles, self.sets[i], assume_unique=True))
                if 100 * both >= percent * (len(shingles) + len(self.sets[i]) - both):
                    found[self.parts[i]] = int(self.ids[i])
        if found:
            own = self.parts[self.ids == node]
            self.parts[np.isin(self.parts, [*found, *own])] = min([*found, *own])
        return list(found.values())


def _link_nodes(nodes: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``node`` and ``label`` of the components of similar nodes."""
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select("band", "first"), "near-bands")
    meetings = stored(banded.join(shared, "band").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct(),
                      "near-meetings")
    families = components(meetings).withColumnRenamed("label", "family")
    able = stored(nodes.select("node", "doc_id", "text_key", "n_shingles", "bits").join(families, "node"), "near-candidates")
    texts = docs.select(F.col("doc_id").alias("id"), "text") \
        .join(able.select("node", "doc_id", "text_key"), F.expr("id <=> doc_id")) \
        .where(_text_key(F.col("text")) == F.col("text_key")).select("node", "text")
    texts = stored(texts.dropDuplicates(["node"]), "near-texts")
    sizes = able.groupBy("family").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / CHUNK_NODES, F.sum("n_shingles") / CHUNK_SHINGLES)).cast("int").alias("chunks"))
    placed = able.select("node", "family", "bits").join(stored(sizes, "near-families"), "family")
    held = placed.select("family", F.expr("int(pmod(xxhash64(node), chunks))").alias("chunk"), F.lit(False).alias("passing"),
                         "node", "bits")
    passing = placed.select("family", F.explode(F.expr("sequence(0, chunks - 1)")).alias("chunk"),
                            F.lit(True).alias("passing"), "node", "bits")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with np.errstate(over="ignore"):
            sketcher = _Sketcher(shingle)
            current, chunk = None, _Chunk()
            for frame in frames:
                links = []
                for key, rows in frame.groupby(["family", "chunk", "passing"], sort=False):
                    if key[:2] != current:
                        current, chunk = key[:2], _Chunk()
                    ids, bits = rows["node"].to_numpy(), np.stack(rows["bits"].to_numpy())
                    sets = [sketcher.shingles(sketcher.words(text)) for text in rows["text"]]
                    if key[2]:
                        links += [(node, other) for node, b, s in zip(ids, bits, sets)
                                  for other in chunk.links(node, b, s, percent)]
                    else:
                        chunk.add(ids, bits, sets)
                yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    together = held.union(passing).join(texts, "node").repartition("family", "chunk") \
        .sortWithinPartitions("family", "chunk", "passing")
    return components(together.mapInPandas(run, "a long, b long"))


def near_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with its component of near-duplicates.

    Two documents are linked if their sets of ``shingle``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths.  Texts with fewer words
    are one shingle; texts without words (null, empty, blank) link with nothing.

    Columns: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable
    by links; the id itself for a document without links), ``kept`` (whether the
    id is that smallest id) and ``text_key`` (MD5 of the text).  Repeated rows each get their row,
    rows with a null id have the smallest other id of their component or null.
    """
    marked = stored(_sketches(docs, shingle), "near-sketches")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")
    nodes = stored(marked.where("n_shingles > 0").groupBy("words_key")
                   .agg(first, *(F.first(c).alias(c) for c in ("n_shingles", "bands", "bits")))
                   .select("words_key", "first.doc_id", "first.text_key", "n_shingles", "bands", "bits",
                           F.monotonically_increasing_id().alias("node")), "near-nodes")
    labels = _link_nodes(nodes, docs, shingle, percent)
    owned = nodes.join(labels, "node", "left").select("words_key", "doc_id", F.coalesce("label", "node").alias("label"))
    owned = stored(owned, "near-owned")
    smallest = stored(owned.groupBy("label").agg(F.min("doc_id").alias("component_id")), "near-smallest")
    found = stored(owned.join(smallest, "label").select("words_key", "component_id"), "near-found")
    return (marked.select("doc_id", "n_shingles", "text_key", "words_key").join(found, "words_key", "left")
            .withColumn("component_id", F.expr("if(n_shingles > 0, component_id, doc_id)"))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_key"))


def drop_near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component of near-duplicates, columns as they were."""
    groups = stored(near_groups(docs, shingle, percent).where("kept"), "near-kept")
    kept = groups.groupBy("doc_id", F.col("text_key").alias("key")).agg(F.count(F.lit(1)).alias("copies"))
    return keep_rows(docs, kept, _text_key(F.col("text")))
