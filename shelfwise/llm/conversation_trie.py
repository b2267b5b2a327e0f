"""A trie of the prefixes that conversations share, built as a z-fast trie.

A node of the trie is a sequence of turns that some conversations start with.  Nodes
with a single child that no conversation ends at are left out while the trie is
built; what remains are compacted nodes, each with an edge that spans several turns.
A node's handle is the prefix of its edge whose length is divisible by the highest
power of two, the "two-fattest" length.  Handles are hashed, so a conversation finds
the node where it leaves the trie by a binary search that asks for one prefix per
step, not for each of its turns.

Conversations enter in batches.  A batch is located first; then only the turns after
each conversation's exit, together with the edges that they enter, are grouped into
new nodes.  At the end the edges are expanded to one node per turn again.

Every step is a join or a grouping of rows for single turns, so a conversation can
have any length.  Prefixes are recognised by 128-bit fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import stored
from shelfwise.operators.ranking import group_positions

BATCHES = (1, 16)   # sixteenths of all conversations that are in the trie after each batch
BLOCK = 256         # turns whose running fingerprint one window computes
EDGE_BLOCK = 32     # turns of an edge that are looked up together
IDS = 4096          # neighbouring ids that are joined to one text before hashing


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn with the fingerprint (``a``, ``b``) of the conversation up to it.

    ``pa`` and ``pb`` are the fingerprint without the turn, ``size`` its bytes and
    ``total`` the bytes up to it.  A prefix's fingerprint is the exclusive or of
    hashes of its turns, each salted with its place.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").alias("conv"), "turn", F.xxhash64(F.lit(1), role, text).alias("one"),
        F.xxhash64(F.lit(2), role, text).alias("two"), F.octet_length(text).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("origin"))
    order = [F.col("turn").asc_nulls_first(), F.col("one"), F.col("two"), F.col("origin")]
    steps = group_positions(hashed, ["conv"], order, "depth").select(
        "conv", F.col("depth").cast("long").alias("depth"), F.expr(f"(depth - 1) div {BLOCK}").alias("block"), "size",
        F.xxhash64("depth", "one", "two").alias("step_a"), F.xxhash64(F.lit(3), "depth", "one", "two").alias("step_b"))
    so_far = Window.partitionBy("conv", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    local = stored(steps.select("conv", "depth", "block", "size", "step_a", "step_b",
                                F.expr("bit_xor(step_a)").over(so_far).alias("a"), F.expr("bit_xor(step_b)").over(so_far).alias("b"),
                                F.sum("size").over(so_far).alias("total")), "turn-fingerprints")
    # Blocks after a conversation's first start from the fingerprint of those before.
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    long = local.where("block > 0").select("conv").distinct()
    before = local.join(long, "conv", "left_semi").groupBy("conv", "block") \
        .agg(F.expr("bit_xor(step_a)").alias("a"), F.expr("bit_xor(step_b)").alias("b"), F.sum("size").alias("size")) \
        .select("conv", "block", F.expr("bit_xor(a)").over(earlier).alias("xa"), F.expr("bit_xor(b)").over(earlier).alias("xb"),
                F.sum("size").over(earlier).alias("more")).where("block > 0")
    later = local.where("block > 0").join(before, ["conv", "block"]) \
        .withColumns({"a": F.expr("a ^ xa"), "b": F.expr("b ^ xb"), "total": F.expr("total + more")}).select(*local.columns)
    return stored(local.where("block = 0").union(later).select(
        "conv", "depth", "a", "b", F.expr("a ^ step_a").alias("pa"), F.expr("b ^ step_b").alias("pb"), "size", "total"),
        "prefixes")


def _fattest(low: str, high: str) -> str:
    """SQL for the number in (``low``, ``high``] that the highest power of two divides."""
    return f"({high} & shiftleft(-1L, length(bin({low} ^ {high})) - 1))"


def _exits(trie: DataFrame, rows: DataFrame) -> DataFrame:
    """``conv`` and ``base``: the depth of the last compacted node that the conversation passes.

    ``low`` and ``high`` bound the depth of the lowest node whose handle starts the
    conversation.  Each round asks for one prefix of each conversation and drops the
    rows that the answer rules out, so all rounds together read about twice the input.
    A row of depth 0 keeps the state of each conversation.
    """
    handles = trie.select(F.col("ha").alias("a"), F.col("hb").alias("b"), F.lit(True).alias("hit"),
                          F.struct("a", "b", "depth", "up").alias("reached"))
    none = F.struct(*[F.lit(0).cast("long").alias(name) for name in ("a", "b", "depth", "up")])
    lengths = rows.groupBy("conv").agg(F.max("depth").alias("high"))
    state = lengths.select("conv", F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast("long").alias(c) for c in "ab"], "high")
    left = stored(rows.join(lengths, "conv").select("conv", "depth", "a", "b", "high").union(state)
                  .withColumn("low", F.lit(0).cast("long")).withColumn("node", none), "trie-search")
    while not left.where("depth > 0").isEmpty():
        probes = left.where(f"depth > 0 and depth = {_fattest('low', 'high')}").select("conv", "depth", "a", "b")
        answers = probes.join(handles, ["a", "b"], "left").select("conv", F.col("depth").alias("asked"), "hit", "reached")
        left = stored(left.join(answers, "conv", "left").select(
            "conv", "depth", "a", "b", F.expr("if(asked is null or hit, high, asked - 1)").alias("high"),
            F.coalesce("reached.depth", "low").alias("low"), F.coalesce("reached", "node").alias("node"))
            .where("depth = 0 or depth > low and depth <= high"), "trie-search")
    found = left.where("depth = 0").select("conv", F.col("node.a").alias("a"), F.col("node.b").alias("b"),
                                           F.col("node.depth").alias("through"), F.col("node.up").alias("up"))
    # The handle matched, but the conversation may still leave before the node's end.
    passed = rows.select("conv", "a", "b", F.lit(True).alias("passed"))
    return found.join(passed, ["conv", "a", "b"], "left").select("conv", F.expr("if(passed, through, up)").alias("base"))


def _along(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of each node's sample conversation on the node's edge, as ``row`` beside the node's columns."""
    blocks = F.expr(f"explode(sequence((up + 1) div {EDGE_BLOCK}, depth div {EDGE_BLOCK}))").alias("block")
    each = rows.select("conv", F.expr(f"depth div {EDGE_BLOCK}").alias("block"), F.struct(*rows.columns).alias("row"))
    return nodes.select("*", blocks).join(each, ["conv", "block"]).where("row.depth > up and row.depth <= depth").drop("block")


def _grown(trie: DataFrame | None, batch: DataFrame, prefixes: DataFrame, ends: DataFrame) -> DataFrame:
    """``trie`` with the conversations of ``batch``, whose rows are some of ``prefixes``."""
    if trie is None:
        tails, kept, touched = batch.withColumn("base", F.lit(0).cast("long")), None, None
    else:
        tails = stored(batch.join(_exits(trie, batch), "conv").where("depth > base"), "trie-tails")
        entries = tails.where("depth = base + 1").select(F.col("a").alias("ea"), F.col("b").alias("eb")).distinct()
        touched = stored(trie.join(entries, ["ea", "eb"], "left_semi"), "trie-touched")
        kept = trie.join(touched.select("a", "b"), ["a", "b"], "left_anti")
    fixed = ends.select("a", "b")
    fields = [*prefixes.columns, "base"]
    region = tails.select(*fields)
    if touched is not None:
        region = region.union(_along(touched, prefixes).select("row.*", F.col("up").alias("base")).select(*fields))
        fixed = fixed.union(touched.select("a", "b"))
    region = stored(region, "trie-region")
    forks = region.groupBy("pa", "pb").agg(F.expr("min(a) != max(a) or min(b) != max(b)").alias("fork")) \
        .where("fork").select("pa", "pb")
    marked = region.join(fixed.union(forks).distinct(), ["a", "b"], "left_semi")
    # Marks on one path stand for as many different conversations of growing length, so with n turns in all
    # there are no more than the square root of 2n.
    above = F.lag("depth").over(Window.partitionBy("conv", "base").orderBy("depth"))
    nodes = stored(marked.withColumn("up", F.coalesce(above, "base")).groupBy("a", "b").agg(
        *[F.min(name).alias(name) for name in ("conv", "depth", "up", "total")]), "trie-nodes")
    at = region.select("conv", "depth", "a", "b", "pa", "pb", F.expr("total - size").alias("before"))
    entry = at.select("conv", (F.col("depth") - 1).alias("up"), F.col("a").alias("ea"), F.col("b").alias("eb"), "pa", "pb", "before")
    handle = at.select("conv", F.col("depth").alias("fat"), F.col("a").alias("ha"), F.col("b").alias("hb"))
    new = nodes.withColumn("fat", F.expr(_fattest("up", "depth"))).join(handle, ["conv", "fat"]).drop("fat").join(entry, ["conv", "up"])
    return stored(new if kept is None else new.unionByName(kept), "trie")


@dataclass
class ConversationTrie:
    """Compacted nodes, the turns that their edges stand for, and where each conversation ends."""

    nodes: DataFrame
    prefixes: DataFrame
    ends: DataFrame

    @classmethod
    def build(cls, turns: DataFrame, conversations: DataFrame | None = None) -> ConversationTrie:
        """The trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

        ``conversations`` may name more ``conv_id`` values, of conversations without turns.
        """
        prefixes = _prefixes(turns)
        last = prefixes.groupBy("conv").agg(*[F.max_by(name, "depth").alias(name) for name in ("a", "b", "total")])
        if conversations is not None:
            ids = conversations.where("conv_id is not null").select(F.col("conv_id").alias("conv")).distinct()
            zero = F.lit(0).cast("long")
            last = last.unionByName(ids.join(last, "conv", "left_anti").withColumns({"a": zero, "b": zero, "total": zero}))
        ends = stored(last, "trie-ends")
        trie, start = None, 0
        for stop in BATCHES:
            share = F.expr("pmod(xxhash64(conv), 16)")
            batch = stored(prefixes.where((share >= start) & (share < stop)), "trie-batch")
            trie, start = _grown(trie, batch, prefixes, ends.where((share >= start) & (share < stop))), stop
        return cls(trie, prefixes, ends)

    def _subtrees(self) -> DataFrame:
        """Totals over each compacted node's subtree.

        In each round every node hands its totals to the ancestor twice as far away, so a
        trie of any depth takes a few rounds.
        """
        root = self.ends.sparkSession.range(1).select(*[F.lit(0).cast("long").alias(c) for c in ("a", "b", "bytes")])
        children = self.nodes.groupBy(F.col("pa").alias("a"), F.col("pb").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
        own = self.ends.groupBy("a", "b").agg(F.count(F.lit(1)).alias("convs"), F.min("conv").alias("first"), F.sum("total").alias("read"))
        none = F.lit(0).cast("long")
        sums = stored(self.nodes.select("a", "b", F.expr("total - before").alias("bytes")).union(root)
                      .join(children, ["a", "b"], "left").join(own, ["a", "b"], "left")
                      .select("a", "b", F.coalesce("n_children", none).alias("n_children"), F.coalesce("convs", none).alias("convs"),
                              "first", F.coalesce("read", none).alias("read"), "bytes",
                              F.expr("if(n_children is null, 1L, 0L)").alias("leaves")), "trie-totals")
        links = stored(self.nodes.select("a", "b", "pa", "pb"), "trie-links")
        added = ("convs", "read", "bytes", "leaves")
        while not links.isEmpty():
            more = links.join(sums, ["a", "b"]).groupBy(F.col("pa").alias("a"), F.col("pb").alias("b")).agg(
                F.min("first").alias("more_first"), *[F.sum(name).alias(f"more_{name}") for name in added])
            sums = stored(sums.join(more, ["a", "b"], "left").select(
                "a", "b", "n_children", F.least("first", "more_first").alias("first"),
                *[(F.col(name) + F.coalesce(f"more_{name}", none)).alias(name) for name in added]), "trie-totals")
            onward = links.toDF("pa", "pb", "next_a", "next_b")
            links = stored(links.join(onward, ["pa", "pb"]).select("a", "b", F.col("next_a").alias("pa"), F.col("next_b").alias("pb")),
                           "trie-links")
        return sums

    def expanded(self) -> DataFrame:
        """One row per distinct prefix, the empty one included.

        ``a`` and ``b`` are its fingerprint; the other columns are those of ``prefix_report``
        without the digest.
        """
        sums = self._subtrees()
        above = sums.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("first").alias("above"))
        edges = self.nodes.select("a", "b", "pa", "pb", "conv", "depth", "up", "before").join(sums, ["a", "b"]).join(above, ["pa", "pb"])
        # A conversation reads all turns below the edge's start; stored once, they take ``bytes``.
        saved = "read - convs * before - bytes - (convs - 1) * (row.total - row.size - before)"
        inner = _along(edges, self.prefixes).select(
            "row.a", "row.b", F.col("first").alias("conv_id"), "row.depth",
            F.expr("if(row.depth = up + 1, above, first)").alias("parent_conv_id"), F.col("convs").alias("n_convs"),
            F.expr("if(row.depth = depth, n_children, 1L)").alias("n_children"), F.col("leaves").alias("n_leaves"),
            F.expr(saved).alias("saved_tokens"))
        none = F.lit(None).cast("long")
        root = sums.where("a = 0 and b = 0 and convs > 0").select(
            "a", "b", F.col("first").alias("conv_id"), F.lit(0).cast("long").alias("depth"), none.alias("parent_conv_id"),
            F.col("convs").alias("n_convs"), "n_children", F.col("leaves").alias("n_leaves"), F.expr("read - bytes").alias("saved_tokens"))
        return inner.union(root)


def _id_digests(ends: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``ends_sha256``: the digest of all ids that end there, ascending and joined by commas."""
    texts = ends.groupBy("a", "b", F.expr(f"conv div {IDS}").alias("part")) \
        .agg(F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for frame in frames:
            done = []
            for a, b, ids in zip(frame["a"], frame["b"], frame["ids"]):
                if (a, b) == current:
                    digest.update(b"," + ids.encode())
                    continue
                if current is not None:
                    done.append((*current, digest.hexdigest()))
                current, digest = (a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if current is not None:
            yield pd.DataFrame([(*current, digest.hexdigest())], columns=["a", "b", "ends_sha256"])

    return texts.repartition("a", "b").sortWithinPartitions("a", "b", "part") \
        .select("a", "b", "ids").mapInPandas(run, "a long, b long, ends_sha256 string")


def prefix_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one down, with what sharing it saves.

    Turns are ordered by ``turn``, null first; turns with the same number follow a hash
    of role and text.  Null roles and texts count as empty, rows without ``conv_id`` are
    left out, repeated rows are turns of their own, and without conversations there are no rows.

    Columns: ``conv_id`` (the smallest conversation that starts so), ``depth``, ``parent_conv_id`` (null
    for the empty sequence), ``n_convs``, ``n_children``, ``n_leaves`` (sequences below it that nothing
    continues), ``saved_tokens`` (bytes that conversations below it need not repeat) and
    ``ends_sha256`` (a digest of the conversations that end here).
    """
    trie = ConversationTrie.build(turns, conversations)
    digests = stored(_id_digests(trie.ends), "trie-digests")
    return trie.expanded().join(digests, ["a", "b"], "left").drop("a", "b") \
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
