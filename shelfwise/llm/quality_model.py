"""A quality classifier from an interpolated modified Kneser-Ney model of word pairs.

The model is trained on half of the trusted texts, and the other half, new to it, sets
the limits.  Words keep their case and accents, every digit and sign is a word of its
own, and so is every character of scripts written without spaces.  A document is
rejected if its perplexity, or the share of its words that stand one or two places
before as well, is above nearly all trusted texts of its language: a stuck repetition
of a likely word is not unlikely by itself.

A text's surprise is a sum of one cost for each word and one for each pair that the
model knows, so documents and model meet in a single join by word or pair.  The most
frequent of them are broadcast, at most ``FREQUENT``, and looked up where the
documents lie, so that none of them becomes a hot key.  A Bloom filter of fixed size
keeps most others that the model lacks out of the join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import stored, stored_for_now
from shelfwise.llm.url_filter import block_of, bloom_filter, may_be_listed

#: Scripts that leave no spaces between words: Thai and Lao, kana, Han.
UNSPACED = r"\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
WORD = re.compile(rf"[{UNSPACED}]|[^\W\d_{UNSPACED}]+|\d|[^\w\s]|_")
#: The share of trusted texts of a language that each of the two limits lets pass.
QUANTILE = 0.999
#: Short texts say little: so many words of average text are added to each.
PRIOR_WORDS = 50
#: Pairs that the trusted texts hold less often than this count for the discounts and the words' own
#: probabilities, but have no entry of their own: their share goes to the words that follow by themselves.
LEAST_TIMES = 2
#: How many words and pairs are broadcast with their costs at most.
FREQUENT = 1 << 19
#: 64-bit words of the Bloom filter, and the bits that each entry sets in one of them.
FILTER_WORDS, FILTER_BITS = 1 << 20, 3
#: Texts are taken apart in slices of about so many characters.
SLICE_CHARS = 1 << 20
#: Keeps a share for unseen words where a small corpus would leave none.
LEAST_DISCOUNT = 0.1


def _slices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        ends = frame["text"].str.len().fillna(0).cumsum() // SLICE_CHARS
        for _, part in frame.groupby(ends.to_numpy()):
            yield part


def _words(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of all texts, each text closed by the empty word, and the place of each word's text."""
    found = [WORD.findall(text or "") for text in texts]
    flat = [word for words in found if words for word in (*words, "")]
    owner = np.repeat(np.arange(len(found)), [len(words) + 1 if words else 0 for words in found])
    return pd.util.hash_array(np.array(flat, dtype=object)), owner


def _pairs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each word, and the key of both.  Before a text's first word stands the empty word."""
    before = np.roll(words, 1)
    return before, (before << np.uint64(1) | before >> np.uint64(63)) ^ words


def _pair_key(before: Column, word: Column) -> Column:
    """The key that ``_pairs`` gives."""
    return F.shiftleft(before, 1).bitwiseOR(F.shiftrightunsigned(before, 63)).bitwiseXOR(word)


def pair_counts(texts: DataFrame) -> DataFrame:
    """``before``, ``word`` and ``n``: how often each pair of words occurs in the column ``text``."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _slices(frames):
            words, _ = _words(frame["text"])
            before, keys = _pairs(words)
            _, first, times = np.unique(keys, return_index=True, return_counts=True)
            yield pd.DataFrame({"before": before[first].view(np.int64), "word": words[first].view(np.int64), "n": times})

    return texts.select("text").mapInPandas(run, "before long, word long, n long") \
        .groupBy("before", "word").agg(F.sum("n").alias("n"))


def _discount(counts: DataFrame) -> Column:
    """The modified Kneser-Ney discount of a count ``n``, from how many rows have the counts 1 to 4."""
    few = {r["n"]: r["rows"] for r in counts.where("n <= 4").groupBy("n").agg(F.count(F.lit(1)).alias("rows")).collect()}
    times = [max(1, few.get(i, 0)) for i in range(1, 5)]
    base = times[0] / (times[0] + 2 * times[1])
    one, two, more = (min(i, max(LEAST_DISCOUNT, i - (i + 1) * base * times[i] / times[i - 1])) for i in (1, 2, 3))
    return F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


def word_costs(counts: DataFrame, least_times: int = LEAST_TIMES) -> tuple[DataFrame, float]:
    """The model as ``key``, ``n`` and ``cost`` of every known word and pair, and the cost of any word at all.

    A text's negative log probability is the latter for each of its words and for its end,
    plus the costs of its known words, of its end, and of its known pairs.
    """
    with stored_for_now(counts.sparkSession) as keep:
        # In this order the first column takes next to no room.
        pairs = keep(counts.sortWithinPartitions("before"), "pair-counts")
        # A word's own probability comes from how many different words it follows.
        follows = keep(pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("n").alias("times")), "word-counts")
        own = _discount(follows)
        whole = follows.agg(F.sum("n").alias("n"), F.sum(own).alias("freed"), F.count(F.lit(1)).alias("words")).first()
        unknown = whole["freed"] / whole["n"] / (whole["words"] + 1) if whole["n"] else 1.0
        left = _discount(pairs)
        taken = F.when(F.col("n") >= least_times, F.col("n") - left).otherwise(0.0)
        contexts = pairs.groupBy("before").agg(F.sum("n").alias("total"), (1 - F.sum(taken) / F.sum("n")).alias("rest"))
        # Every word stands before another one or before the end.
        words = keep(follows.join(contexts, F.col("word") == F.col("before")).select(
            "word", "times", "total", "rest", ((F.col("n") - own) / F.lit(whole["n"]) + unknown).alias("p")), "word-shares")
        shorter = F.col("rest") * F.col("p")
        known = pairs.where(F.col("n") >= least_times).join(words.select("word", "p"), "word") \
            .join(words.select(F.col("word").alias("before"), "total", "rest"), "before")
        costs = words.select(F.col("word").alias("key"), F.col("times").alias("n"),
                             (-F.log(F.col("p") / unknown) - F.log("rest")).alias("cost")).unionByName(
            known.select(_pair_key(F.col("before"), F.col("word")).alias("key"), "n",
                         (-F.log((F.col("n") - left) / F.col("total") / shorter + 1)).alias("cost")))
        return stored(costs, "word-costs"), float(-np.log(unknown))


def _least_frequent(costs: DataFrame, most: int) -> int:
    """The level of counts from which on at most ``most`` rows are left."""
    levels = costs.groupBy(_level().alias("level")).agg(F.count(F.lit(1)).alias("rows")).collect()  # some hundred
    least, rows = 1 << 10, 0
    for level in sorted(levels, reverse=True):
        rows += level["rows"]
        if rows > most:
            break
        least = level["level"]
    return least


def _level() -> Column:
    return F.floor(F.log2("n") * 8)


def _bits(keys: np.ndarray) -> np.ndarray:
    """The bits that each key sets in its word of the filter."""
    return reduce(np.bitwise_or, (np.uint64(1) << (keys >> np.uint64(58 - 6 * i) & np.uint64(63)) for i in range(FILTER_BITS)))


def _filter_of(costs: DataFrame) -> np.ndarray:
    """The Bloom filter of the column ``key``."""
    bits = reduce(Column.bitwiseOR, (F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned("key", 58 - 6 * i).bitwiseAND(63).cast("int"))
        for i in range(FILTER_BITS)))
    rows = costs.groupBy(F.col("key").bitwiseAND(FILTER_WORDS - 1).cast("int").alias("at")) \
        .agg(F.bit_or(bits).alias("bits")).toArrow()  # at most FILTER_WORDS rows
    words = np.zeros(FILTER_WORDS, dtype=np.uint64)
    words[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return words


def surprise(docs: DataFrame, costs: DataFrame, each: float, frequent: int = FREQUENT) -> DataFrame:
    """``docs`` with ``words``, ``repeats`` and ``cost`` in place of ``text``.

    ``costs`` and ``each`` are what ``word_costs`` gives.  Null and empty texts have no words and cost nothing.
    """
    least = _least_frequent(costs, frequent)
    table = costs.where(_level() >= least).select("key", "cost").toArrow()  # at most ``frequent`` rows
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    rare = costs.where(_level() < least)
    shared = docs.sparkSession.sparkContext.broadcast(
        (np.append(keys[order], np.uint64(2 ** 64 - 1)), np.append(table["cost"].to_numpy()[order], 0.0), _filter_of(rare)))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, prices, sieve = shared.value
        for frame in _slices(frames):
            words, owner = _words(frame["text"])
            size = len(frame)
            again = np.zeros(len(words), dtype=bool)
            for back in (1, 2):
                again[back:] |= (words[back:] == words[:-back]) & (owner[back:] == owner[:-back])
            looked, whose = np.concatenate([words, _pairs(words)[1]]), np.tile(owner, 2)
            at = np.minimum(np.searchsorted(known, looked), len(known) - 1)
            found = known[at] == looked
            bits = _bits(looked)
            open_ = ~found & (sieve[looked & np.uint64(FILTER_WORDS - 1)] & bits == bits)
            by_text = np.argsort(whose[open_], kind="stable")
            ends = np.cumsum(np.bincount(whose[open_], minlength=size))
            count = np.bincount(owner, minlength=size)
            yield frame.drop(columns="text").assign(
                words=count, repeats=np.bincount(owner, weights=again, minlength=size).astype(np.int64),
                cost=count * each + np.bincount(whose[found], weights=prices[at[found]], minlength=size),
                rare=np.split(looked[open_][by_text].view(np.int64), ends[:-1]))

    kept = [f for f in docs.schema.fields if f.name != "text"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
                       + ["row long", "words long", "repeats long", "cost double", "rare array<long>"])
    # Written once, so that a task that runs again cannot number the rows anew.
    base = stored(docs.select(*[f.name for f in kept], F.monotonically_increasing_id().alias("row"), "text")
                  .mapInPandas(run, schema), "text-words")
    shared.destroy()
    # With the key first, shuffled rows compress better.
    more = base.select(F.explode("rare").alias("key"), "row").join(rare.select("key", F.col("cost").alias("more")), "key") \
        .groupBy("row").agg(F.sum("more").alias("more"))
    return base.join(more, "row", "left").select(
        *[f.name for f in kept], "words", "repeats",
        F.round(F.col("cost") + F.coalesce("more", F.lit(0.0)), 6).alias("cost"))


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents that ``ids`` names, each id once.

    A Bloom filter of the ids keeps nearly all other texts out of the shuffle.  The last join is an inner
    one, since Spark moves a semi join below the filter and then shuffles every text.
    """
    keys = ids.select(F.col("doc_id").try_cast(docs.schema["doc_id"].dataType).alias("key"))  # hashes differ by type
    possible = docs.select("doc_id", "text").join(F.broadcast(bloom_filter(keys)), block_of(F.col("doc_id")) == F.col("block")) \
        .where(may_be_listed(F.col("doc_id")))
    # The merge hint keeps one plan at every size; labels grow with the corpus and outgrow a broadcast.
    return possible.select("doc_id", "text").join(ids.hint("merge"), "doc_id")


def _judged(docs: DataFrame, labels: DataFrame, quantile: float) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``lang``, ``text_key``, both measures with their limits, and ``kept``."""
    trusted_ids = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    # A model finds the texts it was trained on too likely, so limits come from others.
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2))
    costs, each = word_costs(pair_counts(texts_of(docs, trusted_ids.where(half == 0))))
    texts = docs.select("doc_id", "lang", F.xxhash64("text").alias("text_key"), "text")
    scored = stored(surprise(texts, costs, each), "text-costs")
    trusted = scored.join(trusted_ids.where(half == 1), "doc_id", "left_semi")
    words = F.greatest(F.sum("words"), F.lit(1))
    usual = stored(trusted.groupBy("lang").agg((F.sum("cost") / words).alias("usual_cost"),
                                               (F.sum("repeats") / words).alias("usual_repeats")), "usual-texts")

    def rate(measure: str) -> Column:
        return (F.col(measure) + PRIOR_WORDS * F.col(f"usual_{'cost' if measure == 'cost' else 'repeats'}")) \
            / (F.col("words") + PRIOR_WORDS)

    def with_usual(rows: DataFrame, table: DataFrame) -> DataFrame:
        return rows.join(table.withColumnRenamed("lang", "_lang"), F.expr("lang <=> _lang"), "left").drop("_lang")

    limits = stored(with_usual(trusted, usual).groupBy("lang").agg(
        F.first("usual_cost").alias("usual_cost"), F.first("usual_repeats").alias("usual_repeats"),
        F.percentile_approx(rate("cost"), quantile, 100_000).alias("most_cost"),
        F.percentile_approx(rate("repeats"), quantile, 100_000).alias("most_repeats")), "language-limits")
    return with_usual(scored, limits).select(
        "doc_id", "lang", "text_key", F.exp(rate("cost")).alias("perplexity"), F.exp("most_cost").alias("most_perplexity"),
        rate("repeats").alias("repeats"), "most_repeats",
        F.coalesce((rate("cost") <= F.col("most_cost")) & (rate("repeats") <= F.col("most_repeats")), F.lit(True)).alias("kept"))


def drop_poor_texts(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """The good rows of ``docs``, with its columns; see ``quality_verdicts``."""
    poor = _judged(docs, labels, quantile).where("not kept").select(
        F.col("doc_id").alias("_id"), F.col("lang").alias("_lang"), F.col("text_key").alias("_text")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("lang").eqNullSafe(F.col("_lang")) \
        & (F.xxhash64("text") == F.col("_text"))
    return docs.join(poor, same, "left_anti")


def quality_verdicts(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """One row per row of ``docs``: its ``perplexity``, its share of ``repeats``, the limits of its language, and ``kept``.

    ``labels`` (``doc_id``, ``quality`` 0 or 1) names the trusted texts; a document with
    contradicting labels is not trusted.  Null and empty texts have the usual measures of their
    language and are good.  A language without trusted texts has no limits: its
    documents are good and their measures null.  Repeated rows are judged alike.
    """
    return _judged(docs, labels, quantile).drop("text_key")
