"""The language model against a plain computation and on held-out labels."""

import glob
import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.common import table
from shelfwise.llm.quality_model import LEAST_DISCOUNT, drop_poor_texts, pair_counts, quality_verdicts, surprise, texts_of, word_costs
from shelfwise.session import checkpoint_dir


def plain_cost(texts, least):
    """Interpolated modified Kneser-Ney over pairs of words that blanks part; returns a text's cost."""
    pairs = Counter()
    for words in filter(None, (text.split() for text in texts)):
        pairs.update(zip(["", *words], [*words, ""]))
    follows = Counter(word for _, word in pairs)

    def discount(counts, n):
        t = [max(1, sum(v == i for v in counts.values())) for i in range(1, 5)]
        i = min(n, 3)
        return min(i, max(LEAST_DISCOUNT, i - (i + 1) * t[0] / (t[0] + 2 * t[1]) * t[i] / t[i - 1])) if n else 0.0

    def p(before, word):
        n = follows[word]
        freed = sum(discount(follows, v) for v in follows.values())
        shorter = (n - discount(follows, n) + freed / (len(follows) + 1)) / len(pairs)
        seen = [v for (first, _), v in pairs.items() if first == before]
        if not seen:
            return shorter
        n = pairs[before, word]
        taken = sum(v - discount(pairs, v) for v in seen if v >= least)
        return ((n - discount(pairs, n) if n >= least else 0) + (sum(seen) - taken) * shorter) / sum(seen)

    return lambda text: -sum(math.log(p(*pair)) for pair in zip(["", *text.split()], [*text.split(), ""])) if text else 0.0


@pytest.mark.parametrize("frequent, least", [(0, 1), (5, 1), (5, 2), (1000, 2)])
def test_costs_equal_a_plain_model(spark, frequent, least):
    texts = ["the cat sat on the mat", "the hat that the cat had", "the cat sat", "a cat", ""]
    costs, each = word_costs(pair_counts(spark.createDataFrame([(t,) for t in [*texts, None]], "text string")), least)
    asked = [*texts, "a new cat", "mat mat mat", "nothing known", "the the cat the"]
    got = surprise(spark.createDataFrame(list(enumerate(asked)), "id int, text string"), costs, each, frequent).collect()
    plain = plain_cost(texts, least)
    assert len(got) == len(asked)
    for row in got:
        assert row.cost == pytest.approx(plain(asked[row.id]), abs=1e-5), asked[row.id]
        assert row.words == (len(asked[row.id].split()) + 1 if asked[row.id] else 0)
    assert {row.id: row.repeats for row in got if row.repeats} == {6: 2, 8: 2}


def test_only_texts_that_may_be_wanted_are_shuffled(spark):
    docs = spark.createDataFrame([(i % 500 if i else None, f"text {i}") for i in range(1000)], "doc_id long, text string")
    got = texts_of(docs, spark.createDataFrame([(3,), (5,), (9999,)], "doc_id int"))
    assert {tuple(r) for r in got.collect()} == {(i % 500, f"text {i}") for i in (3, 5, 503, 505)}
    plan = got._jdf.queryExecution().executedPlan().toString()
    # Deeper steps come later: the filter is below the join that shuffles.
    assert plan.index("SortMergeJoin") < plan.index("Exchange hashpartitioning(") < plan.index("BroadcastHashJoin")


def test_only_the_finished_model_stays_on_disk(spark):
    made = lambda: set(glob.glob(f"{checkpoint_dir(spark).removeprefix('file:')}/shelfwise/*"))
    before = made()
    costs, _ = word_costs(pair_counts(spark.createDataFrame([("the cat sat on the mat",)], "text string")))
    assert [os.path.basename(path).rsplit("-", 1)[0] for path in made() - before] == ["word-costs"]
    assert costs.count() > 5


def test_held_out_texts_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = table(spark, folder, "labels")
    got = quality_verdicts(table(spark, folder, "documents"), labels.where("doc_id % 2 = 0"))
    kept = {r.quality: r.share for r in got.join(labels.where("doc_id % 2 = 1"), "doc_id").groupBy("quality")
            .agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.99 and kept[0] < 0.05


def test_scrambled_and_stuck_texts_go_in_any_script(spark):
    """Made-up sentences in Russian and Chinese, and the same with their letters or signs in another order."""
    rng = random.Random(7)
    parts = {"ru": ("кошка собака птица рыба".split(), "видит любит ищет ждёт".split(), "дом лес реку поле".split(), " "),
             "zh": ("小猫 老人 孩子 朋友".split(), "看见 喜欢 寻找 等待".split(), "房子 森林 河流 田野".split(), "")}
    rows = [(i, lang, " ".join(gap.join(rng.choice(p) for p in choice) + "." for _ in range(30)))
            for lang, (*choice, gap) in parts.items() for i in range(100 * (lang == "zh"), 100 + 100 * (lang == "zh"))]
    mixed = [(i + 1000, lang, "".join(rng.sample(text, len(text)))) for i, lang, text in rows[::20]]
    stuck = [(2000, "ru", "кошка " * 200), (2001, "zh", "小猫" * 200)]
    labels = spark.createDataFrame([(i, 1) for i, _, _ in rows], "doc_id long, quality int")
    docs = spark.createDataFrame(rows + mixed + stuck, "doc_id long, lang string, text string")
    kept = {r.doc_id for r in drop_poor_texts(docs, labels).collect()}
    assert kept == {i for i, _, _ in rows}


def test_odd_rows_stay_and_columns_do_not_clash(spark):
    rows = [(i, "the cat sat on the mat " * 9, "en", 1.0) for i in range(30)]
    odd = [(None, None, "en", 1.0), (None, "", None, 2.0), (40, "other words", "xx", 3.0), (0, rows[0][1], "en", 1.0)]
    docs = spark.createDataFrame([*rows, *odd, (50, "#%|" * 5000, "en", 1.0)],
                                 "doc_id long, text string, lang string, perplexity double")
    labels = spark.createDataFrame([(i, 1) for i in range(30)] + [(None, None), (0, 0)], "doc_id long, quality int")
    kept = drop_poor_texts(docs, labels)
    assert kept.columns == docs.columns
    assert kept.count() == 34 and kept.where("doc_id = 50").isEmpty()
    assert drop_poor_texts(docs, labels.limit(0)).count() == 35
    assert drop_poor_texts(docs.limit(0), labels).count() == 0
    assert quality_verdicts(docs, labels).count() == 35
