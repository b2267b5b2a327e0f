"""Exact duplicates against plain Python, on texts made up for the tests."""

import hashlib
import re

from shelfwise.llm.exact_dedup import drop_exact_copies, exact_groups

SCHEMA = "doc_id long, text string, name string, row int"


def normal(text):
    return re.sub(r"[ \t-\r]+", " ", text or "")


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(normal(text), []).append(doc_id)
    return sorted((d, min(groups[normal(t)]), len(groups[normal(t)]),
                   hashlib.sha256(normal(t).encode()).hexdigest()) for d, t in rows)


def frame(spark, rows):
    return spark.createDataFrame([(d, t, "n", 1) for d, t in rows], SCHEMA)


TEXTS = ["abcdefgh", "abcdefgh", "abcdefghi", "abcd", "efgh", "abcdabcd", "abcdabcdabcd", "", None, " ", "a  b", "a\tb",
         "a\n \x0bb", "a b", "a\x1cb", "é" * 41, "é" * 41, "é" * 40, "😀" * 9, "😀" * 9, "x" * 5000, "x" * 5000,
         "x" * 5001, "ab" * 3000, "ab" * 3000]


def test_groups_equal_a_plain_grouping(spark):
    rows = list(enumerate(TEXTS))
    got = exact_groups(frame(spark, rows), block_chars=4).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_repeated_and_null_ids_keep_one_row_of_each_text(spark):
    docs = frame(spark, [(1, "same"), (1, "same"), (None, "same"), (None, "alone"), (2, "other"), (2, "third")])
    got = exact_groups(docs).collect()
    assert len(got) == 6 and sum(r.kept for r in got) == 4
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [
        ("alone", None), ("other", 2), ("same", 1), ("third", 2)]


def test_no_documents_give_no_rows(spark):
    assert exact_groups(frame(spark, [])).collect() == []
    assert drop_exact_copies(frame(spark, [])).collect() == []
