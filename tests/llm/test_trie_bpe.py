"""Byte-pair encodings against the tokenizers library, on texts made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwise.llm.jobs import byte_vocabulary
from shelfwise.llm.trie_bpe import TrieEncoder, encoded_documents

SIGNS = "abcdefghijklmnopqrstuvwxyz     etaoinETAOIN'.,;!?-_0189\n\t\r\x0b\x1c\x85\xa0 ​éüßçя中語😀́²½٣"
ENDINGS = ["ing", "the", "tion", "er", "ly", "ness", "un", "an", "m", "ent", "'s", "'ll", " ", "ss"]
ODD = ["", " ", "<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext", "a" * 5000, " " * 900,
       "é" * 99, "the " * 20_000]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_vocabulary()


def texts():
    draw = random.Random(4)
    return ODD + ["".join(draw.choice(signs) for _ in range(draw.randrange(120)))
                  for signs in (SIGNS, ENDINGS) for _ in range(1500)]


def test_ids_and_decoded_texts_equal_the_library_s(vocabulary):
    library, ours, rows = Tokenizer.from_str(vocabulary), TrieEncoder(vocabulary), texts()
    for text, ids in zip(rows, ours.encode(rows)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert ours.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_every_row_is_encoded(spark, vocabulary):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(0, None, "x"), (None, "the end", None), (3, ODD[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = encoded_documents(docs, vocabulary, with_ids=True).collect()
    assert len(got) == len(rows)
    by_row = sorted((str(r.doc_id), r.decoded_sha256) for r in got)
    assert by_row == sorted((str(i), hashlib.sha256((t or "").encode()).hexdigest()) for i, t, _ in rows)
    assert all(r.n_tokens * 4 == len(r.ids) and hashlib.sha256(r.ids).hexdigest() == r.ids_sha256 for r in got)
    assert encoded_documents(docs.limit(0), vocabulary).collect() == []
