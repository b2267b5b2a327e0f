"""Byte-pair encoding of whole texts by walking the trie of their words.

A text is split into words as the vocabulary's pre-tokenizer does, and each
distinct word is encoded once.  The words of a batch form a trie: in byte order,
a word shares the path of its longest common prefix with the word before it.
Walking that order depth first, each trie node keeps the last token of the
encoding of its prefix and that encoding itself, so shared prefixes are encoded
once.

The last token of a prefix is enough to go on: the encoding of a longer prefix
ends in a token whose start is some earlier node, and of the tokens that could
end there exactly one fits the last token of that node, that is, the two stay
apart when their joined bytes are encoded.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies split text into words: letters, numbers and other signs with a
#: space before them, English contractions, and white space.
WORDS = r""" ?\p{L}+| ?\p{N}+|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _splitter() -> re.Pattern:
    """``WORDS`` for texts of 16-bit characters, with each class written out for the faster engine."""
    signs = "".join(map(chr, range(0x10000)))
    classes = {}
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        runs = [m.span() for m in regex.finditer(f"{name}+", signs)]
        classes[name] = "".join(f"\\u{a:04x}-\\u{b - 1:04x}" for a, b in runs)
    pattern = WORDS.replace(r"[^\s\p{L}\p{N}]", "[^" + "".join(classes.values()) + "]") \
        .replace(r"\S", f"[^{classes[chr(92) + 's']}]")
    for name, members in classes.items():
        pattern = pattern.replace(name, f"[{members}]")
    return re.compile(pattern)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, and its byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TrieEncoder:
    """Encodes and decodes texts with a byte-level BPE vocabulary in tokenizer JSON."""

    MOST_WORDS = 1_000_000  # words whose encodings are remembered; bounds memory, not results

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = _byte_letters()
        raw = {token: bytes(letters[c] for c in token) for token in spec["model"]["vocab"]}
        self.ids = {raw[token]: i.to_bytes(4, "little") for token, i in spec["model"]["vocab"].items()}
        #: The length of the longest token that ends in two given bytes.
        self.starts: dict[bytes, int] = defaultdict(lambda: 1)
        for token in self.ids:
            self.starts[token[-2:]] = max(self.starts[token[-2:]], len(token))
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merges = {(raw[a], raw[b]): rank for rank, (a, b) in enumerate(pairs)}
        #: Of each merged token, when it is made and from which halves.
        self.made = {a + b: (rank, a, b) for (a, b), rank in self.merges.items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        tokens = {i: raw[token] for token, i in spec["model"]["vocab"].items()} \
            | {i: token.encode() for token, i in self.special.items()}
        self.parts = np.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], dtype=object)
        longest_first = sorted(self.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None
        self.split, self.wide, self.split_wide = _splitter(), re.compile("[^\0-\uffff]"), regex.compile(WORDS)
        self.known: dict[str, bytes] = {}
        self.apart: dict[tuple[bytes, bytes], bool] = {}

    def _fits(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens are the encoding of their joined bytes.

        Merges are undone from the last to the first.  The tokens stay apart unless
        the pieces that meet at their border would have merged before one of the
        pieces grew further.  Equal merges go from left to right.
        """
        before = len(self.merges)
        one = self.made.get(left, (-1, b"", b""))
        two = self.made.get(right, (-1, b"", b""))
        while True:
            if self.merges.get((left, right), before) < before:
                return False
            if one[0] > two[0]:
                before, left = one[0], one[2]
                one = self.made.get(left, (-1, b"", b""))
            elif two[0] >= 0:
                before, right = two[0] + 1, two[1]
                two = self.made.get(right, (-1, b"", b""))
            else:
                return True

    def learn(self, words: Iterable[str]) -> None:
        """Encode words by a depth-first walk through their trie."""
        ids, apart, fits, starts = self.ids, self.apart, self._fits, self.starts
        path: list[tuple[bytes, bytes]] = [(b"", b"")]  # of each prefix: its last token, its encoding
        before = b""
        for word in sorted(w.encode("utf-8", "surrogatepass") for w in words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del path[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - starts[word[end - 2:end]]), end):
                    token = word[start:end]
                    if token in ids:
                        pair = (path[start][0], token)
                        fit = apart.get(pair)
                        if fit is None:
                            fit = apart[pair] = fits(*pair)
                        if fit:
                            path.append((token, path[start][1] + ids[token]))
                            break
            self.known[word.decode("utf-8", "surrogatepass")] = path[-1][1]
            before = word

    def _words(self, text: str) -> list[str]:
        split = self.split_wide if self.wide.search(text) else self.split
        if not self.marks or not self.marks.search(text):
            return split.findall(text)
        pieces = self.marks.split(text)
        return [w for p in pieces for w in ([p] if p in self.special else split.findall(p))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        if len(self.known) > self.MOST_WORDS:
            self.known.clear()
        if len(self.apart) > self.MOST_WORDS:
            self.apart.clear()
        self.known.update((token, i.to_bytes(4, "little")) for token, i in self.special.items())
        cut = [self._words(text) for text in texts]
        self.learn(set().union(*cut).difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(self.parts[np.frombuffer(ids, dtype="<u4")].tolist()).decode("utf-8", "replace")


_ENCODERS: dict[str, TrieEncoder] = {}


def _encoder(vocabulary: str) -> TrieEncoder:
    """One encoder for all tasks of a Python worker that imports this module."""
    if vocabulary not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[vocabulary] = TrieEncoder(vocabulary)
    return _ENCODERS[vocabulary]


def _batches(texts: list[str], most: int) -> Iterator[list[str]]:
    """Consecutive texts of about ``most`` characters together, one at least."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part


def encoded_documents(docs: DataFrame, vocabulary: str, with_ids: bool = False) -> DataFrame:
    """Token counts and digests of every document's encoding and of the text decoded from it.

    ``vocabulary`` is the content of a byte-level tokenizer JSON file.  Columns:
    ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned
    32-bit integers), ``decoded_sha256`` (of the decoded text in UTF-8), and with
    ``with_ids`` also ``ids``, these integers as bytes.  The strings of special tokens in a text
    become these tokens.  Null texts count as empty, empty texts have no tokens,
    every row gives one row, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(shared.value)
        for frame in frames:
            texts = [t or "" for t in frame["text"]]
            rows = []
            for part in _batches(texts, 4_000_000):
                for ids in encoder.encode(part):
                    text = encoder.decode(ids).encode("utf-8", "surrogatepass")
                    row = (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest())
                    rows.append((*row, ids) if with_ids else row)
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "ids"][:3 + with_ids])
            out.insert(0, "doc_id", frame["doc_id"].array)
            yield out

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, schema)
