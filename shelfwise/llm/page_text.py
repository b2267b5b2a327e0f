"""Extracting the main text of web pages with a suffix array for each host.

A page's markup says where its text stands.  Text in menus, footers, adverts, forms
and the like is never main text; what a page marks as its article always is.
Pages without such a mark are judged by repetition: the token streams of a
host's pages (all text outside marked articles) are sorted by suffix, equal
neighbours are substrings that several pages repeat, and blocks covered by
them are boilerplate.  The unique runs stay.

Only the first ``RUN`` tokens of suffixes are compared: the substrings of that
length which repeat cover the same tokens as all longer ones.  So tasks sort
the suffixes of their own pages, and pass on one row for each distinct run; these
are merged by host and run, and no task needs all pages of a host.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelfwise.llm.common import stored

#: Tokens of a run, pages that must repeat it, and the share of a block that runs must cover.
RUN, PAGES, COVER = 5, 3, 0.8

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)|
                      <[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.I | re.S | re.X)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

_BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
                 h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section summary table
                 tbody td tfoot th thead tr ul""".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_NEVER_MAIN = set("head nav footer aside form menu dialog button select".split())
_ROLES = set("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
#: Words in class names and ids of parts that are not main text.
_NAMES = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion nav navbar navigation menu
                breadcrumb breadcrumbs footer sidebar widget comment comments disqus reply replies cookie cookies consent gdpr
                notice notices popup modal overlay newsletter subscribe subscription signup login share sharing social related
                recommended recommendations pagination pager toolbar search""".split())
_HEADER_NAMES = set("header banner masthead topbar".split())


class _Open(NamedTuple):
    """An open element: its tag, whether its text is boilerplate, and how surely it is the article."""
    tag: str
    aside: bool
    main: int


class Block(NamedTuple):
    text: str
    aside: bool
    main: int  # 2 in an article, 1 in the page's main part, 0 elsewhere


def _element(tag: str, attributes: str, parent: _Open) -> _Open:
    found = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(attributes)} if attributes.strip(" /") else {}
    parts = [p.lower() for p in _NAME_PART.findall(f"{found.get('class', '')} {found.get('id', '')}")]
    # "has-sidebar" and the like describe a page's layout, not the part itself.
    names = {p for before, p in zip(["", *parts], parts) if before not in ("has", "with", "no", "without")}
    if tag in ("html", "body"):
        names = set()
    role = found.get("role", "").lower()
    main = max(parent.main, 2 if tag == "article" or found.get("itemprop") == "articleBody" else
               1 if tag == "main" or role == "main" else 0)
    header = parent.main < 2 and (tag == "header" or bool(names & _HEADER_NAMES))
    aside = (parent.aside or header or tag in _NEVER_MAIN or role in _ROLES or bool(names & _NAMES) or "hidden" in found)
    return _Open(tag, aside, main)


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page with text, in page order, references decoded and white space single."""
    blocks, parts = [], []
    stack = [_Open("", False, 0)]

    def close_block() -> None:
        if text := " ".join(unescape("".join(parts)).split()):
            blocks.append(Block(text, stack[-1].aside, stack[-1].main))
        parts.clear()

    at = 0
    for match in _TAG.finditer(html):
        parts.append(html[at:match.start()])
        at = match.end()
        closing, tag = match[2], (match[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        if tag in _BLOCKS:
            close_block()
            if stack[-1].tag == "p":  # a paragraph ends where the next block starts
                stack.pop()
        if closing:
            place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if place:
                if stack[-1].aside != stack[place - 1].aside:
                    close_block()
                del stack[place:]
        elif tag not in _VOID and not match[4].endswith("/"):
            element = _element(tag, match[4], stack[-1])
            if element.aside != stack[-1].aside:
                close_block()
            if tag in _BLOCKS or element[1:] != stack[-1][1:]:
                stack.append(element)
    parts.append(html[at:])
    close_block()
    return blocks


def marked_text(blocks: list[Block]) -> str | None:
    """The text of the page's article, or else its main part; null if it marks neither."""
    most = max((b.main for b in blocks), default=0)
    return "\n".join(b.text for b in blocks if b.main == most and not b.aside) if most else None


def suffix_ranks(tokens: np.ndarray) -> np.ndarray:
    """The rank of each suffix among all, by its first ``RUN`` tokens; equal starts have equal ranks."""
    ranks, length = np.unique(tokens, return_inverse=True)[1].astype(np.int64), 1
    while length < RUN:
        step = min(length, RUN - length)
        following = np.concatenate([ranks[step:] + 1, np.zeros(step, np.int64)])
        ranks = np.unique(ranks * (len(ranks) + 2) + following, return_inverse=True)[1].astype(np.int64)
        length += step
    return ranks


def _stream(blocks: list[Block]) -> list[str]:
    return [t for b in blocks if not b.main for t in b.text.split()]


def _run_key(host: str, tokens: list[str]) -> int:
    return xxh3_64_intdigest("\n".join([host, *tokens])) - (1 << 63)


def _repeated_runs(host: str, streams: list[list[str]]) -> pd.DataFrame:
    """Each distinct run of a host's streams with the number of streams that hold it."""
    tokens = [t for s in streams for t in s]
    page = np.repeat(np.arange(len(streams)), [len(s) for s in streams])
    codes = {t: i for i, t in enumerate(dict.fromkeys(tokens))}
    ranks = suffix_ranks(np.array([codes[t] for t in tokens], dtype=np.int64))
    inside = np.flatnonzero(page[:len(page) - RUN + 1] == page[RUN - 1:])  # runs within one page
    seen = inside[np.unique(np.stack([ranks[inside], page[inside]]), axis=1, return_index=True)[1]]
    _, first, times = np.unique(ranks[seen], return_index=True, return_counts=True)
    return pd.DataFrame({"run": [_run_key(host, tokens[i:i + RUN]) for i in seen[first]], "pages": times})


def _surveyed(pages: DataFrame) -> DataFrame:
    """Rows of two kinds: ``run`` and ``pages``, or an unmarked page with its ``blocks`` and their runs."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            by_host: dict[str, list] = {}
            for page_id, url, html in zip(frame["page_id"], frame["url"], frame["html"]):
                blocks = page_blocks(html or "")
                host = (url or "").partition("://")[2].split("/")[0].lower()
                stream = _stream(blocks)
                if len(stream) >= RUN:
                    by_host.setdefault(host, []).append(stream)
                if blocks and marked_text(blocks) is None:
                    keys = [_run_key(host, stream[i:i + RUN]) for i in range(len(stream) - RUN + 1)]
                    yield pd.DataFrame({"run": [None], "pages": [None], "page_id": [page_id], "url": [url],
                                        "blocks": [[b.text for b in blocks]], "asides": [[b.aside for b in blocks]],
                                        "runs": [keys]}).astype({"run": "Int64", "pages": "Int64"})
            for host, streams in by_host.items():
                yield _repeated_runs(host, streams).assign(page_id=None, url=None, blocks=None, asides=None, runs=None)

    return pages.mapInPandas(run, """run long, pages long, page_id string, url string, blocks array<string>,
                                     asides array<boolean>, runs array<long>""")


def _unique_text(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The blocks that repeated runs, given by the places of their first tokens, do not cover."""
    for frame in frames:
        texts = []
        for blocks, asides, repeated in zip(frame["blocks"], frame["asides"], frame["repeated"]):
            sizes = [len(b.split()) for b in blocks]
            covered = np.zeros(sum(sizes) + RUN, dtype=bool)
            for i in range(RUN):
                covered[np.asarray(repeated, dtype=np.int64) + i] = True
            ends = np.cumsum(sizes)
            texts.append("\n".join(b for b, aside, n, end in zip(blocks, asides, sizes, ends)
                                   if not aside and covered[end - n:end].sum() < COVER * n))
        yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": texts})


def _marked_texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = [(blocks := page_blocks(html or "")) and marked_text(blocks) for html in frame["html"]]
        texts = pd.Series(["" if text == [] else text for text in found], index=frame.index, dtype=object)
        yield frame[["page_id", "url"]].assign(text=texts)[texts.notna()]


def main_texts(pages: DataFrame) -> DataFrame:
    """One row per page (``page_id``, ``url``, ``html``) with its main ``text`` and ``n_chars``.

    Blocks stand in page order, one a line.  Null and empty pages, and pages that hold
    nothing but boilerplate, have an empty text.  Repeated rows and null ids or URLs each
    keep their row; other columns are ignored.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    rows = pages.select(F.col("page_id").cast("string"), "url", "html")
    surveyed = stored(_surveyed(rows), "page-runs")
    repeated = surveyed.where("run is not null").groupBy("run").agg(F.sum("pages").alias("n")).where(f"n >= {PAGES}")
    unmarked = stored(surveyed.where("run is null").drop("run", "pages")
                      .withColumn("row", F.monotonically_increasing_id()), "unmarked-pages")
    places = unmarked.select("row", F.posexplode("runs").alias("place", "run")).join(repeated, "run") \
        .groupBy("row").agg(F.collect_list("place").alias("repeated"))
    unique = unmarked.drop("runs").join(places, "row", "left") \
        .withColumn("repeated", F.coalesce("repeated", F.array().cast("array<int>"))) \
        .mapInPandas(_unique_text, "page_id string, url string, text string")
    marked = rows.mapInPandas(_marked_texts, "page_id string, url string, text string")
    return marked.unionByName(unique).select(F.col("page_id").cast(kind), "url", "text",
                                             F.char_length("text").cast("long").alias("n_chars"))
