"""Extract the main text of web pages, with the help of what other pages of the host repeat."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from urllib.parse import urlsplit
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.columns import quoted
from spendlens.session import materialized

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold main text.
DROPPED = set("head script style template noscript iframe object svg canvas nav header footer aside form button select textarea dialog menu".split())
#: Words in a class, id or role that mark an element of the page around the article.
MARKS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navigation navbar menu breadcrumb breadcrumbs "
    "sidebar complementary footer contentinfo header masthead cookie cookies consent notice popup modal newsletter subscribe "
    "comment comments respond disqus reply replies share sharing social related recommended search dialog form".split()
)
#: What a new element closes although its end tag is missing.
CLOSES = {"li": {"li", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}}
WORD = re.compile(r"[A-Za-z]+")
#: The part of a page that holds no main text, whatever is in it.
NEVER = -1
#: Repeated words are cut out of a block from this many in a row on; a block with a larger share of them goes as a whole.
LONG_RUN, MOST = 20, 0.8
#: In an article, words are boilerplate only if they stand on half of the host's pages, and on this many at least.
FEWEST = 3


#: Comments and declarations, elements whose content is no markup, or one tag.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(script|style|textarea|title|noscript|iframe|template)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")


def _marked(attributes: str) -> tuple[bool, bool]:
    """Whether the attributes name a part around the article, or the article itself."""
    values = {m[0].lower(): m[1] or m[2] or m[3] for m in ATTRIBUTE.findall(attributes)}
    words = {w.lower() for k in ("class", "id", "role") for w in WORD.findall(values.get(k, ""))}
    return bool(words & MARKS) or "hidden" in values, values.get("role") in ("article", "main")


def _wrappers(blocks: list[tuple[bool, int, str]], parts: list[tuple[int, bool]]) -> set[int]:
    """The forms and marked elements that wrap the whole page instead of standing around its article.

    They hold an article, or are a form, and have more text than stands outside all such parts, or nothing stands there.
    """
    size: Counter[tuple[bool, int]] = Counter()
    for article, part, text in blocks:
        size[article, part] += len(text)
    outside, kept = size[False, 0], {0}
    wraps = [k for k in size if k[1] > 0 and size[k] > outside and (k[0] or parts[k[1]][1] or not outside)]
    if wraps:
        part = max(wraps, key=lambda k: (k[0], size[k]))[1]
        while part:
            kept.add(part)
            part = parts[part][0]
    return kept


def text_blocks(html: str) -> tuple[list[tuple[bool, bool, str]], bool]:
    """The text blocks of a page as ``(in the article, dropped by its element, text)``, and if it has an article."""
    opened: list[tuple[str, bool, int]] = []  # the last is the innermost dropped part around it
    blocks: list[tuple[bool, int, str]] = []
    parts: list[tuple[int, bool]] = [(0, False)]  # the part around each, and if it or one around it is a form
    articles: set[int] = set()
    text: list[str] = []
    at = 0

    def end_block() -> None:
        if words := unescape("".join(text)).split():
            blocks.append((*(opened[-1][1:] if opened else (False, 0)), " ".join(words)))
        text.clear()

    for m in MARKUP.finditer(html):
        text.append(html[at : m.start()])
        at, tag = m.end(), (m[3] or "").lower()
        if tag == "br":
            text.append(" ")
        if not tag or tag in VOID:
            continue
        if m[2]:
            same = next((k for k in range(len(opened) - 1, -1, -1) if opened[k][0] == tag), None)
            if tag not in INLINE or same is not None and opened[same - 1 if same else 0][1:] != opened[-1][1:]:
                end_block()
            if same is not None:
                del opened[same:]
            continue
        article, part = opened[-1][1:] if opened else (False, 0)
        marked, role = _marked(m[4]) if m[4] else (False, False)
        if tag not in INLINE:
            end_block()
            closed = CLOSES.get(tag, {"p"})
            while opened and opened[-1][0] in closed | INLINE and any(t in closed for t, _, _ in opened):
                opened.pop()
            article, part = opened[-1][1:] if opened else (False, 0)
        elif marked and not part:
            end_block()
        if tag in ("article", "main") or role:
            article = True
        elif tag not in ("html", "body"):
            if tag in DROPPED - {"form"}:
                part = NEVER
            elif part != NEVER and (tag == "form" or marked):
                parts.append((part, tag == "form" or parts[part][1]))
                part = len(parts) - 1
        if article:
            articles.add(part)
        opened.append((tag, article, part))
    text.append(html[at:])
    end_block()
    kept = {0} if 0 in articles else _wrappers(blocks, parts)
    return [(article, part not in kept, text) for article, part, text in blocks], bool(articles & kept)


def host_of(url: str | None) -> str:
    try:
        return urlsplit(url or "").hostname or ""
    except ValueError:
        return ""


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for page, content, url, html in zip(*(batch[c] for c in ("page", "content", "url", "html")), strict=True):
            blocks, has_article = text_blocks(html or "")
            main = [text for article, dropped, text in blocks if article and not dropped]
            around = [(text, not dropped and not has_article) for article, dropped, text in blocks if not article or dropped]
            rows.append((page, content, url, host_of(url), main, [t for t, _ in around], [u for _, u in around]))
        yield pd.DataFrame(rows, columns=["page", "content", "url", "host", "main", "around", "unsure"])


def without_repeats(blocks: list[str], unsure: list[bool], starts: list[int], n: int) -> str:
    """The unsure ``blocks`` without boilerplate; the page shares ``n`` words from each of ``starts`` on with another."""
    words = [b.split(" ") for b in blocks]
    total = sum(map(len, words))
    change = np.zeros(total + 1, int)
    np.add.at(change, starts, 1)
    np.add.at(change, np.asarray(starts, int) + n, -1)
    shared = np.cumsum(change)[:total] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], shared, [False]]).astype(int)))
    long = np.zeros(total, bool)
    for first, end in zip(edges[::2], edges[1::2], strict=True):
        long[first:end] = end - first >= LONG_RUN
    left, at = [], 0
    for block, open_ in zip(words, unsure, strict=True):
        here = slice(at, at := at + len(block))
        if open_ and shared[here].mean() <= MOST:
            left += [w for w, cut in zip(block, long[here], strict=True) if not cut]
    return " ".join(left)


def spread_phrases(articles: DataFrame, n: int) -> DataFrame:
    """``(host, phrases)``: the runs of ``n`` words in the articles of at least half of a host's pages.

    Only words that are spread as far can form them, so all others are left out first; these are counted by
    checksums, as one too many does no harm there. A host has no more such words or runs than two of its average
    pages. Copies of a page count once.
    """
    pages = articles.groupBy("host", "content").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("copies"))
    pages = materialized(pages, "pages")
    copies = articles.select("row", "host", "content").join(pages.where("copies > 1"), ["host", "content"]).where("row <> first")
    articles = articles.join(materialized(copies.select("row"), "pages"), "row", "left_anti")
    least = F.greatest(F.ceil(F.count(F.lit(1)) / 2), F.lit(FEWEST)).alias("least")
    hosts = materialized(pages.groupBy("host").agg(least, F.count(F.lit(1)).alias("pages")).where("pages >= least").select("host", "least"), "pages")

    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, main, common in zip(*(batch[c] for c in ("host", "main", "common")), strict=True):
                words, common = " ".join(main).split(" "), set(common)
                ends = [-1, *(i for i, w in enumerate(words) if crc32(w.encode()) not in common), len(words)]
                runs = ((a + 1, b) for a, b in zip(ends, ends[1:]) if b - a > n)
                rows += [(host, p) for p in {" ".join(words[i : i + n]) for a, b in runs for i in range(a, b - n + 1)}]
            yield pd.DataFrame(rows, columns=["host", "found"])

    # A word's key is a number: the host's checksum, then its own.
    site = F.shiftleft(F.crc32("host"), 32)
    words = F.array_distinct(F.transform(F.split(F.array_join("main", " "), " "), lambda w: site.bitwiseOR(F.crc32(w))))
    often = articles.join(hosts, "host", "left_semi").select(F.explode(words).alias("word")).groupBy("word").count().where(F.col("count") >= FEWEST)
    often = often.join(hosts, F.shiftrightunsigned("word", 32) == F.crc32("host")).where("count >= least")
    common = materialized(often.groupBy("host").agg(F.collect_list(F.col("word").bitwiseAND(F.lit(0xFFFFFFFF))).alias("common")), "pages")
    found = articles.select("host", "main").join(common, "host").mapInPandas(phrases, "host string, found string")
    found = found.groupBy("host", "found").count().join(hosts, "host").where("count >= least")
    return materialized(found.groupBy("host").agg(F.collect_list("found").alias("phrases")), "pages")


def without_phrases(blocks: list[str], phrases: set[str], n: int) -> str:
    """An article without the ``phrases`` of ``n`` words that its host repeats; one that is mostly made of them stays whole."""
    words = " ".join(blocks).split(" ")
    starts = [i for i in range(len(words) - n + 1) if " ".join(words[i : i + n]) in phrases]
    if 2 * len({i + k for i in starts for k in range(n)}) > len(words):
        return " ".join(blocks)
    return without_repeats(blocks, [True] * len(blocks), starts, n)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", n: int = 5) -> DataFrame:
    """``(page, url, text)``: the main text of every row of ``pages``, blocks joined by a space.

    In a page with an ``article`` or ``main`` element that is its text, without the parts
    that their element or class marks as something else, and without what half of the host's
    pages repeat in theirs, such as a menu that nothing marks. Passages that fewer articles
    share stay. Other pages keep what is not so
    marked and not boilerplate: long runs of words that another page of the host has too,
    outside its article, and blocks mostly made of shared words. For that, the token stream
    around each article is cut into suffixes, across block borders, each kept to its first
    ``n`` tokens, and equal suffixes of a host meet. Rows with equal html count as one page
    there, so a copy doesn't empty its original.
    A NULL or empty page has an empty text. Each row is judged by itself, whatever its id.
    """
    id_type = pages.schema[id_col].dataType.simpleString()
    read = pages.select(quoted(id_col).alias("page"), quoted(url_col).cast("string").alias("url"), quoted(html_col).cast("string").alias("html"))
    schema = f"page {id_type}, content long, url string, host string, main array<string>, around array<string>, unsure array<boolean>"
    parsed = read.withColumn("content", F.xxhash64("html")).mapInPandas(_parsed, schema)
    parsed = materialized(parsed.withColumn("row", F.monotonically_increasing_id()), "pages")

    # One row for each suffix of the token streams.
    waits = F.exists("unsure", lambda unsure: unsure)
    tokens = parsed.select("row", "content", "host", waits.alias("waits"), F.split(F.array_join("around", " "), " ").alias("t")).where(F.size("t") >= n)
    cut = F.transform(F.sequence(F.lit(1), F.size("t") - n + 1), lambda i: F.array_join(F.slice("t", i, n), " "))
    suffixes = tokens.select("row", "content", "host", "waits", F.posexplode(cut).alias("at", "suffix"))
    shared = suffixes.groupBy("host", "suffix").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a <> b")
    covered = suffixes.where("waits").join(shared.select("host", "suffix"), ["host", "suffix"], "left_semi")
    covered = covered.groupBy("row").agg(F.collect_list("at").alias("at"))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = (batch[c] for c in ("around", "unsure", "at"))
            texts = [without_repeats(list(a), list(u), [] if at is None else list(at), n) for a, u, at in zip(*columns, strict=True)]
            yield pd.DataFrame({"page": batch["page"], "url": batch["url"], "text": texts})

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [without_phrases(list(main), set(phrases), n) for main, phrases in zip(batch["main"], batch["phrases"], strict=True)]
            yield pd.DataFrame({"page": batch["page"], "url": batch["url"], "text": texts})

    result = f"page {id_type}, url string, text string"
    judged = parsed.where(waits).select("row", "page", "url", "around", "unsure").join(covered, "row", "left").drop("row").mapInPandas(judge, result)
    articles = parsed.where(~waits)
    phrases = spread_phrases(articles.where(F.size("main") > 0).select("row", "host", "content", "main"), n)
    settled = articles.join(phrases, "host", "left_anti").select("page", "url", F.array_join("main", " ").alias("text"))
    cleaned = articles.join(phrases, "host").select("page", "url", "main", "phrases").mapInPandas(clean, result)
    return settled.unionByName(cleaned).unionByName(judged)
