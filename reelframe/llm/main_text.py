"""The main text of web pages, found by the text that their tag paths carry.

For each path of tags from the root to a text, the characters and the punctuation marks of all its
texts are added up and divided by the number of its nodes. The two ratios are smoothed along the
page and fused into one score. Paths above a threshold hold content; the part of the page that
they share is the article, and all its blocks are returned in order. Parts that are no article
text by their tag or class (menus, adverts, comments, forms and so on) are never counted, unless
such a class or form encloses most of the page's text.
"""

from __future__ import annotations

import html
import os.path
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
#: Elements whose content is no markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math"}
#: Elements that are never part of an article's text.
_ASIDE = _RAW | {"head", "nav", "header", "footer", "aside", "button", "select", "menu", "dialog", "label", "input"}
#: Elements that no class, id or role makes such a part.
_WHOLE = {"html", "body", "main", "article"}
#: Classes, ids and roles that mark such parts, alone or joined with each other and with ``_PLACES``.
_ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "contentinfo", "cookie", "cookies", "consent", "disqus", "footer", "gdpr", "header", "login", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "promoted",
    "related", "replies", "reply", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget"}
#: Words that say where or in what shape such a part is.
_PLACES = {
    "", "area", "bar", "block", "bottom", "box", "container", "footer", "global", "inner", "item", "left", "links", "list", "main",
    "mobile", "outer", "page", "post", "primary", "right", "secondary", "section", "site", "slot", "sticky", "thread", "top", "wrap",
    "wrapper"}
#: Parts that may well be longer than the article.
_REPLIES = {"comment", "comments", "disqus", "replies", "reply"}
#: Elements that start and end inside a block of text.
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: What an opening tag closes if it is still open.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
           "option": {"option"}}
#: Elements that are a part of an article, never all of it.
_PARTS = {"p", "li", "ul", "ol", "dl", "dt", "dd", "table", "thead", "tbody", "tfoot", "tr", "td", "th", "blockquote", "pre", "figure",
          "figcaption", "h1", "h2", "h3", "h4", "h5", "h6"}
_MARKS = re.compile(r"[.,;:!?…。，！？、]")


def _aside_words(attributes: str) -> set[str]:
    """The words of those classes, ids and roles that mark a part as no article text."""
    found = set()
    for m in _NAMES.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").lower().split():
            words = set(re.split(r"[^a-z]+", name))
            if words & _ASIDE_NAMES and words <= _ASIDE_NAMES | _PLACES:
                found |= words & _ASIDE_NAMES
    return found


def text_blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """The blocks of text outside menus, adverts and the like, with the tag path of each.

    A path step is a tag's name and its position, so that parts of a page can be told apart.
    """
    doubtful: dict[str, int] = {}
    blocks = list(_all_blocks(page, doubtful))
    for path, text in blocks:
        for step in path:
            if step in doubtful:
                doubtful[step] += len(text)
    total = sum(len(text) for _, text in blocks)
    dropped = {step for step, size in doubtful.items() if 2 * size <= total}
    return [(path, text) for path, text in blocks if dropped.isdisjoint(path)]


def _all_blocks(page: str, doubtful: dict[str, int]) -> Iterator[tuple[tuple[str, ...], str]]:
    """The blocks outside parts that are never article text; ``doubtful`` gets the steps of those that may be."""
    stack: list[tuple[str, str, bool]] = []
    parts: list[str] = []
    at, number, lower = 0, 0, None

    def block() -> Iterator[tuple[tuple[str, ...], str]]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield tuple(step for _, step, _ in stack), text

    def aside() -> bool:
        return bool(stack) and stack[-1][2]

    for tag in iter(lambda: _TAG.search(page, at), None):
        if not aside():
            parts.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            if not tag[1] and name == "br":
                parts.append(" ")
            continue
        yield from block()
        if tag[1]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
            continue
        if name in _RAW:
            lower = lower or page.lower()
            end = lower.find(f"</{name}", at)
            at = len(page) if end < 0 else end
            continue
        if name in _VOID:
            continue
        if stack and stack[-1][0] == "p":
            stack.pop()
        elif stack and stack[-1][0] in _CLOSES.get(name, ()):
            stack.pop()
        names = set() if name in _WHOLE else _aside_words(tag[3])
        number += 1
        in_article = any(n == "article" for n, _, _ in stack)
        never = name in _ASIDE and not (name == "header" and in_article and not names)
        skip = aside() or never or bool(names & _REPLIES) or bool(_HIDDEN.search(tag[3]))
        stack.append((name, f"{name}#{number}", skip))
        if not skip and (names or name == "form"):
            doubtful[stack[-1][1]] = 0
    if not aside():
        parts.append(page[at:])
    yield from block()


def main_text(page: str | None) -> str:
    """The article of a page: its blocks joined by an empty line, or an empty text."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    kinds = [tuple(step.partition("#")[0] for step in path) for path, _ in blocks]
    sums: dict[tuple[str, ...], list[int]] = {}
    for kind, (_, text) in zip(kinds, blocks):
        total = sums.setdefault(kind, [0, 0, 0])
        total[0] += len(text)
        total[1] += len(_MARKS.findall(text))
        total[2] += 1
    length, marks = ([sums[kind][k] / sums[kind][2] for kind in kinds] for k in (0, 1))

    def smooth(row: list[float]) -> list[float]:
        return [(row[max(k - 1, 0)] + 2 * x + row[min(k + 1, len(row) - 1)]) / 4 for k, x in enumerate(row)]

    fused = [a * (1 + b) for a, b in zip(smooth(length), smooth(marks))]
    threshold = sum(fused) / len(fused) / 2
    content = [k for k, score in enumerate(fused) if score >= threshold]
    # An article or main element that holds most of the content text, or else what holds all of it.
    held: dict[tuple[str, ...], int] = {}
    for k in content:
        path, text = blocks[k]
        for depth in range(len(path) + 1):
            held[path[:depth]] = held.get(path[:depth], 0) + len(text)
    whole = held[()]
    named = [p for p, size in held.items() if 2 * size > whole and p and p[-1].partition("#")[0] in ("article", "main")]
    article = max(named, key=len) if named else tuple(os.path.commonprefix([blocks[k][0] for k in content]))
    while article and article[-1].partition("#")[0] in _PARTS:
        article = article[:-1]
    return "\n\n".join(text for path, text in blocks if path[:len(article)] == article)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` (the article, empty if there is none) and ``n_chars`` instead of the markup.

    A null page has an empty text. White space inside a block becomes one space, and blocks are
    joined by an empty line. Other columns are kept; ones named ``text`` or ``n_chars`` are replaced.
    """
    others = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(len(others))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             [*others, "text", "n_chars"])

    schema = StructType([*pages.select(*others).schema.fields, StructField("text", StringType()), StructField("n_chars", LongType())])
    return pages.select(*others, html_col).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What does the article on each web page say?"""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
