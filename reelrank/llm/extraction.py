"""Main text of web pages, by a wrapper inferred for each host.

A page is a stream of tags and texts.  Pages of one host come from a few templates, so their
streams are aligned one after the other into one expression without alternatives: a text is a
slot, a part that only some pages have becomes optional, and equal neighbours become a repeated
group.  The expression shows where the host keeps its articles: in an element made for them, or
else in the one with the most groups of repeated text blocks.  The text of a page is what stands
there, less menus, adverts, forms, comments and the like inside.

Pages first shrink to their own expressions, of which a host has few however many pages it has;
these are merged in buckets and then by host.  A null page is empty, a null url is a host of its
own, and a page without its host's article element is read as a whole."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.shipping import ship_by_value
from reelrank.llm.common import join_lookup
from reelrank.session import cut_lineage

ship_by_value(__name__)

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?>[^>\"']+|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*[\"']?([^\"'>]*)", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark meta link q s samp small span strike strong sub sup time tt u var wbr html".split())
_VOID = frozenset("hr input embed source track col base area param".split())
_CLOSED_BY_NEXT = frozenset("p li td th tr dt dd option".split())
#: Elements, and class, id or role names, that mark what is no part of an article.
_ASIDE_TAGS = frozenset("nav header footer aside form head menu button select dialog".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer footer form header login masthead menu modal nav navbar navigation newsletter notice notices popup promo "
    "related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: What may follow in such a name, as in ``comment-list``; ``no-sidebar`` or ``related-work`` is no such name.
_ASIDE_ENDS = _ASIDE_NAMES | frozenset("area author bar block body bottom box button buttons container inner item items left links list posts right section slot text top wrap wrapper".split())
#: Names that also say so at the end, as in ``reader-comments`` or ``main-nav``, unless the first word
#: says that the element only has or lacks such a part.
_ASIDE_LAST = frozenset("ad ads advert advertisement adverts breadcrumbs comment comments menu nav navbar newsletter popup sidebar".split())
_ABOUT_PARTS = frozenset("content has hide no show with without".split())
_ARTICLE_NAMES = ("article", "main")
_NEVER_ASIDE = frozenset("html body article main h1 h2 h3 h4 h5 h6".split())


def _is_aside(name: str) -> bool:
    """Whether a whole name, such as ``ad-2`` or ``site-footer``, says that it is no article."""
    words = re.findall(r"[a-z]+", name.removeprefix("site-").removeprefix("page-"))
    if not words:
        return False
    return words[0] in _ASIDE_NAMES and _ASIDE_ENDS.issuperset(words) or words[-1] in _ASIDE_LAST and words[0] not in _ABOUT_PARTS


def _label(tag: str, attributes: str) -> str:
    """The tag, and ``!`` if its names mark something beside the article."""
    if tag == "article":
        names = " ".join(_NAMES.findall(attributes)).lower().split() if attributes else ()
        return tag + "!" if any("comment" in name and _is_aside(name) for name in names) else tag
    if tag in _NEVER_ASIDE:
        return tag
    if tag in _ASIDE_TAGS:
        return tag + "!"
    for names in _NAMES.findall(attributes) if attributes else ():
        if any(map(_is_aside, names.lower().split())):
            return tag + "!"
    return tag


def read_page(page: str) -> list[tuple[str, str]]:
    """``("open", label)``, ``("close", label)`` and ``("text", raw)`` of a page.

    If all its article elements are inside others marked as beside the article, as in a form
    around the whole page, those around the first are not marked."""
    parts, around, holders = list(_read_parts(page)), [], None
    for k, (kind, label) in enumerate(parts):
        if kind == "open":
            if label in _ARTICLE_NAMES:
                marked = [at for at in around if parts[at][1].endswith("!")]
                if not marked:
                    return parts
                holders = holders or marked
            around.append(k)
        elif kind == "close":
            around.pop()
    for at in holders or ():
        depth, end = 1, at
        while depth:
            end += 1
            depth += {"open": 1, "close": -1}.get(parts[end][0], 0)
        parts[at], parts[end] = (("open", parts[at][1][:-1]), ("close", parts[at][1][:-1]))
    return parts


def _read_parts(page: str) -> Iterator[tuple[str, str]]:
    """The parts of a page as they stand, with elements that were left open closed.  Inline
    elements and white space between tags are left out."""
    at, stack = 0, []
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            yield "text", page[at:token.start()]
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag or tag in _INLINE:
            continue
        if tag == "br":
            yield "text", " "
        elif token[2]:
            if any(label.rstrip("!") == tag for label in stack):
                while True:
                    label = stack.pop()
                    yield "close", label
                    if label.rstrip("!") == tag:
                        break
        else:
            while stack and stack[-1].rstrip("!") in _CLOSED_BY_NEXT and (stack[-1].rstrip("!") == tag or stack[-1] == "p"):
                yield "close", stack.pop()
            label = _label(tag, token[4])
            yield "open", label
            if tag in _VOID or token[4].endswith("/"):
                yield "close", label
            else:
                stack.append(label)
    if at < len(page):
        yield "text", page[at:]
    while stack:
        yield "close", stack.pop()


#: Elements inside each other that a wrapper tells apart.
MAX_DEPTH = 64

# An expression is [label, optional, repeated, parts]; a text slot has the label "#".

def merge(a: list, b: list) -> list:
    """One expression for what either of two with the same label stands for."""
    return [a[0], a[1] or b[1], a[2] or b[2], align(a[3], b[3])]


def align(a: list, b: list) -> list:
    """Align two streams of parts: those with a partner are merged, the others are optional."""
    if a == b:
        return a
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in reversed(range(len(a))):
        for j in reversed(range(len(b))):
            best[i][j] = 1 + best[i + 1][j + 1] if a[i][0] == b[j][0] else max(best[i + 1][j], best[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i][0] == b[j][0]:
            out, i, j = [*out, merge(a[i], b[j])], i + 1, j + 1
        elif j == len(b) or i < len(a) and best[i + 1][j] >= best[i][j + 1]:
            out, i = [*out, [a[i][0], True, *a[i][2:]]], i + 1
        else:
            out, j = [*out, [b[j][0], True, *b[j][2:]]], j + 1
    return fold(out)


def fold(parts: list) -> list:
    """Turn neighbours with the same label into one repeated group."""
    out: list = []
    for part in parts:
        if out and out[-1][0] == part[0]:
            last = out[-1]
            out[-1] = [part[0], last[1] and part[1], part[0] != "#", last[3] if last[3] == part[3] else align(last[3], part[3])]
        else:
            out.append(part)
    return out


def page_expression(page: str) -> list:
    """The expression of a single page.  Elements below ``MAX_DEPTH`` others are left out of it and
    what they hold counts for the last of those, so that no page nests too deeply to be aligned."""
    open_parts: list[list] = [[]]
    deeper = 0
    for kind, value in read_page(page):
        if kind == "open" and len(open_parts) > MAX_DEPTH:
            deeper += 1
        elif kind == "close" and deeper:
            deeper -= 1
        elif kind == "open":
            open_parts.append([])
        elif kind == "close":
            parts = fold(open_parts.pop())
            open_parts[-1].append([value, False, False, [] if value.endswith("!") else parts])
        elif value.strip():
            open_parts[-1].append(["#", False, False, []])
    return ["page", False, False, fold(open_parts[0])]


def article_path(wrapper: list) -> str:
    """Labels from the top to the element that holds the host's articles."""
    def slots(part: list) -> int:
        return sum((2 if p[2] else 1) * (p[3] != [] and any(q[0] == "#" for q in p[3])) for p in part[3])

    found, todo = [], [((), wrapper)]
    while todo:
        path, part = todo.pop()
        if not part[0].endswith("!"):
            if path:
                found.append((part[0] in _ARTICLE_NAMES, part[0] == "article", slots(part), -len(path), path))
            todo += [((*path, p[0]), p) for p in part[3] if p[0] != "#"]
    return "/".join(max(found)[-1]) if found else ""


def article_text(page: str, path: str) -> str:
    """The text blocks below ``path``, or of the whole page if it has no such element."""
    inside, whole, block, labels = [], [], [], []
    aside = within = 0

    def end_block() -> None:
        if text := " ".join(unescape("".join(block)).split()):
            whole.append(text)
            if within:
                inside.append(text)
        block.clear()

    for kind, value in read_page(page):
        if kind == "text":
            if not aside:
                block.append(value)
            continue
        end_block()
        if kind == "open":
            labels.append(value)
            aside += value.endswith("!")
            within += "/".join(labels) == path
        else:
            within -= "/".join(labels) == path
            aside -= value.endswith("!")
            labels.pop()
    end_block()
    return "\n".join(inside or whole)


def host_wrappers(pages: DataFrame, buckets: int = 64) -> DataFrame:
    """``(host, wrapper, path)``: the expression of each host as JSON and where its articles are."""
    def shrink(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            yield pd.DataFrame({"host": frame["host"], "wrapper": [json.dumps(page_expression(p)) for p in frame["html"]]})

    def join(group: pd.DataFrame) -> pd.DataFrame:
        wrapper = None
        for text in sorted(group["wrapper"]):
            wrapper = json.loads(text) if wrapper is None else merge(wrapper, json.loads(text))
        return pd.DataFrame({"host": group["host"].iloc[:1], "wrapper": json.dumps(wrapper), "path": article_path(wrapper)})

    kind = "host string, wrapper string, path string"
    own = pages.select("host", "html").mapInPandas(shrink, "host string, wrapper string").distinct()
    some = own.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(buckets))).applyInPandas(lambda _, group: join(group), kind)
    return some.groupBy("host").applyInPandas(join, kind)


def extract_articles(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id, url, text, n_chars)`` of every page."""
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[^/]*//(?:[^/@]*@)?([^/:?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"), host.alias("host"))
    paths = cut_lineage(host_wrappers(rows)).select("host", "path")

    def texts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for pages, paths in batches:
            yield pd.Series([article_text(page, path) for page, path in zip(pages, paths)], dtype="object")

    text = F.pandas_udf(texts, "string", F.PandasUDFType.SCALAR_ITER)("html", "path")
    return (join_lookup(rows, paths, "host").select(F.col("id").alias(id_col), F.col("url").alias(url_col), text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
