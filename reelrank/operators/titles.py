"""Typed titles resolved to catalog items, exactly or by a case-insensitive pattern.

A pattern that must contain some letters in a row can only match titles that have them too.  An
index from groups of three letters to titles narrows the search to those with the pattern's rarest
group; the pattern itself is then tried on these.  Only patterns without such letters (``.*``, ``[ab]``)
are tried on title after title, until the first match."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from re import _constants as ops
from re import _parser

from reelrank.functions.shipping import ship_by_value
from reelrank.functions.text import strip_ws
from reelrank.session import cut_lineage
from reelrank.sources.tables import POS

ship_by_value(__name__)

_GROUP = 3


def _folded(text: str) -> str:
    """One spelling for all characters that a case-insensitive pattern takes for each other."""
    return text.replace("İ", "I").upper().casefold()


def letter_groups(text: str) -> set[str]:
    folded = _folded(text)
    return {folded[k:k + _GROUP] for k in range(len(folded) - _GROUP + 1)}


def _literals(parsed) -> list[str]:
    """Runs of characters that every match of a parsed pattern contains; ``\\0`` parts them."""
    out = []
    for op, value in parsed:
        if op is ops.LITERAL:
            out.append(chr(value))
        elif op is ops.SUBPATTERN and not value[1] and not value[2]:
            out += _literals(value[3])
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[0] > 0:
            out += ["\0", *_literals(value[2]), "\0"]
        elif op is not ops.AT:
            out.append("\0")
    return out


@lru_cache(maxsize=4096)
def compiled(text: str) -> re.Pattern | None:
    """The pattern, ignoring case; None if it is none."""
    try:
        return re.compile(text, re.IGNORECASE)
    except (re.error, RecursionError, OverflowError):
        return None


def required_groups(text: str) -> set[str]:
    """Letter groups that every title matched by a valid pattern has."""
    return {g for run in "".join(_literals(_parser.parse(text, re.IGNORECASE))).split("\0") for g in letter_groups(run)}


def _patterns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Letter groups per pattern: none if the search can't be narrowed, null if it is no pattern."""
    for frame in batches:
        yield pd.DataFrame({"text": frame["text"], "groups": [sorted(required_groups(t)) if compiled(t) else None for t in frame["text"]]})


def _title_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in batches:
        yield pd.DataFrame({"title": frame["title"], "groups": [sorted(letter_groups(t)) for t in frame["title"]]})


def _matching(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in batches:
        yield frame[[compiled(text).search(title) is not None for text, title in zip(frame["text"], frame["title"])]]


def _first_matches(_, patterns: pd.DataFrame, titles: pd.DataFrame) -> pd.DataFrame:
    """The first of some titles, which come with their order, that each pattern matches."""
    found = []
    ordered = titles.sort_values("place")["title"].tolist() if len(titles) else []
    for text in patterns["text"] if len(patterns) else ():
        search = compiled(text).search
        found += [(text, title) for title in (next(filter(search, ordered), None),) if title is not None]
    return pd.DataFrame(found, columns=["text", "title"])


def _search(texts: DataFrame, titles: DataFrame, n_parts: int) -> DataFrame:
    """``(text, bad, first)``: whether each text is no pattern, and the item of the first title it matches."""
    patterns = cut_lineage(texts.mapInPandas(_patterns, "text string, groups array<string>"))
    # Equal titles match alike, so only the first of them counts.
    firsts = cut_lineage(titles.groupBy("title").agg(F.min(F.struct(POS, "item_id")).alias("first")))
    index = cut_lineage(firsts.select("title").mapInPandas(_title_groups, "title string, groups array<string>")
                        .select("title", F.explode("groups").alias("group")))
    sizes = index.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    rarest = Window.partitionBy("text").orderBy(F.coalesce("n", F.lit(0)), "group")
    narrowed = (patterns.select("text", F.explode("groups").alias("group")).join(sizes, "group", "left")
                .withColumn("_rank", F.row_number().over(rarest)).where("_rank = 1").select("text", "group"))
    some = narrowed.join(index, "group").select("text", "title").mapInPandas(_matching, "text string, title string")
    # The others meet every title, in parts that all start with early ones.
    place = F.row_number().over(Window.partitionBy("_part").orderBy("first"))
    parts = firsts.withColumn("_part", F.pmod(F.xxhash64("title"), F.lit(n_parts)).cast("int")).select("_part", "title", place.alias("place"))
    wide = patterns.where(F.size("groups") == 0).select("text", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))).alias("_part"))
    any_ = wide.groupBy("_part").cogroup(parts.groupBy("_part")).applyInPandas(_first_matches, "text string, title string")
    found = some.unionByName(any_).join(firsts, "title").groupBy("text").agg(F.min("first").alias("first"))
    return patterns.join(found, "text", "left").select("text", F.col("groups").isNull().alias("bad"), F.col("first.item_id").alias("first"))


def lookup_titles(queries: DataFrame, catalog: DataFrame, n_parts: int | None = None) -> DataFrame:
    """Resolve typed titles: ``(query_id, status, item_id, title)``.

    Text is stripped of surrounding white space.  Status is 'blank', 'exact' (the first row with an
    equal title), 'search' (the first row whose title contains a match of the text as a
    case-insensitive regular expression), 'bad_pattern' or 'no_match'.  Null titles never match.
    Each different text is searched once."""
    asked = queries.select("query_id", F.coalesce(strip_ws(F.col("query_text")), F.lit("")).alias("text"))
    titled = catalog.where(F.col("title").isNotNull()).select("item_id", "title", POS)
    exact = titled.groupBy(F.col("title").alias("text")).agg(F.min_by("item_id", POS).alias("exact"))
    known = cut_lineage(asked.select("text").distinct().join(exact, "text", "left"))
    open_ = known.where(F.col("exact").isNull() & (F.col("text") != "")).select("text")
    searched = _search(open_, titled, n_parts or int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    status = (F.when(F.col("text") == "", "blank").when(F.col("exact").isNotNull(), "exact").when(F.col("bad"), "bad_pattern")
              .when(F.col("first").isNotNull(), "search").otherwise("no_match"))
    item = F.when(F.col("text") != "", F.coalesce("exact", "first"))
    found = asked.join(known, "text").join(searched, "text", "left").select("query_id", status.alias("status"), item.alias("item_id"))
    return found.join(titled.select("item_id", "title"), "item_id", "left").select("query_id", "status", "item_id", "title")
