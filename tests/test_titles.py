"""Title lookup against a search of every title in catalog order."""

from __future__ import annotations

import re

import pytest

from reelrank.operators import titles
from reelrank.plans.inputs import Inputs

#: Made-up patterns: literal, in groups, repeated, optional, alternative, wide and invalid ones.
PATTERNS = ["(an)", "a.*e", "ing+", "(?:er|or)", "colou?r", "the ", "THE", "^a", "e$", "[ab]c", ".", "x{2}", "(", "[", "*a", "a{3,1}", "\\d+", "\\bthe\\b",
            "(?i)an", "(?=an)", "(o)\\1", "ſtr", "K", "straße", "STRASSE", "ı", "İ", "é", "E", "no such title", "\t the \n", " ", "", "a|b", "(ab)*", "\\", "\\x61n",
            "(?x) t h e", "(?-i:THE)", "(?#note)the", "ÅNG", "Σας"]


def _by_hand(text: str | None, rows: list) -> tuple:
    text = re.sub(r"^\s+|\s+$", "", text or "")
    if not text:
        return "blank", None, None
    for item, title in rows:
        if title == text:
            return "exact", item, title
    try:
        pattern = re.compile(text, re.IGNORECASE)
    except re.error:
        return "bad_pattern", None, None
    return next((("search", item, title) for item, title in rows if title is not None and pattern.search(title)), ("no_match", None, None))


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_lookup_equals_a_search_of_every_title(spark, request, tables):
    inp = Inputs.of(spark, request.getfixturevalue(tables))
    catalog = inp.serving().select("item_id", "title", "src_pos")
    last = catalog.agg({"src_pos": "max"}).first()[0]
    extra = ["Strand", "straße", "ſtroll", "Kelvin", "kale", "Ångström", "Σίσυφος σας", "İzmir", "ısı", "aa\nbb", "Zoo", "zoo", "Zoo"]
    more = spark.createDataFrame([(10 ** 9 + k, t, (last["file"], last["block"], last["row"] + 1 + k)) for k, t in enumerate(extra)], catalog.schema)
    catalog = catalog.unionByName(more)
    rows = [(r["item_id"], r["title"]) for r in catalog.orderBy("src_pos").collect()]
    asked = [r["query_text"] for r in inp.raw("title_queries").collect()] + PATTERNS + extra + [t.upper() for t in extra] + [None]
    queries = spark.createDataFrame(list(enumerate(asked)), "query_id long, query_text string")
    got = {r["query_id"]: tuple(r)[1:] for r in titles.lookup_titles(queries, catalog).collect()}
    wrong = {asked[k]: (got[k], _by_hand(t, rows)) for k, t in enumerate(asked) if got[k] != _by_hand(t, rows)}
    assert wrong == {} and len({v[0] for v in got.values()}) == 5


def test_characters_that_match_each_other_have_one_spelling():
    characters = [chr(c) for c in range(0x2000) if chr(c).isalpha()] + list("KÅſẞﬅﬆ")
    text = "\n".join(characters)
    for c in characters:
        for match in re.findall(re.escape(c), text, re.IGNORECASE):
            assert titles._folded(match) == titles._folded(c), (c, match)
