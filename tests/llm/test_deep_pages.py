"""Pages of thousands of nested elements, as broken templates make them.  All pages are made up."""

from __future__ import annotations

from reelrank.llm import extraction


def test_deeply_nested_pages_keep_their_text(spark):
    deep = "<div>" * 10_000 + "<p>Deep words</p>" + "</div>" * 10_000
    pages = [f"<html><body><nav>Menu</nav><article><p>Text {k}</p>{deep if k % 2 else ''}</article></body></html>" for k in range(6)] + [deep, deep]
    rows = [(k, f"http://a.example/{k}", page) for k, page in enumerate(pages)]
    found = {r["page_id"]: r["text"] for r in extraction.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Text {k}\nDeep words" if k % 2 else f"Text {k}" for k in range(6)} | {6: "Deep words", 7: "Deep words"}
