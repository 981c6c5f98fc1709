"""Plain-Python restatements of the catalog and content rules, used as brute-force checks
on the small tables."""

from __future__ import annotations

import ast
import math
import os
import re
from collections import Counter

import pandas as pd

from reelrank.functions.text import ENGLISH_STOP_WORDS

_NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def read(base: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def catalog_id(text):
    """Whole-number id of a text cell, else None."""
    if text is None:
        return None
    s = text.strip()
    if not _NUMBER.fullmatch(s):
        return None
    v = float(s)
    return int(v) if math.isfinite(v) and v == int(v) else None


def names(cell, key="name"):
    """``key`` values of the dict entries of a literal list cell."""
    if cell is None:
        return []
    try:
        value = ast.literal_eval(cell)
    except (ValueError, SyntaxError, MemoryError, RecursionError, TypeError):
        return []
    if not isinstance(value, list):
        return []
    return [e[key] for e in value if isinstance(e, dict) and key in e and e[key] is not None]


def director(cell):
    if cell is None:
        return ""
    try:
        value = ast.literal_eval(cell)
    except (ValueError, SyntaxError, MemoryError, RecursionError, TypeError):
        return ""
    if not isinstance(value, list):
        return ""
    for e in value:
        if isinstance(e, dict) and e.get("job") == "Director":
            return e.get("name") or ""
    return ""


def first_per_id(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    df["item_id"] = [catalog_id(v) for v in df["id"]]
    df = df[df["item_id"].notna()]
    df["item_id"] = df["item_id"].astype("int64")
    return df.drop_duplicates("item_id", keep="first")


def serving_content(base: str) -> dict[int, str]:
    """item_id -> content text of every catalog id."""
    meta = first_per_id(read(base, "movie_metadata"))
    kw = first_per_id(read(base, "keywords"))
    cr = first_per_id(read(base, "credits"))
    kw_str = {i: " ".join(names(c)) for i, c in zip(kw["item_id"], kw["keywords"])}
    cast_str = {i: " ".join(names(c)[:3]) for i, c in zip(cr["item_id"], cr["cast"])}
    dirs = {i: director(c) for i, c in zip(cr["item_id"], cr["crew"])}
    out = {}
    for i, g in zip(meta["item_id"], meta["genres"]):
        gs = " ".join(names(g))
        d = dirs.get(i, "")
        text = " ".join([gs * 3, d * 2, kw_str.get(i, ""), cast_str.get(i, "")])
        out[int(i)] = text.strip()
    return out


def term_counts(docs: dict[int, str]) -> dict[int, Counter]:
    stop = set(ENGLISH_STOP_WORDS)
    return {i: Counter(t for t in re.findall(r"\w{2,}", (text or "").lower()) if t not in stop)
            for i, text in docs.items()}


def tfidf(docs: dict[int, str], max_features: int = 20_000) -> dict[int, dict[str, float]]:
    counts = term_counts(docs)
    total, df = Counter(), Counter()
    for c in counts.values():
        total.update(c)
        df.update(c.keys())
    kept = sorted(total, key=lambda t: (-total[t], t))[:max_features]
    n = len(docs)
    idf = {t: math.log((1 + n) / (1 + df[t])) + 1 for t in kept}
    out = {}
    for i, c in counts.items():
        raw = {t: k * idf[t] for t, k in c.items() if t in idf}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        if norm > 0:
            out[i] = {t: v / norm for t, v in raw.items()}
    return out


def cosine(a: dict, b: dict) -> float:
    if len(a) > len(b):
        a, b = b, a
    return sum(w * b.get(t, 0.0) for t, w in a.items())


def neighbors(vectors: dict[int, dict], catalog: list[int], item: int, n: int):
    """[(neighbor, score)] ranked by cosine, ties to lower id, zero-similarity fill."""
    v = vectors.get(item, {})
    scored = [(o, round(cosine(v, vectors.get(o, {})), 12)) for o in catalog if o != item]
    scored.sort(key=lambda x: (-x[1], x[0]))
    return scored[:n]
