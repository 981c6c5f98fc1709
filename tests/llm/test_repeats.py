"""Periodic runs against a search of all periods.  All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np

from reelrank.llm import repeats


def all_runs(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """Every maximal stretch for each period in turn, the smallest period first."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start + q >= max(least, 2 * q):
                    found.setdefault((start, i - start + q), q)
                start = i + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_equal_all_periods():
    pick = random.Random(3)
    texts = [[pick.randrange(pick.choice([1, 2, 3, 6])) for _ in range(pick.randint(0, 90))] for _ in range(600)]
    for unit in ("ab", "aab", "aabaaba", "abcabcd", "aaaab"):
        texts += [list((unit * 40)[:n]) for n in range(10, 120, 7)] + [[*"xy", *unit * 5, *"zz", *unit * 9, *"b"]]
    codes = {w: k for k, w in enumerate(dict.fromkeys(w for t in texts for w in t))}
    for least in (2, 12):
        for group in (texts, *([t] for t in texts[:60])):
            sizes = [len(t) for t in group]
            runs = repeats.periodic_runs(np.array([codes[w] for t in group for w in t], np.int32),
                                         np.repeat(np.arange(len(group), dtype=np.int32), sizes), least)
            starts = np.cumsum(sizes) - sizes
            assert [tuple(r) for r in runs[["start", "length", "period"]].to_numpy()] == [
                (s + a, n, q) for a, t in zip(starts, group) for s, n, q in all_runs(t, least)]


def by_hand(doc_id: int | None, text: str | None, loop: bool) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    h, n = zlib.crc32(str(doc_id).encode()), len(words)
    if loop and doc_id is not None and h % 10 == 0 and n:
        g = h // 10
        a = g % n
        p = 1 + (n - a) // (3 + g % 8)
        words = [words[i if i < a else a + (i - a) % p] for i in range(n)]
    runs = all_runs(words)
    kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + m for s, m, q in runs)]
    top = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
    return (doc_id, len(runs), *top, top[1] and 1000 * top[1] // top[2],
            *(hashlib.sha256(x.encode()).hexdigest() for x in ("".join(f"{s},{m},{q}\n" for s, m, q in runs), " ".join(kept))))


def test_reports_equal_all_periods(spark):
    pick = random.Random(4)
    texts = [None, "", " \n\t", "a", "a " * 400, "  \u0085 é " * 30, " lead  and\x0btail \x1c "]
    texts += [" ".join(pick.choice(["on", "an", "er", "it."]) for _ in range(pick.randint(1, 150))) + pick.choice(["", "\n", " x" * 20]) for _ in range(250)]
    rows = [(None if k == 3 else k // 2 * 2, t, 0, 0) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int, start int")
    for loop in (False, True):
        found = sorted(map(tuple, repeats.find_repeats(docs, loop).collect()), key=str)
        assert found == sorted((by_hand(i, t, loop) for i, t, *_ in rows), key=str)
    assert repeats.find_repeats(docs.limit(0)).count() == 0


def test_one_very_long_repeat():
    words = np.zeros(300_000, np.int32)
    assert repeats.periodic_runs(words, words).to_numpy().tolist() == [[0, 300_000, 1]]
