"""Token alignment against a plain comparison of all token ranges.  All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import chain

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelrank.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def files():
    with open(BYTES, encoding="utf-8") as a, open(PIECES, "rb") as b:
        return a.read(), b.read()


def odd_texts(n: int) -> list[str]:
    pick = random.Random(5)
    parts = ["a", "Über", "x1", "don't", "the.", "the", "hashing", ",", " ", " ", " ", " ", "\n", "\n", "\t", "\xa0", "\r", "　", "​",
             "<|endoftext|>", "<s>", "<0x41>", "▁", "ﬁ", "é", "\x00", "汉字", "🙂", "?!", "…", "it's."]
    return ["".join(pick.choices(parts, k=pick.randint(1, 12))) for _ in range(n)]


def spans(spelled: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(s) for s in spelled]).tolist()
    return list(zip([0, *ends], ends))


def by_hand(texts: list[str | None]) -> list[tuple]:
    """Every result column from whole-text ids and a comparison of all token ranges."""
    a_tok, b_tok = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    a_tok.encode_special_tokens = True
    a_bytes, b_bytes = alignment.byte_spellings(a_tok), alignment.piece_spellings(b_tok)
    rows = []
    for text in texts:
        a, b = ([], []) if not text else (a_tok.encode(f" {text}", add_special_tokens=False).ids, b_tok.encode(text))
        spelled = [[table[i] for i in ids] for table, ids in ((a_bytes, a), (b_bytes, b))]
        if text and any(b"".join(s) != f" {text}".encode() for s in spelled):
            a, b, spelled = [], [], [[], []]
        sa, sb = map(spans, spelled)
        links = [(i, j) for i, (s, e) in enumerate(sa) for j, (t, f) in enumerate(sb) if s < f and t < e]
        groups, ends, i, j = [], sorted({e for _, e in sa} & {e for _, e in sb}), 0, 0
        for end in ends:
            i2, j2 = sum(e <= end for _, e in sa), sum(e <= end for _, e in sb)
            groups.append(",".join(map(str, a[i:i2])) + "|" + ",".join(map(str, b[j:j2])))
            i, j = i2, j2
        rows.append((a, b, groups, [(a[i], b[j]) for i, j in links]))
    counts = Counter(link for *_, links in rows for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    return [(len(a), len(b), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "") for a, b, groups, links in rows]


def test_encoder_equals_whole_texts(files):
    encoder = alignment.PairEncoder(*files, remembered=50)
    a_tok, b_tok = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    a_tok.encode_special_tokens = True
    texts = odd_texts(20_000)
    batches = [encoder.encode(texts[k:k + 1000]) for k in range(0, len(texts), 1000)]
    for text, *ids in zip(texts, *(chain(*(side.packed("H") for side in x)) for x in zip(*batches))):
        a, b = (np.frombuffer(x, np.uint16).tolist() for x in ids)
        if "▁" in text:  # the second tokenizer turns it into a space
            assert (a, b) == ([], [])
        else:
            assert (a, b) == (a_tok.encode(f" {text}", add_special_tokens=False).ids, b_tok.encode(text))


@pytest.mark.parametrize("piece, block", [(1, 1), (4, 8), (64, 1 << 20)])
def test_merge_path_equals_all_ranges(piece, block):
    pick = random.Random(7)
    for _ in range(40):
        end = pick.randint(1, 60)
        a, b = (np.array(sorted({*pick.sample(range(1, end + 1), pick.randint(0, end)), end})) for _ in "ab")
        found = [link for part in alignment.merge_path(a, b, piece, block) for link in zip(*(x.tolist() for x in part))]
        sa, sb = (list(zip([0, *x[:-1]], x)) for x in (a, b))
        assert found == [(i, j, bool(e == f)) for i, (s, e) in enumerate(sa) for j, (t, f) in enumerate(sb) if s < f and t < e]


@pytest.mark.parametrize("frequent", [1 << 20, 40, 0])
def test_alignment_equals_all_ranges(spark, files, frequent):
    texts = [None, "", " ", "the", "the", *odd_texts(300), "the hashing of it. " * 60]
    docs = spark.createDataFrame([(None if k == 7 else k // 2 * 2, t, 1, 2) for k, t in enumerate(texts)], "doc_id long, text string, row int, n_a int")
    found = alignment.align_tokens(docs, *files, frequent_pairs=frequent).collect()
    ids = [None if k == 7 else k // 2 * 2 for k in range(len(texts))]
    assert Counter(map(tuple, found)) == Counter((i, *row) for i, row in zip(ids, by_hand(texts)))
    assert alignment.align_tokens(docs.limit(0), *files).count() == 0
