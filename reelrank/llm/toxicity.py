"""Toxicity scores by a small bidirectional gated recurrent network.

A word enters the network as what it and its character sequences say about toxic texts: the
log-odds of its occurrence in toxic against other labelled texts.  The network reads windows of
32 words, every second half shared with the next window, in both directions, and pools its
states by attention.  A text's score follows from its highest window.

The network is trained in numpy on a bounded sample of labelled texts; labels mark texts, not
windows, so a toxic text is first represented by the window with the strongest words, then by
the one that the network finds.  Words of 64 bytes or more, as in scripts without spaces, are read
as overlapping pieces that take the place of words.  Null and empty texts have one empty window.  Without labels of
both kinds every score is 0."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.shipping import ship_by_value
from reelrank.llm.common import as_bytes

ship_by_value(__name__)

WINDOW, STEP, HIDDEN, INPUTS = 32, 16, 8, 4
_GRAMS, _REMEMBERED_WORDS, _MARKS = (4, 5, 6), 300_000, b".,;:!?\"'()[]*%$&#|"

#: Pieces of a long word overlap by all but one byte of the longest sequence, so none is cut.
_LONG, _PIECE, _INNER = 64, 32, b"\0"
_PIECE_STEP = _PIECE - max(_GRAMS) + 1


def split_words(text: bytes) -> list[bytes]:
    """Lower-case words, long ones in pieces; a mark tells pieces from inside a word."""
    words = text.lower().split()
    if max(map(len, words), default=0) < _LONG:
        return words
    return [piece for w in words for piece in ([w] if len(w) < _LONG else [
        (_INNER if at else b"") + w[at:at + _PIECE] for at in range(0, len(w) - max(_GRAMS) + 1, _PIECE_STEP)])]


def _grams(word: bytes) -> set[bytes]:
    marked = word[1:] if word.startswith(_INNER) else b"^" + word
    return {marked[i:i + n] for n in _GRAMS for i in range(len(marked) - n + 1)}


def evidence(texts: list[bytes], labels: list[int], parts: Callable[[bytes], set[bytes]], least: int = 3) -> dict[bytes, float]:
    """Log-odds of the parts that occur in at least ``least`` toxic texts and speak for them.
    Parts of other texts are counted only if toxic ones have them, which keeps this small."""
    toxic = Counter(x for t, y in zip(texts, labels) if y for x in parts(t))
    toxic = {x: n for x, n in toxic.items() if n >= least}
    other = Counter(x for t, y in zip(texts, labels) if not y for x in parts(t) if x in toxic)
    n_toxic = sum(labels)
    odds = {x: float(np.log((n + 0.5) / (n_toxic + 1)) - np.log((other[x] + 0.5) / (len(labels) - n_toxic + 1))) for x, n in toxic.items()}
    return {x: v for x, v in odds.items() if v > 1}


def _bare(text: bytes) -> set[bytes]:
    return {w.strip(_MARKS) for w in split_words(text)}


class Words(dict):
    """Maps a word to a row of ``table``, its inputs to the network; row 0 is padding."""

    def __init__(self, words: dict[bytes, float], grams: dict[bytes, float]):
        super().__init__()
        self.words, self.grams = words, grams
        self.table = np.zeros((1024, INPUTS), np.float32)

    def __missing__(self, word: bytes) -> int:
        row = len(self) + 1
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        bare = word.strip(_MARKS)
        found = [self.grams[g] for g in _grams(bare) if g in self.grams]
        self.table[row] = self.words.get(bare, 0.0), max(found, default=0.0), sum(found) / (len(bare) + 1), 1.0
        self[word] = row
        return row

    def windows(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Rows of every window's words, and the text that each window is from."""
        if len(self) > _REMEMBERED_WORDS:
            self.clear()
        words = [split_words(t) for t in texts]
        n = np.array(list(map(len, words)))
        rows = np.fromiter((r for w in words for r in map(self.__getitem__, w)), np.int64, n.sum())
        count = np.maximum(1, -(-(n - STEP) // STEP))
        text = np.repeat(np.arange(len(texts)), count)
        place = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))[:, None] * STEP + np.arange(WINDOW)
        real = place < n[text][:, None]
        start = (np.cumsum(n) - n)[text][:, None]
        return np.where(real, np.append(rows, 0)[np.where(real, start + place, len(rows))], 0), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Gated recurrent units in both directions, attention pooling and a logistic output."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        scaled = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
        self.weights = {"x": scaled(2, INPUTS, 3 * HIDDEN), "h": scaled(2, HIDDEN, 3 * HIDDEN), "b": np.zeros((2, 1, 3 * HIDDEN), np.float32),
                        "attend": scaled(2 * HIDDEN), "out": scaled(2 * HIDDEN), "bias": np.zeros(1, np.float32)}

    def forward(self, x: np.ndarray, real: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """Log-odds of windows ``x`` (window, word, input); ``real`` tells words from padding."""
        w, size = self.weights, len(x)
        both = np.stack([x, x[:, ::-1]]).transpose(2, 0, 1, 3)
        from_x = both @ w["x"] + w["b"]
        states, steps = np.zeros((WINDOW + 1, 2, size, HIDDEN), np.float32), []
        for t in range(WINDOW):
            before = states[t]
            from_h = before @ w["h"]
            gates = _sigmoid(from_x[t, ..., :2 * HIDDEN] + from_h[..., :2 * HIDDEN])
            z, r = gates[..., :HIDDEN], gates[..., HIDDEN:]
            new = np.tanh(from_x[t, ..., 2 * HIDDEN:] + r * from_h[..., 2 * HIDDEN:])
            states[t + 1] = new + z * (before - new)
            if keep:
                steps.append((z, r, new, from_h[..., 2 * HIDDEN:]))
        seen = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=-1).transpose(1, 0, 2)
        weight = np.where(real, seen @ w["attend"], -1e9)
        weight = np.exp(weight - weight.max(1, keepdims=True))
        weight /= weight.sum(1, keepdims=True)
        pooled = np.einsum("bt,bth->bh", weight, seen)
        return pooled @ w["out"] + w["bias"][0], dict(both=both, states=states, steps=steps, seen=seen, weight=weight, pooled=pooled)

    def gradients(self, error: np.ndarray, kept: dict) -> dict[str, np.ndarray]:
        """Gradients of all weights, given the derivative of the loss by each log-odds."""
        w, seen, weight = self.weights, kept["seen"], kept["weight"]
        out = {k: np.zeros_like(v) for k, v in w.items()}
        out["bias"][0], out["out"] = error.sum(), error @ kept["pooled"]
        by_pooled = error[:, None] * w["out"]
        by_weight = np.einsum("bth,bh->bt", seen, by_pooled)
        by_logit = weight * (by_weight - (weight * by_weight).sum(1, keepdims=True))
        out["attend"] = np.einsum("bt,bth->h", by_logit, seen)
        by_seen = (weight[..., None] * by_pooled[:, None] + by_logit[..., None] * w["attend"]).transpose(1, 0, 2)
        by_state = np.stack([by_seen[..., :HIDDEN], by_seen[::-1, :, HIDDEN:]], axis=1)
        carried = np.zeros_like(by_state[0])
        for t in reversed(range(WINDOW)):
            z, r, new, from_h = kept["steps"][t]
            before, total = kept["states"][t], by_state[t] + carried
            by_new = total * (1 - z) * (1 - new * new)
            by_z, by_r = total * (before - new) * z * (1 - z), by_new * from_h * r * (1 - r)
            by_x, by_h = np.concatenate([by_z, by_r, by_new], -1), np.concatenate([by_z, by_r, by_new * r], -1)
            out["x"] += kept["both"][t].transpose(0, 2, 1) @ by_x
            out["h"] += before.transpose(0, 2, 1) @ by_h
            out["b"] += by_x.sum(1, keepdims=True)
            carried = total * z + by_h @ w["h"].transpose(0, 2, 1)
        return out

    def fit(self, x: np.ndarray, real: np.ndarray, label: np.ndarray, epochs: int, seed: int = 2, rate: float = 0.01) -> None:
        """Adam on the logistic loss, in batches of 256 windows."""
        rng, step = np.random.default_rng(seed), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), 256):
                rows, step = order[at:at + 256], step + 1
                odds, kept = self.forward(x[rows], real[rows], keep=True)
                for k, g in self.gradients(((_sigmoid(odds) - label[rows]) / len(rows)).astype(np.float32), kept).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.weights[k] = self.weights[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)


def highest(words: Words, network: Network, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The highest log-odds among each text's windows, and that window's words."""
    rows, text = words.windows(texts)
    odds = np.concatenate([network.forward(words.table[part], _real(part))[0] for part in (rows[at:at + 2048] for at in range(0, len(rows), 2048))])
    order = np.lexsort([odds, text])
    last = order[np.append(text[order][1:] != text[order][:-1], True)]
    return odds[last], rows[last]


def _real(rows: np.ndarray) -> np.ndarray:
    """Which words are no padding; an empty window attends to its first place."""
    real = rows > 0
    real[:, 0] = True
    return real


def train(texts: list[bytes], labels: list[int], epochs: int = 4) -> dict | None:
    """Everything that scoring needs, as plain values; None unless both labels occur."""
    label = np.array(labels, np.float32)
    if not 0 < label.sum() < len(label):
        return None
    grams = evidence(texts, labels, lambda t: {g for w in _bare(t) for g in _grams(w)})
    words, network = Words(evidence(texts, labels, _bare), grams), Network()
    rows, text = words.windows(texts)
    strength = words.table[rows].sum((1, 2))
    order = np.lexsort([strength, text])
    chosen = rows[order[np.append(text[order][1:] != text[order][:-1], True)]]
    for _ in range(3):
        # Windows of other texts are all free of toxic words; some at random join the strongest.
        calm = rows[np.flatnonzero(label[text] == 0)[::max(1, len(rows) // 2000)]]
        picked = np.concatenate([chosen, calm])
        network.fit(words.table[picked], _real(picked), np.concatenate([label, np.zeros(len(calm), np.float32)]), epochs)
        odds, chosen = highest(words, network, texts)
    # The threshold that separates the texts best; the highest of many windows runs high.
    ordered = np.sort(odds)
    middle = (ordered[1:] + ordered[:-1]) / 2
    wrong = [((odds >= m) != label).mean() for m in middle[::max(1, len(middle) // 500)]]
    best = np.flatnonzero(np.array(wrong) == min(wrong))
    return {"words": words.words, "grams": words.grams, "weights": network.weights,
            "threshold": float(middle[::max(1, len(middle) // 500)][best[len(best) // 2]])}


def held_out(id_col: str) -> Column:
    """One id in five, by checksum, is never trained on."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, per_label: int) -> pd.DataFrame:
    """Up to ``per_label`` texts of each label, those with the smallest hash of their id."""
    rows = labels.where(~held_out(id_col)).groupBy(id_col).agg(F.max(label_col).alias("label"))
    some = [rows.where(F.col("label") == y).orderBy(F.xxhash64(id_col), id_col).limit(per_label) for y in (0, 1)]
    return (docs.select(id_col, as_bytes(F.col(text_col)).alias("text")).join(F.broadcast(some[0].union(some[1])), id_col)
            .toPandas().sort_values(id_col, kind="stable"))


def score_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "toxic", per_label: int = 1500) -> DataFrame:
    """``(id, held_out, score, predicted)`` of every document, after training on at most
    ``per_label`` labelled texts of either kind."""
    sample = labelled_sample(docs, labels, id_col, text_col, label_col, per_label)
    model = docs.sparkSession.sparkContext.broadcast({"model": train([bytes(t) for t in sample["text"]], sample["label"].tolist())})

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shared = model.value
        if "words" not in shared and shared["model"]:
            shared["words"], shared["network"] = Words(shared["model"]["words"], shared["model"]["grams"]), Network()
            shared["network"].weights = shared["model"]["weights"]
        for texts in batches:
            if not shared["model"]:
                yield pd.Series(np.zeros(len(texts)))
                continue
            odds = [highest(shared["words"], shared["network"], list(texts[at:at + 200]))[0] for at in range(0, len(texts), 200)]
            yield pd.Series(_sigmoid((np.concatenate(odds or [np.zeros(0)]) - shared["model"]["threshold"]).astype(np.float64)))

    score = F.pandas_udf(scores, "double", F.PandasUDFType.SCALAR_ITER)(as_bytes(F.col(text_col)))
    return (docs.select(F.col(id_col), held_out(id_col).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
