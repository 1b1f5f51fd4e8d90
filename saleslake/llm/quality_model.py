"""A quality classifier that can be read: a generalised additive model with interactions.

Every feature of a text is cut into bins.  Cyclic boosting visits the features in turn and
adds a shallow tree over one feature's bins to that feature's lookup table; then the same for
the pairs of features that explain most of what is left.  A text's score is the sum of the
table entries of its bins, so scoring is a few vectorised additions in one scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm import textarrays as ta
from saleslake.llm.tables import read

# The model learns from at most this many labelled texts, chosen by a hash of their id.
TRAINING_ROWS = 20_000
BINS, PAIR_BINS = 48, 12
CYCLES, PAIR_CYCLES, PAIRS = 60, 40, 8
RATE, SMOOTHING = 0.15, 5.0

FEATURES = ("words", "letters", "capitals", "digits", "commas", "shouts", "symbols", "word_length",
            "short_words", "bare_words", "distinct_words", "repeated_threes", "line_words")
_CLASS = np.zeros(256, np.int64)  # 0 space, 1 small letter, 2 capital, 3 digit, 4 to 6 marks
_CLASS[33:127] = 6
_CLASS[[ord(c) for c in ".,;:'\"-()"]] = 4
_CLASS[[ord(c) for c in "!?"]] = 5
_CLASS[48:58], _CLASS[65:91], _CLASS[97:123], _CLASS[128:] = 3, 2, 1, 1


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text, from its whole length; an empty text gives zeros."""
    n = len(offsets) - 1
    w = ta.words(data, offsets)
    text = np.repeat(np.arange(n), np.diff(offsets))
    kind = _CLASS[data]
    marks = np.bincount(text * 7 + kind, minlength=7 * n).reshape(n, 7).astype(float)
    seen = np.maximum(marks[:, 1:].sum(1), 1)
    count = np.bincount(w.text, minlength=n).astype(float)
    some = np.maximum(count, 1)
    length = w.end - w.start
    ending = kind[w.end - 1] if len(w.end) else kind[:0]
    share = lambda flags: np.bincount(w.text, flags, n) / some
    again = ta.repeated(w.code, w.text)
    threes, first = ta.windows(w, 3)
    twice = ta.repeated(threes, w.text[first])
    lines = ta.per_text(offsets, data == 10) + 1
    return np.column_stack([
        np.log1p(count), (marks[:, 1] + marks[:, 2]) / seen,
        marks[:, 2] / np.maximum(marks[:, 1] + marks[:, 2], 1), marks[:, 3] / seen,
        marks[:, 4] / seen, marks[:, 5] / seen, marks[:, 6] / seen,
        np.bincount(w.text, length, n) / some, share(length <= 2), share(ending <= 2),
        1 - share(again), np.bincount(w.text[first], twice, n) / some, np.log1p(count / lines)])


@dataclass
class Model:
    """Lookup tables over binned features; ``pairs`` holds (feature, feature, table)."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    base: float = 0.0
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        total = np.full(len(x), self.base)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], x[:, k], "right")]
        for a, b, table in self.pairs:
            total += table[np.searchsorted(self.coarse[a], x[:, a], "right"),
                           np.searchsorted(self.coarse[b], x[:, b], "right")]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _gain(g, h):
    return g * g / (h + SMOOTHING)


def _cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """The gain of the best split of a run of bins and the first bin to its right."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h) - _gain(g.sum(), h.sum())
    best = int(np.argmax(gains)) if len(gains) else 0
    return (float(gains[best]), best + 1) if len(gains) else (0.0, 0)


def _tree(g: np.ndarray, h: np.ndarray, leaves: int = 4) -> np.ndarray:
    """Values of a tree with a few leaves over one feature's bins."""
    parts = [(0, len(g))]
    while len(parts) < leaves:
        gain, cut, at = max((*_cut(g[a:b], h[a:b]), k) for k, (a, b) in enumerate(parts))
        if gain <= 1e-9:
            break
        a, b = parts.pop(at)
        parts += [(a, a + cut), (a + cut, b)]
    out = np.zeros(len(g))
    for a, b in parts:
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + SMOOTHING)
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts one feature, then each side by the other."""
    best = (0.0, np.zeros_like(g))
    for turned in (False, True):
        gg, hh = (g.T, h.T) if turned else (g, h)
        up_g, up_h = np.cumsum(gg, 0), np.cumsum(hh, 0)
        for cut in range(1, len(gg)):
            gain, out = 0.0, np.zeros_like(gg)
            for rows, sg, sh in ((slice(0, cut), up_g[cut - 1], up_h[cut - 1]),
                                 (slice(cut, None), up_g[-1] - up_g[cut - 1], up_h[-1] - up_h[cut - 1])):
                _, at = _cut(sg, sh)
                for cols in (slice(0, at), slice(at, None)):
                    gain += _gain(sg[cols].sum(), sh[cols].sum())
                    out[rows, cols] = sg[cols].sum() / (sh[cols].sum() + SMOOTHING)
            if gain > best[0]:
                best = (gain, out.T if turned else out)
    return best


def fit(x: np.ndarray, y: np.ndarray) -> Model:
    """Learn from features and labels 0 or 1.  Without both labels the score is constant."""
    y = np.asarray(y, float)
    rate = (y.sum() + 1) / (len(y) + 2)
    model = Model([np.zeros(0)] * x.shape[1], [np.zeros(1)] * x.shape[1], float(np.log(rate / (1 - rate))))
    if len(np.unique(y)) < 2:
        return model
    inner = lambda n: np.linspace(0, 1, n + 1)[1:-1]
    model.edges = [np.unique(np.quantile(c, inner(BINS))) for c in x.T]
    model.coarse = [np.unique(np.quantile(c, inner(PAIR_BINS))) for c in x.T]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    bins = [np.searchsorted(e, c, "right") for e, c in zip(model.edges, x.T)]
    margin = np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-margin))
        return y - p, p * (1 - p)

    for _ in range(CYCLES):
        for k, own in enumerate(bins):
            g, h = slopes()
            size = len(model.tables[k])
            step = RATE * _tree(np.bincount(own, g, size), np.bincount(own, h, size))
            model.tables[k] = model.tables[k] + step
            margin += step[own]

    rough = [np.searchsorted(e, c, "right") for e, c in zip(model.coarse, x.T)]

    def pair_tree(a: int, b: int) -> tuple[float, np.ndarray]:
        shape = len(model.coarse[a]) + 1, len(model.coarse[b]) + 1
        cell, size = rough[a] * shape[1] + rough[b], shape[0] * shape[1]
        return _pair_tree(*(np.bincount(cell, v, size).reshape(shape) for v in slopes()))

    ranked = sorted(((pair_tree(a, b)[0], a, b) for a, b in combinations(range(len(bins)), 2)),
                    reverse=True)[:PAIRS]
    tables = {(a, b): np.zeros((len(model.coarse[a]) + 1, len(model.coarse[b]) + 1)) for _, a, b in ranked}
    for _ in range(PAIR_CYCLES):
        for (a, b), table in tables.items():
            step = RATE * pair_tree(a, b)[1]
            table += step
            margin += step[rough[a], rough[b]]
    model.pairs = [(a, b, table) for (a, b), table in tables.items()]
    return model


def _in_groups(column: pa.Array):
    data, offsets = ta.text_bytes(column)
    for a, b in ta.groups(offsets):
        yield features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])


def text_features(texts: pa.Array) -> pa.Array:
    return pa.array([row for part in _in_groups(texts) for row in part], pa.list_(pa.float64()))


def held_out(id_col: Column) -> Column:
    """The third of all rows that training never sees, by a checksum of the id."""
    return F.crc32(id_col.cast("string").cast("binary")) % 3 == 1


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the model on labelled texts outside the held-out third.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; rows with null are left out).  At most
    ``TRAINING_ROWS`` of them are used, whatever the corpus holds, so what is broadcast and
    what reaches the driver have a fixed bound.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", F.arrow_udf(text_features, "array<double>")("text").alias("x"), "quality")).toPandas().sort_values("doc_id")
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(FEATURES))
    return fit(x, rows["quality"].to_numpy())


def scored(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add each text's probability of good quality; null texts score as empty ones.

    An input column named ``score_col`` is replaced, all others stay.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.score(x) for x in _in_groups(texts))]))

    return docs.withColumn(score_col, score(F.col(text_col)))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score and verdict for every document."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    model = train(docs, read(spark, tables, "labels"))
    return scored(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
