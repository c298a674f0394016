"""Document quality from its lines, with a linear-chain conditional random field.

Every line is good or bad. Its state depends on features of the line and of its two
neighbours, and on the state next to it. Forward-backward gives the probability of each
line being good; their mean, weighted by length, is the quality of the document after a
calibration on the fitting sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from dimforge.llm.sampling import labelled_sample, log_odds
from dimforge.llm.texts import SPACE, TextBlock, with_text_columns

LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)]) & (np.arange(256) != 0xD7)
UPPER = np.zeros(256, bool)
UPPER[ord("A"): ord("Z") + 1] = True
DIGIT = np.zeros(256, bool)
DIGIT[ord("0"): ord("9") + 1] = True
STOP = np.zeros(256, bool)
STOP[list(b".,;:?'\"-()")] = True
OTHER = ~(LETTER | DIGIT | STOP | SPACE)


@dataclass(frozen=True)
class Lines:
    """Lines with a word: their features, lengths in bytes, and where each text's lines begin."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def line_features(block: TextBlock) -> Lines:
    """Shares of kinds of characters, repetition and size of each line, and of its neighbours."""
    starts, ends, lines = block.lines()
    word_starts, word_ends, _ = block.words()
    first, last = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    filled = last > first
    offsets = np.concatenate([[0], np.cumsum(filled)])[lines]
    starts, ends, first, last = starts[filled], ends[filled], first[filled], last[filled]
    size, words = (ends - starts).astype(float), (last - first).astype(float)

    def share(kind: np.ndarray, of: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kind[block.data], dtype=np.int64)])
        return (sums[ends] - sums[starts]) / of

    hashes = block.hashes(word_starts, word_ends)
    echo = np.zeros(len(hashes) + 1, np.int64)
    if len(hashes) > 1:
        echo[2:] = np.cumsum(hashes[1:] == hashes[:-1])
    again = np.maximum(echo[last] - echo[np.minimum(first + 1, last)], 0) / words
    keys = block.hashes(starts, ends)
    text = np.repeat(np.arange(len(block)), np.diff(offsets))
    order = np.lexsort((keys, text))
    twin = np.zeros(len(keys))
    same = (keys[order][1:] == keys[order][:-1]) & (text[order][1:] == text[order][:-1])
    twin[order[1:][same]] = 1
    ratios = [share(OTHER, words), share(UPPER, size), share(DIGIT, size), again]
    own = np.column_stack([
        *(np.minimum(r, 2) for r in ratios),
        *((r > limit).astype(float) for r in ratios for limit in (0.1, 0.4)),
        share(STOP, words).clip(0, 3), twin, np.log1p(words) / 5, np.minimum(size / words, 40) / 10,
        (words < 4).astype(float),
    ])
    inner = np.ones(len(own), bool)
    inner[offsets[:-1][offsets[:-1] < len(own)]] = False
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:] = own[:-1] * inner[1:, None]
    after[:-1] = own[1:] * inner[1:, None]
    return Lines(np.hstack([np.ones((len(own), 1)), own, before, after]), size, offsets)


def marginals(gain: np.ndarray, change: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``gain`` is the log-odds of good for each line by its features, ``change[a, b]`` the log
    weight of state b after state a. Returns the probability of good for each line, and the
    expected number of each change. Chains step together, the longest first, so the number of
    array steps is the length of the longest chain.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = offsets[:-1][order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(1, steps + 1), side="right")
    own = np.column_stack([np.ones(len(gain)), np.exp(np.clip(gain, -30, 30))])
    own /= own.sum(axis=1, keepdims=True)
    step = np.exp(change)
    ahead, back = np.empty_like(own), np.ones_like(own)
    for t in range(steps):
        at = begins[: active[t]] + t
        p = own[at] * (ahead[at - 1] @ step if t else 1)
        ahead[at] = p / p.sum(axis=1, keepdims=True)
    counts = np.zeros((2, 2))
    for t in range(steps - 1, 0, -1):
        at = begins[: active[t]] + t
        after = own[at] * back[at]
        joint = ahead[at - 1][:, :, None] * step * after[:, None, :]
        counts += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        p = after @ step.T
        back[at - 1] = p / p.sum(axis=1, keepdims=True)
    both = ahead * back
    return both[:, 1] / both.sum(axis=1), counts


@dataclass(frozen=True)
class LineQualityModel:
    weights: np.ndarray
    change: np.ndarray
    slope: float
    shift: float

    def mean_good(self, lines: Lines) -> np.ndarray:
        """Length-weighted mean probability of good lines; 0.5 for a text without words."""
        good, _ = marginals(lines.features @ self.weights, self.change, lines.offsets)
        sums = [np.concatenate([[0], np.cumsum(x)])[lines.offsets] for x in (good * lines.lengths, lines.lengths)]
        total = np.diff(sums[1])
        return np.where(total > 0, np.diff(sums[0]) / np.maximum(total, 1), 0.5)

    def scores(self, lines: Lines) -> np.ndarray:
        z = self.slope * (self.mean_good(lines) - self.shift)
        return np.where(np.diff(lines.offsets) > 0, 1 / (1 + np.exp(-np.clip(z, -30, 30))), 0.5)


def fit_chain(lines: Lines, good: np.ndarray, weight: np.ndarray, steps: int = 200, rate: float = 0.1,
              decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood of the line states by Adam; ``weight`` counts each line."""
    inner = np.ones(len(good), bool)
    inner[lines.offsets[:-1][lines.offsets[:-1] < len(good)]] = False
    pairs = 2 * good[:-1][inner[1:]].astype(int) + good[1:][inner[1:]].astype(int)
    seen = np.bincount(pairs, minlength=4).reshape(2, 2)
    theta = np.zeros(lines.features.shape[1] + 4)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, steps + 1):
        p, counts = marginals(lines.features @ theta[:-4], theta[-4:].reshape(2, 2), lines.offsets)
        g = np.concatenate([
            lines.features.T @ ((p - good) * weight) / weight.sum(), ((counts - seen) / max(seen.sum(), 1)).ravel(),
        ]) + decay * theta
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        theta -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
        theta[-4:] = np.clip(theta[-4:], -3, 3)
    return theta[:-4], theta[-4:].reshape(2, 2)


def fit_line_quality(texts: DataFrame, labels: DataFrame, per_class: int = 1000) -> LineQualityModel:
    """Fit on at most ``per_class`` good and as many bad documents of ``labels`` (doc_id, quality).

    Lines take the label of their document. Good and bad documents weigh alike. Without both kinds
    there is nothing to tell apart: every text with words then scores their share in the sample.
    """

    def prepare():
        def encode(block: TextBlock) -> list:
            lines = line_features(block)
            table = np.column_stack([lines.features, lines.lengths]).astype("<f4")
            return [[table[a:b].tobytes() for a, b in zip(lines.offsets, lines.offsets[1:])]]

        return encode

    rows = with_text_columns(labelled_sample(texts, labels, "quality", per_class), "lines binary", prepare,
                             keep=["quality", "doc_id"]).collect()
    rows = sorted((r for r in rows if r["lines"]), key=lambda r: (r["doc_id"], r["quality"]))
    width = line_features(TextBlock(np.frombuffer(b"a", np.uint8), np.array([0, 1]))).features.shape[1] + 1
    good = sum(r["quality"] == 1 for r in rows)
    if good in (0, len(rows)):
        return LineQualityModel(np.zeros(width - 1), np.zeros((2, 2)), 1.0, 0.5 - log_odds(good, len(rows)))
    tables = [np.frombuffer(r["lines"], "<f4").reshape(-1, width) for r in rows]
    offsets = np.cumsum([0, *map(len, tables)])
    table = np.vstack(tables).astype(float)
    lines = Lines(table[:, :-1], table[:, -1], offsets)
    truth = np.array([r["quality"] == 1 for r in rows])
    counts = np.diff(offsets)
    balance = np.where(truth, 1 / truth.sum(), 1 / (~truth).sum())
    weight = np.repeat(balance / counts, counts)
    weights, change = fit_chain(lines, np.repeat(truth, counts), weight)
    means = LineQualityModel(weights, change, 1.0, 0.5).mean_good(lines)
    return LineQualityModel(weights, change, *calibrate(means, truth, balance))


def calibrate(means: np.ndarray, truth: np.ndarray, weight: np.ndarray, steps: int = 60) -> tuple[float, float]:
    """Slope and midpoint of the logistic curve from mean line quality to document quality."""
    x = np.column_stack([means, np.ones(len(means))])
    w = np.array([4.0, -2.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        w -= np.linalg.solve(bend, x.T @ (weight * (p - truth)) + 1e-4 * w)
    slope = max(float(w[0]), 1e-3)
    return slope, -float(w[1]) / slope


def score_quality(df: DataFrame, model: LineQualityModel, threshold: float = 0.7, text_col: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher: better) and ``predicted`` (1 from ``threshold`` on) for each whole text.

    A text that is null or has no word scores 0.5. Columns of these names in ``df`` are replaced.
    """

    def prepare():
        def score(block: TextBlock) -> list:
            found = model.scores(line_features(block))
            return [found, (found >= threshold).astype(np.int32)]

        return score

    return with_text_columns(df, "score double, predicted int", prepare, text_col, keep)
