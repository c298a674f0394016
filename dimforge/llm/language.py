"""Language identification with error-correcting output codes.

Each language has a codeword of bits. One binary classifier per bit reads the letter
trigrams of a text and votes for 0 or 1. The predicted language is the one whose codeword
costs the least, where every bit's loss is weighted by how reliable its classifier is, so
that a few wrong bits are outvoted. A text is flagged as ambiguous when the runner-up is
nearly as close.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from dimforge.llm.sampling import labelled_sample
from dimforge.llm.texts import LOWER, TextBlock, with_text_columns

BUCKETS = 4096
UNDETERMINED = "und"

# ASCII letters in lower case and the bytes of other scripts; everything else becomes a space.
LETTERS = LOWER.copy()
LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


def trigram_counts(block: TextBlock) -> np.ndarray:
    """Hashed letter trigrams of each text, as a matrix of texts and buckets."""
    letters = LETTERS[block.data].astype(np.uint32)
    codes = letters[:-2] | letters[1:-1] << np.uint32(8) | letters[2:] << np.uint32(16)
    text = np.repeat(np.arange(len(block)), np.diff(block.offsets))
    use = (text[:-2] == text[2:]) & (codes != 0x202020)
    buckets = (codes[use] * np.uint32(0x9E3779B1)) >> np.uint32(20)
    cells = np.bincount(text[:-2][use] * BUCKETS + buckets, minlength=len(block) * BUCKETS)
    return cells.reshape(len(block), BUCKETS)


def features(counts: np.ndarray) -> np.ndarray:
    x = np.sqrt(counts).astype(np.float32)
    return x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """A row of -1 and 1 for each of ``n`` classes; rows differ in many places."""
    if n <= 6:
        columns = [[1] + [1 if i >> k & 1 else -1 for k in range(n - 1)] for i in range(2 ** (n - 1) - 1)]
        return np.array(columns or [[1]]).T
    rng, width = np.random.default_rng(seed), int(np.ceil(10 * np.log2(n)))

    def apart(code: np.ndarray) -> int:
        return int((width - np.max(code @ code.T - 2 * width * np.eye(n), initial=-width)) // 2)

    drawn = (rng.choice([-1, 1], size=(n, width)) for _ in range(50))
    return max((c[:, np.abs(c.sum(axis=0)) < n] for c in drawn), key=lambda c: apart(c) if c.shape[1] == width else -1)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def costs(self, x: np.ndarray) -> np.ndarray:
        """Weighted logistic loss of every codeword, for each text."""
        votes = x @ self.weights[:-1] + self.weights[-1]
        loss = np.logaddexp(0, -votes[:, None, :] * self.code[None])
        return (loss * self.reliability).sum(axis=2) / self.reliability.sum()

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index, score (0 to 1) and ambiguity of the nearest codeword for each text."""
        costs = self.costs(features(counts))
        nearness = np.exp(-4 * (costs - costs.min(axis=1, keepdims=True)))
        score = 1 / nearness.sum(axis=1)
        return costs.argmin(axis=1), score, score < 0.6


def fit_bits(x: np.ndarray, bits: np.ndarray, steps: int = 250, rate: float = 0.3, decay: float = 1e-5) -> np.ndarray:
    """Logistic regressions (one column of weights each, bias last) by Adam."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    w = np.zeros((x.shape[1], bits.shape[1]), np.float32)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        pull = -bits / (1 + np.exp(np.clip(bits * (x @ w), -30, 30)))
        g = x.T @ pull.astype(np.float32) / len(x) + decay * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def fit_language_model(texts: DataFrame, labels: DataFrame, per_language: int = 300) -> LanguageModel:
    """Fit on at most ``per_language`` texts of each language named in ``labels`` (doc_id, lang).

    Without any labelled text, the model finds every text undetermined.
    Only their trigram counts reach the driver. Each text is also used with most of its
    trigrams left out at random, so that the model knows short texts.
    """

    def prepare():
        return lambda block: [[np.minimum(row, 65535).astype("<u2").tobytes() for row in trigram_counts(block)]]

    sample = labelled_sample(texts, labels, "lang", per_language)
    rows = with_text_columns(sample, "counts binary", prepare, keep=["lang", "doc_id"]).collect()
    if not rows:
        return LanguageModel([UNDETERMINED], np.ones((1, 1)), np.zeros((BUCKETS + 1, 1), np.float32), np.ones(1))
    rows.sort(key=lambda r: (r["lang"], r["doc_id"]))
    counts = np.stack([np.frombuffer(r["counts"], "<u2") for r in rows]).astype(np.int64)
    languages = sorted({r["lang"] for r in rows})
    truth = np.array([languages.index(r["lang"]) for r in rows])
    rng = np.random.default_rng(11)
    total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    thinned = [rng.binomial(counts, np.minimum(1, size / total)) for size in (15, 60)]
    x, truth = features(np.vstack([counts, *thinned])), np.tile(truth, 3)
    code = codewords(len(languages))
    weights = fit_bits(x, code[truth])
    right = ((x @ weights[:-1] + weights[-1]) * code[truth] > 0).mean(axis=0)
    return LanguageModel(languages, code, weights, np.maximum(2 * right - 1, 0.01))


def has_letter(block: TextBlock) -> np.ndarray:
    found = block.per_text((LETTERS[block.data] != 0x20) & (block.data < 128)) > 0
    if not found.all():
        for i, raw in enumerate(block.raw()):
            found[i] = found[i] or any(c.isalpha() for c in raw.decode("utf-8", "replace"))
    return found


def identify_language(df: DataFrame, model: LanguageModel, text_col: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``ambiguous`` for each whole text.

    A text that is null or has no letter is ``und`` with score 0 and is ambiguous, and so is every
    text if no language was learned. Columns of these names in ``df`` are replaced.
    """

    def prepare():
        names = np.array(model.languages, dtype=object)

        def score(block: TextBlock) -> list:
            best, nearness, ambiguous = model.predict(trigram_counts(block))
            known = has_letter(block) & (names[best] != UNDETERMINED)
            return [np.where(known, names[best], UNDETERMINED), np.where(known, nearness, 0.0), ambiguous | ~known]

        return score

    return with_text_columns(df, "lang_pred string, lang_score double, ambiguous boolean", prepare, text_col, keep)
