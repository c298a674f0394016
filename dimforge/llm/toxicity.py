"""Toxicity with a small convolutional network over words.

Words are hashed into embeddings; each bucket keeps the full hash of its word, so that an
unknown word never takes the embedding of a known one. Filters of several widths slide over
the text, the strongest response of each is kept, and a logistic layer combines them. The network is
trained in numpy on a bounded sample. Its decision threshold is calibrated for each
language (as identified from the text) on sampled texts that training did not see.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from dimforge.llm.language import LETTERS, LanguageModel, trigram_counts
from dimforge.llm.sampling import labelled_sample, log_odds
from dimforge.llm.texts import TextBlock, with_text_columns

BUCKETS = 1 << 15
GAP, UNKNOWN, KNOWN = 0, 1, 2  # rows of the embeddings; known words follow
WIDTHS = (1, 2, 3)
FILTERS = 8
EMBEDDING = 8
NOT_LETTERS = LETTERS == 0x20


def word_hashes(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the letter-only words in lower case, and each text's offsets among them."""
    letters = TextBlock(LETTERS[block.data], block.offsets)
    starts, ends, offsets = letters.words(NOT_LETTERS)
    return letters.hashes(starts, ends), offsets


def buckets_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int32)


def rows_of(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Row of the embeddings for each word; ``known`` is the hash that each bucket keeps."""
    bucket = buckets_of(hashes)
    return np.where(known[bucket] == hashes, bucket + KNOWN, UNKNOWN).astype(np.int32)


def padded(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words with a gap after each text that no filter reaches across."""
    gap = max(WIDTHS) - 1
    lengths = np.diff(offsets)
    out = np.zeros(offsets[-1] + gap * len(lengths), np.int32)
    out[np.arange(offsets[-1]) + gap * np.repeat(np.arange(len(lengths)), lengths)] = words
    return out, offsets[:-1] + gap * np.arange(len(lengths))


@dataclass
class WordFilters:
    """Embeddings, filters (``kernels[w][j]``: weights of the j-th word under width w) and the last layer."""

    embeddings: np.ndarray
    kernels: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: float

    def responses(self, words: np.ndarray) -> np.ndarray:
        """Response of every filter at every word; filters beyond the end see gaps."""
        found = []
        for kernel in self.kernels:
            tables = self.embeddings @ kernel
            total = tables[0][words]
            for j in range(1, len(kernel)):
                total[:-j] += tables[j][words[j:]]
            found.append(total)
        total = np.hstack(found) + self.bias
        total[words == GAP] = 0
        return total

    def logits(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        pooled = np.maximum(np.maximum.reduceat(self.responses(words), starts, axis=0), 0)
        return pooled @ self.out + self.out_bias


def tell_tale(texts: list[np.ndarray], truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words that two texts or more use, and how much more often toxic texts do.

    The second is the difference of the shares of texts, in standard errors.
    """
    counts = []
    for group in (~truth, truth):
        seen = [np.unique(words) for words, own in zip(texts, group) if own]
        counts.append(np.unique(np.concatenate(seen), return_counts=True))
    words = np.unique(np.concatenate([w for w, _ in counts]))
    used = np.zeros((2, len(words)))
    for row, (some, n) in zip(used, counts):
        row[np.searchsorted(words, some)] = n
    n = np.array([(~truth).sum(), truth.sum()])
    rate = (used.sum(axis=0) + 0.5) / (n.sum() + 1)
    gap = (used[1] / n[1] - used[0] / n[0]) / np.sqrt(rate * (1 - rate) * (1 / n).sum())
    common = used.sum(axis=0) >= 2
    return words[common], gap[common]


def start_filters(words: np.ndarray, gap: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, WordFilters]:
    """Hashes of the known words by bucket, and random weights, but for one dimension: ``gap``.

    Of the words that share a bucket, the most telling one is known.
    """
    order = np.argsort(np.abs(gap), kind="stable")
    known = np.zeros(BUCKETS, np.uint64)
    known[buckets_of(words[order])] = words[order]
    embeddings = rng.normal(0, 0.02, (BUCKETS + KNOWN, EMBEDDING)).astype(np.float32)
    embeddings[:, 0] = 0
    embeddings[buckets_of(words[order]) + KNOWN, 0] = np.clip(gap[order] / 6, -1, 2)
    embeddings[GAP] = 0
    kernels = [rng.normal(0, 0.2, (w, EMBEDDING, FILTERS)).astype(np.float32) for w in WIDTHS]
    for kernel in kernels:
        kernel[:, 0] = np.abs(kernel[:, 0]) + 0.5 * (np.arange(len(kernel)) == 0)[:, None]
    size = FILTERS * len(WIDTHS)
    return known, WordFilters(embeddings, kernels, np.zeros(size, np.float32), np.full(size, 0.2, np.float32), -1.0)


def train_filters(texts: list[np.ndarray], truth: np.ndarray, epochs: int = 8, batch: int = 32,
                  rate: float = 0.02, seed: int = 3) -> tuple[np.ndarray, WordFilters]:
    """Fit the network to texts given as word hashes; returns the known words with it.

    Gradient descent with Adagrad steps. Gradients flow only through each filter's strongest word.
    """
    rng = np.random.default_rng(seed)
    known, net = start_filters(*tell_tale(texts, truth), rng)
    texts = [rows_of(words, known) for words in texts]
    weight = np.where(truth, 0.5 / max(truth.mean(), 1e-6), 0.5 / max(1 - truth.mean(), 1e-6))
    sums = [np.full_like(k, 1e-3) for k in net.kernels]
    sums_e, sums_b, sums_o, sum_c = np.full_like(net.embeddings, 1e-3), np.full_like(net.bias, 1e-3), np.full_like(net.out, 1e-3), 1e-3
    gap = np.zeros(max(WIDTHS) - 1, np.int32)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = [i for i in order[at: at + batch] if len(texts[i])]
            if not chosen:
                continue
            words = np.concatenate([x for i in chosen for x in (texts[i], gap)])
            starts = np.cumsum([0, *(len(texts[i]) + len(gap) for i in chosen)])
            every = net.responses(words)
            peak = np.stack([a + every[a:b].argmax(axis=0) for a, b in zip(starts, starts[1:])])
            pooled = np.maximum(np.take_along_axis(every, peak, axis=0), 0)
            p = 1 / (1 + np.exp(-(pooled @ net.out + net.out_bias)))
            error = ((p - truth[chosen]) * weight[chosen] / len(chosen)).astype(np.float32)
            back = error[:, None] * net.out * (pooled > 0)
            grad_o, grad_c = pooled.T @ error, float(error.sum())
            grad_e: list[tuple[np.ndarray, np.ndarray]] = []
            for k, kernel in enumerate(net.kernels):
                columns = slice(k * FILTERS, (k + 1) * FILTERS)
                grad = np.zeros_like(kernel)
                for j in range(len(kernel)):
                    under = words[np.minimum(peak[:, columns] + j, len(words) - 1)]
                    grad[j] = np.einsum("nfe,nf->ef", net.embeddings[under], back[:, columns])
                    grad_e.append((under.ravel(), (back[:, columns, None] * kernel[j].T[None]).reshape(-1, EMBEDDING)))
                sums[k] += grad**2
                kernel -= rate * grad / np.sqrt(sums[k])
            rows, place = np.unique(np.concatenate([u for u, _ in grad_e]), return_inverse=True)
            grad = np.zeros((len(rows), EMBEDDING), np.float32)
            np.add.at(grad, place, np.concatenate([g for _, g in grad_e]))
            grad[rows == GAP] = 0
            sums_e[rows] += grad**2
            net.embeddings[rows] -= rate * grad / np.sqrt(sums_e[rows])
            grad_b = back.sum(axis=0)
            sums_b += grad_b**2
            net.bias -= rate * grad_b / np.sqrt(sums_b)
            sums_o += grad_o**2
            net.out -= rate * grad_o / np.sqrt(sums_o)
            sum_c += grad_c**2
            net.out_bias -= rate * grad_c / np.sqrt(sum_c)
    return known, net


def best_threshold(logits: np.ndarray, truth: np.ndarray) -> float | None:
    """Middle of the gap with the fewest errors (both kinds weigh alike); None without both classes."""
    if len(set(truth.tolist())) < 2:
        return None
    order = np.argsort(logits)
    values, toxic = logits[order], truth[order].astype(float)
    missed = np.concatenate([[0], np.cumsum(toxic)]) / toxic.sum()
    raised = 1 - np.concatenate([[0], np.cumsum(1 - toxic)]) / (1 - toxic).sum()
    errors = missed + raised
    ends = np.concatenate([[values[0] - 1], values, [values[-1] + 1]])
    widths = np.diff(ends)
    best = max(np.flatnonzero(errors <= errors.min() + 1e-9), key=lambda i: widths[i])
    return float((ends[best] + ends[best + 1]) / 2)


@dataclass(frozen=True)
class ToxicityModel:
    known: np.ndarray
    filters: WordFilters
    language: LanguageModel
    thresholds: np.ndarray

    def scores(self, block: TextBlock) -> np.ndarray:
        """0 to 1 for each text; 0.5 is the threshold of its language."""
        hashes, offsets = word_hashes(block)
        logits = self.filters.logits(*padded(rows_of(hashes, self.known), offsets))
        spoken, _, _ = self.language.predict(trigram_counts(block))
        return 1 / (1 + np.exp(-np.clip(logits - self.thresholds[spoken], -30, 30)))


def fit_toxicity_model(texts: DataFrame, labels: DataFrame, language: LanguageModel,
                       per_class: int = 2000, least: int = 20) -> ToxicityModel:
    """Fit on at most ``per_class`` toxic and as many clean texts of ``labels`` (doc_id, toxic).

    Four fifths train the network; the rest set the thresholds (with fewer than ``least`` toxic
    texts among them, all do). A language with fewer than
    ``least`` toxic or clean texts there takes the threshold of all languages together. Without both
    kinds there is nothing to tell apart: every text then scores their share in the sample.
    """

    def prepare():
        def encode(block: TextBlock) -> list:
            hashes, offsets = word_hashes(block)
            spoken, _, _ = language.predict(trigram_counts(block))
            return [[hashes[a:b].astype("<u8").tobytes() for a, b in zip(offsets, offsets[1:])], spoken.astype(np.int32)]

        return encode

    sample = labelled_sample(texts, labels, "toxic", per_class)
    rows = with_text_columns(sample, "words binary, spoken int", prepare, keep=["toxic", "doc_id"]).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["toxic"]))
    toxic = sum(r["toxic"] == 1 for r in rows)
    if toxic in (0, len(rows)):
        known, filters = start_filters(np.zeros(0, np.uint64), np.zeros(0), np.random.default_rng(0))
        filters.out[:], filters.out_bias = 0, 0.0
        return ToxicityModel(known, filters, language, np.full(len(language.languages), -log_odds(toxic, len(rows))))
    rng = np.random.default_rng(5)
    words = [np.frombuffer(r["words"], "<u8") for r in rows]
    truth, spoken = np.array([r["toxic"] == 1 for r in rows]), np.array([r["spoken"] for r in rows])
    aside = rng.random(len(rows)) < 0.2
    if len(set(truth[aside].tolist())) < 2 or len(set(truth[~aside].tolist())) < 2:
        aside = np.zeros(len(rows), bool)
    train = np.flatnonzero(~aside)
    known, filters = train_filters([words[i] for i in train], truth[train])
    held = np.flatnonzero(aside) if (truth & aside).sum() >= least else np.arange(len(rows))
    offsets = np.cumsum([0, *(len(words[i]) for i in held)])
    logits = filters.logits(*padded(rows_of(np.concatenate([words[i] for i in held]), known), offsets))
    common = best_threshold(logits, truth[held])
    thresholds = np.full(len(language.languages), common)
    for k in range(len(language.languages)):
        own = spoken[held] == k
        if min(truth[held][own].sum(), (~truth[held][own]).sum()) >= least:
            thresholds[k] = best_threshold(logits[own], truth[held][own])
    return ToxicityModel(known, filters, language, thresholds)


def score_toxicity(df: DataFrame, model: ToxicityModel, text_col: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more toxic) and ``predicted`` (1 from 0.5 on) for each whole text.

    A null or empty text scores what the network gives a text without words, which is low.
    Columns of these names in ``df`` are replaced.
    """

    def prepare():
        def score(block: TextBlock) -> list:
            found = model.scores(block)
            return [found, (found >= 0.5).astype(np.int32)]

        return score

    return with_text_columns(df, "score double, predicted int", prepare, text_col, keep)
