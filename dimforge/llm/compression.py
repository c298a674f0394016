"""Quality rules from compression: how well a text compresses for its length.

Ordinary prose compresses within a narrow band that depends on the length of the text.
Repetitive text lies above the band, noise such as encoded data below it. The whole text
and each chunk of fixed size are measured, so that a long text cannot hide bad parts
behind good ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from dimforge.llm.texts import SPACE, TextBlock, mix64, with_text_columns

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
WINDOW = 8


@dataclass(frozen=True)
class CompressionBands:
    """Limits of the ratio of raw to compressed bytes.

    ``bands`` lists (least bytes, lowest ratio, highest ratio) by rising length. Shorter
    texts than the first band are not judged, since headers dominate their ratio. A text is
    rejected if its own ratio leaves the band of its length, or if more than
    ``odd_chunk_share`` of its chunks of ``chunk_bytes`` leave theirs. The last chunk ends with
    the text and may overlap the one before it.
    """

    bands: tuple[tuple[int, float, float], ...] = (
        (200, 1.05, 2.8),
        (500, 1.25, 3.2),
        (1_000, 1.38, 3.6),
        (4_000, 1.42, 4.0),
        (16_000, 1.45, 4.5),
        (64_000, 1.45, 6.0),
        (1_000_000, 1.45, 8.0),
    )
    chunk_bytes: int = 1024
    odd_chunk_share: float = 0.3
    level: int = 3

    def fits(self, size: int, ratio: float) -> bool:
        limits = [(low, high) for least, low, high in self.bands if size >= least]
        return not limits or limits[-1][0] <= ratio <= limits[-1][1]


def repeated_window_words(hashes: np.ndarray, word_offsets: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """Per text: words inside windows of ``size`` words that occur twice or more in the text.

    Windows are compared by 64-bit hashes.
    """
    n, texts = len(hashes), len(word_offsets) - 1
    text = np.repeat(np.arange(texts), np.diff(word_offsets))
    at = np.arange(n)
    whole = at + size <= word_offsets[1:][text] if n else np.zeros(0, bool)
    at = at[whole]
    windows = mix64(text[whole].astype(np.uint64))
    for i in range(size):
        windows = mix64(windows + hashes[at + i])
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    repeated = np.zeros(len(at), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, at[repeated], 1)
    np.add.at(edges, at[repeated] + size, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
    return np.diff(covered[word_offsets])


def repeated_lines(block: TextBlock, word_starts: np.ndarray) -> np.ndarray:
    """Per text: lines that hold a word and equal an earlier line of the text."""
    starts, ends, lines = block.lines()
    text = np.repeat(np.arange(len(block)), np.diff(lines))
    filled = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    text, keys = text[filled], block.hashes(starts[filled], ends[filled])
    _, first = np.unique(mix64(keys + mix64(text.astype(np.uint64))), return_index=True)
    return np.bincount(text, minlength=len(block)) - np.bincount(text[first], minlength=len(block))


def compression_quality(df: DataFrame, bands: CompressionBands = CompressionBands(), text_col: str = "text",
                        keep: list[str] | None = None) -> DataFrame:
    """Add word statistics, compression ratios and a verdict for each whole text.

    Columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (under 20 words, or over 30% of them in repeated 8-word windows),
    ``ratio`` (raw to compressed bytes; 0 for an empty text), ``odd_chunks`` (share of
    chunks outside their band) and ``kept``. A null text counts as empty and is not kept.
    Columns of these names in ``df`` are replaced.
    """

    def prepare():
        compressor = zstandard.ZstdCompressor(level=bands.level)
        view = bands.chunk_bytes

        def ratio(raw: bytes) -> float:
            return len(raw) / len(compressor.compress(raw)) if raw else 0.0

        def score(block: TextBlock) -> list:
            starts, ends, word_offsets = block.words()
            n_words = np.diff(word_offsets)
            word_chars = block.per_text(~SPACE[block.data] & ((block.data & 0xC0) != 0x80))
            repeat_words = repeated_window_words(block.hashes(starts, ends), word_offsets)
            base_failed = (n_words < 20) | (100 * repeat_words > 30 * n_words)
            ratios, odd, fits = np.zeros(len(block)), np.zeros(len(block)), np.zeros(len(block), bool)
            for i, raw in enumerate(block.raw()):
                ratios[i] = ratio(raw)
                places = [min(a, len(raw) - view) for a in range(0, len(raw), view)] if len(raw) >= view else []
                chunks = [bands.fits(view, ratio(raw[a: a + view])) for a in places]
                odd[i] = 1 - sum(chunks) / len(chunks) if chunks else 0.0
                fits[i] = bands.fits(len(raw), ratios[i]) and odd[i] <= bands.odd_chunk_share
            return [
                n_words, word_chars, block.per_text(SYMBOLS[block.data]), repeated_lines(block, starts),
                repeat_words, base_failed, ratios, odd, fits & ~base_failed,
            ]

        return score

    fields = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
              " base_failed boolean, ratio double, odd_chunks double, kept boolean")
    return with_text_columns(df, fields, prepare, text_col, keep)
