"""Texts of Arrow batches as flat byte buffers, and columns computed from them.

Operators that read whole texts in Python work on ``TextBlock``: the UTF-8 bytes of
many texts in one numpy array with offsets, so that splitting into words or lines,
hashing and counting are array operations instead of loops over characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20
BLOCK_TEXTS = 1000

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = 0x5851F42D4C957F2D
BASE_INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for ``i < n``; kept for later calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        have = np.cumprod(factors, dtype=np.uint64)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = have
    return have[:n]


class TextBlock:
    """Texts ``i`` as ``data[offsets[i]:offsets[i + 1]]``, in UTF-8."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.offsets = offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def raw(self) -> Iterator[bytes]:
        whole = self.data.tobytes()
        at = self.offsets.tolist()
        return (whole[a:b] for a, b in zip(at, at[1:]))

    def lowered(self) -> TextBlock:
        """The same texts with A-Z in lower case."""
        return TextBlock(LOWER[self.data], self.offsets)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums of a value of each byte over each text."""
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return np.diff(sums[self.offsets])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the lines, and where each text's lines begin among them.

        A text with k line feeds has k + 1 lines; some may be empty.
        """
        feeds = np.flatnonzero(self.data == 10)
        text = np.searchsorted(self.offsets, feeds, side="right") - 1
        lines = np.concatenate([[0], np.cumsum(1 + np.bincount(text, minlength=len(self)))])
        starts, ends = np.empty(lines[-1], np.int64), np.empty(lines[-1], np.int64)
        starts[lines[:-1]] = self.offsets[:-1]
        ends[lines[1:] - 1] = self.offsets[1:]
        place = np.arange(len(feeds)) + text
        ends[place], starts[place + 1] = feeds, feeds + 1
        return starts, ends, lines

    def words(self, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the words, and where each text's words begin among them.

        Words are runs of bytes other than ``separators`` (a flag for each byte value; default:
        ASCII white space). A word never spans texts.
        """
        inside = ~separators[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = self.offsets[1:-1]
        heads = cuts[cuts < len(inside)]
        first[heads] = inside[heads]
        tails = cuts[cuts > 0] - 1
        last[tails] = inside[tails]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each byte span; equal spans have equal hashes."""
        n = len(self.data)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[self.data] * powers(BASE, n), out=sums[1:])
        return mix64((sums[ends] - sums[starts]) * powers(BASE_INVERSE, n + 1)[starts])


def text_blocks(column: pa.Array) -> Iterator[TextBlock]:
    """The texts of an Arrow column (null: empty), in blocks of bounded size.

    A text longer than a block forms a block of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    _, places, values = column.buffers()
    offsets = np.frombuffer(places, dtype=np.int64)[column.offset: column.offset + n + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.empty(0, np.uint8)
    start = 0
    while start < n:
        stop = int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, side="right")) - 1
        stop = min(max(stop, start + 1), start + BLOCK_TEXTS, n)
        yield TextBlock(data[offsets[start]: offsets[stop]], offsets[start: stop + 1] - offsets[start])
        start = stop


def with_text_columns(
    df: DataFrame,
    fields: str,
    prepare: Callable[[], Callable[[TextBlock], list]],
    text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add columns that are computed from whole texts.

    ``fields`` is the DDL of the new columns. ``prepare`` runs once per task and returns
    the function that turns a block of texts into one array per new column. ``keep`` names
    the columns to carry along (default: all). A kept column that has the name of a new
    one gives way to it.
    """
    added = StructType.fromDDL(fields)
    kept = [c for c in (df.columns if keep is None else keep) if c not in added.names]
    schema = StructType([df.schema[c] for c in kept] + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = prepare()
        types = [f.type for f in to_arrow_schema(added)]
        for batch in batches:
            start = 0
            # Each block goes out on its own, so that no task holds the results of a whole batch.
            for block in text_blocks(batch.column(len(kept))):
                new = [p if isinstance(p, pa.Array) else pa.array(p, type=t) for p, t in zip(score(block), types)]
                old = [c.slice(start, len(block)) for c in batch.columns[: len(kept)]]
                yield pa.RecordBatch.from_arrays([*old, *new], names=schema.names)
                start += len(block)

    columns = [F.col(f"`{c}`") for c in kept] + [F.col(f"`{text_col}`").cast("string")]
    return df.select(*[c.alias(str(i)) for i, c in enumerate(columns)]).mapInArrow(run, schema)
