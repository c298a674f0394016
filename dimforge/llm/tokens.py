"""Byte-pair encoding and decoding of whole texts by tree concatenation.

A long text is halved until its pieces are short. The pieces are encoded in parallel and
joined pairwise up the tree. The tokens around a join may be wrong, since neither half saw
the other, so a window around it is encoded again. The window grows until it agrees with
both halves: it begins and ends either at a place where the split pattern always cuts, or,
inside an unbroken run of letters or digits, with a token that the half has there too.

Both conditions make the joined tokens equal to those of the whole text. At a place where
the pattern always cuts, the two sides are encoded independently. Inside a run, a token
sequence is the encoding of its text exactly when each pair of neighbours is the encoding
of theirs, and every pair of the joined sequence occurs in a half or in the window.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from dimforge.llm.texts import TextBlock, with_text_columns

LEAF_CHARS = 8192
WINDOW_CHARS = 64

# The split pattern of byte-level BPE vocabularies of this family.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RUN = regex.compile(r"\p{L}+|\p{N}+")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(content: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes and special tokens with their ids, from a tokenizers JSON file's content.

    Only byte-level BPE files whose merges are in the order of their ids are accepted.
    """
    spec = json.loads(content)
    letters = byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {
        bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special
    }
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    made = [spec["model"]["vocab"]["".join(pair)] for pair in pairs]
    if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"] or made != sorted(made):
        raise ValueError("not a byte-level BPE file with merges in the order of their ids")
    return ranks, special


class TreeEncoder:
    """Encodes and decodes whole texts; ``threads`` share the pieces of long ones."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int], leaf_chars: int = LEAF_CHARS,
                 window_chars: int = WINDOW_CHARS, threads: int = 2):
        self.bpe = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        size = 1 + max([*ranks.values(), *special.values()])
        self.pieces = [b""] * size
        for token, i in ranks.items():
            self.pieces[i] = token
        for token, i in special.items():
            self.pieces[i] = token.encode()
        self.lengths = np.array([len(p) for p in self.pieces])
        self.leaf_chars, self.window_chars, self.threads = max(leaf_chars, 2), max(window_chars, 1), threads
        # Places where the pattern always cuts. Marks that occur in special tokens or open a
        # contraction are left out, since more than their neighbour decides there.
        marks = regex.escape("".join(sorted({c for s in special for c in s if not c.isalnum()} | {"'"})))
        mark = rf"[^\s\p{{L}}\p{{N}}{marks}]"
        self.cut = regex.compile(
            rf"(?<=\S)(?=\s)|(?<=\p{{L}})(?=\p{{N}})|(?<=\p{{N}})(?=\p{{L}})"
            rf"|(?<=[\p{{L}}\p{{N}}])(?={mark})|(?<={mark})(?=[\p{{L}}\p{{N}}])"
        )

    def _tokens(self, text: str) -> np.ndarray:
        return self.bpe.encode_to_numpy(text, allowed_special="all")

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self.leaf_chars:
            return self._tokens(text)
        bounds = [0, len(text)]
        while max(b - a for a, b in zip(bounds, bounds[1:])) > self.leaf_chars:
            middles = [(a + b) // 2 for a, b in zip(bounds, bounds[1:])]
            bounds = sorted({*bounds, *middles})
        pieces = [text[a:b] for a, b in zip(bounds, bounds[1:])]
        with ThreadPoolExecutor(self.threads) as pool:
            parts = list(pool.map(self._tokens, pieces))
        while len(parts) > 1:
            joined, kept = [], [0]
            for i in range(0, len(parts) - 1, 2):
                left, right = text[bounds[i]: bounds[i + 1]], text[bounds[i + 1]: bounds[i + 2]]
                joined.append(self.join(left, parts[i], right, parts[i + 1]))
                kept.append(bounds[i + 2])
            if len(parts) % 2:
                joined.append(parts[-1])
                kept.append(bounds[-1])
            parts, bounds = joined, kept
        return parts[0]

    def join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        """Tokens of ``left + right`` from the tokens of both."""
        reach = self.window_chars
        while True:
            head = max(len(left) - reach, 0)
            tail = min(reach, len(right))
            a, sure_a = self._cut_before(left, head)
            b, sure_b = self._cut_after(right, tail)
            keep_left = self._tokens_until(left_ids, left[a:], from_end=True)
            keep_right = self._tokens_until(right_ids, right[:b], from_end=False)
            if keep_left is not None and keep_right is not None:
                middle = left[a:] + right[:b]
                window = self._tokens(middle)
                run = (sure_a and sure_b) or RUN.fullmatch(middle) is not None
                agrees_left = sure_a or (run and window[0] == left_ids[keep_left])
                agrees_right = sure_b or (run and window[-1] == right_ids[keep_right - 1])
                if agrees_left and agrees_right:
                    return np.concatenate([left_ids[:keep_left], window, right_ids[keep_right:]])
            reach *= 2

    def _cut_before(self, text: str, at: int) -> tuple[int, bool]:
        """The first sure cut from ``at`` on, or else ``at``; whether it is sure."""
        if at == 0:
            return 0, True
        found = self.cut.search(text[at - 1:], 1)
        return (at - 1 + found.start(), True) if found and at - 1 + found.start() < len(text) else (at, False)

    def _cut_after(self, text: str, at: int) -> tuple[int, bool]:
        """The last sure cut up to ``at``, or else ``at``; whether it is sure."""
        if at == len(text):
            return at, True
        last = None
        for last in self.cut.finditer(text[: at + 1]):
            pass
        return (last.start(), True) if last and 0 < last.start() <= at else (at, False)

    def _tokens_until(self, ids: np.ndarray, part: str, from_end: bool) -> int | None:
        """Where ``part``, the end or the beginning of the text of ``ids``, meets the rest;
        None if no token ends there."""
        size = len(part.encode())
        if from_end:
            n = min(len(ids), size)
            ends = np.cumsum(self.lengths[ids[len(ids) - n:][::-1]])
            i = int(np.searchsorted(ends, size))
            return len(ids) if size == 0 else len(ids) - i - 1 if i < n and ends[i] == size else None
        ends = np.cumsum(self.lengths[ids[: size]])
        i = int(np.searchsorted(ends, size))
        return 0 if size == 0 else i + 1 if i < len(ends) and ends[i] == size else None

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.pieces[i] for i in ids]).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def encoder(content: str, leaf_chars: int = LEAF_CHARS) -> TreeEncoder:
    return TreeEncoder(*read_vocabulary(content), leaf_chars=leaf_chars)


def encode_texts(df: DataFrame, vocabulary: str, text_col: str = "text", out_col: str = "tokens",
                 keep: list[str] | None = None, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """Add the token ids of each whole text as ``array<int>``.

    ``vocabulary`` is the content of a tokenizers JSON file. A null text has no tokens, like
    an empty one. Strings of special tokens in a text become their ids. A column named
    ``out_col`` is replaced.
    """

    def prepare():
        bpe = encoder(vocabulary, leaf_chars)

        def tokens(block: TextBlock) -> list:
            found = [bpe.encode(raw.decode("utf-8", "replace")) for raw in block.raw()]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            return [pa.ListArray.from_arrays(ends, np.concatenate(found).astype(np.int32))]

        return tokens

    return with_text_columns(df, f"`{out_col}` array<int>", prepare, text_col, keep)


def decode_tokens(df: DataFrame, vocabulary: str, tokens_col: str = "tokens", out_col: str = "decoded") -> DataFrame:
    """Add the text of each array of token ids (null: empty). A column named ``out_col`` is replaced."""
    kept = [c for c in df.columns if c != out_col]
    schema = StructType([df.schema[c] for c in kept]).add(out_col, StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for batch in batches:
            texts = [bpe.decode(ids.values.to_pylist()) if ids.is_valid else "" for ids in batch.column(kept.index(tokens_col))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return df.select(*kept).mapInArrow(run, schema)
