"""Text processing within a task: size-bounded blocks, UTF-8 buffers and word tokenization."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from reachpoint.functions.evaluation import evaluate_once

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays are a few dozen times the size of the text, so Arrow batches are split further.
_BLOCK_BYTES = 2**21
_HASHES_PER_BATCH = 2**16


def block_ranges(texts: pa.Array, max_bytes: int = _BLOCK_BYTES) -> list[slice]:
    """Split rows into consecutive slices of at most `max_bytes`, excluding each one's last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    block_ids = (sizes.cumsum() - sizes) // max_bytes
    boundaries = [*np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist(), len(texts)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks based on the byte size of their `text` column."""
    return (batch[rows] for batch in batches for rows in block_ranges(batch["text"]))


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = _BLOCK_BYTES,
) -> Column:
    """Apply `function` to the `text` column in blocks, evaluating each row only once.

    Invalid UTF-8 bytes are replaced with U+FFFD first.
    """

    def apply_to_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                function(texts[rows]) for rows in block_ranges(texts, max_bytes)
            )

    return evaluate_once(
        arrow_udf(apply_to_blocks, result_type)(make_valid_utf8("text"))
    )


def concat_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a UTF-8 buffer of all texts, each followed by a space, and their offsets in it.

    The last offset is the end of the buffer. A null text is treated as empty.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    offsets = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    return np.frombuffer(b" ".join([*encoded, b""]), np.uint8), offsets


def run_bounds(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[::2], transitions[1::2]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `lengths[i]` consecutive integers starting at each `starts[i]`."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (lengths.cumsum() - lengths), lengths
    )


class Words:
    """A tokenized block of texts, with words indexed across the whole block.

    Text i has `counts[i]` words, starting at index `first[i]`.
    """

    def __init__(self, texts: pa.Array):
        raw, offsets = concat_utf8(texts)
        word_mask = (raw != 0x20) & ((raw < 0x09) | (raw > 0x0D))
        starts, stops = run_bounds(word_mask)
        bounds = np.searchsorted(starts, offsets)
        self.first = bounds[:-1]
        self.counts = np.diff(bounds)
        self._text_offsets = offsets
        self._word_offsets = np.append(starts, len(raw))

        word_mask[stops] = True
        normalized = raw[word_mask]
        self._starts = np.append(0, (stops - starts + 1).cumsum())
        normalized[self._starts[1:] - 1] = 0x20
        self._spaced = normalized.tobytes()

    def byte_offsets(self, row: int, positions: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the words at `positions` within the text at `row`.

        The position after the last word maps to an offset beyond the end of the text.
        """
        return self._word_offsets[self.first[row] + positions] - self._text_offsets[row]

    def phrases(self, begin: np.ndarray, end: np.ndarray) -> list[bytes]:
        """Join the words in each [`begin`, `end`) with single spaces. Ranges must be non-empty."""
        normalized = self._spaced
        starts = self._starts[begin]
        stops = self._starts[end] - 1
        return [
            normalized[start:stop]
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]

    def hashes(self, begin: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return the unsigned XXH64 hash of each phrase in `phrases(begin, end)`."""
        hash_fn = xxhash.xxh64_intdigest
        hashes = np.empty(len(begin), np.uint64)
        for start in range(0, len(begin), _HASHES_PER_BATCH):
            batch = slice(start, start + _HASHES_PER_BATCH)
            hashes[batch] = [
                hash_fn(phrase, seed)
                for phrase in self.phrases(begin[batch], end[batch])
            ]
        return hashes
