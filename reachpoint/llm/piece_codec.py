"""SentencePiece encoding and decoding of full texts using the `tokenizers` library.

The model is converted once, validated against the `sentencepiece` library, and broadcast. Each task
encodes its partition in multithreaded batches, so no shuffle is needed. If no piece in the model
spans a word boundary, each task caches the encoding of each distinct word.
"""

import os
import re
from collections.abc import Iterator
from itertools import batched, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, arrow_udf, coalesce, lit
from sentencepiece import SentencePieceProcessor

from reachpoint.arguments import require_integer
from reachpoint.llm.piece_model import METASPACE, PieceModel
from reachpoint.llm.texts import map_texts
from reachpoint.scale.bounded import BroadcastObject

# Matches a single space between two words. The second word's dummy prefix restores the space.
_WORD_SEPARATOR = re.compile(r" (?<=[!-~\w] )(?=[!-~\w])")
# A task clears its word cache once the cache uses roughly this much memory.
_REMEMBERED_BYTES, _BYTES_PER_ENTRY = 2**25, 150
_PLAIN_WORD = re.compile(rf"[!-~\w](?:[^ {METASPACE}]*[!-~\w])?")
_WORDS_PER_RUN = 128
# The tokenizer allocates about 100 bytes per piece in a batch and never releases that memory.
_BLOCK_BYTES = 2**19
_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")
# Inputs that expose conversion errors in the normalizer, whitespace marker, scores or fallback.
_VALIDATION_TEXTS = (
    "",
    " Leading,  doubled and trailing spaces ",
    "Tabs\tand\r\nbreaks\n\n" + " " * 37 + "indented",
    "<s> </s> <unk> <0x41> 1234567890",
    "Größe, déjà vu, ﬁn, 東京, 🦉",
)


class EncodedBatch(NamedTuple):
    """Token ids for each text, and whether they match `sentencepiece` for all of its words."""

    ids: pa.ListArray
    parity: list[bool]


class PieceCodec:
    """Encodes and decodes Arrow arrays with one unigram or BPE model.

    Raises ValueError on construction if the converted tokenizer does not match `sentencepiece` on
    the validation texts.
    """

    def __init__(self, proto: bytes):
        model = PieceModel.parse(proto)
        self._original = SentencePieceProcessor(model_proto=proto)
        self._tokenizer = model.tokenizer()
        self._may_cut = model.encodes_words_alone()
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0
        self._disputed: set[str] = set()
        self._surfaces = pa.array(map(model.surface, model.pieces), pa.large_binary())
        strips_prefix = model.add_dummy_prefix or model.remove_extra_whitespaces
        self._opens_with_dummy = strips_prefix & np.array(
            [p.text[:1] == METASPACE for p in model.pieces]
        )
        validation_texts = pa.array(_VALIDATION_TEXTS)
        if self.encode(validation_texts).ids.to_pylist() != [
            self._original.encode(text) for text in _VALIDATION_TEXTS
        ]:
            raise ValueError(
                "the rebuilt tokenizer does not reproduce this model's pieces"
            )

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode a batch, preserving nulls. Only uncached words are passed to the two libraries."""
        strings = texts.fill_null("").to_pylist()
        words_per_text = [
            _WORD_SEPARATOR.split(text) if self._may_cut else [text] for text in strings
        ]
        self._learn(set().union(*words_per_text))
        packed = [
            b"".join(map(self._known.__getitem__, words)) for words in words_per_text
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        offsets = np.cumsum([0, *map(len, packed)]) // ids.itemsize
        return EncodedBatch(
            pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids, mask=texts.is_null()
            ),
            [
                not self._disputed or self._disputed.isdisjoint(words)
                for words in words_per_text
            ],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids, returning null if it is null or has a null or invalid id."""
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        row_indices = np.repeat(np.arange(len(ids)), lengths)
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (0 <= flat_ids) & (flat_ids < len(self._surfaces))
        is_valid = ids.is_valid().to_numpy(zero_copy_only=False)
        is_valid[row_indices[~in_vocab]] = False
        flat_ids = np.where(in_vocab, flat_ids, 0)

        surfaces = self._surfaces.take(flat_ids)
        non_empty = np.flatnonzero(pc.binary_length(surfaces).to_numpy())
        first_non_empty = non_empty[np.diff(row_indices[non_empty], prepend=-1) > 0]
        prefix_lengths = np.zeros(len(ids), int)
        prefix_lengths[row_indices[first_non_empty]] = self._opens_with_dummy[
            flat_ids[first_non_empty]
        ]
        row_surfaces = pa.LargeListArray.from_arrays(
            np.append(0, lengths.cumsum()), surfaces
        )
        joined = pc.binary_join(
            row_surfaces, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
        texts = [
            _decode_utf8_lossy(utf8[start:])
            for utf8, start in zip(joined, prefix_lengths)
        ]
        return pa.array(texts, pa.string(), mask=~is_valid)

    def _learn(self, words: set[str]) -> None:
        if self._known_bytes > _REMEMBERED_BYTES:
            self._known, self._known_bytes, self._disputed = {}, 0, set()
        uncached = words.difference(self._known)
        batchable = {
            word for word in uncached if self._may_cut and _PLAIN_WORD.fullmatch(word)
        }
        runs = [*batched(batchable, _WORDS_PER_RUN), *batched(uncached - batchable, 1)]
        while runs:
            runs = [(word,) for run in self._learn_runs(runs) for word in run]

    def _learn_runs(self, runs: list[tuple[str, ...]]) -> Iterator[tuple[str, ...]]:
        """Cache word ids by encoding each run as one text, which is much faster than word by word.

        Yields the multi-word runs to retry: those whose ids cannot be split back into words or do
        not match `sentencepiece`.
        """
        texts = [" ".join(run) for run in runs]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        for run, text, encoding in zip(runs, texts, encodings):
            ids = encoding.ids
            ids_match = ids == self._original.encode(text)
            ids = np.array(ids, np.int32)
            word_starts = np.flatnonzero(
                self._opens_with_dummy[ids] if len(run) > 1 else [True]
            )
            if len(run) > 1 and not (ids_match and len(word_starts) == len(run)):
                yield run
                continue
            packed, byte_ranges = ids.tobytes(), pairwise(
                [*(word_starts * ids.itemsize).tolist(), None]
            )
            self._known.update(
                zip(run, [packed[start:stop] for start, stop in byte_ranges])
            )
            self._known_bytes += 2 * len(packed) + _BYTES_PER_ENTRY * len(run)
            self._disputed.update(() if ids_match else run)


def encode_pieces(docs: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Tokenize `docs`, returning `doc_id`, `ids`, `parity`, `round_trip` and `n_pieces` per row.

    No BOS or EOS token is added. `parity` is true if the `sentencepiece` library produces the same
    ids for every word in the text. `round_trip` is true if the ids decode to the original text, and
    false where the model is lossy: a literal ▁ decodes to a space, for example. Each task uses
    `threads` threads or one per allocated core, whichever is greater.

    Empty texts have no ids. Null texts have null ids and 0 pieces. Other columns are ignored.
    """
    require_integer(1, threads=threads)
    broadcast_codec = BroadcastObject(
        docs.sparkSession, PieceCodec(Path(model_path).read_bytes())
    )

    def encode(texts: pa.Array) -> pa.StructArray:
        _configure_thread_pool(max(threads, TaskContext.get().cpus()))
        ids, parity = broadcast_codec.value.encode(texts)
        round_trip = pc.equal(broadcast_codec.value.decode(ids), texts).fill_null(True)
        batch = pa.record_batch(
            {"ids": ids, "parity": parity, "round_trip": round_trip}
        )
        return batch.to_struct_array()

    encoded = map_texts(
        encode, "ids array<int>, parity boolean, round_trip boolean", _BLOCK_BYTES
    )
    n_pieces = (
        coalesce(array_size("encoded.ids"), lit(0)).cast("bigint").alias("n_pieces")
    )
    return docs.select("doc_id", encoded.alias("encoded")).select(
        "doc_id", "encoded.*", n_pieces
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into `doc_id` and `text`.

    Control pieces decode to an empty string, and invalid UTF-8 byte pieces to U+FFFD. The text is
    null if `ids` is null or contains a null or out-of-range id.
    """
    broadcast_codec = BroadcastObject(
        encoded.sparkSession, PieceCodec(Path(model_path).read_bytes())
    )

    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(ids)

    return encoded.select("doc_id", arrow_udf(decode, "string")("ids").alias("text"))


def _configure_thread_pool(threads: int) -> None:
    """Limit `tokenizers` threads. By default, each Python worker starts one per machine core."""
    os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")


def _decode_utf8_lossy(utf8: bytes) -> str:
    try:
        return utf8.decode()
    except UnicodeDecodeError:
        return _UNDECODED_BYTE.sub("\ufffd", utf8.decode(errors="surrogateescape"))
