"""Substring deduplication: remove passages found in an earlier document, using seed-and-extend.

Seeding. In every window of `min_words` words, winnowing selects the n-gram with the minimum hash as
the anchor. The selection depends only on the window, so identical windows have identical anchors. A
seed is one occurrence of an anchor together with its context: the windows that selected it.

Extension. The seeds of an anchor are joined with the seed from the earliest document, and each
match is extended word by word in both directions. Windows inside the match are resolved. A window
that crosses the mismatch can only equal one that diverges at the same position with the same word,
so the rest of the seed is re-keyed by that extended anchor, until no two documents share an anchor.

Each seed is therefore compared with one reference seed per iteration, however many documents
contain the passage, and no duplicate is missed. Skewed anchors are salted across tasks, with the
earliest seed replicated to each, and are repartitioned after every iteration. Finally, overlapping
matches are merged into maximal duplicate spans.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from reachpoint.arguments import require_integer
from reachpoint.kernels.arrays import align_batches_to_groups
from reachpoint.llm.texts import Words, concat_ranges, text_blocks
from reachpoint.scale.bounded import broadcast_if_small
from reachpoint.scale.groups import repartition_by_keys
from reachpoint.scale.limits import JOIN_KEY_ROWS
from reachpoint.scale.lineage import (
    materialize,
    materialize_counted,
    short_lived_shuffles,
)

# `variant` is a hash of the text that distinguishes different texts with the same id.
_DOCUMENT_KEYS = ["doc_id", "variant"]
# Positions are word offsets: the context spans [`start`, `end`), and the anchor starts at `at`.
_POSITION_COLUMNS = ["start", "at", "end"]
_SEED_SCHEMA = "anchor bigint, doc_id bigint, variant int, start int, at int, end int"
_CONTEXT_SCHEMA = f"{_SEED_SCHEMA}, offset int, context string"
_SEED_ORDER = [*_DOCUMENT_KEYS, "at"]
# A seed with its context is about the size of this many narrow rows.
_ROWS_PER_SEED = 16
# Odd multiplier used to derive the hash of an extended anchor.
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_POSITION_BITS = np.uint64(2**32 - 1)


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed`, `spans` and the deduplicated `text` for each row.

    A word is removed if it is part of `min_words` consecutive words that also occur in a document
    with a smaller id. Matching uses the input text, not the deduplicated text. `spans` lists the
    removed word ranges (zero-based, end exclusive); the remaining text keeps its whitespace.

    A null text has no words and stays null. Rows with the same id are not deduplicated against each
    other, rows with a null id are excluded from matching and kept intact, and other columns are
    ignored.
    """
    spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    spans_by_doc = (
        find_duplicate_spans(docs, min_words).groupBy(*_DOCUMENT_KEYS).agg(spans)
    )
    annotated = _prepare_documents(docs).join(
        spans_by_doc.hint("merge"), _DOCUMENT_KEYS, "left"
    )
    annotated = annotated.select(
        "doc_id", "text", coalesce("spans", array()).alias("spans")
    )
    return annotated.mapInArrow(
        _remove_spans,
        f"doc_id bigint, n_words bigint, n_removed bigint, spans {_SPANS_TYPE}, text string",
    )


def find_duplicate_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return the maximal duplicate word ranges as `doc_id`, `variant`, `start` and `end`."""
    require_integer(1, min_words=min_words)
    docs = _prepare_documents(docs).where(isnotnull("doc_id"))
    with short_lived_shuffles(docs.sparkSession):
        shared_seeds = materialize(_find_shared_seeds(docs, min_words))
        matches = [shared_seeds.where("copied").select(*_DOCUMENT_KEYS, "start", "end")]
        seeds = materialize(_with_contexts(shared_seeds.where("NOT copied"), docs))
        while True:
            skewed_anchors, n_skewed = materialize_counted(_find_skewed_anchors(seeds))
            results = materialize(_extend_seeds(seeds, skewed_anchors, min_words))
            matches.append(
                results.where("context IS NULL").select(*_DOCUMENT_KEYS, "start", "end")
            )
            if n_skewed == 0:
                break
            seeds = results.where("context IS NOT NULL")
        return materialize(_merge_overlaps(reduce(DataFrame.union, matches)))


def _prepare_documents(docs: DataFrame) -> DataFrame:
    text = col("text").cast("string")
    return docs.select(
        col("doc_id").cast("bigint"), F.hash(text).alias("variant"), text
    )


def _find_shared_seeds(docs: DataFrame, min_words: int) -> DataFrame:
    """Find the seeds that may be part of a match, without shuffling any text.

    A seed is flagged `copied` if an earlier document has a seed with the same context hash. Its
    whole context then matches, so only the first occurrence needs extending. Aggregates are
    checkpointed before being joined back, which lets Spark split the skewed join on a hot anchor.
    """
    seeds = materialize(
        docs.mapInArrow(
            partial(_winnow, min_words=min_words), f"{_SEED_SCHEMA}, digest bigint"
        )
    )
    shared_anchors = materialize(
        seeds.groupBy("anchor")
        .agg((F.min("doc_id") < F.max("doc_id")).alias("shared"))
        .where("shared")
        .select("anchor")
    )
    seeds = materialize(seeds.join(shared_anchors.hint("merge"), "anchor", "left_semi"))
    first_ids = materialize(
        seeds.groupBy("anchor", "digest").agg(F.min("doc_id").alias("first"))
    )
    multi_context = (
        first_ids.groupBy("anchor").count().where("count > 1").select("anchor")
    )
    flagged = seeds.join(first_ids.hint("merge"), ["anchor", "digest"]).select(
        "anchor",
        *_DOCUMENT_KEYS,
        *_POSITION_COLUMNS,
        (col("doc_id") > col("first")).alias("copied"),
    )
    to_extend = flagged.where("NOT copied").join(
        materialize(multi_context), "anchor", "left_semi"
    )
    return flagged.where("copied").union(to_extend)


def _winnow(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds of each text.

    Anchor length is a trade-off: longer anchors produce more seeds, shorter ones match by chance.
    """
    anchor_words = (min_words + 2) // 3
    for docs in text_blocks(batches):
        words = Words(docs["text"])
        n_windows = np.maximum(words.counts - min_words + 1, 0)
        windows = concat_ranges(words.first, n_windows)
        if not len(windows):
            continue
        ngram_starts = np.arange(words.counts.sum() - anchor_words + 1)
        hashes = words.hashes(ngram_starts, ngram_starts + anchor_words)
        window_anchors = _leftmost_minima(hashes, min_words - anchor_words + 1)[windows]
        first = np.flatnonzero(np.diff(window_anchors, prepend=-1))
        last = np.append(first[1:], len(windows)) - 1
        start = windows[first]
        anchor_start = window_anchors[first]
        end = windows[last] + min_words
        doc_idx = np.repeat(np.arange(len(docs)), n_windows)[first]
        positions = (
            np.stack([start, anchor_start, end]) - words.first[doc_idx]
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "anchor": hashes[anchor_start].view(np.int64),
                **{name: docs[name].take(doc_idx) for name in _DOCUMENT_KEYS},
                **dict(zip(_POSITION_COLUMNS, positions)),
                "digest": words.hashes(start, end).view(np.int64),
            }
        )


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of `width` hashes, by upper 32 bits."""
    minima = hashes & ~_POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _POSITION_BITS).astype(np.int64)


def _with_contexts(seeds: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each seed's `context` (its words joined by spaces) and the anchor's `offset` in it."""

    def extract_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = Words(block["text"])
            doc_idx = np.repeat(np.arange(len(block)), block["seeds"].value_lengths())
            seed_batch = pa.RecordBatch.from_struct_array(block["seeds"].flatten())
            start, end = (
                words.first[doc_idx] + seed_batch[name].to_numpy()
                for name in ("start", "end")
            )
            yield pa.record_batch(
                {
                    "anchor": seed_batch["anchor"],
                    **{name: block[name].take(doc_idx) for name in _DOCUMENT_KEYS},
                    **{name: seed_batch[name] for name in _POSITION_COLUMNS},
                    "offset": pc.subtract(seed_batch["at"], seed_batch["start"]),
                    "context": pa.array(words.phrases(start, end), pa.binary()).view(
                        pa.string()
                    ),
                }
            )

    doc_seeds = seeds.groupBy(*_DOCUMENT_KEYS).agg(
        collect_set(struct("anchor", *_POSITION_COLUMNS)).alias("seeds")
    )
    return docs.join(doc_seeds.hint("merge"), _DOCUMENT_KEYS).mapInArrow(
        extract_contexts, _CONTEXT_SCHEMA
    )


def _find_skewed_anchors(seeds: DataFrame) -> DataFrame:
    n_salts = ceil(count("*") / JOIN_KEY_ROWS.rows(seeds, _ROWS_PER_SEED)).alias(
        "parts"
    )
    return seeds.groupBy("anchor").agg(n_salts).where("parts > 1")


def _extend_seeds(
    seeds: DataFrame, skewed_anchors: DataFrame, min_words: int
) -> DataFrame:
    """Return the matches (null `context`) and the unresolved seeds of skewed anchors."""
    skewed_anchors = broadcast_if_small(skewed_anchors)
    reference_seeds = (
        seeds.join(skewed_anchors, "anchor")
        .groupBy("anchor", "parts")
        .agg(min_by(struct(*seeds.columns), struct(*_SEED_ORDER)).alias("seed"))
        .select("seed.*", explode(sequence(lit(0), col("parts") - 1)).alias("part"))
    )
    salt = pmod(xxhash64(*_SEED_ORDER), col("parts")).alias("part")
    salted_seeds = (
        seeds.join(skewed_anchors, "anchor", "left")
        .select(*seeds.columns, salt)
        .union(reference_seeds)
        .withColumn("tile", xxhash64("anchor", "part"))
    )

    def extend_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "tile"):
            sorted_batch = batch.sort_by([(name, "ascending") for name in _SEED_ORDER])
            yield from _SeedExtender(sorted_batch, min_words).outcomes()

    partitioned = repartition_by_keys(salted_seeds, ["tile"]).sortWithinPartitions(
        "tile"
    )
    return partitioned.mapInArrow(extend_tiles, _CONTEXT_SCHEMA)


class _Stretches(NamedTuple):
    """Slices of seed contexts: columns [`low`, `high`) of each `row` of the word id matrix."""

    row: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def where(self, condition: np.ndarray) -> "_Stretches":
        return _Stretches(*(values[condition] for values in self))


class _SeedExtender:
    """Extends seeds sorted by document, stored as a matrix of word ids aligned on the anchors."""

    def __init__(self, seeds: pa.RecordBatch, min_words: int):
        self._is_split = seeds["part"].is_valid().to_numpy(zero_copy_only=False)
        self._seeds = seeds.drop_columns(["part", "tile"])
        self._min_words = min_words
        contexts = pc.split_pattern(seeds["context"].cast(pa.binary()), " ")
        encoded = contexts.flatten().dictionary_encode()
        lengths = contexts.value_lengths().to_numpy()
        hashes = [
            xxhash.xxh64_intdigest(word) for word in encoded.dictionary.to_pylist()
        ]
        self._word_hashes = np.array(hashes, np.uint64).view(np.int64)

        rows = np.arange(len(seeds))
        low = min_words - seeds["offset"].to_numpy()
        self._whole = _Stretches(rows, seeds["anchor"].to_numpy(), low, low + lengths)
        self._words = np.full((len(seeds), 2 * min_words + 1), -1, np.int32)
        self._words[np.repeat(rows, lengths), concat_ranges(low, lengths)] = (
            encoded.indices
        )

    def outcomes(self) -> Iterator[pa.RecordBatch]:
        pending = self._whole
        while len(pending.row):
            matches, pending = self._step(pending)
            yield self._as_rows(
                matches, context=pa.nulls(len(matches.row), pa.string())
            )
            yield self._as_rows(pending.where(self._is_split[pending.row]))
            pending = pending.where(~self._is_split[pending.row])

    def _step(self, seeds: _Stretches) -> tuple[_Stretches, _Stretches]:
        """Return matches with each anchor's earliest seed, and windows that cross a mismatch."""
        row, anchor, low, high = seeds
        width = center = self._min_words
        _, first_indices, group = np.unique(
            anchor, return_index=True, return_inverse=True
        )
        reference_row = row[first_indices][group]
        is_equal = self._words[row] == self._words[reference_row]
        is_equal[:, [0, -1]] = False
        left = np.maximum(center - is_equal[:, center - 1 :: -1].argmin(axis=1), low)
        right = np.minimum(center + is_equal[:, center:].argmin(axis=1), high)

        def rekey_at_mismatch(
            mismatch: np.ndarray, start: np.ndarray, end: np.ndarray
        ) -> _Stretches:
            new_anchor = (anchor + mismatch) * _HASH_MULTIPLIER + self._word_hashes[
                self._words[row, mismatch]
            ]
            has_full_window = (
                (start <= mismatch) & (mismatch < end) & (end - start >= width)
            )
            return _Stretches(row, new_anchor, start, end).where(has_full_window)

        left_pending = rekey_at_mismatch(
            left - 1, low, np.minimum(high, left - 1 + width)
        )
        right_pending = rekey_at_mismatch(
            right, np.maximum(left, right + 1 - width), high
        )
        doc_ids = self._seeds["doc_id"].to_numpy()
        is_duplicate = (right - left >= width) & (doc_ids[row] > doc_ids[reference_row])
        matches = _Stretches(row, anchor, left, right).where(is_duplicate)
        return matches, _Stretches(*map(np.append, left_pending, right_pending))

    def _as_rows(self, spans: _Stretches, **overrides: pa.Array) -> pa.RecordBatch:
        seeds = self._seeds.take(spans.row)
        shift = seeds["at"].to_numpy() - self._min_words
        start, end = (
            (bound + shift).astype(np.int32) for bound in (spans.low, spans.high)
        )
        overrides |= {"anchor": spans.anchor, "start": start, "end": end}
        return pa.record_batch(dict(zip(seeds.column_names, seeds.columns)) | overrides)


def _merge_overlaps(matches: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repartition_by_keys(matches.distinct(), _DOCUMENT_KEYS)
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("repeat", count_if("after_gap").over(doc_window))
        .groupBy(*_DOCUMENT_KEYS, "repeat")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("repeat")
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in text_blocks(batches):
        words, texts = Words(docs["text"]), docs["text"].cast(pa.binary()).to_pylist()
        n_removed = np.zeros(len(docs), np.int64)
        for row, spans in enumerate(docs["spans"].to_pylist()):
            if spans:
                bounds = np.array([(span["start"], span["end"]) for span in spans])
                offsets = [0, *words.byte_offsets(row, bounds.ravel()), None]
                texts[row] = b"".join(
                    texts[row][a:b] for a, b in zip(offsets[::2], offsets[1::2])
                )
                n_removed[row] = np.diff(bounds).sum()
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "spans": docs["spans"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
            }
        )
