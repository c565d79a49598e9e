"""Lexicon and regex voters (labeling functions) for toxicity, and term extraction.

A term is a lowercase word or a stem: the first four to seven letters of a word followed by `*`.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reachpoint.llm.texts import concat_utf8, run_bounds

STEM_WILDCARD = "*"
_STEM_LENGTHS = range(4, 8)
_WORDS_PER_DENSE_HIT = 250
_MAX_FORMS = 3
_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte >= 0x80 for byte in range(256)])


class Voter(NamedTuple):
    """A rule that fires when a text matches one of its `terms`, or its `pattern` (RE2 syntax).

    A `dense` voter requires at least two hits and at least one per 250 words. A word counts once
    even if it matches several terms. `trust` is a prior estimate of the voter's precision.
    """

    name: str
    terms: tuple[str, ...] = ()
    pattern: str | None = None
    dense: bool = False
    trust: float = 0.8


def _lexicon_voter(name: str, terms: str, **options) -> Voter:
    return Voter(name, tuple(terms.split()), **options)


# Common insults and profanity in English, German, French and Spanish.
_MOCKERY = """idiot* moron* stupid imbecile dumb dumbass cretin fool clown halfwit dimwit
    dummkopf trottel depp vollidiot imbécile crétin abruti débile imbécil estúpido tonto payaso"""
_CONTEMPT = """loser losers pathetic worthless disgusting scum scumbag trash vermin filth lowlife
    abschaum versager widerlich ordure minable racaille escoria basura asqueroso perdedor"""
_PROFANITY = """fuck* shit shitty bullshit asshole bitch* bastard dickhead wanker scheiße arschloch
    wichser hurensohn merde putain connard salope enculé mierda puta cabrón gilipollas pendejo"""

VOTERS = (
    _lexicon_voter("mockery", _MOCKERY),
    _lexicon_voter("contempt", _CONTEMPT),
    _lexicon_voter("profanity", _PROFANITY),
    _lexicon_voter(
        "tirade", f"{_MOCKERY} {_CONTEMPT} {_PROFANITY}", dense=True, trust=0.95
    ),
    Voter(
        "threat",
        pattern=r"(?i)(kill yourself|(i will|i'll) (kill|hurt) you|you (should|deserve to) die)",
    ),
    Voter(
        "dismissal",
        pattern=r"(?i)(shut up|go to hell|nobody likes you|i hate you|you suck)",
    ),
    Voter(
        "masked",
        pattern=r"(?i)(f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|[i1]d[i1]0t)",
    ),
    Voter("shouting", pattern=r"([A-Z]{3,}[!,.]* ){5}", trust=0.2),
    Voter("exclaiming", pattern=r"[!?]{3}|!! .{0,20}!!", trust=0.2),
)


class Terms:
    """A tokenized batch of texts. Words are runs of letters and digits; null texts have none."""

    def __init__(self, texts: pa.Array):
        self._texts = texts
        utf8_bytes, offsets = concat_utf8(pc.utf8_lower(texts))
        is_word_byte = _IS_WORD_BYTE[utf8_bytes]
        is_word_byte[_non_ascii_punctuation(utf8_bytes)] = False
        starts, stops = run_bounds(is_word_byte)
        word_offsets = pa.py_buffer(np.append(0, (stops - starts).cumsum()))
        words = pa.LargeStringArray.from_buffers(
            len(starts), word_offsets, pa.py_buffer(utf8_bytes[is_word_byte])
        )
        encoded = words.dictionary_encode()
        self.lengths = np.diff(np.searchsorted(starts, offsets))
        self._row = np.repeat(np.arange(len(texts)), self.lengths)
        self._word = encoded.indices.to_numpy()
        self._distinct = encoded.dictionary

    def count(
        self, vocabulary: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse term frequencies as row indices, `vocabulary` indices and counts."""
        hits = [np.empty(0, np.int64)]
        for term_idx in self._places(vocabulary):
            hit_idx = np.flatnonzero((term_idx >= 0)[self._word])
            hits.append(
                self._row[hit_idx] * len(vocabulary) + term_idx[self._word[hit_idx]]
            )
        pairs, counts = np.unique(np.concatenate(hits), return_counts=True)
        return *np.divmod(pairs, max(len(vocabulary), 1)), counts

    def votes(self, voters: Sequence[Voter]) -> np.ndarray:
        """Return a matrix with a row per text and a column per voter, set to 1 where it fires."""
        voter_masks = self._lexicon_bits(voters)
        hit_idx = np.flatnonzero((voter_masks > 0)[self._word])
        rows = self._row[hit_idx]
        voter_masks = voter_masks[self._word[hit_idx]]
        votes = np.zeros((len(self.lengths), len(voters)), np.int64)
        for voter_idx, (column, voter) in enumerate(zip(votes.T, voters)):
            if voter.pattern:
                column[:] = pc.match_substring_regex(
                    self._texts, voter.pattern
                ).fill_null(False)
            else:
                hits = np.bincount(rows, voter_masks >> voter_idx & 1, len(column))
                column[:] = hits >= self._hits_needed(voter.dense)
        return votes

    def tally(self, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield aggregates over the texts that contain each `term`, or in which it is `dense`.

        `texts` is the document frequency, `weight` the sum of text weights, and `total` the
        weighted sum of `values`. A text has weight 1, or for a dense stem its number of distinct
        word forms, capped at three, since varied forms are a stronger signal than repetition.
        """
        pairs, word_counts = np.unique(
            self._row * len(self._distinct) + self._word, return_counts=True
        )
        word_rows, word_idx = np.divmod(pairs, max(len(self._distinct), 1))
        for stem_length in (None, *_STEM_LENGTHS):
            encoded = self._cut_to(stem_length).dictionary_encode()
            vocabulary = encoded.dictionary.cast(pa.string())
            is_long_enough = pc.utf8_length(vocabulary).to_numpy() >= (stem_length or 0)
            vocabulary = pc.binary_join_element_wise(
                vocabulary, STEM_WILDCARD if stem_length else "", ""
            )
            pairs = (
                encoded.indices.to_numpy().astype(np.int64)[word_idx] * len(values)
                + word_rows
            )
            pairs, pair_idx, form_counts = np.unique(
                pairs, return_inverse=True, return_counts=True
            )
            (terms, rows), hits = np.divmod(pairs, len(values)), np.bincount(
                pair_idx, word_counts
            )
            for dense in (False, True):
                is_match = hits >= self._hits_needed(dense)[rows]
                weight = np.minimum(form_counts[is_match], _MAX_FORMS if dense else 1)
                doc_freq, weight, total = (
                    np.bincount(terms[is_match], summand, len(vocabulary)).astype(float)
                    for summand in (None, weight, weight * values[rows[is_match]])
                )
                yield pa.record_batch(
                    [
                        vocabulary,
                        np.full(len(vocabulary), dense),
                        doc_freq,
                        weight,
                        total,
                    ],
                    names=["term", "dense", "texts", "weight", "total"],
                ).filter(is_long_enough & (doc_freq > 0))

    def _places(self, vocabulary: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield each distinct word's vocabulary index or -1, per stem length and for full words."""
        by_stem_length = {}
        for term_idx, term in enumerate(vocabulary):
            stem_length = len(term) - 1 if term.endswith(STEM_WILDCARD) else None
            by_stem_length.setdefault(stem_length, {})[
                term.removesuffix(STEM_WILDCARD)
            ] = term_idx
        for stem_length, term_to_idx in by_stem_length.items():
            matches = pc.index_in(
                self._cut_to(stem_length), pa.array(term_to_idx, pa.large_string())
            )
            yield np.array([*term_to_idx.values(), -1])[
                matches.fill_null(-1).to_numpy()
            ]

    def _lexicon_bits(self, voters: Sequence[Voter]) -> np.ndarray:
        """Return a bitmask per distinct word of the voters that list it or one of its stems."""
        mask_by_term = {}
        for voter_idx, voter in enumerate(voters):
            mask_by_term |= {
                term: mask_by_term.get(term, 0) | 1 << voter_idx for term in voter.terms
            }
        term_masks = np.array([*mask_by_term.values(), 0])
        word_masks = np.zeros(len(self._distinct), np.int64)
        for term_idx in self._places(list(mask_by_term)):
            word_masks |= term_masks[term_idx]
        return word_masks

    def _hits_needed(self, dense: bool) -> np.ndarray:
        return np.where(dense, np.maximum(2, self.lengths / _WORDS_PER_DENSE_HIT), 1)

    def _cut_to(self, stem_length: int | None) -> pa.Array:
        return (
            pc.utf8_slice_codeunits(self._distinct, 0, stem_length)
            if stem_length
            else self._distinct
        )


def _non_ascii_punctuation(utf8_bytes: np.ndarray) -> np.ndarray:
    """Return the indices of bytes encoding U+0080-U+00BF, U+2000-U+2FFF and U+10000-U+3FFFF."""
    length_by_lead_byte = {0xC2: 2, 0xE2: 3, 0xF0: 4}
    indices = [
        np.flatnonzero(utf8_bytes == lead)[:, None] + np.arange(n)
        for lead, n in length_by_lead_byte.items()
    ]
    return np.concatenate(indices, axis=None)
