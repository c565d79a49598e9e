"""Toxicity scoring with weak supervision.

1. Lexicon and pattern voters (labeling functions) vote on every document. If some documents have
   labels, more lexicons are induced from them to cover languages and slang missing from the
   built-in lists.
2. A generative label model, fitted to the vote patterns of the whole corpus, estimates voter
   accuracies and correlations, and converts votes into posterior labels.
3. A logistic regression on votes, words and stems is trained on those posterior labels, and scores
   the full text of every document without a shuffle.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    log,
    make_valid_utf8,
    pmod,
    struct,
    when,
    xxhash64,
)

from reachpoint.arguments import require_integer, require_fraction
from reachpoint.kernels.arrays import to_lists
from reachpoint.llm.label_model import LabelModel, sigmoid
from reachpoint.llm.texts import Words, map_texts, concat_ranges, text_blocks
from reachpoint.llm.voters import STEM_WILDCARD, VOTERS, Terms, Voter
from reachpoint.scale.bounded import create_local_dataframe
from reachpoint.scale.groups import repartition_by_keys
from reachpoint.scale.lineage import materialize
from reachpoint.scale.sampling import hash_sample

# Vote pattern counts are collected to the driver, and n voters produce up to 2**n patterns.
_MAX_VOTERS = 20
_MAX_TERMS = 4096
_MIN_PRECISION = 0.4
_EVIDENCE_MARGIN = 1.5
_SHINGLE_WORDS = 5
# Odd multipliers, each defining one MinHash permutation of the shingle hashes.
_MINHASH_MULTIPLIERS = np.array([1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_TYPICAL_WORDS = 300
_PRIOR_LOG_ODDS = -3.0
# Sample weight of a ground-truth label relative to a posterior label.
_GIVEN_LABEL_WEIGHT = 5.0
_L2_PENALTY = 0.3
_DESCENT_STEPS = 600


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier, with `weights` for the intercept, brevity, `voters` and `terms`."""

    voters: tuple[Voter, ...]
    label_model: LabelModel
    terms: tuple[str, ...]
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that `text` is toxic. A null text is treated as empty."""
        return docs.withColumn("score", self._score())

    def keep_clean(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows of `docs` that score below `threshold`, preserving all columns."""
        require_fraction(threshold=threshold)
        scored = docs.select(struct("*").alias("row"), self._score().alias("score"))
        return scored.where(col("score") < threshold).select("row.*")

    def _score(self) -> Column:
        def score(texts: pa.Array) -> pa.Array:
            row, feature, value = _extract_features(texts, self.voters, self.terms)
            return pa.array(
                _predict_probabilities(row, value * self.weights[feature], len(texts))
            )

        return map_texts(score, "double")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = VOTERS,
    sample_size: int = 20_000,
) -> ToxicityModel:
    """Fit a model on `docs` (`doc_id`, `text`) and optional `labels` (`doc_id`, `toxic`: 0 or 1).

    Votes are counted over all documents. Lexicons and the classifier are fitted on the full text of
    at most `sample_size` labelled documents and as many others, sampled by a hash of their ids.

    Labels that are null or match no document are ignored, and conflicting labels resolve to toxic.
    Rows with a null id are voted on but never sampled. With no evidence of toxicity, as in an empty
    table, all scores are low. Other columns are ignored.
    """
    require_integer(1, sample_size=sample_size)
    if labels is None:
        labels = create_local_dataframe(
            docs.sparkSession, [], "doc_id bigint, toxic int"
        )
    docs = docs.select("doc_id", "text")
    sample = _training_sample(docs, labels, sample_size)

    # A lexicon overfits the rows it was induced from, so the label model uses held-out labels.
    is_holdout = pmod(xxhash64("doc_id"), 4) == 0
    labelled = sample.where(isnotnull("label"))
    voters = (
        *voters,
        *_induce_voters(_select_predictive_terms(labelled.where(~is_holdout))),
    )
    if len(voters) > _MAX_VOTERS:
        raise ValueError(
            f"at most {_MAX_VOTERS} voters, induced ones included; got {len(voters)}"
        )
    label_model = _fit_label_model(
        docs, labelled.where(is_holdout).drop("text"), voters
    )

    posterior = map_texts(
        lambda texts: pa.array(label_model.posterior(Terms(texts).votes(voters))),
        "double",
    )
    sample_weight = (
        when(isnull("label"), 1.0).otherwise(_GIVEN_LABEL_WEIGHT).alias("importance")
    )
    soft_labels = materialize(
        sample.select("doc_id", "label", posterior.alias("posterior")).select(
            "doc_id", coalesce("label", "posterior").alias("label"), sample_weight
        )
    )
    examples = sample.drop("label").join(broadcast(soft_labels), "doc_id")
    terms = tuple(sorted({row.term for row in _select_predictive_terms(examples)}))
    return ToxicityModel(
        voters, label_model, terms, _fit_classifier(examples, voters, terms)
    )


def _training_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample at most `2 * size` rows of `doc_id`, `label` (null if unknown) and `text`."""

    def sample_rows(df: DataFrame) -> DataFrame:
        keyed = df.withColumnRenamed("doc_id", "point_id").where(isnotnull("point_id"))
        return hash_sample(keyed, size, keyed.count()).toDF("doc_id", "label")

    valid_labels = labels.select("doc_id", col("toxic").cast("double")).where(
        col("toxic").isin(0, 1)
    )
    sampled = sample_rows(valid_labels).union(
        sample_rows(docs.select("doc_id", lit(None).cast("double")))
    )
    sampled = sampled.groupBy("doc_id").agg(F.max("label").alias("label"))
    texts = (
        docs.join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(make_valid_utf8("text")).alias("text"))
    )
    return _drop_near_duplicates(materialize(repartition_by_keys(texts, ["doc_id"])))


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates, since copies of a toxic text make its rare words look predictive."""
    signature = explode(col("signatures")).alias("signature")
    first_id = F.min("doc_id").over(Window.partitionBy("signature", "label"))
    duplicates = (
        sample.withColumn("signatures", map_texts(_minhash_signatures, "array<bigint>"))
        .select("doc_id", "label", signature)
        .select("doc_id", first_id.alias("first"))
        .where("first < doc_id")
    )
    return sample.join(
        broadcast(materialize(duplicates.select("doc_id"))), "doc_id", "left_anti"
    )


def _minhash_signatures(texts: pa.Array) -> pa.ListArray:
    words = Words(texts)
    n_shingles = np.maximum(words.counts - _SHINGLE_WORDS + 1, 0)
    starts = concat_ranges(words.first, n_shingles)
    permuted = (
        words.hashes(starts, starts + _SHINGLE_WORDS) * _MINHASH_MULTIPLIERS[:, None]
    )
    minhashes = np.minimum.reduceat(
        permuted, (n_shingles.cumsum() - n_shingles)[n_shingles > 0], axis=1
    )
    return to_lists(
        minhashes.T.ravel().view(np.int64), (n_shingles > 0) * len(_MINHASH_MULTIPLIERS)
    )


def _select_predictive_terms(examples: DataFrame) -> list[Row]:
    """Return each `term` that predicts toxicity, by presence or when `dense`, with its `precision`.

    To correct for multiple testing, the log-likelihood ratio must exceed the log of the number of
    candidate terms, which keeps false positives rare.
    """

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield from Terms(block["text"]).tally(block["label"].to_numpy())

    counts = materialize(
        examples.select("text", "label")
        .mapInArrow(
            count_terms,
            "term string, dense boolean, texts double, weight double, total double",
        )
        .groupBy("term", "dense")
        .agg(
            *(
                F.round(F.sum(name), 6).alias(name)
                for name in ("texts", "weight", "total")
            )
        )
        .where("texts >= 3")
    )
    n_candidates, base_rate = counts.agg(
        F.count("*"), F.sum("total") / F.sum("weight")
    ).first()
    if not base_rate or base_rate >= 1:
        return []
    precision, base_rate = col("total") / col("weight"), float(f"{base_rate:.6g}")
    llr = col("weight") * sum(
        coalesce(observed * log(observed / max(expected, 1e-9)), lit(0))
        for observed, expected in [
            (precision, base_rate),
            (1 - precision, 1 - base_rate),
        ]
    )
    return (
        counts.select(
            "term", "dense", precision.alias("precision"), llr.alias("evidence")
        )
        .where(col("precision") > max(_MIN_PRECISION, base_rate))
        .where(col("evidence") > math.log(n_candidates) + _EVIDENCE_MARGIN)
        .orderBy(desc("evidence"), "term", "dense")
        .limit(_MAX_TERMS)
        .collect()
    )


def _induce_voters(predictive_terms: list[Row]) -> list[Voter]:
    """Group terms into up to eight lexicon voters by word or stem, confidence and `dense` flag."""
    lexicons = {}
    for row in predictive_terms:
        confidence = "sure" if row.precision >= 0.95 else "likely"
        kind = "stems" if row.term.endswith(STEM_WILDCARD) else "words"
        lexicons.setdefault((f"{confidence} {kind}", row.dense), []).append(row.term)
    return [
        Voter(f"many {name}" if dense else name, tuple(terms), dense=dense, trust=0.6)
        for (name, dense), terms in sorted(lexicons.items())
    ]


def _fit_label_model(
    docs: DataFrame, holdout: DataFrame, voters: Sequence[Voter]
) -> LabelModel:
    bits = np.arange(len(voters))
    pattern = map_texts(
        lambda texts: pa.array(Terms(texts).votes(voters) @ (1 << bits)), "bigint"
    )
    counts = (
        docs.select("doc_id", pattern.alias("pattern"))
        .join(broadcast(holdout), "doc_id", "left")
        .groupBy("pattern", "label")
        .count()
        .toArrow()
        .sort_by([("pattern", "ascending"), ("label", "ascending")])
    )
    patterns, labels, frequencies = (column.to_numpy() for column in counts.columns)
    trust = np.array([voter.trust for voter in voters])
    return LabelModel.fit(patterns[:, None] >> bits & 1, frequencies, labels, trust)


def _extract_features(
    texts: pa.Array, voters: Sequence[Voter], vocabulary: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nonzero features in COO format (row, feature index, value), sorted by row."""
    terms = Terms(texts)
    brevity = _TYPICAL_WORDS / (terms.lengths + _TYPICAL_WORDS) - 0.5
    dense = np.column_stack([np.ones(len(texts)), brevity, terms.votes(voters)])
    dense_row, dense_feature = np.nonzero(dense)
    term_row, term, count = terms.count(vocabulary)
    row = np.append(dense_row, term_row)
    feature = np.append(dense_feature, dense.shape[1] + term)
    term_frequency = (
        count * _TYPICAL_WORDS / (terms.lengths[term_row] + _TYPICAL_WORDS / 6)
    )
    value = np.append(dense[dense_row, dense_feature], np.log1p(term_frequency))
    order = np.argsort(row, kind="stable")
    return row[order], feature[order], value[order]


def _packed_features(
    texts: pa.Array, voters: Sequence[Voter], terms: Sequence[str]
) -> pa.Array:
    row, feature, value = _extract_features(texts, voters, terms)
    entries = pa.StructArray.from_arrays([feature, value], ["feature", "value"])
    return to_lists(entries, np.bincount(row, minlength=len(texts)))


def _predict_probabilities(
    row: np.ndarray, contributions: np.ndarray, n_rows: int
) -> np.ndarray:
    return sigmoid(_PRIOR_LOG_ODDS + np.bincount(row, contributions, n_rows))


def _fit_classifier(
    examples: DataFrame, voters: Sequence[Voter], terms: Sequence[str]
) -> np.ndarray:
    """Fit a ridge logistic regression on soft labels using accelerated projected gradient descent.

    Vote and term weights are constrained to be non-negative, so adding an insult never makes a text
    look less toxic.
    """
    sparse_features = map_texts(
        partial(_packed_features, voters=voters, terms=terms),
        "array<struct<feature: bigint, value: double>>",
    )
    examples = examples.select(
        "doc_id", "label", "importance", sparse_features.alias("entries")
    )
    table = examples.toArrow().sort_by("doc_id")
    entries = table["entries"].combine_chunks()
    labels = table["label"].to_numpy()
    sample_weight = table["importance"].to_numpy()
    sample_weight = sample_weight / sample_weight.max(initial=1)
    row = np.repeat(np.arange(len(table)), entries.value_lengths())
    feature, value = (field.to_numpy() for field in entries.flatten().flatten())

    n_features = 2 + len(voters) + len(terms)
    lower_bounds = np.where(np.arange(n_features) == 0, -np.inf, 0)
    curvature = (
        np.bincount(feature, value * np.bincount(row, value)[row], n_features) / 4
        + _L2_PENALTY
    )
    weights = lookahead = np.zeros(n_features)
    for step in range(_DESCENT_STEPS):
        errors = sample_weight * (
            _predict_probabilities(row, value * lookahead[feature], len(labels))
            - labels
        )
        gradient = (
            np.bincount(feature, value * errors[row], n_features)
            + _L2_PENALTY * lookahead
        )
        prev_weights = weights
        weights = np.maximum(lookahead - gradient / curvature, lower_bounds)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
