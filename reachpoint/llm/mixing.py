"""Mix sources to target weights with Pareto order sampling, using only DataFrame functions.

Each document is first replicated as many times as its entire source fits into the source's target.
The remaining words are sampled without replacement (Rosén, 1997): each document is assigned a
uniform random value, the odds of that value are divided by the odds of its inclusion probability,
and the documents with the smallest ratios are selected. The sample size is fixed in words, so each
source is within half a document of its target.

Sources are never sorted. Each source's cutoff ratio is found from histograms, and the copy count
of each row is then computed by joining a lookup table with one row per source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    shiftright,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reachpoint.arguments import (
    require_integer,
    require_non_negative,
    require_non_empty,
)
from reachpoint.functions.evaluation import evaluate_once
from reachpoint.llm.texts import WORD_PATTERN
from reachpoint.scale.groups import GROUP_COLUMN, pack_group
from reachpoint.scale.lineage import materialize
from reachpoint.scale.ranking import with_position
from reachpoint.scale.skew import lookup_join

_RANK_BITS = 52
_HISTOGRAM_BITS = 13
# Approximate number of values per row of the sampling plan, allowing for the source name.
_PLAN_VALUES = 16


def cycled_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order, nulls last."""
    require_non_empty(cycle=cycle)
    sources = with_position(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
    return sources.select(
        "source", lit([float(w) for w in cycle])[cycle_index].alias("weight")
    )


class SourceMix:
    """Resample `docs` (`doc_id`, `text`, `source`) to match `weights` (`source`, `weight`).

    A total of `budget` times the corpus word count is allocated to the sources by weight. Each
    target is capped at `max_copies` times the source size, and the excess is redistributed to the
    other sources. Beyond `long_words`, a document's inclusion probability decreases with the square
    root of its length, so a few very long documents cannot dominate a source's sample. Pass None
    to sample uniformly.

    Null is treated as a regular source. Sources without a positive weight are excluded, and
    multiple weights for one source are summed. Null or blank texts have size 0 and are sampled as
    short documents. Rows with the same id, including null, get the same random value. That value
    depends only on the id and `seed`, so it is deterministic across reruns and task retries.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budget: float = 1.0,
        max_copies: int = 3,
        long_words: int | None = 1024,
        seed: int = 0,
    ):
        require_non_negative(budget=budget)
        require_integer(1, max_copies=max_copies, long_words=long_words or 1)
        self._docs = docs
        self._long_words = long_words
        self._seed = seed
        self._sizes = materialize(docs.select(*_document_size_columns()))
        size = col("size")
        source_totals = self._sizes.groupBy(GROUP_COLUMN).agg(
            F.sum(size).alias("source_size"),
            F.sum(size * self._preference()).alias("preferred"),
        )
        sources = _with_targets(source_totals, weights, budget, max_copies)
        base_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
        remaining_words = col("target") - base_copies * col("source_size")
        scale = coalesce(try_divide(remaining_words, "preferred"), lit(0))
        self._plan = self._with_cuts(
            sources.withColumns(
                {"whole": base_copies, "missing": remaining_words, "scale": scale}
            )
        )

    def allocation(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, `source_size`, `target`, `taken`, `copies`, `source`."""
        allocated_words = (col("size") * col("copies")).alias("taken")
        return self._with_copies(self._sizes).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            allocated_words,
            "copies",
            f"{GROUP_COLUMN}.source",
        )

    def documents(self) -> DataFrame:
        """Return the rows of `docs` with all columns, each repeated by its copy count."""
        rows = self._with_copies(
            self._docs.select(struct("*").alias("row"), *_document_size_columns())
        )
        repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
        return rows.select("row", repeats).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        with_plan = lookup_join(
            df, self._plan, [GROUP_COLUMN], values_per_row=_PLAN_VALUES
        )
        is_sampled = self._rank() < col("cut")
        return with_plan.withColumn("copies", col("whole") + is_sampled.cast("bigint"))

    def _preference(self) -> Column:
        if self._long_words is None:
            return lit(1.0)
        return sqrt(self._long_words / greatest("size", lit(self._long_words)))

    def _rank(self) -> Column:
        """Return the Pareto ratio r as fixed-point r / (1 + r); 0 if inclusion probability is 1."""
        n_ranks = 2**_RANK_BITS
        uniform = (pmod(xxhash64("doc_id", lit(self._seed)), n_ranks) + 0.5) / n_ranks
        probability = least(col("scale") * self._preference(), lit(1.0))
        numerator = uniform * (1 - probability)
        denominator = probability * (1 - uniform)
        return least(
            floor(numerator / (numerator + denominator) * n_ranks), lit(n_ranks - 1)
        )

    def _with_cuts(self, sources: DataFrame) -> DataFrame:
        """Add `cut`, the exclusive rank cutoff that best matches each source's remaining words.

        Each pass finds the histogram bucket where the cumulative word count reaches that amount,
        and the next pass searches only that bucket. A source has converged once its bucket contains
        a single rank.
        """
        sources = materialize(sources)
        cutoffs = sources.where("missing <= 0").select(
            GROUP_COLUMN, lit(0).cast("bigint").alias("cut")
        )
        initial_bounds = {"low": lit(0), "high": lit(2**_RANK_BITS)}
        search_ranges = sources.where("missing > 0").withColumns(initial_bounds)
        for shift in range(_RANK_BITS - _HISTOGRAM_BITS, -1, -_HISTOGRAM_BITS):
            if search_ranges.isEmpty():
                break
            buckets = materialize(self._crossing_buckets(search_ranges, shift))
            include_boundary = (col("words") <= 2 * col("missing")).cast("bigint")
            cutoffs = cutoffs.union(
                buckets.where("low = high").select(
                    GROUP_COLUMN, col("low") + include_boundary
                )
            )
            search_ranges = buckets.where("low < high")
        plan = sources.join(cutoffs, GROUP_COLUMN)
        return materialize(
            plan.select(GROUP_COLUMN, "source_size", "target", "whole", "scale", "cut")
        )

    def _crossing_buckets(self, search_ranges: DataFrame, shift: int) -> DataFrame:
        search_ranges = search_ranges.select(
            GROUP_COLUMN, "scale", "missing", "low", "high"
        )
        buckets = (
            lookup_join(
                self._sizes, search_ranges, [GROUP_COLUMN], values_per_row=_PLAN_VALUES
            )
            .withColumn("rank", self._rank())
            .where("rank BETWEEN low AND high")
            .groupBy(
                GROUP_COLUMN,
                "scale",
                "missing",
                shiftright("rank", shift).alias("bucket"),
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("rank").alias("low"),
                F.max("rank").alias("high"),
            )
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy(GROUP_COLUMN).orderBy("bucket")
        ) - col("words")
        remaining_words = (col("missing") - preceding_words).alias("missing")
        return (
            buckets.select(
                GROUP_COLUMN,
                struct("low", "high", "words", "scale", remaining_words).alias(
                    "reached"
                ),
            )
            .where("reached.missing > 0")
            .groupBy(GROUP_COLUMN)
            .agg(F.max("reached").alias("last"))
            .select(GROUP_COLUMN, "last.*")
        )


def _document_size_columns() -> list[Column]:
    word_count = regexp_count(coalesce(col("text"), lit("")), lit(WORD_PATTERN))
    size = evaluate_once(word_count.cast("bigint")).alias("size")
    return [col("doc_id"), pack_group(["source"]), size]


def _with_targets(
    sources: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Add `target` by water-filling: raise words per unit weight until no new source is capped."""
    weight = col("weight")
    cap = max_copies * col("source_size")
    valid_weights = weights.where((weight > 0) & (weight < float("inf")))
    total_weight = F.sum(weight.cast("double")).alias("weight")
    source_weights = valid_weights.groupBy(pack_group(["source"])).agg(total_weight)
    sources = materialize(
        sources.join(source_weights, GROUP_COLUMN, "left").fillna({"weight": 0.0})
    )
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= words_per_weight * weight)
        stats = sources.agg(
            count_if(is_capped).alias("n_full"),
            (
                budget * F.sum("source_size") - F.sum(when(is_capped, cap).otherwise(0))
            ).alias("words"),
            F.sum(when(~is_capped, weight)).alias("weight"),
        ).first()
        if stats.n_full == n_capped or not stats.weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), words_per_weight * weight)
            )
        words_per_weight = max(words_per_weight, stats.words / stats.weight)
        n_capped = stats.n_full
