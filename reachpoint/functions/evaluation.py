"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Evaluate `expr` once per row, even if multiple downstream filters or columns reference it.

    Predicate pushdown inlines a projected expression at every reference. Spark does not inline
    generator output, so exploding a single-element array acts as an optimization barrier.
    """
    return explode(array(expr))
