"""Helpers for using bigint columns as 64-bit bitsets."""

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, call_function, lit


def bit_mask(index: Column) -> Column:
    """Return a bigint mask with only the bit at position `index & 63` set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), index.bitwiseAND(63).cast("int")
    )


def count_bits_below(bitset: Column, index: Column) -> Column:
    """Count the set bits in `bitset` below the bit selected by `bit_mask(index)`."""
    shift = index.bitwiseAND(63).cast("int")
    return bit_count(bitset) - bit_count(
        call_function("shiftrightunsigned", bitset, shift)
    )
