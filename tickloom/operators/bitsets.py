"""Bitsets of nearly consecutive integers, packed into 64-bit words before the shuffle.

Each offset or minute is shuffled as one bit, whereas ``distinct`` would shuffle the full value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_SIZE = 64
_FULL_WORD = -1


def pack_bitsets(
    df: DataFrame, keys: Sequence[Column | str], value: Column
) -> DataFrame:
    """Pack the distinct values per key: bit b of ``bits`` represents ``word * 64 + b``."""
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), _bit_position(value)
    )
    by_word = df.groupBy(*keys, F.shiftright(value, 6).alias("word"))
    return by_word.agg(F.bit_or(bit_mask).alias("bits"))


def _bit_position(value: Column) -> Column:
    return F.pmod(value, F.lit(_WORD_SIZE)).cast("int")


def runs() -> Column:
    """Return ``(first, last)`` for each run of consecutive values in a packed row, in order."""
    bits = F.col("bits")
    word_start = F.col("word") * _WORD_SIZE
    word_end = word_start + (_WORD_SIZE - 1)

    def find_boundaries(neighbour_bits: Column, full_word_boundary: Column) -> Column:
        boundary_bits = bits.bitwiseAND(F.bitwise_not(neighbour_bits))
        boundaries = F.filter(
            F.sequence(word_start, word_end),
            lambda n: F.getbit(boundary_bits, _bit_position(n)) == 1,
        )
        return F.when(bits == _FULL_WORD, F.array(full_word_boundary)).otherwise(
            boundaries
        )

    return F.arrays_zip(
        find_boundaries(F.shiftleft(bits, 1), word_start).alias("first"),
        find_boundaries(F.shiftrightunsigned(bits, 1), word_end).alias("last"),
    )


def count_below(bits_col: str, value: Column) -> Column:
    """Count the values less than ``value`` in the corresponding word of another bitset."""
    upper_mask = F.call_function(
        "shiftleft", F.lit(_FULL_WORD).cast("bigint"), _bit_position(value)
    )
    return F.bit_count(F.col(bits_col).bitwiseAND(F.bitwise_not(upper_mask)))
