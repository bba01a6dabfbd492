"""A bounded-size Bloom filter for prefiltering a large table before a shuffle join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 2**20


class BloomFilter:
    """Matches every row whose ``keys`` occur in ``build_df``, plus some false positives.

    The filter is a table of at most ``MAX_WORDS`` 64-bit words, so it can always be broadcast. The false positive
    rate is about 1 in 12 at ten million keys and approaches 100% with many more. Filtering must be followed by an
    exact join, so false positives only increase that join's input.
    """

    def __init__(self, build_df: DataFrame, keys: Sequence[str]):
        key_hash = F.xxhash64(*keys)
        self._word = F.pmod(key_hash, F.lit(MAX_WORDS))
        self._mask = _bit_mask(F.shiftright(key_hash, 32)).bitwiseOR(
            _bit_mask(F.shiftright(key_hash, 48))
        )
        self._words = build_df.groupBy(self._word.alias("_word")).agg(
            F.bit_or(self._mask).alias("_bits")
        )

    def filter(self, df: DataFrame) -> DataFrame:
        """Return the rows that may match. Key column types must be the same as those used to build the filter."""
        return self.split(df)[0]

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the rows into possible matches and definite non-matches."""
        probed_df = df.join(
            F.broadcast(self._words), self._word == F.col("_word"), "left"
        )
        might_match = F.col("_bits").bitwiseAND(self._mask) == self._mask
        candidates_df = probed_df.filter(might_match)
        unmatched_df = probed_df.filter(~might_match.eqNullSafe(True))
        return candidates_df.drop("_word", "_bits"), unmatched_df.drop("_word", "_bits")


def _bit_mask(position: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(position, F.lit(64)).cast("int")
    )
