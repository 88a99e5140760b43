"""Pre-filter rows that cannot match a join, to avoid shuffling them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import coalesce_zero, integer_divide, single_bit
from tillhouse.storage import ScratchSpace

# The false positive rate is about 1 in 16, and rises once the bitmap reaches its 32 MB limit.
BITS_PER_KEY = 16
MAX_BITS = 1 << 28
WORDS_PER_PAGE = 16


class KeyBitmapFilter:
    """Single-hash Bloom filter over the join keys of a table that may be too large to broadcast."""

    def __init__(self, table: DataFrame, keys: Sequence[str], scratch: ScratchSpace):
        bit_index = F.pmod(
            F.xxhash64(*keys), min(BITS_PER_KEY * table.count() + 1, MAX_BITS)
        )
        word_index = integer_divide(bit_index, 64)
        self._page = integer_divide(word_index, WORDS_PER_PAGE)
        self._word = (word_index % WORDS_PER_PAGE).cast("int")
        self._mask = single_bit(bit_index % 64)
        self._passes = (
            coalesce_zero(F.get("_words", self._word)).bitwiseAND(self._mask) != 0
        )
        masks = table.select(self._page, self._word, self._mask).toDF(
            "_page", "word", "mask"
        )
        word_exprs = [
            F.expr(f"bit_or(if(word = {i}, mask, 0))") for i in range(WORDS_PER_PAGE)
        ]
        # Repartition first, or every task would shuffle a partial aggregate of every page.
        pages = (
            masks.repartition("_page")
            .groupBy("_page")
            .agg(F.array(word_exprs).alias("_words"))
        )
        self._pages = scratch.store(pages)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches.

        Key columns must have the same types as the table's. Null is treated as a regular key.
        """
        joined_df = self._paged(df)
        might_match = self._passes
        return joined_df.filter(might_match).select(df.columns), joined_df.filter(
            ~might_match
        ).select(df.columns)

    def blank_others(self, df: DataFrame, column: str) -> DataFrame:
        """Return all rows in a single pass, with ``column`` set to null for definite non-matches."""
        value_or_null = F.when(self._passes, F.col(column))
        return self._paged(df).withColumn(column, value_or_null).select(df.columns)

    def _paged(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self._pages), self._page == F.col("_page"), "left")
