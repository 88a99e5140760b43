"""Column expressions and small transformations for document DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.session import parallelism
from tillhouse.sizing import MEGABYTE, input_bytes

# Words are separated by ASCII whitespace only.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
CODE_POINT_BYTES = 4
# Below this input size per core, the default file splits would leave cores idle.
SPREAD_BELOW_BYTES = 4 * MEGABYTE


def coalesce_empty(text: ColumnOrName) -> Column:
    return F.coalesce(as_column(text), F.lit(""))


def split_words(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(coalesce_empty(text), F.lit(WORD), 0)


def encode_code_points(text: ColumnOrName) -> Column:
    """Encode text as fixed-width UTF-32 so that substrings can be located in constant time."""
    return F.encode(coalesce_empty(text), "UTF-32")


def hash_char_ngram(code_points: ColumnOrName, offset: Column, n: int) -> Column:
    """Hash up to ``n`` code points starting at a 1-based byte offset."""
    return F.xxhash64(F.substring(code_points, offset, n * CODE_POINT_BYTES))


def last_ngram_offset(code_points: ColumnOrName, n: int) -> Column:
    """Return the last n-gram's byte offset; text under ``n`` code points counts as one n-gram."""
    return F.greatest(F.length(code_points) - n * CODE_POINT_BYTES + 1, F.lit(1))


def version() -> Column:
    """Return a content hash that distinguishes rows with the same ``doc_id`` but different text."""
    return F.hash("text").alias("version")


def assign_fold(num_folds: int) -> Column:
    """Return the zero-based fold: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def spread(docs: DataFrame) -> DataFrame:
    """Repartition small inputs across cores. Large inputs keep their splits and avoid a shuffle."""
    size_bytes = input_bytes(docs)
    num_cores = parallelism(docs.sparkSession)
    num_partitions = min(size_bytes // MEGABYTE, num_cores)
    return (
        docs.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * SPREAD_BELOW_BYTES
        else docs
    )
