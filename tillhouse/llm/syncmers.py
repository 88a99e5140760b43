"""Document fingerprints from closed syncmers (Edgar, 2021), with built-in functions only.

A run of k characters is a closed syncmer if, of its inner runs of s characters, the first or the
last has the least hash. That depends on nothing outside the run, so a passage has the same anchors
wherever it stands. Of any k - s consecutive runs at least one is an anchor.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, any_of
from tillhouse.llm.corpus import (
    CODE_POINT_BYTES,
    encode_code_points,
    hash_char_ngram,
    spread,
    version,
)
from tillhouse.storage import ScratchSpace

WHOLE_TEXT = -1


@dataclass(frozen=True)
class SyncmerSettings:
    """The lengths k and s. Texts that share 2k - s - 1 characters always share an anchor."""

    k: int = 24
    s: int = 8

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("s must lie between 0 and k")

    def anchors(self, texts: DataFrame) -> DataFrame:
        """Replace each ``text`` by its anchors: rows of ``position``, in code points, and ``hash``.

        An edge that ties for the least hash counts as least. Every text also gets one row at
        position ``WHOLE_TEXT``. If it is too short to be sure of an anchor, but not null or empty,
        that row has the hash of the whole text; else it has none.
        """
        offset = F.col("_offset")
        chars = F.length("_points") / CODE_POINT_BYTES
        first = WHOLE_TEXT * CODE_POINT_BYTES + 1
        last = F.greatest(
            F.length("_points") - self.k * CODE_POINT_BYTES + 1, F.lit(first)
        )
        inner = [
            hash_char_ngram("_points", offset + step * CODE_POINT_BYTES, self.s)
            for step in range(self.k - self.s + 1)
        ]
        # The test stops at the first smaller hash, after a few on average whatever k is.
        is_closed = ~any_of(each < F.col("_edge") for each in inner[1:-1])
        is_short = chars.between(1, 2 * self.k - self.s - 2)
        anchor = F.when(offset > 0, hash_char_ngram("_points", offset, self.k))
        return (
            texts.withColumn("_points", encode_code_points("text"))
            .withColumn(
                "_offset",
                F.explode(F.sequence(F.lit(first), last, F.lit(CODE_POINT_BYTES))),
            )
            # The generator keeps the filter from hashing the edges again for each comparison.
            .withColumn("_edge", F.explode(F.array(F.least(inner[0], inner[-1]))))
            .filter((offset < 0) | is_closed)
            .withColumn("position", F.shiftright(offset - 1, 2))
            .withColumn("hash", anchor.when(is_short, F.xxhash64("_points")))
            .drop("text", "_points", "_offset", "_edge")
        )


def jaccard_similarity(hashes: ColumnOrName, others: ColumnOrName) -> Column:
    """The Jaccard similarity of two arrays of anchor hashes, as sets; 1 if both are empty."""
    shared = F.array_intersect(hashes, others)
    either = F.array_union(hashes, others)
    return F.coalesce(F.try_divide(F.size(shared), F.size(either)), F.lit(1.0))


def compute_fingerprints(
    docs: DataFrame, syncmers: SyncmerSettings | None = None
) -> DataFrame:
    """Each ``doc_id`` with its text's ``anchors`` in order; none for a null or empty text.

    Repeated rows give one row. Different texts give one each, also under one id or without any.
    """
    texts = docs.select("doc_id", version(), "text").dropDuplicates(
        ["doc_id", "version"]
    )
    anchor = F.when(F.isnotnull("hash"), F.struct("position", "hash"))
    by_text = (
        (syncmers or SyncmerSettings()).anchors(texts).groupBy("doc_id", "version")
    )
    return by_text.agg(F.sort_array(F.collect_list(anchor)).alias("anchors")).drop(
        "version"
    )


def find_copied_spans(
    docs: DataFrame, syncmers: SyncmerSettings | None = None, min_anchors: int = 3
) -> DataFrame:
    """Locate the passages that documents share with earlier ones, by their anchors' positions.

    Each anchor is matched with its first occurrence in the corpus, so a common passage makes no
    pairs. A row says that ``anchors`` matches of ``doc_id``, from ``start`` up to ``end``, lie at
    one fixed distance from their places in ``origin_id``, from ``origin_start``. Rows without an id
    are left out, and repeated rows count once.
    """
    syncmers = syncmers or SyncmerSettings()
    with ScratchSpace(docs.sparkSession) as scratch:
        texts = spread(docs.select("doc_id", "text").dropna())
        anchors = scratch.store(
            syncmers.anchors(texts).filter(F.col("position") != WHOLE_TEXT)
        )
        origins = anchors.groupBy("hash").agg(
            F.min(F.struct("doc_id", "position")).alias("origin")
        )
        matches = anchors.join(origins.hint("rebalance"), "hash").filter(
            "origin.doc_id < doc_id"
        )
        shift = (F.col("position") - F.col("origin.position")).alias("shift")
        spans = matches.groupBy(
            "doc_id", F.col("origin.doc_id").alias("origin_id"), shift
        ).agg(
            F.min("position").alias("start"),
            (F.max("position") + syncmers.k).alias("end"),
            F.min("origin.position").alias("origin_start"),
            F.count_distinct("position").alias("anchors"),
        )
        return scratch.keep(spans.filter(F.col("anchors") >= min_anchors).drop("shift"))
