"""Remove exact and near-duplicate lines across a corpus, using only built-in Spark functions.

Each distinct line gets a MinHash signature over its character shingles. Lines that share an LSH
bucket are candidates, and each match is verified by the exact Jaccard similarity of the shingle
sets. Buckets are never expanded into all pairs. Their lines are first compared with a pivot, and
only those left outside the bucket's largest component are then compared with the rest, in tiles.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import (
    any_of,
    evaluate_once,
    integer_divide,
    single_bit,
)
from tillhouse.llm.corpus import (
    CODE_POINT_BYTES,
    encode_code_points,
    hash_char_ngram,
    last_ngram_offset,
    coalesce_empty,
    spread,
    version,
)
from tillhouse.llm.union_find import find_roots, with_roots
from tillhouse.operators.repeated_keys import find_duplicate_keys
from tillhouse.operators.sieve import KeyBitmapFilter
from tillhouse.session import default_settings, shuffle_partitions
from tillhouse.storage import ScratchSpace

TRIM_CHARS = " \t\v\f\r"
LINE_KEY_COLUMNS = ["doc_id", "version", "number"]
PARITY_WORDS = 16
PARITY_COLUMNS = [f"bits_{word}" for word in range(PARITY_WORDS)]
# With this many hashes per MinHash bin, about 2% of the bins stay empty.
THROWS_PER_SAMPLE = 4
PROBE_CHARS = 12
# Bit layout of a rank, from high to low: row within the band, hashing round, truncated hash.
ROW_SHIFT, HASH_BITS = 58, 44
# Sentinel between the shingles of two lines. It is no more likely to collide than any other hash.
DIVIDER = 0
# Each task aggregates one group per line and band. Spark's fast hash map holds 65,536 by default.
HIGH_CARDINALITY_AGG_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
    "spark.sql.codegen.aggregate.map.twolevel.partialOnly": "false",
}
# After the signatures are built, many stages process only the few matching lines. Prefer fewer,
# larger tasks over parallelism, hash join small partitions to avoid sorts, and reuse generated code.
SMALL_STAGE_CONF = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.files.openCostInBytes": "512kb",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    "spark.sql.codegen.useIdInClassName": "false",
}
# Buckets up to this size share one pivot ordering, so different bands yield the same candidates.
# Larger buckets salt the ordering, which leaves fewer lines outside their largest component.
SMALL_BUCKET_SIZE = 32


@dataclass(frozen=True)
class LineMatching:
    """What makes two lines near duplicates, and how candidates are found.

    The default bands propose over 99% of the pairs at the threshold, and more of the closer ones.
    """

    threshold_percent: int = 80
    shingle_chars: int = 8
    bands: int = 12
    rows_per_band: int = 4
    lines_per_tile: int = 256

    def shingle_hashes(self, line_col: str) -> Column:
        """Return the hash of every shingle in the line, including duplicates."""

        def hash_shingles(code_points: Column) -> Column:
            last_offset = last_ngram_offset(code_points, self.shingle_chars)
            offsets = F.sequence(F.lit(1), last_offset, F.lit(CODE_POINT_BYTES))
            return F.transform(
                offsets,
                lambda offset: hash_char_ngram(code_points, offset, self.shingle_chars),
            )

        # As a column, the encoded line would be copied out of its row for every shingle.
        return evaluate_once(encode_code_points(line_col), hash_shingles)

    def shingle_set(self, line_col: str) -> Column:
        """Return the distinct shingle hashes of the line."""
        return F.array_distinct(self.shingle_hashes(line_col))

    def buckets(self, lines: DataFrame) -> DataFrame:
        """Return one LSH ``bucket`` per signature band for each distinct ``node`` and ``line``.

        Uses one-permutation MinHash, which assigns each shingle to a single bin. Only enough of a
        line's smallest hashes are kept to fill the bins. Short lines are rehashed in additional,
        lower-priority rounds (Dahlgaard, Knudsen and Thorup, 2017). Shingles are generated and
        aggregated by compiled code in the task that holds their line, and are never shuffled.
        """
        last_offset = last_ngram_offset("points", self.shingle_chars)
        target_hashes = THROWS_PER_SAMPLE * self.bands * self.rows_per_band
        sample_rate = target_hashes / (
            integer_divide(last_offset, CODE_POINT_BYTES) + 1
        )
        keep_all = (sample_rate < 1) & _has_repeated_substring("points")
        cutoff = F.when(keep_all, 1.0).otherwise(sample_rate) * 2.0**HASH_BITS
        rounds = F.array_repeat(cutoff.cast("long"), F.ceil(sample_rate).cast("int"))
        hashed = F.col("hash")
        round_id = F.col("turn").cast("long")
        shingle_hash = F.xxhash64(
            hash_char_ngram("points", F.col("offset"), self.shingle_chars), round_id
        )
        # Doubles are exact here, and unlike integers they are not checked for overflow.
        row = F.floor(hashed.bitwiseAND(0xFF) * (self.rows_per_band / 2**8))
        band = F.floor(hashed.bitwiseAND(0xFF00) * (self.bands / 2**16))
        value = F.shiftleft(round_id, HASH_BITS).bitwiseOR(
            F.shiftrightunsigned(hashed, 64 - HASH_BITS)
        )
        rank = F.shiftleft(row, ROW_SHIFT).bitwiseOR(value)
        # The XOR sorts a bin's own shingles first. Empty bins are densified from the same band.
        min_hashes = [
            F.min(F.col("rank").bitwiseXOR(i << ROW_SHIFT))
            for i in range(self.rows_per_band)
        ]
        return (
            lines.dropDuplicates(["node"])
            .withColumn("points", encode_code_points("line"))
            .select("node", "points", F.posexplode(rounds).alias("turn", "cutoff"))
            .withColumn(
                "offset",
                F.explode(F.sequence(F.lit(1), last_offset, F.lit(CODE_POINT_BYTES))),
            )
            # The always-true condition blocks predicate pushdown, which would hash twice.
            .withColumn(
                "hash", F.when(F.spark_partition_id() >= 0, shingle_hash).otherwise(0)
            )
            .filter(value < F.col("cutoff"))
            .select("node", band.alias("band"), rank.alias("rank"))
            .groupBy("node", "band")
            .agg(F.xxhash64(*min_hashes).alias("bucket"))
            .drop("band")
        )

    def near_pairs(self, pairs: DataFrame) -> DataFrame:
        """Return ``node`` and ``root`` for rows whose ``line`` and ``other`` are near duplicates.

        A single ordered set of both lines' shingles gives the sizes of the first set and the union.
        """
        divider = F.lit(DIVIDER).cast("long")
        combined = F.array_distinct(
            F.concat(self.shingle_hashes("line"), F.array(divider), "theirs")
        )

        def meets_threshold(other_shingles: Column) -> Column:
            intersection_size = F.col("own") + F.size(other_shingles) - F.col("union")
            return intersection_size * 100 >= F.col("union") * self.threshold_percent

        # Counting duplicates can only overestimate similarity, so this often skips array_distinct.
        is_match = meets_threshold(F.col("theirs")) & meets_threshold(
            F.array_distinct("theirs")
        )
        return (
            pairs.withColumn("theirs", self.shingle_hashes("other"))
            .withColumn("both", combined)
            .withColumn("own", F.array_position("both", divider) - 1)
            .withColumn("union", F.size("both").cast("long") - 1)
            # A plain filter would be pushed into the join, rebuilding the sets for each reference.
            .select(
                "node",
                F.explode(F.array_repeat("root", is_match.cast("int"))).alias("root"),
            )
        )

    def parities(self, lines: DataFrame) -> DataFrame:
        """Return the shingle set ``size`` and parity bitmap of each ``node``.

        Every shingle flips one bit. The Hamming distance of two bitmaps is therefore a lower bound
        on the size of the sets' symmetric difference, and filtering on it has no false negatives.
        """
        word = F.pmod(F.shiftright("shingle", 6), PARITY_WORDS)
        bit = single_bit(F.pmod("shingle", 64))
        parity_words = (
            lines.withColumn("shingles", self.shingle_set("line"))
            # Sets are never empty, but an inner explode would recompute each one to check.
            .select("node", F.explode_outer("shingles").alias("shingle"))
            .select("node", word.alias("word"), bit.alias("bit"))
            # Aggregate by bitmap word first, so each shingle updates one word rather than all.
            .groupBy("node", "word")
            .agg(F.count("*").alias("size"), F.bit_xor("bit").alias("bits"))
        )
        bitmap = [
            F.bit_xor(F.when(F.col("word") == i, F.col("bits")).otherwise(0)).alias(
                name
            )
            for i, name in enumerate(PARITY_COLUMNS)
        ]
        return parity_words.groupBy("node").agg(F.sum("size").alias("size"), *bitmap)

    def is_within(self, diff_size: Column, total_size: Column) -> Column:
        """Check the Jaccard threshold from two sets' symmetric difference size and summed sizes."""
        return diff_size * (100 + self.threshold_percent) <= total_size * (
            100 - self.threshold_percent
        )


def dedupe_lines(docs: DataFrame, matching: LineMatching | None = None) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines`` and ``removed_lines`` for each row.

    Texts are split on line feeds and lines are trimmed before comparison. Each connected component
    of near duplicates keeps only its first line, by ``doc_id`` and then line number, so duplicates
    within a document are removed too. Line numbers are zero-based. A line shorter than a shingle
    matches only exact duplicates, and blank lines are always kept.

    A null text stays null and has no lines. Rows with a null id pass through without comparison.
    Duplicate rows get the same result; different texts with the same id are ordered by their hash.
    Empty input returns no rows.
    """
    matching = matching or LineMatching()
    docs = docs.select("doc_id", "text")
    lines = _lines(spread(docs))
    with ScratchSpace(docs.sparkSession) as scratch:
        with default_settings(docs.sparkSession, HIGH_CARDINALITY_AGG_CONF):
            buckets = scratch.store(matching.buckets(lines.drop(*LINE_KEY_COLUMNS)))
        with default_settings(docs.sparkSession, SMALL_STAGE_CONF):
            members = _find_bucket_collisions(buckets, scratch)
            scratch.release(buckets)
            removals = scratch.keep(
                _find_lines_to_remove(
                    _assign_component_roots(lines, members, matching, scratch)
                )
            )

    removed_lines = F.coalesce("removed_lines", F.array().cast("array<int>"))
    return (
        docs.select("*", version())
        .join(removals, ["doc_id", "version"], "left")
        .select(
            "doc_id",
            "text",
            removed_lines.alias("removed_lines"),
            _split_lines("text").alias("lines"),
        )
        .select(
            "doc_id",
            F.when(F.size("removed_lines") == 0, F.col("text"))
            .otherwise(_join_remaining_lines())
            .alias("text"),
            F.when(coalesce_empty("text") == "", 0)
            .otherwise(F.size("lines"))
            .alias("n_lines"),
            "removed_lines",
        )
    )


def _split_lines(text_col: str) -> Column:
    return F.split(text_col, "\n")


def _has_repeated_substring(points_col: str) -> Column:
    """Probe a few substrings for repetition, a sign that the line has few distinct shingles."""

    def occurs_earlier(fraction: float) -> Column:
        start = (F.length(points_col) / CODE_POINT_BYTES * fraction).cast(
            "int"
        ) * CODE_POINT_BYTES
        tail_bytes = (PROBE_CHARS - 1) * CODE_POINT_BYTES
        # The high bytes of a code point match almost anywhere, so the search starts after them.
        probe = F.substring(points_col, start + CODE_POINT_BYTES, 1 + tail_bytes)
        return F.contains(F.substring(points_col, 1, start + tail_bytes), probe)

    return any_of(map(occurs_earlier, (0.3, 0.55, 0.8)))


def _join_remaining_lines() -> Column:
    remaining_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    return F.array_join(
        F.transform(remaining_indices, lambda i: F.get("lines", i)), "\n"
    )


def _lines(docs: DataFrame) -> DataFrame:
    """Return each non-blank ``line`` with its key columns and its hash as ``node``."""
    versioned = docs.filter("doc_id IS NOT NULL").select("*", version())
    exploded = versioned.select(
        "doc_id", "version", F.posexplode(_split_lines("text")).alias("number", "line")
    )
    # Trimming a set of characters scans the whole line, so only trim lines that may need it.
    edge_bytes = [F.substring(F.col("line").cast("binary"), pos, 1) for pos in (1, -1)]
    trimmed = F.btrim("line", F.lit(TRIM_CHARS))
    line = F.when(F.least(*edge_bytes) > b" ", F.col("line")).otherwise(trimmed)
    non_blank = exploded.filter(line != "")
    return non_blank.select(
        F.xxhash64(line).alias("node"), *LINE_KEY_COLUMNS, line.alias("line")
    )


def _find_bucket_collisions(buckets: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each ``node`` that shares a ``bucket``, with the bucket size as ``count``."""
    shared_buckets = find_duplicate_keys(buckets, "bucket", scratch)
    candidates, _ = KeyBitmapFilter(shared_buckets, ["bucket"], scratch).split(buckets)
    return scratch.store(candidates.join(shared_buckets.hint("shuffle_hash"), "bucket"))


def _assign_component_roots(
    lines: DataFrame, members: DataFrame, matching: LineMatching, scratch: ScratchSpace
) -> DataFrame:
    """Return the key columns and component ``root`` of every line that may have a duplicate."""
    lines = scratch.store(
        KeyBitmapFilter(members, ["node"], scratch).blank_others(lines, "line")
    )
    candidates = lines.filter("line IS NOT NULL")
    roots = _find_components(members, candidates, matching, scratch)
    labeled = with_roots(candidates.drop("line"), roots).drop("node")
    unmatched = (
        lines.filter("line IS NULL").drop("line").withColumnRenamed("node", "root")
    )
    # A line with no bucket collision and no exact duplicate is always kept, so it can be skipped.
    duplicate_keys = find_duplicate_keys(
        lines.select(F.col("node").alias("root")), "root", scratch
    )
    exact_candidates, _ = KeyBitmapFilter(duplicate_keys, ["root"], scratch).split(
        unmatched
    )
    return scratch.store(labeled.unionByName(exact_candidates))


def _find_components(
    members: DataFrame, lines: DataFrame, matching: LineMatching, scratch: ScratchSpace
) -> DataFrame:
    distinct_lines = lines.select("node", "line").dropDuplicates(["node"])
    max_bucket_sizes = members.groupBy("node").agg(F.max("count").alias("count"))
    texts = scratch.store(distinct_lines.join(max_bucket_sizes, "node"))
    parity_lines = texts.filter("count > 2").repartition(
        shuffle_partitions(texts.sparkSession), "node"
    )
    parities = scratch.store(matching.parities(parity_lines))
    texts = texts.drop("count")

    pivot_order = F.xxhash64(
        F.when(F.col("count") > SMALL_BUCKET_SIZE, F.col("bucket")), "node"
    )
    pivots = members.groupBy("bucket").agg(F.min_by("node", pivot_order))
    # Materialize, since a later groupBy on bucket would stop Spark from splitting a skewed join.
    pivot_pairs = scratch.store(
        members.join(pivots.toDF("bucket", "root").hint("rebalance"), "bucket")
    )
    roots = find_roots(
        _verify_pairs(
            _prefilter_pairs(pivot_pairs, parities, matching), texts, matching
        ),
        scratch,
    )
    non_pivots = pivot_pairs.filter("node != root AND count > 2").drop("root")
    cross_pairs = _deduplicate_pairs(
        _find_cross_component_pairs(
            with_roots(non_pivots, roots), parities, matching, scratch
        )
    )
    return find_roots(
        roots.unionByName(_verify_pairs(cross_pairs, texts, matching)), scratch
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    return pairs.filter("node != root").select(*endpoints).distinct()


def _may_be_near_duplicates(left: str, right: str, matching: LineMatching) -> Column:
    """Check whether the set sizes and parity bitmaps of two aliased tables allow a match.

    The size check also rejects lines that are too long for their bitmaps to differ enough.
    """
    left_size, right_size = (
        F.col(f"{alias}.size").cast("double") for alias in (left, right)
    )
    hamming_distance = reduce(
        operator.add,
        [
            F.expr(f"double(bit_count({left}.{name} ^ {right}.{name}))")
            for name in PARITY_COLUMNS
        ],
    )
    total_size = left_size + right_size
    return matching.is_within(
        F.abs(left_size - right_size), total_size
    ) & matching.is_within(hamming_distance, total_size)


def _prefilter_pairs(
    pairs: DataFrame, parities: DataFrame, matching: LineMatching
) -> DataFrame:
    """Deduplicate (``node``, ``root``) pairs and drop those ruled out by their parity bitmaps.

    A pair is kept if either bitmap is missing. Each bitmap costs one shingle set to build, so only
    lines in buckets of more than two have one, as they appear in many pairs.
    """
    return (
        _deduplicate_pairs(pairs)
        .join(parities.withColumnRenamed("node", "root").alias("other"), "root", "left")
        .join(parities.alias("own"), "node", "left")
        .filter(
            F.coalesce(_may_be_near_duplicates("own", "other", matching), F.lit(True))
        )
        .select("node", "root")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, matching: LineMatching
) -> DataFrame:
    """Return the (``node``, ``root``) pairs whose exact Jaccard similarity meets the threshold."""
    return matching.near_pairs(
        pairs.join(texts.toDF("root", "other"), "root")
        .join(texts, "node")
        .repartition(shuffle_partitions(pairs.sparkSession), "node", "root")
    )


def _find_cross_component_pairs(
    members: DataFrame,
    parities: DataFrame,
    matching: LineMatching,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the unique candidate pairs that share a bucket but belong to different components."""
    components = members.groupBy("bucket", "root").agg(F.count("*").alias("lines"))
    largest_components = components.groupBy("bucket").agg(
        F.max(F.struct("lines", "root")).root.alias("core"),
        F.count("*").alias("components"),
    )
    largest_components = (
        largest_components.filter("components > 1").drop("components").hint("rebalance")
    )
    members = scratch.store(members.join(largest_components, "bucket"))
    prior_buckets = (
        Window.partitionBy("node")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    members = members.withColumn("lower", F.collect_list("bucket").over(prior_buckets))
    members = members.join(parities, "node")

    n_tiles = F.ceil(F.col("count") / matching.lines_per_tile)
    outliers = members.filter("root != core")
    outliers = outliers.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    ).alias("stray")
    tiled_members = members.withColumn("tile", F.pmod("node", n_tiles)).alias("other")
    join_condition = F.expr(
        """stray.bucket = other.bucket AND stray.tile = other.tile AND stray.root != other.root
        AND (other.root = other.core OR stray.node < other.node)"""
    )
    may_match = _may_be_near_duplicates("stray", "other", matching)
    is_first_shared_bucket = ~F.arrays_overlap("stray.lower", "other.lower")
    pairs = outliers.join(
        tiled_members, join_condition & may_match & is_first_shared_bucket
    )
    return pairs.select("stray.node", F.col("other.node").alias("root"))


def _find_lines_to_remove(lines: DataFrame) -> DataFrame:
    """Return the line numbers to remove per document: all but the first line of each ``root``."""
    lines = lines.select("root", F.struct(*LINE_KEY_COLUMNS).alias("place"))
    first_lines = lines.groupBy("root").agg(
        F.min("place").alias("kept"), F.count("*").alias("lines")
    )
    duplicate_groups = (
        first_lines.filter("lines > 1").hint("rebalance").hint("shuffle_hash")
    )
    duplicates = lines.join(duplicate_groups, "root").filter("place != kept")
    line_numbers = F.sort_array(F.collect_set("place.number")).alias("removed_lines")
    return duplicates.groupBy("place.doc_id", "place.version").agg(line_numbers)
