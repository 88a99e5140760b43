"""Near-duplicate detection with MinHash LSH and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch hashes a document's MinHash samples into buckets and stores one parity bit per bucket.
Shared samples cancel in the XOR of two sketches, so its popcount estimates how much the documents
differ. The estimate is more precise for more similar documents.

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Generate candidates from documents that share an LSH band, and filter them by sketch similarity.
3. Verify links within the resulting clusters against the full shingle sets.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    hash_ngrams,
    run_start_mask,
    split_batches,
    hash_words,
)
from tillhouse.llm.corpus import spread
from tillhouse.llm.tiles import link_within_groups
from tillhouse.llm.union_find import find_roots, with_roots
from tillhouse.storage import ScratchSpace

# The sketch filter accepts estimates up to this many standard deviations below the threshold.
SKETCH_DEVIATIONS = 5
SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, sketch array<long>, bands array<long>"
)


@dataclass(frozen=True)
class OddSketchSettings:
    """What makes two documents near duplicates, and how they are sketched.

    With the defaults, a pair of exactly 85% is missed about three times in a million, and one of
    90% practically never. A lower threshold needs fewer rows per band or more bands.
    """

    threshold_percent: int = 85
    shingle_words: int = 5
    samples: int = 384
    bands: int = 40
    rows_per_band: int = 8
    sketch_words: int = 16
    sketches_per_block: int = 256
    shingles_per_block: int = 1 << 15

    def __post_init__(self):
        if self.bands * self.rows_per_band > self.samples:
            raise ValueError("the bands need more samples than are taken")

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct 64-bit shingle hashes. A text with too few words gets one."""
        words = hash_words(pc.ascii_lower(texts))
        hashes, is_full_ngram = hash_ngrams(words, self.shingle_words)
        keep_mask = is_full_ngram | (words.places == 0)
        shingles = RaggedArray.of_lengths(hashes[keep_mask], words.sums(keep_mask))
        for row in np.split(shingles.values, shingles.bounds[1:-1]):
            row.sort()
        is_first = run_start_mask(shingles.values, shingles.rows)
        return RaggedArray.of_lengths(
            shingles.values[is_first], shingles.sums(is_first)
        )

    def min_hashes(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Return each set's MinHash signature, salted so equal minima differ across permutations."""
        seeds = mix64(np.arange(1, self.samples + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
        shingles = shingle_sets.values.astype(np.uint32) | 1
        is_nonempty = shingle_sets.lengths > 0
        starts = shingle_sets.bounds[:-1][is_nonempty]
        permuted = np.empty(len(shingles), np.uint32)
        minima = np.zeros((self.samples, len(is_nonempty)), np.uint64)
        for sample, multiplier in zip(minima, seeds.astype(np.uint32) | 1, strict=True):
            sample[is_nonempty] = np.minimum.reduceat(
                np.multiply(shingles, multiplier, permuted), starts
            )
        return mix64(np.ascontiguousarray(minima.T) + seeds)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        banded = signatures[:, : self.bands * self.rows_per_band]
        return banded.reshape(len(signatures), self.bands, self.rows_per_band).sum(
            axis=2
        )

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's odd sketch: one parity bit per bucket, packed in 64-bit words."""
        num_bits = 64 * self.sketch_words
        bit_indices = (signatures % num_bits).astype(np.int64) + num_bits * np.arange(
            len(signatures)
        )[:, None]
        parities = (
            np.bincount(bit_indices.ravel(), minlength=num_bits * len(signatures)) & 1
        )
        return (
            np.packbits(parities)
            .view(np.uint64)
            .reshape(len(signatures), self.sketch_words)
        )

    def estimate(self, hamming_distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        num_bits = 64 * self.sketch_words
        bit_correlation = np.maximum(1 - 2 * hamming_distances / num_bits, 1 / num_bits)
        return np.maximum(
            1 + num_bits / (4 * self.samples) * np.log(bit_correlation), 0
        )

    @property
    def least_estimate(self) -> float:
        """Minimum accepted estimate: the threshold minus a margin for sampling and collision error."""
        threshold = self.threshold_percent / 100
        num_bits = 64 * self.sketch_words
        load = 8 * self.samples * (1 - threshold) / num_bits
        collision_variance = (
            num_bits * (math.expm1(load) - load) / (4 * self.samples) ** 2
        )
        variance = threshold * (1 - threshold) / self.samples + collision_variance
        return threshold - SKETCH_DEVIATIONS * math.sqrt(variance)

    def sketch_matcher(self, sketches: RaggedArray) -> Callable:
        sketch_matrix = sketches.values.view(np.uint64).reshape(-1, self.sketch_words)

        def matches(index: int, candidates: np.ndarray) -> np.ndarray:
            hamming_distances = np.bitwise_count(
                sketch_matrix[candidates] ^ sketch_matrix[index]
            ).sum(axis=1)
            return self.estimate(hamming_distances) >= self.least_estimate

        return matches

    def set_matcher(self, shingle_sets: RaggedArray) -> Callable:
        unique_shingles, shingle_ids = np.unique(
            shingle_sets.values, return_inverse=True
        )
        sizes = shingle_sets.lengths

        def matches(index: int, candidates: np.ndarray) -> np.ndarray:
            in_query_set = np.zeros(len(unique_shingles), bool)
            in_query_set[
                shingle_ids[shingle_sets.bounds[index] : shingle_sets.bounds[index + 1]]
            ] = True
            overlap = np.add.reduceat(
                in_query_set[shingle_ids], shingle_sets.bounds[:-1]
            )[candidates]
            return 100 * overlap >= self.threshold_percent * (
                sizes[index] + sizes[candidates] - overlap
            )

        return matches

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles = self.shingle_sets(batch["text"])
            signatures = self.min_hashes(shingles)
            digests = np.column_stack(
                [shingles.sums(shingles.values), shingles.sums(mix64(shingles.values))]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingles.lengths,
                    "digest": RaggedArray.of_matrix(digests).to_binaries(),
                    "sketch": RaggedArray.of_matrix(
                        self.odd_sketches(signatures)
                    ).to_lists(),
                    "bands": RaggedArray.of_matrix(
                        self.band_keys(signatures)
                    ).to_lists(),
                }
            )

    def expand(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles = self.shingle_sets(batch["text"])
            shingled_batch = batch.drop_columns("text").append_column(
                "values", shingles.to_lists()
            )
            yield shingled_batch.filter(shingles.lengths > 0)


def find_near_duplicate_components(
    docs: DataFrame, settings: OddSketchSettings | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. Documents are linked if the
    Jaccard similarity of their shingle sets meets the threshold. ``component_id`` is the smallest
    id in the connected component, and the document with that id is kept.

    Null or blank texts have no shingles and no links. Rows with a null id are never linked, have a
    null component and are kept. Rows that share an id are treated as one document with the links of
    all its texts. Empty input returns no rows.
    """
    settings = settings or OddSketchSettings()
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    with ScratchSpace(docs.sparkSession) as scratch:
        sketches = scratch.store(
            spread(texts).mapInArrow(settings.sketch, SKETCH_SCHEMA)
        )
        sketches = sketches.withColumn("node", F.col("doc_id"))
        valid_sketches = sketches.filter("n_shingles > 0 AND node IS NOT NULL")
        canonical_ids = (
            valid_sketches.groupBy("digest")
            .agg(F.min("node").alias("root"))
            .hint("rebalance")
        )
        exact_duplicates = valid_sketches.join(canonical_ids, "digest").filter(
            "node != root"
        )
        exact_duplicates = scratch.store(
            exact_duplicates.select("node", "digest", "root")
        )

        deduplicated = valid_sketches.join(
            _with_join_hint(exact_duplicates), ["node", "digest"], "left_anti"
        )
        clusters = _cluster_sketches(deduplicated, settings, scratch)
        links = _verify_candidate_links(texts, clusters, settings, scratch)
        roots = find_roots(links.unionByName(exact_duplicates.drop("digest")), scratch)
        return scratch.keep(
            with_roots(sketches, roots).select(
                "doc_id",
                "n_shingles",
                F.col("root").alias("component_id"),
                F.col("doc_id").eqNullSafe(F.col("root")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: OddSketchSettings | None = None
) -> DataFrame:
    """Return one row, with all columns, for the kept document of each component.

    Rows with a null id are deduplicated only by exact text.
    """
    duplicate_ids = (
        find_near_duplicate_components(docs, settings)
        .filter("NOT kept")
        .select("doc_id")
    )
    canonical_docs = docs.join(duplicate_ids, "doc_id", "left_anti").select(
        "doc_id",
        F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("unnamed"),
        F.struct(docs["*"]).alias("row"),
    )
    return canonical_docs.dropDuplicates(["doc_id", "unnamed"]).select("row.*")


def _with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the smaller side, so the plan is stable as the corpus grows."""
    return df.hint("shuffle_hash")


def _cluster_sketches(
    sketches: DataFrame, settings: OddSketchSettings, scratch: ScratchSpace
) -> DataFrame:
    """Assign a ``group`` to each ``node`` that shares a band and a similar sketch with another."""
    banded = sketches.select("node", F.explode("bands").alias("group"))
    shared_bands = (
        banded.groupBy("group")
        .count()
        .filter("count > 1")
        .select("group")
        .hint("rebalance")
    )
    sketch_values = sketches.select("node", F.col("sketch").alias("values"))
    candidates = banded.join(_with_join_hint(shared_bands), "group", "left_semi").join(
        sketch_values, "node"
    )
    values_per_block = settings.sketches_per_block * settings.sketch_words
    links = link_within_groups(
        candidates, settings.sketch_matcher, values_per_block, scratch
    )
    members = F.explode(F.array("node", "root")).alias("node")
    return (
        find_roots(links, scratch)
        .select(F.col("root").alias("group"), members)
        .distinct()
    )


def _verify_candidate_links(
    texts: DataFrame,
    clusters: DataFrame,
    settings: OddSketchSettings,
    scratch: ScratchSpace,
) -> DataFrame:
    clustered_texts = _with_join_hint(clusters).join(texts.toDF("node", "text"), "node")
    shingle_sets = clustered_texts.mapInArrow(
        settings.expand, "node long, group long, values array<long>"
    )
    return link_within_groups(
        shingle_sets, settings.set_matcher, settings.shingles_per_block, scratch
    )
