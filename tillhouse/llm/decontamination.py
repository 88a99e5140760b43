"""Detect benchmark contamination in training documents with seed-and-extend fuzzy matching.

An item's *seeds* are its word n-grams that are unlikely to occur in the corpus by chance, based on
unigram frequencies. The frequency of the n-gram itself is ignored, so an item that has leaked into
thousands of documents is found in all of them. Passages around seed hits are joined to benchmark
items on the seed. Each candidate pair is scored by local alignment (Smith and Waterman, 1981),
which also detects edited or reworded copies.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import single_bit
from tillhouse.llm.batches import (
    RaggedArray,
    hash_ngrams,
    run_start_mask,
    split_batches,
    hash_words,
)
from tillhouse.llm.corpus import spread
from tillhouse.storage import ScratchSpace

IS_WORD_BYTE = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])
# Non-ASCII punctuation and whitespace ranges: Latin-1, General Punctuation and CJK.
UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
# Sizes of the two broadcast lookup tables, independent of corpus and benchmark size.
FREQUENCY_BUCKETS = 1 << 16
FILTER_WORDS = 1 << 20
ALIGNMENT_BATCH_SIZE = 256


@dataclass(frozen=True)
class LeakSearchSettings:
    """Settings for seed selection and alignment scoring.

    A leak must score at least as high as an exact copy of ``min_share`` of the item, clamped to
    between ``min_words`` and ``sufficient_words`` words. Shorter items must match in full.
    Items longer than ``part_words`` words are split into parts with 50% overlap.
    """

    seed_words: int = 3
    min_seed_bits: float = 30.0
    match: int = 2
    mismatch: int = -1
    gap: int = -1
    min_share: float = 0.5
    min_words: int = 8
    sufficient_words: int = 13
    part_words: int = 96

    def index_items(
        self, batches: Iterator[pa.RecordBatch], surprisals_bc: Broadcast
    ) -> Iterator:
        """Split items into parts and yield each part's ``words`` and rare n-grams (``seeds``)."""
        stride = self.part_words // 2
        for batch in split_batches(batches):
            items = _hash_normalized_words(batch["text"])
            counts = np.maximum((items.lengths - 1) // stride, 1)
            counts[items.lengths < self.seed_words] = 0
            item_idx = RaggedArray.of_lengths(
                np.repeat(np.arange(len(counts)), counts), counts
            )
            offsets = item_idx.places * stride
            item_lengths = items.lengths[item_idx.values]
            lengths = np.minimum(item_lengths - offsets, self.part_words)
            parts = RaggedArray.of_spans(
                items.values, items.bounds[item_idx.values] + offsets, lengths
            )

            hashes, is_complete = hash_ngrams(parts, self.seed_words)
            word_bits = surprisals_bc.value[parts.values % FREQUENCY_BUCKETS]
            bits = is_complete * sum(
                np.roll(word_bits, -step) for step in range(self.seed_words)
            )
            # Parts with only common words fall back to their rarest n-grams. Short items must
            # match in full, so the single rarest n-gram is enough.
            max_bits = np.maximum.reduceat(bits, parts.bounds[:-1])
            thresholds = np.minimum(
                self.min_seed_bits,
                np.where(item_lengths < self.min_words, max_bits, 0.9 * max_bits),
            )
            is_seed = is_complete & (bits >= thresholds[parts.rows])
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(item_idx.values),
                    "item_words": item_lengths,
                    "words": parts.to_lists(),
                    "seeds": RaggedArray.of_lengths(
                        hashes[is_seed], parts.sums(is_seed)
                    ).to_lists(),
                }
            )

    def cut_passages(
        self, batches: Iterator[pa.RecordBatch], seed_filter_bc: Broadcast
    ) -> Iterator:
        """Yield candidate ``seeds`` and their surrounding ``passage`` for each window with hits."""
        window_size = 3 * self.part_words // 2
        for batch in split_batches(batches):
            words = _hash_normalized_words(batch["text"])
            hashes, is_complete = hash_ngrams(words, self.seed_words)
            in_filter = (
                seed_filter_bc.value[(hashes >> 6) % FILTER_WORDS] >> (hashes & 63) & 1
            )
            hits = np.flatnonzero(in_filter.astype(bool) & is_complete)
            rows = np.searchsorted(words.bounds, hits, "right") - 1
            group_starts = np.flatnonzero(
                run_start_mask(rows, (hits - words.bounds[rows]) // window_size)
            )
            seeds = RaggedArray(hashes[hits], np.append(group_starts, len(hits)))
            rows = rows[group_starts]
            starts = np.maximum(hits[group_starts] - window_size, words.bounds[rows])
            ends = np.minimum(
                hits[seeds.bounds[1:] - 1] + window_size, words.bounds[rows + 1]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "first_word": starts - words.bounds[rows],
                    "passage": RaggedArray.of_spans(
                        words.values, starts, ends - starts
                    ).to_lists(),
                    "seeds": seeds.to_lists(),
                }
            )

    def align(
        self, passages: RaggedArray, items: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the score and passage start and end offsets of each pair's best local alignment.

        Vectorized across pairs, one item word per iteration. Each DP cell is encoded as
        ``score * width + start_column``, so no traceback is needed.
        """
        text = _pad_rows(passages, 0)
        pattern = _pad_rows(items, 1)
        width = text.shape[1] + 1
        col_idx = np.arange(width, dtype=np.int32)
        match, mismatch, gap = (
            np.array([self.match, self.mismatch, self.gap], np.int32) * width
        )
        cells = np.tile(col_idx, (len(text), 1))
        best = cells.copy()
        for word in pattern.T:
            diagonal = cells[:, :-1] + np.where(text == word[:, None], match, mismatch)
            cells = np.maximum(cells + gap, col_idx)
            np.maximum(cells[:, 1:], diagonal, out=cells[:, 1:])
            cells = np.maximum.accumulate(cells - gap * col_idx, axis=1) + gap * col_idx
            np.maximum(best, cells, out=best)
        return *np.divmod(best.max(axis=1), width), best.argmax(axis=1)

    def score_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_start in range(0, len(batch), ALIGNMENT_BATCH_SIZE):
                pairs = batch[batch_start : batch_start + ALIGNMENT_BATCH_SIZE]
                score, start, end = self.align(
                    *map(RaggedArray.of_lists, (pairs["passage"], pairs["words"]))
                )
                offsets = pairs["first_word"].to_numpy()
                passthrough = {
                    name: pairs[name] for name in ("doc_id", "item_id", "item_words")
                }
                yield pa.record_batch(
                    passthrough
                    | {"score": score, "start": offsets + start, "end": offsets + end}
                )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSearchSettings | None = None
) -> DataFrame:
    """Return one row per (``doc_id``, ``item_id``) where a benchmark item leaked into a document.

    Each row has the best alignment's ``score``, its ``similarity`` (the score relative to an exact
    copy of the item or part) and its word offsets in the document, ``start`` (inclusive) and
    ``end`` (exclusive). Words are case-insensitive runs of letters and digits.

    Texts that are null, empty or shorter than a seed never match, in either input. Duplicate rows
    count once, and rows with the same id, including null, are treated as one document or item.
    The result is empty if either input is empty.
    """
    settings, sc = settings or LeakSearchSettings(), docs.sparkSession.sparkContext
    texts = spread(docs.select(F.col("doc_id").cast("long"), "text"))
    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    surprisals_bc = sc.broadcast(_compute_word_surprisals(texts))
    with ScratchSpace(docs.sparkSession) as scratch:
        parts = items.mapInArrow(
            lambda batches: settings.index_items(batches, surprisals_bc),
            "item_id long, item_words long, words array<long>, seeds array<long>",
        )
        parts = scratch.store(parts.withColumn("part", F.xxhash64("words")))
        seeds = parts.select("part", F.explode("seeds").alias("seed"))
        seed_filter_bc = sc.broadcast(_build_seed_filter(seeds))
        passages = texts.mapInArrow(
            lambda batches: settings.cut_passages(batches, seed_filter_bc),
            "doc_id long, first_word long, passage array<long>, seeds array<long>",
        )
        passage_key = F.xxhash64("doc_id", "first_word", "passage", "seeds")
        passages = scratch.store(passages.withColumn("key", passage_key))

        hits = passages.select("key", F.explode("seeds").alias("seed"))
        pairs = hits.join(seeds, "seed").select("key", "part").distinct()
        pairs = pairs.join(parts.drop("seeds"), "part").join(
            passages.drop("seeds"), "key"
        )
        alignments = pairs.mapInArrow(
            settings.score_pairs,
            "doc_id long, item_id long, item_words long, score int, start long, end long",
        )
        return scratch.keep(_select_leaks(alignments, settings))


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSearchSettings | None = None
) -> DataFrame:
    """Drop documents that contain a leaked benchmark item, preserving all input columns."""
    leaks = find_leaks(docs, benchmark, settings).select("doc_id")
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["doc_id"]), "left_anti")


def _select_leaks(alignments: DataFrame, settings: LeakSearchSettings) -> DataFrame:
    required_words = F.greatest(
        F.col("item_words") * settings.min_share, F.lit(settings.min_words)
    )
    min_score = (
        F.least(required_words, F.lit(settings.sufficient_words), "item_words")
        * settings.match
    )
    max_score = F.least("item_words", F.lit(settings.part_words)) * settings.match
    best = F.max(
        F.struct(
            "score", (F.col("score") / max_score).alias("similarity"), "start", "end"
        )
    )
    leaks = alignments.filter(F.col("score") >= min_score).groupBy("doc_id", "item_id")
    return leaks.agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def _hash_normalized_words(texts: pa.Array) -> RaggedArray:
    return hash_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), UNICODE_PUNCTUATION, " "),
        IS_WORD_BYTE,
    )


def _compute_word_surprisals(texts: DataFrame) -> np.ndarray:
    """Compute the surprisal in bits of each word hash bucket from corpus-wide counts."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FREQUENCY_BUCKETS, np.int64)
        for batch in split_batches(batches):
            buckets = _hash_normalized_words(batch["text"]).values % FREQUENCY_BUCKETS
            counts += np.bincount(buckets.view(np.int64), minlength=FREQUENCY_BUCKETS)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "words": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "cell long, words long"
    )
    buckets, word_counts = partial_counts.groupBy("cell").sum("words").toArrow().columns
    counts = (
        np.bincount(buckets.to_numpy(), word_counts.to_numpy(), FREQUENCY_BUCKETS) + 1
    )
    return np.log2(counts.sum() / counts)


def _build_seed_filter(seeds: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of the seeds. The seed join removes false positives."""
    word_idx = F.pmod(F.shiftright("seed", 6), FILTER_WORDS)
    indices, masks = (
        seeds.groupBy(word_idx)
        .agg(F.bit_or(single_bit(F.pmod("seed", 64))))
        .toArrow()
        .columns
    )
    bitmap = np.zeros(FILTER_WORDS, np.int64)
    bitmap[indices.to_numpy()] = masks.to_numpy()
    return bitmap.view(np.uint64)


def _pad_rows(rows: RaggedArray, fill_value: int) -> np.ndarray:
    matrix = np.full(
        (len(rows.lengths), rows.lengths.max()), fill_value, rows.values.dtype
    )
    matrix[rows.rows, rows.places] = rows.values
    return matrix
