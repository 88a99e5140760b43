"""The per-line arithmetic of fuzzy line deduplication, in NumPy batches.

Built-in functions spend most of that job on cutting and hashing one shingle at a time. Where the
executors can run Python, this matching does the same for thousands of lines at once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    run_start_mask,
    split_batches,
)
from tillhouse.llm.line_dedup import PARITY_COLUMNS, PARITY_WORDS, LineMatching


class BatchedLineMatching(LineMatching):
    """A :class:`LineMatching` that signs and compares lines in Python workers.

    It accepts the same pairs. Each MinHash sample has a permutation of its own.
    """

    def buckets(self, lines: DataFrame) -> DataFrame:
        signed = _to_text_df(lines.dropDuplicates(["node"])).mapInArrow(
            self._sign, "node long, buckets array<long>"
        )
        return signed.select("node", F.explode("buckets").alias("bucket"))

    def near_pairs(self, pairs: DataFrame) -> DataFrame:
        both = F.make_valid_utf8(F.concat_ws("\n", "line", "other")).alias("text")
        return pairs.select("node", "root", both).mapInArrow(
            self._compare, "node long, root long"
        )

    def parities(self, lines: DataFrame) -> DataFrame:
        folded = _to_text_df(lines).mapInArrow(
            self._fold, "node long, size long, bits array<long>"
        )
        words = [
            F.col("bits")[place].alias(name)
            for place, name in enumerate(PARITY_COLUMNS)
        ]
        return folded.select("node", "size", *words)

    def shingles(self, lines: pa.Array, kind: type = np.uint64) -> RaggedArray:
        """The hash of every shingle of each line. A line shorter than a shingle is one."""
        # No line holds a line feed, so padding makes no two lines alike.
        padded = pc.utf8_rpad(lines, self.shingle_chars, "\n")
        encoded = "".join(padded.to_pylist()).encode("utf-32-le")
        points = np.frombuffer(encoded, np.uint32).astype(kind, copy=False)
        multiplier = np.uint64(GOLDEN_RATIO_64).astype(kind)
        hashes = points.copy()
        lengths = pc.utf8_length(padded).to_numpy()
        ends = np.cumsum(lengths)
        is_whole = np.ones(len(points), bool)
        for step in range(1, self.shingle_chars):
            hashes *= multiplier
            hashes[:-step] += points[step:]
            is_whole[ends - step] = False
        for _ in range(2):
            hashes *= multiplier
            hashes ^= hashes >> 4 * hashes.itemsize
        return RaggedArray.of_lengths(
            hashes[is_whole], lengths - (self.shingle_chars - 1)
        )

    def band_keys(self, lines: pa.Array) -> np.ndarray:
        """A row for each line, with the hash of each band of its MinHash samples."""
        hashes, bounds = self.shingles(lines, np.uint32)
        seeds = mix64(
            np.arange(1, self.bands * self.rows_per_band + 1, dtype=np.uint64)
            * GOLDEN_RATIO_64
        )
        odd, permuted = hashes | 1, np.empty_like(hashes)
        minima = [
            np.minimum.reduceat(np.multiply(odd, multiplier, permuted), bounds[:-1])
            for multiplier in seeds.astype(np.uint32) | 1
        ]
        samples = mix64(np.column_stack(minima) + seeds)
        return samples.reshape(len(lines), self.bands, self.rows_per_band).sum(axis=2)

    def _sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            keys = RaggedArray.of_matrix(self.band_keys(batch["text"]))
            yield pa.record_batch({"node": batch["node"], "buckets": keys.to_lists()})

    def _compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = _distinct_per_row(
                self.shingles(pc.split_pattern(batch["text"], "\n").flatten())
            )
            both = RaggedArray(sets.values, sets.bounds[::2])
            differing = 2 * _distinct_per_row(both).lengths - both.lengths
            yield batch.drop_columns("text").filter(
                self.is_within(differing, both.lengths)
            )

    def _fold(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = 64 * PARITY_WORDS
        for batch in split_batches(batches):
            sets = _distinct_per_row(self.shingles(batch["text"]))
            cells = (sets.values % bits).view(np.int64) + bits * sets.rows
            parities = np.packbits(np.bincount(cells, minlength=bits * len(batch)) & 1)
            words = RaggedArray.of_matrix(
                parities.view(np.uint64).reshape(-1, PARITY_WORDS)
            )
            yield pa.record_batch(
                {"node": batch["node"], "size": sets.lengths, "bits": words.to_lists()}
            )


def _to_text_df(lines: DataFrame) -> DataFrame:
    return lines.select("node", F.make_valid_utf8("line").alias("text"))


def _distinct_per_row(hashes: RaggedArray) -> RaggedArray:
    """Each row's distinct values, for rows that are not empty. The input is sorted in place."""
    for row in np.split(hashes.values, hashes.bounds[1:-1]):
        row.sort()
    is_new = run_start_mask(hashes.values)
    is_new[hashes.bounds[:-1]] = True
    return RaggedArray.of_lengths(hashes.values[is_new], hashes.sums(is_new))
