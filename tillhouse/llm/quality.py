"""Score document quality with a conditional random field (CRF) that labels lines good or bad.

A line's emission score uses its own features and those of the previous and next lines. A document's
score is the length-weighted mean of its lines' probabilities of being good. Features are structural
rather than lexical, so a model generalises to other topics and languages.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName
from tillhouse.llm.batches import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    run_start_mask,
    split_batches,
    hash_spans,
    iter_text_slices,
    find_word_spans,
)
from tillhouse.llm.chain_crf import fit_chain_crf, forward_backward
from tillhouse.llm.corpus import spread
from tillhouse.storage import ScratchSpace

# Byte classes whose per-line ratios are used as features. Control characters form an extra class.
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"()-",
    b"!?",
    b"|/\\<>[]{}_",
    b"#$%&*+=@^`~",
)
BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(BYTE_CLASSES)
                if byte in members
            ),
            len(BYTE_CLASSES),
        )
        for byte in range(256)
    ]
)
SENTENCE_TERMINATORS = np.frombuffer(b".!?", np.uint8)
SHORT_WORD_BYTES = 3
# Byte class ratios and six other ratios, their square roots, three size features and a bias term.
NUM_LINE_FEATURES = 2 * (len(BYTE_CLASSES) + 1 + 6) + 3 + 1
QUALITY_SCORE_SCHEMA = (
    "score double, lines array<struct<start: long, end: long, good: double>>"
)


@dataclass(frozen=True)
class QualitySettings:
    """Regularisation and size limits for training. The sample's features must fit in one process.

    Lines inherit their document's label, so training never sees a label transition. The penalty on
    the switch cost therefore scales with the line count, which keeps that cost low enough to detect
    low-quality lines within good text.
    """

    max_documents: int = 12_000
    max_lines: int = 150_000
    penalty: float = 0.3
    neighbour_penalty: float = 3.0
    switch_penalty_per_line: float = 2e-4
    iterations: int = 150


@dataclass(frozen=True)
class QualityModel:
    """CRF feature weights for a line and its two neighbours, plus the label transition cost."""

    weights: np.ndarray
    switch_cost: float

    def assess(self, text: ColumnOrName) -> Column:
        """Return a struct of the text's ``score`` (0 to 1) and ``lines`` (byte spans and marginals).

        Blank lines are ignored. A null, empty or blank text has no lines and scores 0.
        """
        model_params = self.weights, self.switch_cost

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _score_texts(texts[chunk], *model_params)
                    for chunk in iter_text_slices(texts)
                ]
            )

        return F.arrow_udf(score_batch, QUALITY_SCORE_SCHEMA)(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``lines`` per row, including duplicates and null ids."""
        texts = spread(docs.select("doc_id", "text"))
        return texts.select("doc_id", self.assess("text").alias("own")).select(
            "doc_id", "own.*"
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings | None = None
) -> QualityModel:
    """Fit the CRF on a bounded sample of the documents that have a ``quality`` in ``labels``.

    Quality 1 is good, any other value is bad, and nulls are ignored. Each id uses its lowest label.
    Whole documents are sampled by id hash and deduplicated by text and label. If there are no
    labelled lines, every line scores 0.5.
    """
    settings = settings or QualitySettings()
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        settings.max_documents
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        sample = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        sample = sample.select(
            F.xxhash64("text", "quality").alias("draw"), "quality", "text"
        )
        featurized = sample.mapInArrow(
            _featurize_batches, "draw long, good boolean, features array<float>"
        )
        featurized = scratch.store(featurized.dropDuplicates(["draw"]))
        num_lines = F.size("features") / NUM_LINE_FEATURES
        featurized = featurized.filter(num_lines <= settings.max_lines)
        line_counts = sorted(featurized.select("draw", num_lines).collect())
        cutoff = np.searchsorted(
            np.cumsum([row[1] for row in line_counts]), settings.max_lines, "right"
        )
        within_limit = (
            F.col("draw") < line_counts[cutoff].draw
            if cutoff < len(line_counts)
            else F.lit(True)
        )
        examples = featurized.filter(within_limit).toArrow().sort_by("draw")

    flat = RaggedArray.of_lists(examples["features"].combine_chunks())
    features = RaggedArray(
        flat.values.reshape(-1, NUM_LINE_FEATURES), flat.bounds // NUM_LINE_FEATURES
    )
    line_labels = examples["good"].to_numpy()[features.rows].astype(np.float64)
    penalties = [
        settings.penalty,
        settings.neighbour_penalty,
        settings.neighbour_penalty,
    ]
    switch_penalty = settings.penalty + settings.switch_penalty_per_line * len(
        line_labels
    )
    penalties = np.append(np.repeat(penalties, NUM_LINE_FEATURES), switch_penalty)
    return QualityModel(
        *fit_chain_crf(
            _with_neighbour_features(features),
            line_labels,
            penalties,
            settings.iterations,
        )
    )


def extract_line_features(
    texts: pa.Array,
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return each text's feature rows, one per non-blank line, and the lines' byte spans."""
    text_bytes = RaggedArray.of_bytes(texts)
    word_starts, word_lengths = find_word_spans(text_bytes)
    line_ids = np.searchsorted(
        np.flatnonzero(text_bytes.values == ord("\n")), word_starts.values
    )
    first_word_indices = np.flatnonzero(run_start_mask(word_starts.rows, line_ids))
    words = RaggedArray(
        hash_spans(text_bytes.values, word_starts.values, word_lengths),
        np.append(first_word_indices, len(word_lengths)),
    )
    line_starts = word_starts.values[first_word_indices]
    line_ends = (word_starts.values + word_lengths)[words.bounds[1:] - 1]
    lines = RaggedArray(
        words.sums(words.values),
        np.searchsorted(first_word_indices, word_starts.bounds),
    )

    bigrams = (
        words.values + np.roll(words.values, 1) * (words.places > 0) * GOLDEN_RATIO_64
    )
    ratios = np.column_stack(
        [
            _count_byte_classes(text_bytes.values, line_starts, line_ends)
            / (line_ends - line_starts)[:, None],
            1 - _distinct_counts(words) / words.lengths,
            1 - _distinct_counts(RaggedArray(bigrams, words.bounds)) / words.lengths,
            words.sums(word_lengths <= SHORT_WORD_BYTES) / words.lengths,
            words.sums(BYTE_CLASS_LOOKUP[text_bytes.values[word_starts.values]] != 0)
            / words.lengths,
            np.isin(text_bytes.values[line_ends - 1], SENTENCE_TERMINATORS),
            (1 - _distinct_counts(lines) / np.maximum(lines.lengths, 1))[lines.rows],
        ]
    )
    sizes = np.column_stack(
        [
            words.lengths,
            (line_ends - line_starts) / words.lengths,
            word_starts.lengths[lines.rows],
        ]
    )
    features = np.column_stack(
        [ratios, np.sqrt(ratios), np.log10(sizes), np.ones(len(ratios))]
    )
    text_offsets = text_bytes.bounds[lines.rows]
    return (
        RaggedArray(features.astype(np.float32), lines.bounds),
        line_starts - text_offsets,
        line_ends - text_offsets,
    )


def _count_byte_classes(
    text_bytes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the bytes of each class in every span, ignoring the gaps between spans."""
    num_classes = len(BYTE_CLASSES) + 1
    boundaries = np.column_stack([starts, ends]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(text_bytes))
    bins = np.repeat(
        np.arange(len(segment_lengths)) * num_classes, segment_lengths
    ) + BYTE_CLASS_LOOKUP.take(text_bytes)
    return np.bincount(bins, minlength=len(segment_lengths) * num_classes).reshape(
        -1, num_classes
    )[1::2]


def _distinct_counts(hashes: RaggedArray) -> np.ndarray:
    keys = np.sort(hashes.rows << 32 | (mix64(hashes.values) >> 32).view(np.int64))
    return hashes.sums(run_start_mask(keys))


def _with_neighbour_features(features: RaggedArray) -> RaggedArray:
    """Append the previous and next lines' features, zero-padded at document boundaries."""
    current = features.values
    has_previous = (features.places > 0)[:, None]
    previous = np.roll(current, 1, axis=0) * has_previous
    following = np.roll(current * has_previous, -1, axis=0)
    return RaggedArray(np.hstack([current, previous, following]), features.bounds)


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        features = extract_line_features(batch["text"])[0]
        flat = RaggedArray(features.values.ravel(), features.bounds * NUM_LINE_FEATURES)
        is_good = batch["quality"].to_numpy() == 1
        yield pa.record_batch(
            {"draw": batch["draw"], "good": is_good, "features": flat.to_lists()}
        )


def _score_texts(texts: pa.Array, weights: np.ndarray, switch_cost: float) -> pa.Array:
    features, starts, ends = extract_line_features(texts)
    emissions = np.einsum("lf,f->l", _with_neighbour_features(features).values, weights)
    marginals = forward_backward(RaggedArray(emissions, features.bounds), switch_cost)[
        0
    ]
    scores = features.sums(marginals * (ends - starts)) / np.maximum(
        features.sums(ends - starts), 1
    )
    lines = pa.StructArray.from_arrays(
        [starts, ends, marginals], ["start", "end", "good"]
    )
    lines = pa.ListArray.from_arrays(features.bounds.astype(np.int32), lines)
    return pa.StructArray.from_arrays(
        [np.minimum(scores, 1), lines], ["score", "lines"]
    )
