"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. Weights are trained with FTRL-Proximal
using L1 and L2 regularisation (McMahan et al., 2013) on a capped sample of each language. Training
runs in parallel tasks whose optimiser states are averaged after each epoch. A holdout split is used
to calibrate the probabilities by temperature scaling (Guo et al., 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.draws import draw_uniform
from tillhouse.llm.batches import SLICE_ROWS, RaggedArray, run_start_mask, split_batches
from tillhouse.llm.corpus import spread
from tillhouse.storage import ScratchSpace

UNDETERMINED_LANGUAGE = "und"
# Cap the number of weights because the model is broadcast.
MAX_WEIGHTS = 1 << 26
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
TEMPERATURES = np.geomspace(0.02, 50, 400)


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for feature extraction, regularisation and sampling.

    The sample has at most ``max_texts_per_language`` distinct texts per language. It is divided
    into ``splits`` splits, the first of which is held out for calibration.
    """

    longest_gram: int = 3
    feature_bits: int = 18
    max_texts_per_language: int = 3000
    splits: int = 6
    epochs: int = 3
    batch_texts: int = 8
    learning_rate: float = 1.0
    rate_offset: float = 0.02
    l1: float = 0.002
    l2: float = 0.01

    def __post_init__(self):
        if SLICE_ROWS << self.feature_bits > 1 << 32:
            raise ValueError("too many feature bits")

    def gram_counts(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return the distinct hashed n-grams of each lowercased text and their term frequencies."""
        padded = [
            f" {(data or b'').decode(errors='replace').lower()} "
            for data in texts.cast(pa.large_binary()).to_pylist()
        ]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        row_keys = np.arange(len(padded), dtype=np.uint32) << self.feature_bits
        rows = np.repeat(row_keys, [len(text) for text in padded])
        keys = []
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for offset in range(self.longest_gram):
            hashes = (
                (hashes[:-1] >> 7) + hashes[:-1] + code_points[offset:]
            ) * NGRAM_HASH_MULTIPLIER
            packed_keys = rows[offset:] | hashes >> (32 - self.feature_bits)
            keys.append(packed_keys[rows[offset:] == rows[: len(packed_keys)]])
        keys = np.concatenate(keys)
        keys.sort()
        starts = np.flatnonzero(run_start_mask(keys))
        bounds = np.append(np.searchsorted(keys[starts], row_keys), len(starts))
        features = keys[starts] & ((1 << self.feature_bits) - 1)
        return RaggedArray(features.astype(np.int64), bounds), np.diff(
            starts, append=len(keys)
        )

    def tf_idf(
        self, texts: pa.Array, idf: np.ndarray
    ) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's feature indices and L2-normalised TF-IDF values (sublinear TF)."""
        features, counts = self.gram_counts(texts)
        values = (1 + np.log(counts, dtype=np.float32)) * idf[features.values]
        return features, values / np.repeat(
            np.sqrt(features.sums(values**2)), features.lengths
        )

    def weights(self, linear: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute weights from the FTRL accumulators; a weight is 0 if ``abs(linear) <= l1``."""
        quadratic = (
            self.rate_offset + np.sqrt(grad_sq_sum)
        ) / self.learning_rate + self.l2
        return -np.sign(linear) * np.maximum(np.abs(linear) - self.l1, 0) / quadratic

    def logits(
        self, texts: pa.Array, idf: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        features, values = self.tf_idf(texts, idf)
        return np.array(
            [features.sums(row[features.values] * values) for row in weights]
        ).T


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier with one row of ``weights`` per entry in ``languages``."""

    settings: LanguageSettings
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and its calibrated probability (``score``) for each row.

        Predictions use the full text and no other columns. Ties go to the first language in code
        point order. The result is ``und`` with score 0 if the text is null or has no letters, or if
        the model has no languages. Duplicate rows and rows with a null id are scored as usual.
        """
        settings = self.settings
        languages = np.array(self.languages or [UNDETERMINED_LANGUAGE], object)
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (self.idf, self.weights / self.temperature)
        )

        def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                probs = _softmax(settings.logits(batch["text"], *model_bc.value))
                can_predict = batch["known"].to_numpy(zero_copy_only=False)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "lang_pred": np.where(
                            can_predict,
                            languages[probs.argmax(axis=1)],
                            UNDETERMINED_LANGUAGE,
                        ),
                        "score": probs.max(axis=1) * can_predict,
                    }
                )

        can_predict = (_has_letter() & F.lit(bool(self.languages))).alias("known")
        texts = spread(docs.select(F.col("doc_id").cast("long"), "text")).select(
            "*", can_predict
        )
        return texts.mapInArrow(classify, "doc_id long, lang_pred string, score double")


def train_language_model(
    docs: DataFrame, settings: LanguageSettings | None = None
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, using labelled rows that contain a letter."""
    settings = settings or LanguageSettings()
    sc = docs.sparkSession.sparkContext
    num_features = 1 << settings.feature_bits
    labelled = docs.select("lang", "text").filter(F.col("lang").isNotNull())
    lang_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .take(MAX_WEIGHTS // num_features + 1)
    )
    if len(lang_counts) * num_features > MAX_WEIGHTS:
        raise ValueError("too many languages for this number of feature bits")
    if not lang_counts:
        return LanguageModel(
            settings,
            [],
            np.ones(num_features, np.float32),
            np.zeros((1, num_features)),
            1.0,
        )

    idf = _compute_idf(labelled, sum(lang_counts.values()), settings)
    with ScratchSpace(docs.sparkSession) as scratch:
        sample = scratch.store(_sample_training_texts(labelled, lang_counts, settings))
        state = np.zeros((2, num_features, len(lang_counts)), np.float32)
        for epoch in range(settings.epochs):
            state = _train_epoch(
                sample.filter("split > 0"), state, idf, epoch, settings
            )
        weights = np.ascontiguousarray(settings.weights(*state).T)

        model_bc = sc.broadcast((idf, weights))

        def compute_logits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                logits = RaggedArray.of_matrix(
                    settings.logits(batch["text"], *model_bc.value)
                )
                yield pa.record_batch(
                    {"label": batch["label"], "logits": logits.to_lists()}
                )

        holdout = sample.filter("split = 0").mapInArrow(
            compute_logits, "label int, logits array<float>"
        )
        holdout = holdout.toArrow()
    logits = (
        holdout["logits"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(lang_counts))
    )
    temperature = fit_temperature(logits, holdout["label"].to_numpy())
    return LanguageModel(settings, list(lang_counts), idf, weights, temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises cross-entropy, or return 1 for empty input.

    Label smoothing with one pseudo-example avoids infinite confidence when every prediction is correct.
    """
    if not len(labels):
        return 1.0
    targets = np.eye(logits.shape[1])[labels] * len(labels) + 1 / logits.shape[1]
    losses = [
        -(targets * np.log(_softmax(logits / t) + 1e-300)).sum() for t in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _compute_idf(
    docs: DataFrame, num_docs: int, settings: LanguageSettings
) -> np.ndarray:
    num_features = 1 << settings.feature_bits

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_features, np.int64)
        for batch in split_batches(batches):
            counts += np.bincount(
                settings.gram_counts(batch["text"])[0].values, minlength=num_features
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = spread(docs.select("text")).mapInArrow(
        count_doc_freqs, "feature long, texts long"
    )
    features, counts = partial_counts.groupBy("feature").sum("texts").toArrow().columns
    doc_freqs = np.bincount(features.to_numpy(), counts.to_numpy(), num_features)
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _sample_training_texts(
    docs: DataFrame, lang_counts: dict[str, int], settings: LanguageSettings
) -> DataFrame:
    """Sample texts per language, adding a ``label`` index and a round-robin ``split``."""
    label = (F.array_position(F.lit(list(lang_counts)), F.col("lang")) - 1).cast("int")
    fraction = (
        settings.max_texts_per_language
        / F.lit([float(n) for n in lang_counts.values()])[label]
    )
    sample = docs.withColumn("draw", draw_uniform(0, "language sample", "text"))
    sample = sample.filter((F.col("draw") < fraction) & _has_letter())
    row_num = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    return (
        sample.select(label.alias("label"), "draw", "text")
        .distinct()
        .withColumn("turn", row_num)
        .filter(F.col("turn") <= settings.max_texts_per_language)
        .select(
            "label", "draw", "text", (F.col("turn") % settings.splits).alias("split")
        )
    )


def _train_epoch(
    sample: DataFrame,
    state: np.ndarray,
    idf: np.ndarray,
    epoch: int,
    settings: LanguageSettings,
) -> np.ndarray:
    """Train for one epoch on each split in parallel and return the averaged FTRL state."""
    state_bc = sample.sparkSession.sparkContext.broadcast((state, idf))
    num_partitions = settings.splits - 1
    partition_deltas = (
        sample.repartitionById(num_partitions, F.col("split") - 1)
        .sortWithinPartitions(F.xxhash64(F.lit(epoch), "draw", "label"))
        .mapInArrow(
            lambda batches: _train_partition(batches, settings, state_bc),
            "cell long, change float",
        )
    )
    indices, delta = partition_deltas.groupBy("cell").sum("change").toArrow().columns
    state_bc.destroy()
    mean_delta = np.bincount(
        indices.to_numpy(), delta.to_numpy() / num_partitions, state.size
    )
    return state + mean_delta.reshape(state.shape).astype(np.float32)


def _train_partition(
    batches: Iterator[pa.RecordBatch], settings: LanguageSettings, state_bc: Broadcast
) -> Iterator[pa.RecordBatch]:
    initial_state, idf = state_bc.value
    state = initial_state.copy()
    linear, grad_sq_sum = state
    for batch in split_batches(batches):
        for batch_start in range(0, len(batch), settings.batch_texts):
            examples = batch[batch_start : batch_start + settings.batch_texts]
            features, values = settings.tf_idf(examples["text"], idf)
            active, columns = np.unique(features.values, return_inverse=True)
            matrix = np.zeros((len(examples), len(active)), np.float32)
            matrix[features.rows, columns] = values

            weights = settings.weights(linear[active], grad_sq_sum[active])
            errors = _softmax(np.einsum("tf,fl->tl", matrix, weights))
            errors[np.arange(len(examples)), examples["label"].to_numpy()] -= 1
            gradient = np.einsum("tf,tl->fl", matrix, errors)
            new_sq_sum = grad_sq_sum[active] + gradient**2
            sigma = (
                np.sqrt(new_sq_sum) - np.sqrt(grad_sq_sum[active])
            ) / settings.learning_rate
            linear[active] += gradient - sigma * weights
            grad_sq_sum[active] = new_sq_sum
    delta = (state - initial_state).ravel()
    yield pa.record_batch({"cell": np.flatnonzero(delta), "change": delta[delta != 0]})
