"""A hashed maximum-entropy language model with a class-factored softmax (Mikolov et al., 2011).

A token's probability is P(class) * P(group | class) * P(output | group). Each of the most frequent
words has its own group. The rest are grouped by suffix, and a hierarchical softmax, as deep as the
group needs, gives each vocabulary word an output. Out-of-vocabulary (OOV) words share one extra
output per group, in proportion to their counts. Every softmax adds rows of a single hashed weight
table, selected by n-gram and skip-gram features of the history, to the unigram log-probabilities.
An untrained model therefore equals the smoothed unigram model, and a trained one stays normalized.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import coalesce_zero, integer_divide
from tillhouse.llm.batches import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    run_start_mask,
    split_batches,
    hash_spans,
    find_word_spans,
)
from tillhouse.llm.corpus import spread, version
from tillhouse.storage import ScratchSpace

SMOOTHING = 0.5
END_TOKEN = 0
ROOT = -1
SUFFIX_BYTES = 3
TOKENS_PER_FLUSH = 1 << 21
ROWS_PER_FLUSH = 1 << 14
# Weight rows are shuffled in pages, since one record per row costs more to shuffle than to merge.
ROWS_PER_PAGE = 1 << 10
PAGE_FIELDS = {
    "rows": np.int32,
    "visits": np.float64,
    "units": np.float32,
    "steps": np.int8,
}
PAGE_SCHEMA = ", ".join(["page int", *(f"{name} binary" for name in PAGE_FIELDS)])


@dataclass(frozen=True)
class MaxEntSettings:
    """Model and training hyperparameters. The vocabulary grows with the corpus; the weights do not.

    There are ``width`` classes of ``width`` groups, of which ``shared_outputs`` are suffix groups.
    Each context lists the lags of its tokens, so ``(1, 2)`` is a trigram and ``(2,)`` skips one
    word. The ``backoff_contexts`` predict the class from the groups of the preceding tokens, which
    helps after rare words.

    The vocabulary contains the ``head_words`` most frequent words, plus every word seen at least
    ``min_count`` times, with no size limit. It is broadcast; all other counts are joined.
    Training runs for one epoch, with each round processing one shard of the documents.
    """

    width: int = 48
    shared_outputs: int = 512
    class_contexts: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    word_contexts: tuple[tuple[int, ...], ...] = ((1,),)
    backoff_contexts: tuple[tuple[int, ...], ...] = ((1,),)
    rows_per_feature: int = 1 << 16
    head_words: int = 1 << 19
    min_count: int = 5
    rounds: int = 2
    batch_tokens: int = 1024
    learning_rate: float = 0.12
    prior_visits: float = 200.0

    def __post_init__(self):
        if self.width % 2 or not 0 < self.shared_outputs < self.width**2:
            raise ValueError(
                "the width must be even, and leave room beside the shared outputs"
            )

    @property
    def word_groups(self) -> int:
        return self.width**2 - self.shared_outputs

    @property
    def table_shape(self) -> tuple[int, int]:
        features = self.class_contexts + self.backoff_contexts + 2 * self.word_contexts
        return len(features) * self.rows_per_feature, self.width


class Vocabulary(NamedTuple):
    """The ``tokens`` with their ``counts`` and ``outputs``, and the hierarchical softmax tree.

    Each tree node is a row of ``masses``, holding the smoothed counts of its cells. Cells are
    indexed in row-major order. The first nodes are the classes, and ``parents`` gives the parent
    cell of each later node. ``others`` holds the OOV output of each suffix group.
    """

    tokens: np.ndarray
    counts: np.ndarray
    outputs: np.ndarray
    others: np.ndarray
    masses: np.ndarray
    parents: np.ndarray


@dataclass(frozen=True)
class MaxEntModel:
    """A trained model. ``counts`` is the table of all training tokens, which stays distributed."""

    settings: MaxEntSettings
    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    vocabulary: Broadcast
    weights: Broadcast

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under
        the smoothed unigram model. Known tokens are those seen in training. A null or empty text
        has only its end token. Every row is scored, including duplicates and rows with a null id.
        """
        settings = self.settings
        vocabulary = self.vocabulary
        weights = self.weights
        partial_scores = spread(
            docs.select(F.col("doc_id").cast("long"), version(), "text")
        ).mapInArrow(
            lambda batches: _score_partition(batches, settings, vocabulary, weights),
            """doc_id long, version int, token long, n_tokens long, n_known long,
            log_counts double, log_rates double""",
        )
        smoothed_total = self.train_tokens + SMOOTHING * (self.distinct_tokens + 1)
        with ScratchSpace(docs.sparkSession) as scratch:
            partial_scores = scratch.store(partial_scores)
            oov_tokens = partial_scores.where("token IS NOT NULL").select(
                "doc_id", "version", "token"
            )
            oov_tokens = oov_tokens.join(self.counts, "token", "left").select(
                "doc_id",
                "version",
                F.col("count").isNotNull().cast("long").alias("n_known"),
                F.log10(coalesce_zero("count") + SMOOTHING).alias("log_counts"),
            )
            n_copies = F.count("n_tokens")
            totals = (
                partial_scores.where("token IS NULL")
                .unionByName(oov_tokens, allowMissingColumns=True)
                .groupBy("doc_id", "version")
                .agg(
                    n_copies.cast("int").alias("copies"),
                    F.max("n_tokens").alias("n_tokens"),
                    integer_divide(F.sum("n_known"), n_copies).alias("n_known"),
                    (F.sum("log_counts") / n_copies).alias("log_counts"),
                    F.max("log_rates").alias("log_rates"),
                )
            )
            base_score = F.col("log_counts") - F.col("n_tokens") * float(
                np.log10(smoothed_total)
            )
            return scratch.keep(
                totals.withColumn(
                    "copy", F.explode(F.array_repeat(F.lit(0), "copies"))
                ).select(
                    "doc_id",
                    "n_tokens",
                    "n_known",
                    base_score.alias("base_score"),
                    (F.col("log_counts") + F.col("log_rates")).alias("score"),
                )
            )


def train_maxent(
    docs: DataFrame, settings: MaxEntSettings | None = None
) -> MaxEntModel:
    """Count the tokens in the corpus and fit the model weights.

    Texts are split on ASCII whitespace, with A to Z lowercased. Every text, even a null one, gets
    an end token. Tokens are identified by 64-bit hashes. In each round, every task runs gradient
    descent on its partition from the same initial weights, and the updates are merged. With an
    empty corpus, every token is unknown and all suffix groups are equally likely.
    """
    settings = settings or MaxEntSettings()
    sc = docs.sparkSession.sparkContext
    texts = spread(docs.select("text"))
    with ScratchSpace(docs.sparkSession) as scratch:
        partial_counts = texts.mapInArrow(
            lambda batches: _count(batches, settings),
            "token long, ending int, count long",
        )
        aggregations = F.min("ending").alias("ending"), F.sum("count").alias("count")
        counts = scratch.keep(partial_counts.groupBy("token").agg(*aggregations))
        local_vocabulary, n_tokens, n_distinct = _build_vocabulary(counts, settings)
        vocabulary = sc.broadcast(local_vocabulary)

        table = []
        for round_id in range(settings.rounds):
            shard = texts.where(F.pmod(F.hash("text"), settings.rounds) == round_id)
            table = _train_round(shard, table, settings, vocabulary, scratch)
    return MaxEntModel(
        settings, counts, n_tokens, n_distinct, vocabulary, sc.broadcast(table)
    )


def _build_vocabulary(
    counts: DataFrame, settings: MaxEntSettings
) -> tuple[Vocabulary, int, int]:
    """Return the vocabulary, the total token count and the distinct token count."""
    # Safe to collect: there are fewer than sqrt(2 * total tokens) distinct counts.
    frequencies = (
        counts.groupBy("count").agg(F.count("*")).orderBy(F.desc("count")).collect()
    )
    exceeds_limit = np.cumsum([row[1] for row in frequencies]) > settings.head_words
    cutoff = frequencies[exceeds_limit.argmax()][0] if exceeds_limit.any() else 0
    vocab_table = counts.where(
        F.col("count") > min(cutoff, settings.min_count - 1)
    ).toArrow()
    vocab_table = vocab_table.sort_by([("count", "descending"), ("token", "ascending")])
    tokens, suffixes, vocab_counts = (
        column.to_numpy() for column in vocab_table.columns
    )

    suffix_stats = counts.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    oov_counts = np.full(settings.shared_outputs, SMOOTHING)
    for suffix, occurrences, n_distinct in suffix_stats:
        oov_counts[suffix] += occurrences + SMOOTHING * n_distinct
    np.subtract.at(oov_counts, suffixes, vocab_counts + SMOOTHING)
    tree = _build_output_tree(vocab_counts + SMOOTHING, suffixes, oov_counts, settings)
    totals = (sum(row[i] for row in suffix_stats) for i in (1, 2))
    return Vocabulary(tokens, vocab_counts, *tree), *totals


def _build_output_tree(
    vocab_counts: np.ndarray,
    suffixes: np.ndarray,
    oov_counts: np.ndarray,
    settings: MaxEntSettings,
) -> tuple[np.ndarray, ...]:
    """Build the softmax tree from descending smoothed word counts and per-suffix OOV counts.

    Each suffix group gets a complete tree in heap layout, with frequent words nearest the root.
    """
    width = settings.width
    n_singletons = min(len(vocab_counts), settings.word_groups)
    outputs = np.arange(len(vocab_counts))
    oov_outputs = np.zeros(len(oov_counts), np.int64)
    group_masses = np.pad(vocab_counts[:n_singletons], (0, width**2 - n_singletons))
    masses = [group_masses]
    parents = [np.full(width, -1)]
    next_cell = width**2
    suffix_order = n_singletons + np.argsort(suffixes[n_singletons:], kind="stable")
    bounds = np.searchsorted(suffixes[suffix_order], np.arange(1, len(oov_counts)))
    for suffix, words in enumerate(np.split(suffix_order, bounds)):
        group = settings.word_groups + suffix
        n_nodes = -(-len(words) // (width - 1))
        cells = np.append(group, next_cell + np.arange(n_nodes * width))
        heap = np.zeros(len(cells))
        oov_index = n_nodes + len(words)
        heap[n_nodes:oov_index], heap[oov_index] = (
            vocab_counts[words],
            oov_counts[suffix],
        )
        outputs[words], oov_outputs[suffix] = cells[n_nodes:oov_index], cells[oov_index]
        for node in reversed(range(n_nodes)):
            heap[node] = heap[1 + node * width :][:width].sum()
        group_masses[group] = heap[0]
        masses.append(heap[1:])
        parents.append(cells[:n_nodes])
        next_cell += n_nodes * width
    return (
        outputs,
        oov_outputs,
        np.concatenate(masses).reshape(-1, width),
        np.concatenate(parents),
    )


def _train_round(
    texts: DataFrame,
    table: list[pa.RecordBatch],
    settings: MaxEntSettings,
    vocabulary: Broadcast,
    scratch: ScratchSpace,
) -> list[pa.RecordBatch]:
    """Run one training round and return all visited weight rows, packed with their visit counts."""
    initial_table = texts.sparkSession.sparkContext.broadcast(table)
    updates = texts.mapInArrow(
        lambda batches: _train_partition(batches, settings, vocabulary, initial_table),
        PAGE_SCHEMA,
    )
    updates = updates.repartition("page")
    merged = updates.mapInArrow(
        lambda batches: _merge_updates(batches, settings, initial_table), PAGE_SCHEMA
    )
    merged = scratch.store(merged)
    table = table + merged.toArrow().to_batches()
    scratch.release(merged)
    initial_table.destroy()
    weights = _load_weights(table, settings)
    visits = _load_visit_counts(table, settings)
    return [
        _pack_rows(rows, visits[rows], weights[rows])
        for rows in _chunk_visited_rows(visits)
    ]


def _tokenize(
    texts: pa.Array, settings: MaxEntSettings
) -> tuple[RaggedArray, np.ndarray]:
    """Return the token hashes of each text and the suffix group of each token."""
    data = RaggedArray.of_bytes(pc.ascii_lower(texts))
    starts, lengths = find_word_spans(data)
    suffix_lengths = np.minimum(lengths, SUFFIX_BYTES)
    words = hash_spans(data.values, starts.values, lengths).view(np.int64)
    suffixes = hash_spans(
        data.values, starts.values + lengths - suffix_lengths, suffix_lengths
    )
    suffixes = (suffixes % settings.shared_outputs).astype(np.int32)
    tokens = RaggedArray.of_lengths(
        np.insert(words, starts.bounds[1:], END_TOKEN), starts.lengths + 1
    )
    return tokens, np.insert(suffixes, starts.bounds[1:], 0)


def _count(
    batches: Iterator[pa.RecordBatch], settings: MaxEntSettings
) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(chunks: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        tokens, suffixes = map(np.concatenate, zip(*chunks, strict=True))
        codes, uniques = pd.factorize(tokens)
        suffix_by_code = np.empty(len(uniques), np.int32)
        suffix_by_code[codes] = suffixes
        return pa.record_batch(
            {"token": uniques, "ending": suffix_by_code, "count": np.bincount(codes)}
        )

    buffer, n_buffered = [], 0
    for batch in split_batches(batches):
        tokens, suffixes = _tokenize(batch["text"], settings)
        buffer.append((tokens.values, suffixes))
        if (n_buffered := n_buffered + len(suffixes)) >= TOKENS_PER_FLUSH:
            yield aggregate_counts(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield aggregate_counts(buffer)


class _Predictor:
    """Runs the model's forward pass within a single task."""

    def __init__(
        self, settings: MaxEntSettings, vocabulary: Vocabulary, weights: np.ndarray
    ):
        self.settings = settings
        self.vocabulary = vocabulary
        self.weights = weights
        self.head = pd.Index(vocabulary.tokens)
        # Give unused cells a negligible mass to avoid log(0).
        masses = np.maximum(vocabulary.masses, 1e-12)
        self.log_masses = np.log(masses).ravel()
        # The last row, indexed by ROOT, holds the class masses.
        table = np.vstack([masses, masses[: settings.width].sum(axis=1)])
        self.biases = np.log(table / table.sum(axis=1, keepdims=True)).astype(
            np.float32
        )

    def encode(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
        """Return the tokens, their vocabulary ranks (-1 if OOV) and their output cells."""
        tokens, suffixes = _tokenize(texts, self.settings)
        ranks = self.head.get_indexer(tokens.values)
        outputs = self.vocabulary.others[suffixes]
        in_vocab = np.flatnonzero(ranks >= 0)
        outputs[in_vocab] = self.vocabulary.outputs[ranks[in_vocab]]
        return tokens, ranks, outputs

    def choices(self, tokens: RaggedArray, outputs: np.ndarray) -> Iterator[tuple]:
        """Run the forward pass for each tree level and minibatch.

        Yields the token positions, weight row indices, weights, unnormalized probabilities and
        the flat indices of the targets within those probabilities.
        """
        offsets = np.arange(self.settings.batch_tokens) * self.settings.width
        for positions, rows, nodes, targets in self._levels(tokens, outputs):
            for start in range(0, len(positions), self.settings.batch_tokens):
                batch = slice(start, start + self.settings.batch_tokens)
                logits = self.biases.take(nodes[batch], axis=0)
                batch_rows = np.ascontiguousarray(rows[:, batch])
                weights = [self.weights.take(feature, axis=0) for feature in batch_rows]
                for feature in weights:
                    logits += feature
                exp_logits = np.exp(logits, out=logits)
                yield positions[batch], batch_rows, weights, exp_logits, offsets[
                    : len(exp_logits)
                ] + targets[batch]

    def _levels(
        self, tokens: RaggedArray, outputs: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield token positions, weight row indices, nodes and targets per level, bottom-up."""
        settings = self.settings
        width = self.settings.width
        histories = self._histories(tokens, settings.word_contexts)
        cells = outputs.copy()
        all_positions = np.arange(len(outputs))
        active = all_positions
        while len(active := active[cells[active] >= width**2]):
            nodes = (active_cells := cells[active]) // width
            targets = active_cells - nodes * width
            yield active, self._rows(histories[:, active], nodes, 0), nodes, targets
            cells[active] = self.vocabulary.parents[nodes]
        classes = cells // width
        targets = cells - classes * width
        yield all_positions, self._rows(
            histories, classes, len(histories)
        ), classes, targets

        class_histories = self._histories(tokens, settings.class_contexts)
        backoff_histories = self._histories(
            RaggedArray(cells, tokens.bounds), settings.backoff_contexts
        )
        roots = np.full_like(classes, ROOT)
        rows = self._rows(
            np.vstack([class_histories, backoff_histories]), roots, 2 * len(histories)
        )
        yield all_positions, rows, roots, classes

    def _rows(
        self, histories: np.ndarray, nodes: np.ndarray, first_feature: int
    ) -> np.ndarray:
        size = self.settings.rows_per_feature
        hashes = mix64(histories + nodes.view(np.uint64))
        features = first_feature + np.arange(len(histories))[:, None]
        return ((hashes >> 32) * size >> 32).view(np.int64) + features * size

    @staticmethod
    def _histories(
        tokens: RaggedArray, contexts: tuple[tuple[int, ...], ...]
    ) -> np.ndarray:
        positions = tokens.places
        hashes = np.zeros((len(contexts), len(tokens.values)), np.uint64)
        for history, lags in zip(hashes, contexts, strict=True):
            for lag in lags:
                history += (
                    (np.roll(tokens.values, lag) + 1) * (positions >= lag)
                ).view(np.uint64)
                history *= GOLDEN_RATIO_64
        return hashes


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    settings: MaxEntSettings,
    vocabulary: Broadcast,
    initial_table: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Run minibatch gradient descent on one partition and yield the delta of each visited row."""
    initial_visits = (
        _load_visit_counts(initial_table.value, settings) + settings.prior_visits
    )
    weights = _load_weights(initial_table.value, settings)
    visits = initial_visits.copy()
    predictor = _Predictor(settings, vocabulary.value, weights)
    for batch in split_batches(batches):
        tokens, _, outputs = predictor.encode(batch["text"])
        for _, rows, batch_weights, gradient, targets in predictor.choices(
            tokens, outputs
        ):
            gradient /= np.einsum("ij->i", gradient)[:, None]
            gradient.ravel()[targets] -= 1
            visits_before = visits.take(rows)
            np.add.at(visits, rows.ravel(), 1.0)
            visits_after = visits.take(rows)
            rates = settings.learning_rate * np.sqrt(
                settings.prior_visits / visits_after
            )
            # Cap the learning rate so that many updates to a row in one batch do not overshoot.
            rates = np.minimum(
                rates, 1 / (hits := visits_after - visits_before)
            ).astype(np.float32)
            for feature, values, rate, duplicates in zip(
                rows, batch_weights, -rates, hits > 1.5, strict=True
            ):
                _scatter_add_rows(
                    weights,
                    feature,
                    values,
                    np.einsum("ij,i->ij", gradient, rate),
                    duplicates,
                )
    visits -= initial_visits
    for rows, _, initial_weights in _unpack_rows(initial_table.value):
        weights[rows] -= initial_weights
    for rows in _chunk_visited_rows(visits):
        yield _pack_rows(rows, visits[rows], weights[rows])


def _scatter_add_rows(
    table: np.ndarray,
    rows: np.ndarray,
    values: np.ndarray,
    deltas: np.ndarray,
    duplicates: np.ndarray,
) -> None:
    """Add ``deltas`` in place to the given rows, whose current contents are ``values``.

    ``duplicates`` marks row indices that occur more than once. Unique rows are written whole. Only
    duplicates need the slow scatter-add, which is fastest on a flat array, two cells at a time.
    """
    duplicates = np.flatnonzero(duplicates)
    duplicate_deltas = deltas.take(duplicates, axis=0).view(np.complex64)
    deltas += values
    row_dtype = np.dtype((np.void, table.strides[0]))
    duplicate_rows = rows.take(duplicates)
    table.view(row_dtype).put(rows, deltas.view(row_dtype))
    table.view(row_dtype).put(
        duplicate_rows, values.take(duplicates, axis=0).view(row_dtype)
    )
    cells = duplicate_rows[:, None] * duplicate_deltas.shape[1] + np.arange(
        duplicate_deltas.shape[1]
    )
    np.add.at(table.view(np.complex64).ravel(), cells.ravel(), duplicate_deltas.ravel())


def _merge_updates(
    batches: Iterator[pa.RecordBatch],
    settings: MaxEntSettings,
    initial_table: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Merge the updates from all tasks, weighted by visit count.

    Updates to a rarely visited row are effectively summed, as they would be in a single task.
    Updates to a row that each task has fitted independently are averaged.
    """
    initial_visits = (
        _load_visit_counts(initial_table.value, settings) + settings.prior_visits
    )
    pages = defaultdict(lambda: np.zeros((ROWS_PER_PAGE, settings.width), np.float32))
    visits = np.zeros(len(initial_visits))
    for rows, task_visits, deltas in _unpack_rows(batches):
        deltas *= (initial_visits[rows] + task_visits).astype(np.float32)[:, None]
        pages[rows[0] // ROWS_PER_PAGE][rows % ROWS_PER_PAGE] += deltas
        visits[rows] += task_visits
    total_visits = initial_visits + visits
    for page, sums in pages.items():
        offsets = np.flatnonzero(visits[page * ROWS_PER_PAGE :][:ROWS_PER_PAGE])
        rows = page * ROWS_PER_PAGE + offsets
        yield _pack_rows(rows, visits[rows], sums[offsets] / total_visits[rows, None])


def _chunk_visited_rows(visits: np.ndarray) -> list[np.ndarray]:
    """Split the visited row indices into chunks, so serialization never copies the whole table."""
    rows = np.flatnonzero(visits)
    return np.split(rows, range(ROWS_PER_FLUSH, len(rows), ROWS_PER_FLUSH))


def _pack_rows(
    rows: np.ndarray, visits: np.ndarray, deltas: np.ndarray
) -> pa.RecordBatch:
    """Pack ascending rows into pages, quantized to int8 with per-row absmax scales in ``units``."""
    scales = (
        np.abs(deltas).max(axis=1, initial=1e-12).astype(np.float32)
        / np.iinfo(np.int8).max
    )
    pages = (rows // ROWS_PER_PAGE).astype(np.int32)
    bounds = np.append(np.flatnonzero(run_start_mask(pages)), len(rows))
    columns = {"page": pages[bounds[:-1]]}
    fields = (
        rows[:, None],
        visits[:, None],
        scales[:, None],
        np.rint(deltas / scales[:, None]),
    )
    for (name, dtype), field in zip(PAGE_FIELDS.items(), fields, strict=True):
        columns[name] = RaggedArray(
            field.astype(dtype).ravel(), bounds * field.shape[1]
        ).to_binaries()
    return pa.record_batch(columns)


def _pages(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield the fields of each page as arrays. Row indices are unique within a page."""
    for batch in batches:
        for page in zip(*(batch[name] for name in PAGE_FIELDS), strict=True):
            fields = zip(page, PAGE_FIELDS.values(), strict=True)
            yield [np.frombuffer(field.as_buffer(), dtype) for field, dtype in fields]


def _unpack_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    for rows, visits, scales, quantized in _pages(batches):
        yield rows, visits, quantized.reshape(len(rows), -1) * scales[:, None]


def _load_weights(table: list[pa.RecordBatch], settings: MaxEntSettings) -> np.ndarray:
    weights = np.zeros(settings.table_shape, np.float32)
    for rows, _, deltas in _unpack_rows(table):
        weights[rows] += deltas
    return weights


def _load_visit_counts(
    table: list[pa.RecordBatch], settings: MaxEntSettings
) -> np.ndarray:
    visits = np.zeros(settings.table_shape[0])
    for rows, page_visits, *_ in _pages(table):
        visits[rows] += page_visits
    return visits


def _score_partition(
    batches: Iterator[pa.RecordBatch],
    settings: MaxEntSettings,
    vocabulary: Broadcast,
    weights: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Yield a row of partial sums per text, and a row per OOV ``token`` to join with its count.

    A token's probability is its smoothed count times a rate: its output's probability per count.
    """
    predictor = _Predictor(
        settings, vocabulary.value, _load_weights(weights.value, settings)
    )
    log_counts = np.append(np.log10(predictor.vocabulary.counts + SMOOTHING), 0)
    for batch in split_batches(batches):
        tokens, ranks, outputs = predictor.encode(batch["text"])
        log_rates = -predictor.log_masses[outputs]
        for positions, *_, exp_logits, targets in predictor.choices(tokens, outputs):
            log_rates[positions] += np.log(
                exp_logits.take(targets) / np.einsum("ij->i", exp_logits)
            )
        sums = {
            "n_tokens": tokens.lengths,
            "n_known": tokens.sums(ranks >= 0),
            "log_counts": tokens.sums(log_counts[ranks]),
            "log_rates": tokens.sums(log_rates) / np.log(10),
        }
        doc_keys = {"doc_id": batch["doc_id"], "version": batch["version"]}
        doc_rows = pa.table(
            doc_keys | {"token": pa.nulls(len(batch), pa.int64())} | sums
        )
        oov_rows = pa.table(doc_keys).take(tokens.rows[ranks < 0])
        oov_rows = oov_rows.append_column("token", [tokens.values[ranks < 0]])
        yield from pa.concat_tables(
            [doc_rows, oov_rows], promote_options="default"
        ).to_batches()
