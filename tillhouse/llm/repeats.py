"""Remove fixed-length byte substrings that also occur in an earlier document, by suffix sorting.

Equal substrings must land in the same shard. Each window of that length therefore selects an
*anchor*, a substring that depends only on the window's own bytes (a mod-minimizer: Groot Koerkamp
and Pibiri, 2024). Consecutive windows with the same anchor are shuffled together as a *chunk*.

1. Exact duplicate documents are handled separately, and the anchors of the rest are counted. A
   window whose anchor occurs in only one document cannot be a repeat, so its text is never shuffled.
2. The remaining chunks are partitioned into shards by anchor. Chunks are deduplicated before and
   after the shuffle, and those of hot anchors are partitioned by window to avoid skew.
3. Each shard's suffixes are sorted with external-memory induced sorting. Among suffixes that share
   a full window, all but those of the earliest document are marked as repeats.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    RaggedArray,
    sliding_uint64,
    mix64,
    run_start_mask,
    split_batches,
    hash_spans,
    find_true_spans,
)
from tillhouse.llm.corpus import coalesce_empty, version
from tillhouse.llm.induced_sort import BYTE_SYMBOLS, END_SYMBOL, sort_suffixes
from tillhouse.llm.spill_queue import QueueLimits, SpillQueue, SpillDirectory
from tillhouse.session import shuffle_partitions
from tillhouse.sizing import MEGABYTE
from tillhouse.storage import StoragePath, ScratchSpace, get_shared_folder

# Target task sizes: bytes of text when counting anchors, and chunks when sorting suffixes.
TEXT_BYTES_PER_BUCKET = 16 * MEGABYTE
CHUNKS_PER_TASK = 1 << 20
ANCHORS_PER_FLUSH = 1 << 19
# A position packs the document version into the high bits and a byte offset into this many low bits.
OFFSET_BITS = 32
# A repeat span marks ``windows`` consecutive windows from ``position`` as repeats. If ``origin`` is
# set, each is a repeat only if the corresponding window from ``origin`` in the same document is.
REPEAT_SPAN_COLUMNS = ["doc_id", "position", "windows", "origin"]
REPEAT_SPAN_SCHEMA = ", ".join(f"{name} long" for name in REPEAT_SPAN_COLUMNS)


@dataclass(frozen=True)
class RepeatSearchSettings:
    """The ``window`` size in bytes (8 to 254), plus memory limits that do not affect the result.

    A shard is closed at the first anchor boundary after it reaches ``shard_bytes``. An anchor is
    hot, and gets split, if it occurs in more than ``min_hot_documents`` documents and has more than
    one task's share of the chunks.
    """

    window: int = 50
    segment_bytes: int = 1 << 18
    shard_bytes: int = 1 << 19
    min_hot_documents: int = 1 << 12
    queues: QueueLimits = field(default_factory=QueueLimits)

    def __post_init__(self):
        if not 8 <= self.window <= 254:
            raise ValueError("the window must have 8 to 254 bytes")

    @property
    def choices(self) -> int:
        """The number of candidate anchor offsets in a window."""
        return (self.window - 6) // 2

    def pieces(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, window count and anchor hash of each chunk in the texts."""
        words = sliding_uint64(texts.values)
        num_windows = max(len(texts.values) - self.window + 1, 0)
        ngram_size = self.window + 1 - 2 * self.choices
        ranks = (
            words & LOW_BYTE_MASKS[ngram_size]
        ) * GOLDEN_RATIO_64 & ~LOW_BYTE_MASKS[4]
        ranks |= np.arange(len(ranks), dtype=np.uint64)
        covered = 1
        while step := min(covered, 2 * self.choices - covered):
            ranks = np.minimum(ranks[:-step], ranks[step:])
            covered = covered + step
        min_offsets = ranks[:num_windows].astype(np.int32)
        anchor_offsets = (
            min_offsets
            - (min_offsets - np.arange(num_windows, dtype=np.int32) >= self.choices)
            * self.choices
        )

        tail_lengths = np.minimum(texts.lengths, self.window - 1)
        run_lengths = np.column_stack(
            [texts.lengths - tail_lengths, tail_lengths]
        ).ravel()
        anchor_offsets[
            np.repeat(np.tile([False, True], len(tail_lengths)), run_lengths)[
                :num_windows
            ]
        ] = -1
        starts = np.flatnonzero(run_start_mask(anchor_offsets))
        windows = np.diff(starts, append=num_windows)
        is_valid = anchor_offsets[starts] >= 0
        starts = starts[is_valid]
        windows = windows[is_valid]

        anchors = np.zeros(len(starts), np.uint64)
        anchor_length = self.window + 1 - self.choices
        for offset in [*range(0, anchor_length - 8, 8), anchor_length - 8]:
            anchors = mix64(anchors + words[anchor_offsets[starts] + offset])
        return starts, windows, anchors.view(np.int64)

    def deal_anchors(
        self, batches: Iterator[pa.RecordBatch], num_buckets: int
    ) -> Iterator:
        """Yield each document's anchors, packed into arrays by bucket."""
        buffer, count = [], 0
        for batch in split_batches(batches):
            texts = RaggedArray.of_bytes(batch["text"])
            starts, _, anchors = self.pieces(texts)
            doc_ids = batch["doc_id"].to_numpy()[
                np.searchsorted(texts.bounds, starts, "right") - 1
            ]
            buffer.append((anchors, doc_ids))
            if (count := count + len(anchors)) >= ANCHORS_PER_FLUSH:
                yield _pack_anchors(
                    *map(np.concatenate, zip(*buffer, strict=True)), num_buckets
                )
                buffer, count = [], 0
        if count:
            yield _pack_anchors(
                *map(np.concatenate, zip(*buffer, strict=True)), num_buckets
            )

    def cut_pieces(
        self, batches: Iterator[pa.RecordBatch], hot_anchors: list[int]
    ) -> Iterator:
        """Yield chunks of ``shared`` anchors, keyed by ``route``, and repeat spans for duplicates."""
        carryover: list[pa.RecordBatch] = []
        for batch in split_batches(batches):
            texts = RaggedArray.of_bytes(batch["text"])
            starts, windows, routes = self.pieces(texts)
            is_shared = np.isin(routes, batch["shared"].flatten().to_numpy())
            is_hot = np.isin(routes, hot_anchors)
            split_counts = np.where(is_hot, windows, 1) * is_shared
            splits = RaggedArray.of_lengths(
                np.repeat(np.arange(len(split_counts)), split_counts), split_counts
            )
            starts = starts[splits.values] + splits.places
            routes = routes[splits.values]
            windows = np.where(is_hot, 1, windows)[splits.values]
            is_hot = is_hot[splits.values]
            routes[is_hot] = hash_spans(
                texts.values, starts[is_hot], np.full(is_hot.sum(), self.window)
            ).view(np.int64)

            lengths = windows + self.window - 1
            max_length = self.window + self.choices
            padded = sliding_window_view(
                np.pad(texts.values, (0, max_length)), max_length
            )[starts]
            contents = RaggedArray.of_lengths(
                padded[np.arange(max_length) < lengths[:, None]], lengths
            )
            rows = np.searchsorted(texts.bounds, starts, "right") - 1
            positions = batch["position"].to_numpy()[rows] + starts - texts.bounds[rows]
            chunks = _build_span_batch(
                batch["doc_id"].to_numpy()[rows], positions, windows
            )
            chunks = _with_route_and_text(chunks, routes, contents.to_binaries())
            unique, repeated, spans = _dedupe_chunks(
                pa.concat_batches([*carryover, chunks])
            )
            carryover = [repeated]
            yield unique
            doc_ids = spans["doc_id"].to_numpy()
            yield _with_route_and_text(
                spans, doc_ids, pa.nulls(len(spans), pa.binary())
            )
        yield from carryover

    def mark_repeats(
        self, batches: Iterator[pa.RecordBatch], spill_uri: str
    ) -> Iterator:
        """Suffix-sort chunks, given in route order, and yield both new and incoming repeat spans."""
        with SpillDirectory(spill_uri, self.queues) as spill_dir:
            span_queue = SpillQueue(spill_dir)

            def enqueue_spans(spans: pa.RecordBatch) -> None:
                span_queue.push(
                    spans.select(REPEAT_SPAN_COLUMNS).append_column(
                        "key", spans["position"]
                    )
                )

            for _, shard_batches in groupby(
                self._by_shard(_filter_candidate_chunks(batches, enqueue_spans)),
                itemgetter(0),
            ):
                strings = (_encode_chunks(chunks) for _, chunks in shard_batches)
                for spans in self._later_windows(
                    sort_suffixes(strings, spill_dir, self.window)
                ):
                    enqueue_spans(spans)
            for block in span_queue:
                direct_spans = block.filter(block["origin"].is_null())
                yield _merge_adjacent_spans(
                    *(direct_spans[name].to_numpy() for name in REPEAT_SPAN_COLUMNS[:3])
                )
                yield block.select(REPEAT_SPAN_COLUMNS).drop_null()

    def _by_shard(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield ``(shard, chunks)`` pairs without splitting a route across shards."""
        shard, size, last_route = 0, 0, None
        for batch in batches:
            while len(batch):
                routes = batch["route"].to_numpy()
                bounds = RaggedArray.of_bytes(batch["text"]).bounds
                is_shard_start = run_start_mask(routes) & (
                    size + bounds[:-1] >= self.shard_bytes
                )
                is_shard_start[0] &= routes[0] != last_route
                split_index = (
                    int(is_shard_start.argmax()) if is_shard_start.any() else len(batch)
                )
                if split_index:
                    yield shard, batch[:split_index]
                    size = size + bounds[split_index]
                    last_route = routes[split_index - 1]
                if split_index < len(batch):
                    shard, size = shard + 1, 0
                batch = batch[split_index:]

    def _later_windows(
        self, suffixes: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield repeat spans for suffixes whose first window also occurs in an earlier document."""
        doc_ids = positions = np.empty(0, np.int64)
        for block in suffixes:
            # The last run may continue in this block, so its earliest document's suffixes carry over.
            is_run_start = np.append(
                np.zeros(len(doc_ids), bool), block["common"].to_numpy() < self.window
            )
            is_run_start[0] = True
            doc_ids = np.append(doc_ids, block["doc_id"].to_numpy())
            positions = np.append(positions, block["position"].to_numpy())
            starts = np.flatnonzero(is_run_start)
            is_later = (
                doc_ids
                > np.minimum.reduceat(doc_ids, starts)[np.cumsum(is_run_start) - 1]
            )
            yield _merge_adjacent_spans(
                doc_ids[is_later], positions[is_later], np.ones(is_later.sum(), int)
            )
            carryover = starts[-1] + np.flatnonzero(~is_later[starts[-1] :])
            doc_ids = doc_ids[carryover]
            positions = positions[carryover]

    def cut_out(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Apply ``marks`` to each ``text``, yielding the ``kept`` bytes and removed ``spans``."""
        for batch in split_batches(batches):
            texts = RaggedArray.of_bytes(batch["text"])
            repeat_spans = batch["marks"].flatten()
            base_offsets = np.repeat(
                texts.bounds[:-1], batch["marks"].value_lengths().fill_null(0)
            )
            starts = base_offsets + repeat_spans.field("start").to_numpy()
            windows = repeat_spans.field("windows").to_numpy()
            origins = repeat_spans.field("origin").fill_null(-1).to_numpy()
            is_direct, size = origins < 0, len(texts.values)
            is_repeat = _coverage_mask(starts[is_direct], windows[is_direct], size)
            indirect = RaggedArray.of_lengths(
                np.repeat(starts[~is_direct], windows[~is_direct]), windows[~is_direct]
            )
            targets = indirect.values + indirect.places
            sources = (
                targets + (base_offsets + origins - starts)[~is_direct][indirect.rows]
            )
            # An origin may itself have been deduplicated against an earlier chunk.
            while (pending := is_repeat[sources] & ~is_repeat[targets]).any():
                is_repeat[targets[pending]] = True

            is_removed = _coverage_mask(np.flatnonzero(is_repeat), self.window, size)
            span_starts, lengths = find_true_spans(
                RaggedArray(is_removed, texts.bounds)
            )
            offsets = span_starts.values - texts.bounds[span_starts.rows]
            spans = pa.StructArray.from_arrays(
                [offsets, offsets + lengths], ["start", "end"]
            )
            kept = RaggedArray.of_lengths(
                texts.values[~is_removed], texts.lengths - span_starts.sums(lengths)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": texts.lengths,
                    "kept": kept.to_binaries(),
                    "spans": pa.ListArray.from_arrays(
                        span_starts.bounds.astype(np.int32), spans
                    ),
                }
            )


def remove_repeats(
    docs: DataFrame, settings: RepeatSearchSettings | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``kept`` bytes and the removed ``spans`` for each row.

    A byte of the UTF-8 text is removed if it lies in a window that also occurs in a document with a
    smaller id. Windows are compared on the original input and never cross document boundaries;
    repeats within a single document are kept. ``spans`` are the maximal removed ranges, from
    ``start`` to ``end`` (exclusive). A removal may split a character, so ``kept`` is binary.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Rows with a
    null id are unchanged and are not compared. Rows that share an id are not deduplicated against
    each other. Empty input returns no rows. Queues spill to the shared folder, which must be
    accessible to PyArrow.
    """
    settings = settings or RepeatSearchSettings()
    spark = docs.sparkSession
    binary_text = coalesce_empty("text").cast("binary").alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), version(), binary_text)
    candidates = texts.filter(
        F.col("doc_id").isNotNull() & (F.length("text") >= settings.window)
    )
    with ScratchSpace(spark) as scratch:
        duplicates, total_bytes = _find_exact_duplicates(candidates, settings, scratch)
        originals = candidates.join(duplicates, ["doc_id", "version"], "left_anti")
        shared_anchors, num_chunks = _find_shared_anchors(
            originals, total_bytes, settings, scratch
        )
        spans = _find_repeat_spans(candidates, shared_anchors, num_chunks, settings)
        spans = spans.unionByName(duplicates.drop("version"), allowMissingColumns=True)
        offsets = [
            F.pmod(name, 1 << OFFSET_BITS).cast("int")
            for name in ("position", "origin")
        ]
        span = F.struct(
            offsets[0].alias("start"), "windows", offsets[1].alias("origin")
        )
        text_version = (
            F.shiftright("position", OFFSET_BITS).cast("int").alias("version")
        )
        spans = scratch.keep(
            spans.groupBy("doc_id", text_version).agg(
                F.collect_list(span).alias("marks")
            )
        )
    return texts.join(spans, ["doc_id", "version"], "left").mapInArrow(
        settings.cut_out,
        "doc_id long, n_bytes long, kept binary, spans array<struct<start: long, end: long>>",
    )


def _base_position() -> Column:
    return F.shiftleft(F.col("version").cast("long"), OFFSET_BITS)


def _find_exact_duplicates(
    texts: DataFrame, settings: RepeatSearchSettings, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Return a repeat span for each duplicate of an earlier document, and the total input bytes."""
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    digests = texts.select(
        "doc_id", "version", digest, F.length("text").cast("long").alias("size")
    )
    digests, total_bytes = scratch.store_measured(digests, F.sum("size"))
    first_ids = (
        digests.groupBy("digest").agg(F.min("doc_id").alias("first")).hint("rebalance")
    )
    windows = (F.col("size") - (settings.window - 1)).alias("windows")
    duplicates = digests.join(first_ids, "digest").filter("doc_id > first")
    duplicates = duplicates.select(
        "doc_id", "version", _base_position().alias("position"), windows
    )
    return scratch.store(duplicates.distinct()), total_bytes


def _split_into_segments(texts: DataFrame, settings: RepeatSearchSettings) -> DataFrame:
    """Split texts into bounded segments that overlap so each window falls in exactly one."""
    offsets = F.sequence(
        F.lit(0), F.length("text") - settings.window, F.lit(settings.segment_bytes)
    )
    segment = F.substring(
        "text", F.col("offset") + 1, settings.segment_bytes + settings.window - 1
    )
    segments = texts.withColumn("offset", F.explode(offsets))
    segments = segments.withColumns(
        {"text": segment, "position": _base_position() + F.col("offset")}
    )
    return segments.drop("offset", "version")


def _find_shared_anchors(
    texts: DataFrame,
    total_bytes: int,
    settings: RepeatSearchSettings,
    scratch: ScratchSpace,
) -> tuple[DataFrame, int]:
    """Return ``(doc_id, anchor)`` rows for anchors in multiple documents, and the row count."""
    num_buckets = max(
        math.ceil(total_bytes / TEXT_BYTES_PER_BUCKET),
        shuffle_partitions(texts.sparkSession),
    )
    bucketed = _split_into_segments(texts, settings).mapInArrow(
        lambda batches: settings.deal_anchors(batches, num_buckets),
        "bucket int, anchor array<long>, doc_id array<long>, documents array<int>",
    )
    shared_anchors = bucketed.repartitionById(num_buckets, "bucket").mapInArrow(
        _count_anchors, "doc_id long, anchor long, documents long"
    )
    return scratch.store_measured(shared_anchors, F.count("*"))


def _pack_anchors(
    anchors: np.ndarray, doc_ids: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack anchors into one row per bucket, with one entry per anchor and document.

    An anchor's first entry holds its document count and is bucketed by anchor. The other entries
    are already known to be shared. They hold 0 and are bucketed by document, so frequent anchors do
    not cause skew.
    """
    order = np.argsort(anchors)
    group_ids = np.cumsum(run_start_mask(anchors[order]))
    order = np.sort(group_ids << 32 | order) & 0xFFFFFFFF
    order = order[run_start_mask(group_ids, doc_ids[order])]
    anchors, doc_ids = anchors[order], doc_ids[order]
    is_first = run_start_mask(anchors)
    doc_counts = np.zeros(len(anchors), np.int32)
    doc_counts[is_first] = np.diff(np.flatnonzero(is_first), append=len(anchors))

    bucket_ids = (
        mix64(np.where(is_first, anchors, doc_ids).view(np.uint64)) % num_buckets
    ).astype(np.int64)
    order = np.argsort(bucket_ids << 32 | order)
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    bounds = np.append(bucket_starts, len(order))
    entries = {"anchor": anchors, "doc_id": doc_ids, "documents": doc_counts}
    packed = {
        name: RaggedArray(values[order], bounds).to_lists()
        for name, values in entries.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[bucket_starts]].astype(np.int32)} | packed
    )


def _count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's entries for shared anchors, with ``documents`` summed within the bucket."""
    columns = "anchor", "doc_id", "documents"
    arrays = [
        [batch[name].flatten().to_numpy() for name in columns] for batch in batches
    ]
    if not arrays:
        return
    anchors, doc_ids, doc_counts = map(np.concatenate, zip(*arrays, strict=True))
    group_ids = np.unique(anchors, return_inverse=True)[1]
    totals = np.bincount(group_ids, doc_counts).astype(np.int64)[group_ids]
    shared = np.flatnonzero((totals > 1) | (doc_counts == 0))
    shared = shared[np.argsort(doc_ids[shared])]
    yield pa.record_batch(
        {
            "doc_id": doc_ids[shared],
            "anchor": anchors[shared],
            "documents": totals[shared],
        }
    )


def _find_repeat_spans(
    texts: DataFrame,
    shared_anchors: DataFrame,
    num_chunks: int,
    settings: RepeatSearchSettings,
) -> DataFrame:
    """Partition the chunks of shared anchors into shards and find the repeat spans in each."""
    spark = texts.sparkSession
    num_tasks = max(math.ceil(num_chunks / CHUNKS_PER_TASK), shuffle_partitions(spark))
    # Safe to collect: fewer than num_tasks anchors can exceed one task's share.
    hot_threshold = max(num_chunks // num_tasks, settings.min_hot_documents)
    hot_anchors = (
        shared_anchors.filter(F.col("documents") > hot_threshold)
        .select("anchor")
        .distinct()
    )
    hot_anchors = [row.anchor for row in hot_anchors.collect()]
    spill_uri = StoragePath(spark, get_shared_folder(spark)).arrow_uri

    anchors = F.collect_list("anchor").alias("shared")
    segments = _split_into_segments(
        texts.join(shared_anchors.groupBy("doc_id").agg(anchors), "doc_id"), settings
    )
    return (
        segments.mapInArrow(
            lambda batches: settings.cut_pieces(batches, hot_anchors),
            f"{REPEAT_SPAN_SCHEMA}, route long, text binary",
        )
        .repartition(num_tasks, "route")
        .sortWithinPartitions("route")
        .mapInArrow(
            lambda batches: settings.mark_repeats(batches, spill_uri),
            REPEAT_SPAN_SCHEMA,
        )
    )


def _build_span_batch(
    doc_ids: np.ndarray,
    positions: np.ndarray,
    windows: np.ndarray,
    origins: np.ndarray | None = None,
) -> pa.RecordBatch:
    origins = pa.nulls(len(doc_ids), pa.int64()) if origins is None else origins
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "position": positions,
            "windows": windows,
            "origin": origins,
        }
    )


def _merge_adjacent_spans(
    doc_ids: np.ndarray, positions: np.ndarray, windows: np.ndarray
) -> pa.RecordBatch:
    """Merge contiguous repeat spans within each document."""
    order = np.argsort(positions)
    doc_ids = doc_ids[order]
    positions = positions[order]
    windows = windows[order]
    run_starts = np.flatnonzero(
        run_start_mask(doc_ids, positions - (np.cumsum(windows) - windows))
    )
    return _build_span_batch(
        doc_ids[run_starts], positions[run_starts], np.add.reduceat(windows, run_starts)
    )


def _with_route_and_text(
    spans: pa.RecordBatch, routes: np.ndarray, contents: pa.Array
) -> pa.RecordBatch:
    return spans.append_column("route", pa.array(routes)).append_column(
        "text", contents
    )


def _dedupe_chunks(
    chunks: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch, pa.RecordBatch]:
    """Return unique chunks, the earliest of each duplicate group, and repeat spans for the rest."""
    doc_ids, positions, windows = (
        chunks[name].to_numpy() for name in REPEAT_SPAN_COLUMNS[:3]
    )
    codes = chunks["text"].dictionary_encode().indices.to_numpy()
    order = np.lexsort((positions, doc_ids, codes))
    first_index = order[run_start_mask(codes[order])][codes]
    is_first = first_index == np.arange(len(first_index))
    has_duplicate = np.bincount(codes)[codes] > 1
    is_later = doc_ids > doc_ids[first_index]
    is_intra_doc = (
        ~is_later
        & ~is_first
        & ((positions ^ positions[first_index]) >> OFFSET_BITS == 0)
    )
    spans = [
        _merge_adjacent_spans(
            doc_ids[is_later], positions[is_later], windows[is_later]
        ),
        _build_span_batch(
            doc_ids[is_intra_doc],
            positions[is_intra_doc],
            windows[is_intra_doc],
            positions[first_index[is_intra_doc]],
        ),
    ]
    unique = chunks.filter(~(is_later | is_intra_doc | (is_first & has_duplicate)))
    return unique, chunks.filter(is_first & has_duplicate), pa.concat_batches(spans)


def _filter_candidate_chunks(
    batches: Iterator[pa.RecordBatch], emit_spans: Callable
) -> Iterator[pa.RecordBatch]:
    """Yield distinct chunks that may share a route, passing all repeat spans to ``emit_spans``."""
    for batch in batches:
        emit_spans(batch.filter(batch["text"].is_null()))
        *distinct, spans = _dedupe_chunks(batch.filter(batch["text"].is_valid()))
        emit_spans(spans)
        chunks = pa.concat_batches(distinct).sort_by("route")
        is_route_start = run_start_mask(chunks["route"].to_numpy())
        # Keep the first and last routes, which may continue in another batch.
        is_route_start[:1] = False
        yield chunks.filter(~(is_route_start & np.roll(is_route_start, -1)))


def _encode_chunks(chunks: pa.RecordBatch) -> pa.RecordBatch:
    """Encode chunks as terminated strings for suffix sorting.

    The highest byte values, which UTF-8 never uses, are clamped to make room for the end symbol.
    """
    contents = RaggedArray.of_bytes(chunks["text"])
    symbols = np.insert(
        np.minimum(contents.values, BYTE_SYMBOLS - 2) + 1,
        contents.bounds[1:],
        END_SYMBOL,
    )
    strings = RaggedArray.of_lengths(symbols, contents.lengths + 1)
    positions = (
        np.repeat(chunks["position"].to_numpy(), strings.lengths) + strings.places
    )
    doc_ids = np.repeat(chunks["doc_id"].to_numpy(), strings.lengths)
    return pa.record_batch(
        {"symbol": symbols, "position": positions, "doc_id": doc_ids}
    )


def _coverage_mask(
    starts: np.ndarray, lengths: np.ndarray | int, size: int
) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true at positions covered by any span."""
    ends = np.zeros(size, np.int32)
    np.maximum.at(ends, starts, (starts + lengths).astype(np.int32))
    return np.maximum.accumulate(ends) > np.arange(size, dtype=np.int32)
