"""External-memory induced suffix sorting, based on eSAIS (Bingmann, Fischer and Osipov, 2013).

A suffix is *L-type* if the next suffix is smaller, and *S-type* otherwise. An S-type suffix that
follows an L-type suffix is a leftmost S-type (LMS) suffix, or *seed*. Seeds are ranked by sorting
and naming the LMS substrings, then recursively suffix-sorting the reduced strings of names. An
ascending pass then induces all L-type suffixes from the seeds, and a descending pass induces all
S-type suffixes from the L-type suffixes.

No random access is needed. Each suffix is a tuple in a disk-backed priority queue that stores the
preceding symbols needed for induction, the length of its leading run of equal symbols and the
length of its longest common prefix (LCP) with its neighbour. A shard can therefore be arbitrarily
large, as long as each of its strings is short.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.batches import RaggedArray, run_start_mask
from tillhouse.llm.spill_queue import SpillQueue, SpillDirectory

# Sentinel that terminates every string. It sorts first and never matches, even itself.
END_SYMBOL = 0
# Symbol dtype for recursive levels. Big-endian, so bytewise order matches numeric order.
NAME = np.dtype(">u4")
BYTE_SYMBOLS = 255


def sort_suffixes(
    blocks: Iterable[pa.RecordBatch],
    spill_dir: SpillDirectory,
    depth: int,
    alphabet: int = BYTE_SYMBOLS,
) -> Iterator[pa.RecordBatch]:
    """Yield all suffixes of the input strings in descending order, in blocks.

    The input has one row per ``symbol`` (1 to ``alphabet`` - 1) and an ``END_SYMBOL`` row after
    each string. Strings must not span blocks. Within a string, ``position`` increments by one and
    any other columns are constant. The output has ``position``, those other columns and ``common``:
    the LCP length with the previous suffix, capped at ``depth`` (at most 254).
    """
    kind = np.dtype(np.uint8) if alphabet <= BYTE_SYMBOLS else NAME
    substrings = SpillQueue(spill_dir)
    seeds = SpillQueue(spill_dir)
    sorted_seeds = SpillQueue(spill_dir)
    num_seeds = 0
    for block in blocks:
        block_substrings, block_seeds = _extract_seeds(block, num_seeds, kind, depth)
        substrings.push(block_substrings)
        seeds.push(block_seeds)
        num_seeds += len(block_seeds)
    for ranks in _rank_seeds(substrings, num_seeds, spill_dir):
        sorted_seeds.push(_with_columns(seeds.pop(len(ranks)), key=ranks["rank"]))

    ascending = _InductionPass(spill_dir, alphabet, kind, depth, descending=False)
    descending = _InductionPass(spill_dir, alphabet, kind, depth, descending=True)
    for block in _with_common_prefixes(sorted_seeds, depth):
        ascending.seed(block, block["key"].to_numpy())
    for block in _as_descending_seeds(ascending.run()):
        descending.seed(block, descending.seed_flag - 1 - block["key"].to_numpy())
    for block in descending.run():
        yield block.drop_columns(["key", "symbol", "run", "before", "left", "is_seed"])


def _with_columns(block: pa.RecordBatch, **columns) -> pa.RecordBatch:
    return pa.record_batch(
        dict(zip(block.schema.names, block.columns, strict=True)) | columns
    )


def _extract_seeds(
    block: pa.RecordBatch, start_id: int, kind: np.dtype, depth: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the LMS substrings and seed tuples, numbered sequentially from ``start_id``."""
    symbols = block["symbol"].to_numpy()
    indices = np.arange(len(symbols))
    run_ends = np.flatnonzero(np.append(symbols[1:] != symbols[:-1], True))
    run_end = np.repeat(run_ends, np.diff(run_ends, prepend=-1))
    is_end = symbols == END_SYMBOL
    is_l_type = symbols > symbols.take(run_end + 1, mode="clip")
    seeds = np.flatnonzero(is_end | (~is_l_type & np.roll(is_l_type, 1)))
    seed_ids = start_id + indices[: len(seeds)]

    # A substring that is a prefix of another sorts after it, because its last suffix is S-type.
    lengths = np.where(is_end[seeds], 0, np.diff(seeds, append=seeds[-1])) + 2
    substrings = RaggedArray.of_spans(
        np.append(symbols, END_SYMBOL).astype(kind), seeds, lengths
    )
    substrings.values[substrings.bounds[1:] - 1] = np.iinfo(kind).max

    starts = np.concatenate([[0], seeds[:-1] + is_end[seeds[:-1]]])
    tuples = _with_columns(
        block.take(seeds),
        key=seed_ids,
        run=np.minimum(run_end[seeds] - seeds + 1, depth).astype(np.uint8),
        before=RaggedArray.of_spans(
            symbols.astype(kind), starts, seeds - starts
        ).to_binaries(),
        left=(seeds - starts).astype(np.int32),
    )
    if depth:
        prefixes = sliding_window_view(np.pad(symbols, (0, depth)), depth)[seeds]
        tuples = _with_columns(
            tuples, ahead=pa.FixedSizeListArray.from_arrays(prefixes.ravel(), depth)
        )
    return (
        pa.record_batch({"key": substrings.to_binaries(), "number": seed_ids}),
        tuples,
    )


def _rank_seeds(
    substrings: SpillQueue, num_seeds: int, spill_dir: SpillDirectory
) -> SpillQueue:
    """Return each seed's global ``rank``, keyed by seed id. String terminators rank first."""
    names = SpillQueue(spill_dir)
    ranks = SpillQueue(spill_dir)
    last_key, last_name, offset = None, -1, 0
    for block in substrings:
        codes = block["key"].dictionary_encode().indices.to_numpy().astype(np.int64)
        ordinals = last_name + (block["key"][0].as_py() != last_key) + codes
        names.push(pa.record_batch({"key": block["number"], "symbol": ordinals}))
        end_ids = block["number"].filter(ordinals == END_SYMBOL)
        ranks.push(
            pa.record_batch({"key": end_ids, "rank": offset + np.arange(len(end_ids))})
        )
        last_key = block["key"][-1].as_py()
        last_name = int(ordinals[-1])
        offset = offset + len(block)
    if last_name > END_SYMBOL:
        for block in sort_suffixes(
            _iter_complete_strings(names), spill_dir, depth=0, alphabet=last_name + 1
        ):
            ordinals = num_seeds - 1 - np.arange(len(block))
            ranks.push(pa.record_batch({"key": block["position"], "rank": ordinals}))
            num_seeds -= len(block)
    return ranks


def _iter_complete_strings(names: SpillQueue) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for block in names:
        block = pa.concat_batches(
            [*pending, block.rename_columns(["position", "symbol"])]
        )
        split_idx = (
            int(
                np.flatnonzero(block["symbol"].to_numpy() == END_SYMBOL).max(initial=-1)
            )
            + 1
        )
        pending = [block[split_idx:]]
        if split_idx:
            yield block[:split_idx]


def _with_common_prefixes(seeds: SpillQueue, depth: int) -> Iterator[pa.RecordBatch]:
    """Add each sorted seed's LCP with the previous seed, computed from the ``ahead`` column."""
    last_prefix = np.zeros(depth, np.uint8)
    for block in seeds:
        lcp = np.zeros(len(block), np.uint8)
        if depth:
            prefixes = block["ahead"].flatten().to_numpy().reshape(-1, depth)
            mismatches = np.ones((len(block), depth + 1), bool)
            mismatches[:, :depth] = (
                prefixes != np.vstack([last_prefix, prefixes[:-1]])
            ) | (prefixes == END_SYMBOL)
            lcp[:], last_prefix, block = (
                mismatches.argmax(axis=1),
                prefixes[-1],
                block.drop_columns("ahead"),
            )
        yield _with_columns(block, common=lcp)


def _as_descending_seeds(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the induced suffixes, each with its LCP with the next larger one."""
    pending: list[pa.RecordBatch] = []
    for block in blocks:
        induced = block.filter(~block["is_seed"].to_numpy(zero_copy_only=False))
        block = pa.concat_batches([*pending, induced.drop_columns("is_seed")])
        pending = [block[max(len(block) - 1, 0) :]]
        if len(block):
            yield _with_columns(block[: len(block) - 1], common=block["common"][1:])
    yield from pending


class _InductionPass:
    """A single induction pass. A descending pass runs the same logic on bit-inverted symbols.

    Each key packs a symbol and a logical timestamp: the rank of the inducing suffix, or a seed's
    rank, flagged to sort after all induced suffixes. A popped suffix induces the suffix starting
    one position earlier, unless the preceding symbol is smaller than its own.
    """

    def __init__(
        self,
        spill_dir: SpillDirectory,
        alphabet: int,
        kind: np.dtype,
        depth: int,
        descending: bool,
    ):
        self.queue = SpillQueue(spill_dir)
        self.kind, self.depth = kind, depth
        self.mirror = (1 << alphabet.bit_length()) - 1 if descending else 0
        self.time_bits = 63 - alphabet.bit_length()
        self.seed_flag = 1 << (self.time_bits - 1)
        self.emitted = 0
        self.last_key, self.last_run = -1, 0
        # For each symbol, the minimum LCP since that symbol was last induced.
        self.least_since = np.zeros(
            1 << alphabet.bit_length() if depth else 0, np.uint8
        )

    def seed(self, tuples: pa.RecordBatch, ranks: np.ndarray) -> None:
        symbols = tuples["symbol"].to_numpy().astype(np.int64) ^ self.mirror
        keys = symbols << self.time_bits | self.seed_flag | ranks
        self.queue.push(_with_columns(tuples, key=keys).drop_columns("symbol"))

    def run(self) -> Iterator[pa.RecordBatch]:
        """Yield sorted suffixes with their rank (``key``) and count still to induce (``left``)."""
        for popped in self.queue:
            source, steps, keys, runs, prev_symbols, child = self._expand(popped)
            symbols = keys >> self.time_bits
            ranks = self.emitted + np.arange(len(keys))
            induces = prev_symbols >= symbols
            self.emitted += len(keys)
            if self.emitted >= self.seed_flag:
                raise OverflowError("the shard has too many suffixes for 64-bit keys")
            lcp = induced_lcp = popped["common"].to_numpy()[source]
            if self.depth:
                induced_lcp = self._induce_common(lcp, keys, runs, prev_symbols, child)

            positions = popped["position"].to_numpy()[source] - steps
            remaining = popped["left"].to_numpy()[source] - steps
            deferred = np.flatnonzero(induces & (child < 0))
            deferred_keys = prev_symbols[deferred] << self.time_bits | ranks[deferred]
            deferred_keys.sort()
            deferred = (deferred_keys & (self.seed_flag - 1)) - ranks[0]
            self.queue.push(
                _with_columns(
                    popped.take(source[deferred]),
                    key=deferred_keys,
                    position=positions[deferred] - 1,
                    left=remaining[deferred] - 1,
                    run=self._next_runs(
                        runs[deferred], symbols[deferred], prev_symbols[deferred]
                    ),
                    common=induced_lcp[deferred],
                )
            )
            yield _with_columns(
                popped.drop_columns(["key", "position", "left", "run", "common"]).take(
                    source
                ),
                key=ranks,
                symbol=symbols ^ self.mirror,
                position=positions,
                left=np.where(induces, 0, remaining),
                run=runs,
                common=lcp,
                is_seed=keys & self.seed_flag > 0,
            )

    def _next_runs(
        self, runs: np.ndarray, symbols: np.ndarray, prev_symbols: np.ndarray
    ) -> np.ndarray:
        return np.minimum(runs * (symbols == prev_symbols) + 1, self.depth)

    def _expand(self, popped: pa.RecordBatch) -> list[np.ndarray]:
        """Expand a popped block with all induced suffixes that sort before its last tuple.

        Return parallel arrays in suffix order: source tuple index, steps from that tuple, key, run
        length, preceding symbol (-1 if not stored) and induced child index (-1 if not in the block).
        """
        preceding = RaggedArray.of_bytes(popped["before"])
        flat_symbols = np.append(
            preceding.values.view(self.kind).astype(np.int64) ^ self.mirror, -1
        )
        offsets = preceding.bounds // self.kind.itemsize
        lengths = popped["left"].to_numpy()
        source = np.arange(len(popped))
        keys = popped["key"].to_numpy()
        runs = popped["run"].to_numpy()
        max_key = keys[-1]
        parents = source
        levels = []
        total = 0
        while len(source):
            steps = np.full(len(source), len(levels), np.int32)
            remaining = lengths[source] - steps
            prev_symbols = flat_symbols[
                np.where(remaining > 0, offsets[source] + remaining - 1, -1)
            ]
            levels.append((source, steps, keys, runs, prev_symbols, parents))
            next_keys = prev_symbols << self.time_bits | (self.seed_flag - 1)
            symbols = keys >> self.time_bits
            inducers = np.flatnonzero((prev_symbols >= symbols) & (next_keys < max_key))
            runs = self._next_runs(
                runs[inducers], symbols[inducers], prev_symbols[inducers]
            )
            source, keys, parents, total = (
                source[inducers],
                next_keys[inducers],
                total + inducers,
                total + len(keys),
            )
        *columns, parents = map(np.concatenate, zip(*levels, strict=True))

        ranks = _rank_chains(columns[2], parents)
        order = np.empty(total, np.int64)
        child = np.full(total, -1)
        order[ranks] = np.arange(total)
        child[ranks[parents[len(popped) :]]] = ranks[len(popped) :]
        return [*(column[order] for column in columns), child]

    def _induce_common(
        self,
        lcp: np.ndarray,
        keys: np.ndarray,
        runs: np.ndarray,
        prev_symbols: np.ndarray,
        child: np.ndarray,
    ) -> np.ndarray:
        """Fill in ``lcp`` in place and return the LCP each suffix propagates to its induced child.

        For suffixes induced consecutively into the same bucket, the LCP is one plus the minimum
        LCP between their inducers. For an induced suffix and the first seed in its bucket, it is
        the length of the shorter of their leading runs.
        """
        prev_keys = np.concatenate([[self.last_key], keys[:-1]])
        prev_runs = np.concatenate([[self.last_run], runs[:-1]])
        is_bucket_start = (keys ^ prev_keys) >> self.time_bits != 0
        seed_starts = np.flatnonzero(keys & ~prev_keys & self.seed_flag)
        lcp[seed_starts] = np.minimum(runs[seed_starts], prev_runs[seed_starts])
        lcp[child[child >= 0]] = self.depth
        lcp[is_bucket_start] = 0

        inducers = np.flatnonzero(prev_symbols >= keys >> self.time_bits)
        symbols, inducers = np.divmod(
            np.sort(prev_symbols[inducers] << 32 | inducers), 1 << 32
        )
        is_first = run_start_mask(symbols)
        starts = np.where(is_first, 0, np.roll(inducers, 1) + 1)
        limits = np.where(is_first, self.least_since[symbols], self.depth - 1)
        limits = np.minimum(limits, self.depth - 1)

        # LCPs induced within this block affect later ones, so iterate to a fixed point.
        in_block = np.flatnonzero(child[inducers] >= 0)
        in_block = in_block[~is_bucket_start[child[inducers[in_block]]]]
        targets = child[inducers[in_block]]
        queries = _RangeQueries(starts[in_block], inducers[in_block], len(keys))
        while True:
            table = _build_sparse_table(lcp)
            values = np.minimum(queries.minima(table), limits[in_block]) + 1
            if np.array_equal(values, lcp[targets]):
                break
            lcp[targets] = values
        induced_lcp = np.zeros(len(keys), np.uint8)
        range_min = _RangeQueries(starts, inducers, len(keys)).minima(table)
        induced_lcp[inducers] = np.minimum(range_min, limits) + 1

        is_last = np.roll(is_first, -1)
        reverse_cummin = np.append(
            np.minimum.accumulate(lcp[::-1])[::-1], np.uint8(self.depth)
        )
        np.minimum(self.least_since, reverse_cummin[0], out=self.least_since)
        self.least_since[symbols[is_last]] = reverse_cummin[inducers[is_last] + 1]
        self.last_key, self.last_run = keys[-1], runs[-1]
        return induced_lcp


def _rank_chains(keys: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Rank by key, breaking ties by parent rank using prefix doubling along the parent chains."""
    ranks = np.searchsorted(np.sort(keys), keys)
    while len(tied := np.flatnonzero(np.bincount(ranks)[ranks] > 1)):
        pairs = ranks[tied] << 32 | ranks[parents[tied]]
        order = np.argsort(pairs)
        tied, pairs, indices = tied[order], pairs[order], np.arange(len(tied))
        group_start = np.maximum.accumulate(indices * run_start_mask(pairs >> 32))
        ranks[tied] += (
            np.maximum.accumulate(indices * run_start_mask(pairs)) - group_start
        )
        parents = parents[parents]
    return ranks


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a table with ``min(values[i : i + 2**k])`` at ``[k, i]``, for in-bounds ranges only."""
    table = np.empty((len(values).bit_length(), len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table


class _RangeQueries:
    """Range minimum queries over inclusive ranges, stored as pairs of sparse table indices."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray, width: int):
        levels = np.frexp(ends - starts + 1)[1].astype(np.int64) - 1
        self.cells = levels * width + starts, levels * width + ends + 1 - (1 << levels)

    def minima(self, table: np.ndarray) -> np.ndarray:
        return np.minimum(table.take(self.cells[0]), table.take(self.cells[1]))
