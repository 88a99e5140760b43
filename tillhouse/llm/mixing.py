"""Mix sources to target weights in fixed-length token blocks, using only built-in functions.

1. Compute each source's token target from its weight, capped at a maximum number of epochs.
2. Shuffle and concatenate each source's documents, then split them into blocks.
3. Sample how many slots of each output shard go to each source.
4. Map each source's slots to a pseudorandom permutation of its blocks, reshuffled every epoch.
5. Join slots to blocks by index.

All sampling is hash-based, so results are deterministic across reruns and task retries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import evaluate_once, coalesce_zero, integer_divide
from tillhouse.llm.corpus import spread, version, split_words
from tillhouse.operators.running import with_running_aggregates
from tillhouse.session import shuffle_partitions
from tillhouse.storage import ScratchSpace

# Limits the size of the sources table, which is sorted in a single task and broadcast.
MAX_SOURCES = 100_000
SHUFFLE_ROUNDS = 12
TICKETS_PER_TASK = 1 << 14
DOCUMENT_KEY_COLUMNS = ["doc_id", "version", "source_no"]

# Builds the weight column for a table with one row per ``source`` and its ``source_no``.
Weights = Callable[[], Column]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Look up weights by source name, using ``default`` for unlisted and null sources."""

    def build_weight_column() -> Column:
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit(list(weights.values()))
        )
        return F.coalesce(
            weight_map.cast("map<string, double>")[F.col("source")], F.lit(default)
        )

    return build_weight_column


def repeating_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    return lambda: F.lit(list(weights))[F.col("source_no") % len(weights)].cast(
        "double"
    )


@dataclass(frozen=True)
class MixSettings:
    """Source mixing settings. ``volume`` is the output size as a multiple of the corpus size."""

    weights: Weights
    volume: float = 1.0
    max_epochs: int = 2
    block_tokens: int = 128
    blocks_per_shard: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A sampled mix of sources. Tokens are words split on ASCII whitespace.

    ``placed`` holds each document's ``size`` and its source's ``source_size`` and ``target``.
    ``spans`` holds the contents of each ``shard`` and ``slot``: ``n_tokens`` tokens of a document,
    starting at ``first_token``, written at offset ``place`` in the block.
    """

    docs: DataFrame
    placed: DataFrame
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Return every document with its sampled token count in ``taken``, including repeats."""
        totals = self.spans.groupBy(DOCUMENT_KEY_COLUMNS).agg(
            F.sum("n_tokens").alias("taken")
        )
        return self.placed.join(totals, DOCUMENT_KEY_COLUMNS, "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce_zero("taken").alias("taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return ``tokens`` per ``shard`` and ``slot``. Only a source's last block can be partial."""
        span_struct = F.struct("shard", "slot", "place", "first_token", "n_tokens")
        doc_spans = self.spans.groupBy(DOCUMENT_KEY_COLUMNS).agg(
            F.collect_list(span_struct).alias("spans")
        )
        spans_with_tokens = evaluate_once(
            split_words("row.text"),
            lambda tokens: F.transform(
                "spans",
                lambda span: span.withField(
                    "tokens", F.slice(tokens, span.first_token + 1, span.n_tokens)
                ),
            ),
        )
        sorted_slices = F.sort_array(F.collect_list(F.struct("place", "tokens")))
        token_slices = self._with_rows(doc_spans).select(
            "source", F.inline(spans_with_tokens)
        )
        return token_slices.groupBy("shard", "slot", "source").agg(
            F.flatten(sorted_slices.tokens).alias("tokens")
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole documents, with one row per epoch that includes the document.

        Sampled blocks contain partial documents, so each source's target is refilled with whole
        documents in shuffled order, regardless of length. A document is included if its midpoint
        falls within the target, so the total is off by at most half of the boundary document.
        """
        midpoint = F.col("size_before") + F.col("size") / 2
        epochs = F.ceil(F.try_divide(F.col("target") - midpoint, "source_size")).cast(
            "int"
        )
        copies = F.explode(F.array_repeat(F.lit(0), epochs))
        selected = self.placed.filter((F.col("size") > 0) & (epochs > 0)).select(
            DOCUMENT_KEY_COLUMNS
        )
        return self._with_rows(selected).withColumn("copy", copies).select("row.*")

    def _with_rows(self, selected: DataFrame) -> DataFrame:
        def build_join_key(text_version: Column) -> Column:
            return F.struct("doc_id", text_version, "source").alias("identity")

        keyed_docs = self.docs.select(
            build_join_key(version()), F.struct("*").alias("row")
        )
        selected = selected.join(self.placed, DOCUMENT_KEY_COLUMNS).select(
            "*", build_join_key(F.col("version"))
        )
        return selected.join(keyed_docs.dropDuplicates(["identity"]), "identity")


def mix_sources(docs: DataFrame, settings: MixSettings) -> Mix:
    """Sample a weighted mix of documents by ``source``.

    The token budget, ``volume`` times the corpus size, is split into per-source targets by weight.
    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed.
    Each source's token count is within half a block of its target, and no block repeats until
    every block of its source has been sampled.

    A null source is treated as a separate source. Null or empty texts have size 0 and are never
    sampled. Rows with a null id are dropped, and the rest are deduplicated by id, text and source.
    Empty input gives an empty mix. Raises ``ValueError`` for more than ``MAX_SOURCES`` sources.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        token_count = F.size(split_words("text")).cast("long").alias("size")
        valid_docs = spread(
            docs.select("doc_id", "text", "source").filter("doc_id IS NOT NULL")
        )
        doc_sizes = scratch.store(
            valid_docs.select("doc_id", version(), "source", token_count).distinct()
        )
        sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources, num_sources = scratch.store_measured(sources, F.count("*"))
        if num_sources > MAX_SOURCES:
            raise ValueError(
                f"{num_sources} sources are more than the {MAX_SOURCES} that a mix can have"
            )
        sources = scratch.store(
            _with_slot_quotas(_with_token_targets(sources, settings), settings)
        )

        packed_docs = scratch.keep(_pack_documents(doc_sizes, sources, settings))
        slots = scratch.keep(
            _assign_slots(_sample_shard_counts(sources, settings), sources, settings)
        )
        return Mix(
            docs,
            packed_docs,
            slots.join(
                _compute_block_spans(packed_docs, settings), ["source_no", "block"]
            ),
        )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a keyed permutation of 0 to ``size`` - 1, for any size.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). Each round pairs up all indices
    and swaps the pairs selected by a hash, so no sort or lookup table is needed.
    """

    def swap_or_not(current: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), size) - current, size)
        should_swap = F.xxhash64(key, round_no, F.greatest(current, partner)) < 0
        return F.when(should_swap, partner).otherwise(current)

    return F.aggregate(
        F.lit(list(range(SHUFFLE_ROUNDS))), index.cast("long"), swap_or_not
    )


def _with_token_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``source_no`` and the token ``target``, allocated by water-filling.

    Sources reach their cap in order of cap-to-weight ratio. Each capped source raises the tokens
    per unit weight left for the others, so the final rate is the maximum over that ordering.
    """
    source_no = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.col("weight")
    token_cap = F.col("source_size") * float(settings.max_epochs)
    saturation_order = Window.orderBy(
        F.try_divide(token_cap, weight).asc_nulls_last(), "source_no"
    )
    preceding_window = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    global_window = Window.partitionBy()
    tokens_left = settings.volume * F.sum("source_size").over(global_window)
    tokens_left -= coalesce_zero(F.sum(token_cap).over(preceding_window))
    weight_left = F.sum(weight).over(global_window) - coalesce_zero(
        F.sum(weight).over(preceding_window)
    )
    return (
        sources.withColumn("source_no", source_no)
        .withColumn("weight", F.greatest(settings.weights(), F.lit(0.0)))
        .withColumn("rate", F.when(weight > 0, F.try_divide(tokens_left, weight_left)))
        .withColumn(
            "target",
            F.least(
                token_cap, weight * coalesce_zero(F.max("rate").over(global_window))
            ),
        )
        .drop("rate")
    )


def _with_slot_quotas(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's block count, slot ``quota`` and ticket range (unshuffled slot indices)."""
    source_size = F.col("source_size")
    block_size = settings.block_tokens
    full_epochs = coalesce_zero(F.floor(F.try_divide("target", source_size)))
    extra_blocks = F.round(
        (F.col("target") - full_epochs * source_size) / block_size
    ).cast("long")
    preceding_window = Window.orderBy("source_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        sources.withColumn(
            "blocks", integer_divide(source_size + (block_size - 1), block_size)
        )
        .withColumn("quota", full_epochs * F.col("blocks") + extra_blocks)
        .withColumn(
            "first_ticket", coalesce_zero(F.sum("quota").over(preceding_window))
        )
        .withColumn("tickets", F.sum("quota").over(Window.partitionBy()))
    )


def _pack_documents(
    doc_sizes: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Add ``size_before``, each document's offset in its source's shuffled token stream."""
    targets = sources.select(
        F.col("source").alias("name"), "source_no", "source_size", "target"
    )
    joined = doc_sizes.join(
        F.broadcast(targets), F.col("source").eqNullSafe(F.col("name"))
    )
    with_sort_key = joined.drop("name").withColumn(
        "turn", F.xxhash64(F.lit(settings.seed), "doc_id")
    )
    packed_docs = with_running_aggregates(
        with_sort_key, ["source_no"], ["turn", "doc_id", "version"], sums=["size"]
    )
    return packed_docs.drop("turn", "size_total")


def _compute_block_spans(packed_docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Split each document into one token span per source ``block`` that it overlaps."""
    doc_start = F.col("size_before")
    doc_end = F.col("size_before") + F.col("size")
    block_size = settings.block_tokens
    blocks = F.sequence(
        integer_divide(doc_start, block_size), integer_divide(doc_end - 1, block_size)
    )
    span_start = F.greatest(doc_start, F.col("block") * block_size)
    span_end = F.least(doc_end, (F.col("block") + 1) * block_size)
    return (
        packed_docs.filter("size > 0")
        .withColumn("block", F.explode(blocks))
        .select(
            *DOCUMENT_KEY_COLUMNS,
            "block",
            (span_start % block_size).alias("place"),
            (span_start - doc_start).alias("first_token"),
            (span_end - span_start).alias("n_tokens"),
        )
    )


def _sample_shard_counts(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Sample the number of slots each source gets in each ``shard``.

    The counts are multinomial, conditioned on every source meeting its quota across all shards.
    They are sampled exactly by permuting one index (``ticket``) per slot and bucketing by shard.
    """
    last_ticket = F.col("first_ticket") + F.col("quota") - 1
    chunk_starts = F.sequence(
        F.col("first_ticket"), last_ticket, F.lit(TICKETS_PER_TASK)
    )
    tickets = F.sequence(
        F.col("deck"), F.least(F.col("deck") + (TICKETS_PER_TASK - 1), last_ticket)
    )
    permuted_index = permute_index(
        F.col("ticket"), F.col("tickets"), F.lit(settings.seed)
    )
    return (
        sources.filter("quota > 0")
        .withColumn("deck", F.explode(chunk_starts))
        .repartition(shuffle_partitions(sources.sparkSession), "deck")
        .withColumn("ticket", F.explode(tickets))
        .groupBy(
            integer_divide(permuted_index, settings.blocks_per_shard).alias("shard"),
            "source_no",
        )
        .count()
    )


def _assign_slots(
    shard_counts: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Assign a source, ``epoch`` and ``block`` to each ``shard`` and ``slot``."""
    shard_window = Window.partitionBy("shard")
    preceding_window = shard_window.orderBy("source_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slot_ranges = with_running_aggregates(
        shard_counts, ["source_no"], ["shard"], sums=["count"]
    ).select(
        "*",
        coalesce_zero(F.sum("count").over(preceding_window)).alias("first_slot"),
        F.sum("count").over(shard_window).alias("slots"),
    )
    seed = F.lit(settings.seed)
    sample_index = F.col("count_before") + F.col("step")
    slot = permute_index(
        F.col("first_slot") + F.col("step"), F.col("slots"), F.xxhash64(seed, "shard")
    )
    # The partial block comes last in every epoch, so a partial epoch samples only full blocks.
    index = F.col("index")
    full_blocks = integer_divide("source_size", settings.block_tokens)
    block = F.when(
        index < full_blocks, permute_index(index, full_blocks, F.col("key"))
    ).otherwise(index)
    return (
        slot_ranges.join(
            F.broadcast(sources.select("source_no", "source_size", "blocks")),
            "source_no",
        )
        .repartition(
            shuffle_partitions(shard_counts.sparkSession), "shard", "source_no"
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
        .withColumns(
            {
                "epoch": integer_divide(sample_index, F.col("blocks")),
                "index": sample_index % F.col("blocks"),
            }
        )
        .withColumn("key", F.xxhash64(seed, "source_no", "epoch"))
        .select("shard", slot.alias("slot"), "source_no", "epoch", block.alias("block"))
    )
