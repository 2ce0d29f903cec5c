"""Mix sources to target weights, interleaved so that any contiguous range approximates those weights.

Each source's documents are shuffled and concatenated once per epoch, and the stream is split into blocks with a fixed
word count. The mix has one slot per output block. Slot ``i`` is assigned to the source whose interval of the
cumulative target distribution contains ``frac(i * golden ratio)``, and a source's ``n``-th slot holds its ``n``-th
block. Only scheduled blocks are sampled, so the schedule alone keeps each source within a few blocks of its target.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from vitrine.llm.frames import (
    arrow_udf_columns,
    lookup,
    map_batches,
    checkpoint,
    checkpoint_with_metrics,
    utf8,
)
from vitrine.llm.texts import count_words
from vitrine.operators.layout import fingerprint, salted_join
from vitrine.operators.ranking import number_rows, running_total
from vitrine.sources.tables import rows_to_dataframe

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# The fractional part of the golden ratio, in units of 2 ** -64.
_GOLDEN_STEP = np.uint64(0x9E3779B97F4A7C15)
_SLOTS_PER_TASK = 2_000_000
_SLOT_LIMIT_FLOOR = 1 << 17


class MixSettings(NamedTuple):
    """Size and sampling settings for a mix."""

    volume: float = 1.5
    """Target word count of the mix, as a multiple of the corpus word count."""
    max_epochs: int = 2
    block_words: int = 2048
    """Maximum block size in words. The size is reduced until the smallest target spans ``source_blocks`` blocks."""
    source_blocks: int = 1024
    slots_per_document: int = 16
    """Slot budget that sets a minimum block size for large corpora. A target below one block may then get no slot."""
    seed: int = 0
    max_sources: int = 100_000
    """Maximum number of sources allowed, since they are planned in driver memory."""


class Mix(NamedTuple):
    """Metadata describing a mix, without the document text."""

    documents: DataFrame
    """One record per input row: its ``row`` id, ``doc_id``, ``size``, ``source``, ``source_size``, ``target``, and a
    ``key`` shared by rows with the same id, source and text."""
    pieces: DataFrame
    """The sampled spans: ``words`` words starting at ``first_word`` of a ``row``, at ``offset`` in a ``slot``."""
    block_words: int

    def taken(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled from each across all epochs."""
        word_counts = self.pieces.groupBy("row").agg(F.sum("words").alias("taken"))
        return self.documents.join(word_counts, "row", "left").fillna({"taken": 0})

    def in_order(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs``, the original input, in mix order, once for each time they are sampled.

        Texts are never truncated: a document that crosses its source's target is included if at least half is sampled.
        Rows are deduplicated by id, source and text, and a salted join spreads their occurrences across tasks.
        """
        occurrences = checkpoint(
            self.pieces.groupBy("row", "epoch", "key", "size")
            .agg(
                F.sum("words").alias("words"),
                min_by(struct("slot", "offset"), "first_word").alias("place"),
            )
            .filter("2 * words >= size")
            .select("row", "key", "place")
        )
        keyed_docs = docs.select(_row_key().alias("key"), struct("*").alias("document"))
        duplicate_keys = lookup(
            self.documents.groupBy("key").count().filter("count > 1").select("key")
        )
        representatives = keyed_docs.join(
            duplicate_keys, "key", "left_semi"
        ).dropDuplicates(["key"])
        deduplicated = keyed_docs.join(duplicate_keys, "key", "left_anti").unionByName(
            representatives
        )
        return (
            salted_join(deduplicated, occurrences, ["key"], "row")
            .orderBy("place")
            .select("document.*")
        )


def repeating_weights(*pattern: float) -> Weights:
    """Return weights that cycle through ``pattern`` over the sources, sorted by code point with nulls last."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def source_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_epochs: int
) -> list[float]:
    """Allocate ``volume * sum(sizes)`` by weight, capping each at ``max_epochs * size`` and redistributing the rest."""
    exact_weights = [Fraction(weight) for weight in weights]
    budget = Fraction(volume) * sum(sizes)
    remaining_weight = sum(exact_weights)
    targets = [0.0] * len(sizes)
    for index in sorted(
        (i for i, weight in enumerate(exact_weights) if weight),
        key=lambda i: sizes[i] / exact_weights[i],
    ):
        target = min(
            budget * exact_weights[index] / remaining_weight, max_epochs * sizes[index]
        )
        targets[index], budget, remaining_weight = (
            float(target),
            budget - target,
            remaining_weight - exact_weights[index],
        )
    return targets


def source_schedule(spark: SparkSession, blocks: Sequence[float]) -> DataFrame:
    """Assign one ``slot`` per requested block to a ``source_index``, with its rank within that source as ``block``.

    In any contiguous range of slots, a source's deviation from its expected count is logarithmic in the range's length.
    """
    n_slots = math.ceil(round(sum(blocks), 6))
    bounds = np.cumsum(blocks)[:-1] / (sum(blocks) or 1)

    def assign_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        for batch in batches:
            slots = batch["id"].to_numpy()
            points = (slots.astype(np.uint64) * _GOLDEN_STEP >> np.uint64(11)) / 2**53
            yield [slots, np.searchsorted(bounds, points, "right")]

    slots = spark.range(0, n_slots, 1, n_slots // _SLOTS_PER_TASK + 1)
    ranked = number_rows(
        map_batches(slots, assign_sources, "slot bigint, source_index int"),
        ["slot"],
        ["source_index"],
    )
    return ranked.selectExpr("slot", "source_index", "position AS block")


def _row_key() -> Column:
    return fingerprint(to_json(struct("doc_id", "source")), utf8())


def _choose_block_size(
    targets: Sequence[float], documents: int, settings: MixSettings
) -> int:
    preferred_size = min(filter(None, targets), default=0) // settings.source_blocks
    min_size = math.ceil(
        sum(targets) / max(_SLOT_LIMIT_FLOOR, settings.slots_per_document * documents)
    )
    return int(min(settings.block_words, max(preferred_size, min_size, 1)))


def _plan_sources(
    doc_sizes: DataFrame, weights: Weights, settings: MixSettings
) -> tuple[DataFrame, list[float]]:
    """Return a DataFrame of per-source sizes and targets, and the list of targets ordered by ``source_index``."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size"))
    source_rows = totals.orderBy(asc_nulls_last("source")).take(
        settings.max_sources + 1
    )
    if len(source_rows) > settings.max_sources:
        raise ValueError(
            f"more than {settings.max_sources} sources: merge some, or raise max_sources"
        )
    sources = [source for source, _ in source_rows]
    sizes = [size for _, size in source_rows]
    weight_map = weights(sources) if callable(weights) else weights
    if not all(0 <= weight < math.inf for weight in weight_map.values()):
        raise ValueError("weights must be finite and not negative")
    targets = source_targets(
        sizes,
        [weight_map.get(name, 0) for name in sources],
        settings.volume,
        settings.max_epochs,
    )
    rows = zip(range(len(source_rows)), sources, sizes, targets, strict=True)
    schema = "source_index int, planned string, source_size bigint, target double"
    return rows_to_dataframe(doc_sizes.sparkSession, rows, schema), targets


def mix_sources(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> Mix:
    """Sample a mix in which each ``source`` is within a few blocks of its target word count.

    ``weights`` maps sources to weights, or is a function that builds such a mapping from the sorted sources. Missing
    sources get weight 0, and null is treated as a regular source. A document's size is its word count, so null or empty
    texts have size 0 and are never sampled, while long texts span multiple blocks. Each row is a separate document,
    including duplicates and rows with a null ``doc_id``. Slots past a source's last epoch stay empty. Empty input
    produces an empty mix. Other columns are ignored. The result is deterministic for the same input rows.
    """
    word_count = arrow_udf_columns(
        lambda texts: [count_words(texts)], [utf8()], "size bigint"
    )
    doc_sizes = docs.select("doc_id", "source", _row_key().alias("key"), word_count)
    doc_sizes, metrics = checkpoint_with_metrics(
        doc_sizes.withColumn("row", monotonically_increasing_id()), rows=count("*")
    )
    plan, targets = _plan_sources(doc_sizes, weights, settings)
    documents = doc_sizes.join(
        broadcast(plan), col("source").eqNullSafe(col("planned"))
    )

    doc_epochs = (
        documents.filter("size > 0 AND target > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(settings.max_epochs - 1))))
        .withColumn("draw", xxhash64(lit(settings.seed), "epoch", "key"))
        .select("row", "key", "size", "source_index", "epoch", "draw")
    )
    block_size = _choose_block_size(targets, metrics["rows"], settings)
    pieces = (
        running_total(
            doc_epochs, "size", ["epoch", "draw", "key", "row"], ["source_index"]
        )
        .withColumn(
            "block",
            expr(
                f"explode(sequence(before div {block_size}, (before + size - 1) div {block_size}))"
            ),
        )
        .withColumn("start", expr(f"greatest(before, block * {block_size})"))
        .join(
            source_schedule(
                docs.sparkSession, [target / block_size for target in targets]
            ),
            ["source_index", "block"],
        )
        .selectExpr(
            "row",
            "key",
            "size",
            "epoch",
            "start - before AS first_word",
            f"least(before + size, (block + 1) * {block_size}) - start AS words",
            "slot",
            f"start % {block_size} AS offset",
        )
    )
    return Mix(
        documents.select(
            "row", "key", "doc_id", "source", "size", "source_size", "target"
        ),
        pieces,
        block_size,
    )
