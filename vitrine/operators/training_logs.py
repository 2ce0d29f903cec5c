"""Training log metrics. Steps are aggregated into epochs or blocks before any per-run sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    transform,
    when,
)

from vitrine.functions.arrays import name_at_index
from vitrine.functions.logits import best_class, cross_entropy
from vitrine.functions.text import finite_or_null
from vitrine.functions.times import format_elapsed, micros_between

STEP_KEY = ("run_id", "epoch", "phase", "step")

# Losses that differ by less than this are treated as equal.
LOSS_TOLERANCE = 1e-9
# Maximum number of steps sorted in a single window partition.
_STEPS_PER_CHUNK = 4096


def score_samples(steps: DataFrame, num_classes: int = 10) -> DataFrame:
    """Return the ``predicted`` class and ``loss`` for each logged sample with a valid ``label`` and finite logits.

    Samples are scored before steps are deduplicated, to avoid shuffling logits.
    """
    valid_samples = expr(f"""filter(arrays_zip(labels, logits), sample ->
            sample.labels BETWEEN 0 AND {num_classes - 1} AND size(sample.logits) = {num_classes}
            AND forall(sample.logits, logit -> abs(logit) < float('inf')))""")

    def score_sample(sample: Column) -> Column:
        label, logits = sample["labels"], sample["logits"]
        return struct(
            label.alias("label"),
            best_class(logits).alias("predicted"),
            cross_entropy(logits, label).alias("loss"),
        )

    scored = steps.filter("labels IS NOT NULL AND logits IS NOT NULL").select(
        *STEP_KEY, transform(valid_samples, score_sample).alias("samples")
    )
    return (
        scored.distinct()
        .selectExpr("run_id", "epoch", "phase", "inline_outer(samples)")
        .filter("label IS NOT NULL")
    )


def summarize_epochs(samples: DataFrame) -> DataFrame:
    """Compute mean cross-entropy and accuracy per run, epoch and phase, weighting all samples equally."""
    return (
        samples.groupBy("run_id", "epoch", "phase")
        .agg(
            expr("count(*) AS samples"),
            expr("count_if(label = predicted) AS correct"),
            expr("avg(loss) AS loss"),
        )
        .selectExpr("*", "correct / samples AS accuracy")
    )


def track_best_epoch(epochs: DataFrame) -> DataFrame:
    """Return each epoch's ``accuracy`` and the running best, flagging each run's best epoch (earliest on ties)."""
    best_epoch_template = "max(struct(accuracy, -bigint(epoch) AS earliness)) OVER (PARTITION BY run_id ORDER BY epoch {frame})"
    return epochs.selectExpr(
        "run_id",
        "epoch",
        "accuracy",
        best_epoch_template.format(frame="") + " AS so_far",
        best_epoch_template.format(
            frame="ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        + " AS overall",
    ).selectExpr(
        "run_id",
        "epoch",
        "accuracy",
        "so_far.accuracy AS best_accuracy",
        "int(-so_far.earliness) AS best_epoch",
        "epoch = -overall.earliness AS chosen",
    )


def _get_logged_losses(steps: DataFrame, phase: str) -> DataFrame:
    phase_steps = steps.filter(col("phase") == phase)
    return phase_steps.select(
        "run_id",
        "epoch",
        "step",
        "batch_size",
        finite_or_null(col("loss")).alias("loss"),
    ).distinct()


def compute_validation_losses(steps: DataFrame) -> DataFrame:
    """Compute the mean of each epoch's finite validation losses, weighted by batch size."""
    losses = _get_logged_losses(steps, "valid").filter("loss IS NOT NULL")
    return losses.groupBy("run_id", "epoch").agg(
        expr("sum(loss * batch_size) / sum(batch_size) AS loss")
    )


def find_early_stops(
    losses: DataFrame, patience: int = 7, min_delta: float = 0.0
) -> DataFrame:
    """Find the early stopping epoch for each run.

    A run stops once ``patience`` consecutive epochs fail to beat the last improving epoch by ``min_delta``.
    The rule is sequential, but a running minimum resolves nearly every epoch. Only ambiguous epochs, whose losses
    drift upward within the tolerance, are evaluated sequentially from the last definite improvement.
    """
    margin = f"{LOSS_TOLERANCE - min_delta!r}D"
    run_window = "PARTITION BY run_id ORDER BY epoch"
    preceding_window = f"{run_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    candidates = (
        losses.selectExpr(
            "*",
            f"row_number() OVER ({run_window}) AS place",
            f"count(*) OVER ({run_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS epochs",
            f"lead(epoch, {patience}) OVER ({run_window}) AS deadline",
            f"coalesce(min(loss) OVER ({preceding_window}), double('inf')) AS lowest",
        )
        .filter(f"loss <= lowest + greatest({margin}, 0) * place")
        .selectExpr(
            "*", f"count_if(loss <= lowest + {margin}) OVER ({run_window}) AS stretch"
        )
    )
    improvements_sql = f"""aggregate(slice(doubtful, 2, size(doubtful)), slice(doubtful, 1, 1), (improving, next) ->
        if(next.loss <= element_at(improving, -1).loss + {margin}, array_append(improving, next), improving))"""
    improving_epochs = (
        candidates.groupBy("run_id", "epochs", "stretch")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, epoch, loss, deadline))) AS doubtful"
            )
        )
        .selectExpr("run_id", "epochs", f"inline({improvements_sql})")
    )
    return (
        improving_epochs.selectExpr(
            "*", f"lead(place) OVER ({run_window}) - place AS wait"
        )
        .filter(f"wait IS NULL OR wait > {patience}")
        .groupBy("run_id")
        .agg(expr("min(struct(place, epoch, loss, deadline, epochs)) AS best"))
        .selectExpr(
            "run_id",
            "best.deadline AS stop_epoch",
            "best.epoch AS best_epoch",
            "best.loss AS best_loss",
            f"int(greatest(best.epochs - best.place - {patience}, 0)) AS epochs_saved",
        )
    )


def compute_block_losses(steps: DataFrame, block_size: int = 2000) -> DataFrame:
    """Compute the mean training loss per block of steps.

    ``new_best`` flags a full block whose loss is lower than that of every earlier full block in its run.
    """
    blocks = (
        _get_logged_losses(steps, "train")
        .groupBy("run_id", "epoch", expr(f"int(floor(step / {block_size})) AS block"))
        .agg(expr("int(count(*)) AS steps"), expr("avg(loss) AS mean_loss"))
    )
    full_block_loss = when(col("steps") == block_size, col("mean_loss"))
    preceding_window = (
        Window.partitionBy("run_id")
        .orderBy("epoch", "block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_best = coalesce(
        F.min(full_block_loss).over(preceding_window) - full_block_loss
        > LOSS_TOLERANCE,
        full_block_loss.isNotNull(),
    )
    return blocks.withColumn("new_best", is_new_best)


def compute_step_durations(
    steps: DataFrame, chunk_size: int = _STEPS_PER_CHUNK
) -> DataFrame:
    """Compute each step's ``duration_us`` since the previous step and the time ``elapsed`` since its run started.

    Steps are sorted within chunks. Only each chunk's first and last timestamps enter the per-run window.
    """
    chunk_key = ["run_id", "epoch", "phase", "chunk"]
    chunked = steps.selectExpr(*STEP_KEY, "ts", f"step DIV {chunk_size} AS chunk")
    # "train" sorts before "valid", which matches the order of the phases within an epoch.
    run_window = Window.partitionBy("run_id").orderBy("epoch", "phase", "chunk")
    chunk_bounds = (
        chunked.groupBy(*chunk_key)
        .agg(
            min_by("ts", "step").alias("opening"), max_by("ts", "step").alias("closing")
        )
        .select(
            *chunk_key,
            lag("closing").over(run_window).alias("before"),
            first("opening").over(run_window).alias("start"),
        )
    )
    previous_ts = coalesce(
        lag("ts").over(Window.partitionBy(*chunk_key).orderBy("step")), "before"
    )
    return (
        chunked.distinct()
        .join(chunk_bounds.hint("merge"), chunk_key)
        .select(
            *STEP_KEY,
            micros_between(previous_ts, "ts").alias("duration_us"),
            format_elapsed(micros_between("start", "ts")).alias("elapsed"),
        )
    )


def compute_final_confusion_counts(steps: DataFrame) -> DataFrame:
    """Return each run's last validation ``epoch`` and its ``cells``: sample counts by label and predicted class."""
    cells = (
        score_samples(steps.filter("phase = 'valid'"))
        .groupBy("run_id", "epoch", "label", "predicted")
        .agg(count("*").alias("samples"))
    )
    final_cells = cells.selectExpr(
        "*", "rank() OVER (PARTITION BY run_id ORDER BY epoch DESC) AS age"
    ).filter("age = 1")
    return final_cells.groupBy("run_id", "epoch").agg(
        expr("collect_list(struct(label, predicted, samples)) AS cells")
    )


def compute_class_accuracy(
    cells: DataFrame, group_by: Sequence[str], class_names: Sequence[str]
) -> DataFrame:
    """Compute per-class accuracy as a percentage from ``label``, ``predicted`` and ``samples``.

    Each group also gets an ``all`` row with its overall accuracy, rounded down.
    """
    rollup_names = array(name_at_index(col("label"), class_names), lit("all"))
    return (
        cells.withColumn("class_name", explode(rollup_names))
        .groupBy(*group_by, "class_name")
        .agg(
            expr("sum(samples) AS samples"),
            expr("sum(if(label = predicted, samples, 0)) AS correct"),
        )
        .selectExpr(
            "*",
            "if(class_name = 'all', (100 * correct) DIV samples, 100 * correct / samples) AS percent",
        )
    )


def build_confusion_matrix(confusion_counts: DataFrame) -> DataFrame:
    """Expand each run's ``cells`` into a dense confusion matrix over observed classes, with row-normalized shares."""
    return (
        confusion_counts.selectExpr(
            "run_id", "cells", "array_union(cells.label, cells.predicted) AS classes"
        )
        .selectExpr("*", "explode_outer(classes) AS true_class")
        .selectExpr(
            "run_id",
            "classes",
            "true_class",
            "filter(cells, cell -> cell.label = true_class) AS line",
        )
        .selectExpr(
            "*",
            "aggregate(line.samples, 0L, (a, b) -> a + b) AS total",
            "map_from_arrays(line.predicted, line.samples) AS counts",
        )
        .selectExpr("*", "explode_outer(classes) AS predicted_class")
        .selectExpr(
            "run_id",
            "true_class",
            "predicted_class",
            "coalesce(counts[predicted_class], 0) AS samples",
            "total",
        )
        .selectExpr("* EXCEPT (total)", "try_divide(samples, total) AS share")
    )
