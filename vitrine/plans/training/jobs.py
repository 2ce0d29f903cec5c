"""Jobs that analyse the step logs of training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import training_logs
from vitrine.operators.layout import ensure_parallelism
from vitrine.sources.tables import read_table
from vitrine.vocabulary import PICTURE_CLASSES


def _load_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_steps")


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-entropy and accuracy per run, epoch and phase from the logged model outputs."""
    return training_logs.summarize_epochs(
        training_logs.score_samples(ensure_parallelism(_load_steps(spark, data_dir)))
    )


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's best validation accuracy and flag the epoch whose weights should be kept."""
    return training_logs.track_best_epoch(
        epoch_metrics(spark, data_dir).filter("phase = 'valid'")
    )


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's early stopping point based on validation loss, with a patience of seven epochs."""
    return training_logs.find_early_stops(
        training_logs.compute_validation_losses(_load_steps(spark, data_dir))
    )


def block_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the training loss over blocks of 2,000 steps and flag each new minimum."""
    return training_logs.compute_block_losses(_load_steps(spark, data_dir))


def step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time between consecutive steps and the time elapsed in each run."""
    return training_logs.compute_step_durations(_load_steps(spark, data_dir))


def class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's final validation accuracy per true class and overall."""
    confusion_counts = training_logs.compute_final_confusion_counts(
        ensure_parallelism(_load_steps(spark, data_dir))
    ).selectExpr("run_id", "epoch", "inline(cells)")
    accuracy = training_logs.compute_class_accuracy(
        confusion_counts, ["run_id", "epoch"], PICTURE_CLASSES
    )
    return accuracy.select(
        "run_id", "class_name", "epoch", "samples", "correct", "percent"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix for each run's final validation pass."""
    return training_logs.build_confusion_matrix(
        training_logs.compute_final_confusion_counts(
            ensure_parallelism(_load_steps(spark, data_dir))
        )
    )
