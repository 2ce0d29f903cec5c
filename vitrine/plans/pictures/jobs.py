"""Jobs that process batches of small labelled images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, md5

from vitrine.functions.arrays import name_at_index, one_hot
from vitrine.functions.randomness import DEFAULT_SEED
from vitrine.models import classifier, scoring, stand_ins
from vitrine.models.shipping import BroadcastFile
from vitrine.operators import tensors
from vitrine.operators.layout import ensure_parallelism, widen
from vitrine.operators.splits import assign_batches
from vitrine.operators.training_logs import compute_class_accuracy
from vitrine.sources.sinks import JSON_LINES, PARQUET, PICTURE_PARQUET, save_table
from vitrine.sources.tables import read_table, rows_to_dataframe
from vitrine.vocabulary import PICTURE_CLASSES
from vitrine.workspace import (
    exists,
    resolve_job_folder,
    materialize_with_metrics,
    run_concurrently,
)

PREDICTION_SCHEMA = (
    "picture_id bigint, split string, label int, predicted int, confidence double"
)
CLASSIFICATION_SCHEMA = "image_id bigint, collection string, predicted int, class_name string, probability double"


def image_split_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the images into test, validation and training sets and write them partitioned by split and class."""
    pictures = read_table(spark, data_dir, "image_batches")
    with_splits = tensors.with_pictures(
        tensors.split_pictures(pictures), pictures
    ).withColumn("class_name", name_at_index(col("label"), PICTURE_CLASSES))
    interleaved = tensors.interleave_channels(
        with_splits.hint("rebalance", "split", "class_name")
    ).withColumn("digest", md5("pixels"))
    folder = resolve_job_folder(spark, "image_split_export", out_dir)
    dataset, _ = run_concurrently(
        spark,
        lambda: save_table(
            interleaved, f"{folder}/dataset", ["split", "class_name"], PICTURE_PARQUET
        ),
        lambda: PARQUET.write(
            pictures.filter(~tensors.is_valid_picture()), f"{folder}/quarantine"
        ),
    )
    JSON_LINES.write(
        dataset.groupBy("split", "class_name").agg(count("*").alias("pictures")),
        f"{folder}/report",
    )
    return dataset.select("picture_id", "split", "class_name", "split_index", "digest")


def image_tensors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the images to normalised channels-last tensors with one-hot labels."""
    valid_pictures = ensure_parallelism(
        read_table(spark, data_dir, "image_batches")
        .filter(tensors.is_valid_picture())
        .drop("filename")
    )
    labelled_tensors = tensors.to_tensors(valid_pictures).select(
        "picture_id",
        "tensor",
        one_hot(col("label"), len(PICTURE_CLASSES)).alias("one_hot"),
    )
    return save_table(
        labelled_tensors,
        f"{resolve_job_folder(spark, 'image_tensors', out_dir)}/tensors",
    )


def image_epoch_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Prepare one epoch: shuffle the training images into batches of 16 and apply random flips."""
    pictures = read_table(spark, data_dir, "image_batches")
    train_ids = (
        tensors.split_pictures(pictures).filter("split = 'train'").select("picture_id")
    )
    batched = tensors.with_pictures(
        assign_batches(train_ids, "picture_id", size=16, seed=seed), pictures
    )
    augmented = tensors.apply_random_flips(
        widen(batched, "batch").sortWithinPartitions("position"), seed
    ).withColumn("digest", md5("data"))
    saved = save_table(
        augmented,
        f"{resolve_job_folder(spark, 'image_epoch_batches', out_dir)}/batches",
    )
    return saved.select(
        "picture_id", "label", "position", "batch", "flip_h", "flip_v", "digest"
    )


def image_classifier_train(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a ten-class classifier on the training split and score the validation and test splits."""
    pictures = read_table(spark, data_dir, "image_batches")
    with_splits = tensors.with_pictures(
        tensors.split_pictures(pictures), pictures
    ).select("picture_id", "split", "label", "data")
    samples, metrics = materialize_with_metrics(
        tensors.extract_pooled_features(with_splits),
        train=expr("count_if(split = 'train')"),
    )
    if not metrics["train"]:
        return rows_to_dataframe(spark, [], PREDICTION_SCHEMA)

    folder = resolve_job_folder(spark, "image_classifier_train", out_dir)
    classifier.fit_classifier(
        samples.filter("split = 'train'"),
        samples.filter("split = 'valid'"),
        len(PICTURE_CLASSES),
        f"{folder}/model",
    )
    predictions = save_table(
        classifier.predict_classes(
            samples.filter("split != 'train'"), f"{folder}/model"
        ),
        f"{folder}/predictions",
    )
    JSON_LINES.write(
        compute_class_accuracy(
            predictions.withColumn("samples", lit(1)), ["split"], PICTURE_CLASSES
        ),
        f"{folder}/report",
    )
    return predictions


def image_batch_score(
    spark: SparkSession, data_dir: str, model: scoring.BatchClassifier | None = None
) -> DataFrame:
    """Score every image with a pretrained classifier."""
    pictures = ensure_parallelism(
        read_table(spark, data_dir, "image_batches").select("picture_id", "data")
    )
    scored = scoring.classify_pictures(
        pictures, model or stand_ins.linear_picture_classifier(), tensors.PICTURE_BYTES
    )
    return scored.select(
        "picture_id",
        "predicted",
        name_at_index(col("predicted"), PICTURE_CLASSES).alias("class_name"),
        "probability",
    )


def photo_classification(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    weights_file: str | None = None,
) -> DataFrame:
    """Broadcast the model weights and classify each photo. Train a model first if ``weights_file`` is not given."""
    if weights_file is None:
        folder = resolve_job_folder(spark, "photo_classification", out_dir)
        image_classifier_train(spark, data_dir, folder)
        if not exists(spark, f"{folder}/model"):
            return rows_to_dataframe(spark, [], CLASSIFICATION_SCHEMA)
        weights_file = f"{folder}/weights.npz"
        classifier.export_weights(spark, f"{folder}/model", weights_file)
    model = classifier.ExportedClassifier(
        BroadcastFile(spark, weights_file), tensors.pool_planes
    )
    photos = tensors.downsample_photos(
        ensure_parallelism(read_table(spark, data_dir, "photos").drop("stem"))
    )
    class_name = name_at_index(col("predicted"), PICTURE_CLASSES).alias("class_name")
    scored = scoring.classify_pictures(photos, model, tensors.PICTURE_BYTES)
    return scored.select(
        "image_id", "collection", "predicted", class_name, "probability"
    )
