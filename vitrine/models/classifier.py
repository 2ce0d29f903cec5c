"""An MLlib softmax classifier over precomputed feature arrays."""

from __future__ import annotations

import io
import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col

from vitrine.models.shipping import BroadcastFile
from vitrine.workspace import check_safe_to_overwrite, run_concurrently, write_file


def _with_feature_vector(samples: DataFrame) -> DataFrame:
    return samples.withColumn("features", array_to_vector(col("features")))


def fit_classifier(
    train: DataFrame,
    validation: DataFrame,
    n_classes: int,
    path: str,
    reg_params: Sequence[float] = (1.0, 0.1),
    max_iterations: int = 500,
) -> None:
    """Fit ``label`` on ``features`` for each of ``reg_params``, and save the model with the best validation accuracy.

    Ties go to the earliest entry in ``reg_params``. A warning is issued for any fit that reaches ``max_iterations``
    before converging.
    """
    check_safe_to_overwrite(train.sparkSession, path)
    train = train.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    )

    def fit_and_score(reg_param: float) -> tuple[int, LogisticRegressionModel]:
        model = LogisticRegression(
            family="multinomial", regParam=reg_param, maxIter=max_iterations, tol=1e-4
        ).fit(_with_feature_vector(train))
        if model.summary.totalIterations >= max_iterations:
            warnings.warn(
                f"the fit with penalty {reg_param} ended after {max_iterations} iterations",
                RuntimeWarning,
            )
        # A binary model's summary references the SparkSession, which cannot be serialised to executors.
        model._java_obj.setSummary(train.sparkSession._jvm.scala.Option.empty())
        return (
            model.transform(_with_feature_vector(validation))
            .filter("prediction = label")
            .count(),
            model,
        )

    candidates = run_concurrently(
        train.sparkSession,
        *(partial(fit_and_score, reg_param) for reg_param in reg_params),
    )
    max(candidates, key=lambda candidate: candidate[0])[1].write().overwrite().save(
        path
    )


def predict_classes(samples: DataFrame, path: str) -> DataFrame:
    """Replace ``features`` with the ``predicted`` class and its ``confidence``, using the model saved at ``path``."""
    passthrough_columns = [name for name in samples.columns if name != "features"]
    return (
        LogisticRegressionModel.load(path)
        .transform(_with_feature_vector(samples))
        .select(
            *passthrough_columns,
            col("prediction").cast("int").alias("predicted"),
            array_max(vector_to_array(col("probability"))).alias("confidence"),
        )
    )


def export_weights(spark: SparkSession, model_path: str, output_path: str) -> None:
    """Export the model at ``model_path`` as a NumPy archive of ``weights`` (one row per class) and ``intercepts``."""
    model = LogisticRegressionModel.load(model_path)
    archive = io.BytesIO()
    # If all samples belong to one class, its intercept is infinite.
    intercepts = np.nan_to_num(model.interceptVector.toArray())
    np.savez(archive, weights=model.coefficientMatrix.toArray(), intercepts=intercepts)
    write_file(spark, output_path, archive.getvalue())


@dataclass
class ExportedClassifier:
    """Computes logits from an :func:`export_weights` archive, using ``prepare`` to extract the features."""

    file: BroadcastFile
    prepare: Callable[[np.ndarray], np.ndarray]

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        arrays = self.file.opened(
            lambda content: dict(np.load(io.BytesIO(content), allow_pickle=False))
        )
        return self.prepare(inputs) @ arrays["weights"].T + arrays["intercepts"]
