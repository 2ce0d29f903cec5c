"""Jobs that train, evaluate and apply wine quality models.

Jobs that use a saved model load it from their output folder, training and saving it first if it does not exist.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial, reduce
from itertools import chain
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from vitrine.functions.randomness import DEFAULT_SEED
from vitrine.models import linear
from vitrine.models.forest import fit_forest, predict_with_forest
from vitrine.models.metrics import grade, regression_metrics
from vitrine.models.robust import fit_least_absolute
from vitrine.models.selection import (
    Candidate,
    forest_stages,
    grid,
    least_squares_stages,
    select_model,
)
from vitrine.operators.forms import validate_measurements
from vitrine.operators.splits import (
    assign_contiguous_folds,
    positional_split,
    random_split,
)
from vitrine.plans.inputs import load_validated_samples
from vitrine.sources.sinks import (
    JSON_LINES,
    delimited,
    save_table,
    save_with_quarantine,
)
from vitrine.sources.tables import SCHEMAS, read_table, rows_to_dataframe
from vitrine.vocabulary import WINE_FEATURES
from vitrine.workspace import (
    check_safe_to_overwrite,
    is_committed,
    resolve_job_folder,
    materialize,
    run_concurrently,
)

LABEL = "quality"
HOLDOUT_FRACTION = 0.3
HOLDOUT_FORMAT = delimited(",")

# The three features used to compare model types.
COMPARISON_FEATURES = dict.fromkeys(WINE_FEATURES, ("sulphates", "alcohol", "ph"))
# Grid search values for C: the weight of the squared errors relative to half the squared L2 norm of the coefficients.
ERROR_WEIGHTS = (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)
CANDIDATE_MODELS = (
    *grid("least_squares", least_squares_stages),
    *grid("forest", forest_stages, max_depth=(2, 4, 8)),
)
SELECTION_SCHEMA = """
    kind string, candidate int, fold int, max_depth int, fold_rows bigint,
    r2 double, mean_r2 double, best boolean, test_r2 double"""


def _load_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all samples with a ``split`` column: the first 30 percent of each kind are ``test``, the rest ``train``."""
    samples = read_table(spark, data_dir, "wine_samples")
    return positional_split(
        samples, ["sample_id"], by=["kind"], test=HOLDOUT_FRACTION, valid=0
    ).drop("split_index")


def _collect_fold_moments(
    spark: SparkSession, data_dir: str, num_folds: int
) -> dict[str, list[linear.Moments]]:
    samples = linear.filter_complete_samples(
        read_table(spark, data_dir, "wine_samples"), COMPARISON_FEATURES, LABEL
    )
    return linear.collect_folds(
        assign_contiguous_folds(samples, ["sample_id"], num_folds, by=["kind"]),
        COMPARISON_FEATURES,
        LABEL,
    )


def _load_stored_models(
    spark: SparkSession, data_dir: str, folder: str
) -> dict[str, linear.LinearModel]:
    if not is_committed(spark, f"{folder}/model"):
        wine_model_train(spark, data_dir, folder)
    return linear.load_models(spark, f"{folder}/model")


def wine_model_train(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Hold out the first 30 percent of each kind, standardise the rest and fit a linear model of quality."""
    folder = resolve_job_folder(spark, "wine_model_train", out_dir)
    samples = _load_holdout_split(spark, data_dir)
    train_df = linear.filter_complete_samples(
        samples.filter("split = 'train'"), WINE_FEATURES, LABEL
    )
    models, _ = run_concurrently(
        spark,
        lambda: linear.fit_linear(train_df, WINE_FEATURES, LABEL),
        lambda: HOLDOUT_FORMAT.write_if_absent(
            samples.filter("split = 'test'").drop("split"), f"{folder}/holdout"
        ),
    )
    return linear.save_models(spark, models, f"{folder}/model")


def wine_holdout_evaluation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the saved model on the holdout set: correct predictions per grade, mean squared error and R squared."""
    folder = resolve_job_folder(spark, "wine_holdout_evaluation", out_dir)
    models = _load_stored_models(spark, data_dir, folder)
    holdout_df = HOLDOUT_FORMAT.read(
        spark, f"{folder}/holdout", SCHEMAS["wine_samples"]
    ).filter(col("kind").isin(*models))
    predictions = linear.filter_complete_samples(
        holdout_df, WINE_FEATURES, LABEL
    ).withColumn("prediction", linear.prediction(models))
    per_grade_df = predictions.selectExpr(
        "*", f"explode(array(string({LABEL}), 'all')) AS grade"
    )
    return regression_metrics(per_grade_df, ["kind", "grade"], LABEL).drop("mae")


def wine_form_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the measurements submitted through the wine form and grade each valid entry with the saved model."""
    folder = resolve_job_folder(spark, "wine_form_scoring", out_dir)
    models = _load_stored_models(spark, data_dir, folder)
    graded_df = (
        validate_measurements(
            read_table(spark, data_dir, "form_posts"), WINE_FEATURES, models
        )
        .select(
            "post_id",
            "kind",
            "error",
            when(col("error").isNull(), linear.prediction(models)).alias("prediction"),
        )
        .withColumn("grade", grade())
    )
    return save_with_quarantine(graded_df, f"{folder}/grades", col("error").isNotNull())


def wine_clean_model_train(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the quality model on cleaned samples, with a random train, validation and test split of exact sizes."""
    cleaned_df = load_validated_samples(spark, data_dir).filter("flaw IS NULL")
    samples = random_split(
        cleaned_df, "sample_id", by=["kind"], test=0.3, valid=0.1, seed=seed
    )
    models = linear.fit_linear(samples.filter("split = 'train'"), WINE_FEATURES, LABEL)
    predictions = samples.select(
        "sample_id",
        "kind",
        LABEL,
        "split",
        linear.prediction(models).alias("prediction"),
    )
    report = regression_metrics(
        predictions.filter("split != 'train'"), ["kind", "split"], LABEL
    )
    folder = resolve_job_folder(spark, "wine_clean_model_train", out_dir)
    run_concurrently(
        spark,
        lambda: linear.save_models(spark, models, f"{folder}/model"),
        lambda: JSON_LINES.write(report, f"{folder}/report"),
    )
    return predictions.withColumn("grade", grade().try_cast("int"))


def wine_gradient_descent(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the linear quality model by full-batch gradient descent and report its loss curve."""
    train_df = linear.filter_complete_samples(
        _load_holdout_split(spark, data_dir).filter("split = 'train'"),
        WINE_FEATURES,
        LABEL,
    )
    loss_curve, final_models = [], {}
    for kind, moments in linear.collect_moments(train_df, WINE_FEATURES, LABEL).items():
        for step, model in linear.gradient_descent(
            moments, steps=10_000, rate=0.0001, report_every=1000
        ):
            loss_curve.append(
                (
                    kind,
                    step,
                    model.mean_squared_error(moments),
                    model.intercept,
                    model.weight_norm,
                )
            )
            final_models[kind] = model
    linear.save_models(
        spark,
        final_models,
        f"{resolve_job_folder(spark, 'wine_gradient_descent', out_dir)}/model",
    )
    return rows_to_dataframe(
        spark,
        loss_curve,
        "kind string, step int, mse double, intercept double, weight_norm double",
    )


def wine_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a linear quality model's R squared over three contiguous folds."""
    rows = []
    for kind, folds in _collect_fold_moments(spark, data_dir, 3).items():
        scores, mean_score = linear.cross_validate(folds)
        rows += [
            (kind, i + 1, fold.rows, scores[i], mean_score)
            for i, fold in enumerate(folds)
        ]
    return rows_to_dataframe(
        spark,
        rows,
        "kind string, fold int, test_rows bigint, r2 double, mean_r2 double",
    )


def wine_grid_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune the L2 penalty of a linear quality model by five-fold cross-validation, and refit with the best value."""
    penalties = [1 / (2 * weight) for weight in ERROR_WEIGHTS]
    rows, best_models = [], {}
    for kind, folds in _collect_fold_moments(spark, data_dir, 5).items():
        scores, best_index = linear.search_penalties(folds, penalties)
        rows += [
            (kind, i + 1, weight, scores[i], i == best_index)
            for i, weight in enumerate(ERROR_WEIGHTS)
        ]
        best_models[kind] = linear.least_squares(
            linear.merge_moments(folds), penalties[best_index]
        )
    linear.save_models(
        spark,
        best_models,
        f"{resolve_job_folder(spark, 'wine_grid_search', out_dir)}/model",
    )
    return rows_to_dataframe(
        spark,
        rows,
        "kind string, candidate int, c double, mean_r2 double, best boolean",
    )


def wine_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the quality of the held-out samples with a random forest of 100 trees per kind."""
    folder = resolve_job_folder(spark, "wine_forest", out_dir)
    samples = linear.filter_complete_samples(
        _load_holdout_split(spark, data_dir), COMPARISON_FEATURES, LABEL
    )

    def fit_and_predict(kind: str, min_label: int, max_label: int) -> DataFrame:
        kind_samples = samples.filter(col("kind") == kind)
        path = f"{folder}/forest/{kind}"
        fit_forest(
            kind_samples.filter("split = 'train'"),
            "sample_id",
            COMPARISON_FEATURES[kind],
            LABEL,
            path,
        )
        # Floating-point error from summing the trees' means can push a prediction just outside the label range.
        clamp_sql = (
            f"least(greatest(prediction, {min_label}), {max_label}) AS prediction"
        )
        return predict_with_forest(
            kind_samples, COMPARISON_FEATURES[kind], path
        ).selectExpr("sample_id", "kind", LABEL, "split", clamp_sql)

    label_ranges = (
        samples.filter("split = 'train'")
        .groupBy("kind")
        .agg(F.min(LABEL), F.max(LABEL))
        .collect()
    )
    empty_df = rows_to_dataframe(
        spark,
        [],
        f"sample_id bigint, kind string, {LABEL} int, split string, prediction double",
    )
    predictions = reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(fit_and_predict, *row) for row in label_ranges)
        ),
        empty_df,
    )
    JSON_LINES.write(
        regression_metrics(predictions, ["kind", "split"], LABEL), f"{folder}/report"
    )
    return (
        predictions.filter("split = 'test'")
        .drop("split")
        .withColumn("grade", grade().cast("int"))
    )


def wine_model_selection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    candidates: Sequence[Candidate] = CANDIDATE_MODELS,
    folds: int = 5,
) -> DataFrame:
    """Cross-validate random forests against the linear model per kind, then refit, save and test the best model."""
    folder = resolve_job_folder(spark, "wine_model_selection", out_dir)
    samples = linear.filter_complete_samples(
        _load_holdout_split(spark, data_dir), COMPARISON_FEATURES, LABEL
    )
    folds_df = assign_contiguous_folds(
        samples.filter("split = 'train'"), ["sample_id"], folds, by=["kind"]
    )

    def evaluate_candidates(kind: str) -> list[tuple[Any, ...]]:
        kind_filter = col("kind") == kind
        path = f"{folder}/winner/{kind}"
        selection = select_model(
            folds_df.filter(kind_filter),
            "sample_id",
            COMPARISON_FEATURES[kind],
            LABEL,
            candidates,
            folds,
        )
        check_safe_to_overwrite(spark, path)
        selection.model.write().overwrite().save(path)
        best_candidate = candidates[selection.best]
        predictions = PipelineModel.load(path).transform(samples.filter(kind_filter))
        report = regression_metrics(predictions, ["split"], LABEL).withColumns(
            {
                "model": lit(best_candidate.name),
                "settings": lit(json.dumps(best_candidate.settings, default=str)),
            }
        )
        saved_report = save_table(
            report, f"{folder}/report/kind={kind}", file_format=JSON_LINES
        )
        test_scores = {
            selection.best: dict(saved_report.select("split", "r2").collect()).get(
                "test"
            )
        }
        return [
            (
                kind,
                i + 1,
                fold,
                candidate.settings.get("max_depth"),
                *fold_metrics,
                selection.means[i],
                i in test_scores,
                test_scores.get(i),
            )
            for i, candidate in enumerate(candidates)
            for fold, fold_metrics in enumerate(
                zip(selection.fold_rows, selection.scores[i], strict=True), 1
            )
        ]

    kinds = [row.kind for row in folds_df.select("kind").distinct().collect()]
    results = run_concurrently(
        spark, *(partial(evaluate_candidates, kind) for kind in kinds)
    )
    return rows_to_dataframe(spark, chain.from_iterable(results), SELECTION_SCHEMA)


def wine_robust_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear quality model by least absolute deviations, which is robust to outliers."""
    samples = materialize(
        linear.filter_complete_samples(
            _load_holdout_split(spark, data_dir), COMPARISON_FEATURES, LABEL
        )
    )
    models = fit_least_absolute(
        samples.filter("split = 'train'"), COMPARISON_FEATURES, LABEL
    )
    coefficients = rows_to_dataframe(
        spark,
        [
            (kind, model.offset, *model.slopes.tolist())
            for kind, model in models.items()
        ],
        "kind string, intercept double, w_sulphates double, w_alcohol double, w_ph double",
    )
    metrics = (
        regression_metrics(
            samples.withColumn("prediction", linear.prediction(models)),
            ["kind", "split"],
            LABEL,
        )
        .groupBy("kind")
        .agg(
            expr("sum(if(split = 'train', samples, 0)) AS train_rows"),
            expr("sum(if(split = 'test', samples, 0)) AS test_rows"),
            expr("max(if(split = 'train', mae, NULL)) AS train_mae"),
            expr("max(if(split = 'test', r2, NULL)) AS test_r2"),
        )
    )
    return metrics.join(coefficients, "kind").select(
        "kind",
        "train_rows",
        "test_rows",
        *coefficients.columns[1:],
        "train_mae",
        "test_r2",
    )
