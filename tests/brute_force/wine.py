"""Reference wine quality models, fitted on the raw rows with NumPy."""

import math
from fractions import Fraction

import numpy as np

COMPARISON_FEATURES = ("sulphates", "alcohol", "ph")


def samples(data, kind):
    return [row for row in data.rows("wine_samples") if row["kind"] == kind]


def complete(rows, features):
    return [
        row
        for row in rows
        if all(
            row[name] is not None and math.isfinite(row[name])
            for name in (*features, "quality")
        )
    ]


def train_test_split(data, kind, features):
    """Return the training and test sets, dropping incomplete rows after the split."""
    rows = samples(data, kind)
    test_size = round(Fraction(3 * len(rows), 10))
    return complete(rows[test_size:], features), complete(rows[:test_size], features)


def feature_matrix(rows, features):
    return np.array([[row[name] for name in features] for row in rows], float).reshape(
        len(rows), len(features)
    )


def labels(rows):
    return np.array([row["quality"] for row in rows], float)


class LeastSquaresModel:
    """Least-squares regression on standardised features, with an optional ridge penalty."""

    def __init__(self, rows, features, penalty=0.0):
        values = feature_matrix(rows, features)
        self.features = features
        self.mean = values.mean(axis=0)
        self.deviation = np.where(np.ptp(values, axis=0) > 0, values.std(axis=0), 0.0)
        self.intercept = labels(rows).mean()
        design = np.vstack(
            [self.scaled(rows), math.sqrt(penalty) * np.eye(len(features))]
        )
        self.weights = np.linalg.lstsq(
            design,
            np.pad(labels(rows) - self.intercept, (0, len(features))),
            rcond=1e-9,
        )[0]

    def scaled(self, rows):
        return (feature_matrix(rows, self.features) - self.mean) / np.where(
            self.deviation > 0, self.deviation, np.inf
        )

    def predict(self, rows):
        return self.scaled(rows) @ self.weights + self.intercept


def r_squared(rows, predictions):
    return (
        float(1 - np.mean((labels(rows) - predictions) ** 2) / labels(rows).var())
        if len(set(labels(rows))) > 1
        else None
    )


def fold_scores(data, kind, n_folds, penalty=0.0):
    """Return ``(size, R squared)`` per contiguous fold and the mean non-null score; too few samples give no folds."""
    rows = complete(samples(data, kind), COMPARISON_FEATURES)
    folds = (
        [list(fold) for fold in np.array_split(rows, n_folds)]
        if len(rows) >= n_folds
        else []
    )
    scores = []
    for fold in folds:
        train_rows = [row for other in folds if other is not fold for row in other]
        scores.append(
            (
                len(fold),
                r_squared(
                    fold,
                    LeastSquaresModel(train_rows, COMPARISON_FEATURES, penalty).predict(
                        fold
                    ),
                ),
            )
        )
    valid_scores = [score for _, score in scores if score is not None]
    return scores, sum(valid_scores) / len(valid_scores) if valid_scores else None


def least_absolute_error(rows):
    """Return the minimum MAE of a linear model, running iteratively reweighted least squares well past convergence."""
    design = np.column_stack(
        [np.ones(len(rows)), feature_matrix(rows, COMPARISON_FEATURES)]
    )
    target = labels(rows)
    errors = np.ones(len(rows))
    for _ in range(500):
        weights = np.maximum(errors, 1e-7) ** -0.5
        errors = np.abs(
            target
            - design @ np.linalg.lstsq(design * weights[:, None], target * weights)[0]
        )
    return errors.mean()
