"""Small deterministic placeholder models that the scoring jobs use when no trained model is supplied."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from vitrine.models.scoring import (
    BatchClassifier,
    Detection,
    Detector,
    PictureClassifier,
    as_batch_model,
)


def linear_picture_classifier(
    num_inputs: int = 3072, num_classes: int = 10
) -> BatchClassifier:
    """Build a linear classifier on bytes scaled to [-1, 1], with fixed weights that are multiples of 0.01.

    Sums are integer-valued and scaled only at the end, so floating-point error cannot break ties between logits.
    """
    weights = (
        np.outer(np.arange(1, num_inputs + 1), np.arange(1, num_classes + 1)) % 23 - 11
    ).astype(np.float64)
    return lambda matrix: (2 * (matrix @ weights) - 255 * weights.sum(axis=0)) / (
        255 * 100
    )


def quadrant_classifier(seed: int, num_classes: int) -> PictureClassifier:
    """Build a linear classifier on an image's twelve per-quadrant channel sums, centred on their mean."""
    weights = (
        np.outer(np.arange(12) + seed + 4, np.arange(num_classes) + seed) % 43 - 21
    )

    def classify(images: np.ndarray) -> np.ndarray:
        halves = (
            half.sum(axis=1, dtype=np.int64)
            for half in np.array_split(images, 2, axis=1)
        )
        sums = np.hstack(
            [
                quadrant.sum(axis=1)
                for half in halves
                for quadrant in np.array_split(half, 2, axis=1)
            ]
        )
        return (12 * sums - sums.sum(axis=1, keepdims=True)) @ weights

    return classify


def attribute_classifiers() -> dict[str, PictureClassifier]:
    """Return placeholder classifiers for garment category, detail and style."""
    return {
        "category": quadrant_classifier(1, 21),
        "detail": quadrant_classifier(2, 40),
        "style": quadrant_classifier(3, 10),
    }


def backdrop_detector(min_contrast: int = 32) -> Detector:
    """Build a background subtraction detector that estimates a uniform background colour from the image border.

    Each run of rows with foreground pixels is one object of class 0, scored by the fraction of its box that it fills.
    """

    def detect(image: np.ndarray) -> Iterator[Detection]:
        border = np.concatenate([image[0], image[-1], image[:, 0], image[:, -1]])
        foreground = (
            np.abs(image - np.median(border, axis=0).astype(np.int16)) >= min_contrast
        ).any(axis=2)
        for top, bottom in np.flatnonzero(
            np.diff(foreground.any(axis=1), prepend=False, append=False)
        ).reshape(-1, 2):
            mask = np.zeros_like(foreground)
            mask[top:bottom] = foreground[top:bottom]
            columns = np.flatnonzero(mask.any(axis=0))
            left, right = columns[0], columns[-1] + 1
            yield Detection(
                0, mask[top:bottom, left:right].mean(), (left, top, right, bottom), mask
            )

    return as_batch_model(detect)
