"""Batch inference on image DataFrames with user-supplied models.

A model is any picklable callable. Large models should load their weights lazily, as :class:`OnnxModel` does,
so that only a path or broadcast handle is serialised with each task.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from importlib import import_module
from itertools import batched, chain, starmap
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.functions.logits import best_class, best_probability
from vitrine.models.shipping import BroadcastFile
from vitrine.operators import pixels
from vitrine.operators.arrow_maps import map_byte_matrices
from vitrine.operators.outlines import trace_outline
from vitrine.operators.pictures import PICTURE, is_intact


class Detection(NamedTuple):
    """A detected object's class, confidence, bounding box corners in pixels and optional image-sized mask."""

    class_id: int
    score: float
    box: tuple[float, float, float, float]
    mask: np.ndarray | None = None


# Maps a matrix with one row of bytes per image to a matrix with one row of logits per image.
BatchClassifier = Callable[[np.ndarray], np.ndarray]
# Maps a batch of same-sized images to one row of class scores per image.
PictureClassifier = Callable[[np.ndarray], np.ndarray]
# Maps a batch of same-sized images to the detections in each image.
Detector = Callable[[np.ndarray], Iterable[Iterable[Detection]]]

_MAX_BATCH_BYTES = 4 * 1024 * 1024


def _onnx_session(source: str | bytes) -> Any:
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    return onnxruntime.InferenceSession(source, options)


@dataclass
class OnnxModel:
    """A callable wrapper that maps an ONNX model's first input to its first output.

    ``file`` is a broadcast file or a path accessible to every executor. Each Python worker caches the inference
    session across tasks. For a path, the session is reloaded when the file changes.
    """

    file: BroadcastFile | str
    prepare: Callable[[np.ndarray], np.ndarray]

    def _session(self) -> Any:
        if not isinstance(self.file, str):
            return self.file.opened(_onnx_session)
        # This module is serialised with every task, so cache sessions on a module that stays imported in the worker.
        sessions = vars(import_module("onnxruntime")).setdefault(
            "_vitrine_sessions", {}
        )
        mtime_ns = os.stat(self.file).st_mtime_ns
        if self.file not in sessions or sessions[self.file][0] != mtime_ns:
            sessions[self.file] = mtime_ns, _onnx_session(self.file)
        return sessions[self.file][1]

    def outputs(
        self, inputs: np.ndarray, names: Sequence[str] = ()
    ) -> list[np.ndarray]:
        """Run inference once and return the named outputs, or all outputs if ``names`` is empty."""
        session = self._session()
        return session.run(
            list(names) or None, {session.get_inputs()[0].name: self.prepare(inputs)}
        )

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        return self.outputs(inputs)[0]


@dataclass
class OnnxDetector:
    """A detector for ONNX models that output a class, score, pixel box and optional mask per image and candidate."""

    model: OnnxModel
    outputs: Sequence[str] = ("classes", "scores", "boxes", "masks")
    min_score: float = 0.5

    def __call__(self, images: np.ndarray) -> Iterator[list[Detection]]:
        # Models often keep singleton dimensions, such as a mask's channel axis.
        shapes = [(), (), (4,), images.shape[1:3]]
        outputs = zip(self.model.outputs(images, self.outputs), shapes)
        for candidates in zip(
            *(tensor.reshape(len(images), -1, *shape) for tensor, shape in outputs),
            strict=True,
        ):
            yield [
                Detection(*fields)
                for fields in zip(*candidates, strict=True)
                if fields[1] > self.min_score
            ]


def as_batch_model(
    model: Callable[[np.ndarray], Any],
) -> Callable[[np.ndarray], list[Any]]:
    """Wrap a single-image classifier or detector so that it accepts batches."""
    return lambda images: [model(image) for image in images]


def _map_picture_batches(
    photos: DataFrame,
    func: Callable[[np.ndarray], Iterable[Sequence[Any]]],
    output_ddl: str,
) -> DataFrame:
    """Replace valid images with the ``output_ddl`` columns. ``func`` returns each image's rows in batch order."""
    passthrough = photos.drop(*PICTURE).schema
    output_schema = StructType.fromDDL(output_ddl)
    row_type = pa.struct(to_arrow_schema(output_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices_by_shape = defaultdict(list)
            for i, shape in enumerate(
                zip(
                    batch["height"].to_pylist(), batch["width"].to_pylist(), strict=True
                )
            ):
                indices_by_shape[shape].append(i)
            for (height, width), group_indices in indices_by_shape.items():
                for indices in batched(
                    group_indices, _MAX_BATCH_BYTES // (3 * height * width) + 1
                ):
                    images = np.stack(
                        [
                            pixels.to_array(height, width, batch["pixels"][i].as_py())
                            for i in indices
                        ]
                    )
                    results = list(func(images))
                    sources = batch.select(passthrough.names).take(
                        np.repeat(indices, [len(rows) for rows in results])
                    )
                    values = pa.array(chain.from_iterable(results), row_type).flatten()
                    yield pa.record_batch(
                        [*sources.columns, *values],
                        names=[*passthrough.names, *output_schema.names],
                    )

    return photos.where(is_intact()).mapInArrow(
        process_batches, StructType([*passthrough, *output_schema])
    )


def damaged_photos(photos: DataFrame) -> DataFrame:
    """Return the corrupt photos, which are excluded from inference."""
    return photos.where(~coalesce(is_intact(), lit(False)))


def classify_pictures(
    images: DataFrame, model: BatchClassifier, bytes_per_image: int
) -> DataFrame:
    """Replace ``data`` with the ``predicted`` class and its ``probability``, both null for data of the wrong length."""
    scored = map_byte_matrices(
        images, "data", bytes_per_image, model, "logits array<double>"
    )
    logits = col("logits")
    return scored.withColumns(
        {"predicted": best_class(logits), "probability": best_probability(logits)}
    ).drop("logits")


def score_attributes(
    photos: DataFrame, classifiers: Mapping[str, PictureClassifier]
) -> DataFrame:
    """Replace the image columns with one predicted class column per classifier, null for corrupt images."""

    def predict_batch(images: np.ndarray) -> list[list[tuple[int, ...]]]:
        predictions = (
            np.argmax(classify(images), axis=1).tolist()
            for classify in classifiers.values()
        )
        return [[classes] for classes in zip(*predictions, strict=True)]

    scored = _map_picture_batches(
        photos, predict_batch, ", ".join(f"`{name}` int" for name in classifiers)
    )
    return scored.unionByName(
        damaged_photos(photos).drop(*PICTURE), allowMissingColumns=True
    )


def detect_objects(photos: DataFrame, detector: Detector) -> DataFrame:
    """Run the detector on valid photos and return one row per object, using the detections table schema."""

    def to_row(index: int, det: Detection) -> tuple[Any, ...]:
        segmentation = (
            (None, None)
            if det.mask is None
            else (trace_outline(det.mask > 0.5), (det.mask > 0.5).tobytes())
        )
        return (
            index,
            int(det.class_id),
            float(det.score),
            *map(float, det.box),
            *segmentation,
        )

    def detect_batch(images: np.ndarray) -> list[list[tuple[Any, ...]]]:
        return [
            list(starmap(to_row, enumerate(detections)))
            for detections in detector(images)
        ]

    output_ddl = """
        det_idx int, class_id int, score double, x1 double, y1 double, x2 double, y2 double,
        outline array<struct<x int, y int>>, mask binary"""
    return _map_picture_batches(photos, detect_batch, output_ddl)
