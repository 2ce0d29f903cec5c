"""Tests for batch inference with ONNX model files."""

import os
import uuid

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from tests.support import DataSet, collect_rows
from vitrine.models.scoring import OnnxDetector, OnnxModel
from vitrine.models.shipping import BroadcastFile
from vitrine.plans.photos.jobs import detector_batch_inference
from vitrine.plans.pictures.jobs import image_batch_score


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([128 + value % 128]) + encode_varint(value // 128)
    )


def encode_message(*fields):
    """Encode (field number, value) pairs as a protobuf message. Values are integers or byte strings."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            encoded += (
                encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
            )
    return encoded


def make_negation_model():
    """Return a serialized ONNX model with the single operation ``y = -x``."""
    float_type = encode_message((1, encode_message((1, 1))))
    node = encode_message((1, b"x"), (2, b"y"), (4, b"Neg"))
    graph = encode_message(
        (1, node),
        (2, b"negate"),
        (11, encode_message((1, b"x"), (2, float_type))),
        (12, encode_message((1, b"y"), (2, float_type))),
    )
    return encode_message((1, 8), (7, graph), (8, encode_message((2, 13))))


@pytest.mark.parametrize("shipped", [False, True])
def test_onnx_model_replaces_default_classifier(spark, handmade, tmp_path, shipped):
    pytest.importorskip("onnxruntime")
    (tmp_path / "model.onnx").write_bytes(make_negation_model())
    model = OnnxModel(
        str(tmp_path / "model.onnx"),
        prepare=lambda matrix: matrix[:, :10].astype(np.float32),
    )
    if shipped:
        # Truncate the file after broadcasting it so tasks cannot load the model from its path.
        model.file = BroadcastFile(spark, model.file)
        (tmp_path / "model.onnx").write_bytes(b"")
    expected = {
        row["picture_id"]: (
            int(np.argmin(list(row["data"][:10])))
            if len(row["data"] or b"") == 3072
            else None
        )
        for row in handmade.rows("image_batches")
    }
    assert {
        row["picture_id"]: row["predicted"]
        for row in collect_rows(image_batch_score(spark, handmade.dir, model))
    } == expected


def test_broadcast_file_serializes_as_handle_and_loads_once_per_worker(spark, tmp_path):
    (tmp_path / "weights").write_bytes(bytes(3_000_000))
    with pytest.raises(ValueError, match="more than the 1000 allowed"):
        BroadcastFile(spark, str(tmp_path / "weights"), most_bytes=1000)
    broadcast_file = BroadcastFile(spark, (tmp_path / "weights").as_uri())

    def report_loads(batches):
        size, load_id = broadcast_file.opened(
            lambda content: (len(content), uuid.uuid4().hex)
        )
        for _ in batches:
            yield pa.record_batch(
                {"worker": [os.getpid()], "size": [size], "loading": [load_id]}
            )

    loads = set(
        spark.range(0, 48, 1, 48)
        .mapInArrow(report_loads, "worker bigint, size bigint, loading string")
        .collect()
    )
    assert len(loads) == len({load.worker for load in loads}) < 48 and {
        load.size for load in loads
    } == {3_000_000}
    assert len(cloudpickle.dumps(broadcast_file)) < 20_000


def make_detector_model():
    """Build a dummy detector for 4-pixel-wide images. Each colour channel's maxima define one candidate detection."""

    def make_node(output, op_type, attribute_name, *axes):
        attribute = encode_message(
            (1, attribute_name), *((8, axis) for axis in axes), (20, 7)
        )
        return 1, encode_message((1, b"x"), (2, output), (4, op_type), (5, attribute))

    float_type = encode_message((1, encode_message((1, 1))))
    graph = encode_message(
        make_node(b"masks", b"Transpose", b"perm", 0, 1, 2, 3),
        make_node(b"boxes", b"ReduceMax", b"axes", 2),
        make_node(b"scores", b"ReduceMean", b"axes", 2, 3),
        make_node(b"classes", b"ReduceMax", b"axes", 2, 3),
        (2, b"detect"),
        (11, encode_message((1, b"x"), (2, float_type))),
        *(
            (12, encode_message((1, name), (2, float_type)))
            for name in (b"masks", b"boxes", b"scores", b"classes")
        ),
    )
    return encode_message((1, 8), (7, graph), (8, encode_message((2, 13))))


def test_multi_output_model_works_as_detector(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    (tmp_path / "model.onnx").write_bytes(make_detector_model())
    model = OnnxModel(
        str(tmp_path / "model.onnx"),
        lambda batch: batch.transpose(0, 3, 1, 2).astype(np.float32),
    )
    photos = []
    for image_id in range(6):
        image = np.zeros((2, 4, 3), np.uint8)
        image[0, :, image_id % 3] = (0, 1, 3, 2) if image_id else 0
        photos.append(
            {"image_id": image_id, "height": 2, "width": 4, "pixels": image.tobytes()}
        )
    data = DataSet.create(tmp_path / "data", {"photos": photos})
    detections_df = detector_batch_inference(
        spark, data.dir, detector=OnnxDetector(model)
    ).drop("outline")
    mask = bytes([0, 1, 1, 1, 0, 0, 0, 0])
    assert sorted(detections_df.collect()) == [
        (image_id, 0, 3, 0.75, 0, 1, 3, 2, mask) for image_id in range(1, 6)
    ]
    assert cloudpickle.loads(cloudpickle.dumps(model))._session() is model._session()
