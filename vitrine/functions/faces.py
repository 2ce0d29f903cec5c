"""Attributes derived from face detections. A face is a struct of box coordinates, ``logits`` and ``staff_logits``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, shiftright, when

from vitrine.functions.geometry import Box

CANVAS_WIDTH, CANVAS_HEIGHT = 554, 728
FACE_PADDING = 10
# The body box extends this many face widths to each side and this many face heights below the chin.
BODY_WIDTHS, BODY_HEIGHTS = 1.5, 4
MIN_BODY_HEIGHT = 200


def class_age(face_class: Column) -> Column:
    """Return the lower bound of the age decade. Classes are ordered 0s female, 0s male, 10s female and so on."""
    return shiftright(face_class, 1) * 10


def class_gender(face_class: Column) -> Column:
    """Return ``F`` for even face classes and ``M`` otherwise."""
    return when(face_class % 2 == 0, "F").otherwise("M")


def face_box(face: Column) -> Box:
    """Return the padded crop box used as input to the age and gender classifier."""
    x1, y1, x2, y2 = Box.of(face)
    return Box(
        x1 - FACE_PADDING, y1 - FACE_PADDING, x2 + FACE_PADDING, y2 + FACE_PADDING
    ).clipped(CANVAS_WIDTH, CANVAS_HEIGHT)


def body_box(face: Column) -> Box:
    """Return the crop box below the face, used to detect a staff uniform."""
    box = Box.of(face)
    margin = (box.width * BODY_WIDTHS).cast("int")
    return Box(
        greatest(box.x1 - margin, lit(0)),
        box.y2,
        least(box.x2 + margin, lit(CANVAS_WIDTH)),
        least(box.y2 + box.height * BODY_HEIGHTS, lit(CANVAS_HEIGHT)),
    )


def is_body_visible(face: Column) -> Column:
    """Return whether enough of the body is in the frame to detect a uniform."""
    return body_box(face).height >= MIN_BODY_HEIGHT


def is_employee(face: Column) -> Column:
    """Return 1 if the body is visible and the staff logit exceeds the visitor logit, otherwise 0."""
    staff_logits = face["staff_logits"]
    return (is_body_visible(face) & (staff_logits[1] > staff_logits[0])).cast("int")
