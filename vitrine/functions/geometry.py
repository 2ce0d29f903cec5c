"""Column expressions for bounding boxes and polygons."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)


class Box(NamedTuple):
    """An axis-aligned bounding box defined by four coordinate expressions."""

    x1: Column
    y1: Column
    x2: Column
    y2: Column

    @classmethod
    def of(cls, source: Column | None = None) -> Box:
        """Build a box from the fields of the ``source`` struct, or from top-level columns if it is omitted."""
        return cls(
            *(col(name) if source is None else source[name] for name in cls._fields)
        )

    @classmethod
    def from_centre(cls, cx: Column, cy: Column, w: Column, h: Column) -> Box:
        """Build a box from its centre, width and height."""
        return cls(cx - w / 2, cy - h / 2, cx + w / 2, cy + h / 2)

    @property
    def width(self) -> Column:
        return self.x2 - self.x1

    @property
    def height(self) -> Column:
        return self.y2 - self.y1

    @property
    def area(self) -> Column:
        """The box area, or zero for an empty or inverted box."""
        return greatest(self.width, lit(0)) * greatest(self.height, lit(0))

    @property
    def centre(self) -> tuple[Column, Column]:
        return (self.x1 + self.x2) / 2, (self.y1 + self.y2) / 2

    def truncated(self) -> Box:
        """Truncate the coordinates toward zero to integer pixels."""
        return Box(*(coord.cast("int") for coord in self))

    def scaled(self, width: Column, height: Column) -> Box:
        """Scale normalised coordinates to pixels for an image of the given size."""
        return Box(self.x1 * width, self.y1 * height, self.x2 * width, self.y2 * height)

    def clipped(self, width: Column | int, height: Column | int) -> Box:
        """Clip the box to a canvas of the given size."""
        return self.intersection(Box(lit(0), lit(0), lit(width), lit(height)))

    def intersection(self, other: Box) -> Box:
        """Return the intersection of the two boxes, which is inverted if they are disjoint."""
        return Box(
            greatest(self.x1, other.x1),
            greatest(self.y1, other.y1),
            least(self.x2, other.x2),
            least(self.y2, other.y2),
        )

    def overlap(self, other: Box) -> Column:
        """Return the intersection over union (IoU), or zero if the boxes do not overlap."""
        inter_area = self.intersection(other).area
        return when(
            inter_area > 0, try_divide(inter_area, self.area + other.area - inter_area)
        ).otherwise(0.0)

    def centre_form(self, width: Column, height: Column) -> dict[str, Column]:
        """Return ``cx``, ``cy``, ``w`` and ``h`` normalised by the given image size."""
        cx, cy = self.centre
        return {
            "cx": try_divide(cx, width),
            "cy": try_divide(cy, height),
            "w": try_divide(self.width, width),
            "h": try_divide(self.height, height),
        }


def polygon_area(points: Column) -> Column:
    """Compute the area of polygon ``x1, y1, x2, y2, ...`` with the shoelace formula; zero for under three vertices."""
    size = F.size(points)

    def add_edge(acc: Column, index: Column) -> Column:
        next_index = (index + 2) % size
        forward_term = points[index].cast("long") * points[next_index + 1]
        return acc + (
            forward_term - points[next_index].cast("long") * points[index + 1]
        )

    twice_signed_area = aggregate(
        sequence(lit(0), size - 2, lit(2)), lit(0.0), add_edge
    )
    return when(size >= 6, F.abs(twice_signed_area) / 2).otherwise(0.0)
