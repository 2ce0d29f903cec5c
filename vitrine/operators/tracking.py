"""Join frames to track lists and match detected faces to tracks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, transform

from vitrine.functions.faces import is_employee
from vitrine.functions.logits import best_class
from vitrine.operators.ranking import top_per_group
from vitrine.operators.timelines import asof_join

# Input image widths, in pixels, of the tracker and the face detector.
TRACK_CANVAS, FACE_CANVAS = 800, 480
# Two tracks are at the same depth if the bottom edges of their boxes are less than this many pixels apart.
LEVEL_GAP = 10


def deduplicate_frames(frames: DataFrame) -> DataFrame:
    """Deduplicate frames on ``frame_id`` alone, so face and pixel data are never compared."""
    return top_per_group(frames, ["frame_id"], ["frame_id"], 1).drop("rank")


def join_track_lists_asof(
    frames: DataFrame, track_lists: DataFrame, clock: str = "ts"
) -> DataFrame:
    """As-of join frames to track lists on ``ts`` or ``received``, adding ``msg_id``, ``tracks`` and ``lag_us``."""
    valid_track_lists = track_lists.filter("tracks IS NOT NULL").select(
        "camera_id", "msg_id", *dict.fromkeys([clock, "ts"]), "tracks"
    )
    return asof_join(
        frames, valid_track_lists, "camera_id", clock, "frame_id", "msg_id"
    ).selectExpr(
        *frames.columns,
        "snapshot.msg_id",
        "snapshot.tracks",
        "unix_micros(ts) - unix_micros(snapshot.ts) AS lag_us",
    )


def extract_face_features(frames: DataFrame) -> DataFrame:
    """Reduce each face to the features needed for matching and voting, to avoid shuffling logits."""

    def build_features(face: Column, position: Column) -> Column:
        return struct(
            face["x1"].alias("x1"),
            position.alias("face_pos"),
            F.abs(face["x2"] - face["x1"]).alias("width"),
            best_class(face["logits"]).alias("face_class"),
            is_employee(face).alias("emp"),
        )

    return frames.select(
        "frame_id",
        "camera_id",
        "ts",
        "received",
        transform("faces", build_features).alias("faces"),
    )


def match_faces(frames: DataFrame) -> DataFrame:
    """Match faces to tracks within each frame and return one row per matched track.

    ``frames`` must contain ``tracks`` and the ``faces`` produced by :func:`extract_face_features`.

    If faces outnumber tracks, each track is matched to the horizontally nearest face. Otherwise, if the two lowest
    boxes are at the same depth, tracks and faces are paired left to right. Failing that, boxes (lowest first) are
    paired with faces (widest first), and only the first pair is kept when there are fewer faces than tracks.
    """
    tracks_by_depth = "sort_array(transform(tracks, (track, at) -> struct(-bigint(track.bndbox[3]) AS depth, at AS at)))"
    tracks_by_x = "sort_array(transform(tracks, (track, at) -> struct(track.bndbox[0] AS x1, at AS at)))"
    faces_by_width = "sort_array(transform(faces, face -> struct(-face.width AS depth, face.face_pos AS at, face AS face)))"
    distance = f"abs({FACE_CANVAS}L * track.bndbox[0] - {TRACK_CANVAS}L * face.x1)"
    nearest_face = f"array_min(transform(faces, face -> struct({distance} AS distance, face AS face))).face"
    make_pair = "(track, face) -> struct(track.at AS track_pos, face AS face)"
    pairs = f"""CASE
        WHEN size(faces) > size(tracks)
            THEN transform(tracks, (track, at) -> struct(at AS track_pos, {nearest_face} AS face))
        WHEN get(by_depth, 1).depth - by_depth[0].depth < {LEVEL_GAP}
            THEN zip_with(slice({tracks_by_x}, 1, size(faces)), sort_array(faces), {make_pair})
        ELSE slice(zip_with(by_depth, {faces_by_width}.face, {make_pair}), 1, if(size(faces) = size(tracks), size(faces), 1))
        END"""
    frame_columns = ["frame_id", "camera_id", "ts", "received"]
    return (
        frames.filter("size(tracks) > 0 AND size(faces) > 0")
        .withColumn("by_depth", expr(tracks_by_depth))
        .selectExpr(*frame_columns, "tracks", f"inline({pairs})")
        .withColumn("track_id", expr("tracks[track_pos].id"))
        .select(
            *frame_columns,
            "track_pos",
            "track_id",
            "face.face_pos",
            "face.face_class",
            "face.emp",
        )
    )
