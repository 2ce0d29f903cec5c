"""Reference implementations of the camera jobs, processing frames, track lists and votes sequentially."""

import statistics
from collections import Counter, defaultdict
from fractions import Fraction

from tests.brute_force.text import parse_json
from tests.support import to_micros


def track_lists(data):
    """Yield the valid messages from the track topic with their parsed ``tracks``."""

    def is_valid_track(entry):
        box = entry.get("bndbox") if isinstance(entry, dict) else None
        return (
            isinstance(box, list)
            and len(box) == 4
            and all(type(value) is int for value in (entry.get("id"), *box))
        )

    for message in data.rows("broker_messages"):
        tracks = parse_json(message["payload"], list)
        if (
            message["topic"] == "face_inquiry"
            and tracks is not None
            and all(map(is_valid_track, tracks))
        ):
            yield {**message, "tracks": tracks}


def tracked_frames(data, time_col):
    """As-of join each frame to its camera's latest track list, in ``time_col`` order."""
    events = [(row[time_col], 0, row["msg_id"], row) for row in data.once(track_lists)]
    events += [
        (row[time_col], 1, row["frame_id"], row) for row in data.rows("camera_frames")
    ]
    latest_by_camera = {}
    for _, is_frame, _, row in sorted(events, key=lambda event: event[:3]):
        if not is_frame:
            latest_by_camera[row["camera_id"]] = row
        elif message := latest_by_camera.get(row["camera_id"]):
            yield {
                **row,
                "msg_id": message["msg_id"],
                "tracks": message["tracks"],
                "lag_us": to_micros(row["ts"] - message["ts"]),
            }


def match_tracks_to_faces(boxes, faces):
    """Return matched ``(track index, face index)`` pairs."""
    track_indices = range(len(boxes))
    face_indices = range(len(faces))
    if len(faces) > len(boxes):
        distances = {
            (t, f): abs(Fraction(boxes[t][0], 800) - Fraction(faces[f]["x1"], 480))
            for t in track_indices
            for f in face_indices
        }
        return [
            (t, min((distances[t, f], faces[f]["x1"], f) for f in face_indices)[2])
            for t in track_indices
        ]
    by_bottom_edge = sorted(track_indices, key=lambda t: -boxes[t][3])
    if (
        len(boxes) > 1
        and boxes[by_bottom_edge[0]][3] - boxes[by_bottom_edge[1]][3] < 10
    ):
        return list(
            zip(
                sorted(track_indices, key=lambda t: boxes[t][0]),
                sorted(face_indices, key=lambda f: faces[f]["x1"]),
            )
        )
    pairs = list(
        zip(
            by_bottom_edge,
            sorted(face_indices, key=lambda f: -abs(faces[f]["x2"] - faces[f]["x1"])),
        )
    )
    return pairs if len(faces) == len(boxes) else pairs[:1]


def votes(data, time_col):
    for frame in tracked_frames(data, time_col):
        for track_pos, face_pos in sorted(
            match_tracks_to_faces(
                [track["bndbox"] for track in frame["tracks"]], frame["faces"] or []
            )
        ):
            face = frame["faces"][face_pos]
            predicted_class = face["logits"].index(max(face["logits"]))
            body_height = (
                min(face["y2"] + 4 * (face["y2"] - face["y1"]), 728) - face["y2"]
            )
            key = {
                "frame_id": frame["frame_id"],
                "track_pos": track_pos,
                "camera_id": frame["camera_id"],
                "track_id": frame["tracks"][track_pos]["id"],
            }
            is_employee = int(
                body_height >= 200 and face["staff_logits"][1] > face["staff_logits"][0]
            )
            yield key, {
                "face_pos": face_pos,
                "ts": frame["ts"],
                "age": predicted_class // 2 * 10,
                "gender": "FM"[predicted_class % 2],
                "emp": is_employee,
            }


def most_common(values):
    return Counter(values).most_common(1)[0][0]


def damped_age(age, centre):
    return age * (1 - abs(centre - age) / 100)


def cycle_age(ages):
    counts = Counter(ages).most_common()
    if len(ages) not in (3, 5):
        return counts[0][0]
    if [count for _, count in counts] == [2, 2, 1]:
        centre = (counts[0][0] + counts[1][0]) / 2
        return (damped_age(counts[2][0], centre) + 2 * centre) / 3
    centre = statistics.median(ages) if len(counts) == len(ages) else counts[0][0]
    return statistics.fmean(damped_age(age, centre) for age in ages)


def estimates(data, time_col, pause=None):
    cycles, last_seen = defaultdict(list), {}
    frame_times = {
        frame["frame_id"]: frame[time_col] for frame in data.stored("camera_frames")
    }
    for key, vote in votes(data, time_col):
        track_key = (key["camera_id"], key["track_id"])
        vote_time = frame_times[key["frame_id"]]
        cycle = cycles[track_key]
        if pause and vote_time - last_seen.get(track_key, vote_time) > pause:
            cycle.clear()
        last_seen[track_key] = vote_time
        cycle.append(vote)
        estimate = {
            "gender": most_common(v["gender"] for v in cycle),
            "age": cycle_age([v["age"] for v in cycle]),
        }
        yield {**key, "vote_no": len(cycle), **estimate, "emp": vote["emp"]}
        if len(cycle) == 5:
            cycle.clear()


def throttled_frames(data):
    """Yield the frames that pass a per-camera rate limit of 90 per second, with their ``gap_us``."""
    last_emitted_ts = {}
    for frame in sorted(
        data.stored("camera_frames"), key=lambda row: (row["received"], row["frame_id"])
    ):
        gap_us = (
            to_micros(frame["ts"] - last_emitted_ts[frame["camera_id"]])
            if frame["camera_id"] in last_emitted_ts
            else None
        )
        if gap_us is None or gap_us * 90 > 1_000_000:
            last_emitted_ts[frame["camera_id"]] = frame["ts"]
            yield {**frame, "gap_us": gap_us}
