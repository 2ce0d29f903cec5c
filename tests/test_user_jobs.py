"""Tests for user registration, restart recovery and the text-file mirrors of the user table."""

import re
import unicodedata
from collections import defaultdict

import pytest

from tests.brute_force import files, pictures
from tests.support import (
    DataSet,
    assert_rows,
    collect_rows,
    read_output_lines,
    written_rows,
)
from vitrine.operators.registry import UserCodesExhaustedError, generate_unused_codes
from vitrine.plans.users import jobs
from vitrine.sources.tables import rows_to_dataframe
from vitrine.sources.user_mirrors import MirrorFormat


def has_special_characters(name):
    return any(
        unicodedata.category(character)[0] not in "LN" for character in name or ""
    )


def current_rules(form):
    name = None if form.get("username") is None else form["username"].strip(" ")
    return name, {
        "name_missing": not name,
        "name_long": len(name or "") > 20,
        "name_chars": has_special_characters(name),
    }


def legacy_rules(form):
    violations = {
        field: form.get(field) is None or has_special_characters(form[field])
        for field in ("firstname", "lastname")
    }
    return f"{form.get('firstname')} {form.get('lastname')}", violations


def registrations(data, route, validator):
    last_id = max((user["id"] for user in data.rows("registered_users")), default=0)
    photos = pictures.valid_photos(data)
    for post in sorted(
        (post for post in data.rows("form_posts") if post["route"] == route),
        key=lambda post: post["ts"],
    ):
        form = post["form"] or {}
        name, violations = validator(form)
        errors = [
            rule
            for rule, failed in {
                **violations,
                "age": not re.fullmatch("[0-9]{1,9}", form.get("age") or ""),
            }.items()
            if failed
        ]
        last_id += not errors
        user = (
            [None] * 3
            if errors
            else [last_id, int(form["age"]), post["image_id"] in photos]
        )
        username = None if errors and validator is legacy_rules else name
        yield {
            "post_id": post["post_id"],
            "username": username,
            "errors": errors,
            **dict(zip(("id", "age", "has_image"), user)),
        }


def expected_mirror_lines(users, columns, separator):
    return sorted(
        separator.join(str(user[name]) for name in columns)
        for user in users
        if user["id"] is not None
    )


def read_tsv_lines(out):
    return sorted(
        line
        for line in read_output_lines(f"{out}/mirror.tsv")
        if line != "id\tuser_id\tusername\tage\timage_path"
    )


def test_user_registration(spark, data, out):
    result = collect_rows(jobs.user_registration(spark, data.dir, out))
    assert_rows(
        result,
        registrations(data, "signup", current_rules),
        ignore=("user_code", "image_path"),
    )

    accepted = [row for row in result if not row["errors"]]
    existing = data.rows("registered_users")
    codes = [user["user_code"] for user in result + existing if user["user_code"]]
    assert (
        len(set(codes))
        == len(codes)
        == len(accepted) + sum(bool(user["user_code"]) for user in existing)
    )
    assert all(re.fullmatch("[1-9][0-9]{5}", row["user_code"]) for row in accepted)
    assert all(
        (row["image_path"] is not None) == bool(row["has_image"]) for row in result
    )

    thumbnails = written_rows(f"{out}/thumbnails")
    assert sorted({row["image_path"] for row in thumbnails}) == sorted(
        row["image_path"] for row in accepted if row["has_image"]
    )
    assert all(max(pictures.decode_image(row).shape) <= 128 for row in thumbnails)
    assert sorted(user["id"] for user in written_rows(f"{out}/users")) == sorted(
        user["id"] for user in existing + accepted
    )
    assert read_tsv_lines(out) == expected_mirror_lines(
        result, ("id", "user_code", "username", "age", "image_path"), "\t"
    )


def test_legacy_user_registration(spark, data, out):
    result = collect_rows(jobs.legacy_user_registration(spark, data.dir, out))
    assert_rows(
        result, registrations(data, "signup_old", legacy_rules), ignore=["image_path"]
    )
    for row in result:
        assert re.fullmatch(
            {True: "static/thumbs/.+", False: "static/thumbs/", None: "None"}[
                row["has_image"]
            ],
            str(row["image_path"]),
        )
    assert sorted(read_output_lines(f"{out}/mirror.txt")) == expected_mirror_lines(
        result, ("id", "username", "age", "image_path"), ", "
    )


def test_restart_backfills_mirror_without_duplicate_registrations(
    spark, handmade, out, tmp_path, monkeypatch
):
    tables = {name: handmade.stored(name) for name in ("registered_users", "photos")}
    initial_data = DataSet.create(
        tmp_path / "in",
        {
            **tables,
            "form_posts": [
                post for post in handmade.stored("form_posts") if post["post_id"] % 9
            ],
        },
    )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(MirrorFormat, "append_missing", raise_interrupt)
        jobs.user_registration(spark, initial_data.dir, out)
    users_before_restart = written_rows(f"{out}/users")
    assert len(users_before_restart) > len(
        tables["registered_users"]
    ) and not read_tsv_lines(out)

    result = collect_rows(jobs.user_registration(spark, handmade.dir, out))
    assert_rows(jobs.user_registration(spark, handmade.dir, out), result)
    users = written_rows(f"{out}/users")
    new_users = [user for user in users if user["post_id"] is not None]
    assert all(user in users for user in users_before_restart) and len(users) > len(
        users_before_restart
    )
    assert sorted(user["id"] for user in new_users) == list(
        range(31, 31 + sum(not row["errors"] for row in result))
    )
    assert len({user["user_code"] for user in new_users}) == len(new_users)
    assert read_tsv_lines(out) == expected_mirror_lines(
        new_users, ("id", "user_code", "username", "age", "image_path"), "\t"
    )


def test_all_unused_codes_can_be_allocated_before_exhaustion(spark):
    users_df = rows_to_dataframe(spark, [("12",), ("15",), (None,)], "user_code string")
    unused_codes_df = generate_unused_codes(
        users_df, needed=8, taken=2, codes=range(10, 20)
    )
    assert sorted(int(row.user_code) for row in unused_codes_df.collect()) == [
        10,
        11,
        13,
        14,
        16,
        17,
        18,
        19,
    ]
    with pytest.raises(UserCodesExhaustedError):
        generate_unused_codes(users_df, needed=9, taken=2, codes=range(10, 20))


def test_user_mirror_ingest(spark, data):
    assert_rows(jobs.user_mirror_ingest(spark, data.dir), files.mirror_lines(data))


def test_user_mirror_reconcile(spark, data):
    def to_record(user):
        return (
            user["user_code"],
            user["username"],
            user["age"],
            files.clean_image_path(user["image_path"]),
        )

    table_by_id = {
        user["id"]: to_record(user) for user in data.rows("registered_users")
    }
    mirror_by_id = defaultdict(list)
    for line in (line for line in files.mirror_lines(data) if not line["bad"]):
        mirror_by_id[line["id"]].append(to_record(line))
    expected = []
    for user_id in {*table_by_id, *mirror_by_id}:
        mirror_records = mirror_by_id[user_id]
        status_checks = {
            "table_only": not mirror_records,
            "mirror_only": user_id not in table_by_id,
            "differs": set(mirror_records) != {table_by_id.get(user_id)},
            "repeated": len(mirror_records) > 1,
        }
        expected.append(
            {
                "id": user_id,
                "mirror_lines": len(mirror_records),
                "status": next(
                    (status for status in status_checks if status_checks[status]),
                    "same",
                ),
            }
        )
    assert_rows(jobs.user_mirror_reconcile(spark, data.dir), expected)
