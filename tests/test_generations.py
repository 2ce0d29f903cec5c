"""Tests for reading and migrating a table stored under several schema generations. All user data is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import written_json, written_rows
from vitrine.plans.users.jobs import registry_migration
from vitrine.sources.generations import read_generations


def write_generation(folder, generation, **columns):
    partition_dir = folder / f"user_generations/generation={generation}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    if columns:
        pq.write_table(
            pa.table(columns),
            partition_dir / f"{len(list(partition_dir.iterdir()))}.parquet",
        )
    return str(partition_dir.parent)


def narrow(*values):
    return pa.array(values, pa.int32())


def test_migration_maps_all_generations_to_current_schema_and_is_idempotent(
    spark, tmp_path, out
):
    write_generation(
        tmp_path,
        1,
        idx=narrow(1, 2, None),
        username=["a ", "b", "lost"],
        Image=["static/", "b.png", None],
    )
    write_generation(tmp_path, 2, Image=["None"], id=[2**40], username=["None"])
    write_generation(tmp_path, 2, id=[3], age=pa.array([30], pa.int16()))
    write_generation(tmp_path, 3)
    write_generation(tmp_path, 4, id=pa.array([], pa.int64()))
    write_generation(
        tmp_path,
        10,
        ID=narrow(2),
        user_id=["012345"],
        username=["b2"],
        image_path=[" "],
        Image_flag=[0],
    )
    for _ in range(2):
        assert sorted(registry_migration(spark, str(tmp_path), out).collect()) == [
            (1, 1, None, "a ", None, None),
            (2, 10, "012345", "b2", None, None),
            (3, 2, None, None, 30, None),
            (2**40, 2, None, "None", None, None),
        ]
    assert len(written_rows(f"{out}/users")) == 4
    assert [row["username"] for row in written_rows(f"{out}/quarantine")] == ["lost"]
    report = written_json(f"{out}/changes")
    changes = {
        (row["generation"], row["change"], row["stored_as"] or row["name"])
        for row in report
    }
    assert {change[1:] for change in changes if change[0] == 1} == {
        *(
            ("renamed", "idx"),
            ("widened", "idx"),
            ("renamed", "Image"),
            ("added", "user_code"),
            ("added", "age"),
        )
    }
    assert (10, "dropped", "Image_flag") in changes


def test_supports_chained_renames_nested_fields_and_predicate_pushdown(spark, tmp_path):
    place = pa.array(
        [{"gone": "x", "zip": 7}], pa.struct({"gone": pa.string(), "zip": pa.int32()})
    )
    table_dir = write_generation(
        tmp_path, 1, **{"first.name": ["a"], "place": place, "unused": [1]}
    )
    write_generation(tmp_path, 2, second=["b"])
    renames = {
        "first.name": "second",
        "second": "name",
        "unused": "other",
        "other": "unused",
    }
    df = read_generations(
        spark, table_dir, "name string, place struct<zip bigint, town string>", renames
    ).rows
    assert df.orderBy("name").collect() == [("a", (7, None), 1), ("b", None, 2)]
    plan = (
        df.filter("generation = 2 AND name = 'b'")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("FileScan") == 1 and "EqualTo(second,b)" in plan


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"age": [2**40]}, "does not fit"),
        ({"age": ["7"]}, "does not fit"),
        ({"age": narrow(1), "years": narrow(2)}, "both"),
    ],
)
def test_rejects_generation_that_would_lose_data(spark, tmp_path, columns, complaint):
    with pytest.raises(ValueError, match=complaint):
        read_generations(
            spark, write_generation(tmp_path, 1, **columns), "age int", {"years": "age"}
        )


def test_migration_without_data_files_returns_no_rows(spark, tmp_path):
    write_generation(tmp_path, 1)
    assert not registry_migration(spark, str(tmp_path)).collect()
