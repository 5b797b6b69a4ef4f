"""The site load is complete and preserves referential integrity, even after repeated crashes."""

import pytest

from tallyhouse.social import jobs
from tallyhouse.social.loading import SITE_SCHEMAS
from tallyhouse.sources.stored import BatchConflictError, StoredTable
from tests.support import (
    SimulatedCrash,
    at,
    collect_multiset,
    records,
    rows,
    write_tables,
)

TOTALS = [
    ("users", 2, 1),
    ("photos", 2, 2),
    ("tags", 2, 0),
    ("photo_tags", 3, 0),
    ("likes", 1, 3),
    ("follows", 1, 2),
    ("unfollows", 1, 1),
]


@pytest.fixture
def data_dir(tmp_path):
    likes = records(
        "event_id user_id photo_id",
        *[(1, 1, 10), (2, 1, 10), (3, 1, 12), (4, 3, 10), (5, 2, None), (6, 2, None)],
        kind="like",
        created_at=at(),
    )
    follows = records(
        "event_id kind user_id followee_id created_at",
        (20, "follow", 1, 2, at(days=4)),
        (21, "follow", 1, 2, at(days=1)),
        (22, "unfollow", 1, 2, at(days=2)),
        (22, "unfollow", 1, 2, at(days=2)),
        (23, "unfollow", 1, 2, at(days=3)),
        (24, "follow", 1, 1, at()),
        (24, "follow", 1, 1, at()),
        (25, "follow", 1, 3, at()),
        (26, "unfollow", 2, None, at()),
    )
    return write_tables(
        tmp_path / "in",
        accounts=records("id age", (1, 18), (2, None), (3, 17)),
        photos=records(
            "id user_id tags",
            (10, 1, ["sun", "Sun", "sun", None]),
            (11, 2, ["sun"]),
            (12, 3, ["school"]),
            (13, None, None),
        ),
        activity=[*likes, *follows],
    )


def test_loads_valid_rows_and_quarantines_invalid_rows_with_reason(
    spark, data_dir, tmp_path
):
    assert collect_multiset(
        jobs.site_load(spark, data_dir, tmp_path)
    ) == collect_multiset(TOTALS)
    tables = {name: StoredTable(spark, tmp_path / name) for name in SITE_SCHEMAS}
    photo_tags_df = (
        tables["photo_tags"]
        .read()
        .join(tables["tags"].read().toDF("tag_id", "tag"), "tag_id")
    )
    assert collect_multiset(photo_tags_df.drop("tag_id")) == collect_multiset(
        [(10, "sun"), (10, "Sun"), (11, "sun")]
    )
    assert rows(tables["follows"].read()) == [(1, 2, at(days=4))]
    assert rows(tables["unfollows"].read()) == [(22, 1, 2, at(days=2))]
    assert dict(
        rows(tables["follows"].read_rejected().select("event_id", "message"))
    ) == {
        24: "You can't follow yourself",
        25: "followee_id has no parent",
    }
    assert dict(
        rows(tables["likes"].read_rejected().select("photo_id", "message"))
    ) == {
        10: "user_id has no parent",
        12: "photo_id has no parent",
        None: "photo_id has no parent",
    }


def test_load_resumes_after_crash_and_rejects_changed_input(
    spark, data_dir, tmp_path, crash_before
):
    for name in ("photo_tags", "unfollows"):
        crash_before(name, 1)
        with pytest.raises(SimulatedCrash):
            jobs.site_load(spark, data_dir, tmp_path)
    for _ in range(2):
        assert collect_multiset(
            jobs.site_load(spark, data_dir, tmp_path)
        ) == collect_multiset(TOTALS)
    assert len(list(tmp_path.glob("*/versions/*.json"))) == len(SITE_SCHEMAS)
    write_tables(tmp_path / "in", accounts=[{"id": 4}])
    with pytest.raises(BatchConflictError):
        jobs.site_load(spark, data_dir, tmp_path)


def test_empty_input_creates_seven_empty_tables(spark, tmp_path):
    totals_df = jobs.site_load(spark, write_tables(tmp_path))
    assert collect_multiset(totals_df) == collect_multiset(
        [(name, 0, 0) for name in SITE_SCHEMAS]
    )
