"""Tests that the CLI forwards options to jobs and outputs their results."""

import pytest

from tallyhouse.catalog import get_all_jobs
from tallyhouse.cli import main
from tallyhouse.views import register_views
from tests.support import rows, table


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_saves_result_with_typed_options_applied(spark, hostile_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(["social.oldest_users", hostile_dir, "--k", "2", "--save-to", output_path])
    assert spark.read.parquet(output_path).count() == 2


def test_boolean_flags_are_passed_to_job(spark, hostile_dir):
    with pytest.raises(SystemExit, match="Must be an adult"):
        main(["social.guard_adult", hostile_dir, "--strict"])


@pytest.mark.parametrize("job", ["streaming.signup_guard", "admissions.results_import"])
def test_fails_on_missing_input_directory(spark, tmp_path, job):
    with pytest.raises(SystemExit, match="has no"):
        main([job, str(tmp_path / "mistyped")])


def test_prints_result_or_query_plan(spark, hostile_dir, capsys):
    main(["social.top_hashtags", hostile_dir])
    assert "tag_name" in capsys.readouterr().out
    main(["social.top_hashtags", hostile_dir, "--explain"])
    assert "TakeOrderedAndProject" in capsys.readouterr().out


def test_ad_hoc_sql_can_query_derived_views(spark, hostile_dir, capsys):
    main(["sql", hostile_dir, "SELECT count(*) AS offices FROM office"])
    assert "|      6|" in capsys.readouterr().out


def test_registers_views_only_for_existing_tables(spark, tmp_path):
    photos = table(spark, "photos", {"id": 1, "tags": ["sun", "sun", None]})
    photos.write.parquet(str(tmp_path / "photos.parquet"))
    assert register_views(spark, str(tmp_path)) == ["photos", "photo_tags"]
    assert rows(spark.table("photo_tags")) == [(1, "sun")]
