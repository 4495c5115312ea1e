"""Test running jobs by name from the command line."""

import inspect

import pytest

from spokecast.__main__ import main
from spokecast.jobs import JOBS
from spokecast.sources.outputs import VersionedOutput
from tests.network import JUST_SHORT


def test_jobs_require_only_spark_and_data_dir_and_have_docstrings():
    for name, job in JOBS.items():
        parameters = inspect.signature(job).parameters.values()
        assert [param.name for param in parameters if param.default is param.empty] == [
            "spark",
            "data_dir",
        ], name
        assert inspect.getdoc(job), name


def test_options_are_passed_to_job(spark, awkward_dir, output_dir, tmp_path):
    save_path = str(tmp_path / "saved")
    main(
        [
            "build_geo_reference",
            awkward_dir,
            "--output-dir",
            output_dir,
            "--min-days",
            "149",
            "--save",
            save_path,
        ]
    )
    assert spark.read.parquet(save_path).where(f"station = {JUST_SHORT}").count() == 1
    assert (
        VersionedOutput(spark, output_dir, "geo_reference")
        .latest()
        .read("summary")
        .first()
        .unread_positions
        == 1
    )


def test_prints_result_by_default(spark, awkward_dir, capsys):
    main(["missing_days", awkward_dir])
    assert "2023-04-11" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [["no_such_job", "data"], ["station_coverage", "data", "--min-days", "0"]],
)
def test_invalid_arguments_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert "usage:" in capsys.readouterr().err
