from datetime import date

import pytest

from demandcast import RunArchive
from demandcast.cli import main


def test_run_and_export_apply_cli_options(spark, small_data, tmp_path):
    output_dir = str(tmp_path / "runs")
    export_dir = str(tmp_path / "export")
    config_args = [
        "--run-date",
        "2023-02-03",
        "--horizon",
        "2023-07",
        "2024-12",
        "--no-exclude-2020",
    ]
    path_args = ["--data", small_data, "--output", output_dir, "--export", export_dir]
    main(["run", "forecast_demand", *config_args, *path_args])

    months = {
        row.month_start for row in spark.read.csv(export_dir, header=True).collect()
    }
    assert (min(months), max(months), len(months)) == ("2023-07-01", "2024-12-01", 18)
    assert list(RunArchive(spark, output_dir).runs("uplifts")) == [date(2023, 2, 3)]

    uplifts_dir = str(tmp_path / "uplifts")
    main(
        [
            "export",
            "uplifts",
            "--runs",
            output_dir,
            "--to",
            uplifts_dir,
            "--format",
            "json",
        ]
    )
    years = {
        (row.run_date, row.cal_year) for row in spark.read.json(uplifts_dir).collect()
    }
    assert years == {("2023-02-03", 2023), ("2023-02-03", 2024)}


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["publish_demand_plan", "--run-date", "2025-05-10"], "before the run month"),
        (["publish_demand_plan", "--horizon", "2025-04", "2026-02"], "12 or more"),
        (["publish_plan_as_of", "--trusted-month", "2024-10"], "before the run month"),
        (
            ["forecast_pooled", "--trusted-month", "2024-07", "--no-lag-longer-stays"],
            "lagged",
        ),
        (["extract_main_site"], "takes no --output"),
    ],
)
def test_invalid_arguments_exit_without_writing_output(
    tmp_path, capsys, arguments, message
):
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                *arguments,
                "--data",
                str(tmp_path),
                "--output",
                str(tmp_path / "runs"),
            ]
        )
    assert message in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_job_that_writes_tables_requires_output_option(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["run", "publish_demand_plan", "--data", str(tmp_path)])
    assert "needs --output" in capsys.readouterr().err
