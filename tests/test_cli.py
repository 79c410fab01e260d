"""Tests for the CLI, run in the shared test Spark session. All CSV data is synthetic."""

import pytest

from tablewright import cli


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert set(cli.COMMANDS) <= set(help_words)


def test_parameters_become_typed_options(spark, sample_dir, tmp_path):
    result_dir = str(tmp_path / "tiers")
    cli.main(
        ["tenure_tiers", sample_dir, "--as-of", "2099-01-01", "--result", result_dir]
    )
    assert {row.rnk_tier for row in spark.read.parquet(result_dir).collect()} == {
        "Gold"
    }


def test_result_does_not_overwrite_existing_directory(spark, sample_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(SystemExit):
        cli.main(["all_employees", sample_dir, "--result", str(tmp_path)])
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_invalid_choice_exits_with_error_message(spark, sample_dir, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["salary_analytics_run", sample_dir, "--analyses", "bonus"])
    assert exc_info.value.code == 1
    assert "Unknown analysis" in capsys.readouterr().err


def test_no_save_writes_no_files(spark, sample_dir, tmp_path, capsys):
    options = ["--out-dir", str(tmp_path), "--no-save", "--no-fill"]
    cli.main(["clean_orders_report", sample_dir, *options])
    assert "product_name" in capsys.readouterr().out
    assert not list(tmp_path.iterdir())


def test_cleans_arbitrary_csv_file(spark, tmp_path):
    csv_path = tmp_path / "sheet.csv"
    csv_path.write_bytes(
        b'ID,Provider,Price\r\n1, ACME ,"1,200"\r\n2,Bolt,\r\nx,Cog,5\r\n'
    )
    out_dir = str(tmp_path / "out")
    cli.main(
        [
            "clean_file",
            str(csv_path),
            "--out-dir",
            out_dir,
            "--fill",
            "--role",
            "Provider=text",
        ]
    )
    cleaned = spark.read.csv(f"{out_dir}/clean_data", header=True).collect()
    assert sorted(map(tuple, cleaned)) == [
        ("1", "acme", "1200.0"),
        ("2", "bolt", "1200.0"),
    ]


def test_parses_dates_with_inferred_and_explicit_formats(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        "id,date\n1,24.09.2021\n2,03.04.2021\n3,2021#7#1\n4,soon\n"
    )
    options = [
        "--out-dir",
        f"{tmp_path}/out",
        "--guess-dates",
        "--date-formats",
        "yyyy'#'M'#'d",
    ]
    cli.main(["clean_file", f"{tmp_path}/sheet.csv", *options])
    cleaned = sorted(
        spark.read.csv(f"{tmp_path}/out/clean_data", header=True).collect()
    )
    dates = [date and date[:10] for _, date in cleaned]
    assert dates == ["2021-09-24", "2021-04-03", "2021-07-01", None]
