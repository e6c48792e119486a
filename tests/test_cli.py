"""Tests for the CLI, from argument parsing to persisted tables."""

from datetime import UTC, date, datetime, timedelta

import pytest

from spokehouse.cli import build_parser, main
from spokehouse.jobs import all_jobs
from spokehouse.sources.warehouse import Warehouse
from tests.comparing import assert_matches_reference


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in all_jobs())


def test_options_are_typed_and_run_time_defaults_to_now():
    argv = ["dim_date_increment", "--source", "in", "--last-day", "2030-12-31"]
    args = build_parser().parse_args(argv)
    assert args.last_day == date(2030, 12, 31)
    assert datetime.now(UTC) - args.run_time < timedelta(minutes=5)


def test_parses_list_options_and_grouped_settings():
    parse = build_parser().parse_args
    selected_args = parse(
        "star_build_selected --source in --models dim_city fact_trip --deliveries".split()
    )
    assert (selected_args.models, selected_args.deliveries) == (
        ["dim_city", "fact_trip"],
        [],
    )
    build_args = parse("star_build --source in --last-day 2040-03-31".split())
    assert (build_args.first_day, build_args.last_day) == (
        date(1990, 1, 1),
        date(2040, 3, 31),
    )


def test_queries_warehouse_and_lists_unused_folders(spark, tiny_dir, target, capsys):
    main(["star_build", "--source", tiny_dir, "--target", target])
    main(
        [
            "dim_city",
            "--source",
            tiny_dir,
            "--target",
            target,
            "--run-time",
            "2025-07-01 00:00",
        ]
    )
    spark.catalog.dropTempView("stg_weather")
    capsys.readouterr()

    query = "SELECT max(dim_load_ts_nz) FROM dim_city JOIN stg_weather USING (city_id)"
    main(["sql", query, "--target", target])
    assert "2025-07-01 12:00:00" in capsys.readouterr().out
    main(["unused", "--target", target])
    (folder,) = capsys.readouterr().out.splitlines()
    assert folder.startswith(f"{target}/dim_city/data/")


def test_compact_merges_small_files(spark, target):
    table = Warehouse(spark, target).table("numbers")
    for _ in range(3):
        table.append(spark.range(2))
    main(["compact", "--target", target, "--max-folders", "2"])
    assert (len(table.read().inputFiles()), table.read().count()) == (1, 6)


def test_streaming_job_writes_result_to_output_path(spark, tiny_dir, tmp_path):
    output = str(tmp_path / "result")
    main(
        [
            "stream_trips_daily",
            "--source",
            tiny_dir,
            "--files-per-batch",
            "5",
            "--output",
            output,
        ]
    )
    assert_matches_reference(spark.read.parquet(output), "stream_trips_daily", tiny_dir)
