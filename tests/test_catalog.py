"""Tests for publishing models to the catalog and reading them by name from other sessions."""

from datetime import date

import pytest

from spokehouse.functions.dates import CalendarBounds
from spokehouse.plans.catalog import register_parquet
from spokehouse.plans.lineage import MODELS
from spokehouse.plans.star import run_star_build
from spokehouse.sources.inputs import TRIPS, SchemaMismatchError
from spokehouse.sources.warehouse import Warehouse
from spokehouse.statements import list_statement_names
from tests.comparing import assert_matches_reference
from tests.rows import trip, write_sources
from tests.sessions import NON_UTC_TIMEZONE_CONF


def test_new_session_reads_only_the_current_rows_of_every_model(
    spark, awkward_dir, empty_dir, target
):
    short_bounds = CalendarBounds(last_day=date(2000, 1, 1))
    run_star_build(spark, empty_dir, target, bounds=short_bounds, publish=True)
    assert spark.newSession().table("mart.fact_trip").count() == 0
    run_star_build(spark, awkward_dir, target, publish=True)

    new_session = spark.newSession()
    for key, value in NON_UTC_TIMEZONE_CONF.items():
        new_session.conf.set(key, value)
    for name in MODELS.keys() & list_statement_names():
        assert_matches_reference(
            new_session.table(f"{MODELS[name].layer}.{name}").drop("part"),
            name,
            awkward_dir,
        )
    assert new_session.table("stage.stg_date").count() == 13514


def test_catalog_table_source_is_read_with_schema_validation(
    spark, tmp_path, empty_dir, target
):
    location = TRIPS.location(
        write_sources(tmp_path / "it's here", trips_clean=[trip()])
    )
    register_parquet(Warehouse(spark, target), "cleansed.rides", location, TRIPS.schema)
    counts_df = run_star_build(spark, empty_dir, target, trips=["cleansed.rides"])
    assert counts_df.filter("model = 'fact_trip'").first().row_count == 1
    with pytest.raises(
        SchemaMismatchError, match="cleansed.rides is no valid weather_clean"
    ):
        run_star_build(spark, empty_dir, target, weather=["cleansed.rides"])


def test_register_parquet_does_not_replace_managed_table(spark, empty_dir, target):
    warehouse = Warehouse(spark, target)
    location = TRIPS.location(empty_dir)
    register_parquet(warehouse, "guarded.external", location, TRIPS.schema)
    spark.range(3).write.saveAsTable("guarded.own")
    with pytest.raises(ValueError, match="managed"):
        register_parquet(warehouse, "guarded.own", location, TRIPS.schema)
    assert spark.table("guarded.own").count() == 3
