"""Standalone entry points that build each model from the source tables in ``source_dir``.

Source tables are never modified. Models materialized as tables are written to a new warehouse in scratch
space, and the returned DataFrame reads from that table.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stayledger.functions.dates import is_loaded_before
from stayledger.models import changes, exact_marts, marts, silver, star
from stayledger.models.derived import load_models
from stayledger.operators.timeline import Fallback
from stayledger.schemas import HOST_PROFILE
from stayledger.settings import AS_OF
from stayledger.sources.warehouse import Warehouse


def listings_clean(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return typed listing records with a fallback scrape date, ``valid_from`` and ``month_start``."""
    return _write_to_sandbox(
        "silver.listings_clean", load_models(spark, source_dir, as_of).clean()
    )


def fact_listings_monthly(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return every listing record with its month, estimated stays and estimated revenue."""
    return _write_to_sandbox(
        "silver.fact_listings_monthly", load_models(spark, source_dir, as_of).fact()
    )


def listing_month_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest cleaned record per listing and month."""
    return _write_to_sandbox(
        "silver.listing_month_latest", load_models(spark, source_dir).latest()
    )


def listing_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the listing inserts, updates and deletes between consecutive monthly snapshots."""
    feed = changes.build_change_feed(
        load_models(spark, source_dir).latest(up_to="accommodates")
    )
    return _write_to_sandbox(
        "silver.listing_change_feed", star.repartition_for_monthly_write(feed)
    )


def dim_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each distinct host profile with its last-seen date."""
    return _write_to_sandbox(
        "silver.dim_hosts", silver.dim_hosts(load_models(spark, source_dir).clean())
    )


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each host neighbourhood with its suburbs, LGAs and LGA codes."""
    models = load_models(spark, source_dir)
    return _write_to_sandbox(
        "silver.dim_location",
        silver.dim_location(models.clean(), models.suburbs(), models.codes()),
    )


def dim_property(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each property type with its first-seen and last-seen dates."""
    return _write_to_sandbox(
        "silver.dim_property",
        silver.dim_property(load_models(spark, source_dir).clean()),
    )


def dim_roomtype(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each room type with its first-seen and last-seen dates."""
    return _write_to_sandbox(
        "silver.dim_roomtype",
        silver.dim_roomtype(load_models(spark, source_dir).clean()),
    )


def dim_host_scd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every host version with a surrogate key and a non-null ``valid_to``."""
    return _write_to_sandbox(
        "gold.dim_host_scd", load_models(spark, source_dir).dim_host()
    )


def dim_location_scd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every location version with a surrogate key and a non-null ``valid_to``."""
    return _write_to_sandbox(
        "gold.dim_location_scd", load_models(spark, source_dir).dim_location()
    )


def dim_property_scd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every property type version with a surrogate key, valid until the next version starts."""
    return _write_to_sandbox(
        "gold.dim_property_scd",
        star.dim_property(load_models(spark, source_dir).source("property_history")),
    )


def dim_roomtype_scd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every room type version with a surrogate key, valid until the next version starts."""
    return _write_to_sandbox(
        "gold.dim_roomtype_scd",
        star.dim_roomtype(load_models(spark, source_dir).source("roomtype_history")),
    )


def fact_listings_monthly_scd(
    spark: SparkSession,
    source_dir: str,
    as_of: date = AS_OF,
    fallback: Fallback = "earliest",
) -> DataFrame:
    """Return every listing record with the surrogate key of its matching version in each of the four dimensions."""
    timelines = star.build_key_timelines(
        *star.build_dimensions(Warehouse(spark, source_dir)).values(), fallback=fallback
    )
    fact = load_models(spark, source_dir, as_of).fact()
    return _write_to_sandbox(
        "gold.fact_listings_monthly_scd", star.build_versioned_fact(fact, timelines)
    )


def host_version_at_scrape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each listing record to the host version valid on its scrape date, else the latest prior or the earliest."""
    models = load_models(spark, source_dir)
    return exact_marts.join_host_at_scrape_date(
        models.raw(), models.source("host_history")
    )


def mart_listing_neighbourhood(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish monthly supply, prices, hosts, ratings, stays and revenue per listing area."""
    models = load_models(spark, source_dir, as_of)
    return marts.publish_mart(
        "mart_listing_neighbourhood", marts.area_mart(models.fact(), models.dim_host())
    )


def mart_property_type(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish monthly supply, prices, hosts, ratings, stays and revenue per property type, room type and capacity."""
    models = load_models(spark, source_dir, as_of)
    return marts.publish_mart(
        "mart_property_type",
        marts.build_property_mart(models.fact(), models.dim_host()),
    )


def mart_host_neighbourhood(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish monthly host counts and revenue per host LGA."""
    models = load_models(spark, source_dir, as_of)
    return marts.publish_mart(
        "mart_host_neighbourhood", marts.host_mart(models.fact(), models.dim_location())
    )


def neighbourhood_true_rates(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return exact active listing and superhost rates, with month-over-month changes, per area and month."""
    models = load_models(spark, source_dir, as_of)
    return exact_marts.compute_true_rates(
        models.fact(), models.dim_host(), marts.AREA_KEYS
    )


def property_type_true_rates(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return exact active listing and superhost rates, with month-over-month changes, per listing type and month."""
    models = load_models(spark, source_dir, as_of)
    return exact_marts.compute_true_rates(
        models.fact(), models.dim_host(), marts.LISTING_TYPE_KEYS
    )


def host_lga_revenue_by_version(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return monthly host counts and revenue per host LGA, using only each row's matching location version."""
    models = load_models(spark, source_dir, as_of)
    return exact_marts.host_mart_by_version(models.fact(), models.dim_location())


def _write_to_sandbox(name: str, rows: DataFrame) -> DataFrame:
    return Warehouse.sandbox(rows.sparkSession).write(name, rows)
