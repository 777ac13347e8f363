"""Exact mart measures, without join fan-out or integer truncation of rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.columns import alias_columns
from stayledger.functions.dates import lag_calendar_month, monthly_window
from stayledger.functions.measures import is_active
from stayledger.functions.numbers import percentage
from stayledger.models.marts import compute_host_lga_measures, weigh_by_host
from stayledger.models.star import normalize_name_keys, build_key_timelines
from stayledger.operators.timeline import join_timeline, newest_first_timeline


def compute_true_rates(
    fact: DataFrame, dim_host: DataFrame, segment: Sequence[str]
) -> DataFrame:
    """Compute active listing rates, superhost rates and month-over-month changes per segment and month."""
    per_host = (
        weigh_by_host(normalize_name_keys(fact), dim_host)
        .groupBy(*segment, "month_start", "host_id")
        .agg(
            *alias_columns(
                listings=F.count("*"),
                active=F.count_if(is_active()),
                superhost=F.max("superhost_copies") > 0,
            )
        )
    )
    monthly_rates = per_host.groupBy(*segment, "month_start").agg(
        *alias_columns(
            total_listings=F.sum("listings"),
            active_listings=F.sum("active"),
            active_listings_rate=percentage(F.sum("active"), F.sum("listings")),
            distinct_hosts=F.count("host_id"),
            superhost_rate=percentage(F.count_if("superhost"), F.count("host_id")),
        )
    )

    def percent_change(count: Column) -> Column:
        previous = lag_calendar_month(count, monthly_window(*segment))
        return percentage(count - previous, previous)

    active = F.col("active_listings")
    return monthly_rates.withColumns(
        {
            "pct_change_active": percent_change(active),
            "pct_change_inactive": percent_change(F.col("total_listings") - active),
        }
    )


def host_mart_by_version(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Build the host mart, counting each fact row once per LGA of its matching location version."""
    lgas = (
        dim_location.select(
            "location_sk", F.col("lga_name").alias("host_neighbourhood_lga")
        )
        .dropna()
        .distinct()
    )
    timeline = build_key_timelines(dim_location)["location_sk"].join(
        lgas, "location_sk"
    )
    fact_with_lga = join_timeline(
        normalize_name_keys(fact), timeline, "host_neighbourhood", "month_start"
    )
    return compute_host_lga_measures(
        fact_with_lga.filter(F.col("location_sk").isNotNull()).withColumn(
            "copies", F.lit(1)
        )
    )


def join_host_at_scrape_date(raw: DataFrame, host_history: DataFrame) -> DataFrame:
    """Join each listing record to its host version as of the scrape date. The gold fact uses the month start instead.

    ``match_kind`` records how the version was matched: ``in_force``, ``latest_prior``, ``earliest`` or ``none``.
    """
    timeline = newest_first_timeline(
        host_history, "host_id", ["valid_from", "host_is_superhost"]
    )
    listings = raw.select("listing_id", "scraped_date", "host_id")
    return join_timeline(listings, timeline, "host_id", "scraped_date").fillna(
        {"match_kind": "none"}
    )
