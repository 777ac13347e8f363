"""Relationships between listing revenue and area demographics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.analysis.areas import compute_mean_monthly_revenue
from stayledger.functions.columns import alias_columns
from stayledger.functions.measures import if_active
from stayledger.functions.numbers import (
    correlation,
    money_mean,
    percentage,
    safe_divide,
    varies,
)
from stayledger.models import census
from stayledger.operators.joins import union_all
from stayledger.operators.ranking import NullHandling, filter_rankable, top_and_bottom
from stayledger.settings import Period


def get_top_and_bottom_lgas(
    host_mart: DataFrame,
    lga_codes: DataFrame,
    g01: DataFrame,
    g02: DataFrame,
    period: Period,
    n: int = 3,
    nulls: NullHandling = "highest",
) -> DataFrame:
    """Return the top and bottom ``n`` host LGAs by revenue per active listing, with one row per census match.

    ``pct_age_25_34`` keeps its published name, but holds a count of people rather than a percentage.
    """
    lga_revenue = compute_mean_monthly_revenue(
        host_mart.filter(period.contains("month_start")), "host_neighbourhood_lga"
    )
    ranked_lgas = top_and_bottom(
        filter_rankable(lga_revenue, "revenue", nulls), "revenue", n
    )
    return (
        ranked_lgas.withColumn("lga_key", F.upper("host_neighbourhood_lga"))
        .join(census.build_lga_code_lookup(lga_codes), "lga_key", "left")
        .join(
            census.extract_numeric_fields(g01, young_adults=census.AGED_25_TO_34),
            "lga_code",
            "left",
        )
        .join(
            census.extract_numeric_fields(
                g02, age=census.MEDIAN_AGE, household=census.HOUSEHOLD_SIZE
            ),
            "lga_code",
            "left",
        )
        .orderBy(
            F.desc("is_top"), F.desc_nulls_first("revenue"), "host_neighbourhood_lga"
        )
        .select(
            *alias_columns(
                performance_group=F.when(F.col("is_top"), f"Top {n}").otherwise(
                    f"Bottom {n}"
                ),
                lga_name="host_neighbourhood_lga",
                avg_revenue_per_active="rounded",
                median_age=F.round("age", 1),
                pct_age_25_34=F.round("young_adults", 1),
                avg_household_size=F.round("household", 2),
            )
        )
    )


def get_age_revenue_points(
    area_mart: DataFrame, suburbs: DataFrame, lga_codes: DataFrame, g02: DataFrame
) -> DataFrame:
    """Join each area's revenue per active listing to the median age of every LGA with a suburb of the same name."""
    suburb_lgas = suburbs.select(
        *alias_columns(suburb_key=F.lower("suburb_name"), lga_key=F.upper("lga_name"))
    )
    return (
        compute_mean_monthly_revenue(area_mart, "listing_neighbourhood")
        .join(suburb_lgas, F.lower("listing_neighbourhood") == F.col("suburb_key"))
        .join(census.build_lga_code_lookup(lga_codes), "lga_key")
        .join(
            census.extract_numeric_fields(g02, median_age=census.MEDIAN_AGE), "lga_code"
        )
        .select(
            "listing_neighbourhood",
            "lga_code",
            "median_age",
            F.col("revenue").alias("avg_rev_active"),
        )
        .dropna()
        .orderBy(F.desc("avg_rev_active"), "listing_neighbourhood", "lga_code")
    )


def fit_age_revenue_regression(points: DataFrame) -> DataFrame:
    """Return one row with the correlation and least-squares fit of ``get_age_revenue_points``; null where undefined."""
    y, x = "avg_rev_active", "median_age"
    slope = F.when(varies(x) & varies(y), F.regr_slope(y, x)).when(varies(x), 0.0)
    return points.agg(
        *alias_columns(
            n_neighbourhoods=F.count("*"),
            pearson_corr=F.round(correlation(y, x), 4),
            slope_rev_per_year=F.round(slope, 4),
            intercept=F.round(F.avg(y) - slope * F.avg(x), 2),
        )
    )


def build_market_profile(
    latest: DataFrame,
    lga_codes: DataFrame,
    g01: DataFrame,
    g02: DataFrame,
    period: Period,
) -> DataFrame:
    """Return each area's rank by revenue per active listing, listings per 1,000 residents and age profile."""
    population = census.census_metrics_by_lga(
        lga_codes, g01, residents=census.RESIDENTS, young_adults=census.AGED_25_TO_34
    )
    median_ages = census.census_metrics_by_lga(
        lga_codes, g02, median_age=census.MEDIAN_AGE
    )
    revenue = F.col("avg_revenue_active")
    residents = F.col("residents")
    # The ranking window covers only one row per area.
    rank = F.rank().over(Window.partitionBy(revenue.isNull()).orderBy(revenue.desc()))
    return (
        _aggregate_area_revenue(latest, period)
        .join(population, "lga_name", "left")
        .join(median_ages, "lga_name", "left")
        .select(
            "lga_name",
            "listings",
            revenue,
            F.when(revenue.isNotNull(), rank).alias("revenue_rank"),
            residents,
            "median_age",
            percentage(F.col("young_adults"), residents).alias("pct_age_25_34"),
            safe_divide(F.col("listings") * 1000, residents).alias("listings_per_1000"),
        )
    )


def compute_census_correlations(
    latest: DataFrame,
    lga_codes: DataFrame,
    tables: dict[str, DataFrame],
    period: Period,
) -> DataFrame:
    """Correlate every field in the census ``tables`` with revenue per active listing across areas."""
    census_metrics = union_all(
        census.all_census_metrics_by_lga(lga_codes, table).withColumn(
            "census_table", F.lit(name)
        )
        for name, table in tables.items()
    )
    return (
        census_metrics.join(
            _aggregate_area_revenue(latest, period).dropna(subset="avg_revenue_active"),
            "lga_name",
        )
        .groupBy("census_table", "field")
        .agg(
            *alias_columns(
                area_count=F.count("*"),
                pearson_corr=correlation("avg_revenue_active", "value"),
            )
        )
    )


def _aggregate_area_revenue(latest: DataFrame, period: Period) -> DataFrame:
    return (
        latest.filter(
            period.contains("month_start") & F.col("listing_neighbourhood").isNotNull()
        )
        .groupBy(F.col("listing_neighbourhood").alias("lga_name"))
        .agg(
            *alias_columns(
                listings=F.count_distinct("listing_id"),
                avg_revenue_active=money_mean(if_active("est_revenue")),
            )
        )
    )
