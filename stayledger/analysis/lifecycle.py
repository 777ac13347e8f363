"""Listing churn and retention. Inputs have one row per listing and month, so the month count bounds every window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.columns import alias_columns
from stayledger.functions.dates import (
    get_first_month,
    lag_calendar_month,
    get_last_month,
    to_month_index,
    monthly_window,
    has_next_month,
)
from stayledger.functions.measures import is_active
from stayledger.functions.numbers import money_total, safe_divide
from stayledger.operators.series import forward_fill_months


def compute_turnover(latest: DataFrame) -> DataFrame:
    """Count new, continuing, returning and leaving listings per area and month. Leaving is null for the last month."""
    listing_window = monthly_window("listing_id")
    months_since_last_seen = to_month_index("month_start") - to_month_index(
        F.lag("month_start").over(listing_window)
    )
    listing_months = latest.withColumns(
        {
            "months_away": months_since_last_seen,
            "stays_on": has_next_month(listing_window),
        }
    )
    counts = listing_months.groupBy("listing_neighbourhood", "month_start").agg(
        *alias_columns(
            listings=F.count("*"),
            new_listings=F.count_if(F.col("months_away").isNull()),
            continuing_listings=F.count_if(F.col("months_away") == 1),
            returning_listings=F.count_if(F.col("months_away") > 1),
            leaving_listings=F.count_if(~F.col("stays_on")),
        )
    )
    is_before_last_month = F.col("month_start") < get_last_month(latest)
    return counts.withColumn(
        "leaving_listings", F.when(is_before_last_month, F.col("leaving_listings"))
    )


def find_active_spells(latest: DataFrame) -> DataFrame:
    """Return each listing's runs of consecutive active months, with their stays, revenue and end reason."""
    listing_window = monthly_window("listing_id")
    spells = (
        latest.withColumn("stays_on", has_next_month(listing_window))
        .filter(is_active())
        # Gaps and islands: month index minus row number is constant within a spell, so it serves as the spell id.
        .withColumn(
            "spell", to_month_index("month_start") - F.row_number().over(listing_window)
        )
        .groupBy("listing_id", "spell")
        .agg(
            *alias_columns(
                first_month=F.min("month_start"),
                last_month=F.max("month_start"),
                months=F.count("*").cast("int"),
                total_stays=F.sum("stays_in_month"),
                total_revenue=money_total("est_revenue").cast("double"),
                stays_on=F.bool_and("stays_on"),
            )
        )
    )
    end_reason = (
        F.when(F.col("last_month") == get_last_month(latest), "open")
        .when(F.col("stays_on"), "inactive")
        .otherwise("absent")
    )
    return spells.withColumn("end_reason", end_reason).drop("spell", "stays_on")


def compute_cohort_retention(latest: DataFrame) -> DataFrame:
    """Group listings into cohorts by first month seen, and compute each cohort's monthly listed and active shares."""
    cohort_counts = (
        latest.withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("listing_id"))
        )
        .groupBy("cohort_month", "month_start")
        .agg(*alias_columns(listed=F.count("*"), active=F.count_if(is_active())))
        .withColumn(
            "cohort_listings", F.first("listed").over(monthly_window("cohort_month"))
        )
    )
    listed, active = (
        F.when(F.col("was_seen"), F.col(count_col)).otherwise(0)
        for count_col in ("listed", "active")
    )
    cohort_size = F.col("cohort_listings")
    return forward_fill_months(
        cohort_counts, ["cohort_month"], until=get_last_month(latest)
    ).select(
        "cohort_month",
        (to_month_index("month_start") - to_month_index("cohort_month")).alias(
            "months_since"
        ),
        cohort_size,
        *alias_columns(
            listed=listed,
            active=active,
            listed_share=safe_divide(listed, cohort_size),
            active_share=safe_divide(active, cohort_size),
        ),
    )


def build_revenue_bridge(latest: DataFrame) -> DataFrame:
    """Decompose each area's month-over-month revenue change into four additive effects.

    A listing with revenue in the area in both months contributes a ``price_effect`` (at the previous month's stays)
    and a ``stays_effect`` (at the current price). Any other listing's full revenue counts as ``entered`` or ``exited``.
    """
    listing_window = monthly_window("listing_id", "listing_neighbourhood")
    priced_listings = latest.filter(
        is_active() & F.col("price").isNotNull()
    ).withColumns(
        {
            "price_before": lag_calendar_month("price", listing_window),
            "stays_before": lag_calendar_month("stays_in_month", listing_window),
            "stays_on": has_next_month(listing_window),
        }
    )
    price = F.col("price")
    revenue = F.col("est_revenue")
    current_month_amounts = {
        "entered": F.when(F.col("price_before").isNull(), revenue),
        "price_effect": (price - F.col("price_before")) * F.col("stays_before"),
        "stays_effect": price * (F.col("stays_in_month") - F.col("stays_before")),
        "revenue": revenue,
    }
    next_month_amounts = {
        "previous_revenue": revenue,
        "exited": F.when(~F.col("stays_on"), -revenue),
    }
    totals = {
        name: F.sum(amount)
        for name, amount in (next_month_amounts | current_month_amounts).items()
    }
    monthly_totals = priced_listings.groupBy(
        "listing_neighbourhood", "month_start"
    ).agg(*alias_columns(**totals))

    # Each row is emitted twice: delay 0 carries the current month's amounts, and delay 1 those for the next month.
    def sum_for_month(name: str) -> Column:
        return (
            money_total(
                F.when(F.col("delay") == int(name in next_month_amounts), F.col(name))
            )
            .cast("double")
            .alias(name)
        )

    month = F.col("month_start")
    return (
        monthly_totals.withColumn("delay", F.explode(F.lit([0, 1])))
        .groupBy(
            "listing_neighbourhood", F.add_months(month, "delay").alias("month_start")
        )
        .agg(*map(sum_for_month, totals))
        .filter((month > get_first_month(latest)) & (month <= get_last_month(latest)))
    )
