"""Audit place names that are missing from the lookup tables and suggest corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.columns import alias_columns
from stayledger.functions.keys import strip_lga_prefix, trim_and_lower
from stayledger.operators.joins import lookup_join, union_all
from stayledger.operators.ranking import top_ranked
from stayledger.operators.similarity import edit_distance_join

# The lookups that resolve a place name to a census record, in join order.
_LOOKUP_STEPS = ("suburb", "code", "census")


def find_match_gaps(
    raw: DataFrame, suburbs: DataFrame, codes: DataFrame, g02: DataFrame
) -> DataFrame:
    """Return host and listing neighbourhoods with no census match, with the failed lookup and affected row counts."""
    places = raw.unpivot(
        "listing_id",
        ["host_neighbourhood", "listing_neighbourhood"],
        "column_name",
        "place_name",
    )
    keyed_places = places.filter(F.col("place_name").isNotNull()).withColumn(
        "name_key", F.lower("place_name")
    )
    # A listing neighbourhood is already an LGA name, so it passes the suburb lookup even if it matches no table.
    steps_passed = F.coalesce(
        "steps_passed", (F.col("column_name") == "listing_neighbourhood").cast("int")
    )
    return (
        lookup_join(
            keyed_places,
            _count_matched_lookups(suburbs, codes, g02),
            ["column_name", "name_key"],
        )
        .filter(steps_passed < len(_LOOKUP_STEPS))
        .groupBy(
            "column_name",
            "place_name",
            F.get(F.lit(list(_LOOKUP_STEPS)), steps_passed).alias("failed_step"),
        )
        .agg(
            *alias_columns(
                row_count=F.count("*"), listing_count=F.count_distinct("listing_id")
            )
        )
    )


def suggest_name_corrections(
    raw: DataFrame, suburbs: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return each unmatched host neighbourhood with the closest suburb name within ``max_distance`` edits."""
    place = "host_neighbourhood"
    suburb = "suburb_name"
    places = (
        raw.groupBy(trim_and_lower(place).alias(place))
        .agg(F.count("*").alias("row_count"))
        .filter(F.col(place) != "")
    )
    known_suburbs = (
        suburbs.select(trim_and_lower(suburb).alias(suburb))
        .filter(F.col(suburb) != "")
        .distinct()
    )
    matches_by_distance = (
        edit_distance_join(places, place, known_suburbs, suburb, max_distance)
        .groupBy(place, "edit_distance")
        .agg(*alias_columns(suburb_name=F.min(suburb), tied_suburbs=F.count("*")))
    )
    best_matches = top_ranked(
        matches_by_distance, [place], [F.asc("edit_distance")], places=1
    )
    unmatched = places.join(best_matches, place, "left").filter(
        ~F.col("edit_distance").eqNullSafe(0)
    )
    return unmatched.select(
        place, "row_count", suburb, "edit_distance", "tied_suburbs"
    ).fillna({"tied_suburbs": 0})


def _count_matched_lookups(
    suburbs: DataFrame, codes: DataFrame, g02: DataFrame
) -> DataFrame:
    """Return the maximum number of lookup steps passed for each name in the lookup tables."""
    census_lgas = g02.select(
        strip_lga_prefix("lga_code").alias("lga_code"), F.lit(True).alias("in_census")
    ).distinct()
    max_steps = F.max("steps_passed").alias("steps_passed")
    lga_steps = (
        codes.filter(F.col("lga_code").isNotNull())
        .join(census_lgas, "lga_code", "left")
        .withColumn(
            "steps_passed",
            F.when(F.col("in_census"), len(_LOOKUP_STEPS)).otherwise(
                _LOOKUP_STEPS.index("census")
            ),
        )
        .groupBy(F.lower("lga_name").alias("name_key"))
        .agg(max_steps)
    )
    suburb_steps = (
        suburbs.filter(F.col("lga_name").isNotNull())
        .join(lga_steps, F.lower("lga_name") == F.col("name_key"), "left")
        .fillna({"steps_passed": _LOOKUP_STEPS.index("code")})
        .groupBy(F.lower("suburb_name").alias("name_key"))
        .agg(max_steps)
    )
    steps_by_column = {
        "host_neighbourhood": suburb_steps,
        "listing_neighbourhood": lga_steps,
    }
    return union_all(
        df.withColumn("column_name", F.lit(column))
        for column, df in steps_by_column.items()
    )
