"""Linear regression of monthly listing revenue on capacity and area-level census features."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.measures import is_active
from stayledger.functions.numbers import varies
from stayledger.models import census
from stayledger.operators.joins import lookup_join
from stayledger.session import create_local_dataframe

_CENSUS_FEATURES = {
    "median_age": census.MEDIAN_AGE,
    "household_size": census.HOUSEHOLD_SIZE,
    "mortgage": census.MONTHLY_MORTGAGE,
}

# Features are collinear, up to rounding error, if their correlation matrix has an eigenvalue below this.
_MIN_EIGENVALUE = 1e-10


def revenue_regression(
    listings: DataFrame, lga_codes: DataFrame, g02: DataFrame
) -> DataFrame:
    """Fit a least-squares model of revenue for active listings and return one row per term."""
    active = listings.filter(is_active()).withColumnRenamed(
        "listing_neighbourhood", "lga_name"
    )
    training_data = lookup_join(
        active,
        census.census_metrics_by_lga(lga_codes, g02, **_CENSUS_FEATURES),
        ["lga_name"],
        "inner",
    )
    return fit_least_squares(
        training_data, "est_revenue", ["accommodates", *_CENSUS_FEATURES]
    )


def fit_least_squares(
    df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Fit OLS with an intercept on the complete rows. Coefficients are null unless the solution is unique.

    Only summary statistics, computed in a single aggregation, are collected to the driver.
    """
    columns = [*feature_cols, label_col]
    complete_rows = df.select(
        *(F.col(column).cast("double") for column in columns)
    ).dropna()
    count, means, has_variance, covariances = complete_rows.select(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(*map(varies, columns)),
        F.array(
            *(
                F.array(*(F.covar_pop(*sorted((a, b))) for b in columns))
                for a in columns
            )
        ),
    ).first()

    coefficients, r_squared = [None] * len(columns), None
    if all(has_variance[:-1]):
        cov_matrix = np.array(covariances)
        cov_xx = cov_matrix[:-1, :-1]
        cov_xy = cov_matrix[:-1, -1]
        stddevs = np.sqrt(np.diag(cov_xx))
        if (
            np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs)).min()
            > _MIN_EIGENVALUE
        ):
            slopes = np.linalg.solve(cov_xx, cov_xy)
            coefficients = [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]
            r_squared = (
                float(slopes @ cov_xy / cov_matrix[-1, -1])
                if has_variance[-1]
                else None
            )
    rows = [
        (term, value, count, r_squared)
        for term, value in zip(["intercept", *feature_cols], coefficients)
    ]
    return create_local_dataframe(
        df.sparkSession,
        rows,
        "term string, coefficient double, row_count bigint, r_squared double",
    )
