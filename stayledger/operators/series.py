"""Gap filling for monthly time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.dates import to_month_index, monthly_window


def forward_fill_months(df: DataFrame, keys: Sequence[str], until: Column) -> DataFrame:
    """Forward-fill missing months up to each key's next row, but no later than ``until``.

    ``df`` must have one row per key and ``month_start``. ``was_seen`` is true for original rows and false for filled ones.
    """
    month_index = to_month_index("month_start")
    missing_months = (
        F.least(
            F.lead(month_index).over(monthly_window(*keys)) - 1, to_month_index(until)
        )
        - month_index
    )
    return (
        df.withColumn("missing", F.greatest(missing_months, F.lit(0)))
        .withColumn("later", F.explode(F.sequence(F.lit(0), "missing")))
        .withColumns(
            {
                "month_start": F.add_months("month_start", "later"),
                "was_seen": F.col("later") == 0,
            }
        )
        .drop("missing", "later")
    )
