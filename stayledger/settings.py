"""Reporting dates. Every job takes them as parameters so that results are reproducible."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both ends."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"the period ends on {self.last_day}, before it starts on {self.first_day}"
            )

    def contains(self, column: str) -> Column:
        return F.col(column).between(self.first_day, self.last_day)


# Fallback date for observations with no scrape date.
AS_OF = date(2021, 10, 15)

# Default twelve-month period for the annual analyses.
REPORT_PERIOD = Period(date(2020, 5, 1), date(2021, 4, 30))

# Models are trained on earlier months and score from this month onwards.
FIRST_SCORED_MONTH = date(2021, 3, 1)
