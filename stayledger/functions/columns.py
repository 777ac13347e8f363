"""Column aliasing helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column to its keyword name, so that names precede expressions in ``select`` and ``agg`` calls."""
    return [
        (F.col(column) if isinstance(column, str) else column).alias(name)
        for name, column in columns.items()
    ]
