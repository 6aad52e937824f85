"""Column expressions. All use built-in Spark functions, so they run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from bonebed.schema import quoted

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a literal column name to a Column, or return an existing Column unchanged."""
    return expr(quoted(column)) if isinstance(column, str) else column
