"""Scalar column expressions. All use built-in Spark functions and run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))
