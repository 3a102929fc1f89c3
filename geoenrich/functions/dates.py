"""Dates of readings, which arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def real_date(column: str) -> Column:
    """The date that text of the form ``yyyy-MM-dd`` names; NULL for other text and for days that don't exist."""
    return F.when(F.col(column).rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(column, "yyyy-MM-dd"))
