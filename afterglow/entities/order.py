"""Aggregate expressions that select events by log line number."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from afterglow.functions.columns import alias_columns


def last_event(condition: Column, *fields: str, **derived: Column) -> Column:
    """Return a struct of ``line_no`` and the given fields from the last matching event."""
    return F.max(
        F.when(condition, F.struct("line_no", *fields, *alias_columns(derived)))
    )


def first_event(condition: Column, *fields: str, **derived: Column) -> Column:
    return F.min(
        F.when(condition, F.struct("line_no", *fields, *alias_columns(derived)))
    )


def last_line_no(condition: Column) -> Column:
    return F.max(F.when(condition, F.col("line_no")))


def first_line_no(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("line_no")))


def null_if_before(event: str, start_event: str) -> Column:
    """Return ``event``, or null if it precedes ``start_event`` and so belongs to an earlier run."""
    return F.when(
        F.col(f"{event}.line_no") >= F.col(f"{start_event}.line_no"), F.col(event)
    )
