"""Small additions to ``pyspark.sql.functions``."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def fill_null(column: ColumnOrName, default: object) -> Column:
    """Replace nulls in ``column`` with the literal ``default``."""
    return F.coalesce(column, F.lit(default))


def count_status(status: str) -> Column:
    """Count the rows whose ``status`` column exactly matches the given value."""
    return F.count_if(F.col("status") == status)


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap an expensive ``column`` in a generator to block predicate pushdown.

    The optimizer pushes a filter below a plain projection by inlining the projected expression
    once per reference. It cannot push a filter below the generator that produces its input.
    """
    return F.explode(F.array(column))
