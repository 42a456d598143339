"""Building blocks for column expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Column, or a SQL expression string when it comes from configuration.
type Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Parse a SQL expression string, or return an existing Column unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots and other special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(*path: str) -> Column:
    """Reference a column or nested field by its exact name."""
    return F.col(".".join(map(quoted, path)))


def struct_of(names: Iterable[str]) -> Column:
    """Build a struct from the named columns. Structs compare field by field; nulls sort first and compare equal."""
    return F.struct(*map(quoted, names))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    conditions = list(conditions)
    return reduce(operator.and_, conditions) if conditions else F.lit(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else F.lit(False)


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false, so that negating it selects exactly the remaining rows."""
    return F.coalesce(condition, F.lit(False))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Spark would otherwise re-evaluate an expression used inside an array lambda for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def typed_null(sql_type: str) -> Column:
    """Return a null literal of the given type."""
    return F.lit(None).cast(sql_type)


def empty_array(element_type: str) -> Column:
    """Return an empty array with the given element type."""
    return F.array().cast(f"array<{element_type}>")
