"""Let bindings that evaluate an intermediate value only once within an expression.

Spark inlines a column expression at every reference and does not eliminate common subexpressions
across conditional branches or lambda calls. This multiplies the cost of running a regex over a
whole page. Passing the value through a single-element array avoids the repeated evaluation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, explode, expr, transform

ColumnOrName = Column | str


def bind(value: ColumnOrName, body: Callable[[Column], Column] | str) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, a callable or SQL lambda (``x -> ...``)."""
    if isinstance(body, str):
        return call_function("transform", array(value), expr(body))[0]
    return transform(array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so a later filter does not re-evaluate it.

    Predicate pushdown would duplicate the expression, but cannot move the filter past a generator.
    """
    return explode(array(value))


def sql_let(name: str, value: str, body: str) -> str:
    """Build a SQL expression that binds ``name`` to ``value`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def sql_text(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
