"""Let bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced.

    Without this, Spark re-evaluates an expression inside an array lambda for every element.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
