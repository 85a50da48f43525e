"""Let bindings for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, expr, transform


def let(value: Column | str, body: Callable[[Column], Column] | str) -> Column:
    """Return `body(value)`, evaluating `value` only once however often it is referenced.

    `body` may be a SQL lambda string, which is sent to the JVM in a single call regardless of size.
    """
    if isinstance(body, str):
        return call_function("transform", array(value), expr(body))[0]
    return transform(array(value), body)[0]
