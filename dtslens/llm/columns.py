"""Helpers for column expressions on arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once; written out in a lambda, it would be for every element."""
    return F.transform(F.array(value), body)[0]
