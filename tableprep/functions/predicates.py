"""Built-in predicates for a :class:`~tableprep.spec.Rule`. Each is true for a violating value.

They follow SQL's three-valued logic, so only :func:`is_missing` flags nulls.
String predicates are in :mod:`tableprep.functions.text`.
"""

from collections.abc import Callable

from pyspark.sql import Column

Predicate = Callable[[Column], Column]


def is_missing(value: Column) -> Column:
    return value.isNull()


def not_in(*allowed: object) -> Predicate:
    return lambda value: ~value.isin(*allowed)


def below(bound: object) -> Predicate:
    return lambda value: value < bound


def above(bound: object) -> Predicate:
    return lambda value: value > bound


def equal_to(other: object) -> Predicate:
    return lambda value: value == other
