"""Key-name expressions: case normalisation and key classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from typelens.defaults import KEY_CLASSES, OTHER_CLASS


def normalize_name(name: Column) -> Column:
    """Upper-case a key name by full Unicode case mapping (``ß`` gives ``SS``).

    No trimming: ``" a"`` stays a different key from ``"A"``. Null stays null.
    """
    return F.upper(name)


def key_class(normalized_name: Column, classes=KEY_CLASSES) -> Column:
    """The first class whose member list holds the normalized name exactly."""
    expr = None
    for label, members in classes:
        test = normalized_name.isin(list(members))
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(OTHER_CLASS))
