"""Column helpers for work on whole arrays inside a row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def positions(n: Column) -> Column:
    """The array 0, 1, ... n - 1."""
    return F.when(n > 0, F.sequence(F.lit(0), (n - 1).cast("int"))).otherwise(F.array().cast("array<int>"))


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def running_totals(values: Column) -> Column:
    """For each element of an array of longs the sum of those before it.

    Sums of blocks come first, so the work stays close to linear in the array's length.
    """

    def of_blocks(v: Column, sums: Column) -> Column:
        starts = F.transform(positions(F.size(sums)), lambda b: total(F.slice(sums, 1, b)))
        return let(
            starts,
            lambda s: F.transform(
                positions(F.size(v)),
                lambda i: F.get(s, F.floor(i / BLOCK).cast("int")) + total(F.slice(v, F.floor(i / BLOCK).cast("int") * BLOCK + 1, i % BLOCK)),
            ),
        )

    def with_sums(v: Column) -> Column:
        sums = F.transform(positions(F.ceil(F.size(v) / BLOCK)), lambda b: total(F.slice(v, b * BLOCK + 1, F.lit(BLOCK))))
        return let(sums, lambda s: of_blocks(v, s))

    return let(values, with_sums)


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda w: w != "")
