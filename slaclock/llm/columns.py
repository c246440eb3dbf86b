"""Column helpers for work on arrays inside a row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space between words, as a pattern and as letters.
SPACE = "[\\x20\\x09-\\x0D]"
NOT_SPACE = "[^\\x20\\x09-\\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, computing the value once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Words of a text: its runs of characters other than ASCII white space."""
    plain = text
    for space in "\t\n\x0b\f\r":
        plain = F.replace(plain, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(plain, " "), "")


def blocks(items: Column) -> Column:
    """An array cut into about as many arrays as each of them has items; at least one."""
    width = F.greatest(F.ceil(F.sqrt(F.size(items))).cast("int"), F.lit(1))
    return let(width, lambda w: F.transform(F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), w), lambda i: F.slice(items, i + 1, w)))


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each of an array's numbers, that number and all before it joined by an associative ``join``, such as a sum; numbers are 0 or more.

    Arrays are extended within blocks only, so time grows far less than with the square of the array's size.
    """
    number = "array<bigint>"
    last = lambda acc: F.coalesce(F.get(acc, F.size(acc) - 1), F.lit(0).cast("bigint"))
    scan = lambda items: F.aggregate(items, F.array().cast(number), lambda acc, v: F.concat(acc, F.array(join(last(acc), v.cast("bigint")))))

    def joined(parts: Column) -> Column:
        before = scan(F.transform(parts, last))
        return F.flatten(F.transform(parts, lambda part, i: let(
            F.coalesce(F.get(before, i - 1), F.lit(0).cast("bigint")), lambda b: F.transform(part, lambda v: join(b, v)))))

    return let(values, lambda v: let(F.transform(blocks(v), scan), joined))
