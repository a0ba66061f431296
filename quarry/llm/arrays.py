"""Column expressions over long arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, and not again for every element that ``body`` goes through."""
    return F.transform(F.array(value), body)[0]


def block_size(length: Column) -> Column:
    """The size of blocks that an array of this length is cut into, so that there are as many blocks as elements in one."""
    return F.ceil(F.sqrt(F.greatest(length, F.lit(1)))).cast("int")


def running(values: Column, combine: Callable[[Column, Column], Column], start: Column) -> Column:
    """``start``, and the combination of it with the first element, the first two, and so on to all.

    ``combine`` must be associative, and ``start`` must change nothing.  Appending
    to an array copies it, so results are built in blocks and then put together.
    """
    append = lambda done, x: F.concat(done, F.array(combine(F.element_at(done, -1), x)))
    scan = lambda own: F.aggregate(own, F.array(start), append)

    def join(inner: Column) -> Column:
        firsts = scan(F.transform(inner, lambda own: F.element_at(own, -1)))
        shifted = lambda before: F.transform(
            inner, lambda own, i: F.transform(F.slice(own, 1, F.size(own) - 1), lambda x: combine(F.get(before, i), x))
        )
        return bind(firsts, lambda before: F.concat(F.flatten(shifted(before)), F.array(F.element_at(before, -1))))

    def blocks(own: Column) -> Column:
        size = block_size(F.size(own))
        return F.transform(F.sequence(F.lit(0), F.size(own) - 1, size), lambda i: scan(F.slice(own, i + 1, size)))

    return bind(values, lambda own: F.when(F.size(own) > 0, bind(blocks(own), join)).otherwise(F.array(start)))
