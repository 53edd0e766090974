"""Statistics and reshaping of one series' values, held in an array, oldest first.

Pass statistics to ``rescaled`` and ``population_spread`` as columns of an earlier projection. An expression
written inside a lambda is computed anew for every element.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    pmod,
    shiftright,
    size,
    sqrt,
    transform,
    when,
)


def array_mean(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value) / size(
        values
    )


def sorted_median(ordered: Column | str) -> Column:
    """The median of an array that is already sorted; the middle two are averaged. It is 0 if there is none."""
    lower, upper = (
        get(ordered, shiftright(size(ordered) - less, 1)) for less in (1, 0)
    )
    return coalesce((lower + upper) / 2, lit(0.0))


def population_stddev_or_one(values: Column | str, mean: Column) -> Column:
    """The population standard deviation, or 1 if all values are equal."""
    squares = aggregate(
        values, lit(0.0), lambda total, value: total + (value - mean) * (value - mean)
    )
    return when(array_min(values) == array_max(values), 1.0).otherwise(
        sqrt(squares / size(values))
    )


def standardize(values: Column | str, center: Column, spread: Column) -> Column:
    return transform(values, lambda value: (value - center) / spread)


def last_values(values: Column | str, count: int) -> Column:
    """The last ``count`` elements, or all if there are fewer."""
    return F.slice(values, greatest(size(values) - count, lit(0)) + 1, count)


def left_pad(values: Column | str, length: int, filler: Column) -> Column:
    """An array of at most ``length`` elements, extended at its start to exactly that many."""
    return concat(array_repeat(filler, length - size(values)), values)


def cyclic_step(step: Column, length: Column | int) -> Column:
    """A step counted from 1, wrapped around so that a forecast of ``length`` steps repeats."""
    return pmod(step - 1, lit(length)) + 1


def patch_starts(n_values: int, length: int, stride: int) -> range:
    """Where each patch starts, counted from 0, once the values are extended by ``stride`` copies of the last."""
    return range(0, n_values + stride - length + 1, stride)
