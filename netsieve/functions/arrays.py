"""Array helpers that stay fast when a single row holds a very large array."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def length_of(items: Column) -> Column:
    """Return the number of elements, including nulls, or 0 for a null array."""
    return F.coalesce(F.array_size(items), F.lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it.

    Spark does not eliminate common subexpressions inside lambdas, so without this an array that is
    sorted for lookups would be re-sorted for every element.
    """
    return F.transform(F.array(value), body)[0]


def evaluate_once(*columns: Column) -> Column:
    """Wrap named columns so that a ``select`` computes them once, regardless of downstream use.

    Predicate pushdown inlines a regular column's expression into every filter that references it,
    which repeats expensive parsing. Generator output is not inlined.
    """
    return F.inline(F.array(F.struct(*columns)))


def index_by(
    items: Column,
    key: Callable[[Column], Column],
    value: Callable[[Column, Column], Column] = lambda item, pos: pos,
) -> Column:
    """Build a sorted index of an array for ``look_up``, skipping elements with a null key.

    ``value`` maps an element and its position to the value that a lookup returns.
    """
    entries = F.transform(
        items,
        lambda item, pos: F.struct(
            key(item).alias("key"), value(item, pos).alias("value")
        ),
    )
    return F.sort_array(
        F.filter(F.coalesce(entries, F.array()), lambda e: e["key"].isNotNull())
    )


def _bisect_index(index: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the leading keys of ``index`` that satisfy ``predicate``, using binary search."""

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            predicate(F.get(index, candidate - 1)["key"]), candidate
        ).otherwise(count)

    highest_bit = F.length(F.bin(F.size(index))) - 1
    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), advance)


def look_up(index: Column, key: Column) -> Column:
    """Return the smallest value for ``key``, or null if it is missing, in logarithmic time."""
    entry = F.get(index, _bisect_index(index, lambda k: k < key))
    return let(entry, lambda e: F.when(e["key"] == key, e["value"]))


def look_up_all(index: Column, key: Column) -> Column:
    """Return all values for ``key`` in ascending order."""
    end = _bisect_index(index, lambda k: k <= key)
    return let(
        _bisect_index(index, lambda k: k < key),
        lambda start: F.slice(index, start + 1, end - start)["value"],
    )


def is_repeated(index: Column, key: Column) -> Column:
    """Check whether ``key`` occurs more than once in the index."""
    second = F.get(index, _bisect_index(index, lambda k: k < key) + 1)
    return F.coalesce(second["key"] == key, F.lit(False))


def true_condition_names(**conditions: Column) -> Column:
    """Return the sorted names of the conditions that are true."""
    return F.array_compact(
        F.array(*[F.when(conditions[name], name) for name in sorted(conditions)])
    )
