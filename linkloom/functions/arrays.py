"""Helpers for building expressions from higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced.

    Spark would otherwise re-evaluate an expression inside a lambda for every array element.
    """
    return get(transform(array(value), body), 0)


def let_sql(body: str, **bindings: str) -> str:
    """Build SQL for ``body`` with ``bindings``, each evaluated once and visible to later ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def running_aggregate_sql(values: str, combine_sql: str, reverse: bool = False) -> str:
    """Build SQL for an inclusive prefix scan of an array, or a suffix scan if ``reverse`` is set.

    ``combine_sql`` is an associative expression over two partial aggregates, ``earlier`` and
    ``later``. Each pass doubles the stride, because appending to an accumulator instead would copy
    it for every element.
    """
    neighbor = "partials[place + stride]" if reverse else "partials[place - stride]"
    has_neighbor = "place + stride < size(partials)" if reverse else "place >= stride"
    earlier, later = ("own", neighbor) if reverse else (neighbor, "own")
    merged = combine_sql.replace("earlier", earlier).replace("later", later)
    max_exponent = "int(log2(greatest(size(given) - 1, 1)))"
    scan = f"""aggregate(
        transform(sequence(0, {max_exponent}), power -> shiftleft(1, power)), given,
        (partials, stride) -> transform(partials, (own, place) -> if({has_neighbor}, {merged}, own)))"""
    return let_sql(scan, given=values)
