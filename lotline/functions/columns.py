"""General helpers for composing column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it.

    Spark does not eliminate common subexpressions inside lambdas or filters.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def bind_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``body`` with ``name`` bound to ``value``; the SQL equivalent of ``bind``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def compute_once(**columns: Column) -> Column:
    """Project named columns so that downstream filters reuse them instead of recomputing them."""
    return F.inline_outer(F.array(record(**columns)))


def compute_once_sql(*columns: str) -> str:
    """Build the SQL version of ``compute_once`` from ``<expression> AS <name>`` strings."""
    return f"inline(array(struct({', '.join(columns)})))"


def record(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def total(
    items: Column, value_fn: Callable[[Column], Column] = lambda item: item
) -> Column:
    """Sum ``value_fn`` over an array, returning 0.0 for an empty array."""
    return F.aggregate(items, F.lit(0.0), lambda acc, item: acc + value_fn(item))


def string_map_literal(entries: Mapping[str, str]) -> Column:
    """Build a ``map<string,string>`` literal."""
    literals = [F.lit(text) for entry in entries.items() for text in entry]
    return F.create_map(*literals).cast("map<string,string>")


def first_matching_label(*cases: tuple[Column, str], otherwise: str | None) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    return F.coalesce(
        *[F.when(condition, label) for condition, label in cases], F.lit(otherwise)
    )


def hash_key(*values: Column | str) -> Column:
    """Hash non-null values into a deterministic 16-byte key that tasks can compute without coordination."""
    hex_hashes = [
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *values)), 16, "0") for seed in (1, 2)
    ]
    return F.unhex(F.concat(*hex_hashes))
