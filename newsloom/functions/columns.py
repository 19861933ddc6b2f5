"""General-purpose SQL expression helpers."""

import json
from typing import Any


def evaluate_once(expr: str) -> str:
    """Wrap a top-level column expression so it is evaluated exactly once per row.

    Spark inlines a regular column's expression into every filter on it, including
    those it infers for joins and explodes. It cannot inline a generator's output,
    while filters on other columns are still pushed down to the scan.
    """
    return f"explode(array({expr}))"


def let(name: str, expr: str, body: str) -> str:
    """Evaluate ``expr`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({expr}), {name} -> {body})[0]"


def literal(value: Any, data_type: str) -> str:
    """Encode a possibly nested Python value as a single constant that is safe to embed in SQL."""
    json_text = json.dumps([value], separators=(",", ":"), default=str)
    escaped = json_text.replace("'", r"\u0027").replace("$", r"\u0024")
    return f"from_json(r'{escaped}', 'array<{data_type}>')[0]"


def array_length(values: str) -> str:
    """Return the array length as a bigint, or null for a null array."""
    return f"bigint(array_size({values}))"


def most_frequent(value: str, count: str) -> str:
    """Aggregate to the non-null ``value`` with the highest ``count``, taking the lowest on ties."""
    return f"min_by({value}, if({value} IS NOT NULL, struct(-{count}, {value}), NULL))"
