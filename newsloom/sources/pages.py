"""Parse response pages from the web service and extract their records.

A page is usable if its status is 200 and its body is a well-formed JSON object
with a ``results`` array. Its records are the elements with an integer ``id``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from newsloom.functions.columns import evaluate_once
from newsloom.functions.json_values import member, parse_object
from newsloom.operators.ordering import (
    MAX_PRUNED_TOP,
    first_per_key,
    number_rows,
    top_per_group,
)
from newsloom.schemas import RECORD_FIELDS
from newsloom.session import allow_duplicate_json_keys

RESPONSE_ORDER = "page_no, place"

# The record type is the singular form of the endpoint, e.g. 'articles' -> 'article'.
RECORD_TYPE = r"regexp_replace(endpoint, r's\z', '')"


def field_expressions(*names: str) -> list[str]:
    """Build SQL expressions that decode declared fields from the variant column ``record``."""
    return [
        f"{member('record', name, RECORD_FIELDS[name])} AS {name}" for name in names
    ]


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Add each page's ``results`` as an array of variants, or null if the page is unusable."""
    allow_duplicate_json_keys(pages_df.sparkSession)
    results_expr = member(parse_object("body"), "results", "array<variant>")
    return pages_df.selectExpr(
        "*", f"{evaluate_once(f'if(status = 200, {results_expr}, NULL)')} AS results"
    )


def elements(parsed_df: DataFrame) -> DataFrame:
    """Explode ``results`` into rows with a zero-based ``place``, the ``record`` and its ``id``."""
    exploded_df = parsed_df.selectExpr(
        "* EXCEPT (body, results)", "posexplode(results) AS (place, record)"
    )
    return exploded_df.selectExpr("*", *field_expressions("id"))


def extract_records(parsed_df: DataFrame) -> DataFrame:
    """Return the elements that have an integer ID, tagged with their ``type``."""
    return (
        elements(parsed_df)
        .filter("id IS NOT NULL")
        .selectExpr("*", f"{RECORD_TYPE} AS type")
    )


def first_records(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate records by type and ID.

    Keeps the first record in response order, even if a later duplicate is newer.
    """
    records_df = extract_records(parsed_df).select(
        "type", "id", "page_no", "place", "record"
    )
    return first_per_key(records_df, ["type", "id"], RESPONSE_ORDER)


def slice_listing(
    pages_df: DataFrame,
    limit: int = 10,
    offset: int = 1,
    columns: Sequence[str] = ("title", "published_at"),
) -> DataFrame:
    """Return up to ``limit`` records per endpoint, starting at the zero-based ``offset``.

    Each listing is deduplicated by ID before slicing, keeping the first occurrence.
    """
    decoded_df = extract_records(parse_pages(pages_df)).selectExpr(
        "endpoint", "id", "page_no", "place", *field_expressions(*columns)
    )
    listing_df = first_per_key(decoded_df, ["endpoint", "id"], RESPONSE_ORDER)
    end = offset + limit
    if end <= MAX_PRUNED_TOP:
        numbered_df = top_per_group(
            listing_df, ["endpoint"], RESPONSE_ORDER, end, "number"
        )
    else:
        numbered_df = number_rows(
            listing_df, ["page_no", "place"], "number", within="endpoint"
        ).frame
    return numbered_df.filter(f"number > {offset} AND number <= {end}").selectExpr(
        "endpoint", "number - 1 AS listing_position", "id", *columns
    )
