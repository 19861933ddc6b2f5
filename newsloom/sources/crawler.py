"""Infer the schema of landed JSON and detect schema drift between loads."""

import json
import logging
from collections import defaultdict
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.columns import literal
from newsloom.functions.json_values import json_type, members
from newsloom.operators.joins import lookup
from newsloom.sources.catalog import WHOLE_RECORD, register_table
from newsloom.sources.landing import LINE_OPTIONS, parse_lines, read_lines
from newsloom.workspace import store

log = logging.getLogger(__name__)

# Objects with more members than this are assumed to have dynamic keys and are typed as maps.
MAX_STRUCT_MEMBERS = 1000

# Practical limit on the number of field paths in a table schema.
MAX_TABLE_PATHS = 10_000

# A line's shape signature masks its string and numeric values but preserves its keys.
_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_SHAPE_SIGNATURE = rf"""regexp_replace(line, r'("{_STRING_REST}\s*+:)|("){_STRING_REST}|\d++', '$1$2#')"""

_TYPES = {
    bool: "boolean",
    int: "bigint",
    float: "double",
    str: "string",
    list: "array",
    dict: "struct",
}
_PATHS_TYPE = (
    "array<struct<field_path: string, ancestors: array<string>, kinds: array<string>>>"
)


def infer_fields(lines_df: DataFrame) -> DataFrame:
    """Return one row per ``field_path`` found in the lines, such as ``launches[].provider``.

    ``data_type`` is inferred from all non-null values at the path. Integers mixed with other
    numbers widen to 'double'; any other mix falls back to 'string' and excludes the nested
    paths. ``lines_filled`` counts the lines with a non-null value.
    """
    paths_df = _group_by_shape(lines_df).select(
        "line_count", F.inline(F.arrow_udf(_extract_batch_paths, _PATHS_TYPE)("line"))
    )
    typed_fields = store(
        paths_df.selectExpr("*", "posexplode_outer(kinds) AS (pos, kind)")
        .groupBy("field_path")
        .agg(
            F.expr("min(ancestors) AS ancestors"),
            F.expr("sort_array(collect_set(kind)) AS kinds"),
            F.expr("sum(if(pos = 0, line_count, 0)) AS lines_filled"),
        )
        .selectExpr(
            "field_path",
            """CASE WHEN size(kinds) = 1 THEN kinds[0]
                    WHEN kinds = array('bigint', 'double') THEN 'double'
                    ELSE 'string' END AS data_type""",
            "lines_filled",
            "ancestors",
        )
    )
    string_paths_df = typed_fields.frame.filter("data_type = 'string'").selectExpr(
        "field_path AS ancestor"
    )
    ancestors_df = typed_fields.frame.selectExpr(
        "field_path", "explode(ancestors) AS ancestor"
    )
    excluded_df = lookup(
        ancestors_df, string_paths_df, ["ancestor"], "semi", typed_fields.size
    )
    return typed_fields.frame.join(excluded_df, "field_path", "anti")


def crawl(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Infer the schema of all files under ``path`` and register or refresh ``table`` over it.

    Returns all inferred fields, regardless of table limits. Very wide objects are typed as maps.
    If too many paths remain, the table keeps the shallowest and most populated, and types the
    parents of the rest as maps with nested values as JSON strings. If the top-level fields alone
    exceed the limit, the table has a single variant column, ``record``. If no fields are found,
    the catalog is left unchanged.
    """
    fields_df = infer_fields(read_lines(spark, path))
    rows = fields_df.withColumn("members", F.lit(None)).take(MAX_STRUCT_MEMBERS + 1)
    if len(rows) > MAX_STRUCT_MEMBERS:
        priority_order = (F.size("ancestors"), F.desc("lines_filled"), "field_path")
        rows = (
            _with_member_counts(fields_df)
            .orderBy(*priority_order)
            .take(MAX_TABLE_PATHS + 1)
        )
    options = {"recursiveFileLookup": "true", **LINE_OPTIONS}
    if len(rows) > MAX_TABLE_PATHS and not rows[-1].ancestors:
        log.warning(
            "%s holds the fields of %s in the variant %s", table, path, WHOLE_RECORD
        )
        options["singleVariantColumn"] = WHOLE_RECORD
        register_table(
            spark, table, path, "json", f"{WHOLE_RECORD} variant", options=options
        )
    elif rows:
        schema = _table_schema(rows[:MAX_TABLE_PATHS])
        register_table(spark, table, path, "json", schema, options=options)
    return fields_df.drop("ancestors")


def schema_drift(lines_df: DataFrame) -> DataFrame:
    """Return the top-level fields 'added', 'removed' or 'retyped' between consecutive loads."""
    field_types = store(
        parse_lines(_group_by_shape(lines_df, "load_no"))
        .selectExpr(
            "bigint(load_no)",
            f"explode_outer({members('record')}) AS (field_name, value)",
        )
        .groupBy("load_no", "field_name")
        .agg(
            F.expr(
                f"array_join(sort_array(collect_set({json_type('value')})), ',') AS kinds"
            )
        ),
        loads=F.expr("to_json(sort_array(collect_set(load_no)))"),
    )
    loads = literal(json.loads(field_types.totals["loads"]), "array<bigint>")
    current_df = field_types.frame.filter("field_name IS NOT NULL")
    previous_df = current_df.selectExpr(
        f"get({loads}, int(array_position({loads}, load_no))) AS load_no",
        "field_name",
        "kinds AS old_kinds",
    )
    return (
        previous_df.filter("load_no IS NOT NULL")
        .join(
            current_df.withColumnRenamed("kinds", "new_kinds"),
            ["load_no", "field_name"],
            "full",
        )
        .filter("NOT old_kinds <=> new_kinds")
        .selectExpr(
            "load_no",
            "field_name",
            """CASE WHEN old_kinds IS NULL THEN 'added' WHEN new_kinds IS NULL THEN 'removed'
                    ELSE 'retyped' END AS change_kind""",
            "old_kinds",
            "new_kinds",
        )
    )


def _with_member_counts(fields_df: DataFrame) -> DataFrame:
    """Add each path's child count as ``members`` and drop paths nested in very wide objects."""
    parent_path = F.expr("try_element_at(ancestors, -1) AS field_path")
    counts_df = fields_df.groupBy(parent_path).agg(F.expr("count(*) AS members"))
    wide_objects_df = counts_df.filter(f"members > {MAX_STRUCT_MEMBERS}")
    ancestors_df = fields_df.selectExpr(
        "field_path AS below", "explode(ancestors) AS field_path"
    )
    excluded_df = lookup(
        ancestors_df, wide_objects_df, ["field_path"], "semi"
    ).selectExpr("below AS field_path")
    return fields_df.join(excluded_df, "field_path", "anti").join(
        counts_df, "field_path", "left"
    )


def _group_by_shape(lines_df: DataFrame, *keys: str) -> DataFrame:
    """Return a sample ``line`` and ``line_count`` per group of objects with the same structure.

    Callers then only need to extract fields from the samples.
    """
    return (
        parse_lines(lines_df)
        .filter("record IS NOT NULL")
        .groupBy(*keys, F.expr(f"{_SHAPE_SIGNATURE} AS shape"))
        .agg(F.expr("min(line) AS line"), F.expr("count(*) AS line_count"))
    )


def _extract_batch_paths(samples: pa.Array) -> pa.Array:
    list_type = pa.list_(pa.string())
    path_type = pa.struct(
        {"field_path": pa.string(), "ancestors": list_type, "kinds": list_type}
    )
    return pa.array(
        [_extract_paths(json.loads(line)) for line in samples.to_pylist()],
        pa.list_(path_type),
    )


def _extract_paths(record: dict) -> list[dict]:
    entries_by_path: dict[str, dict] = {}
    for name, member_value in record.items():
        for (*ancestors, path), value in _walk([name], member_value):
            default_entry = {"field_path": path, "ancestors": ancestors, "kinds": []}
            entry = entries_by_path.setdefault(path, default_entry)
            if value is not None and _TYPES[type(value)] not in entry["kinds"]:
                entry["kinds"].append(_TYPES[type(value)])
    return list(entries_by_path.values())


def _walk(path_stack: list[str], value: Any) -> Iterator[tuple[list[str], Any]]:
    yield path_stack, value
    if isinstance(value, dict):
        for name, child in value.items():
            yield from _walk([*path_stack, f"{path_stack[-1]}.{name}"], child)
    elif isinstance(value, list):
        for child in value:
            yield from _walk([*path_stack, f"{path_stack[-1]}[]"], child)


def _table_schema(fields: list[Row]) -> str:
    """Build the schema DDL, keeping the most populated field when names differ only in case."""
    children_by_parent = defaultdict(list)
    for field in sorted(
        fields, key=lambda field: (field.lines_filled, field.field_path)
    ):
        children_by_parent[field.ancestors[-1] if field.ancestors else None].append(
            field
        )

    def render_columns(parent: str | None) -> str:
        prefix = "" if parent is None else f"{parent}."
        unique_fields = {
            field.field_path.lower(): field for field in children_by_parent[parent]
        }
        return ", ".join(
            f"`{field.field_path.removeprefix(prefix).replace('`', '``')}` {render_type(field)}"
            for _, field in sorted(unique_fields.items())
        )

    def render_type(field: Row) -> str:
        children = children_by_parent[field.field_path]
        if field.data_type == "struct" and len(children) < (field.members or 0):
            return "map<string, string>"
        if field.data_type == "array":
            return f"array<{render_type(children[0]) if children else 'string'}>"
        if field.data_type == "struct":
            return (
                f"struct<{render_columns(field.field_path)}>" if children else "string"
            )
        return field.data_type

    return render_columns(None)
