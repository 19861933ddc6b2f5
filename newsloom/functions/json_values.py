"""Strict JSON parsing using Spark's variant type.

A variant preserves undeclared fields and distinguishes ``7`` from ``7.0`` and
``"7"``, so one mistyped value never invalidates the rest of its record.
"""

from newsloom.functions.columns import let


def parse_object(text: str) -> str:
    """Parse the text as a variant, or return null unless it is exactly one valid JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text
    is parsed as the first element of an array, followed by its own hash as a sentinel.
    """
    sentinel = f"xxhash64({text})"
    parsed = let(
        "pair",
        f"try_parse_json(concat('[', {text}, ',', string({sentinel}), ']'))",
        f"if(try_variant_get(pair, '$[1]', 'bigint') = {sentinel}, variant_get(pair, '$[0]'), NULL)",
    )
    return rf"if({text} RLIKE r'\A\s*\{{', {parsed}, NULL)"


def member(variant: str, name: str, data_type: str) -> str:
    """Extract an object field as ``data_type``, or null if it is missing or has the wrong type.

    Integers and booleans are not coerced from other types; any value can be read as a string.
    """
    converted = f"try_variant_get({variant}, '$.{name}', '{data_type}')"
    if data_type not in ("bigint", "boolean"):
        return converted
    source_type = f"schema_of_variant(try_variant_get({variant}, '$.{name}'))"
    return f"if({source_type} = '{data_type.upper()}', {converted}, NULL)"


def members(variant: str) -> str:
    """Convert an object to a map from field names to variants."""
    return f"try_variant_get({variant}, '$', 'map<string, variant>')"


def json_type(variant: str) -> str:
    """Return 'array', 'boolean', 'number', 'object' or 'string', or null for JSON null."""
    return let(
        "spark_type",
        f"substring_index(schema_of_variant({variant}), '<', 1)",
        """CASE WHEN spark_type IN ('ARRAY', 'BOOLEAN', 'OBJECT', 'STRING') THEN lower(spark_type)
                WHEN spark_type != 'VOID' THEN 'number' END""",
    )
