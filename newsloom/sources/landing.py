"""Read landed newline-delimited JSON, isolating parse errors to individual lines."""

from pyspark.sql import DataFrame, SparkSession

from newsloom import filesystem
from newsloom.functions.columns import evaluate_once
from newsloom.functions.json_values import member, parse_object
from newsloom.schemas import RECORD_FIELDS
from newsloom.session import allow_duplicate_json_keys
from newsloom.sources.catalog import register_table, register_view

# Without an explicit separator, an embedded carriage return would terminate the line.
LINE_OPTIONS = {"lineSep": "\n"}

_STATUS_EXPR = f"""CASE
    WHEN record IS NULL THEN 'malformed'
    WHEN {member("record", "id", "bigint")} IS NULL THEN 'bad_id'
    WHEN {member("record", "authors", "array<variant>")} IS NULL
         AND {member("record", "authors", "string")} IS NOT NULL THEN 'bad_authors'
    ELSE 'ok' END"""

_NOT_BLANK = "trim(line) != ''"

# Projections applied in order to decode a raw line into a record.
_DECODE_PROJECTIONS = (
    ("*", f"{evaluate_once(parse_object('line'))} AS record"),
    ("*", f"{evaluate_once(_STATUS_EXPR)} AS status"),
    (
        "* EXCEPT (record)",
        *(
            f"{member('record', name, data_type)} AS {name}"
            for name, data_type in RECORD_FIELDS.items()
        ),
    ),
)


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively read all files under ``paths`` into a ``line`` column, skipping missing paths."""
    existing_paths = [path for path in paths if filesystem.exists(spark, path)]
    if not existing_paths:
        return spark.range(0).selectExpr("'' AS line")
    reader = spark.read.schema("line string").options(
        recursiveFileLookup=True, **LINE_OPTIONS
    )
    return reader.text(existing_paths)


def register_landing(spark: SparkSession, name: str, path: str) -> None:
    """Register a landing directory partitioned by load, using the declared record schema.

    Spark's JSON reader would accept arrays and lines with trailing text as
    records. To avoid this, the table ``<name>_lines`` exposes the raw lines, and
    ``name`` is a persistent view that decodes them like ``decode_lines``.
    """
    lines_table = f"{name}_lines"
    schema = "line string, load_no bigint"
    register_table(spark, lines_table, path, "text", schema, ["load_no"], LINE_OPTIONS)
    query = f"SELECT * FROM {lines_table} WHERE {_NOT_BLANK}"
    for columns in _DECODE_PROJECTIONS:
        query = f"SELECT {', '.join(columns)} FROM ({query})"
    allow_duplicate_json_keys(spark)
    register_view(spark, name, query)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line`` into the variant ``record``, null unless it is a single valid JSON object."""
    allow_duplicate_json_keys(lines_df.sparkSession)
    return lines_df.selectExpr(*_DECODE_PROJECTIONS[0])


def decode_lines(lines_df: DataFrame) -> DataFrame:
    """Decode non-blank lines, adding the declared record fields and a validation ``status``.

    The status is the first match among 'malformed', 'bad_id' (not a JSON
    integer), 'bad_authors' (neither null nor an array) and 'ok'. Missing fields
    and type mismatches become null; unknown fields are ignored.
    """
    parsed_df = parse_lines(lines_df.filter(_NOT_BLANK))
    return parsed_df.selectExpr(*_DECODE_PROJECTIONS[1]).selectExpr(
        *_DECODE_PROJECTIONS[2]
    )
