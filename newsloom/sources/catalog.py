"""Register and read file-backed catalog tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom import filesystem
from newsloom.schemas import ARTICLE_FIELDS, AUTHORS_TYPE
from newsloom.session import allow_duplicate_json_keys

# The single variant column used when records have too many fields for one column each.
WHOLE_RECORD = "record"


class MissingTableError(LookupError):
    """Raised when a table does not exist in the catalog."""


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    file_format: str,
    schema: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Create or replace an external table at ``path``.

    Only the table definition is replaced. Managed tables are rejected because
    dropping one would delete its files.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    # The catalog would resolve a relative path against its own warehouse directory.
    location = _quote_literal(filesystem.qualify_path(spark, path))
    clauses = [f"({schema}) USING {file_format} LOCATION {location}"]
    if options:
        pairs = (
            f"{_quote_literal(key)} = {_quote_literal(value)}"
            for key, value in options.items()
        )
        clauses.append(f"OPTIONS ({', '.join(pairs)})")
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(partition_by)})")
    spark.sql(f"CREATE TABLE IDENTIFIER({_quote_literal(name)}) {' '.join(clauses)}")
    if partition_by:
        spark.catalog.recoverPartitions(name)


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a persistent view, visible to all sessions that share the catalog."""
    spark.sql(f"CREATE OR REPLACE VIEW IDENTIFIER({_quote_literal(name)}) AS {query}")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table after refreshing its file listing."""
    if not spark.catalog.tableExists(name):
        raise MissingTableError(
            f"The catalog has no table {name}; land and register it first"
        )
    allow_duplicate_json_keys(spark)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def read_articles(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table and conform its inferred schema to the article schema.

    Missing columns are filled with nulls and the rest are cast where possible.
    """
    df = read_table(spark, name)
    if df.dtypes == [(WHOLE_RECORD, "variant")]:
        string_columns = (
            F.try_variant_get(WHOLE_RECORD, f"$.{key}", "string")
            for key in ARTICLE_FIELDS
        )
        df = df.select(*string_columns).toDF(*ARTICLE_FIELDS)
    source_types = dict(df.dtypes)
    return df.selectExpr(
        *(
            f"{_cast_column(column, source_types.get(column), target_type)} AS {column}"
            for column, target_type in ARTICLE_FIELDS.items()
        )
    )


def _cast_column(column: str, source_type: str | None, target_type: str) -> str:
    if source_type is None:
        return f"cast(NULL AS {target_type})"
    if source_type == target_type.replace(" ", ""):
        return column
    if target_type != AUTHORS_TYPE:
        return f"try_cast({column} AS {target_type})"
    # The crawler represents mixed-type values as JSON strings.
    if source_type == "string":
        return f"try_cast(try_parse_json({column}) AS {target_type})"
    if source_type == "array<string>":
        return f"try_cast(transform({column}, text -> try_parse_json(text)) AS {target_type})"
    return (
        f"try_variant_get(to_variant_object(array({column})), '$[0]', '{target_type}')"
    )


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
