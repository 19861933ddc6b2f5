"""Write records to the landing directory as newline-delimited JSON."""

from pyspark.sql import DataFrame

from newsloom.functions.columns import let, literal
from newsloom.functions.json_values import members
from newsloom.operators.partitions import limit_split_size
from newsloom.schemas import RECORD_FIELDS


def json_line(*extra_columns: str) -> str:
    """Build SQL that serializes the variant ``record`` and ``extra_columns`` as one JSON line.

    All source fields are preserved, whether or not the schema declares them.
    Declared fields missing from the record are written as explicit nulls.
    """
    extra_names = literal(extra_columns, "array<string>")
    declared_names = literal(
        [name for name in RECORD_FIELDS if name not in extra_columns], "array<string>"
    )
    extra_entries = ", ".join(
        f"'{name}', cast({name} AS variant)" for name in extra_columns
    )
    merged_expr = let(
        "own",
        members("record"),
        f"""map_concat(
            map_filter(own, (name, value) -> NOT array_contains({extra_names}, name)),
            map_from_entries(transform(
                array_except({declared_names}, map_keys(own)), name -> (name, cast(NULL AS variant)))),
            map({extra_entries}))""",
    )
    return f"to_json({merged_expr})"


def type_folder(landing: str, record_type: str) -> str:
    """Return the landing partition path for a record type."""
    return f"{landing}/type={record_type}"


def replace_landing(
    records_df: DataFrame, landing: str, compression: str | None = None
) -> None:
    """Overwrite the partition of each ``type`` present in ``records_df``.

    New files are staged and swapped in on commit, so a failed run preserves the
    existing data. Partitions with no incoming records are left unchanged.
    """
    lines_df = records_df.selectExpr("type", f"{json_line('type')} AS line")
    writer = lines_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    with limit_split_size(records_df.sparkSession):
        writer.partitionBy("type").text(landing, compression)


def append_lines(lines_df: DataFrame, landing: str) -> None:
    """Append the ``line`` column as text files partitioned by ``load_no``.

    Embedded line feeds would split a record, so they are replaced with tabs,
    which JSON allows in exactly the same positions.
    """
    sanitized_df = lines_df.selectExpr("load_no", r"replace(line, '\n', '\t') AS line")
    sanitized_df.write.mode("append").partitionBy("load_no").text(landing)


def quarantine(decoded_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the raw text and status of every line whose status is not 'ok'."""
    rejected_df = decoded_df.filter("status != 'ok'").drop(*RECORD_FIELDS)
    rejected_df.write.mode("overwrite").json(path)
