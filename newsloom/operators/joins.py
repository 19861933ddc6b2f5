"""Skew-safe lookup joins using broadcasting or key salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from newsloom.settings import BROADCAST_BYTES, HOT_KEY_ROWS, SHUFFLE_PARTITIONS
from newsloom.workspace import store

# This many key hashes and salt counts take 24 MB. Any key outside the top two million
# has less than a two-millionth of the rows, far below a single task's workload.
_MAX_SALTED_KEYS = 2_000_000

_SAMPLES_PER_HOT_KEY = 100


def lookup(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    size_bound: int | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup ``table`` with few rows per key.

    The table is materialized, measured, and broadcast if it is small. Otherwise
    it is shuffled and the hot keys of ``rows`` are salted. Pass ``size_bound`` to
    skip measuring a table derived from one already known to be small enough.
    Null keys match each other. ``how`` is inner, left, semi or anti.
    """
    broadcast_threshold = BROADCAST_BYTES.of(rows.sparkSession)
    if size_bound is None or size_bound > broadcast_threshold:
        materialized = store(table, size_bound)
        table = materialized.frame
        size_bound = materialized.size
    if size_bound <= broadcast_threshold:
        return _null_safe_join(rows, F.broadcast(table), join_keys, how)
    return _salted_join(rows, table, join_keys, how)


def _salted_join(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    hot_keys = store(_estimate_hot_keys(rows, join_keys))
    if not hot_keys.rows:
        return _null_safe_join(rows, table, join_keys, how)
    salt_counts = hot_keys.frame
    if hot_keys.rows > _MAX_SALTED_KEYS:
        salt_counts = store(
            salt_counts.orderBy(F.desc("_salts")).limit(_MAX_SALTED_KEYS)
        ).frame
    key_types = dict(rows.dtypes)
    key_hash = F.xxhash64(*(F.col(key).cast(key_types[key]) for key in join_keys))

    def with_salt_counts(df: DataFrame) -> DataFrame:
        joined = df.join(
            F.broadcast(salt_counts), key_hash == F.col("_key_hash"), "left"
        )
        return joined.drop("_key_hash").fillna(1, "_salts")

    # The salt is deterministic, so a retried task sends each row to the same partition.
    row_hash = F.hash(key_hash, *_hashable_columns(rows))
    salted = (
        with_salt_counts(rows)
        .withColumn("_salt", F.pmod(row_hash, "_salts"))
        .drop("_salts")
    )
    replicated = with_salt_counts(table).withColumn(
        "_salt", F.expr("explode(sequence(0, _salts - 1))")
    )
    return _null_safe_join(
        salted, replicated.drop("_salts"), [*join_keys, "_salt"], how
    ).drop("_salt")


def _hashable_columns(rows: DataFrame) -> list[str]:
    """Return the columns that are cheap to hash; maps and variants cannot be hashed at all."""
    return [
        f"`{field.name}`"
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]


def _estimate_hot_keys(rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Estimate from a sample which keys are hot and how many salt buckets each needs.

    Estimation errors affect only the join's load balance, never its result.
    """
    threshold = HOT_KEY_ROWS.of(rows.sparkSession)
    fraction = _SAMPLES_PER_HOT_KEY / max(threshold, _SAMPLES_PER_HOT_KEY)
    sampled_hashes = rows.select(F.xxhash64(*join_keys).alias("_key_hash")).sample(
        fraction, seed=0
    )
    num_tasks = F.ceil(F.count("*") / (threshold * fraction))
    num_salts = F.least(
        num_tasks, F.lit(SHUFFLE_PARTITIONS.of(rows.sparkSession))
    ).cast("int")
    return (
        sampled_hashes.groupBy("_key_hash")
        .agg(num_salts.alias("_salts"))
        .filter("_salts > 1")
    )


def _null_safe_join(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_table_{key}" for key in join_keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
