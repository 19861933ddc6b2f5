"""A Parquet table with atomic upserts and deletes whose cost scales with the changed rows.

The table is partitioned by key. Each commit writes only the changed rows to a new directory and
becomes visible once its manifest exists, so a failed write leaves the previous state readable
and a duplicate commit number is ignored. A partition is compacted only when its deltas exceed
a size or count threshold, and partitions without deltas are read without a join.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from newsloom import filesystem
from newsloom.operators.joins import lookup
from newsloom.operators.ordering import last_per_key
from newsloom.workspace import row_size

# Compact a partition once its deltas exceed both this size and this fraction of its snapshot.
_COMPACTION_MIN_BYTES = 32 << 20
_COMPACTION_MIN_RATIO = 0.25

# Maps each partition to its snapshot, then its deltas, as (directory, bytes on disk, key bytes).
_Layout = dict[str, list[tuple[str, int, int]]]


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table stored in ``folder`` with ``keys`` as its primary key.

    ``part`` is a SQL expression over the keys that returns each row's integer partition ID.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    part: str = "0"
    changes_per_snapshot: int = 16

    def last_commit(self, before: int | None = None) -> int:
        """Return the latest commit number, or -1 if the table has no commits."""
        names = filesystem.children(self.spark, f"{self.folder}/commits")
        commits = map(int, filter(str.isdigit, names))
        return max(
            (commit for commit in commits if before is None or commit < before),
            default=-1,
        )

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as they were just before commit ``before``.

        If ``near`` is given, prune the scan to the partitions that its keys map to.
        """
        layout = self._layout(before)
        if near is not None and len(layout) > 1:
            partitions = (
                near.selectExpr(f"concat('_part=', {self.part})").distinct().collect()
            )
            layout = {
                partition: layout[partition]
                for (partition,) in partitions
                if partition in layout
            }
        return self._rows(layout)

    def apply(
        self,
        changes_df: DataFrame,
        deleted: str = "false",
        commit_no: int | None = None,
    ) -> None:
        """Upsert ``changes_df`` (one row per key), deleting the rows that match ``deleted``.

        Streaming callers pass the batch ID as ``commit_no`` to make replays
        idempotent. ``changes_df`` is evaluated only once, as stateful
        streaming requires.
        """
        last_commit_no = self.last_commit()
        commit_no = last_commit_no + 1 if commit_no is None else commit_no
        if commit_no <= last_commit_no:
            return
        columns = self._parquet([], self.schema).columns
        delta_df = changes_df.selectExpr(
            *columns, f"{deleted} AS deleted", f"{commit_no}L AS commit_no"
        )
        layout = self._layout()
        dir_name = f"changes-{commit_no}" if layout else f"snapshot-{commit_no}"
        for partition, new_entries in self._write(delta_df, dir_name).items():
            layout[partition] = layout.get(partition, []) + new_entries
        if to_compact := {
            partition: layout.pop(partition)
            for partition in list(layout)
            if self._is_due(layout[partition])
        }:
            layout |= self._write(self._rows(to_compact), f"snapshot-{commit_no}")
        filesystem.write_atomically(
            self.spark, f"{self.folder}/commits/{commit_no}", json.dumps(layout)
        )

    def _is_due(self, entries: list[tuple[str, int, int]]) -> bool:
        snapshot_size, *delta_sizes = (size for _, size, _ in entries)
        exceeds_size_limit = sum(delta_sizes) > max(
            _COMPACTION_MIN_BYTES, _COMPACTION_MIN_RATIO * snapshot_size
        )
        return exceeds_size_limit or len(delta_sizes) > self.changes_per_snapshot

    def _write(self, df: DataFrame, dir_name: str) -> _Layout:
        observation = Observation()
        key_size = F.expr(
            f"coalesce(sum({row_size(df.select(*self.keys))}), 0) AS key_size"
        )
        partitioned_df = df.observe(observation, key_size).withColumn(
            "_part", F.expr(self.part)
        )
        path = f"{self.folder}/{dir_name}"
        writer = partitioned_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(path, "overwrite", "_part")
        return {
            partition: [(f"{dir_name}/{partition}", size, observation.get["key_size"])]
            for partition, size in filesystem.get_subdirectory_sizes(
                self.spark, path
            ).items()
            if partition.startswith("_part=")
        }

    def _layout(self, before: int | None = None) -> _Layout:
        commit_no = self.last_commit(before)
        if commit_no < 0:
            return {}
        return json.loads(
            filesystem.read_text(self.spark, f"{self.folder}/commits/{commit_no}")
        )

    def _rows(self, layout: _Layout) -> DataFrame:
        columns = self._parquet([], self.schema).columns
        schema = f"{self.schema}, deleted boolean, commit_no bigint"
        df = self._parquet(
            [entries[0][0] for entries in layout.values() if not entries[1:]], schema
        )
        if changed_partitions := [
            entries for entries in layout.values() if entries[1:]
        ]:
            deltas = [entry for entries in changed_partitions for entry in entries[1:]]
            key_sizes = {path.partition("/")[0]: size for path, _, size in deltas}
            deltas_df = self._parquet([path for path, *_ in deltas], schema)
            snapshots_df = self._parquet(
                [entries[0][0] for entries in changed_partitions], schema
            )
            changed_keys_df = deltas_df.select(*self.keys)
            unchanged_df = lookup(
                snapshots_df,
                changed_keys_df,
                self.keys,
                "anti",
                sum(key_sizes.values()),
            )
            if len(key_sizes) > 1:
                deltas_df = last_per_key(deltas_df, self.keys, "commit_no")
            df = df.unionByName(unchanged_df).unionByName(deltas_df)
        return df.filter("deleted IS NOT TRUE").select(*columns)

    def _parquet(self, subdirs: list[str], schema: str) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{subdir}" for subdir in subdirs)
        )
        return df if subdirs else df.limit(0)
