"""Parquet tables with atomic commits and merge-on-read upserts.

Plain Parquet has no upsert, and overwriting a directory exposes partial writes. Each write
therefore goes to a new directory and is committed by an empty marker file of the same name in
``_commits``. A merge writes only the changed keys, and a read filters out their superseded rows
with one anti-join. Files are never deleted, so a running reader keeps a consistent snapshot.

Concurrency is optimistic: if two writers conflict, one commits and the other fails and can retry.
"""

import json
import uuid
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.pruning import in_ranges, compute_value_ranges
from tallyhouse.sources.folders import (
    add_marker,
    claim_number,
    list_markers,
    read_marker,
)
from tallyhouse.sources.workspace import eager_checkpoint

_NO_BATCH_ID = -1


class Commit(NamedTuple):
    """One write to a table: a ``full`` snapshot, a ``merge``, or a ``fold`` that compacts merges."""

    number: int
    kind: str
    batch_id: int
    token: str

    @classmethod
    def named(cls, name: str) -> "Commit":
        number, kind, batch_id, token = name.split("_")
        return cls(int(number), kind, int(batch_id), token)

    @property
    def name(self) -> str:
        return f"{self.number:08d}_{self.kind}_{self.batch_id}_{self.token}"


@dataclass(frozen=True)
class StoredTable:
    """A transactional Parquet table at ``path``.

    Attributes:
        schema: The table schema, as a DDL string.
        keys: The non-null merge key columns. A key may have multiple rows. Put a date or an
            increasing id first: lookups skip files using value ranges of the first key.
        partition_by: The partition columns of each write.
        fold_after: The number of merges after which they are compacted into one, without rewriting
            the base snapshot.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    fold_after: int = 32

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "StoredTable":
        """Open the existing table at ``path`` using its stored metadata."""
        schema, keys, partition_by = json.loads(
            read_marker(spark, path, "table", "layout.json")
        )
        return cls(spark, path, schema, tuple(keys), tuple(partition_by))

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._commits())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch or a later one has already been committed."""
        return any(commit.batch_id >= batch_id for commit in self._commits())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        commits = self._live_commits()
        fields = StructType.fromDDL(self.schema)
        if not commits:
            null_columns = [F.lit(None).alias(name) for name in fields.names]
            return self._conformed(self.spark.range(0).select(*null_columns)).limit(0)
        return (
            self._newest_in(commits)
            .filter(F.col("_withdrawn").isNull())
            .select(*fields.names)
        )

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows that match a row of ``lookup_df`` on all of its columns."""
        df = self.read()
        leading_key = self.keys[0]
        if leading_key in lookup_df.columns:
            df = df.filter(
                in_ranges(leading_key, compute_value_ranges(lookup_df, leading_key))
            )
        return df.join(lookup_df, lookup_df.columns, "left_semi").select(*df.columns)

    def replace(self, df: DataFrame, batch_id: int = _NO_BATCH_ID) -> None:
        """Atomically overwrite the table with ``df``."""
        self.publish(self.stage(df, batch_id))

    def stage(self, df: DataFrame, batch_id: int = _NO_BATCH_ID) -> Commit:
        """Write a full snapshot that readers do not see until it is published."""
        return self._write(self._conformed(df), self._next_commit("full", batch_id))

    def staged_rows(self, commit: Commit) -> DataFrame:
        """Read a staged snapshot so that it can be validated before publishing."""
        return self._conformed(self._scan(commit))

    def publish(self, commit: Commit) -> None:
        """Commit a completed write, or raise if another writer has claimed its commit number."""
        owner = claim_number(self.spark, self.path, commit.number, commit.name)
        # Only completed writes claim a number, so it is safe to add another writer's marker.
        # Doing so keeps the table from being blocked if that writer has crashed.
        add_marker(self.spark, self.path, "commits", owner)
        if owner != commit.name:
            raise RuntimeError(
                f"Another job wrote to {self.path} meanwhile; run this one again"
            )

    def merge(
        self,
        df: DataFrame,
        withdraw: DataFrame | None = None,
        batch_id: int = _NO_BATCH_ID,
    ) -> None:
        """Upsert by key: delete rows whose key is in ``df`` or ``withdraw``, then insert ``df``."""
        commit = self._next_commit("merge", batch_id)
        changes = self._conformed(df)
        if withdraw is not None and commit.number > 1:
            tombstones = withdraw.select(*self.keys, F.lit(True).alias("_withdrawn"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._add_merge(changes, commit)

    def merge_unless_older(self, df: DataFrame, version_col: str) -> None:
        """Upsert ``df``, skipping rows whose key is stored with a greater ``version_col`` value."""
        commit = self._next_commit("merge")
        if commit.number > 1:
            df = eager_checkpoint(df)
            existing = self.rows_for(df.select(*self.keys)).filter(
                F.col(version_col).isNotNull()
            )
            df = self._without_outranked(df, existing, version_col)
        self._add_merge(self._conformed(df), commit)

    def compact(self) -> None:
        """Rewrite the table as one full snapshot, clustered by key. Merges never trigger this."""
        commit = self._next_commit("full")
        df = self.read()
        # The row hash spreads a skewed key across several tasks.
        sort_keys = [*self.keys, F.xxhash64(*df.columns)]
        clustered = df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *self.partition_by, *sort_keys
        )
        self.publish(self._write(clustered, commit))

    def superseded_folders(self) -> list[str]:
        """List directories that new readers no longer need, for a retention job to delete."""
        live_commits = set(self._live_commits())
        return [
            f"{self.path}/{commit.name}"
            for commit in self._commits()
            if commit not in live_commits
        ]

    def _add_merge(self, changes: DataFrame, commit: Commit) -> None:
        self.publish(self._write(changes, commit))
        if commit.number > self.fold_after:
            compaction, (_, *merges) = self._next_commit("fold"), self._live_commits()
            if len(merges) >= self.fold_after:
                self.publish(
                    self._write(self._newest_in(merges).drop("_commit"), compaction)
                )

    def _newest_in(self, commits: list[Commit]) -> DataFrame:
        """Return each key's rows and tombstones from the latest of ``commits`` that contains it."""
        base_df, *delta_dfs = map(self._scan, commits)
        if not delta_dfs:
            return base_df
        changes = reduce(DataFrame.unionByName, delta_dfs)
        return self._without_outranked(base_df.unionByName(changes), changes, "_commit")

    def _without_outranked(
        self, df: DataFrame, other_df: DataFrame, version_col: str
    ) -> DataFrame:
        max_versions = other_df.groupBy(
            *[F.col(key).alias(f"_rival_{key}") for key in self.keys]
        ).agg(F.max(version_col).alias("_newest"))
        if set(self.keys) <= set(self.partition_by):
            # Safe to broadcast: one row per partition, and the driver already lists all partitions.
            max_versions = F.broadcast(max_versions)
        key_conditions = [F.col(key) == F.col(f"_rival_{key}") for key in self.keys]
        return df.join(
            max_versions,
            [*key_conditions, F.col(version_col) < F.col("_newest")],
            "left_anti",
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[
                F.col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            ]
        )

    def _scan(self, commit: Commit) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, _withdrawn boolean")
        df = reader.parquet(f"{self.path}/{commit.name}")
        return df.withColumn("_commit", F.lit(commit.number))

    def _next_commit(self, kind: str, batch_id: int = _NO_BATCH_ID) -> Commit:
        number = max((commit.number for commit in self._commits()), default=0) + 1
        return Commit(number, kind, batch_id, uuid.uuid4().hex)

    def _write(self, df: DataFrame, commit: Commit) -> Commit:
        df.write.partitionBy(*self.partition_by).parquet(f"{self.path}/{commit.name}")
        if commit.number == 1:
            layout = json.dumps([self.schema, self.keys, self.partition_by])
            add_marker(self.spark, self.path, "table", "layout.json", layout)
        return commit

    def _commits(self) -> list[Commit]:
        return sorted(map(Commit.named, list_markers(self.spark, self.path, "commits")))

    def _live_commits(self) -> list[Commit]:
        """Return the base snapshot, the latest ``fold`` after it (if any), and all later merges."""
        live_commits: list[Commit] = []
        for commit in self._commits():
            n_retained = {"full": 0, "fold": 1}.get(commit.kind, len(live_commits))
            live_commits[n_retained:] = [commit]
        return live_commits
