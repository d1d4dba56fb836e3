"""Upserts on plain Parquet, for tables that must remain readable after an interrupted write."""

from collections.abc import Sequence
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from visitrisk.errors import InputError
from visitrisk.sources.files import SharedPath

MAX_LIVE_FOLDERS = 16


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key.

    An upsert writes only the changed rows to a new folder, followed by a small commit file listing
    the live folders. Readers use the latest complete commit and take the latest row per key, so
    they never see a partial upsert. Once ``MAX_LIVE_FOLDERS`` is reached, the next upsert compacts
    the newest folders. An older folder is included only once the newer ones combined are at least
    as large, so small upserts never rewrite a large table. Nothing is deleted: folders not
    referenced by the latest commit can be removed by a storage retention policy.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._commits = SharedPath(spark, f"{path}/commits")

    def last_commit(self) -> dict[str, Any] | None:
        """Return the latest complete commit, if any, including its ``version`` and the writer's ``notes``."""
        for name in reversed(self._commits.names()):
            if commit := (self._commits / name).read_record():
                return commit
        return None

    def read(self) -> DataFrame:
        """Read the table snapshot as of the latest commit."""
        commit = self.last_commit()
        if commit is None:
            raise InputError(f"No table has been committed at {self._path}")
        return self._latest(self._rows_in(commit["folders"], commit)).drop("_version")

    def upsert(self, rows: DataFrame, version: int, **notes: Any) -> None:
        """Insert or replace ``rows``, one per key, and commit them as the given version.

        Versions must increase. Repeating a committed version is a no-op, so the write is
        idempotent and safe to replay after a restart.
        """
        commit = self.last_commit()
        if commit and commit["version"] >= version:
            # A replayed micro-batch must still be consumed, or the streaming state is not rebuilt.
            rows.write.format("noop").mode("append").save()
            return
        rows = rows.withColumn("_version", lit(version).cast("bigint"))
        folders = commit["folders"] if commit else []
        if len(folders) >= MAX_LIVE_FOLDERS:
            merge_start = self._first_to_merge(folders)
            rows = self._latest([*self._rows_in(folders[merge_start:], commit), rows])
            folders = folders[:merge_start]
        folder = f"rows/{version:012}-{uuid4().hex}"
        rows.write.parquet(f"{self._path}/{folder}")
        (self._commits / f"{version:012}.json").write_json(
            {
                "version": version,
                "folders": [*folders, folder],
                "notes": notes,
                "schema": rows.schema.jsonValue(),
            }
        )

    def _first_to_merge(self, folders: list[str]) -> int:
        sizes = [
            SharedPath(self._spark, f"{self._path}/{folder}").size()
            for folder in folders
        ]
        candidate_indices = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        return next(candidate_indices, len(folders) - 1)

    def _rows_in(self, folders: list[str], commit: dict[str, Any]) -> list[DataFrame]:
        reader = self._spark.read.schema(StructType.fromJson(commit["schema"]))
        return [reader.parquet(f"{self._path}/{folder}") for folder in folders]

    def _latest(self, version_dfs: list[DataFrame]) -> DataFrame:
        """Merge the deltas into the large base DataFrame (the first), keeping the latest row per key."""
        base_df, *delta_dfs = version_dfs
        if not delta_dfs:
            return base_df
        changes_df = (
            reduce(DataFrame.unionByName, delta_dfs)
            .groupBy(*self._keys)
            .agg(max_by(struct(*base_df.columns), "_version").alias("row"))
            .select("row.*")
        )
        unchanged_df = base_df.join(changes_df, self._keys, "left_anti")
        return changes_df.unionByName(unchanged_df)
