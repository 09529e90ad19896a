"""A keyed merge-on-read Parquet table that supports frequent upserts without full rewrites."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import as_columns
from tabwright.plans.sizing import create_local_df, checkpoint_and_measure
from tabwright.sources.files import glob_paths, write_json

_COMMIT_MARKER = "_committed.json"


@dataclass(frozen=True)
class MergeOnReadTable:
    """A snapshot folder plus one change folder per subsequent merge, combined at read time.

    A merge writes only its own rows. Every `snapshot_every` merges, the table is compacted into a
    new snapshot to keep reads fast. A folder is visible only once its commit marker exists, so
    readers never see an interrupted merge. Superseded folders are not deleted.

    `combine` reduces rows of `schema` to one row per key and must be associative. If `keys` is
    set, only the snapshot rows with a changed key are recombined.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    keys: Sequence[str] = ()
    snapshot_every: int = 16

    def _versions(self, kind: str) -> dict[int, str]:
        markers = glob_paths(self.spark, f"{self.path}/{kind}-*/{_COMMIT_MARKER}")
        folders = [marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers]
        return {int(folder.rpartition("-")[2]): folder for folder in folders}

    def _current(self) -> dict[int, str]:
        """Return the folders of the latest snapshot and all later changes, keyed by version."""
        snapshots = self._versions("snapshot")
        snapshot_version = max(snapshots, default=0)
        folders = self._versions("changes") | snapshots
        return {
            version: folder
            for version, folder in folders.items()
            if version >= snapshot_version
        }

    def _scan(self, folders: dict[int, str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders.values())

    def _combined(self, folders: dict[int, str]) -> DataFrame:
        """Apply changes to the snapshot, without shuffling it if the changed keys can be broadcast."""
        if len(folders) < 2:
            return self._scan(folders)
        snapshot_entry, *change_entries = sorted(folders.items())
        snapshot_df = self._scan(dict([snapshot_entry]))
        changes_df = self._scan(dict(change_entries))
        key = F.struct(*as_columns(self.keys))
        changed_keys = (
            checkpoint_and_measure(changes_df.select(key.alias("_key")).distinct())
            if self.keys
            else None
        )
        if changed_keys is None or not changed_keys.is_small:
            return self.combine(self._scan(folders))
        matched_df, unmatched_df = (
            snapshot_df.join(F.broadcast(changed_keys.frame), key == F.col("_key"), how)
            for how in ("semi", "anti")
        )
        return unmatched_df.unionByName(
            self.combine(matched_df.unionByName(changes_df))
        )

    def _commit(self, df: DataFrame, kind: str, version: int) -> None:
        folder = f"{self.path}/{kind}-{version:010d}"
        df.write.mode("overwrite").parquet(folder)
        write_json(self.spark, f"{folder}/{_COMMIT_MARKER}", {"version": version})

    def exists(self) -> bool:
        """Return whether any merge has been committed."""
        return bool(self._current())

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        return self._combined(self._current())

    def merge(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert `df`. An already committed `version` is treated as a replay and skipped."""
        current_folders = self._current()
        latest_version = max(current_folders, default=-1)
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            # A replayed batch must still be evaluated so that the stream commits its state.
            df.write.format("noop").mode("overwrite").save()
            return
        self._commit(
            self.combine(df), "changes" if current_folders else "snapshot", version
        )
        if len(current_folders) >= self.snapshot_every:
            self._commit(self.read(), "snapshot", version)
