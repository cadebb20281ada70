"""A Parquet table with atomic overwrites and upserts."""

import json
import math
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, call_function, col, isnull, lit, pmod
from pyspark.sql.types import StructType

from paystrata.operators.frames import cached, empty_frame, union_all
from paystrata.operators.joins import join_null_safe
from paystrata.operators.lookups import fits_broadcast
from paystrata.settings import get_setting
from paystrata.storage import files

# Tables up to this size use a single bucket. Tables just above it use INITIAL_BUCKETS.
SMALL_TABLE_BYTES = 16 << 20
INITIAL_BUCKETS = 64
# Buckets that accumulate more files than this are compacted on their next write.
MAX_FILES_PER_BUCKET = 4
# Sorting rows in a task takes about ten times their on-disk size in memory.
BYTES_PER_TASK = 16 << 20


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    buckets: list[str | None] = field(default_factory=lambda: [None])
    size: int = 0
    schema: dict | None = None
    keys: list[str] = field(default_factory=list)
    bucket_by: list[str] = field(default_factory=list)
    batch_id: int | None = None
    # The default applies to commit files that do not specify a hash function.
    hashed_with: str = "xxhash64"

    def bucket(self) -> Column:
        return pmod(
            call_function(self.hashed_with, *self.bucket_by), lit(len(self.buckets))
        )


def _rebalance_by_bucket(df: DataFrame, commit: _Commit) -> DataFrame:
    return (
        df.withColumn("_bucket", commit.bucket())
        .hint("rebalance", "_bucket")
        .drop("_bucket")
    )


def _is_compact(file_count: int, bucket_count: int, size_bytes: int) -> bool:
    return file_count <= MAX_FILES_PER_BUCKET * max(
        bucket_count, size_bytes / BYTES_PER_TASK
    )


class Table:
    """A table with one Parquet folder per hash bucket and a versioned commit log that tracks the active folders.

    Data is written before the commit file, so readers and restarted writers never see a partial change.
    Lookups and upserts access only the buckets that contain their keys. Bucket count and bucket size both
    grow with the square root of the table size.

    For large tables, only the key columns are shuffled to find the keys that match a batch. The matched keys are
    broadcast, and existing rows are rewritten by the task that reads them. Full rows are shuffled only when there
    are too many matched keys to broadcast, or to compact buckets.

    Only one writer is supported at a time; a writer fails if another commits first. Only the first writer needs to
    specify ``keys``, plus ``bucket_by`` if lookups will use a subset of the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: list[str] | None = None,
        bucket_by: list[str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._own_folders = files.FolderAllocator(spark, f"{path}/data")
        self._cached_keys: list[DataFrame] = []
        commit_count = files.count_matching(spark, f"{path}/commits", "*.json")
        empty_commit = _Commit(keys=keys or [], bucket_by=bucket_by or keys or [])
        self._last_seen = self._load(commit_count) if commit_count else empty_commit

    @property
    def keys(self) -> list[str]:
        return self._newest().keys

    def version(self) -> int:
        """Return the number of commits, or 0 if the table does not exist yet."""
        return self._newest().version

    def has_applied(self, batch_id: int) -> bool:
        """Return whether a stream resuming at ``batch_id`` is replaying a committed batch."""
        last_batch_id = self._newest().batch_id
        if last_batch_id is not None and batch_id < last_batch_id:
            raise ValueError(
                f"{self.path} is at batch {last_batch_id}, ahead of its stream's checkpoint ({batch_id})"
            )
        return batch_id == last_batch_id

    def read(self) -> DataFrame:
        commit = self._newest()
        if not commit.version:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return self._scan(commit, range(len(commit.buckets)))

    def matching(self, keys_df: DataFrame) -> DataFrame | None:
        """Return the stored rows that match a row of ``keys_df``, or None before the first commit.

        ``keys_df`` contains key columns and must include all of the table's bucketing columns.
        """
        commit = self._newest()
        if not commit.version:
            return None
        stored_df = self._scan(commit, self._buckets_of(keys_df, commit))
        matched_keys_df = self._shared_keys(stored_df, keys_df.distinct(), commit)
        return join_null_safe(
            stored_df,
            keys_df.distinct() if matched_keys_df is None else matched_keys_df,
            keys_df.columns,
            "left_semi",
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored result."""
        self._commit(
            self._spread(
                self._write(df, replace(self._newest(), buckets=[None], size=0), [])
            )
        )
        return self.read()

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        instead_of: DataFrame | None = None,
        among: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, which must have one row per key.

        If ``instead_of`` is given, all stored rows that match it are deleted. Every row of ``df`` must also match it.
        ``among`` avoids a second table lookup: it is a :meth:`matching` result that includes all rows to be deleted.
        """
        latest = self._newest()
        if latest.version:
            with cached(df):
                delete_keys_df = (
                    df.select(latest.keys) if instead_of is None else instead_of
                )
                pending = self._exchange(delete_keys_df, df, latest, among)
        else:
            pending = self._write(df, latest, [])
        self._commit(
            replace(
                self._spread(pending),
                batch_id=latest.batch_id if batch_id is None else batch_id,
            )
        )

    def folders(self) -> list[str]:
        """Return the Parquet folders of the current table version."""
        return [f"{self.path}/{folder}" for folder in self._newest().buckets if folder]

    def superseded_folders(self) -> list[str]:
        """Return the folders a retention policy may delete when no writer or reader of an older version is active."""
        all_folders = files.list_matching_paths(
            self.spark, self.path, "data/*/_bucket=*"
        )
        return sorted(
            {f"{self.path}/{folder}" for folder in all_folders} - set(self.folders())
        )

    def remove_own_superseded(self) -> None:
        """Remove those superseded folders that this very object has written. Readers of them will fail."""
        for folder in filter(self._own_folders.holds, self.superseded_folders()):
            self._own_folders.remove(folder)

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def _load(self, version: int) -> _Commit:
        return _Commit(
            **json.loads(files.read_text(self.spark, self._commit_file(version)))
        )

    def _newest(self) -> _Commit:
        while files.exists(self.spark, self._commit_file(self._last_seen.version + 1)):
            self._last_seen = self._load(self._last_seen.version + 1)
        return self._last_seen

    def _commit(self, pending: _Commit) -> None:
        commit = replace(pending, version=pending.version + 1)
        files.write_text(
            self.spark, self._commit_file(commit.version), json.dumps(asdict(commit))
        )
        self._last_seen = commit
        while self._cached_keys:
            self._cached_keys.pop().unpersist()

    def _buckets_of(self, keys: DataFrame, commit: _Commit) -> list[int]:
        if len(commit.buckets) == 1:
            return [0]
        schema = StructType.fromJson(commit.schema)
        cast_keys_df = keys.select(
            *[col(name).cast(schema[name].dataType) for name in commit.bucket_by]
        )
        return [
            bucket
            for (bucket,) in cast_keys_df.select(commit.bucket()).distinct().collect()
        ]

    def _paths(self, commit: _Commit, buckets: Iterable[int]) -> list[str]:
        return [
            f"{self.path}/{commit.buckets[bucket]}"
            for bucket in buckets
            if commit.buckets[bucket]
        ]

    def _scan(self, commit: _Commit, buckets: Iterable[int]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        paths = self._paths(commit, buckets)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_frame(self.spark, schema)
        )

    def _files(self, commit: _Commit, buckets: Iterable[int]) -> list[str]:
        paths = self._paths(commit, buckets)
        return [
            f"{path}/{name}"
            for path in paths
            for name in files.list_matching_paths(self.spark, path, "*.parquet")
        ]

    def _size(self, commit: _Commit, buckets: Iterable[int]) -> int:
        return sum(
            files.size_in_bytes(self.spark, path)
            for path in self._paths(commit, buckets)
        )

    def _scan_in_small_tasks(
        self, commit: _Commit, paths: list[str], size_bytes: int
    ) -> DataFrame:
        """Read files totalling ``size_bytes``. Each scan is split across all cores, so more scans mean smaller tasks."""
        reader = self.spark.read.schema(StructType.fromJson(commit.schema))
        scan_count = min(
            len(paths),
            math.ceil(
                size_bytes / BYTES_PER_TASK / self.spark.sparkContext.defaultParallelism
            ),
        )
        return union_all(
            reader.parquet(*paths[offset::scan_count]) for offset in range(scan_count)
        )

    def _shared_keys(
        self, stored_df: DataFrame, keys_df: DataFrame, commit: _Commit
    ) -> DataFrame | None:
        """Return the keys present in both DataFrames, with a broadcast hint.

        Return None if there are too many to broadcast or the table is small. The keys stay cached until the next commit.
        """
        if len(commit.buckets) == 1:
            return None
        matched_keys_df = join_null_safe(
            stored_df.select(keys_df.columns), keys_df, keys_df.columns, "left_semi"
        ).distinct()
        self._cached_keys.append(matched_keys_df.persist())
        return broadcast(matched_keys_df) if fits_broadcast(matched_keys_df) else None

    def _exchange(
        self,
        delete_keys_df: DataFrame,
        df: DataFrame,
        commit: _Commit,
        among: DataFrame | None,
    ) -> _Commit:
        """Rewrite the affected buckets, replacing the stored rows that match ``delete_keys_df`` with ``df``."""
        affected_buckets = self._buckets_of(delete_keys_df, commit)
        stored_df = self._scan(commit, affected_buckets)
        matched_keys_df = self._shared_keys(
            stored_df if among is None else among, delete_keys_df, commit
        )
        if matched_keys_df is not None:
            delete_keys_df = matched_keys_df
            paths = self._files(commit, affected_buckets)
            size_bytes = self._size(commit, affected_buckets)
            if paths and _is_compact(len(paths), len(affected_buckets), size_bytes):
                # Use a left join and filter: an anti join would be pushed down to every scan, with one broadcast each.
                scanned_df = self._scan_in_small_tasks(commit, paths, size_bytes)
                markers_df = delete_keys_df.withColumn("_goes", lit(True))
                retained_df = (
                    join_null_safe(
                        scanned_df, markers_df, delete_keys_df.columns, "left"
                    )
                    .filter(isnull("_goes"))
                    .drop("_goes")
                )
                return self._write(
                    retained_df.unionByName(_rebalance_by_bucket(df, commit)),
                    commit,
                    affected_buckets,
                    grouped=True,
                )
        retained_df = join_null_safe(
            stored_df, delete_keys_df, delete_keys_df.columns, "left_anti"
        )
        return self._write(retained_df.unionByName(df), commit, affected_buckets)

    def _write(
        self,
        df: DataFrame,
        commit: _Commit,
        replaced_buckets: list[int],
        grouped: bool = False,
    ) -> _Commit:
        """Write ``df`` to new folders and return a copy of ``commit`` that uses them in place of ``replaced_buckets``.

        Set ``grouped`` to skip the shuffle when each bucket's rows already span only a few partitions.
        """
        folder = self._own_folders.make()
        if len(commit.buckets) == 1:
            files.write_table(
                df.hint("rebalance") if replaced_buckets else df, f"{folder}/_bucket=0"
            )
        else:
            bucketed_df = (
                df if grouped else _rebalance_by_bucket(df, commit)
            ).withColumn("_bucket", commit.bucket())
            files.write_table(
                bucketed_df.sortWithinPartitions("_bucket", *commit.keys),
                folder,
                "_bucket",
            )
        bucket_paths = dict(enumerate(commit.buckets)) | dict.fromkeys(replaced_buckets)
        for name in files.list_matching_paths(self.spark, folder, "_bucket=*"):
            bucket_paths[int(name.partition("=")[2])] = (
                f"{folder.removeprefix(f'{self.path}/')}/{name}"
            )
        size_bytes = (
            commit.size
            - self._size(commit, replaced_buckets)
            + files.size_in_bytes(self.spark, folder)
        )
        return replace(
            commit,
            buckets=list(bucket_paths.values()),
            size=size_bytes,
            schema=df.schema.jsonValue(),
        )

    def _spread(self, commit: _Commit) -> _Commit:
        """Rebucket a keyed table once its target bucket count doubles, which takes roughly fourfold growth.

        Bucketing uses the same hash as ``repartition`` and a power-of-two bucket count. Existing buckets, or files
        from a matching repartition, can therefore be split into the new buckets without a shuffle.
        """
        threshold_bytes = int(
            get_setting(self.spark, "smallTableBytes", str(SMALL_TABLE_BYTES))
        )
        target_bucket_count = (
            int(INITIAL_BUCKETS * math.sqrt(commit.size / SMALL_TABLE_BYTES)) + 2
        )
        if (
            not commit.bucket_by
            or commit.size <= threshold_bytes
            or target_bucket_count < 2 * len(commit.buckets)
        ):
            return commit
        rebucketed = replace(
            commit,
            buckets=[None] * 2 ** round(math.log2(target_bucket_count)),
            size=0,
            hashed_with="hash",
        )
        buckets = range(len(commit.buckets))
        df = self._scan(commit, buckets)
        output_file_count = (
            df.select(col("_metadata.file_path"), rebucketed.bucket())
            .distinct()
            .count()
        )
        if grouped := output_file_count > 0 and _is_compact(
            output_file_count, len(rebucketed.buckets), commit.size
        ):
            df = self._scan_in_small_tasks(
                commit, self._files(commit, buckets), commit.size
            )
        return self._write(df, rebucketed, [], grouped)
