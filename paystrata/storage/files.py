"""File operations built on the Hadoop FileSystem API, so they work on any storage Spark can write to.

Existing files are never overwritten: new content is written to a hidden temporary path and then renamed.
Only folders allocated by the same run through :class:`FolderAllocator` are ever deleted.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    filesystem, hadoop_path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return filesystem.globStatus(hadoop_path) or []


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority, as Spark reports it."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def list_matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    depth = pattern.count("/") + 1
    paths = [
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    ]
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def count_matching(spark: SparkSession, folder: str, pattern: str) -> int:
    return len(_glob_status(spark, folder, pattern))


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_temp_path(path: str) -> str:
    """Return a unique temporary path next to ``path`` that Spark's readers ignore."""
    return f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"


def commit_path(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a fully written file or folder to its final path, which must not exist yet."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.mkdirs(hadoop_path.getParent())
    if filesystem.exists(hadoop_path):
        raise FileExistsError(f"another writer has published {path}")
    if not filesystem.rename(
        _get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise OSError(f"could not rename {temp_path} to {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    temp_path = make_temp_path(path)
    filesystem, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    commit_path(spark, temp_path, path)


def get_or_create_json(
    spark: SparkSession, path: str, default_factory: Callable[[], object]
):
    """Return the JSON value at ``path``, creating the file from ``default_factory()`` if it is missing."""
    if not exists(spark, path):
        write_text(spark, path, json.dumps(default_factory()))
    return json.loads(read_text(spark, path))


def write_once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> None:
    """Call ``write`` with a temporary path and commit the result as ``folder``, unless it already exists."""
    if not exists(spark, folder):
        temp_path = make_temp_path(folder)
        write(temp_path)
        commit_path(spark, temp_path, folder)


def write_partitions_once(
    df: DataFrame,
    root: str,
    partition_columns: list[str],
    file_format: str,
    options: dict | None = None,
) -> list[str]:
    """Write ``df`` to ``root/<value>/<value>/...`` in one pass and return the relative partition paths.

    Values of ``partition_columns`` must be safe as folder names; these columns are omitted from the files.
    Each partition is committed atomically, and partitions committed by an earlier attempt are left unchanged.
    """
    spark = df.sparkSession
    temp_path = f"{root}/_drafts/{uuid.uuid4().hex}"
    df.write.save(
        temp_path, file_format, partitionBy=partition_columns, **(options or {})
    )
    partitions = list_matching_paths(
        spark, temp_path, "/".join(f"{name}=*" for name in partition_columns)
    )
    folders = [
        "/".join(part.partition("=")[2] for part in partition.split("/"))
        for partition in partitions
    ]
    for partition, folder in zip(partitions, folders, strict=True):
        if not exists(spark, f"{root}/{folder}"):
            commit_path(spark, f"{temp_path}/{partition}", f"{root}/{folder}")
    return folders


def write_table(df: DataFrame, folder: str, partition_by: str | None = None) -> None:
    """Write a Parquet table with zstd, whose higher compression ratio pays off for long-lived data."""
    df.write.parquet(folder, partitionBy=partition_by, compression="zstd")


def store(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return a DataFrame that reads it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame, scratch: str) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to a table under ``scratch`` that survives executor loss."""
    return store(df, f"{scratch}/{uuid.uuid4().hex}")


class FolderAllocator:
    """Allocates unique folders under ``parent`` and restricts deletion to those folders."""

    def __init__(self, spark: SparkSession, parent: str):
        self.spark = spark
        self.parent = parent
        self._names = set()

    def make(self) -> str:
        """Allocate a unique folder path. The folder is not created until it is written to."""
        name = uuid.uuid4().hex
        self._names.add(name)
        return f"{self.parent}/{name}"

    def holds(self, path: str) -> bool:
        name, *subpath_parts = path.removeprefix(f"{self.parent}/").split("/")
        return (
            path.startswith(f"{self.parent}/")
            and name in self._names
            and ".." not in subpath_parts
        )

    def remove(self, path: str) -> None:
        if not self.holds(path):
            raise PermissionError(f"{path} was not made here")
        filesystem, hadoop_path = _get_filesystem_and_path(self.spark, path)
        filesystem.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, scratch: str) -> Iterator[str]:
    """Yield a temporary folder under ``scratch`` for intermediate tables and delete it on exit."""
    allocator = FolderAllocator(spark, scratch)
    folder = allocator.make()
    try:
        yield folder
    finally:
        allocator.remove(folder)
