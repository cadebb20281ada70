import pytest

from paystrata.storage import files
from paystrata.storage.catalog import create_namespace, create_or_replace_table
from tests.support import make_df, collect_tuples


def test_write_once_is_atomic_and_idempotent(spark, tmp_path):
    folder = str(tmp_path / "delivery")

    def write_then_fail(staging_path: str) -> None:
        spark.range(9).write.parquet(staging_path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        files.write_once(spark, folder, write_then_fail)
    files.write_once(spark, folder, spark.range(2).write.parquet)
    files.write_once(spark, folder, spark.range(5).write.parquet)
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 2


def test_write_partitions_once_skips_existing_partitions(spark, tmp_path):
    for rows in ([("a", 1)], [("a", 2), ("b", 3)]):
        partitions = files.write_partitions_once(
            make_df(spark, "name string, value int", rows),
            str(tmp_path),
            ["name"],
            "csv",
        )
    assert partitions == ["a", "b"]
    assert [
        collect_tuples(spark.read.csv(str(tmp_path / name))) for name in partitions
    ] == [[("1",)], [("3",)]]


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "new" / "note.json")
    files.write_text(spark, path, "é")
    with pytest.raises(FileExistsError):
        files.write_text(spark, path, "other")
    assert files.read_text(spark, path) == "é"


def test_managed_table_is_not_replaced(spark, tmp_path):
    create_namespace(spark, "owned", str(tmp_path / "owned"))
    spark.range(3).write.saveAsTable("owned.numbers")
    with pytest.raises(ValueError, match="not an external table"):
        create_or_replace_table(
            spark, "owned", "numbers", spark.range(0).schema, str(tmp_path / "other")
        )
    assert spark.table("owned.numbers").count() == 3


def test_allocator_removes_only_folders_it_created(spark, tmp_path):
    (tmp_path / "other").mkdir()
    with files.temporary_folder(spark, str(tmp_path)) as temp_folder:
        assert files.materialize(spark.range(3), temp_folder).count() == 3
    allocator = files.FolderAllocator(spark, str(tmp_path))
    for unowned_path in (
        str(tmp_path),
        f"{tmp_path}/other",
        f"{allocator.make()}/../other",
    ):
        with pytest.raises(PermissionError):
            allocator.remove(unowned_path)
    assert [path.name for path in tmp_path.iterdir()] == ["other"]
