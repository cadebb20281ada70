import os
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest

from paystrata.feeds import FACT
from paystrata.plans.bronze.evolution import bronze_schema_evolution
from paystrata.plans.bronze.ingest import fact_bronze_ingest
from paystrata.plans.flows.warehouse import landing_to_gold_strict
from paystrata.plans.landing.audits import landing_duplicate_files, landing_header_drift
from paystrata.plans.landing.compaction import landing_compaction
from paystrata.plans.landing.schemas import landing_schema_inference
from tests.support import (
    assert_tables_equal,
    collect_multiset,
    data_dir,
    run_sql_definition,
    append_input_file,
    drop_last_checkpoint_commits,
    records,
    run_sql,
    settings,
    collect_tuples,
)


def write_landing_files(inputs: Path, day: int, **contents: str) -> str:
    landed_at = datetime(2024, 4, day)
    files = [
        {"file_name": name, "landed_at": landed_at, "content": text}
        for name, text in contents.items()
    ]
    append_input_file(inputs, "dim_landing", [])
    return append_input_file(inputs, "fact_landing", files)


def test_folder_files_are_ingested_exactly_once_regardless_of_age(
    spark, tmp_path, lake
):
    folder = tmp_path / "in box"
    folder.mkdir()
    started_at = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    with settings(spark, {"landing.fact": folder}):
        assert fact_bronze_ingest(spark, "unused", lake).isEmpty()
        (folder / "empty.csv").touch()
        (folder / "a é.csv").write_text("spend\n1\n2\n")
        fact_bronze_ingest(spark, "unused", lake)
        (folder / "late.csv").write_text("customer_id,spend\nCUS1,3\n")
        os.utime(folder / "late.csv", (1e9, 1e9))
        result = fact_bronze_ingest(spark, "unused", lake)
    assert sorted(collect_tuples(result.select("file_name", "spend"))) == [
        ("a é.csv", 1),
        ("a é.csv", 2),
        ("late.csv", 3),
    ]
    rows_per_load = collect_multiset(
        spark.read.parquet(f"{lake.bronze}/fact_transactions_bronze").select(
            "load_time"
        )
    )
    assert [rows_per_load[load] for load in sorted(rows_per_load)] == [2, 1]
    assert min(rows_per_load) >= (started_at,)


def test_inferred_types_stay_pinned(spark, inputs, lake):
    landing_schema_inference(
        spark, write_landing_files(inputs, 2, first="spend,transaction_id\n1.5,7"), lake
    )
    folder = write_landing_files(inputs, 1, earlier="spend,transaction_id\nn/a,8")
    report = landing_schema_inference(spark, folder, lake)
    assert sorted(collect_tuples(report)) == [
        ("fact", "spend", 2, "double", "string", True),
        ("fact", "transaction_id", 2, "int", "int", False),
    ]


def test_ingest_reuses_inferred_types_across_runs(spark, inputs, lake):
    first_csv = "\n".join(["spend,transaction_id,till", *["1.5,7,3"] * 30, "n/a,8,4"])
    fact_bronze_ingest(
        spark,
        write_landing_files(inputs, 1, first=first_csv),
        lake,
        infer_types=True,
        add_columns=True,
    )
    folder = write_landing_files(
        inputs, 2, later="spend,transaction_id,till\n2,3000000000,T5"
    )
    bronze = fact_bronze_ingest(spark, folder, lake, infer_types=True).select(
        "spend", FACT.key, "till", "_rescued_data"
    )
    assert [data_type for _, data_type in bronze.dtypes] == [
        "double",
        "int",
        "int",
        "string",
    ]
    assert collect_multiset(bronze) == {
        (1.5, 7, 3, None): 30,
        (None, 8, 4, '{"spend":"n/a","_file_path":"first"}'): 1,
        (
            2.0,
            None,
            None,
            '{"till":"T5","transaction_id":"3000000000","_file_path":"later"}',
        ): 1,
    }


def test_folder_and_table_sources_produce_same_bronze_rows(spark, tmp_path):
    for name, content in collect_tuples(
        run_sql("SELECT file_name, content FROM fact_landing", data_dir("sf0.01"))
    ):
        (tmp_path / name).write_bytes(content.encode())
    with settings(spark, {"landing.fact": tmp_path}):
        assert_tables_equal(
            fact_bronze_ingest(spark, "unused"),
            run_sql_definition("fact_bronze_ingest", data_dir("sf0.01")),
        )


def test_folder_ingest_handles_multiline_records_and_extra_fields(spark, tmp_path):
    (tmp_path / "[a]{b}%20.csv").write_bytes(
        b'\n\nspend,category\n1,"a\nb"\n\n2,"c\n""d",x,"y,\nz"\n3\n'
    )
    with settings(spark, {"landing.fact": tmp_path}):
        bronze = fact_bronze_ingest(spark, "unused").select(
            "spend", "category", "_rescued_data"
        )
    rescued_json = '{"_c2":"x","_c3":"y,\\nz","_file_path":"[a]{b}%20.csv"}'
    assert sorted(collect_tuples(bronze)) == [
        (1, "a\nb", None),
        (2, 'c\n"d', rescued_json),
        (3, None, None),
    ]


def test_folder_audit_and_compaction_preserve_multiline_records(
    spark, inputs, tmp_path, lake
):
    (tmp_path / "files").mkdir()
    record = b'"x\r\n\n,""y",5" tall\n'
    (tmp_path / "files/a.csv").write_bytes(b"category,spend\r\n" + record * 3_000)
    with settings(spark, {"landing.fact": tmp_path / "files"}):
        record_counts = landing_header_drift(
            spark, write_landing_files(inputs, 1)
        ).select("records", "short_records", "long_records")
        landing_compaction(spark, "unused", lake, target_bytes=10_000)
    assert collect_tuples(record_counts) == [(3_000, 0, 0)]
    assert (
        sum(
            path.read_bytes().count(record)
            for path in Path(lake.landing).rglob("*.txt")
        )
        == 3_000
    )


@pytest.mark.parametrize(
    "job",
    [
        landing_header_drift,
        landing_duplicate_files,
        landing_compaction,
        landing_schema_inference,
    ],
)
def test_folder_and_table_sources_produce_same_reports(spark, inputs, tmp_path, job):
    for feed in ("fact", "dim"):
        (tmp_path / feed).mkdir()
        non_empty_files = run_sql(
            f"SELECT * FROM {feed}_landing WHERE content <> ''", data_dir("sf0.01")
        ).to_pylist()
        tables_dir = append_input_file(inputs, f"{feed}_landing", non_empty_files)
        for file in non_empty_files:
            path = tmp_path / feed / file["file_name"]
            since_epoch = file["landed_at"] - datetime(1970, 1, 1)
            path.write_bytes(file["content"].encode())
            os.utime(path, ns=(0, since_epoch // since_epoch.resolution * 1000))
    with settings(
        spark, {"landing.fact": tmp_path / "fact", "landing.dim": tmp_path / "dim"}
    ):
        assert_tables_equal(
            job(spark, "unused"), run_sql_definition(job.__name__, tables_dir)
        )


def test_folder_audit_skips_empty_lf_and_crlf_lines(
    spark, inputs, tmp_path, either_size
):
    (folder := tmp_path / "files").mkdir()
    (folder / "mixed.csv").write_bytes(
        b'\r\n\nspend,month\r\n1,May\n\r\n2\r\n""\n3,May,x\r\n'
    )
    (folder / "blank.csv").write_bytes(b"\r\n\n")
    with settings(spark, {"landing.fact": folder}):
        report = landing_header_drift(spark, write_landing_files(inputs, 1)).drop(
            "feed", "missing_columns"
        )
    assert sorted(collect_tuples(report)) == [
        ("blank.csv", "empty", None, 0, 0, 0),
        ("mixed.csv", "changed", None, 4, 2, 1),
    ]


def test_folder_files_are_duplicates_only_if_byte_identical(spark, inputs, tmp_path):
    (folder := tmp_path / "files").mkdir()
    original = b'a,b\n1,"x\ny"\n2,z\n3,z\n'
    candidates = [
        original,
        original[:-1],
        original.replace(b"2,z\n3", b"3,z\n2"),
        original.replace(b"\n", b"\r\n"),
    ]
    for i, content in enumerate([original, *candidates]):
        (folder / f"{i}.csv").write_bytes(content)
        os.utime(folder / f"{i}.csv", (0, 1e9 + 60 * i))
    with settings(spark, {"landing.fact": folder}):
        assert collect_tuples(
            landing_duplicate_files(spark, write_landing_files(inputs, 1))
        ) == [("fact", "1.csv", "0.csv", 3, 60)]


def test_folder_compaction_is_incremental_and_counts_multiline_records(
    spark, tmp_path, lake
):
    (folder := tmp_path / "files").mkdir()
    csv_records = [
        *[f'"line\n{i}",{"x" * 40}' for i in range(50_000)],
        "lone",
        '"lone,\nquoted"',
    ]
    with settings(spark, {"landing.fact": folder}):
        assert landing_compaction(spark, "unused", lake).isEmpty()
        for name in ("a.csv", "[b].csv", "a.csv"):
            (folder / name).write_text("\n".join(["category,spend", *csv_records]))
            os.utime(folder / name, (0, 1e9))
            report = landing_compaction(spark, "unused", lake).select(
                "records", "distinct_records", "record_chars"
            )
    assert collect_tuples(report) == [
        (2 * len(csv_records), len(csv_records), 2 * sum(map(len, csv_records)))
    ]


def test_arbitrary_new_columns_are_added_to_bronze_and_rows_are_staged(
    spark, inputs, lake
):
    new_columns = [
        "e-mail",
        "région",
        "2fa",
        "a.b",
        "`",
        "_id",
        "fields",
        "x" * 300,
        *[f"new{n}" for n in range(250)],
    ]
    folder = write_landing_files(
        inputs,
        1,
        wide=f"customer_id,transaction_id,{','.join(new_columns)}\nCUS1,7,{','.join(new_columns)}",
    )
    added = bronze_schema_evolution(spark, folder, lake).filter("added")
    assert dict(
        collect_tuples(added.select("column_name", "filled_rows"))
    ) == dict.fromkeys(new_columns, 1)
    landing_to_gold_strict(spark, folder, lake)
    staging = spark.read.parquet(f"{lake.silver}/fact_transactions_staging")
    assert collect_tuples(staging.select("customer_id", FACT.key)) == [("CUS1", 7)]


def test_schema_evolution_adds_columns_without_rewriting_existing_files(
    spark, inputs, lake
):
    bronze_schema_evolution(spark, write_landing_files(inputs, 1, old="spend\n1"), lake)
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(lake.bronze).rglob("*.parquet")
    }
    bronze_schema_evolution(
        spark, write_landing_files(inputs, 2, new="till no,spend,SPEND\nT1,2,9"), lake
    )
    drop_last_checkpoint_commits(lake)
    report = bronze_schema_evolution(
        spark, write_landing_files(inputs, 3, newer="spend,zone\n3,north"), lake
    )

    bronze = spark.read.parquet(
        f"{lake.bronze}/fact_transactions_bronze", mergeSchema=True
    )
    assert sorted(
        collect_tuples(bronze.select("spend", "till no", "zone", "_rescued_data"))
    ) == [
        (1, None, None, None),
        (2, "T1", None, '{"SPEND":"9","_file_path":"new"}'),
        (3, None, "north", None),
    ]
    assert collect_tuples(
        report.filter("added").select(
            "column_name", "first_filled_at", "filled_rows", "table_rows"
        )
    ) == [
        ("till no", datetime(2024, 4, 2), 1, 3),
        ("zone", datetime(2024, 4, 3), 1, 3),
    ]
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )


def test_schema_evolution_preserves_all_records_and_new_fields(spark, any_inputs):
    report = records(bronze_schema_evolution(spark, any_inputs))
    record_counts = collect_multiset(
        run_sql_definition("ingested_records", any_inputs).select(["feed"])
    )
    field_counts = collect_multiset(
        run_sql_definition("landed_fields", any_inputs).select(["feed", "name"])
    )
    assert all(row["table_rows"] == record_counts[row["feed"],] for row in report)
    added = [row for row in report if row["added"]]
    assert added and all(
        row["filled_rows"] == field_counts[row["feed"], row["column_name"]]
        for row in added
    )


def test_compacted_files_are_near_target_size_and_start_with_header(
    spark, inputs, lake
):
    lines_by_file = {f"file{i}": [f'{i},"odd', " ", "x" * 90] for i in range(400)}
    folder = write_landing_files(
        inputs,
        1,
        **{name: "\r\n".join(["a,b", *lines]) for name, lines in lines_by_file.items()},
        bare="a,b",
    )
    for _ in range(2):
        landing_compaction(spark, folder, lake, target_bytes=10_000)
    texts = [path.read_text() for path in Path(lake.landing).rglob("*.txt")]
    assert all(
        5_000 < len(text) < 15_000 and text.startswith("a,b\n") for text in texts
    )
    assert Counter(line for text in texts for line in text.splitlines()[1:]) == Counter(
        sum(lines_by_file.values(), [])
    )
    source_files = spark.read.parquet(f"{lake.landing}/compacted/run=*/sources").select(
        "file_name"
    )
    assert collect_multiset(source_files) == Counter((name,) for name in lines_by_file)
