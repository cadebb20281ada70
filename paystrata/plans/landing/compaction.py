"""Small-file compaction for a consumer's landing files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    length,
    lit,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    size,
    xxhash64,
)

from paystrata.feeds import FACT
from paystrata.operators.frames import empty_frame, union_all
from paystrata.operators.lookups import LookupTable
from paystrata.sources.landed import (
    FilesInFolder,
    LandingSource,
    get_landing_source,
    read_records,
)
from paystrata.storage import files
from paystrata.storage.lake import Lake, open_lake

TARGET_FILE_BYTES = 128 << 20

# Files are grouped by landing date and header; ``layout`` is the hash of the header line.
GROUP_COLUMNS = ["landed_date", "layout"]


def _add_group_columns(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.filter(size("lines") > 0).withColumns(
        {
            "landed_date": col("landed_at").cast("date"),
            "layout": sha2(col("header"), 256),
        }
    )


def _write_compaction_run(
    new_files: LandingSource, run_dir: str, scratch_dir: str, target_bytes: int
) -> None:
    """Write the compacted ``files``, a manifest of the ``sources`` they replace and their ``groups`` metadata."""
    blocks_df = _add_group_columns(new_files.blocks())
    sources_df = files.store(
        blocks_df.select(*GROUP_COLUMNS, "header", "file_name", "bytes").distinct(),
        f"{run_dir}/sources",
    )
    size_aggs = [
        count("*").alias("source_files"),
        ceil(F.sum("bytes") / target_bytes).alias("parts"),
    ]
    groups_df = files.store(
        sources_df.groupBy(*GROUP_COLUMNS, "header").agg(*size_aggs),
        f"{run_dir}/groups",
    )

    part_ids = explode(sequence(lit(0), col("parts") - 1))
    headers_df = groups_df.select(
        *GROUP_COLUMNS, part_ids.alias("part"), col("header").alias("text")
    )
    group_key = concat_ws("/", *GROUP_COLUMNS).alias("group")
    joined_df = LookupTable(
        groups_df.select(group_key, "parts"), "group", scratch_dir
    ).attach_to(blocks_df.select("*", group_key))
    assigned_part_id = pmod(xxhash64("file_name", "block"), "parts")
    records_df = joined_df.select(
        *GROUP_COLUMNS,
        assigned_part_id.alias("part"),
        array_join("lines", "\n").alias("text"),
    )
    (
        union_all(
            [
                headers_df.withColumn("is_record", lit(False)),
                records_df.withColumn("is_record", lit(True)),
            ]
        )
        .repartition(*GROUP_COLUMNS, "part")
        .sortWithinPartitions(*GROUP_COLUMNS, "part", "is_record")
        .drop("is_record")
        .write.partitionBy(*GROUP_COLUMNS, "part")
        .text(f"{run_dir}/content=files")
    )


def compact(
    source: LandingSource,
    compacted_dir: str,
    scratch_dir: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact files not processed by an earlier run, leaving their record lines unchanged.

    Each group is split into files by size, each starting with the header. The files and source manifest are
    committed together as ``compacted_dir/run=<n>``, so an interrupted run cannot duplicate records.
    """
    spark = source.listing.sparkSession
    run_count = files.count_matching(spark, compacted_dir, "run=*")
    if run_count > 0:
        source = source.without(spark.read.parquet(f"{compacted_dir}/run=*/sources"))
    files.write_once(
        spark,
        f"{compacted_dir}/run={run_count + 1}",
        lambda staging_dir: _write_compaction_run(
            source, staging_dir, scratch_dir, target_bytes
        ),
    )


def _read_record_counts(
    groups_df: DataFrame, compacted_dir: str, may_span_lines: bool
) -> DataFrame:
    """Return group columns, ``line`` and a signed ``count`` that sums to the number of compacted records."""
    spark = groups_df.sparkSession
    files_glob = "run=*/content=files"
    partition_schema = "landed_date date, layout string"
    if files.count_matching(spark, compacted_dir, f"{files_glob}/landed_date=*") == 0:
        return empty_frame(spark, f"line string, count bigint, {partition_schema}")
    reader = spark.read.option("basePath", compacted_dir)
    path = f"{compacted_dir}/{files_glob}"
    if may_span_lines:
        lines_df = read_records(reader, [path], partition_schema)
    else:
        lines_df = reader.schema(f"line string, {partition_schema}").text(
            path, lineSep="\n"
        )
    # Subtract one header line per file. Spark strips any byte order mark on read, so strip it here to match.
    header_adjustments_df = groups_df.select(
        *GROUP_COLUMNS,
        regexp_replace("header", "^\ufeff", "").alias("line"),
        (-col("parts")).alias("count"),
    )
    return lines_df.select(*GROUP_COLUMNS, "line", lit(1).alias("count")).unionByName(
        header_adjustments_df
    )


def describe_compacted(
    spark: SparkSession, compacted_dir: str, may_span_lines: bool = False
) -> DataFrame:
    """Read the compacted files and return record and character counts per group."""
    groups_df = spark.read.parquet(f"{compacted_dir}/run=*/groups")
    signed_counts_df = _read_record_counts(groups_df, compacted_dir, may_span_lines)
    line_counts_df = signed_counts_df.groupBy(*GROUP_COLUMNS, "line").agg(
        F.sum("count").alias("count")
    )
    record_stats_df = (
        line_counts_df.filter(col("count") > 0)
        .groupBy(*GROUP_COLUMNS)
        .agg(
            F.sum("count").alias("records"),
            count("*").alias("distinct_records"),
            F.sum(col("count") * length("line")).alias("record_chars"),
        )
    )
    source_counts_df = groups_df.groupBy(*GROUP_COLUMNS, "header").agg(
        F.sum("source_files").alias("source_files")
    )
    return source_counts_df.join(record_stats_df, GROUP_COLUMNS).drop("layout")


def landing_compaction(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the transaction landing files by day and header, and return summary statistics."""
    lake = open_lake(spark, lake)
    compacted_dir = f"{lake.landing}/compacted"
    source = get_landing_source(spark, data_dir, FACT, lake.scratch)
    compact(source, compacted_dir, lake.scratch, target_bytes)
    return describe_compacted(
        spark, compacted_dir, may_span_lines=isinstance(source, FilesInFolder)
    )
