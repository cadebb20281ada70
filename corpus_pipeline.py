"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last return the ``documents`` schema and drop
extra columns. Null text is treated as empty, and empty input produces empty output. See the individual operators
for how null ids, ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from paystrata.llm.jaccard import drop_near_duplicates
from paystrata.llm.line_dedup import remove_repeated_lines
from paystrata.llm.mixing import apply_mix
from paystrata.llm.packing import pack_pieces
from paystrata.llm.quality_classifier import quality_score
from paystrata.llm.queries import (
    QUALITY_THRESHOLD,
    SEQUENCE_TOKENS,
    plan_corpus_mix,
    tokenize_corpus,
    fit_corpus_quality_model,
    read_corpus_table,
    new_scratch_dir,
)
from paystrata.storage.files import store

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return docs.select(DOCUMENT_COLUMNS).filter(
        quality_score(fit_corpus_quality_model(spark, sf_dir)) >= QUALITY_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows, update ``n_chars``, and drop documents emptied by the removal."""
    deduplicated = remove_repeated_lines(
        docs.select(DOCUMENT_COLUMNS), new_scratch_dir(spark)
    )
    is_changed = col("n_removed_lines") > 0
    recounted = deduplicated.withColumn(
        "n_chars", when(is_changed, length("text")).otherwise(col("n_chars"))
    )
    return recounted.filter(~is_changed | (col("n_chars") > 0)).select(DOCUMENT_COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), new_scratch_dir(spark), n=5, threshold=0.8
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix. Each appears zero, one or two times and keeps its id."""
    return apply_mix(docs.select(DOCUMENT_COLUMNS), plan_corpus_mix(docs)).select(
        DOCUMENT_COLUMNS
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return each piece's token ids and position for ``assemble_sequences``."""
    packed = pack_pieces(tokenize_corpus(docs), new_scratch_dir(spark), SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_of_similar),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output as Parquet to the cluster's shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_dir(spark)
    for name, stage in PIPELINE_STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
