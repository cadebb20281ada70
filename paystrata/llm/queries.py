"""Queries that run the operators on the corpus tables ``<data_dir>/<name>.parquet`` with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    explode,
    floor,
    greatest,
    length,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from paystrata.llm.archive import archive_pages, list_captures, read_archive
from paystrata.llm.attention import AttentionModel
from paystrata.llm.chat import ChatTemplate, format_conversations, extract_masked_text
from paystrata.llm.columns import count_matches, text_or_empty
from paystrata.llm.jaccard import similarity_groups
from paystrata.llm.license_templates import FAMILY_NAMES
from paystrata.llm.licenses import scan_licenses
from paystrata.llm.line_dedup import remove_repeated_lines
from paystrata.llm.mixing import round_robin_weights, plan_mix
from paystrata.llm.packing import pack_pieces
from paystrata.llm.quality_classifier import fit_quality_model, quality_score
from paystrata.llm.quality_rules import (
    apply_quality_rules,
    learn_quality_rules,
    with_statistics,
)
from paystrata.llm.reply_trees import turns_to_replies, best_branches
from paystrata.llm.search import is_finite, top_k
from paystrata.llm.text_statistics import SYMBOL_PATTERN
from paystrata.llm.tokens import tokenize_documents
from paystrata.storage.files import materialize
from paystrata.storage.lake import open_lake

QUALITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return an unused scratch directory under the cluster's shared directory."""
    return open_lake(spark).scratch


def _read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_corpus_quality_model(spark: SparkSession, data_dir: str) -> AttentionModel:
    """Fit the quality classifier on the labelled documents, holding out 20% for evaluation."""
    labels = _read_quality_labels(spark, data_dir).filter(~_is_held_out())
    return fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"), labels, new_scratch_dir(spark)
    )


def plan_corpus_mix(docs: DataFrame) -> DataFrame:
    """Plan a 1.5-epoch mix, capped at 2 epochs per source, with round-robin source weights of 5, 2 and 1.

    A document's quality is 1 if it has no symbols and drops to 0.5 when 1% of its characters are symbols.
    """
    symbol_ratio = count_matches(text_or_empty(), SYMBOL_PATTERN) / greatest(
        length("text"), lit(1)
    )
    quality = 1 / (1 + 100 * symbol_ratio)
    scratch_dir = new_scratch_dir(docs.sparkSession)
    return plan_mix(
        docs,
        scratch_dir,
        round_robin_weights([5, 2, 1]),
        budget_share=1.5,
        max_epochs=2,
        quality=quality,
    )


def tokenize_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces no longer than one sequence, each with its token ``ids`` and their checksum."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_documents(docs, tokenizer_file, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and hash its turns and the text covered by its loss mask."""
    template = ChatTemplate()
    formatted = format_conversations(
        best_branches(turns_to_replies(turns), new_scratch_dir(turns.sparkSession)),
        template,
    )
    parsed = formatted.select(
        "root_id.conv_id",
        template.read_turns(col("formatted")).alias("turns"),
        template.unescaped(
            extract_masked_text(col("formatted"), col("loss_spans"))
        ).alias("loss"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, best match score, and positions of explicit MIT, Apache or GPL mentions."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    licenses = col("licenses")
    mentions = F.filter(
        licenses,
        lambda match: match["template"].isin(
            [template.name for template in FAMILY_NAMES]
        ),
    )
    return scan_licenses(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        size(mentions).cast("bigint").alias("n_base"),
        array_min(mentions["first_word"]).alias("first_word"),
        array_max(mentions["first_word"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(licenses).alias("labels"),
        zeroifnull(array_max(licenses["score"])).alias("score"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th vector by inner product, quantizing components in steps of 1/64."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite(col("embedding"))
    )
    quantized = transform("embedding", lambda value: floor(64 * value.cast("double")))
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    return top_k(
        vectors.filter(col("vec_id") % 20 == 0), vectors, new_scratch_dir(spark), k=20
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line windows seen earlier in the corpus from each document, and report the removals."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, new_scratch_dir(spark))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a content-addressed WARC archive, then read it back and list its captures."""
    lake = open_lake(spark)
    path = f"{lake.bronze}/pages"
    archive_pages(read_corpus_table(spark, data_dir, "pages"), path, lake.scratch)
    return list_captures(read_archive(spark, path), lake.scratch).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, along with its source's size and target."""
    plan = plan_corpus_mix(read_corpus_table(spark, data_dir, "documents"))
    exploded = plan.withColumn("row", explode(sequence(lit(1), "n_rows")))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return exploded.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and return each piece's sequence id and offset."""
    pieces = tokenize_corpus(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), new_scratch_dir(spark), SEQUENCE_TOKENS)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (Jaccard threshold 0.9 on three-word shingles) and count each document's matches."""
    return similarity_groups(
        read_corpus_table(spark, data_dir, "documents"),
        new_scratch_dir(spark),
        n=3,
        threshold=0.9,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, and flag those held out from training."""
    score = quality_score(fit_corpus_quality_model(spark, data_dir)).alias("score")
    scored = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for every document, learn rules from the labelled ones, and flag the documents that pass."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    doc_stats = materialize(with_statistics(docs).drop("text"), new_scratch_dir(spark))
    flagged = apply_quality_rules(
        doc_stats, learn_quality_rules(doc_stats, _read_quality_labels(spark, data_dir))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return flagged.select("doc_id", *count_cols, "base_failed", "kept", "failed_rule")
