"""Queries that run the corpus operators with production settings, given a Spark session and a data directory.

The queries summarise each document as counts and digests. Use the operators directly to get the texts and spans.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from tickwire.llm.decontamination import find_benchmark_matches, count_matched_words
from tickwire.llm.exact_duplicates import exact_duplicate_groups
from tickwire.llm.language import fit_language_model, identify_languages
from tickwire.llm.line_chunks import remove_repeated_chunks
from tickwire.llm.near_duplicates import near_duplicate_groups
from tickwire.llm.packing import pack_documents
from tickwire.llm.personal_data import DISCOVERED_KIND, SEED_RULES, find_personal_data
from tickwire.llm.repeated_spans import remove_repeated_spans
from tickwire.llm.settings import (
    COUNTING_TOKENIZER,
    END_ID,
    PACKING_TOKENIZER,
    TOKEN_LIMIT,
    TOXICITY_THRESHOLD,
    held_out,
    read_corpus_table,
    tokenizer_path,
)
from tickwire.llm.token_counts import count_tokens
from tickwire.llm.toxicity import fit_toxicity_model, score_toxicity


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = pack_documents(
        _read_documents(spark, data_dir), tokenizer_path(PACKING_TOKENIZER), END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = ["sequence_id", "offset", "tier", "step_id"]
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return near_duplicate_groups(_read_documents(spark, data_dir)).drop("text_hash")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained without the 25% holdout set."""
    documents = _read_documents(spark, data_dir)
    languages = identify_languages(
        documents, fit_language_model(documents.filter(~held_out()))
    )
    return languages.select("doc_id", held_out(), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% holdout set."""
    documents = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    return score_toxicity(
        documents, fit_toxicity_model(documents, labels.filter(~held_out()))
    ).select(
        "doc_id",
        held_out(),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").cast("long").alias("n_passages"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the short-context TOKEN_LIMIT."""
    counts = count_tokens(
        _read_documents(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's verbatim overlap with benchmark items, with a count and digest of the matched items."""
    doc_matches = find_benchmark_matches(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids = sort_array(array_distinct(array_compact("matches.item_id")))
    return doc_matches.select(
        "doc_id",
        "n_words",
        count_matched_words(col("matches")).alias("n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size("matches") > 0).alias("contaminated"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal stats after keeping each 50-byte substring only in its first document."""
    return remove_repeated_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, returning each document's text and removal counts."""
    return remove_repeated_chunks(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        size("removed").cast("long").alias("n_chunks_removed"),
        expr("aggregate(removed.lines, 0L, (total, lines) -> total + lines)").alias(
            "n_lines_removed"
        ),
        "text",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences, and whether it is kept."""
    return exact_duplicate_groups(_read_documents(spark, data_dir)).drop("text_hash")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, plus counts and a digest of the seed rule matches."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans.kind", lambda span_kind: span_kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, SEED_RULES),
        sha2(
            format_spans(
                F.filter("spans", lambda span: span["kind"] != DISCOVERED_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
