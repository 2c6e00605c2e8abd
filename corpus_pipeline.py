"""Build packed training sequences from raw documents: `spark-submit corpus_pipeline.py TABLES OUTPUT`.

Cheap filters run first so that expensive stages process fewer documents. Each stage writes Parquet to shared storage
before the next one reads it, so losing an executor only requires recomputing part of one stage.

Filtering stages return the retained rows with all columns unchanged. Every stage accepts empty input, and long texts
are not truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tickwire.llm.corpus import filter_documents
from tickwire.llm.decontamination import remove_contaminated
from tickwire.llm.exact_duplicates import exact_duplicate_groups
from tickwire.llm.language import fit_language_model, keep_identified
from tickwire.llm.near_duplicates import near_duplicate_groups
from tickwire.llm.packing import pack_documents
from tickwire.llm.settings import (
    END_ID,
    PACKING_TOKENIZER,
    held_out,
    read_corpus_table,
    tokenizer_path,
)
from tickwire.session import build_session
from tickwire.storage.folders import working_folder


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not mostly in one of the languages labeled in `lang`."""
    return keep_identified(docs, fit_language_model(docs.filter(~held_out())))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest id (nulls last)."""
    return filter_documents(docs, exact_duplicate_groups(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Rows with a null id or no words are all kept."""
    return filter_documents(docs, near_duplicate_groups(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a word 10-gram of a benchmark item, or an entire shorter item. Keep null and empty texts."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into training sequences and return the segments with their token ids and a token id checksum."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", drop_unidentified),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed segments."""
    staging_dir = working_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
