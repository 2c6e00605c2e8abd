"""Production settings shared by the queries and the corpus pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tickwire.sources.tables import require_columns

PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.3

_REQUIRED_COLUMNS = {
    "documents": ["doc_id", "text"],
    "benchmark": ["item_id", "text"],
    "labels": ["doc_id", "toxic"],
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of `<data_dir>/<table>.parquet` and validate that the required ones are present."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    require_columns(df, _REQUIRED_COLUMNS[table], f"the {table} table in {data_dir}")
    return df


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout split reserved for model evaluation. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
