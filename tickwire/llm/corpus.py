"""Shared utilities for corpus operators: row keys, batched NumPy text UDFs and sharding."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tickwire.llm.ragged import bounded_slices, to_byte_buffers
from tickwire.scale.joins import skew_aware_join, materialize_join_side
from tickwire.scale.sliced import shuffle_partitions

BlockFunction = Callable[[pa.Array], pa.Array]

# `doc_id` alone does not identify a row: it may be null or shared by different texts.
ROW_KEY = ["doc_id", "text_hash"]
BLOCK_BYTES = 2 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
# Per-row overhead added to the text length when sizing a block.
_ROW_BYTES = 128


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_hash() -> Column:
    return xxhash64(coalesce("text", lit(""))).alias("text_hash")


def dedup_priority() -> Column:
    """Return the sort key that decides which duplicate to keep: `doc_id`, with nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(np.iinfo(np.int64).max)).alias(
        "seniority"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(array(value), lambda x: body(x))[0]


def text_function(
    block_fn_factory: Callable[[], BlockFunction], result_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that passes whole texts to NumPy in blocks of up to twice BLOCK_BYTES.

    `block_fn_factory` runs once per task and returns a function that computes one value per text in a block.

    Spark's 10,000-row batches would use hundreds of megabytes of off-heap memory per task, in both the JVM and
    Python. This function therefore sets the session's Arrow batch limit to BLOCK_BYTES, unless one is already set.
    """
    conf = SparkSession.active().conf
    conf.set(_BATCH_LIMIT, conf.get(_BATCH_LIMIT, str(BLOCK_BYTES)))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_fn = None
        for texts in batches:
            block_fn = block_fn or block_fn_factory()
            for block in bounded_slices(
                np.diff(to_byte_buffers(texts)[1]) + _ROW_BYTES, 2 * BLOCK_BYTES
            ):
                yield block_fn(texts[block])
            pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, result_type)


def _row_bytes() -> Column:
    return zeroifnull(octet_length("text")).cast("long") + _ROW_BYTES


def _split_duplicates(duplicates: DataFrame, chunk_bytes: int) -> DataFrame:
    """Salt duplicate rows with a chunk index, `portion`. Each chunk is shuffled as one counted row, then expanded."""
    rows_per_chunk = greatest(floor(chunk_bytes / _row_bytes()), lit(1))
    counts = duplicates.groupBy("doc_id", "text", "row_hash").count()
    chunks = counts.withColumn(
        "portion", explode(sequence(lit(0), floor((col("count") - 1) / rows_per_chunk)))
    )
    repartitioned = chunks.repartition(shuffle_partitions(), "row_hash", "portion")
    copy_indices = sequence(
        lit(1), least(rows_per_chunk, col("count") - col("portion") * rows_per_chunk)
    )
    return repartitioned.withColumn("repeat", explode(copy_indices)).drop(
        "count", "repeat"
    )


def shard_documents(
    documents: DataFrame, shard_bytes: int, min_shards: int = 1
) -> tuple[DataFrame, int]:
    """Assign rows to shards of about `shard_bytes`. Return (`doc_id`, `text`, `shard`) rows and the shard count.

    Assignment is independent of source, file and row order, and duplicate texts are distributed by id. Duplicates
    that also share an id (or have a null id) are salted across consecutive shards once they exceed a quarter shard.
    """
    rows = documents.select(doc_id(), "text").withColumn(
        "row_hash", xxhash64("doc_id", "text")
    )
    sizes = rows.groupBy("row_hash").agg(
        F.sum(_row_bytes()).alias("bytes"), count("*").alias("count")
    )
    chunk_bytes = shard_bytes // 4
    is_hot_key = (col("count") > 1) & (col("bytes") > chunk_bytes)
    total_bytes, has_hot_keys = sizes.agg(
        zeroifnull(F.sum("bytes")), bool_or(is_hot_key)
    ).first()
    num_shards = max(min_shards, math.ceil(total_bytes / shard_bytes))

    salted = rows.withColumn("portion", lit(0))
    if has_hot_keys:
        hot_keys, _ = materialize_join_side(sizes.filter(is_hot_key).select("row_hash"))
        duplicates = _split_duplicates(
            rows.join(hot_keys, "row_hash", "left_semi"), chunk_bytes
        )
        salted = salted.join(hot_keys, "row_hash", "left_anti").unionByName(duplicates)
    shard = (pmod("row_hash", lit(num_shards)) + col("portion")) % num_shards
    return salted.select("doc_id", "text", shard.cast("int").alias("shard")), num_shards


def join_on_row_key(rows: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
    """Perform a null-safe join on ROW_KEY. `lookup` must have at most one row per key."""
    left, right = (
        df.withColumn("seniority", dedup_priority()) for df in (rows, lookup)
    )
    return skew_aware_join(
        left, right.drop("doc_id"), ["seniority", "text_hash"], how
    ).drop("seniority")


def filter_documents(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents flagged as `kept`, with all columns. `keep_flags` has ROW_KEY and `kept` for every row.

    Rows with the same id and text are deduplicated. Only rejected or duplicated keys are joined.
    """
    key = struct(dedup_priority(), "text_hash").alias("key")
    key_stats = keep_flags.groupBy(key).agg(
        bool_or("kept").alias("kept"), count("*").alias("copies")
    )
    affected_keys, _ = materialize_join_side(
        key_stats.filter("NOT kept OR copies > 1").select("key", "kept")
    )
    rows = documents.select(
        struct(dedup_priority(), text_hash()).alias("key"), struct("*").alias("row")
    )
    retained = rows.join(affected_keys, "key", "left_anti")
    if not affected_keys.filter("kept").isEmpty():
        duplicates = rows.join(affected_keys.filter("kept"), "key", "left_semi")
        retained = retained.unionByName(duplicates.dropDuplicates(["key"]))
    return retained.select("row.*")
