"""Bulk-load files for daily search indexes: an action line and a document line for each report.

Document IDs are derived from the report key, so reloading a file or loading a revised report creates no duplicates.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get_json_object,
    input_file_name,
    instr,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    split_part,
    struct,
    substr,
    substring_index,
    to_json,
    translate,
    try_parse_json,
    when,
)

from tickwire.functions.clock import format_time
from tickwire.functions.json_text import count_leaves, get_member
from tickwire.schemas import EMITTER_KEY
from tickwire.storage.folders import Folder, empty_frame

MAX_FILE_BYTES = 5_000_000
TIME_KEY = "@timestamp"
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _drop_timestamp(document: str) -> str:
    """Remove the top-level TIME_KEY from a JSON object, copying other members verbatim to preserve precision."""
    decoder = json.JSONDecoder()
    members = []
    remaining = document.strip()
    while remaining != "}":
        text = remaining[1:].lstrip()
        key, key_end = decoder.raw_decode(text)
        value = text[key_end:].lstrip()[1:].lstrip()
        remaining = value[decoder.raw_decode(value)[1] :].lstrip()
        if key != TIME_KEY:
            members.append(text[: -len(remaining)])
    return "{" + ",".join(members) + "}"


def _prepend_timestamp(body: Column, timestamp: Column) -> Column:
    """Format a document as a single line with the timestamp as its first member.

    Only documents that already contain TIME_KEY are passed to the Python UDF, which removes it.
    """

    def drop_timestamps(documents: pa.Array) -> pa.Array:
        return pa.array(
            [
                document and _drop_timestamp(document)
                for document in documents.to_pylist()
            ],
            pa.string(),
        )

    has_timestamp = get_member(try_parse_json(body), f"$['{TIME_KEY}']").isNotNull()
    body = coalesce(
        arrow_udf(drop_timestamps, "string")(when(has_timestamp, body)), body
    )
    members = substr(translate(body, "\r\n", "  "), instr(body, "{") + 1)
    return concat(lit(f'{{"{TIME_KEY}":"'), timestamp, lit('",'), members)


def write_bulk_files(
    reports_df: DataFrame,
    path: str,
    prefix: str = "spark",
    max_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Write each report's `body` to `<path>/index=<prefix>-<UTC day>`, overwriting the affected partitions.

    Files are limited to `max_bytes`, unless they contain a single report.
    """
    timestamp = format_time("report_ts", _TIME_FORMAT)
    index = concat(lit(f"{prefix}-"), format_time("report_ts", "yyyy.MM.dd"))
    doc_id = sha2(concat_ws("\n", *EMITTER_KEY, timestamp), 256)
    action = to_json(
        struct(struct(index.alias("_index"), doc_id.alias("_id")).alias("index"))
    )
    pairs_df = reports_df.select(
        index.alias("index"),
        concat_ws("\n", action, _prepend_timestamp(col("body"), timestamp)).alias(
            "text"
        ),
    )
    files_df = pairs_df.hint("rebalance", "index").sortWithinPartitions("index")
    files_df = files_df.mapInArrow(
        partial(_pack_bulk_files, max_bytes), "index string, text string"
    )
    writer = files_df.write.partitionBy("index").options(
        partitionOverwriteMode="dynamic", maxRecordsPerFile=1
    )
    writer.mode("overwrite").text(path, lineSep="\n")


def _pack_bulk_files(
    max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack an index's consecutive line pairs into one row per file, since Spark only limits files by row count."""
    pairs = (pair for batch in batches for pair in batch.to_pylist())
    for index, index_pairs in groupby(pairs, lambda pair: pair["index"]):
        buffer, buffered_bytes = [], 0
        for pair in index_pairs:
            pair_bytes = len(pair["text"].encode()) + 1
            if buffer and buffered_bytes + pair_bytes > max_bytes:
                yield pa.record_batch({"index": [index], "text": ["\n".join(buffer)]})
                buffer, buffered_bytes = [], 0
            buffer.append(pair["text"])
            buffered_bytes += pair_bytes
        yield pa.record_batch({"index": [index], "text": ["\n".join(buffer)]})


def read_bulk_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per action/document pair, with its parsed fields, `file_name` and size (`pair_bytes`)."""
    has_partitions = any(
        name.startswith("index=") for name in Folder(spark, path).names()
    )
    files_df = (
        spark.read.text(path, wholetext=True)
        if has_partitions
        else empty_frame(spark, "value string")
    )
    pair = explode(regexp_extract_all("value", lit(r"[^\n]*+\n[^\n]*+\n"), 0)).alias(
        "pair"
    )
    action, document = (
        split_part("pair", lit("\n"), lit(line_number)) for line_number in (1, 2)
    )
    json_paths = {
        "app_id": "$.application.id",
        "executor_id": "$.executor.id",
        "timestamp_text": f"$['{TIME_KEY}']",
    }
    return files_df.select(
        substring_index(input_file_name(), "/", -2).alias("file_name"), pair
    ).select(
        *(
            get_json_object(document, json_path).alias(name)
            for name, json_path in json_paths.items()
        ),
        get_json_object(action, "$.index._index").alias("index_name"),
        get_json_object(action, "$.index._id").alias("doc_id"),
        count_leaves(get_json_object(document, "$.metrics")).alias("leaf_count"),
        document.alias("json"),
        "file_name",
        octet_length("pair").cast("bigint").alias("pair_bytes"),
    )
