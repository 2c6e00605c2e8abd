"""Read text files that are still being appended to, in line-aligned blocks.

Spark's text reader cannot resume from an offset or report a line's position, hides whether the last line was
terminated, and skips empty files and names that start with `_` or `.`. Metric files need support for all of
these, so the files are listed into a DataFrame and split into byte ranges that tasks read in parallel.
"""

import io
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from tickwire.storage.folders import Folder, resolve_task_filesystem

BLOCK_BYTES = 8 << 20
HEADER_BYTES = 256
ENTRIES_PER_BATCH = 10_000

_ENTRY_SCHEMA = pa.schema(
    [("path", pa.string()), ("is_folder", pa.bool_()), ("size", pa.int64())]
)
_BLOCK_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("header", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("text", pa.string()),
    ]
)


def _entries(fs: FileSystem, folder: str) -> Iterator[tuple[str, bool, int | None]]:
    """Yield `(name, is_folder, size)` for each entry. The size is None if it would need an extra stat call.

    A cluster writes its metric files to one flat folder on a mounted file system, so local listings are streamed.
    """
    if isinstance(fs, LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from ((entry.name, entry.is_dir(), None) for entry in entries)
    else:
        for entry in fs.get_file_info(FileSelector(folder)):
            yield entry.base_name, not entry.is_file, entry.size


def _expand_folders(
    root: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with its contents, in batches of bounded size."""
    fs, base_path = resolve_task_filesystem(root)

    def walk(folder: str) -> Iterator[dict]:
        for name, is_folder, size in _entries(fs, f"{base_path}/{folder}".rstrip("/")):
            path = f"{folder}/{name}".lstrip("/")
            yield from (
                walk(path)
                if is_folder and recursive
                else [{"path": path, "is_folder": is_folder, "size": size}]
            )

    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"])).cast(_ENTRY_SCHEMA)
        child_entries = chain.from_iterable(
            map(walk, batch.filter(batch["is_folder"])["path"].to_pylist())
        )
        while chunk := list(islice(child_entries, ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _ENTRY_SCHEMA)


def _stat_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = resolve_task_filesystem(root)
    for batch in _expand_folders(root, True, batches):
        entries = batch.to_pylist()
        for entry in entries:
            if entry["size"] is None:
                entry["size"] = fs.get_file_info(f"{base_path}/{entry['path']}").size
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List every file under `root` with its relative `path` and `size`.

    One task streams the top-level listing. File size lookups and subfolder traversal then run in parallel.
    """
    root = Folder(spark, root).path
    schema = from_arrow_schema(_ENTRY_SCHEMA)
    root_df = spark.sql(
        "SELECT '' AS path, true AS is_folder, CAST(NULL AS bigint) AS size"
    )
    top_level_df = root_df.mapInArrow(partial(_expand_folders, root, False), schema)
    repartitioned_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return (
        repartitioned_df.mapInArrow(partial(_stat_files, root), schema)
        .where("size IS NOT NULL")
        .drop("is_folder")
    )


def _read_block(file: io.BufferedReader, path: str, start: int, stop: int) -> dict:
    """Read the lines that begin in the byte range `[start, stop)`. Only a file's last line can be unterminated."""
    header = file.readline(HEADER_BYTES)
    file.seek(max(start - 1, 0))
    start += len(file.readline()) - 1 if start else 0
    data = file.read(max(stop - start, 0))
    if data and not data.endswith(b"\n"):
        data += file.readline()
    return {
        "path": path,
        "header": header.decode(errors="replace"),
        "start": start,
        "end": start + data.rfind(b"\n") + 1 if data else None,
        "text": data.decode(errors="replace"),
    }


def _read_ranges(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = resolve_task_filesystem(root)
    blocks, buffered_size = [], 0
    for batch in batches:
        for byte_range in batch.to_pylist():
            with io.BufferedReader(
                fs.open_input_file(f"{base_path}/{byte_range['path']}")
            ) as file:
                blocks.append(_read_block(file, **byte_range))
            buffered_size += len(blocks[-1]["text"]) + HEADER_BYTES
            if buffered_size >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)
                blocks, buffered_size = [], 0
    yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)


def read_blocks(
    root: str, files_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read each listed file from its byte `offset`, which must be the start of a line.

    Each block contains the file's `path` and first line (`header`), the block's `text`, its `start` offset, and
    the `end` offset of its last complete line. Every file produces at least one block.
    """
    last_offset = greatest(col("size") - 1, "offset")
    start_offsets = sequence("offset", last_offset, lit(block_bytes).cast("bigint"))
    ranges_df = files_df.select("path", "size", explode(start_offsets).alias("start"))
    ranges_df = ranges_df.select(
        "path", "start", least(col("start") + block_bytes, "size").alias("stop")
    )
    # Range rows are tiny but expensive to process, so set the partition count to stop Spark coalescing by size.
    num_partitions = int(files_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = ranges_df.repartition(num_partitions, "path", "start")
    return repartitioned_df.mapInArrow(
        partial(_read_ranges, Folder(files_df.sparkSession, root).path),
        from_arrow_schema(_BLOCK_SCHEMA),
    )
