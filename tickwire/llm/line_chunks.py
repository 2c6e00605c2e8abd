"""Deduplicate repeated runs of lines using overlapping chunks.

A chunk starts at every non-blank line and has the minimum length of a removable passage. Every such passage is
therefore covered by chunks contained in it, regardless of its position or context. Chunks are first counted by hash.
Only those with a repeated hash are shuffled with their bytes, and an exact byte comparison confirms the duplicates.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickwire.llm.corpus import doc_id, let, dedup_priority, text_hash
from tickwire.scale.joins import skew_aware_join


def _run(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), (end - start).alias("lines"))


def _run_end(run: Column) -> Column:
    return run["start"] + run["lines"]


@dataclass(frozen=True)
class Chunking:
    """Defines a chunk as `min_lines` non-blank lines plus any blank lines between them.

    The minimum prevents a single common line from being removed. Each chunk also yields a variant padded with all
    preceding blank lines and one padded with all following blank lines, where there are any.
    """

    min_lines: int = 2

    def _runs(self, non_blank_indices: Column, num_lines: Column) -> Column:
        """Return the chunk ranges for a text of `num_lines` lines, given the indices of its non-blank lines."""

        def build_runs_at(start: Column, index: Column) -> Column:
            end = get(non_blank_indices, index + self.min_lines - 1) + 1
            pad_start = coalesce(get(non_blank_indices, index - 1) + 1, lit(0))
            pad_end = coalesce(
                get(non_blank_indices, index + self.min_lines), num_lines
            )
            padded = when(pad_start < start, _run(pad_start, end)), when(
                pad_end > end, _run(start, pad_end)
            )
            return array(_run(start, end), *padded)

        starts = F.slice(
            non_blank_indices,
            1,
            greatest(size(non_blank_indices) - self.min_lines + 1, lit(0)),
        )
        return array_compact(flatten(transform(starts, build_runs_at)))

    def chunks(self, lines: Column) -> Column:
        """Split an array of lines into chunks, each with a zero-based `start`, a count of `lines` and a `hash`."""

        def add_hash(run: Column) -> Column:
            return run.withField(
                "hash", xxhash64(F.slice(lines, run["start"] + 1, run["lines"]))
            )

        non_blank_indices = array_compact(
            transform(lines, lambda line, index: when(line.rlike(r"\S"), index))
        )
        return transform(
            let(non_blank_indices, lambda indices: self._runs(indices, size(lines))),
            add_hash,
        )


def _merge_chunks(chunks: Column) -> Column:
    """Merge overlapping or adjacent chunks into runs. The chunks must be sorted, with non-decreasing ends."""
    first_chunks = F.filter(
        chunks,
        lambda chunk, i: (i == 0) | (chunk["start"] > _run_end(get(chunks, i - 1))),
    )
    last = size(chunks) - 1
    last_chunks = F.filter(
        chunks,
        lambda chunk, i: (i == last) | (get(chunks, i + 1)["start"] > _run_end(chunk)),
    )
    return zip_with(
        first_chunks,
        last_chunks,
        lambda first, final: _run(first["start"], _run_end(final)),
    )


def _remove_chunks(lines: Column, chunks: Column) -> Column:
    """Return the lines not covered by `chunks`, which must be sorted and non-overlapping."""
    starts = array_prepend(transform(chunks, _run_end), 0)
    ends = array_append(chunks["start"], size(lines))
    return flatten(
        zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
    )


def _collect_chunks_by_document(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy("document").agg(
        sort_array(collect_set(struct("start", "lines"))).alias("chunks")
    )


def remove_repeated_chunks(
    documents: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Return `doc_id`, `n_lines`, the `removed` runs (`start`, `lines`) and the deduplicated `text` for each row.

    Lines are split on line feeds. The first occurrence of each chunk in the corpus is kept, ordered by id (nulls
    last) and then by position in the document. Different texts with the same id are ordered by hash. Duplicate rows
    count once and get the same result. A null text stays null and has zero lines, an empty text has one line, and
    long texts are not truncated.

    Every line of a duplicate chunk is removed, even if it overlaps a first occurrence, so a line repeated three or
    more times in a row is kept once. The first occurrence of a line is always kept. Overlapping or adjacent
    duplicate chunks are merged into one run.
    """
    # Both joins with the texts need these same two columns, so they share one shuffle.
    texts = documents.select(
        struct(dedup_priority(), text_hash(), doc_id()).alias("document"), "text"
    )
    text_lines = split("text", "\n")
    position = struct("document", "start")

    chunks = texts.select("document", inline(let(text_lines, chunking.chunks)))
    repeated_hashes = chunks.groupBy("hash").count().filter("count > 1")
    candidates_by_doc = _collect_chunks_by_document(
        skew_aware_join(chunks, repeated_hashes, ["hash"], "left_semi")
    )

    def with_bytes(lines: Column) -> Column:
        def add_bytes(chunk: Column) -> Column:
            return chunk.withField(
                "bytes",
                array_join(F.slice(lines, chunk["start"] + 1, chunk["lines"]), "\n"),
            )

        return transform("chunks", add_bytes)

    candidates = texts.join(candidates_by_doc, "document").select(
        "document", inline(let(text_lines, with_bytes))
    )
    first_seen = candidates.groupBy("bytes").agg(F.min(position).alias("first"))
    duplicates = _collect_chunks_by_document(
        skew_aware_join(candidates, first_seen, ["bytes"]).filter(
            position > col("first")
        )
    )
    runs = duplicates.withColumn("chunks", _merge_chunks(col("chunks")))

    deduplicated_text = array_join(
        let(text_lines, lambda lines: _remove_chunks(lines, col("chunks"))), "\n"
    )
    return texts.join(runs, "document", "left").select(
        "document.doc_id",
        coalesce(array_size(text_lines), lit(0)).cast("long").alias("n_lines"),
        coalesce("chunks", array()).alias("removed"),
        when(col("chunks").isNull(), col("text"))
        .otherwise(deduplicated_text)
        .alias("text"),
    )
