"""Exact substring deduplication using longest previous factors over sorted suffixes.

A *window* is a substring of the minimum removable length, starting at any byte. A global suffix sort would shuffle
each byte once per window containing it, so suffixes are first partitioned into independently sortable buckets:

1. A window's *anchor* (minimizer) is the minimum hash of its fixed-length substrings. Identical windows share an
   anchor, as do most adjacent windows. Shards exchange their anchors to find those that occur in multiple documents.
2. Only windows with a shared anchor can be duplicates. They are shuffled to the anchor's bucket, with adjacent
   windows combined into one *segment* (sent as "stretches"). To limit skew from hot anchors, each shard
   deduplicates their windows locally and partitions them by a hash of the whole window.
3. Each bucket sorts its suffixes and computes each one's longest previous factor from the nearest suffix on either
   side that belongs to an earlier document. If the factor covers the window, the window is reported to its shard as
   a duplicate.

Hashes only select candidates. Removal is always based on an exact byte comparison.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData

from tickwire.llm.corpus import shard_documents, dedup_priority
from tickwire.llm.parcels import PARCELS_SCHEMA, pack, unpack
from tickwire.llm.ragged import (
    binary_array,
    bounded_slices,
    to_byte_buffers,
    list_array,
    splitmix64_mix,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_indices,
    run_start_mask,
    struct_array,
)
from tickwire.llm.suffix_arrays import common_prefix_lengths, longest_previous_factors

RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"

# Document counts are capped at two, and segment counts at the hot anchor threshold.
_ANCHOR_DTYPE = np.dtype(
    [("fingerprint", "u4"), ("documents", "u1"), ("stretches", "u2")]
)
_ANCHOR_STATUS_DTYPE = np.dtype([("fingerprint", "u4"), ("crowded", "?")])
HOT_ANCHOR_THRESHOLD = 4_096
# A run of windows beginning at `start`. If `like` is _DUPLICATE_MARKER, they are confirmed duplicates.
# Otherwise they inherit the duplicate status of the identical windows beginning at offset `like`.
_MATCH_DTYPE = np.dtype(
    [("shard", "i4"), ("start", "i8"), ("windows", "i4"), ("like", "i8")]
)
_DUPLICATE_MARKER = -1
# Buckets are sorted in _PARTS sub-partitions and shards are hashed in _CHUNK_SIZE chunks to fit in the CPU cache.
_PARTS = 32
_CHUNK_SIZE = 1 << 15
_WINDOW_BATCH_SIZE = 1 << 18


def _rolling_min_hashes(
    data: np.ndarray, ngram_size: int, num_ngrams: int
) -> np.ndarray:
    """Return the minimum hash in each full window of `num_ngrams` consecutive n-grams of `ngram_size` bytes."""
    word_hashes = splitmix64_mix(
        np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    )
    hashes = np.zeros(len(data) - ngram_size + 1, np.uint64)
    for shift in range(0, ngram_size, 8):
        hashes += word_hashes[shift : shift + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    covered = 1
    while covered < num_ngrams:
        step = min(covered, num_ngrams - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _build_matches(
    shard: np.ndarray,
    start: np.ndarray,
    window_counts: np.ndarray | int,
    ref_start: np.ndarray | int,
) -> np.ndarray:
    """Build match records for runs of windows, merging adjacent runs of confirmed duplicates."""
    matches = np.empty(len(start), _MATCH_DTYPE)
    matches["shard"], matches["start"], matches["windows"], matches["like"] = (
        shard,
        start,
        window_counts,
        ref_start,
    )
    return _merge_matches(matches)


def _merge_matches(matches: np.ndarray) -> np.ndarray:
    matches = matches[
        np.argsort(matches["shard"].astype(np.int64) << 32 | matches["start"])
    ]
    offsets = lengths_to_offsets(matches["windows"])
    run_starts = np.flatnonzero(
        run_start_mask(
            matches["shard"], matches["start"] - offsets[:-1], matches["like"]
        )
        | (matches["like"] != _DUPLICATE_MARKER)
    )
    matches = matches[run_starts]
    matches["windows"] = np.diff(offsets[run_starts], append=offsets[-1])
    return matches


def _fold(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate segments before the suffix sort. Return the earliest occurrences and match records for the rest."""
    segments = segments[
        np.lexsort((segments["start"], segments["shard"], segments["seniority"]))
    ]
    content = _as_strings(np.column_stack([segments["text"], segments["windows"]]))
    order = np.argsort(content, kind="stable")
    segments = segments[order]
    is_run_start = run_start_mask(content[order])
    is_duplicate = (
        segments["seniority"] > segments["seniority"][run_start_indices(is_run_start)]
    )
    is_representative = is_run_start | run_start_mask(
        segments["seniority"], segments["shard"]
    )
    ref_starts = np.where(
        is_duplicate,
        _DUPLICATE_MARKER,
        segments["start"][run_start_indices(is_representative)].astype(np.int64),
    )
    is_dropped = is_duplicate | ~is_representative
    dropped = segments[["shard", "start", "windows"]][is_dropped]
    return segments[~is_dropped], _build_matches(
        dropped["shard"], dropped["start"], dropped["windows"], ref_starts[is_dropped]
    )


def _extract_shard_text(documents: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return a shard's ids, bytes and offsets, sorted so that every task sees the same order."""
    documents = documents.sort_by([("seniority", "ascending"), ("text", "ascending")])
    return documents.select(["doc_id", "seniority"]), *to_byte_buffers(
        documents["text"]
    )


@dataclass(frozen=True)
class SpanSearch:
    """Executor-side steps for finding duplicate windows of `length` bytes.

    `buckets` is the number of both shards and buckets. An anchor is hot if it has at least `crowd` segments across
    the corpus.
    """

    length: int
    buckets: int
    crowd: int

    @property
    def _gram(self) -> int:
        """The n-gram size in bytes: long enough for an anchor to be rare, short enough for many windows to share it."""
        return max(8, self.length // 2 // 8 * 8)

    @property
    def _most_windows(self) -> int:
        return min(self.length - self._gram + 1, np.iinfo(np.uint8).max)

    @property
    def _stretch(self) -> np.dtype:
        header_fields = [
            ("shard", "i4"),
            ("seniority", "i8"),
            ("start", "u4"),
            ("windows", "u1"),
            ("part", "u1"),
        ]
        return np.dtype(
            [*header_fields, ("text", "u1", (self.length + self._most_windows - 1,))]
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to keys with the bucket in the upper 32 bits and a fingerprint in the lower 32."""
        return (splitmix64_mix(hashes) % np.uint64(self.buckets << 32)).astype(np.int64)

    def _anchor_runs(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the key, document index, start and window count of each run of windows sharing an anchor."""
        num_windows = max(0, len(data) - self.length + 1)
        ends = np.maximum(offsets[:-1], offsets[1:] - self.length + 1)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[offsets] = is_boundary[ends] = True
        starts = [np.empty(0, np.int64)]
        hashes = [np.empty(0, np.uint64)]
        for pos in range(0, num_windows, _CHUNK_SIZE):
            min_hashes = _rolling_min_hashes(
                data[pos : pos + _CHUNK_SIZE + self.length - 1],
                self._gram,
                self.length - self._gram + 1,
            )
            run_starts = np.flatnonzero(
                run_start_mask(min_hashes) | is_boundary[pos : pos + len(min_hashes)]
            )
            starts.append(pos + run_starts)
            hashes.append(min_hashes[run_starts])
        starts = np.concatenate(starts)
        hashes = np.concatenate(hashes)
        rows = parent_indices(np.diff(np.searchsorted(starts, offsets)))
        in_bounds = starts < ends[rows]
        return (
            self._keys(hashes[in_bounds]),
            rows[in_bounds],
            starts[in_bounds],
            np.diff(starts, append=num_windows)[in_bounds],
        )

    def list_anchors(self, shard: int, documents: pa.Table) -> pa.Table:
        """Count this shard's documents and segments per anchor, and send the counts to each anchor's bucket."""
        keys, rows, _, window_counts = self._anchor_runs(
            *_extract_shard_text(documents)[1:]
        )
        unique_keys, key_indices = np.unique(keys, return_inverse=True)
        key_doc_pairs = np.sort(key_indices << 32 | rows)
        anchors = np.empty(len(unique_keys), _ANCHOR_DTYPE)
        anchors["fingerprint"] = unique_keys & 0xFFFFFFFF
        anchors["documents"] = np.minimum(
            np.bincount(key_doc_pairs[run_start_mask(key_doc_pairs)] >> 32), 2
        )
        anchors["stretches"] = np.minimum(
            np.bincount(key_indices, -(-window_counts // self._most_windows)),
            self.crowd,
        )
        return pack("anchors", anchors, unique_keys >> 32, shard)

    def find_shared(self, bucket: int, messages: pa.Table) -> pa.Table:
        """Report to each shard which of its anchors occur in multiple documents, flagging the hot ones."""
        anchors, shards = unpack(messages, "anchors", _ANCHOR_DTYPE)
        fingerprints, key_indices = np.unique(
            anchors["fingerprint"], return_inverse=True
        )
        statuses = np.empty(len(fingerprints), _ANCHOR_STATUS_DTYPE)
        statuses["fingerprint"], statuses["crowded"] = (
            fingerprints,
            np.bincount(key_indices, anchors["stretches"]) >= self.crowd,
        )
        is_shared = (np.bincount(key_indices, anchors["documents"]) > 1)[key_indices]
        return pack(
            "answers", statuses[key_indices[is_shared]], shards[is_shared], bucket
        )

    def _cut(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        window_counts: np.ndarray,
        max_windows: int,
    ) -> tuple[np.ndarray, ...]:
        """Split runs into segments of at most `max_windows` windows. Return the segments and their run indices."""
        segment_counts = -(-window_counts.astype(np.int64) // max_windows)
        run_indices = parent_indices(segment_counts)
        shifts = concat_ranges(0, segment_counts) * max_windows
        segments = np.zeros(len(run_indices), self._stretch)
        segments["start"], segments["windows"] = starts[
            run_indices
        ] + shifts, np.minimum(window_counts[run_indices] - shifts, max_windows)
        for count in np.unique(segments["windows"]).tolist():
            mask = segments["windows"] == count
            size = self.length + count - 1
            segments["text"][mask, :size] = sliding_window_view(data, size)[
                segments["start"][mask]
            ]
        return segments, run_indices

    def send_stretches(
        self, shard: int, documents: pa.Table, messages: pa.Table
    ) -> pa.Table:
        """Send the windows of the shared anchors to their buckets."""
        ids, data, offsets = _extract_shard_text(documents)
        keys, _, starts, window_counts = self._anchor_runs(data, offsets)
        statuses, buckets = unpack(messages, "answers", _ANCHOR_STATUS_DTYPE)
        shared_keys = buckets.astype(np.int64) << 32 | statuses["fingerprint"]
        normal_runs, hot_runs = (
            np.flatnonzero(
                pc.is_in(keys, pa.array(shared_keys[statuses["crowded"] == is_hot]))
            )
            for is_hot in (False, True)
        )

        def build_segments(
            starts: np.ndarray, window_counts: np.ndarray, max_windows: int
        ) -> tuple[np.ndarray, np.ndarray]:
            segments, run_indices = self._cut(data, starts, window_counts, max_windows)
            rows = np.searchsorted(offsets, segments["start"], "right") - 1
            segments["shard"], segments["seniority"] = (
                shard,
                ids["seniority"].to_numpy()[rows],
            )
            return segments, run_indices

        def pack_segments(segments: np.ndarray, keys: np.ndarray) -> pa.Table:
            segments["part"] = keys % _PARTS
            return pack("stretches", segments, keys >> 32, shard)

        segments, run_indices = build_segments(
            starts[normal_runs], window_counts[normal_runs], self._most_windows
        )
        outgoing = [pack_segments(segments, keys[normal_runs[run_indices]])]

        segments, *local_matches = _fold(
            build_segments(
                starts[hot_runs], window_counts[hot_runs], self._most_windows
            )[0]
        )
        # Identical windows share an anchor, so sorting by anchor keeps them within one batch or a few.
        segments = segments[
            np.argsort(
                keys[np.searchsorted(starts, segments["start"], "right") - 1],
                kind="stable",
            )
        ]
        weights = splitmix64_mix(
            np.arange(1, segments["text"].shape[1] + 1, dtype=np.uint64)
        )
        for batch in bounded_slices(segments["windows"], _WINDOW_BATCH_SIZE):
            unique_windows, matches = _fold(
                build_segments(segments["start"][batch], segments["windows"][batch], 1)[
                    0
                ]
            )
            outgoing.append(
                pack_segments(
                    unique_windows,
                    self._keys(np.einsum("ij,j->i", unique_windows["text"], weights)),
                )
            )
            local_matches.append(matches)
        # Local matches are routed back to this shard through the bucket with the same index.
        matches = _merge_matches(np.concatenate(local_matches))
        return pa.concat_tables(
            [*outgoing, pack("verdicts", matches, matches["shard"], shard)]
        )

    def _later_copies(self, segments: np.ndarray) -> np.ndarray:
        """Sort the suffixes that start windows, and return matches where the longest previous factor covers the window."""
        segment_indices = parent_indices(segments["windows"])
        shifts = concat_ranges(0, segments["windows"])
        suffixes = sliding_window_view(segments["text"], self.length, axis=1)[
            segment_indices, shifts
        ]
        order = np.argsort(_as_strings(suffixes), kind="stable")
        priorities = segments["seniority"][segment_indices[order]]
        duplicates = order[
            longest_previous_factors(
                priorities, common_prefix_lengths(suffixes[order]), self.length
            )
            > 0
        ]
        segment_indices = segment_indices[duplicates]
        return _build_matches(
            segments["shard"][segment_indices],
            segments["start"][segment_indices] + shifts[duplicates],
            1,
            _DUPLICATE_MARKER,
        )

    def judge(self, bucket: int, messages: pa.Table) -> pa.Table:
        """Find the duplicate windows in this bucket and send the matches to their source shards."""
        segments, _ = unpack(messages, "stretches", self._stretch)
        matches = [unpack(messages, "verdicts", _MATCH_DTYPE)[0]]
        parts = segments["part"].copy()
        for part in np.unique(parts):
            deduplicated, segment_matches = _fold(segments[parts == part])
            matches += [segment_matches, self._later_copies(deduplicated)]
        matches = np.concatenate(matches)
        return pack("verdicts", matches, matches["shard"], bucket)

    def remove(self, documents: pa.Table, messages: pa.Table) -> pa.Table:
        """Remove the bytes covered by duplicate windows from a shard's documents."""
        (ids, data, offsets), (matches, _) = _extract_shard_text(documents), unpack(
            messages, "verdicts", _MATCH_DTYPE
        )
        confirmed = matches[matches["like"] == _DUPLICATE_MARKER]
        refs = matches[matches["like"] != _DUPLICATE_MARKER]
        is_duplicate = np.zeros(len(data) + 1, dtype=bool)
        for batch in bounded_slices(confirmed["windows"], _WINDOW_BATCH_SIZE):
            is_duplicate[
                concat_ranges(confirmed["start"][batch], confirmed["windows"][batch])
            ] = True
        # A representative window may itself have been deduplicated later, so propagate flags until they converge.
        targets = concat_ranges(refs["start"], refs["windows"])
        sources = concat_ranges(refs["like"], refs["windows"])
        while not np.array_equal(is_duplicate[targets], is_duplicate[sources]):
            is_duplicate[targets] = is_duplicate[sources]

        starts, ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        ends = ends + self.length - 1
        rows = np.searchsorted(offsets, starts, "right") - 1
        is_span_start = run_start_mask(rows) | (starts > np.roll(ends, 1))
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        rows = rows[is_span_start]
        span_counts = np.bincount(rows, minlength=ids.num_rows)
        spans = struct_array(start=starts - offsets[rows], end=ends - offsets[rows])

        retained_bounds = np.column_stack(
            [np.append(0, ends), np.append(starts, len(data))]
        ).ravel()
        retained_bytes, _ = to_byte_buffers(
            binary_array(data, retained_bounds).take(
                np.arange(0, len(retained_bounds), 2)
            )
        )
        retained_bytes = binary_array(
            retained_bytes,
            offsets
            - lengths_to_offsets(ends - starts)[lengths_to_offsets(span_counts)],
        ).cast(pa.binary())
        return pa.table(
            {
                "doc_id": ids["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": list_array(spans, span_counts),
                "kept": retained_bytes,
            }
        )


def remove_repeated_spans(
    documents: DataFrame, min_bytes: int = 50, shard_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal `spans` removed from its UTF-8 text, and the
    remaining bytes in `kept`. Span boundaries may split a multi-byte character. Matches are computed on the original
    input and never cross document boundaries.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Repeats within one id do not count
    as duplicates, so identical rows get the same result. Null ids sort last. Each task holds about `shard_bytes` of
    text, or a single larger document.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be 8 or more")
    sharded_df, num_shards = shard_documents(
        documents, shard_bytes, documents.sparkSession.sparkContext.defaultParallelism
    )
    search = SpanSearch(min_bytes, num_shards, HOT_ANCHOR_THRESHOLD)

    def apply_and_regroup(
        groups: GroupedData, step: Callable[..., pa.Table]
    ) -> GroupedData:
        return groups.applyInArrow(
            lambda key, rows: step(key[0].as_py(), rows), PARCELS_SCHEMA
        ).groupBy("address")

    # The texts are shuffled once. Spark reuses that exchange for all three steps that read them.
    shards = (
        sharded_df.select("*", dedup_priority())
        .withColumnRenamed("shard", "address")
        .groupBy("address")
    )
    shared_anchors = apply_and_regroup(
        apply_and_regroup(shards, search.list_anchors), search.find_shared
    )
    segments_df = shards.cogroup(shared_anchors).applyInArrow(
        lambda key, rows, messages: search.send_stretches(
            key[0].as_py(), rows, messages
        ),
        PARCELS_SCHEMA,
    )
    matches = apply_and_regroup(segments_df.groupBy("address"), search.judge)
    return shards.cogroup(matches).applyInArrow(
        lambda rows, messages: search.remove(rows, messages), RESULT_SCHEMA
    )
