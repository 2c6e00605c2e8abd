"""Benchmark decontamination using suffix arrays over the training data.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every suffix of every
benchmark item is looked up by binary search, and the occurrences are merged into maximal verbatim matches.
The corpus is scanned once with no shuffle, so frequently repeated passages do not cause skew.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tickwire.llm.corpus import (
    ROW_KEY,
    join_on_row_key,
    doc_id,
    text_function,
    text_hash,
)
from tickwire.llm.ragged import (
    bounded_slices,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    struct_array,
)
from tickwire.llm.suffix_arrays import WILDCARD, equal_ranges, suffix_array
from tickwire.llm.words import ALPHANUMERIC, split_words
from tickwire.scale.threads import ensure_min_partitions
from tickwire.storage.folders import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 8 << 20
MATCHES_SCHEMA = "n_words long, matches array<struct<start: long, length: long, item_id: string, item_start: long>>"
_SEPARATOR = 0
_OCCURRENCES_PER_BATCH = 1 << 20


class BenchmarkSearch:
    """Searches for benchmark items in the corpus, one shard per call."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = split_words(items["text"], ALPHANUMERIC)
        self._item_ids = items["item_id"].combine_chunks()
        self._vocabulary = words.vocabulary
        self._window = window
        # Concatenated word ids, with `window` padding entries after each item.
        self._entries = np.insert(
            words.ids, np.repeat(words.offsets[1:], window), len(words.vocabulary)
        )
        # Count the suffixes with at least `window` words. A shorter, non-empty item contributes one suffix.
        suffix_counts = np.maximum(
            words.counts - window + 1, np.minimum(words.counts, 1)
        )
        self._items = parent_indices(suffix_counts)
        self._item_starts = concat_ranges(0, suffix_counts)
        self._starts = (
            lengths_to_offsets(words.counts + window)[self._items] + self._item_starts
        )
        self._widths = np.minimum(words.counts, window)[self._items]

    def _maximal_matches(
        self, shard: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query suffix index, shard position and length of each match that cannot be extended either way."""
        sorted_suffixes = suffix_array(shard)
        # Skip windows containing a word missing from the shard. This prunes most windows of a large benchmark.
        missing_cumsum = lengths_to_offsets(queries > shard.max())
        candidates = np.flatnonzero(
            missing_cumsum[self._starts + self._window] == missing_cumsum[self._starts]
        )
        low, high = np.zeros((2, len(self._starts)), np.int64)
        windows = sliding_window_view(queries, self._window)[self._starts[candidates]]
        low[candidates], high[candidates] = equal_ranges(
            shard, sorted_suffixes, windows
        )
        first_hits, last_hits = [], []
        for batch in bounded_slices(high - low, _OCCURRENCES_PER_BATCH):
            counts = high[batch] - low[batch]
            suffixes = batch.start + parent_indices(counts)
            offsets = sorted_suffixes[concat_ranges(low[batch], counts)]
            starts = self._starts[suffixes]
            widths = self._widths[suffixes]
            hits = np.stack([suffixes, offsets, offsets - starts])
            first_hits.append(hits[:, shard[offsets - 1] != queries[starts - 1]])
            last_hits.append(
                hits[:, shard[offsets + widths] != queries[starts + widths]]
            )
        # For each query-to-shard alignment, the first and last windows of matches alternate, so sorting pairs them up.
        first_hits, last_hits = (
            hits[:, np.lexsort(hits)]
            for hits in map(np.hstack, (first_hits, last_hits))
        )
        return (
            first_hits[0],
            first_hits[1],
            last_hits[1] - first_hits[1] + self._widths[first_hits[0]],
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC)
        suffixes = offsets = lengths = np.empty(0, np.int64)
        if len(self._starts):
            shard = np.insert(words.ids + 1, words.offsets[1:], _SEPARATOR)
            symbols = (
                pc.index_in(self._vocabulary, words.vocabulary)
                .fill_null(len(words.vocabulary))
                .to_numpy()
                + 1
            )
            queries = np.append(symbols, WILDCARD).astype(shard.dtype)[self._entries]
            suffixes, offsets, lengths = self._maximal_matches(shard, queries)
        text_starts = lengths_to_offsets(words.counts + 1)
        row_indices = np.searchsorted(text_starts, offsets, "right") - 1
        matches = struct_array(
            start=offsets - text_starts[row_indices],
            length=lengths,
            item_id=self._item_ids.take(self._items[suffixes]),
            item_start=self._item_starts[suffixes],
        )
        matches = list_array(
            matches.take(np.argsort(row_indices)),
            np.bincount(row_indices, minlength=len(texts)),
        )
        return struct_array(n_words=words.counts, matches=matches)


def _build_search_functions(
    benchmark: DataFrame, window: int, max_bytes: int
) -> Iterator[Callable[[str], Column]]:
    """Broadcast the benchmark in blocks of about `max_bytes` and yield a UDF returning MATCHES_SCHEMA for each."""
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter("text != ''")
        .distinct()
    )
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = max(1, math.ceil((total_bytes or 0) / max_bytes))
    for block in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        broadcast = benchmark.sparkSession.sparkContext.broadcast(block_items.toArrow())
        yield text_function(
            lambda broadcast=broadcast: BenchmarkSearch(broadcast.value, window),
            MATCHES_SCHEMA,
        )


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and verbatim `matches` against the `text` of the benchmark items.

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. A match spans at least
    `window` words, or an entire shorter item. Each match has a `start` and `length` in words, an `item_id` and an
    `item_start`, and matches are sorted by those fields.

    Null or empty documents and items have no words and never match. A long text gets its own shard. Null ids and
    duplicate documents are searched normally, while duplicate items count once. A benchmark larger than
    `max_bytes` is broadcast in blocks, each requiring another scan of the corpus.
    """
    texts = ensure_min_partitions(documents.select(doc_id(), "text"))
    result, *other_results = (
        texts.select("doc_id", text_hash(), search("text").alias("found")).select(
            *ROW_KEY, "found.*"
        )
        for search in _build_search_functions(benchmark, window, max_bytes)
    )
    if other_results:
        other_matches = reduce(DataFrame.union, other_results).select(
            *ROW_KEY, explode("matches").alias("match")
        )
        result = join_on_row_key(
            result,
            other_matches.groupBy(ROW_KEY).agg(collect_set("match").alias("more")),
        )
        result = result.withColumn(
            "matches", concat("matches", coalesce("more", array()))
        )
    return result.select("doc_id", "n_words", sort_array("matches").alias("matches"))


def count_matched_words(matches: Column) -> Column:
    """Count the words covered by a document's sorted matches, counting overlaps once."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        num_matched = acc["hit"] + end - greatest(acc["end"], match["start"])
        return struct(num_matched.alias("hit"), end.alias("end"))

    return aggregate(matches, expr("struct(0L AS hit, 0L AS end)"), merge_match)["hit"]


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the input rows, unchanged, for which `find_benchmark_matches` finds no match."""
    documents = ensure_min_partitions(documents)
    for block, search in enumerate(
        _build_search_functions(benchmark, window, max_bytes)
    ):
        # Materialize between blocks so that a task does not need all broadcast blocks at once.
        documents = (materialize(documents) if block else documents).filter(
            size(search("text")["matches"]) == 0
        )
    return documents
