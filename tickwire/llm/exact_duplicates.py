"""Sort-based exact deduplication using only built-in functions.

Normalised texts are range-partitioned using sampled bounds. Each text is shuffled once to its partition, where
Spark's external sort makes equal texts adjacent and each row is compared byte for byte with the previous one.
The sort key includes the id, so a bound can split a large duplicate group across tasks. Such groups are merged
afterwards using one row per range. Rows with the same id and text cannot be split by a bound, so any that would
fill a range are pre-aggregated into a single counted row before the shuffle.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    get,
    lag,
    least,
    lit,
    lpad,
    regexp_replace,
    rpad,
    sequence,
    sha2,
    split,
    substring,
    when,
)

from tickwire.llm.corpus import doc_id, dedup_priority, text_hash
from tickwire.storage.folders import materialize

# Matches any run of ASCII whitespace except a single space, where replacement would be a no-op.
_IRREGULAR_WHITESPACE_REGEX = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_PREFIX_BYTES = 32
_SAMPLES_PER_RANGE = 64
_MAX_SAMPLES = 500_000
_ROW_KEY_DIGITS = 32
_REPEATS_AT_ONCE = 100_000


def _row_key_hex() -> Column:
    """Encode a row's id and `text_hash` as an order-preserving hex string."""
    unsigned = (
        value.bitwiseXOR(-(1 << 63)) for value in (dedup_priority(), col("text_hash"))
    )
    return concat(
        *(lpad(F.hex(value), _ROW_KEY_DIGITS // 2, "0") for value in unsigned)
    )


def _normalise_documents(documents: DataFrame) -> DataFrame:
    """Compute each row's normalised `content` and its hex sort key, `place`.

    To keep range bounds short, the key uses a prefix and a digest instead of the full content. It is used only for
    partitioning, not to decide whether texts are equal.
    """
    content = regexp_replace(
        coalesce("text", lit("")), _IRREGULAR_WHITESPACE_REGEX, " "
    ).cast("binary")
    prefix = rpad(F.hex(substring("content", 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, "0")
    return (
        documents.select(doc_id(), text_hash(), content.alias("content"))
        .withColumn("text_sha256", sha2("content", 256))
        .withColumn("place", concat(prefix, "text_sha256", _row_key_hex()))
    )


def _sample_range_bounds(documents: DataFrame, num_ranges: int) -> list[str]:
    """Return up to `num_ranges - 1` sorted bounds from a size-limited sample. They affect only load balancing."""
    sample_size = min(num_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
    sample = _normalise_documents(
        documents.sample(min(1.0, sample_size / max(1, documents.count())), seed=0)
    )
    sort_keys = sorted(row.place for row in sample.select("place").collect())
    return [
        sort_keys[i * len(sort_keys) // num_ranges]
        for i in range(1, num_ranges)
        if sort_keys
    ]


def _collapse_duplicates(rows: DataFrame, bounds: list[str]) -> DataFrame:
    """Pre-aggregate hot keys, which span consecutive bounds, into a `repeats` count. Other rows get a count of 1."""
    with_counts = rows.withColumn("repeats", lit(1).cast("long"))
    hot_keys = {
        bound[-_ROW_KEY_DIGITS:]
        for bound, next_bound in pairwise(bounds)
        if bound == next_bound
    }
    if not hot_keys:
        return with_counts
    is_hot_key = _row_key_hex().isin(sorted(hot_keys))
    return with_counts.filter(~is_hot_key).union(
        rows.filter(is_hot_key).groupBy(*rows.columns).count()
    )


def _expand_duplicates(rows: DataFrame, tasks: int) -> DataFrame:
    """Expand each row to `repeats` copies. The first keeps its `leads` flag, and the rest have it set to false."""
    starts = sequence(lit(2), "repeats", lit(_REPEATS_AT_ONCE))
    chunks = (
        rows.filter("repeats > 1")
        .withColumn("start", explode(starts))
        .repartition(tasks, "start", "text_hash")
    )
    copy_indices = sequence(
        "start", least(col("start") + _REPEATS_AT_ONCE - 1, "repeats")
    )
    duplicates = chunks.withColumn("number", explode(copy_indices)).withColumn(
        "leads", lit(False)
    )
    return rows.union(duplicates.select(*rows.columns))


def _find_range_index(sort_key: Column, bounds: Column, num_ranges: int) -> Column:
    """Return the number of bounds less than or equal to `sort_key`, using binary search."""

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(bounds, index + stride - 1) <= sort_key, index + stride
        ).otherwise(index)

    return aggregate(
        lit([1 << bit for bit in reversed(range(num_ranges.bit_length()))]),
        lit(0),
        advance,
    )


def _runs(documents: DataFrame, num_ranges: int) -> DataFrame:
    """Number the runs of equal texts per range. Only the first row of a run that may cross a bound keeps `content`."""
    sampled_bounds = _sample_range_bounds(documents, num_ranges)
    bounds = array_remove(split(lit(" ".join(sampled_bounds)), " "), "")
    rows = _collapse_duplicates(_normalise_documents(documents), sampled_bounds)
    with_range = rows.withColumn(
        "range", _find_range_index(col("place"), bounds, num_ranges)
    )
    adjacent_bounds = concat_ws(
        " ", get(bounds, col("range") - 1), get(bounds, "range")
    )
    with_range = with_range.withColumn(
        "at_edge", adjacent_bounds.contains(col("text_sha256"))
    ).drop("place")

    sorted_window = Window.partitionBy("range").orderBy(
        "content", asc_nulls_last("doc_id"), "text_hash"
    )
    cumulative_window = sorted_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_window = Window.partitionBy("range", "run")
    return (
        with_range.repartitionById(num_ranges, "range")
        .withColumn(
            "leads", ~col("content").eqNullSafe(lag("content").over(sorted_window))
        )
        .withColumn("run", count_if("leads").over(cumulative_window))
        .withColumn("content", when(col("leads") & col("at_edge"), col("content")))
        .withColumns(
            {
                "run_id": F.min("doc_id").over(run_window),
                "run_size": F.sum("repeats").over(run_window),
            }
        )
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Merge the runs at range boundaries (at most two per range) into complete duplicate groups."""
    content_window = Window.partitionBy("content")
    return runs.filter(col("content").isNotNull()).select(
        "range",
        "run",
        F.min("run_id").over(content_window).alias("whole_id"),
        F.sum("run_size").over(content_window).alias("whole_size"),
        (col("range") > F.min("range").over(content_window)).alias("continued"),
    )


def exact_duplicate_groups(
    documents: DataFrame, ranges: int | None = None
) -> DataFrame:
    """Group equal texts, returning `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `text_hash` per row.

    Texts are compared in full after collapsing each run of ASCII whitespace to one space, and null equals empty.
    Exactly one row per group is marked `kept`, even among identical rows: the one with the smallest id, with nulls
    last. `ranges` is the number of range partitions and defaults to the number of shuffle partitions.
    """
    ranges = ranges or int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    runs = materialize(_runs(documents.select(doc_id(), "text"), ranges))
    rows = runs.drop("content").join(
        broadcast(_merge_boundary_runs(runs)), ["range", "run"], "left"
    )
    return _expand_duplicates(rows, ranges).select(
        "doc_id",
        coalesce("whole_id", "run_id").alias("keep_id"),
        coalesce("whole_size", "run_size").alias("group_size"),
        (col("leads") & ~coalesce("continued", lit(False))).alias("kept"),
        "text_sha256",
        "text_hash",
    )
