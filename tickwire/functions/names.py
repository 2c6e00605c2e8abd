"""Convert raw metric names to paths in a report's tree.

A path is stored as a dot-separated string. This is lossless because segments never contain dots, and unlike an
array, a string can be sorted, grouped and rewritten in generated code.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    concat,
    endswith,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    startswith,
    substr,
    substring,
    transform,
    when,
)

from tickwire.functions.numbers import ColumnOrName, to_column

# Word boundaries for snake case. An underscore replaces a run of separators, and is inserted between a
# non-uppercase character and an uppercase letter, and between an acronym and the following word.
WORD_BREAK_REGEX = r"[ _-]+|([^\p{Lu}. _-](?=\p{Lu})|\p{Lu}(?=\p{Lu}[\p{L}&&\P{Lu}]))"


def name_prefix() -> Column:
    """Return `<app_id>.<executor_id>.`, the usual prefix of a metric name."""
    return concat("app_id", lit("."), "executor_id", lit("."))


def is_prefixed() -> Column:
    return startswith("name", name_prefix())


def is_metric(kind: str, metric: str) -> Column:
    """Check whether the row has the given kind and its name is its own emitter's prefix followed by `metric`."""
    name = col("name")
    # The suffix check is redundant, but it can be pushed down to the scan and avoids the concat for most rows.
    return (
        (col("kind") == kind)
        & name.endswith(metric)
        & (name == concat(name_prefix(), lit(metric)))
    )


def strip_name_prefix(blind: bool = False) -> Column:
    """Remove the emitter prefix from the name, leaving names without the prefix unchanged.

    With `blind`, strip by prefix length without checking for a match, and return null for shorter names.
    """
    prefix_length = length(name_prefix())
    suffix = substr("name", prefix_length + 1)
    if blind:
        return when(length("name") >= prefix_length, suffix)
    return when(is_prefixed(), suffix).otherwise(col("name"))


def _lower_capitals(text: Column) -> Column:
    # `lower` is context-sensitive (e.g. final sigma) and also changes some non-uppercase letters, so non-ASCII
    # text is converted one character at a time.
    chars = transform(
        regexp_extract_all(text, lit("(?s)."), 0),
        lambda char: when(
            char.rlike(r"\p{Lu}"), substring(lower(char), 1, 1)
        ).otherwise(char),
    )
    return array_join(chars, "")


def _snake_case_segments(text: Column) -> Column:
    delimited = regexp_replace(text, WORD_BREAK_REGEX, "$1_")
    return when(length(text) == octet_length(text), lower(delimited)).otherwise(
        _lower_capitals(delimited)
    )


def snake_case(segment: ColumnOrName) -> Column:
    """Convert to acronym-aware snake case: `DAGScheduler` -> `dag_scheduler`, `memUsed_MB` -> `mem_used_mb`."""
    return _snake_case_segments(replace(segment, lit("."), lit("_")))


def _without_trailing_dots(metric: ColumnOrName) -> Column:
    dot = lit(".")
    return when(endswith(metric, dot), rtrim(metric, dot)).otherwise(to_column(metric))


def split_path(metric: ColumnOrName) -> Column:
    """Split a metric name on dots, dropping trailing empty segments but keeping leading and inner ones."""
    return split(_without_trailing_dots(metric), r"\.")


def sanitize_path(metric: ColumnOrName) -> Column:
    """Return a metric's path: its `split_path` segments, converted to snake case and joined by dots."""
    return _snake_case_segments(_without_trailing_dots(metric))


def count_dots(text: ColumnOrName) -> Column:
    return octet_length(text) - octet_length(replace(text, lit("."), lit("")))


def path_depth(path: ColumnOrName) -> Column:
    return count_dots(path) + 1


def path_prefix(path: ColumnOrName, depth: ColumnOrName) -> Column:
    """Return the first `depth` segments of a path."""
    return call_function("substring_index", to_column(path), lit("."), to_column(depth))
