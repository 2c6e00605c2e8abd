"""Strict JSON parsing and helpers for building JSON documents."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    concat,
    expr,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    transform,
    translate,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tickwire.functions.numbers import ColumnOrName, to_column

# Matches everything in JSON text except array brackets and the colons that precede non-object values.
_LEAF_COUNT_IGNORE_REGEX = r'(?:[^"\[\]:]++|"(?:[^"\\]++|\\.)*+"|:\s*+\{)++'


def json_string(text: ColumnOrName) -> Column:
    """Encode text as a JSON string literal, including the quotes."""
    return btrim(to_json(array(text)), lit("[]"))


def parse_strict_json(text: ColumnOrName) -> Column:
    """Parse text as a variant; return null unless it is exactly one JSON value with no duplicate keys.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the text is parsed
    as the first element of an array and must be followed directly by a sentinel derived from its hash.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))

    def validate_and_unwrap(pair: Column) -> Column:
        is_valid = (try_variant_get(pair, "$[1]", "string") == sentinel) & get_member(
            pair, "$[2]"
        ).isNull()
        return when(is_valid, get_member(pair, "$[0]"))

    # Bind the pair to a lambda variable so that it is parsed only once.
    return get(transform(array(wrapped), validate_and_unwrap), 0)


def get_member(value: ColumnOrName, path: str) -> Column:
    """Return the variant at a path such as `$.executor.id`, or null if it is missing."""
    return try_variant_get(value, path, "variant")


def is_object(value: ColumnOrName) -> Column:
    return try_variant_get(value, "$", "map<string,variant>").isNotNull()


def get_string_member(value: ColumnOrName, path: str) -> Column:
    """Return the string at a path, or null if the value is missing or has another type."""
    member = get_member(value, path)
    return when(schema_of_variant(member) == "STRING", member.cast("string"))


def to_embeddable_json(text: ColumnOrName) -> Column:
    """Return single-line JSON for embedding in a document, or null if the input is invalid or a JSON null."""
    is_embeddable = to_column(text).isNotNull() & (
        schema_of_variant(parse_strict_json(text)) != "VOID"
    )
    return when(is_embeddable, translate(text, "\r\n", "  "))


def count_leaves(text: ColumnOrName) -> Column:
    """Count the non-object values at any depth in a valid JSON object. An array counts as one value."""
    delimiters = concat(lit("[]"), regexp_replace(text, _LEAF_COUNT_IGNORE_REGEX, ""))

    def update_counts(acc: Column, token: Column) -> Column:
        open_arrays = acc.open_arrays + when(token.startswith("["), 1).otherwise(-1)
        leaves = acc.leaves + when(open_arrays == 0, length(token) - 1).otherwise(0)
        return struct(open_arrays.alias("open_arrays"), leaves.alias("leaves"))

    initial_counts = expr("named_struct('open_arrays', 0, 'leaves', 0L)")
    return aggregate(
        regexp_extract_all(delimiters, lit(r"[\[\]]:*+"), 0),
        initial_counts,
        update_counts,
    )["leaves"]
