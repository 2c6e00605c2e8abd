"""Flatten the `metrics` tree of a JSON document.

Spark can expand only one level of a JSON value per operator, and these trees have arbitrary depth. The traversal
is therefore an Arrow UDF, which runs in a single pass, needs no shuffle and receives only the document text.
"""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from tickwire.functions.numbers import ColumnOrName

# Flush threshold. As Python objects, nodes use many times more memory than their JSON text.
MAX_BUFFERED_NODES = 10_000

_NODE_TYPE = pa.struct(
    [
        ("path", pa.string()),
        ("depth", pa.int32()),
        ("value_type", pa.string()),
        ("number_value", pa.float64()),
        ("text_value", pa.string()),
        ("array_value", pa.string()),
    ]
)


def _require_unique_keys(pairs: list[tuple[str, object]]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("a key is repeated")
    return members


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse_metric_trees(documents: pa.Array) -> Iterator[dict | None]:
    decoder = json.JSONDecoder(
        object_pairs_hook=_require_unique_keys,
        parse_int=float,
        parse_constant=_reject_constant,
    )
    for text in documents:
        try:
            document = decoder.decode(text.as_py() or "")
        except (ValueError, RecursionError):
            document = None
        tree = document.get("metrics") if isinstance(document, dict) else None
        yield tree if isinstance(tree, dict) else None


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON allows but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode()


def _to_canonical_json(array: list) -> str:
    without_negative_zero = json.loads(
        json.dumps(array), parse_float=lambda number: float(number) + 0.0
    )
    return json.dumps(without_negative_zero, sort_keys=True)


def _flatten_tree(tree: dict, with_objects: bool) -> list[tuple]:
    nodes, stack = [], [("", 1, tree)]
    while stack:
        prefix, depth, members = stack.pop()
        for key, value in members.items():
            path = prefix + _sanitize_surrogates(key).replace(".", "_")
            value_type = type(value)
            if value_type is float:
                nodes.append((path, depth, "number", value, None, None))
            elif value_type is dict:
                stack.append((path + ".", depth + 1, value))
                if with_objects:
                    nodes.append((path, depth, "object", None, None, None))
            elif value_type is str:
                nodes.append(
                    (path, depth, "string", None, _sanitize_surrogates(value), None)
                )
            elif value_type is bool:
                nodes.append((path, depth, "boolean", None, json.dumps(value), None))
            elif value_type is list:
                nodes.append(
                    (path, depth, "array", None, None, _to_canonical_json(value))
                )
            else:
                nodes.append((path, depth, "null", None, None, None))
    return nodes


def _node_arrays(documents: pa.Array, with_objects: bool) -> Iterator[pa.Array]:
    """Yield one node list per document, in input order, batched into Arrow arrays of bounded size."""
    node_lists, num_buffered = [], 0
    for tree in _parse_metric_trees(documents):
        node_lists.append(None if tree is None else _flatten_tree(tree, with_objects))
        num_buffered += len(node_lists[-1] or ())
        if num_buffered >= MAX_BUFFERED_NODES:
            yield pa.array(node_lists, pa.list_(_NODE_TYPE))
            node_lists, num_buffered = [], 0
    if node_lists:
        yield pa.array(node_lists, pa.list_(_NODE_TYPE))


def tree_nodes(document: ColumnOrName, with_objects: bool = False) -> Column:
    """Return the leaves of a document's `metrics` tree as an array of structs, optionally including nested objects.

    The result is null unless the document is a JSON object with no duplicate keys and `metrics` is an object.
    `path` is the dot-separated key path, with dots inside a key replaced by `_`. An array is a single leaf, and
    two arrays are equal if and only if their `array_value` strings are equal.
    """

    def flatten_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for documents in batches:
            yield from _node_arrays(documents, with_objects)

    return arrow_udf(flatten_batches, from_arrow_type(pa.list_(_NODE_TYPE)))(document)
