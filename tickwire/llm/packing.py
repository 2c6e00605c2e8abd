"""Hierarchical packing of documents into training sequences of several lengths.

Each document is routed to the shortest context size (tier) that fits it. Tiers are packed longest first, and gaps in
their windows are filled from shorter tiers. Each tier's windows are then assigned to optimiser steps of equal size
and roughly equal attention cost (see Yao et al., "Hierarchical Balance Packing").
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from tickwire.llm.corpus import BlockFunction, shard_documents, text_function
from tickwire.llm.ragged import binary_array, to_byte_buffers, lengths_to_offsets
from tickwire.llm.words import WordCache, split_for_tokenizer
from tickwire.scale.threads import ensure_min_partitions

TIERS = (512, 1024, 2048, 4096)
TOKEN_DTYPE = np.dtype("<u4")
PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tier long, step_id long, "
    "ids binary"
)
# Each task has to warm its own word cache, so small partitions are coalesced up to this many bytes of text.
_TASK_BYTES = 128 << 20
_WORDS_PER_CALL = 256
_SEPARATOR = " \x00 "


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.Array:
    """Return the token ids of each word.

    The overhead of a tokenizer call equals the cost of encoding a word, so words are batched with a rare separator.
    """

    def encode(texts: list[str]) -> list[np.ndarray]:
        return [
            np.array(enc.ids, TOKEN_DTYPE)
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    (separator_ids,) = encode([_SEPARATOR])
    ids, lengths = [np.empty(0, TOKEN_DTYPE)], [np.empty(0, np.int64)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        (batch_ids,) = encode([_SEPARATOR.join([*batch, ""])])
        ends = (
            np.flatnonzero(batch_ids == separator_ids)
            if len(separator_ids) == 1
            else []
        )
        if len(ends) == len(batch):
            ids.append(np.delete(batch_ids, ends))
            lengths.append(np.diff(ends, prepend=-1) - 1)
        else:
            ids += encode(batch)
            lengths.append([len(word_ids) for word_ids in ids[-len(batch) :]])
    return binary_array(
        np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
    )


def text_encoder(tokenizer_json: str, end_id: int) -> BlockFunction:
    """Build a function that tokenizes each text and appends `end_id`. Each distinct word is tokenized once per task."""
    word_cache = WordCache(partial(_encode_words, Tokenizer.from_str(tokenizer_json)))
    end_token = binary_array(np.array([end_id], TOKEN_DTYPE), np.arange(2))

    def encode(texts: pa.Array) -> pa.Array:
        words = split_for_tokenizer(texts)
        indices = np.insert(words.ids, words.offsets[1:], len(words.vocabulary))
        data, offsets = to_byte_buffers(
            pa.concat_arrays([word_cache(words.vocabulary), end_token]).take(indices)
        )
        return binary_array(data, offsets[lengths_to_offsets(words.counts + 1)]).cast(
            pa.binary()
        )

    return encode


def read_tokenizer(path: str) -> str:
    """Load a `tokenizers` file as JSON, validating that per-word and whole-text encoding agree on a sample text."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_json = tokenizer.to_str()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    sample_text = " ".join(
        [
            "It's one,  two.\n\n  Three:\t4 \n",
            *(token.content for token in added_tokens),
        ]
    )
    per_word_ids = np.frombuffer(
        text_encoder(tokenizer_json, 0)(pa.array([sample_text]))[0].as_py(), TOKEN_DTYPE
    )[:-1]
    if (
        per_word_ids.tolist()
        != tokenizer.encode(sample_text, add_special_tokens=False).ids
    ):
        raise ValueError(f"{path} has tokens that reach beyond the end of a word")
    return tokenizer_json


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids. Pieces sort by length."""

    length: int
    row: int
    start: int


class Tiers:
    """Pending pieces, each queued in the shortest tier that fits it."""

    def __init__(self, sizes: Sequence[int]) -> None:
        self.sizes = sorted(sizes)
        self.waiting: dict[int, list[Piece]] = {size: [] for size in self.sizes}

    def size_for(self, length: int) -> int:
        return self.sizes[bisect_left(self.sizes, length)]

    def route(self, piece: Piece) -> None:
        insort(self.waiting[self.size_for(piece.length)], piece)

    def take(self, capacity: int) -> Piece | None:
        """Pop the longest piece that fits in `capacity`. If none fits, split the shortest and return its tail."""
        for pieces in reversed(self.waiting.values()):
            if num_fitting := bisect_left(pieces, (capacity + 1,)):
                return pieces.pop(num_fitting - 1)
        for pieces in self.waiting.values():
            if pieces:
                length, row, start = pieces.pop(0)
                self.route(Piece(length - capacity, row, start))
                return Piece(capacity, row, start + length - capacity)
        return None


def fill_windows(
    lengths: Sequence[int], sizes: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Pack documents of the given lengths into windows, keyed by tier. At most one window is partially filled."""
    tiers, max_size = Tiers(sizes), max(sizes)
    for row, length in enumerate(lengths):
        for start in range(0, length, max_size):
            tiers.route(Piece(min(max_size, length - start), row, start))
    windows = {size: [] for size in reversed(tiers.sizes)}
    for size in windows:
        while tiers.waiting[size]:
            window, capacity = [], size
            while capacity and (piece := tiers.take(capacity)):
                window.append(piece)
                capacity -= piece.length
            windows[tiers.size_for(size - capacity)].append(window)
    return windows


def attention_cost(window: list[Piece]) -> int:
    """Return the sum of squared piece lengths, since attention does not cross piece boundaries."""
    return sum(piece.length**2 for piece in window)


def balance_steps(
    windows: list[list[Piece]], windows_per_step: int
) -> Iterator[list[list[Piece]]]:
    """Greedily assign the highest-cost windows to the lowest-cost steps. Any remainder forms a final partial step."""
    windows = sorted(windows, key=attention_cost, reverse=True)
    num_steps = len(windows) // windows_per_step
    steps = [[] for _ in range(num_steps)]
    costs = [0] * num_steps
    for round_index in range(windows_per_step):
        for step, window in zip(
            sorted(range(num_steps), key=costs.__getitem__),
            windows[round_index * num_steps :],
        ):
            steps[step].append(window)
            costs[step] += attention_cost(window)
    yield from steps
    if remainder := windows[num_steps * windows_per_step :]:
        yield remainder


def _pack_pool(pool: pa.Table, sizes: Sequence[int], step_tokens: int) -> pa.Table:
    pool = pool.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    data, offsets = to_byte_buffers(pool["ids"])
    ids, offsets = data.view(TOKEN_DTYPE), offsets // TOKEN_DTYPE.itemsize
    lengths = np.diff(offsets)

    placements = []
    sequence_id = step_id = pool["pool"][0].as_py() << 32
    for size, windows in fill_windows(lengths.tolist(), sizes).items():
        for step in balance_steps(windows, max(1, step_tokens // size)):
            for window in step:
                offset = 0
                for length, row, start in window:
                    placements.append(
                        (
                            row,
                            start,
                            length,
                            lengths[row],
                            sequence_id,
                            offset,
                            size,
                            step_id,
                        )
                    )
                    offset += length
                sequence_id += 1
            step_id += 1

    rows, *column_values = np.array(placements, np.int64).T
    columns = dict(
        zip(
            (
                "start",
                "length",
                "doc_tokens",
                "sequence_id",
                "offset",
                "tier",
                "step_id",
            ),
            column_values,
        )
    )
    tokens = np.concatenate(
        [
            ids[pos : pos + n]
            for pos, n in zip(offsets[rows] + columns["start"], columns["length"])
        ]
    )
    tokens = binary_array(tokens, lengths_to_offsets(columns["length"])).cast(
        pa.binary()
    )
    return pa.table({"doc_id": pool["doc_id"].take(rows), **columns, "ids": tokens})


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    step_tokens: int = 1 << 16,
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack them into sequences, returning PIECES_SCHEMA rows.

    Each row is a piece whose `ids` hold `length` little-endian 32-bit token ids, beginning at `start` in its document.
    It is placed at `offset` in a sequence of `tier` tokens, which belongs to a step of `step_tokens` tokens. Sequence
    and step ids are not contiguous.

    One shuffle distributes the documents into pools of about `pool_bytes` of text, which are packed independently.
    At most one sequence per pool needs padding. The result does not depend on row order or partitioning: ties in
    length are broken by id. A null or empty text encodes to just `end_id`, and a text longer than the longest tier
    is split. Duplicate rows and rows with a null id are packed normally, and never overfill a pool, even in bulk.
    """
    if not tiers or min(tiers) < 1:
        raise ValueError("tiers must be positive lengths")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )
    encode_udf = text_function(
        lambda: text_encoder(tokenizer_broadcast.value, end_id), "binary"
    )
    texts, num_pools = shard_documents(documents, pool_bytes)
    num_tasks = max(
        num_pools * pool_bytes // _TASK_BYTES,
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    texts = ensure_min_partitions(texts).coalesce(num_tasks)
    encoded = texts.select(
        "doc_id", col("shard").alias("pool"), encode_udf("text").alias("ids")
    )
    return encoded.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, tiers, step_tokens), PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one training-ready row per sequence, with its unpadded `ids` and the `lengths` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    return (
        pieces.groupBy("step_id", "sequence_id", "tier")
        .agg(sorted_pieces)
        .withColumns(
            {"ids": aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))}
        )
        .select(
            "step_id",
            "sequence_id",
            "tier",
            "ids",
            col("pieces.length").alias("lengths"),
        )
    )
