"""Exact token counts for byte-level BPE, using vectorised merges over ragged arrays.

BPE repeatedly merges the lowest-ranked pair in a word. Here each step runs on all uncached pre-tokens in a batch at
once: each pre-token merges every occurrence of its own lowest-ranked pair, and leaves the active set when no merge
applies. Its remaining symbols are its tokens.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from tokenizers.pre_tokenizers import ByteLevel

from tickwire.llm.corpus import BlockFunction, doc_id, text_function
from tickwire.llm.ragged import lengths_to_offsets, run_start_indices, run_start_mask
from tickwire.llm.words import WordCache, split_for_tokenizer, sum_by_text
from tickwire.scale.threads import ensure_min_partitions


class MergeTable:
    """Lookup table of BPE merges. A pair's rank is its index in the merge list, or `no_rank` if it is absent."""

    def __init__(self, merges: np.ndarray) -> None:
        """Build the table from `merges`, which holds (left id, right id, merged id) rows in priority order."""
        pairs = merges[:, 0].astype(np.int64) << 32 | merges[:, 1]
        order = np.argsort(pairs)
        self.no_rank = len(merges)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, self.no_rank).astype(np.int32)
        self._results = merges[:, 2].copy()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        unique_pairs = pairs.dictionary.to_numpy()
        indices = np.searchsorted(self._pairs, unique_pairs)
        return np.where(
            self._pairs[indices] == unique_pairs, self._ranks[indices], self.no_rank
        )[pairs.indices.to_numpy()]

    def surviving_symbols(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the number of symbols in each sequence after applying all merges. Sequences must be non-empty."""
        counts = lengths.copy()
        active = np.arange(len(lengths))
        # ranks[i] is the rank of the pair starting at symbols[i].
        symbols, ranks = symbols.copy(), self._rank(symbols, np.roll(symbols, -1))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = self.no_rank
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks != self.no_rank
            keep_mask = np.repeat(can_merge, lengths)
            positions = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )

            symbols[positions] = symbols[positions + 1] = self._results[
                ranks[positions]
            ]
            ranks[positions - 1] = self._rank(
                symbols[positions - 1], symbols[positions]
            )
            ranks[positions] = self._rank(
                symbols[positions], symbols.take(positions + 2, mode="wrap")
            )
            keep_mask[positions + 1] = False

            lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)[
                can_merge
            ]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active = active[can_merge]
            counts[active] = lengths
        return counts


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in `aaaa`), starting with the leftmost."""
    indices = np.arange(len(positions))
    return positions[
        (indices - run_start_indices(run_start_mask(positions - indices))) % 2 == 0
    ]


def read_byte_bpe(path: str) -> dict:
    """Load `WordCounter` arguments from a `tokenizers` file, rejecting configurations that it would miscount."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_supported = (
        model["type"] == "BPE"
        and not config["normalizer"]
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and not any(re.search(r"[\s.,]", token["content"]) for token in added_tokens)
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    vocab = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return {
        "alphabet": {ord(char): vocab[char] for char in ByteLevel.alphabet()},
        "merges": np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3),
        "specials": sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        ),
    }


class WordCounter:
    """Counts the tokens in each word, using the library's `ByteLevel` pre-tokenizer to split it into pre-tokens."""

    def __init__(
        self, alphabet: dict[int, int], merges: np.ndarray, specials: list[str]
    ) -> None:
        self._symbols = np.zeros(max(alphabet) + 1, np.int32)
        self._symbols[list(alphabet)] = list(alphabet.values())
        self._merges = MergeTable(merges)
        self._specials = re.compile("|".join(map(re.escape, specials)) or "(?!)")
        self._pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def __call__(self, words: list[str]) -> pa.Array:
        pre_tokens = []
        word_offsets = [0]
        special_counts = []
        for word in words:
            parts = self._specials.split(word)
            pre_tokens += [
                pre_token for part in parts for pre_token, _ in self._pre_tokenize(part)
            ]
            word_offsets.append(len(pre_tokens))
            special_counts.append(len(parts) - 1)
        symbols = self._symbols[
            np.frombuffer("".join(pre_tokens).encode("utf-16-le"), "<u2")
        ]
        counts = self._merges.surviving_symbols(
            symbols, np.fromiter(map(len, pre_tokens), np.int64)
        )
        return pa.array(
            np.diff(lengths_to_offsets(counts)[word_offsets])
            + np.array(special_counts, np.int64)
        )


def make_token_counter(vocabulary: dict) -> BlockFunction:
    cached_counter = WordCache(WordCounter(**vocabulary))

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        words = split_for_tokenizer(texts)
        return pa.array(sum_by_text(words, cached_counter(words.vocabulary).to_numpy()))

    return count_batch_tokens


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row. Token counts match the `tokenizers` library.

    A special token in the text, such as `<|endoftext|>`, counts as one token, and none are added. Null and empty
    texts have zero bytes and tokens, and long texts are not truncated. Rows are processed independently, so null ids
    and duplicate rows are counted normally. Only the driver reads `tokenizer_path`, and there are no aggregations
    or joins.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(
        read_byte_bpe(tokenizer_path)
    )
    token_count_udf = text_function(
        lambda: make_token_counter(broadcast_vocab.value), "long"
    )
    return ensure_min_partitions(documents.select(doc_id(), "text")).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        token_count_udf("text").alias("n_tokens"),
    )
