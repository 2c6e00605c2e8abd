"""Shingle sets and SuperMinHash signatures (Ertl, 2017), vectorised over a batch of texts.

Each set element generates a random permutation of the signature slots and assigns a value in [j, j + 1) to the slot
at rank j. Each slot stores its minimum value. Because an element ranks only one slot first, the slots sample the set
almost without replacement, which estimates similarity with lower variance than independent hashes.
"""

import hashlib

import numpy as np
import pyarrow as pa
import xxhash

from tickwire.llm.ragged import (
    list_array,
    splitmix64_mix,
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
    struct_array,
)
from tickwire.llm.words import NOT_SPACE, split_words

SKETCH_SCHEMA = "n_shingles long, set_digest binary, buckets array<long>"
_EMPTY_SLOT = np.iinfo(np.uint64).max
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    A text with at least one word but fewer than `width` produces a single shingle.
    """
    words = split_words(texts, NOT_SPACE)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    # Pad each text with zeros so that shingles do not cross into the next text.
    hashes = np.insert(vocab_hashes[words.ids], np.repeat(words.offsets[1:], width), 0)
    shingles = np.zeros(len(hashes) - width, np.uint64)
    for position in range(width):
        shingles = splitmix64_mix(
            shingles + hashes[position : position + len(shingles)]
        )
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    sorted_shingles = (
        np.sort(shingles[start : start + count])
        for start, count in zip(lengths_to_offsets(words.counts + width), counts)
    )
    return [values[run_start_mask(values)] for values in sorted_shingles]


def _update_signatures(
    signatures: np.ndarray, elements: np.ndarray, rows: np.ndarray
) -> None:
    """Update the signatures in place with a batch of elements, using one Fisher-Yates step per element and rank."""
    num_slots = signatures.shape[1]
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(elements)
    )
    starts = np.arange(len(elements)) * num_slots
    is_row_active = np.ones(len(signatures), dtype=bool)
    for rank in range(num_slots):
        elements = elements + _GOLDEN_GAMMA
        random = splitmix64_mix(elements)
        swap_indices = (
            starts
            + rank
            + (
                (random >> np.uint64(32)) * np.uint64(num_slots - rank) >> np.uint64(32)
            ).astype(np.int64)
        )
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[starts + rank]
        np.minimum.at(
            signatures.ravel(),
            rows * num_slots + slots,
            random & np.uint64(0xFFFFFFFF) | np.uint64(rank << 32),
        )

        # Early stopping: a signature is final once all its slot values are below the next rank.
        is_row_active[is_row_active] = (
            signatures[is_row_active].max(axis=1) >= (rank + 1) << 32
        )
        is_element_active = is_row_active[rows]
        elements = elements[is_element_active]
        rows = rows[is_element_active]
        starts = starts[is_element_active]
        if not len(elements):
            break


def compute_signatures(
    sets: list[np.ndarray], num_slots: int, batch_size: int = 1 << 16
) -> np.ndarray:
    """Return a signature of `num_slots` values per set.

    The probability that two signatures match in a slot equals the Jaccard similarity of their sets.
    """
    sizes = np.array([len(elements) for elements in sets])
    # Batch sets of similar size together, since they stop at about the same rank.
    order = np.argsort(sizes)
    elements = np.concatenate([sets[row] for row in order])
    rows = parent_indices(sizes[order])
    signatures = np.full((len(sets), num_slots), _EMPTY_SLOT)
    for start in range(0, len(elements), batch_size):
        batch = slice(start, start + batch_size)
        first, last = rows[batch][[0, -1]]
        _update_signatures(
            signatures[first : last + 1], elements[batch], rows[batch] - first
        )
    return signatures[np.argsort(order)]


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Return an LSH bucket key for each signature and band by hashing the band's index and values."""
    keys = splitmix64_mix(np.arange(1, bands + 1, dtype=np.uint64))
    for values in np.split(signatures, signatures.shape[1] // bands, axis=1):
        keys = splitmix64_mix(keys + values)
    return keys.view(np.int64)


def sketch(texts: pa.Array, width: int, bands: int, band_size: int) -> pa.Array:
    """Return a `SKETCH_SCHEMA` struct per text: its shingle count, set digest and one LSH bucket per band.

    Texts with no shingles have no buckets.
    """
    sets = shingle_sets(texts, width)
    sizes = np.array([len(elements) for elements in sets], np.int64)
    keys = band_keys(compute_signatures(sets, bands * band_size), bands)
    return struct_array(
        n_shingles=sizes,
        set_digest=pa.array(
            [hashlib.sha256(elements).digest()[:16] for elements in sets], pa.binary()
        ),
        buckets=list_array(keys[sizes > 0].ravel(), bands * (sizes > 0)),
    )
