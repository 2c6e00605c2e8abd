import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    edge_case_documents,
    create_documents_df,
    generate_text,
    stored,
)
from tests.support.compare import assert_same_rows
from tickwire.llm import near_duplicates, queries
from tickwire.llm.near_duplicates import near_duplicate_groups
from tickwire.llm.superminhash import compute_signatures

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(documents):
    """Build edges from exact pairwise Jaccard similarity, then find connected components by minimum id propagation."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    edges = []
    for i, (doc_id, text) in enumerate(documents):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(1, len(words) - 4))
                if words
            }
        )
        if doc_id is None:
            continue
        for j, overlap in Counter(
            j for shingle in shingle_sets[i] for j in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 75 * len(shingle_sets[i] | shingle_sets[j]):
                edges.append((doc_id, documents[j][0]))
        for shingle in shingle_sets[i]:
            inverted_index[shingle].append(i)
    labels = {doc_id: doc_id for doc_id, _ in documents}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": labels[doc_id],
            "kept": labels[doc_id] == doc_id,
        }
        for (doc_id, _), shingles in zip(documents, shingle_sets)
    ]


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def threshold_documents():
    """Return texts with nested sets of 100, 75 and 56 shingles: 75/100 meets the threshold and 56/75 just misses it."""
    words = generate_text(9, 104).split()
    return [
        (31, " ".join(words)),
        (32, " ".join(words[:79]).upper()),
        (33, " ".join(words[:60])),
    ]


def chained_documents():
    """Return a chain of documents with permuted ids, where only adjacent documents are near duplicates."""
    words = generate_text(10, 800).split()
    return [
        (1000 + step * 17 % 60, " ".join(words[step * 10 : step * 10 + 104]))
        for step in range(60)
    ]


def mutated_documents():
    """Return lightly to heavily edited copies of a text, excluding the original."""
    return [
        (2000 + seed, apply_random_edits(generate_text(11, 150), seed, 1 + seed % 7))
        for seed in range(200)
    ]


def shared_passage_documents():
    return [
        (
            3000 + seed,
            f"{generate_text(12, 100)} {generate_text(100 + seed, 10 + seed % 50)}",
        )
        for seed in range(400)
    ]


@pytest.mark.parametrize(
    "documents",
    [
        edge_case_documents() + threshold_documents(),
        chained_documents() + mutated_documents(),
        [],
    ],
    ids=["awkward", "tangled", "empty"],
)
def test_groups_match_brute_force(spark, documents):
    assert_same_rows(
        near_duplicate_groups(create_documents_df(spark, documents)).drop("text_hash"),
        brute_force(documents),
    )


def test_candidate_pairs_are_bounded_with_shared_passage_and_many_duplicates(
    spark, monkeypatch
):
    documents = shared_passage_documents() + [
        (doc_id, generate_text(13, 50)) for doc_id in range(400)
    ]
    pair_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    assert_same_rows(
        near_duplicate_groups(create_documents_df(spark, documents)).drop("text_hash"),
        brute_force(documents),
    )
    assert sum(pair_counts) < 3 * len(documents)


def test_query_matches_brute_force(spark, data_dirs):
    assert_same_rows(
        queries.near_duplicates(spark, data_dirs["fleet"]),
        brute_force(stored(data_dirs["fleet"])),
    )


def test_early_termination_does_not_change_signatures():
    elements = np.random.default_rng(0).integers(0, 1 << 63, 300).astype(np.uint64)
    # Singleton sets are the baseline because they cannot terminate before the last rank.
    singleton_signatures = compute_signatures(list(elements[:, None]), 64)
    assert (np.sort(singleton_signatures >> np.uint64(32)) == np.arange(64)).all()
    for batch_size in (7, 1000):
        signatures = compute_signatures(
            [elements, elements[:0], elements[:20]], 64, batch_size
        )
        assert (signatures[0] == singleton_signatures.min(axis=0)).all() and (
            signatures[2] == singleton_signatures[:20].min(axis=0)
        ).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(0, 1 << 63, (600, 80)).astype(np.uint64)
    estimates = (
        compute_signatures(list(unions[:, :70]), 240)
        == compute_signatures(list(unions[:, 10:]), 240)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.004)
    assert estimates.var() < 0.7 * 0.75 * 0.25 / 240
