from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tickwire.llm.suffix_arrays import (
    WILDCARD,
    equal_ranges,
    longest_previous_factors,
    suffix_array,
)

TEXTS = st.lists(st.integers(0, 2), min_size=1, max_size=40)


@given(TEXTS)
def test_suffixes_are_sorted(text):
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@given(TEXTS, st.lists(st.integers(0, 3), min_size=1, max_size=4))
def test_binary_search_finds_all_occurrences(text, pattern):
    suffixes = suffix_array(np.array(text))
    (low,), (high,) = equal_ranges(
        np.array(text), suffixes, np.array([pattern + [WILDCARD] * (4 - len(pattern))])
    )
    assert sorted(suffixes[low:high]) == [
        i for i in range(len(text)) if text[i : i + len(pattern)] == pattern
    ]


@given(TEXTS)
def test_longest_previous_factors_match_brute_force(text):
    def lcp_length(a, b):
        return len(commonprefix([text[a:], text[b:]]))

    suffixes = suffix_array(np.array(text))
    factors = longest_previous_factors(
        suffixes, np.array([0, *map(lcp_length, suffixes, suffixes[1:])])
    )
    assert factors.tolist() == [
        max((lcp_length(i, j) for j in range(i)), default=0) for i in suffixes
    ]
