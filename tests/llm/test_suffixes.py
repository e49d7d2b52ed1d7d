"""Suffix trees and suffix arrays against a plain comparison of all windows."""

import numpy as np
import pytest

from hangar.llm.suffixes import repeats_in_array, repeats_in_trees


@pytest.mark.parametrize("search, kind", [(repeats_in_trees, np.uint64), (repeats_in_array, np.uint8)])
@pytest.mark.parametrize("letters, depth", [(2, 3), (2, 13), (3, 8), (200, 2), (1, 20)])
@pytest.mark.parametrize("most", [7, 1_000_000])  # the small one splits the suffixes many times
def test_suffixes_that_begin_like_one_of_an_earlier_document(search, kind, letters, depth, most):
    rng = np.random.default_rng(letters * depth)
    tokens = rng.integers(0, letters, 600).astype(kind) + kind(55)
    tokens[400:450] = tokens[100:150]
    starts = rng.permutation(600 - depth + 1)[:500]
    ids = rng.integers(-5, 5, 500)
    first = {}
    for at, i in zip(starts, ids):
        window = tokens[at:at + depth].tobytes()
        first[window] = min(i, first.get(window, i))
    want = [i > first[tokens[at:at + depth].tobytes()] for at, i in zip(starts, ids)]
    assert search(tokens, starts, ids, depth, most).tolist() == want


@pytest.mark.parametrize("search", [repeats_in_trees, repeats_in_array])
def test_without_suffixes_nothing_repeats(search):
    none = np.zeros(0, np.int64)
    assert search(np.zeros(0, np.uint8), none, none, 5).tolist() == []
