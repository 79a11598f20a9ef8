"""Counts in files by hash."""

import numpy as np
import pytest

from devtrail.llm.hash_tables import opened_table, write_table
from devtrail.llm.text import mix


@pytest.mark.parametrize("n", [1, 2, 300, 100_000])
def test_counts_are_found_by_hash_and_absent_hashes_have_none(tmp_path, n):
    hashes = np.unique(mix(np.arange(1, n + 1, dtype=np.uint64)))
    # Most counts are small; some hundreds of others occur once each.
    columns = [np.where(np.arange(n) % 200 == 7, np.arange(n) * 1_000_003, np.arange(n) % 5), np.arange(n) % 3]
    write_table(tmp_path.as_uri(), "counts", hashes, columns)
    table = opened_table(tmp_path.as_uri(), "counts")
    order = np.random.default_rng(1).permutation(n)
    for found, column in zip(table.find(hashes[order]), columns):
        # Two hashes that share all stored bits are as good as one.
        assert (found == column[order]).mean() > 0.99999
    absent = table.find(mix(np.arange(n + 1, n + 100_001, dtype=np.uint64)))
    assert np.count_nonzero(absent.any(axis=0)) <= 3


def test_a_missing_file_has_no_table(tmp_path):
    assert opened_table(tmp_path.as_uri(), "none") is None
