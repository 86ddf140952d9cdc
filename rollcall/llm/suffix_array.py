"""Suffix array construction with the DC3 (skew) algorithm, which uses the difference cover {1, 2} modulo 3.

See Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (JACM 2006).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def _pack_sort_keys(first_column: np.ndarray, *other_columns: np.ndarray) -> np.ndarray:
    """Pack non-negative columns into one integer key per row, preserving lexicographic order."""
    keys = first_column
    for column in other_columns:
        base = int(column.max()) + 1
        if (int(keys.max()) + 1) * base >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + column
    return keys


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a non-negative integer sequence, sorted lexicographically by suffix."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    # Reserve zero as the end-of-text sentinel, which sorts first.
    text = np.zeros(size + 3, np.int64)
    text[:size] = symbols
    text[:size] += 1

    # Sort the triples at the sampled positions. If there are ties, recurse on the shorter string of their ranks.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples, triple_ranks = np.unique(
        _pack_sort_keys(text[sample], text[sample + 1], text[sample + 2]),
        return_inverse=True,
    )
    sample = sample[
        (
            np.argsort(triple_ranks)
            if len(triples) == len(sample)
            else suffix_array(triple_ranks)
        )
    ]
    sample = sample[sample < size]
    rank = np.zeros(size + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # Merge in the other suffixes. Within two symbols, any pair reaches sampled positions, whose ranks break the tie.
    one_symbol_keys = _pack_sort_keys(text[:size], rank[1 : size + 1])
    two_symbol_keys = _pack_sort_keys(
        text[:size], text[1 : size + 1], rank[2 : size + 2]
    )
    non_sample = 3 * np.argsort(one_symbol_keys[::3])
    is_mod1 = sample % 3 == 1
    merge_positions = (
        np.arange(len(non_sample))
        + np.searchsorted(one_symbol_keys[sample[is_mod1]], one_symbol_keys[non_sample])
        + np.searchsorted(
            two_symbol_keys[sample[~is_mod1]], two_symbol_keys[non_sample]
        )
    )
    merged = np.full(size, -1)
    merged[merge_positions] = non_sample
    merged[merged < 0] = sample
    return merged


def find_min_owners(
    data: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int
) -> np.ndarray:
    """For each of ``starts``, return the minimum owner among the starts with the same ``length``-byte substring.

    Equal substrings are adjacent in suffix order, so only adjacent prefixes are compared.
    """
    index_by_offset = np.full(len(data), -1)
    index_by_offset[starts] = np.arange(len(starts))
    order = index_by_offset[suffix_array(data)]
    order = order[order >= 0]
    prefixes = sliding_window_view(data, length)[starts[order]]
    run_starts = np.flatnonzero(
        np.append(True, (prefixes[1:] != prefixes[:-1]).any(axis=1))
    )
    min_owners = np.empty_like(owners)
    min_owners[order] = np.repeat(
        np.minimum.reduceat(owners[order], run_starts),
        np.diff(run_starts, append=len(order)),
    )
    return min_owners
