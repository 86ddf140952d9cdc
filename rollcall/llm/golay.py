"""Fuzzy hashing with the binary Golay code.

This is a perfect code: each 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Decoding a
word and its 23 single-bit neighbors yields either one or six codeword indices. Two words within Hamming distance 2
share a neighbor, and therefore an index.
"""

import itertools

import numpy as np

WORD_BITS, INDEX_BITS = 23, 12
TOLERATED_ERRORS = 2

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_BIT_FLIP_MASKS = np.array([0, *(1 << bit for bit in range(WORD_BITS))], np.uint32)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word divided by the generator polynomial."""
    remainders = words.copy()
    for shift in reversed(range(INDEX_BITS)):
        remainders ^= (remainders >> shift + _CHECK_BITS & 1) * np.uint32(
            _GENERATOR_POLYNOMIAL << shift
        )
    return remainders


def _build_syndrome_table() -> np.ndarray:
    error_positions = itertools.chain.from_iterable(
        itertools.combinations(range(WORD_BITS), count) for count in range(4)
    )
    error_patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions], np.uint32
    )
    return error_patterns[np.argsort(_syndromes(error_patterns))]


_SYNDROME_TABLE = _build_syndrome_table()


def nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per word in ascending order. If a word has only one, it is repeated six times."""
    words = words.astype(np.uint32)[:, None]
    codewords = (
        words
        ^ _BIT_FLIP_MASKS
        ^ _SYNDROME_TABLE[_syndromes(words) ^ _syndromes(_BIT_FLIP_MASKS)]
    )
    # When there are six distinct codewords, each appears four times among the 24 decoded words.
    return np.sort(codewords >> _CHECK_BITS, axis=1)[:, ::4]
