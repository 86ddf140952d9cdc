"""Normalize texts into templates: lowercased words, with a typed placeholder for each number, name and unit.

A token is a run of letters, a number such as ``1,250.5``, a sign such as ``$``, an operator between two numbers,
or one character of a script written without spaces. Its *code* is a hash of its lowercased text, with its kind in
the lowest bits. A name is a capitalized word that is not a stop word. A capitalized stop word is ambiguous
(``DOUBTFUL``): it may start a sentence, or be a name such as Will or Al.
"""

import unicodedata

import numpy as np

from rollcall.llm.stop_words import STOP_WORDS

WORD, NAME, NUMBER, UNIT, DOUBTFUL = range(5)
KIND_BITS = 3
KIND_MASK = (1 << KIND_BITS) - 1

# Template views, least strict first. Each maps a token kind to its placeholder, or to WORD to keep the token literal.
VIEWS = np.array(
    [
        [WORD, NAME, NUMBER, UNIT, NAME],
        [WORD, NAME, NUMBER, UNIT, WORD],
        [WORD, WORD, NUMBER, UNIT, WORD],
        [WORD, WORD, WORD, WORD, WORD],
    ],
    np.uint64,
)

# Spelled-out numbers, and units commonly swapped between variants of a question. Units also match with a plural "s".
_NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million".split()
)
_UNIT_WORDS = (
    "percent degree cent dollar euro pound yen mm cm m km inch inches foot feet ft yard mile "
    "meter metre centimeter centimetre kilometer kilometre mg g kg gram kilogram ounce oz lb ton tonne "
    "ml l liter litre gallon second minute hour day week month year mph kph".split()
)
_UNIT_SIGNS = "$€£¥%°"
_OPERATORS = "+-−*×/÷^=<>"

# Character classes. Classes >= _LETTER form tokens, and classes >= _SIGN form one token per character.
_OTHER, _LETTER, _DIGIT, _SIGN, _OPERATOR, _IDEOGRAPH = range(6)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Long texts are tokenized in chunks of at most this many characters to bound memory usage.
_CHUNK_SIZE = 1 << 16


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else _LETTER
    if character.isdigit():
        return _DIGIT
    return (
        _SIGN
        if character in _UNIT_SIGNS
        else _OPERATOR if character in _OPERATORS else _OTHER
    )


def _significant_token_mask(classes: np.ndarray) -> np.ndarray:
    """Return a mask of tokens to keep. Operators are kept only between numbers; elsewhere they are dashes or markup."""
    mask = classes != _OPERATOR
    mask[1:-1] |= (classes[:-2] == _DIGIT) & (classes[2:] == _DIGIT)
    return mask


class Tokenizer:
    """Vectorized hashing tokenizer. Characters outside the Basic Multilingual Plane act as delimiters."""

    def __init__(self):
        characters = list(map(chr, range(1 << 16)))
        self._classes = np.array(list(map(_classify_character, characters)), np.uint8)
        self._is_separator = np.isin(characters, list(".,:/"))
        self._lowered = np.array(
            [ord(character.lower()[0]) for character in characters], np.uint64
        )
        kinds_by_case = np.where(list(map(str.isupper, characters)), NAME, WORD)
        kinds = np.select(
            [self._classes == _DIGIT, self._classes == _SIGN],
            [NUMBER, UNIT],
            kinds_by_case,
        )
        self._kind_by_initial = kinds.astype(np.uint64)
        self._powers, self._inverse_powers = (
            np.full(
                _CHUNK_SIZE + 1, pow(_HASH_MULTIPLIER, exponent, 1 << 64), np.uint64
            ).cumprod()
            for exponent in (1, -1)
        )
        lexicon = dict.fromkeys(STOP_WORDS, WORD) | dict.fromkeys(_NUMBER_WORDS, NUMBER)
        lexicon |= {unit + suffix: UNIT for unit in _UNIT_WORDS for suffix in ("", "s")}
        hashes, _ = self._tokens(" ".join(lexicon))
        self._listed = np.sort(hashes)
        self._listed_kinds = np.array([*lexicon.values()], np.uint64)[
            np.argsort(hashes)
        ]

    def codes(self, text: str) -> np.ndarray:
        """Return the code of every token, in order."""
        chunks, start = [np.empty(0, np.uint64)], 0
        while start < len(text):
            end = start + _CHUNK_SIZE
            if end < len(text):
                end = max(text.rfind(space, start, end) for space in " \n") + 1 or end
            hashes, kinds = self._tokens(text[start:end])
            lexicon_indices = self._listed[:-1].searchsorted(hashes)
            lexicon_kinds = self._listed_kinds[lexicon_indices]
            lexicon_kinds[(lexicon_kinds == WORD) & (kinds == NAME)] = DOUBTFUL
            chunks.append(
                hashes
                | np.where(
                    self._listed[lexicon_indices] == hashes, lexicon_kinds, kinds
                )
            )
            start = end
        return np.concatenate(chunks)

    def _tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's hash, with the kind bits zeroed, and the kind inferred from its first character."""
        code_points = np.minimum(
            np.frombuffer(f" {text}".encode("utf-32-le"), np.uint32),
            0xFFFF,
            dtype=np.int64,
        )
        classes = self._classes[code_points]
        is_digit = classes == _DIGIT
        between_digits = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
        classes[between_digits[self._is_separator[code_points[between_digits]]]] = (
            _DIGIT
        )
        boundaries = (
            np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] >= _SIGN)) + 1
        )
        # Polynomial hash: compute terms over the whole text, sum them per token, then rebase to the token's start.
        sums = np.add.reduceat(
            self._lowered[code_points] * self._powers[: len(code_points)], boundaries
        )
        token_indices = np.flatnonzero(classes[boundaries] >= _LETTER)
        token_indices = token_indices[
            _significant_token_mask(classes[boundaries[token_indices]])
        ]
        starts = boundaries[token_indices]
        hashes = (
            sums[token_indices]
            * self._inverse_powers[starts]
            * np.uint64(_HASH_MULTIPLIER)
        )
        return (hashes ^ hashes >> np.uint64(32)) << np.uint64(
            KIND_BITS
        ), self._kind_by_initial[code_points[starts]]


def collapse_runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge each run of names (such as ``Mary Jane``) or numbers into one code. Return the codes and their start indices."""
    kinds = codes & np.uint64(KIND_MASK)
    placeholders = VIEWS[0, kinds]
    is_run_start = (placeholders == WORD) | (placeholders == UNIT)
    is_run_start[:1] = True
    is_run_start[1:] |= placeholders[1:] != placeholders[:-1]
    starts = np.flatnonzero(is_run_start)
    # A run stays DOUBTFUL only if it contains no NAME token.
    return (
        np.add.reduceat(codes - kinds, starts) | np.minimum.reduceat(kinds, starts),
        starts,
    )


def build_templates(codes: np.ndarray, num_views: int = len(VIEWS)) -> np.ndarray:
    """Build one template row for each of the first ``num_views`` entries of ``VIEWS``.

    A placeholder is encoded as its kind, and a literal token as its hash with the kind bits zeroed.
    """
    kinds = codes & np.uint64(KIND_MASK)
    placeholders = VIEWS[:num_views].take(kinds.view(np.int64), axis=1)
    return np.where(placeholders == WORD, codes - kinds, placeholders)


def window_hashes(templates: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` tokens in each template row."""
    num_windows = templates.shape[1] - width + 1
    hashes = np.zeros((len(templates), num_windows), np.uint64)
    for offset in range(width):
        hashes += templates[:, offset : offset + num_windows]
        hashes *= np.uint64(_HASH_MULTIPLIER)
    return hashes
