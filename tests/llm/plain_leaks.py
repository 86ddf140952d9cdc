"""Brute-force reference for template matching: checks every alignment of token lists from a small vocabulary."""

import itertools

from rollcall.llm.decontamination import MatchRules
from rollcall.llm.stop_words import STOP_WORDS

# Sample tokens of each type. "doubtful" tokens are ambiguous: they could be names or capitalized stop words.
VOCABULARY = {
    "word": "the of has buys sells gives red pears plums and".split(),
    "name": ["Ann", "Bob", "Cy", "Dee"],
    "doubtful": ["Will", "Al", "The"],
    "number": ["1", "22", "seven", "3.5"],
    "unit": ["km", "miles"],
}

# Each masking scheme maps token types to placeholders. Tokens of other types are left unmasked.
_VALUE_MASKS = {"number": "#number", "unit": "#unit"}
_MASKING_SCHEMES = [
    {**_VALUE_MASKS, "name": "#name", "doubtful": "#name"},
    {**_VALUE_MASKS, "name": "#name"},
    _VALUE_MASKS,
]


def classify_token(token: str) -> str:
    words = token.split()
    for token_type in ("number", "unit"):
        if words[0].lower() in VOCABULARY[token_type]:
            return token_type
    if token.islower():
        return "word"
    return "doubtful" if all(word.lower() in STOP_WORDS for word in words) else "name"


def _mask_tokens(scheme: dict, tokens: list[str]) -> list[str]:
    return [scheme.get(classify_token(token), token.lower()) for token in tokens]


def _merge_tokens(tokens: list[str]) -> list[str]:
    merged = []
    for placeholder, run in itertools.groupby(
        tokens, lambda token: _MASKING_SCHEMES[0].get(classify_token(token))
    ):
        merged += (
            [" ".join(sorted(run, key=str.lower))]
            if placeholder in ("#name", "#number")
            else run
        )
    return merged


def _matches_under_masking(
    item_tokens: list[str], doc_tokens: list[str], is_merged: bool, rules: MatchRules
) -> bool:
    if any(
        classify_token(old) == classify_token(new) == "doubtful"
        and old.lower() != new.lower()
        for old, new in zip(item_tokens, doc_tokens)
    ):
        return False
    schemes = _MASKING_SCHEMES[:1] if is_merged else _MASKING_SCHEMES
    eligible_schemes = [
        scheme
        for scheme in schemes
        if sum(classify_token(token) not in scheme for token in item_tokens)
        >= rules.min_words
    ]
    return any(
        _mask_tokens(scheme, item_tokens) == _mask_tokens(scheme, doc_tokens)
        for scheme in eligible_schemes + [{}] * (not is_merged)
    )


def _is_consistent(token_pairs: list[tuple[str, str]], rules: MatchRules) -> bool:
    substitutions = [
        (item_token, doc_token)
        for item_token, doc_token in token_pairs
        if item_token.lower() != doc_token.lower()
    ]
    slots = [
        (
            classify_token(item_token),
            item_token.lower(),
            doc_token.lower(),
            classify_token(doc_token),
        )
        for item_token, doc_token in token_pairs
        if classify_token(item_token) not in ("word", "doubtful")
        or any(item_token == old or doc_token == new for old, new in substitutions)
    ]
    conflict_count = sum(
        any(
            (
                other[2] != slot[2]
                if other[:2] == slot[:2]
                else other[2:] == slot[2:] and slot[0] in ("name", "doubtful")
            )
            for other in slots[:i]
        )
        for i, slot in enumerate(slots)
    )
    return conflict_count <= (1 - rules.min_consistency) * len(slots)


def compute_leak_coverage(
    item: list[str], document: list[str], rules: MatchRules = MatchRules()
) -> float | None:
    """Return the fraction of the benchmark item that the document leaks, or None if there is no leak."""
    coverages = []
    for is_merged, item_tokens, doc_tokens in [
        (False, item, document),
        (True, _merge_tokens(item), _merge_tokens(document)),
    ]:
        width, matches = min(rules.window, len(item_tokens)), []
        if width < rules.min_words and len(doc_tokens) != width:
            continue
        for shift in range(-len(item_tokens), len(doc_tokens)):
            starts = range(
                max(0, -shift),
                min(len(item_tokens), len(doc_tokens) - shift) - width + 1,
            )
            matching_starts = [
                i
                for i in starts
                if _matches_under_masking(
                    item_tokens[i:][:width],
                    doc_tokens[i + shift :][:width],
                    is_merged,
                    rules,
                )
            ]
            positions = sorted(
                {i + offset for i in matching_starts for offset in range(width)}
            )
            if positions and _is_consistent(
                [(item_tokens[i], doc_tokens[i + shift]) for i in positions], rules
            ):
                matches.append(positions)
        coverage = len(set().union(*matches)) / len(item_tokens)
        if matches and (
            max(map(len, matches)) >= rules.long_match or coverage >= rules.min_coverage
        ):
            coverages.append(coverage)
    return max(coverages, default=None)
