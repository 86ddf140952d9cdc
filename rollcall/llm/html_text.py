"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by its length, link density, stop-word density and location on
the page. The second pass resolves the remaining ambiguous blocks, mostly short ones, from the labels of their
nearest classified neighbours. See Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011).
"""

import itertools
import re
import string
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.html_blocks import Page, parse_page
from rollcall.llm.html_layout import (
    ARTICLE,
    FURNITURE,
    OUTSIDE,
    UNMARKED,
    locate_blocks,
)
from rollcall.llm.stop_words import STOP_WORDS
from rollcall.llm.texts import decode, map_texts
from rollcall.session import repartition_scan

GOOD = "good"
BAD = "bad"
NEARLY_GOOD = "nearly good"
SHORT = "short"

# Sentence terminators in Latin, Cyrillic, CJK, Arabic and Indic scripts, followed by any closing quotes or brackets.
_SENTENCE_END_PATTERN = re.compile(r"""[.!?…。！？؟।]["'”’»」)\]]*\Z""")


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. Lengths are in characters; densities are fractions of a block."""

    short_length: int = 70
    long_length: int = 200
    max_link_density: float = 0.33
    max_link_density_in_article: float = 0.6
    low_stop_density: float = 0.12
    high_stop_density: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS


class _BlockFeatures(NamedTuple):
    """Features used to classify a block."""

    length: int
    link_density: float
    stop_density: float
    is_sentence: bool
    is_heading: bool


def _stop_word_density(text: str, rules: BlockRules) -> float:
    """Return the fraction of stop words, or 1.0 for non-Latin scripts, which have no stop-word list."""
    if len(text.encode()) > 1.5 * len(text) and 2 * sum(map(str.isalpha, text)) > len(
        text
    ):
        return 1.0
    words = text.lower().split()
    return sum(
        word.strip(string.punctuation) in rules.stop_words for word in words
    ) / len(words)


def _extract_block_features(page: Page, rules: BlockRules) -> list[_BlockFeatures]:
    """Compute the features of each block.

    A page with few stop words overall is assumed to be in an unknown language, so its sentences get a
    stop-word density of 1.0.
    """
    features = []
    for text, link_density, element_index in page.blocks:
        is_sentence = bool(_SENTENCE_END_PATTERN.search(text[-8:]))
        is_heading = bool(page.elements[element_index].heading)
        features.append(
            _BlockFeatures(
                len(text),
                link_density,
                _stop_word_density(text, rules),
                is_sentence,
                is_heading,
            )
        )
    non_short_blocks = [
        block for block in features if block.length >= rules.short_length
    ]
    if (
        sum(
            block.length * (block.stop_density - rules.low_stop_density)
            for block in non_short_blocks
        )
        >= 0
    ):
        return features
    return [
        block._replace(stop_density=1.0) if block.is_sentence else block
        for block in features
    ]


def _classify_block(block: _BlockFeatures, location: str, rules: BlockRules) -> str:
    """Classify one block (first pass). Within an article, a heading or sentence may legitimately be a link."""
    if location in (FURNITURE, OUTSIDE):
        return BAD
    if block.link_density > (
        rules.max_link_density_in_article
        if location == ARTICLE
        else rules.max_link_density
    ):
        return (
            SHORT
            if location == ARTICLE and (block.is_heading or block.is_sentence)
            else BAD
        )
    if block.length < rules.short_length:
        return SHORT
    if (
        block.stop_density >= rules.high_stop_density
        and block.length >= rules.long_length
    ):
        return GOOD
    # Within an article, low stop-word density indicates a table or a list, not boilerplate.
    return (
        NEARLY_GOOD
        if block.stop_density >= rules.low_stop_density or location == ARTICLE
        else BAD
    )


def _nearest_labels(
    labels: list[str], boundary_label: str, ignored_labels: tuple[str, ...]
) -> tuple[list[str], list[str]]:
    """Return each block's nearest preceding and following label that is not in ``ignored_labels``."""

    def forward_fill(ordered_labels: list[str]) -> list[str]:
        return list(
            itertools.accumulate(
                ordered_labels,
                lambda previous, current: (
                    previous if current in ignored_labels else current
                ),
                initial=boundary_label,
            )
        )[:-1]

    return forward_fill(labels), forward_fill(labels[::-1])[::-1]


def _classify_by_context(
    blocks: list[_BlockFeatures], labels: list[str], boundary_label: str
) -> list[bool]:
    """Return a mask of blocks to keep (second pass). ``boundary_label`` is assumed beyond the first and last block."""
    nearest_decided = zip(
        *_nearest_labels(labels, boundary_label, (SHORT, NEARLY_GOOD))
    )
    nearest_non_short = zip(*_nearest_labels(labels, boundary_label, (SHORT,)))
    keep_mask = []
    for block, label, decided_neighbours, non_short_neighbours in zip(
        blocks, labels, nearest_decided, nearest_non_short
    ):
        if label == SHORT:
            # A short block needs content on both sides. One side is enough within an article, or following a heading.
            one_side_suffices = (
                boundary_label == GOOD and non_short_neighbours != (BAD, BAD)
            ) or (block.is_heading and decided_neighbours[1] == GOOD)
            keep_mask.append(
                one_side_suffices
                or (BAD not in non_short_neighbours and GOOD in decided_neighbours)
            )
        else:
            keep_mask.append(
                label == GOOD
                or (
                    label == NEARLY_GOOD
                    and GOOD in (*decided_neighbours, boundary_label)
                )
            )
    return keep_mask


def _resolve_block_locations(
    page: Page, blocks: list[_BlockFeatures], rules: BlockRules
) -> list[str]:
    """Return each block's location. Without article markup, any group with a good block counts as the article."""
    text_only_labels = [_classify_block(block, UNMARKED, rules) for block in blocks]
    locations = locate_blocks(
        page, [label in (GOOD, NEARLY_GOOD) for label in text_only_labels]
    )
    groups = [
        page.elements[block.element].group * (location == UNMARKED)
        for block, location in zip(page.blocks, locations)
    ]
    article_groups = {
        group
        for group, label in zip(groups, text_only_labels)
        if group and label == GOOD
    }
    return [
        ARTICLE if group in article_groups else location
        for group, location in zip(groups, locations)
    ]


def extract_main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the text of the blocks kept by both passes, one block per line."""
    page = parse_page(html)
    blocks = _extract_block_features(page, rules)
    locations = _resolve_block_locations(page, blocks, rules)
    labels = [
        _classify_block(block, location, rules)
        for block, location in zip(blocks, locations)
    ]
    # Resolve article blocks separately first, so its boundaries count as good and embedded ads are not neighbours.
    article_indices = [i for i, location in enumerate(locations) if location == ARTICLE]
    for i, keep in zip(
        article_indices,
        _classify_by_context(
            [blocks[i] for i in article_indices],
            [labels[i] for i in article_indices],
            GOOD,
        ),
    ):
        labels[i] = GOOD if keep else BAD
    return "\n".join(
        block.text
        for block in itertools.compress(
            page.blocks, _classify_by_context(blocks, labels, BAD)
        )
    )


def extract_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace the ``html`` column with the extracted ``text`` and its length, ``n_chars``.

    Rows are processed independently, regardless of id, so no shuffle is needed. A null page, or one without
    main text, yields an empty string. Malformed markup is parsed on a best-effort basis.
    """
    text = map_texts(
        "html", lambda: lambda data: extract_main_text(decode(data), rules), "STRING"
    )
    extracted_df = repartition_scan(pages).withColumn("text", text).drop("html")
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))
