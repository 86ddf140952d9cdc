"""Classify the location of each block on a page as article, boilerplate or neither.

Markup alone is often misleading, so it is weighed against the text: a whole page may be wrapped in a form, an article
in a ``content-sidebar-wrap``, and a teaser in an ``<article>``. The main element is the one with the most prose of its
own, down-weighted by its boilerplate level. Neither it nor its ancestors are treated as boilerplate.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from rollcall.llm.html_blocks import BoilerplateLevel, Element, Page

ARTICLE = "article"
FURNITURE = "furniture"
OUTSIDE = "outside"
UNMARKED = "unmarked"

# Per-character weights: by boilerplate level, for non-prose text, inside an <article>, and under a title.
_WEIGHT_BY_BOILERPLATE_LEVEL = {
    BoilerplateLevel.NONE: 1,
    BoilerplateLevel.FAINT: 1,
    BoilerplateLevel.MIXED: 0.25,
    BoilerplateLevel.NAMED: 0.01,
    BoilerplateLevel.CERTAIN: 0,
}
_NO_PROSE, _IN_ARTICLE, _TITLED = 0.25, 2, 4


@dataclass(slots=True)
class _Content:
    """Text statistics for an element, excluding its boilerplate descendants."""

    weight: float = 0
    prose: float = 0
    in_articles: float = 0
    has_heading: bool = False
    has_title: bool = False

    def add(self, child: "_Content", is_article: bool = False) -> None:
        self.weight += child.weight
        self.prose += child.prose
        self.in_articles += child.weight if is_article else child.in_articles
        self.has_heading |= child.has_heading
        self.has_title |= child.has_title


def _is_boilerplate(element: Element, content: _Content) -> bool:
    return element.doubt > BoilerplateLevel.FAINT or (
        element.doubt == BoilerplateLevel.FAINT
        and not content.prose + content.has_heading
    )


def _compute_content_stats(page: Page, is_prose: Sequence[bool]) -> list[_Content]:
    contents = [_Content() for _ in page.elements]
    for block, is_prose_block in zip(page.blocks, is_prose):
        length = 1 + len(block.text) * (1 - block.link_density)
        heading = page.elements[block.element].heading
        weight = length if is_prose_block else length * _NO_PROSE
        contents[block.element].add(
            _Content(weight, length * is_prose_block, 0, bool(heading), heading == "h1")
        )
    for element, content in zip(page.elements[:0:-1], contents[:0:-1]):
        if content.weight and not _is_boilerplate(element, content):
            contents[element.parent].add(content, element.tag == "article")
    return contents


def _compute_element_weights(page: Page) -> list[float]:
    """Return each element's text weight. A page has only one ``<main>``, so that tag resets the weight to 1."""
    element_weights = [1.0]
    for element in page.elements[1:]:
        element_weights.append(
            1.0
            if element.tag == "main"
            else element_weights[element.parent]
            * _WEIGHT_BY_BOILERPLATE_LEVEL[element.doubt]
        )
    return element_weights


def _find_main_element(
    page: Page, contents: list[_Content], element_weights: list[float]
) -> int:
    """Return the index of the best element marked as an article, or of a wrapper with much more prose.

    A candidate with a title never loses to a wrapper or candidate with a lower element weight.
    """
    candidate_scores, wrapper_scores = {}, {}
    for index, (element, content, element_weight) in enumerate(
        zip(page.elements, contents, element_weights)
    ):
        if element.claims_article and element_weight * content.weight:
            boost = (_IN_ARTICLE if element.tag == "article" else 1) * (
                _TITLED if content.has_title else 1
            )
            candidate_scores[index] = element_weight * content.weight * boost
        elif index == 0 or element.doubt == BoilerplateLevel.MIXED:
            wrapper_scores[index] = element_weight * content.prose / _IN_ARTICLE
    best_wrapper = max(wrapper_scores, key=wrapper_scores.get)
    if not candidate_scores:
        return best_wrapper
    max_titled_weight = max(
        (
            element_weights[index]
            for index in candidate_scores
            if contents[index].has_title
        ),
        default=0,
    )
    best_candidate = max(
        (
            index
            for index in candidate_scores
            if element_weights[index] >= max_titled_weight
        ),
        key=candidate_scores.get,
    )
    return (
        best_candidate
        if max_titled_weight >= element_weights[best_wrapper]
        or candidate_scores[best_candidate] >= wrapper_scores[best_wrapper]
        else best_wrapper
    )


def locate_blocks(page: Page, is_prose: Sequence[bool]) -> list[str]:
    """Return the location of each block, given which blocks look like prose in isolation.

    If the main element is marked as an article, its blocks are labelled ``ARTICLE``, as are those of similar
    elements, because an article may be split across several containers. Otherwise they are ``UNMARKED``.
    """
    contents = _compute_content_stats(page, is_prose)
    element_weights = _compute_element_weights(page)
    main_index = _find_main_element(page, contents, element_weights)
    main = page.elements[main_index]
    main_content_weight = contents[main_index].weight
    # If an element is mostly its own text, the articles nested in it are teasers or comments.
    has_own_text = 2 * contents[main_index].in_articles < main_content_weight

    def continues_main(
        element: Element, content: _Content, element_weight: float
    ) -> bool:
        matches_main = element.claims_article and (element.tag, element.classes) == (
            main.tag,
            main.classes,
        )
        return (
            matches_main
            and element_weight >= element_weights[main_index]
            and (element.tag != "article" or 2 * content.weight >= main_content_weight)
        )

    locations = []
    for index, (element, content, element_weight) in enumerate(
        zip(page.elements, contents, element_weights)
    ):
        parent_location = locations[element.parent] if index else OUTSIDE
        if index == main_index or (
            parent_location == OUTSIDE
            and continues_main(element, content, element_weight)
        ):
            locations.append(ARTICLE if main.claims_article else UNMARKED)
        elif parent_location == OUTSIDE:
            locations.append(OUTSIDE)
        elif _is_boilerplate(element, content) or (
            element.tag == "article" and has_own_text and not content.has_title
        ):
            locations.append(FURNITURE)
        else:
            locations.append(parent_location)
    return [locations[block.element] for block in page.blocks]
