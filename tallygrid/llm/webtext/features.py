"""Feature extraction for the block classifier.

The word counts and link densities of a block and its two neighbours follow Kohlschütter et
al., "Boilerplate Detection using Shallow Text Features" (2010). They cannot distinguish a one-word
paragraph from a button, or a long comment from the article, so markup features are added.
"""

import re
from collections import Counter
from collections.abc import Iterable
from enum import IntEnum
from functools import lru_cache

import numpy as np

from tallygrid.llm.webtext.blocks import HEADING_TAGS, Block, Element

_SHALLOW_FEATURES = ("words", "link_density", "in_body")
FEATURES = (
    *_SHALLOW_FEATURES,
    "in_furniture",
    "in_article",
    "heading",
    "is_paragraph",
    *(f"{side}_{name}" for side in ("previous", "next") for name in _SHALLOW_FEATURES),
)

# Tags and ID, class or role keywords that indicate boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_NAMES = frozenset("""
    ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline
    comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    discussion disqus foot footer gdpr header login masthead menu meta modal nav navbar navigation
    newsletter notice pager pagination popup promo promotion recommended related replies reply
    respond responses share sharing side sidebar signup social sponsor sponsored subscribe tags
    teaser toolbar topbar trending widget
    """.split())
_ARTICLE_NAMES = frozenset("article entry post story".split())
_MAIN_NAMES = frozenset("content main".split())
_NAME_TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class _ContentHint(IntEnum):
    """Markup hints that an element is main content, from weakest to strongest."""

    NONE = 0
    NAMED_MAIN = 1
    MAIN = 2
    NAMED_ARTICLE = 3
    ARTICLE = 4


def compute_block_features(blocks: list[Block], elements: list[Element]) -> np.ndarray:
    """Compute one row of :data:`FEATURES` per block.

    ``in_furniture``: inside boilerplate such as a menu, ad or comment.
    ``in_article``: inside an element with the page's strongest content hint.
    ``in_body``: like ``in_article``, falling back to the element with the most non-link text.
    ``heading``: 2 for ``<h1>``, 1 for other headings.
    """
    boilerplate = _find_boilerplate_elements(blocks, elements)
    candidate_blocks = [block for block in blocks if block.element not in boilerplate]
    densest_subtree = _find_densest_subtree(candidate_blocks, elements)
    article = _find_article_elements(
        candidate_blocks, elements, boilerplate, densest_subtree
    )
    body = article or densest_subtree

    padded_features = np.zeros(
        (len(blocks) + 2, len(FEATURES) - 2 * len(_SHALLOW_FEATURES))
    )
    for row, block in zip(padded_features[1:], blocks):
        element, tag = block.element, block.element.tag
        region_flags = (element in region for region in (body, boilerplate, article))
        heading = (tag in HEADING_TAGS) + (tag == "h1")
        row[:] = block.n_words, block.link_density, *region_flags, heading, tag == "p"
    shallow_features = padded_features[:, : len(_SHALLOW_FEATURES)]
    return np.hstack(
        [padded_features[1:-1], shallow_features[:-2], shallow_features[2:]]
    )


def _find_boilerplate_elements(
    blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Return the elements marked up as boilerplate and their descendants.

    Page-level wrappers can be forms or have names such as "has-sidebar". They are exempt if they
    contain most of the non-link text and an ``<h1>`` (or, on a page without one, the first
    ``<article>`` or ``<main>``).
    """
    headlines = [element for element in elements if element.tag == "h1"]
    articles = [element for element in elements if element.tag in ("article", "main")]
    landmark_counts = _sum_by_subtree(
        ((landmark, 1) for landmark in headlines or articles[:1]), elements
    )
    word_counts = _sum_by_subtree(
        ((block.element, _count_non_link_words(block)) for block in blocks), elements
    )

    def is_boilerplate(element: Element) -> bool:
        is_wrapper = (
            landmark_counts[element] and 2 * word_counts[element] > word_counts[None]
        )
        has_boilerplate_hint = (
            _get_markup_hints(element.tag, element.names)[0] and not is_wrapper
        )
        return has_boilerplate_hint or element.tag in _BOILERPLATE_TAGS

    return _include_descendants(filter(is_boilerplate, elements), elements)


def _find_densest_subtree(blocks: list[Block], elements: list[Element]) -> set[Element]:
    """Return the container whose own blocks have the most non-link words, and its descendants.

    Containers with an ``<h1>`` are weighted higher.
    """
    n_blocks = _sum_by_subtree(((block.element, 1) for block in blocks), elements)
    word_counts, h1_containers = Counter(), set()
    for block in blocks:
        container = block.element
        while container.parent and (n_blocks[container] == 1 or container.tag == "p"):
            container = container.parent
        word_counts[container] += _count_non_link_words(block)
        if block.element.tag == "h1":
            h1_containers.add(container)
    best_container = max(
        word_counts,
        key=lambda e: word_counts[e] * (3 if e in h1_containers else 1),
        default=elements[0],
    )
    return _include_descendants([best_container], elements)


def _find_article_elements(
    blocks: list[Block],
    elements: list[Element],
    boilerplate: set[Element],
    densest_subtree: set[Element],
) -> set[Element]:
    """Return the region with the strongest content hint, skipping teasers next to longer text."""
    hints = {
        e: _get_markup_hints(e.tag, e.names)[1]
        for e in elements
        if e not in boilerplate
    }
    word_threshold = (
        sum(
            _count_non_link_words(block)
            for block in blocks
            if block.element in densest_subtree
        )
        / 3
    )
    for hint in sorted(set(hints.values()) - {_ContentHint.NONE}, reverse=True):
        region = _include_descendants((e for e in hints if hints[e] == hint), elements)
        region_blocks = [block for block in blocks if block.element in region]
        if sum(map(_count_non_link_words, region_blocks)) > word_threshold or any(
            b.element.tag == "h1" for b in region_blocks[:-1]
        ):
            return region
    return set()


def _sum_by_subtree(
    element_values: Iterable[tuple[Element, float]], elements: list[Element]
) -> Counter:
    """Sum the values in each element's subtree. The page total is stored under ``None``."""
    totals = Counter()
    for element, value in element_values:
        totals[element] += value
    for element in reversed(elements):
        totals[element.parent] += totals[element]
    return totals


def _include_descendants(
    roots: Iterable[Element], elements: list[Element]
) -> set[Element]:
    region = set(roots)
    for element in elements:
        if element.parent in region:
            region.add(element)
    return region


def _count_non_link_words(block: Block) -> float:
    return block.n_words * (1 - block.link_density)


@lru_cache(maxsize=4096)
def _get_markup_hints(tag: str, names: str) -> tuple[bool, _ContentHint]:
    """Return whether an element looks like boilerplate, and its strongest content hint."""
    if tag in ("html", "body"):
        return False, _ContentHint.NONE
    words = {word.lower() for word in _NAME_TOKEN.findall(names)}
    hints = {
        _ContentHint.NONE: True,
        _ContentHint.NAMED_MAIN: words & _MAIN_NAMES,
        _ContentHint.MAIN: tag == "main",
        _ContentHint.NAMED_ARTICLE: words & _ARTICLE_NAMES and tag not in HEADING_TAGS,
        _ContentHint.ARTICLE: tag == "article",
    }
    return tag == "form" or bool(words & _BOILERPLATE_NAMES), max(
        filter(hints.get, hints)
    )
