"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors: in full to the
parent, and with decreasing weight further up. A container's score is discounted by its link density. The article is
the highest-scoring container, together with any siblings that appear to continue it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from staymart.llm.corpus import text_or_empty
from staymart.llm.html_outline import Element, TextBlock, parse_outline
from staymart.shipping import ship_library

# Elements that hold article text but are never the article root: their score goes to the enclosing container.
_TEXT_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hgroup li ol p pre ul".split()
)
_ARTICLE_TAGS = frozenset({"article", "main"})
_PAGE_TAGS = frozenset({"root", "html", "body"})

# Elements within an article that are treated as menus if their link density is high.
_LIST_TAGS = frozenset("div ol section table ul".split())

# Commas of the Latin, Chinese, Japanese and Arabic scripts.
_COMMAS = ",，、،"

# Matches a comment section heading in English, French, German or Spanish, with an optional comment count.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |reader |user )?(comments|commentaires|kommentare|comentarios)( \(\d+\))?:?"
    r"|\d+ (comment|responses?|reply|replies)|leave a (comment|reply)",
    re.IGNORECASE,
)

# The fraction of a paragraph's score that goes to its container and to each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9)
_CHARS_PER_POINT, _MOST_LENGTH_POINTS = 100, 3
_ARTICLE_TAG_FACTOR = 2

# A sibling is included in the article if it reaches this fraction of the best score, or is a long enough paragraph.
_SIBLING_SCORE_RATIO = 0.2
_SIBLING_MIN_SCORE = 10
_SIBLING_PARAGRAPH_CHARS = 80
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.7


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the page's main ``text``, overwriting any existing ``text`` column.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are removed. Article
    headings are kept. Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines in document order. ``<br>`` ends a block.

    Null or empty HTML, or a page with only boilerplate, produces an empty text. Malformed markup is parsed on a
    best-effort basis, and there is no limit on page length or depth. Each input row produces one row with its other
    columns preserved, nothing is shuffled, and empty input produces empty output.
    """
    ship_library(pages.sparkSession)

    @arrow_udf("string")
    def article_text(pages: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(page.as_py()) for page in pages), pa.string(), size=len(pages)
        )

    return pages.withColumn(
        "text", article_text(make_valid_utf8(text_or_empty("html")))
    ).drop("html")


def main_text(html: str) -> str:
    elements, blocks = parse_outline(html.removeprefix("\N{BYTE ORDER MARK}"))
    boilerplate = _find_boilerplate(elements, blocks)
    blocks = [block for block in blocks if block.element not in boilerplate]
    if not blocks:
        return ""
    chars = _subtree_totals(
        elements, ((block.element, len(block.text)) for block in blocks)
    )
    link_chars = _subtree_totals(
        elements, ((block.element, block.link_chars) for block in blocks)
    )
    link_density = {
        element: link_chars[element] / count for element, count in chars.items()
    }
    scores = _score_containers(blocks, link_density)
    if not any(scores.values()):
        return ""

    best = _find_article_root(max(scores, key=scores.get), chars)
    siblings = [
        element
        for element in elements
        if element.parent is best.parent and element in chars
    ]
    siblings = [
        element
        for element in siblings
        if element is best or link_density[element] < _PROSE_LINK_DENSITY
    ]
    content = _with_connecting_text(
        siblings, {best, *_find_content_siblings(best, siblings, scores, chars)}, chars
    )
    for element in filter(chars.__contains__, elements):
        is_menu = (
            element.tag in _LIST_TAGS and link_density[element] > _MENU_LINK_DENSITY
        )
        if element.parent in content and not is_menu:
            content.add(element)
    return "\n".join(block.text for block in blocks if block.element in content)


def _find_content_siblings(
    best: Element,
    siblings: list[Element],
    scores: dict[Element, float],
    chars: Counter[Element],
) -> Iterator[Element]:
    """Yield siblings of the best container that score well, match its tag and classes, or are a title or prose."""
    min_score = max(_SIBLING_SCORE_RATIO * max(scores.values()), _SIBLING_MIN_SCORE)
    # A nested container with no child blocks is effectively a paragraph, so it can match siblings without a class.
    is_nested = best.tag == "div" and best.parent.tag not in _PAGE_TAGS
    can_match = best.classes or (
        is_nested and all(other.parent is not best for other in chars)
    )
    for sibling in siblings:
        is_similar = can_match and (sibling.tag, sibling.classes) == (
            best.tag,
            best.classes,
        )
        is_prose = sibling.tag == "p" and chars[sibling] >= _SIBLING_PARAGRAPH_CHARS
        is_title_or_prose = sibling.tag == "h1" or (
            is_prose and best.tag not in _ARTICLE_TAGS
        )
        if is_similar or is_title_or_prose or scores.get(sibling, 0) >= min_score:
            yield sibling


def _with_connecting_text(
    siblings: list[Element], parts: set[Element], chars: Counter[Element]
) -> set[Element]:
    """Return the article's parts plus the headings, lists and prose between them.

    If the parts have their own wrapper, also include the headings just before them and the paragraphs just after.
    """
    indices = [index for index, sibling in enumerate(siblings) if sibling in parts]
    first = indices[0]
    last = indices[-1]
    wrapper = siblings[0].parent
    if (
        wrapper
        and wrapper.tag not in _PAGE_TAGS
        and all(part.tag not in _ARTICLE_TAGS for part in parts)
    ):
        while first and siblings[first - 1].is_heading:
            first -= 1
        while last + 1 < len(siblings) and siblings[last + 1].tag == "p":
            last += 1
    between = siblings[first : last + 1]
    return parts | {
        other
        for other in between
        if other.tag in _TEXT_TAGS or chars[other] >= _SIBLING_PARAGRAPH_CHARS
    }


def _find_boilerplate(elements: list[Element], blocks: list[TextBlock]) -> set[Element]:
    """Return the boilerplate elements and their descendants, excluding headings in an article's header."""
    chars = _subtree_totals(
        elements, ((block.element, len(block.text)) for block in blocks)
    )
    paragraphs = _subtree_totals(
        elements, ((element, 1) for element in elements if element.tag == "p")
    )
    roots = {element for element in elements if element.is_furniture} | set(
        _find_unmarked_comments(elements, blocks)
    )
    roots -= _find_layout_wrappers(elements, roots, chars, paragraphs)

    boilerplate = set()
    in_article = set()
    title_wrappers = set()
    for element in elements:
        if element.tag in _ARTICLE_TAGS or element.parent in in_article:
            in_article.add(element)
        if element.parent in title_wrappers and not element.is_heading:
            boilerplate.add(element)
            if element not in roots or _is_header(element):
                title_wrappers.add(element)
        elif element.parent in boilerplate:
            if element.parent not in title_wrappers:
                boilerplate.add(element)
        elif element in roots and element.tag not in (*_PAGE_TAGS, "main"):
            if not (element.is_heading and element in in_article):
                boilerplate.add(element)
                if element in in_article and _is_header(element):
                    title_wrappers.add(element)
    return boilerplate


def _is_header(element: Element) -> bool:
    return element.tag == "header" or "header" in element.classes


def _find_unmarked_comments(
    elements: list[Element], blocks: list[TextBlock]
) -> Iterator[Element]:
    """Yield unlabelled comments: containers starting with a comments heading, and nested articles that follow prose."""
    nearest_article: dict[Element | None, Element | None] = {None: None}
    articles_with_prose = set()
    for element in elements:
        outer_article = nearest_article[element.parent]
        nearest_article[element] = (
            element if element.tag == "article" else outer_article
        )
        if element.tag == "p" and outer_article:
            articles_with_prose.add(outer_article)
        elif element.tag == "article" and outer_article in articles_with_prose:
            yield element

    seen = set()
    for block in blocks:
        container = block.element.parent
        if (
            block.element.is_heading
            and container not in seen
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            if block.element.tag != "h1" and container.tag not in _ARTICLE_TAGS:
                yield container
        seen.update(
            list(
                takewhile(
                    lambda element: element not in seen,
                    _self_and_ancestors(block.element),
                )
            )
        )


def _find_layout_wrappers(
    elements: list[Element],
    flagged: set[Element],
    chars: Counter[Element],
    paragraphs: Counter[Element],
) -> set[Element]:
    """Return elements flagged as boilerplate that wrap the article, such as ``class="sidebar-left"`` or a page form.

    They contain most of the text, and either the page title, or all paragraphs and headings plus other boilerplate.
    """
    page = elements[0]
    candidates = [
        node
        for node in flagged
        if 2 * chars[node] > chars[page] and 2 * paragraphs[node] > paragraphs[page]
    ]
    if not candidates:
        return set()
    titles = _subtree_totals(
        elements,
        ((element, 1) for element in elements if element.tag in ("h1", "main")),
    )
    headings = _subtree_totals(
        elements, ((element, 1) for element in elements if element.is_heading)
    )
    boilerplate_counts = _subtree_totals(
        elements, ((element, 1) for element in flagged)
    )

    def is_page_wrapper(node: Element) -> bool:
        has_all_content = (
            paragraphs[node] == paragraphs[page]
            and headings[node] == headings[page] > 0
        )
        return (
            node.tag in ("div", "form")
            and has_all_content
            and boilerplate_counts[node] > 1
        )

    return {node for node in candidates if titles[node] or is_page_wrapper(node)}


def _score_containers(
    blocks: list[TextBlock], link_density: dict[Element, float]
) -> dict[Element, float]:
    base_scores: Counter[Element] = Counter()
    cache: dict[Element, Element] = {}
    for block in blocks:
        length_score = min(len(block.text) / _CHARS_PER_POINT, _MOST_LENGTH_POINTS)
        base_scores[_find_nearest_container(block.element, cache)] += (
            1 + sum(map(block.text.count, _COMMAS)) + length_score
        )
    scores: Counter[Element] = Counter()
    for container, score in base_scores.items():
        for weight, ancestor in zip(_ANCESTOR_WEIGHTS, _self_and_ancestors(container)):
            scores[ancestor] += weight * score
    return {
        element: score
        * (1 - link_density[element])
        * (_ARTICLE_TAG_FACTOR if element.tag in _ARTICLE_TAGS else 1)
        for element, score in scores.items()
    }


def _find_nearest_container(element: Element, cache: dict[Element, Element]) -> Element:
    """Return the nearest container at or above an element. Caching keeps the cost linear for deeply nested pages."""
    path = []
    while element.tag in _TEXT_TAGS and element not in cache:
        path.append(element)
        element = element.parent
    container = cache.get(element, element)
    cache.update(dict.fromkeys(path, container))
    return container


def _find_article_root(best: Element, chars: Counter[Element]) -> Element:
    """Return the ``article`` enclosing the best container, or else walk up through wrappers that add no text."""
    if article := next(
        (element for element in _self_and_ancestors(best) if element.tag == "article"),
        None,
    ):
        return article
    while (
        best.tag not in _ARTICLE_TAGS
        and best.parent
        and chars[best.parent] == chars[best]
    ):
        best = best.parent
    return best


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _subtree_totals(
    elements: list[Element], counts: Iterable[tuple[Element, int]]
) -> Counter[Element]:
    """Sum the counts over each element's subtree, omitting elements whose subtree has none."""
    totals: Counter[Element] = Counter()
    for element, count in counts:
        totals[element] = totals.get(element, 0) + count
    for element in reversed(elements):
        if element.parent and element in totals:
            totals[element.parent] = totals.get(element.parent, 0) + totals[element]
    return totals
