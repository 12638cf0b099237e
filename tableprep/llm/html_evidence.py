"""Heuristics that locate a page's main content from its tags, classes, ids and roles.

Each element gets a weight that multiplies the score of every path through it.
"""

import re
from collections import Counter

from tableprep.llm.html_blocks import (
    AD_KEYWORDS,
    HEADINGS,
    TEXT_ELEMENTS,
    Block,
    Element,
)

# Tags, and keywords in classes, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside dialog".split())
_BOILERPLATE_KEYWORDS = AD_KEYWORDS | frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination masthead banner header footer "
    "contentinfo copyright sidebar aside complementary widget share cookie cookies consent gdpr "
    "notice dialog modal popup newsletter subscribe signup promo byline dateline comment comments "
    "commentlist reply replies respond disqus".split()
)
# Keywords that can indicate either boilerplate or an article topic.
_AMBIGUOUS_KEYWORDS = frozenset(
    "related recommended sharing social alert login search discussion".split()
)
# Keywords that only describe an element's container type or position.
_LAYOUT_KEYWORDS = frozenset(
    "site page main global top bottom left right inner outer primary secondary post posts entry "
    "article articles story stories content links list item thread area bar block box container "
    "wrap wrapper section panel slot unit form buttons icons".split()
)
_LANDMARKS = frozenset("h1 main article nav navbar navigation menu".split())
_KNOWN_KEYWORDS = _BOILERPLATE_KEYWORDS | _AMBIGUOUS_KEYWORDS | _LAYOUT_KEYWORDS
# Classes with these prefixes describe a state or a topic, e.g. "has-sidebar" and "tag-search".
_MODIFIER_PREFIXES = ("has-", "no-", "with-", "is-", "tag-", "category-")
_ARTICLE_HEADER_PATTERN = re.compile(r"\b(?:article|entry|post|story)[-_]+header\b")
_WORD_PATTERN = re.compile(r"[a-z]+")

_THE_ARTICLE = 1e6
_MAIN = 4.0
_NEUTRAL = 1.0
_DOUBTFUL = 0.5
_LABELLED = 1e-6
_DECLARED = 1e-9


def compute_markup_weights(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, float]:
    """Return the weight of each descendant of the body. ``elements`` lists parents before children.

    Labels do not penalize an element that contains the title and is either an article or most of
    the page. A form is penalized if it has controls or is inside an article, unless it wraps the
    page's landmarks. An article nested in another that has its own text is treated as a comment.
    """
    body = elements[0]
    articles = [element for element in elements if element.tag == "article"]
    chars = Counter()
    has_title = set()
    has_landmark = set()
    has_controls = set()
    for block in blocks:
        chars[block.element] += len(block.text)
    own_chars = Counter(chars)
    for element in reversed(elements[1:]):
        tag, parent = element.tag, element.parent
        chars[parent] += chars[element]
        own_chars[parent] += own_chars[element] * (tag != "article")
        if element in has_title or tag in ("h1", "main") or articles == [element]:
            has_title.add(parent)
        if element in has_landmark or not _LANDMARKS.isdisjoint([tag, *element.labels]):
            has_landmark.add(parent)
        if element.has_controls or element in has_controls:
            has_controls.update([element, parent])

    def compute_penalty(element: Element, article: Element | None) -> float:
        tag = element.tag
        if tag in HEADINGS or _is_article_header(element, article):
            return _NEUTRAL
        is_form = tag == "form" and (article or element in has_controls)
        is_comment = (
            tag == "article" and own_chars[article] and element not in has_title
        )
        if (
            tag in _BOILERPLATE_TAGS
            or is_comment
            or (is_form and element not in has_landmark)
        ):
            return _DECLARED
        if element in has_title and (
            2 * chars[element] > chars[body] or tag in ("article", "main")
        ):
            return _NEUTRAL
        return _compute_label_weight(
            element, bool(article) or tag == "section" or tag in TEXT_ELEMENTS
        )

    weights = {}
    article_by_element = {body: None}
    is_candidate = {body: True}
    for element in elements[1:]:
        article = article_by_element[element.parent]
        article_by_element[element] = element if element.tag == "article" else article
        weight = compute_penalty(element, article)
        is_candidate[element] = is_candidate[element.parent] and weight >= _DOUBTFUL
        is_main = element.tag in ("article", "main") or "main" in element.labels
        weights[element] = weight * _MAIN if is_main and not article else weight

    candidates = [
        element
        for element in elements[1:]
        if is_candidate[element] and own_chars[element]
    ]
    if container := _find_main_container(
        candidates, weights, article_by_element, own_chars
    ):
        weights[container] = _THE_ARTICLE
    return weights


def _find_main_container(
    candidates: list[Element],
    weights: dict,
    article_by_element: dict,
    own_chars: Counter,
) -> Element | None:
    """Return the only titled article, falling back to the only article or main element, or None.

    An untitled article is treated as a teaser if other text has a title.
    """
    titles = [element for element in candidates if element.tag == "h1"]
    articles = {article_by_element[title] for title in titles} - {None}
    titles_with_text = (
        title for title in titles if own_chars[title.parent] > own_chars[title]
    )
    if not articles and all(title.parent.tag == "body" for title in titles_with_text):
        articles = {element for element in candidates if element.tag == "article"}
    containers = articles or {
        element
        for element in candidates
        if weights[element] > 1 and element.tag != "article"
    }
    return containers.pop() if len(containers) == 1 else None


def _is_article_header(element: Element, article: Element | None) -> bool:
    if element.tag == "header" and (
        article or element.parent.tag in ("main", "section")
    ):
        return True
    return _ARTICLE_HEADER_PATTERN.search(element.labels[0]) is not None


def _compute_label_weight(element: Element, may_be_topic: bool) -> float:
    """Weight an element by the boilerplate keywords in its class, id and role.

    Ids need a stricter match because they are often generated from headings, e.g. "related-work"
    and "header-files".
    """
    classes, identifier, role = element.labels
    weight = _NEUTRAL
    for label in f"{classes} {identifier} {role}".split():
        words = (
            set()
            if label.startswith(_MODIFIER_PREFIXES)
            else set(_WORD_PATTERN.findall(label))
        )
        has_boilerplate = not words.isdisjoint(_BOILERPLATE_KEYWORDS)
        all_known = words <= _KNOWN_KEYWORDS
        if has_boilerplate or not words.isdisjoint(_AMBIGUOUS_KEYWORDS):
            is_strong_match = (
                (has_boilerplate and all_known)
                if label == identifier
                else (has_boilerplate or all_known)
            )
            weight = min(
                weight, _LABELLED if is_strong_match or not may_be_topic else _DOUBTFUL
            )
    return weight
