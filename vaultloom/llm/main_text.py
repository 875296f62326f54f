"""Main text extraction from web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010). Prose has many
characters per tag, while boilerplate has few. Per-line ratios are smoothed with a Gaussian kernel and
split into a low and a high cluster, and the high-ratio lines form the content regions. The top-scoring
region is then expanded to its enclosing element, which keeps the article's headings and short
paragraphs and excludes nearby text-heavy sections such as reader comments.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vaultloom.llm.frames import with_batch_columns
from vaultloom.llm.html_lines import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    Line,
    parse_page,
)

# Multiplier applied to a line's weight for each boilerplate hint on its enclosing elements.
BOILERPLATE_WEIGHT = 0.01
# Score multiplier for the region that follows the page's headline.
HEADLINE_WEIGHT = 4


def extract_main_text(
    pages: DataFrame, html_col: str = "html", sigma: float = 1.0
) -> DataFrame:
    """Add each page's article as ``text``, one block per line, and its length as ``n_chars``.

    ``sigma`` is the smoothing kernel's standard deviation, in lines. Pages are processed independently,
    so there is no shuffle and duplicate rows get the same text. Null and boilerplate-only pages produce
    an empty string; malformed HTML is parsed on a best-effort basis. Ties go to the first region.
    """

    def extract_batch(html_array: pa.Array) -> Sequence:
        texts = [main_text(page or "", sigma) for page in html_array.to_pylist()]
        return texts, [len(text) for text in texts]

    return with_batch_columns(
        pages, extract_batch, "text string, n_chars long", html_col
    )


def main_text(html: str, sigma: float = 1.0) -> str:
    title, lines = parse_page(html)
    weights = np.array([_prose_weight(line) for line in lines])
    if not weights.any():
        return ""
    # Square roots keep one very long paragraph from forming the high cluster by itself.
    smoothed = _smooth(np.sqrt(weights / [max(line.tags, 1) for line in lines]), sigma)
    is_dense = (smoothed >= _threshold(smoothed[weights > 0])) & (weights > 0)
    headline_idx = _find_headline(lines, title)
    article_element = _find_article_element(lines, weights, is_dense, headline_idx)
    article_lines = _trim_surrounding_boilerplate(
        lines[article_element.first : article_element.end], article_element
    )
    if (
        headline_idx is not None
        and headline_idx < article_element.first
        and not is_dense[headline_idx + 1 : article_element.first].any()
    ):
        article_lines.insert(0, lines[headline_idx])
    return "\n".join(line.text for line in _drop_inline_boilerplate(article_lines))


def _count_boilerplate_hints(line: Line) -> int:
    """Count a line's boilerplate hints. Being inside a header adds one, except for an article's own headings."""
    element = line.element
    is_article_heading = (
        element.header_of == "article" and element.block in HEADING_TAGS
    )
    return element.doubts + (element.header_of is not None and not is_article_heading)


def _is_link_list(line: Line) -> bool:
    """Return whether the line's link density marks it as navigation.

    Headlines and prose can be link-heavy, so ``h1`` is exempt and ``p`` has a higher threshold.
    """
    if line.element.block == "h1":
        return False
    return line.linked > len(line.text) * (0.8 if line.element.block == "p" else 0.5)


def _prose_weight(line: Line) -> float:
    return (
        0
        if _is_link_list(line)
        else (len(line.text) - line.linked)
        * BOILERPLATE_WEIGHT ** _count_boilerplate_hints(line)
    )


def _smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius:-radius]


def _threshold(ratios: np.ndarray) -> float:
    """Return the boundary between two k-means clusters, with the lower centroid fixed at zero."""
    boundary = 0.0
    while (next_boundary := ratios[ratios >= boundary].mean() / 2) > boundary:
        boundary = next_boundary
    return boundary


def _find_headline(lines: list[Line], title: str) -> int | None:
    """Return the index of the longest heading that matches the page title, falling back to the first ``h1``."""
    heading_indices = [
        i
        for i, line in enumerate(lines)
        if line.element.block in HEADING_TAGS and _prose_weight(line) >= 1
    ]
    if title_matches := [
        i
        for i in heading_indices
        if lines[i].text in title and 3 * len(lines[i].text) >= len(title)
    ]:
        return max(title_matches, key=lambda i: len(lines[i].text))
    return next((i for i in heading_indices if lines[i].element.block == "h1"), None)


def _find_article_element(
    lines: list[Line],
    weights: np.ndarray,
    is_dense: np.ndarray,
    headline_idx: int | None,
) -> Element:
    """Return the element enclosing the top-scoring region and nearby sections with the same tag and classes."""
    region_scores: Counter[Element] = Counter()
    for i in np.flatnonzero(is_dense):
        region_scores[_find_container(lines[i])] += weights[i]
    if headline_idx is not None:
        following_indices = (
            headline_idx + 1 + np.flatnonzero(weights[headline_idx + 1 :] >= 1)
        )
        lead_container = _find_container(
            lines[following_indices[0] if len(following_indices) else headline_idx]
        )
        lead_weight = sum(
            weights[i]
            for i in (headline_idx, *following_indices)
            if _find_container(lines[i]) is lead_container
        )
        region_scores[lead_container] = HEADLINE_WEIGHT * lead_weight
    best = max(region_scores, key=region_scores.__getitem__)
    if best.article:
        return best
    similar_regions = [
        region
        for region in region_scores
        if region is not best and _element_signature(region) == _element_signature(best)
    ]
    has_headline = headline_idx is not None and best.first <= headline_idx < (
        best.end or len(lines)
    )
    if best.parent and (best.classes or not has_headline):
        if any(region.parent is best.parent for region in similar_regions):
            return best.parent
        regions_with_similar_parent = [
            region
            for region in similar_regions
            if _element_signature(region.parent) == _element_signature(best.parent)
        ]
        if any(
            region.parent.parent is best.parent.parent
            for region in regions_with_similar_parent
        ):
            return best.parent.parent
    return best


def _find_container(line: Line) -> Element:
    """Return a line's enclosing article or container. Single-line containers are treated as paragraphs."""
    container = line.element.container
    while (
        container.end == container.first + 1
        and container.tag != "main"
        and container.parent.tag != "body"
    ):
        container = container.parent.container
    return line.element.article or container


def _trim_surrounding_boilerplate(
    lines: list[Line], article_element: Element
) -> list[Line]:
    """Drop link-heavy sections, such as comment threads and menus, before and after the article's own paragraphs."""
    content_indices = [
        i
        for i, line in enumerate(lines)
        if _find_container(line) is article_element and _prose_weight(line) >= 1
    ]
    if all(lines[i].element.block in HEADING_TAGS for i in content_indices):
        return lines

    def is_link_heavy(section: list[Line]) -> bool:
        return sum(
            _is_link_list(line) and not _count_boilerplate_hints(line)
            for line in section
        ) >= max(2, len(section) / 5)

    start = content_indices[0]
    end = content_indices[-1] + 1
    return lines[
        start if is_link_heavy(lines[:start]) else 0 : (
            end if is_link_heavy(lines[end:]) else None
        )
    ]


def _drop_inline_boilerplate(lines: list[Line]) -> list[Line]:
    """Drop link lists and lines with more boilerplate hints than the body text. Isolated link paragraphs are kept."""
    baseline_hints = min(
        (
            _count_boilerplate_hints(line)
            for line in lines
            if _prose_weight(line) and line.element.block not in HEADING_TAGS
        ),
        default=0,
    )
    lines = [
        line for line in lines if _count_boilerplate_hints(line) <= baseline_hints
    ] or lines
    link_flags = [False, *map(_is_link_list, lines), False]
    return [
        line
        for line, prev_is_link, is_link, next_is_link in zip(
            lines, link_flags, link_flags[1:], link_flags[2:]
        )
        if not is_link
        or (
            line.element.block in PARAGRAPH_TAGS
            and not prev_is_link
            and not next_is_link
        )
    ]


def _element_signature(element: Element) -> tuple[str, str]:
    return element.tag, element.classes
