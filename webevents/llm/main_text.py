"""Main text extraction for web pages, based on line-block distribution (Chen, 2010).

With the markup stripped, a page is a sequence of lines: long and dense in the article, short and sparse around it.
Text lengths are summed over a sliding window of lines. The article starts where that sum rises sharply and ends where
it drops to zero.

Lines correspond to block elements rather than source lines, so minified pages need no special handling. Entering or
leaving a layout container inserts a blank line. Link text does not count toward length, and content that the page marks
as a menu, ad, form or comment is stripped with the markup.
"""

from collections import Counter
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column

from webevents.llm.batches import map_texts
from webevents.llm.markup import Line, parse_page

# Other regions are kept if they reach this fraction of the best region's score. If the best region has article markup,
# they must have it too.
MIN_RELATIVE_WEIGHT = 0.8

# Score multiplier for regions with a headline or inside an article element, so long discussions do not outrank them.
ARTICLE_WEIGHT = 4

# Lines with a higher fraction of link text are treated as navigation.
MAX_LINK_DENSITY = 0.6


def extract_main_text(html: Column | str, window: int = 2, surge: int = 80) -> Column:
    """Extract the article from the full page ``html``, with its blocks in page order, separated by two line feeds.

    ``surge`` is the number of characters within ``window`` lines that marks the start of the article; if a page never
    reaches it, the page's maximum is used. Null, empty and boilerplate-only pages give an empty string. Malformed
    markup is parsed on a best-effort basis. Requires no shuffle.
    """

    def extract(pages: pa.Array) -> pa.Array:
        articles = (
            select_article_lines(parse_page(page).lines, window, surge)
            for page in pages.to_pylist()
        )
        return pa.array(
            ["\n\n".join(line.text for line in lines) for lines in articles],
            pa.string(),
        )

    return map_texts(extract, "string", html)


def select_article_lines(lines: list[Line], window: int, surge: int) -> list[Line]:
    """Return the lines of the best dense region, its continuations after a gap, and regions with a comparable score."""
    spaced_lines = _insert_container_gaps(_remove_boilerplate(lines), window)
    lengths = [_non_link_length(line) if line else 0 for line in spaced_lines]
    spans = find_dense_regions(
        lengths, [line is not None for line in spaced_lines], window, surge
    )
    regions = [
        [line for line in spaced_lines[start:stop] if line] for start, stop in spans
    ]
    if not regions:
        return []
    best_region = max(regions, key=_score_region)
    min_score = MIN_RELATIVE_WEIGHT * _score_region(best_region)
    main_nesting = max(best_region, key=_non_link_length).block.nesting
    best_is_article = _has_article_markup(best_region)
    headline_containers = {
        line.block.nesting[-1]
        for line in best_region
        if line.block.tag == "h1" and len(line.block.nesting) > 1
    }

    def is_continuation(line: Line) -> bool:
        return line.block.nesting == main_nesting or not headline_containers.isdisjoint(
            line.block.nesting[-2:]
        )

    def is_comparable_to_best(region: list[Line]) -> bool:
        return _score_region(region) >= min_score and (
            _has_article_markup(region) or not best_is_article
        )

    selected = (
        region
        for region in regions
        if is_comparable_to_best(region) or any(map(is_continuation, region))
    )
    return _trim_link_paragraphs([line for region in selected for line in region])


def find_dense_regions(
    lengths: list[int], non_blank: list[bool], window: int, surge: int
) -> list[tuple[int, int]]:
    """Return the line ranges between blank windows that reach ``surge``, including leading lines such as a title."""
    prefix_sums = [0, *accumulate(lengths + [0] * window)]
    window_sums = [
        prefix_sums[n + window] - prefix_sums[n] for n in range(len(lengths) + 1)
    ]
    surge = max(min(surge, max(window_sums)), 1)
    spans, start, is_dense = [], 0, False
    for n, total in enumerate(window_sums):
        is_dense = is_dense or total >= surge
        if not any(non_blank[n : n + window]):
            if is_dense:
                spans.append((start, n))
            start, is_dense = n + 1, False
    return spans


def _non_link_length(line: Line) -> int:
    return max(len(line.text) - line.linked_chars, 0)


def _has_article_markup(stretch: list[Line]) -> bool:
    return any(line.block.tag == "h1" or line.block.article == 2 for line in stretch)


def _score_region(stretch: list[Line]) -> int:
    return sum(map(_non_link_length, stretch)) * (
        ARTICLE_WEIGHT if _has_article_markup(stretch) else 1
    )


def _remove_boilerplate(lines: list[Line]) -> list[Line]:
    """Drop the lines that the page's markup identifies as boilerplate.

    A boilerplate element is exempt if it contains a headline and more text than all non-boilerplate content, as a
    page-wide form does.
    """
    lengths = Counter()
    for line in lines:
        lengths[line.block.furniture] += _non_link_length(line)
    exempt_id = max(
        [0, *(line.block.furniture for line in lines if line.block.tag == "h1")],
        key=lengths.__getitem__,
    )
    lines = [
        line
        for line in lines
        if line.block.furniture in (0, exempt_id) and not _is_menu(line)
    ]
    reference_lines = [line for line in lines if line.block.tag == "h1"] or filter(
        _non_link_length, lines
    )
    article_level = max((line.block.article for line in reference_lines), default=0)
    return [line for line in lines if line.block.article >= article_level]


def _is_menu(line: Line) -> bool:
    return line.block.tag not in (
        "p",
        "h1",
        "h2",
        "h3",
    ) and line.linked_chars > MAX_LINK_DENSITY * len(line.text)


def _trim_link_paragraphs(lines: list[Line]) -> list[Line]:
    """Trim leading and trailing link-heavy paragraphs as navigation, unless they are inside an article element."""

    def is_content(line: Line) -> bool:
        return (
            line.block.tag != "p"
            or line.block.article == 2
            or line.linked_chars <= MAX_LINK_DENSITY * len(line.text)
        )

    content_indices = [n for n, line in enumerate(lines) if is_content(line)]
    return (
        lines[content_indices[0] : content_indices[-1] + 1] if content_indices else []
    )


def _insert_container_gaps(lines: list[Line], window: int) -> list[Line | None]:
    """Insert a blank line for each container entered or exited, and a full window of blanks at article boundaries.

    Sibling containers with one line each are treated as paragraphs and get no gap.
    """
    spaced_lines = lines[:1]
    line_counts = Counter(
        container for line in lines for container in line.block.nesting
    )
    for prev_line, line in pairwise(lines):
        prev_path = prev_line.block.nesting
        path = line.block.nesting
        if prev_line.block.article != line.block.article:
            spaced_lines += [None] * window
        elif not (
            prev_path[:-1] == path[:-1]
            and line_counts[prev_path[-1]] == line_counts[path[-1]] == 1
        ):
            spaced_lines += [None] * _container_distance(prev_path, path)
        spaced_lines.append(line)
    return spaced_lines


def _container_distance(from_path: tuple[int, ...], to_path: tuple[int, ...]) -> int:
    for levels_up, container in enumerate(reversed(from_path)):
        if container in to_path:
            return levels_up + len(to_path) - 1 - to_path.index(container)
    return len(from_path) + len(to_path)
