"""Extract the main text of an HTML page using line-block text density.

With the markup stripped, an article is a run of long lines, while menus and other boilerplate are
short or sparse. Line lengths are summed over a sliding window. A passage starts where that sum
reaches a threshold and ends where it drops to zero; the top-scoring passages form the main text.

Pages are often minified, so lines are derived from block elements rather than newlines, and
blank lines represent the distance between containers.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.markup import HEADING_TAGS, Line, DomContext, strip_markup
from meterlake.llm.shipping import ship_package
from meterlake.llm.texts import or_empty

# Score multiplier applied for each signal that a passage is the article.
_SIGNAL_WEIGHT = 4
# Common headings of reader comment sections.
_COMMENTS = re.compile(
    r"(?i)(\d+ |reader )?(comments?|responses|replies)( \(\d+\))?|leave a (comment|reply)"
)


def _truncate_at_comments(lines: list[Line], threshold: int) -> list[Line]:
    """Truncate the page at the first comment section that follows the headline and some prose."""
    article_indices = [
        i
        for i, line in enumerate(lines)
        if line.place.block == "h1" or line.place.in_article
    ]
    follows_prose = False
    for i in range(max(article_indices, default=0) + 1, len(lines)):
        previous = lines[i - 1].place
        current = lines[i].place
        follows_prose |= (
            previous.block != "h1"
            and _effective_length(lines[i - 1], threshold) >= threshold
        )
        starts_container = (previous.box, previous.nameless) != (
            current.box,
            current.nameless,
        )
        if (
            follows_prose
            and starts_container
            and current.block in HEADING_TAGS
            and _COMMENTS.fullmatch(lines[i].text)
        ):
            return lines[:i]
    return lines


def _demote_isolated_lines(lines: list[Line], threshold: int) -> Iterator[Line]:
    """Detach single-line anonymous containers where most of the text is in multi-line ones."""
    line_counts = Counter(line.place.nameless for line in lines)
    multiline_margin = Counter()
    for line in lines:
        multiline_margin[line.place.box] += _effective_length(line, threshold) * (
            1 if line_counts[line.place.nameless] > 1 else -1
        )
    for line in lines:
        context = line.place
        is_isolated = (
            context.nameless
            and line_counts[context.nameless] == 1
            and multiline_margin[context.box] > 0
        )
        yield (
            replace(line, place=replace(context, box=-context.nameless))
            if is_isolated
            else line
        )


def _blank_lines(previous: DomContext, current: DomContext, window: int) -> int:
    if previous.box == current.box:
        return 0
    is_nested = previous.box == current.outer_box or current.box == previous.outer_box
    return (
        1 if is_nested and not (previous.in_article or current.in_article) else window
    )


def _effective_length(line: Line | None, threshold: int) -> int:
    """Links count for nothing. A headline, or a line of a marked article, is never too short."""
    if line is None:
        return 0
    context = line.place
    non_link_length = len(line.text) - line.link_characters
    is_menu = non_link_length < line.link_characters / 2 and not (
        context.in_article and context.block == "p"
    )
    if context.block == "h1" or context.in_article and not is_menu:
        return max(non_link_length, threshold)
    return 0 if is_menu else non_link_length


def find_passages(
    lines: list[Line], window: int, threshold: int
) -> Iterator[list[Line]]:
    """Yield runs of lines from where the window sum reaches ``threshold`` until it drops to zero.

    If the page never reaches the threshold, its maximum window sum is used instead.
    """
    padded_lines: list[Line | None] = lines[:1]
    for previous, line in zip(lines, lines[1:]):
        padded_lines += [None] * _blank_lines(previous.place, line.place, window) + [
            line
        ]
    lengths = np.array(
        [_effective_length(line, threshold) for line in padded_lines] + [0] * window
    )
    window_sums = np.convolve(lengths, np.ones(window, int), "valid")
    boundaries, end = np.flatnonzero(window_sums == 0), 0
    for start in np.flatnonzero(
        window_sums >= np.clip(window_sums.max(), 1, threshold)
    ):
        if start >= end and lengths[start]:
            end = boundaries[np.searchsorted(boundaries, start)]
            yield [line for line in padded_lines[start:end] if line]


def _has_headline(passage: list[Line]) -> bool:
    return any(line.place.block == "h1" for line in passage)


def _score_passage(passage: list[Line]) -> int:
    context = passage[-1].place
    signal_count = _has_headline(passage) + context.in_article + context.in_main
    return sum(len(line.text) for line in passage) * _SIGNAL_WEIGHT**signal_count


def _extract(html: str, window: int, threshold: int) -> str:
    lines = list(
        _demote_isolated_lines(
            _truncate_at_comments(strip_markup(html), threshold), threshold
        )
    )
    passages = list(find_passages(lines, window, threshold))
    if not passages:
        return ""
    scores = list(map(_score_passage, passages))
    is_titled_article = [
        passage[0].place.in_article and _has_headline(passage) for passage in passages
    ]
    best_index = max(
        range(len(passages)), key=lambda i: (is_titled_article[i], scores[i])
    )
    best_context = passages[best_index][-1].place
    lacks_headline = not _has_headline(passages[best_index])

    def is_main_text(i: int) -> bool:
        context = passages[i][-1].place
        is_headline = (
            i == best_index - 1 and lacks_headline and _has_headline(passages[i])
        )
        is_comparable = (
            2 * scores[i] >= scores[best_index]
            and context.in_article == best_context.in_article
        )
        return context.box == best_context.box or is_comparable or is_headline

    return " ".join(
        line.text
        for i in filter(is_main_text, range(len(passages)))
        for line in passages[i]
    )


def extract_main_text(
    html: Column | str = "html", window: int = 3, threshold: int = 80
) -> Column:
    """Extract the article's text blocks in page order, joined by single spaces.

    A passage starts at ``threshold`` characters within ``window`` lines. The result is empty for
    null, empty and boilerplate-only pages. Pages of any length are read in full, malformed markup
    is parsed on a best-effort basis, and passages with tied scores are all kept. The result depends
    only on the HTML, so it is unaffected by IDs, duplicate rows and other columns.
    """
    ship_package(SparkSession.active())

    @F.arrow_udf("string")
    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_extract(page.as_py(), window, threshold) for page in pages], pa.string()
        )

    return extract_batch(or_empty(html))
