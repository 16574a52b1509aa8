"""Extract the main text of web pages using the line-block distribution algorithm.

Stripping the markup yields one line per text block, with blank lines at layout boundaries. The sliding-window
sum of line lengths peaks at the article and drops to zero on either side of it. The main text is exactly the
non-zero region around the highest peak.

Length alone cannot distinguish a short article from a long notice, so lines are weighted by their markup. Text
under a title or content marker is upweighted, boilerplate is downweighted and link text has zero weight. A wrapper
around the whole article scales all of its lines equally, so even a misleadingly named one does not move the peak.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from gapline.llm.frames import make_row_udf, utf8
from gapline.llm.page_lines import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    LayoutBox,
    BoilerplateSignal,
    TextFlow,
    Line,
    ContentMarker,
    strip_markup,
)

# Per-character weights: for text outside paragraphs and headings, by the segment's title, and by markup.
_LOOSE_WEIGHT = 0.3
_TITLE_WEIGHTS = {"h1": 4.0, "h2": 2.0}
_CONTENT_MARKER_WEIGHTS = {
    ContentMarker.NONE: 1.0,
    ContentMarker.MAIN: 2.0,
    ContentMarker.ARTICLE: 3.0,
}
_BOILERPLATE_WEIGHTS = {
    BoilerplateSignal.NONE: 1.0,
    BoilerplateSignal.HINTED: 0.5,
    BoilerplateSignal.DECLARED: 0.02,
}


@dataclass(frozen=True)
class LineBlockConfig:
    """Parameters for computing the line-block distribution.

    Each sum covers ``window`` lines. Line lengths are capped at ``line_chars`` so that long comments cannot outweigh
    an article, and a title followed by text counts as at least ``title_chars``. Explicitly declared boilerplate can
    be selected as main text only if its downweighted window sum still reaches ``furniture_surge``.
    """

    window: int = 3
    line_chars: int = 500
    title_chars: int = 128
    furniture_surge: int = 100


def extract_main_text(
    pages: DataFrame,
    config: LineBlockConfig = LineBlockConfig(),
    html_col: str = "html",
    output: str = "text",
) -> DataFrame:
    """Add or replace column ``output`` with each page's main text, separating blocks with a blank line.

    Character references are decoded, and whitespace within a block is collapsed to a single space. Malformed
    markup is parsed on a best-effort basis. NULL pages and pages without main text produce an empty string.
    An empty input returns an empty DataFrame.
    """
    extract = make_row_udf(
        pages.sparkSession,
        lambda html: main_text(html.decode(errors="replace"), config),
        "string",
    )
    return pages.withColumn(output, extract(utf8(html_col)))


def main_text(html: str, config: LineBlockConfig = LineBlockConfig()) -> str:
    """Extract the main text of a single page."""
    texts, lengths, is_boilerplate = [], [], []
    for flow in strip_markup(html):
        for segment in _parts(flow, config):
            texts += [line.text for line in segment] + [""] * config.window
            lengths += _weighted_lengths(segment, config) + [0.0] * config.window
            is_boilerplate += [
                line.doubt == BoilerplateSignal.DECLARED for line in segment
            ] + [False] * config.window
    if not texts:
        return ""
    if (
        window_sums(np.multiply(lengths, is_boilerplate), config.window).max()
        < config.furniture_surge
    ):
        lengths = np.where(is_boilerplate, 0, lengths)
    return "\n\n".join(
        filter(None, texts[slice(*surge_and_dive(lengths, config.window))])
    )


def window_sums(lengths: Sequence[float], window: int) -> np.ndarray:
    """Compute the line-block distribution: entry n is the total length of the ``window`` lines ending at line n."""
    return np.convolve(lengths, np.ones(window))


def surge_and_dive(lengths: Sequence[float], window: int) -> tuple[int, int]:
    """Return the line range of the non-zero region around the highest window sum. Ties go to the first peak."""
    sums = window_sums(lengths, window)
    if not sums.any():
        return 0, 0
    zero_positions = np.r_[-1, np.flatnonzero(sums == 0), len(sums)]
    next_zero = zero_positions.searchsorted(sums.argmax())
    return (
        int(zero_positions[next_zero - 1]) + 1,
        int(zero_positions[next_zero]) - window + 1,
    )


def _weighted_lengths(segment: Sequence[Line], config: LineBlockConfig) -> list[float]:
    last_text = max(
        (
            i
            for i, line in enumerate(segment)
            if line.length and line.tag not in HEADING_TAGS
        ),
        default=0,
    )
    titles = {
        i: line.tag
        for i, line in enumerate(segment[:last_text])
        if line.length and line.tag in _TITLE_WEIGHTS
    }
    title_weight = max(map(_TITLE_WEIGHTS.get, titles.values()), default=1.0)

    def score_line(index: int, line: Line) -> float:
        length = min(
            max(line.length, config.title_chars * (index in titles)), config.line_chars
        )
        block_weight = (
            1.0
            if line.tag in PARAGRAPH_TAGS or line.tag in HEADING_TAGS
            else _LOOSE_WEIGHT
        )
        return (
            length
            * block_weight
            * title_weight
            * _CONTENT_MARKER_WEIGHTS[line.mark]
            * _BOILERPLATE_WEIGHTS[line.doubt]
        )

    return [score_line(index, line) for index, line in enumerate(segment)]


def _parts(flow: TextFlow, config: LineBlockConfig) -> Iterator[list[Line]]:
    """Split a flow's lines into segments at layout boundaries.

    Boundaries occur at both ends of a multi-line box and between lines with different div nesting. They never
    separate a heading from its text or split an article range, within which links also count as text.
    """
    lines = list(flow.lines)
    box_edges = {
        edge
        for box in flow.boxes
        if box.end - box.start > 1
        for edge in (box.start, box.end)
    }
    starts_segment = [True]
    for index, (previous, line) in enumerate(pairwise(lines), start=1):
        follows_heading = previous.tag in HEADING_TAGS and line.tag not in HEADING_TAGS
        starts_segment.append(
            (index in box_edges or previous.box.n_divs != line.box.n_divs)
            and not follows_heading
        )
    boundaries = {
        len(lines),
        *(edge for box in flow.boxes if box.mark for edge in (box.start, box.end)),
    }
    for start, end, article_boundaries in _find_article_ranges(flow, config):
        starts_segment[start + 1 : end] = [False] * (end - start - 1)
        lines[start:end] = (
            line if line.length else line._replace(length=1)
            for line in lines[start:end]
        )
        boundaries.update(article_boundaries)
    split_points = sorted(
        boundaries.union(
            index for index, is_start in enumerate(starts_segment) if is_start
        )
    )
    return (lines[start:end] for start, end in pairwise(split_points))


def _find_article_ranges(
    flow: TextFlow, config: LineBlockConfig
) -> Iterator[tuple[int, int, tuple[int, ...]]]:
    """Yield the start, end and hard boundaries of each line range that stays together regardless of layout.

    A range is either an explicitly marked article, or a box that starts with a title and contains the first paragraph
    after it. For a title without its own box, the range extends to that paragraph's last sibling paragraph.
    """
    lines = flow.lines
    article_ends = {
        box.start: box.end for box in flow.boxes if box.mark == ContentMarker.ARTICLE
    }
    is_paragraph = [
        line.length >= (1 if line.tag in PARAGRAPH_TAGS else config.title_chars)
        for line in lines
    ]
    last_paragraph = {
        line.box: index for index, line in enumerate(lines) if is_paragraph[index]
    }
    title, index = None, 0
    while index < len(lines):
        line, end = lines[index], index + 1
        if index in article_ends:
            title, end = None, article_ends[index]
            yield index, end, (index, end)
        elif line.tag in HEADING_TAGS:
            is_subtitle = (
                title is not None
                and lines[title].box is line.box
                and line.tag > lines[title].tag
            )
            if line.tag in _TITLE_WEIGHTS and not is_subtitle:
                title = index
        elif not line.length:
            title = None
        elif title is not None and is_paragraph[index]:
            box = _find_common_ancestor(lines[title].box, line.box)
            if box.parent and box.start == title:
                end, boundaries = box.end, (title, box.end)
            else:
                end = last_paragraph[line.box] + 1
                boundaries = (title,) * (lines[title].tag == "h1")
            yield title, end, boundaries
            title = None
        index = end


def _find_common_ancestor(one: LayoutBox, other: LayoutBox) -> LayoutBox:
    while one is not other:
        one, other = (
            (one.parent, other) if one.depth >= other.depth else (one, other.parent)
        )
    return one
