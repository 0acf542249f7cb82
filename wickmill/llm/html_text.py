"""Extract the main text of an HTML page using line-based text density.

With its markup stripped, a page is a sequence of mostly blank or short lines. Text lengths are
summed over a sliding window; the article starts where the sum exceeds a threshold and ends where it
drops to zero. These points always determine the boundaries: tags such as ``article`` and class/id
keywords only affect line weights and the number of blank lines inserted between lines.
"""

import re
from functools import partial
from itertools import groupby, pairwise

from pyspark.sql import DataFrame

from wickmill.llm.frames import Columns, sanitize_text, with_computed_columns
from wickmill.llm.html_lines import (
    COMMENT_WORDS,
    Line,
    extract_page_lines,
    select_lines,
)

# Weight multiplier applied once per enclosing element with a boilerplate class or id. Also applied
# to untitled ranges when the page marks up its main content elsewhere.
_BOILERPLATE_WEIGHT = 0.1
# Outside an article or main element, lines with at least this link density get zero weight. Inside
# one, only runs of at least _MIN_MENU_LINES link-only lines do.
_LINK_DENSITY_THRESHOLD = 0.6
_MIN_MENU_LINES = 3
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# English comment section headings. A bare "Comments" may also be a heading within the article.
_COMMENTS_HEADING = re.compile(
    r"(?P<bare>comments)|\d+ (comments?|responses?|repl(y|ies))|(comments|responses) ?\(\d+\)"
    r"|(reader|user)s?['’]? comments|(leave|add|post) a (comment|reply)",
    re.IGNORECASE,
)


def with_main_text(
    pages_df: DataFrame,
    window: int = 3,
    surge_chars: int = 80,
    surge_share: float = 0.3,
) -> DataFrame:
    """Add ``text``, the main text extracted from the full-page ``html``, and its length ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. A window of ``window`` lines counts as content if its sum reaches both
    ``surge_chars`` and ``surge_share`` of the page's peak sum. The peak always qualifies, so short
    articles are found and tied peaks are all kept.

    Null, empty and boilerplate-only pages yield an empty string. Each row is processed
    independently in linear time. Empty input yields empty output, and existing ``text`` and
    ``n_chars`` columns are overwritten.
    """
    if window < 2:
        raise ValueError("the window must have at least two lines")
    extract = partial(
        main_text, window=window, surge_chars=surge_chars, surge_share=surge_share
    )

    def compute_columns(html_batch: list[str]) -> Columns:
        texts = [extract(html) for html in html_batch]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return with_computed_columns(
        pages_df, [sanitize_text("html")], "text string, n_chars long", compute_columns
    )


def main_text(
    html: str, window: int = 3, surge_chars: int = 80, surge_share: float = 0.3
) -> str:
    """Extract the main text of a single page. See :func:`with_main_text` for details."""
    lines = _remove_boilerplate(extract_page_lines(html), window, surge_chars)
    padded_lines, weights = _build_line_distribution(
        _remove_comment_sections(lines, surge_chars), gap=window - 1
    )
    sums = _window_sums(weights, window)
    peak = max(sums, default=0)
    threshold = min(peak, max(surge_chars, surge_share * peak))
    ranges = _find_content_ranges(weights, [total >= threshold for total in sums])
    if not any(_has_title(padded_lines[span]) for span in ranges):
        # If no range has a title, also treat titles in an article or main element as content.
        title_mask = (
            bool(line and line.place.story and _has_title([line]))
            for line in padded_lines
        )
        ranges = _find_content_ranges(
            weights, [t or total >= threshold for t, total in zip(title_mask, sums)]
        )
    selected = (
        line
        for span in _merge_content_ranges(ranges, padded_lines)
        for line in padded_lines[span]
        if line
    )
    return "\n\n".join(line.text for line in selected)


def _window_sums(weights: list[float], window: int) -> list[float]:
    return [sum(weights[i : i + window]) for i in range(len(weights))]


def _find_content_ranges(weights: list[float], content_mask: list[bool]) -> list[slice]:
    """Return the runs of positive-weight lines that contain a line flagged in ``content_mask``.

    Whole runs are returned so that titles and short trailing lines are included.
    """
    groups = groupby(range(len(weights)), lambda i: weights[i] > 0)
    runs = (list(run) for has_text, run in groups if has_text)
    return [
        slice(run[0], run[-1] + 1) for run in runs if any(content_mask[i] for i in run)
    ]


def _merge_content_ranges(
    ranges: list[slice], padded_lines: list[Line | None]
) -> list[slice]:
    """Merge consecutive ranges that share a container, including the lines between them."""
    merged = ranges[:1]
    for span in ranges[1:]:
        gap_lines = padded_lines[merged[-1].stop : span.start + 1]
        same_container = all(line.shared for line in gap_lines if line)
        merged.append(slice(merged.pop().start, span.stop) if same_container else span)
    return merged


def _has_title(lines: list[Line]) -> bool:
    return any(line.place.block == "h1" for line in lines)


def _remove_boilerplate(lines: list[Line], window: int, surge_chars: int) -> list[Line]:
    """Drop sections flagged by class or id, unless they contain the peak after down-weighting.

    The peak must still reach ``surge_chars``, using unweighted lengths if the section has a title.
    """
    lengths = [_non_link_length(line) for line in lines]
    penalties = (
        _BOILERPLATE_WEIGHT ** (line.place.suspicions * line.is_furniture)
        for line in lines
    )
    weights = [length * penalty for length, penalty in zip(lengths, penalties)]
    if lines:
        sums = _window_sums(weights, window)
        peak_indices = range(len(lines))[sums.index(max(sums)) :][:window]
        peak_line = lines[max(peak_indices, key=weights.__getitem__)]
        ancestors = (
            list(peak_line.place.furniture.outwards()) if peak_line.is_furniture else []
        )
        is_comment = any(
            ancestor.words & COMMENT_WORDS and not ancestor.titled
            for ancestor in ancestors
        )
        scores = lengths if ancestors and ancestors[0].titled else weights
        if sum(scores[i] for i in peak_indices) >= surge_chars and not is_comment:
            for section in ancestors:
                section.leading = True
    return select_lines(lines, (not line.is_furniture for line in lines))


def _remove_comment_sections(lines: list[Line], min_chars: int) -> list[Line]:
    """Drop lines from each comments heading up to the next heading of the same or higher level.

    The heading must follow at least ``min_chars`` of text after the title. A bare "Comments"
    heading also requires a change of container.
    """
    keep_mask = []
    body_chars = 0
    comment_heading_tag = None
    for prev_line, line in zip(lines[:1] + lines, lines):
        block = line.place.block
        if block in _HEADINGS and (
            comment_heading_tag is None or block <= comment_heading_tag
        ):
            match = block != "h1" and _COMMENTS_HEADING.fullmatch(line.text.rstrip(":"))
            container_changed = line.shared < max(prev_line.depth, line.depth)
            starts_comments = (
                match
                and body_chars >= min_chars
                and (container_changed or not match["bare"])
            )
            comment_heading_tag = block if starts_comments else None
        keep_mask.append(comment_heading_tag is None)
        if comment_heading_tag is None:
            body_chars = 0 if block == "h1" else body_chars + _non_link_length(line)
    return select_lines(lines, keep_mask)


def _build_line_distribution(
    lines: list[Line], gap: int
) -> tuple[list[Line | None], list[float]]:
    """Return the lines and their weights, padded with ``gap`` blank lines per container boundary.

    A container that wraps a single line is ignored, unless that line shares no container with its
    neighbors.
    """
    shared_depths = [line.shared for line in lines]
    depths = [
        max(pair) or line.depth
        for line, pair in zip(lines, pairwise([*shared_depths, 0]))
    ]
    padded_lines, weights = [], []
    for i, (line, weight) in enumerate(zip(lines, _compute_line_weights(lines))):
        prev_context = lines[i - 1].place
        n_boundaries = depths[i - 1] + depths[i] - 2 * line.shared
        skip_padding = (
            prev_context.story and prev_context.story is line.place.story
        ) or not i
        # Cap at two boundaries, which already add enough blanks to fill a whole window.
        n_blanks = (
            0
            if skip_padding or (prev_context.block == "h1" and n_boundaries <= 1)
            else gap * min(n_boundaries, 2)
        )
        padded_lines += [None] * n_blanks + [line]
        weights += [0] * n_blanks + [weight]

    content_tags = {line.place.story.tag for line in lines if line.place.story}
    for run in _find_content_ranges(weights, [bool(content_tags)] * len(weights)):
        run_tags = {
            line.place.story.tag for line in padded_lines[run] if line.place.story
        }
        if not (
            run_tags & (content_tags & {"article"} or content_tags)
            or _has_title(padded_lines[run])
        ):
            weights[run] = [weight * _BOILERPLATE_WEIGHT for weight in weights[run]]
    return padded_lines, weights


def _compute_line_weights(lines: list[Line]) -> list[int]:
    """Weight each line by its non-link length.

    Runs of link lines get zero weight, unless their container has text both before and after them.
    """

    def is_link_line(line: Line) -> bool:
        if line.place.story:
            return line.link_chars >= len(line.text) and line.place.block != "h1"
        return line.link_chars >= _LINK_DENSITY_THRESHOLD * len(line.text)

    weights = []
    for is_link_run, run in (
        (is_link_run, list(run)) for is_link_run, run in groupby(lines, is_link_line)
    ):
        start, end = len(weights), len(weights) + len(run)
        is_enclosed = start > 0 and end < len(lines)
        if is_enclosed:
            common_depth = min(line.shared for line in lines[start : end + 1])
            is_enclosed = common_depth >= max(
                lines[start - 1].depth, lines[end].depth, 1
            )
        is_menu = (
            is_link_run
            and not is_enclosed
            and (len(run) >= _MIN_MENU_LINES or not run[0].place.story)
        )
        weights += [0 if is_menu else _non_link_length(line) for line in run]
    return weights


def _non_link_length(line: Line) -> int:
    """Return the number of characters outside links, with a minimum of one."""
    return max(len(line.text) - line.link_chars, 1)
