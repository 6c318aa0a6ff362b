"""Extract the main content of a web page using its line-block text distribution (Chen 2010).

With markup stripped, a page is a sequence of text lines, with blank lines where there were only structural tags. Text
density over a sliding window of lines rises sharply where prose begins (the surge) and drops to zero where it ends
(the dive).
"""

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.llm.html_lines import Line, extract_text_lines
from firmlink.llm.texts import with_computed_columns

# Score multiplier for each hint that a region is the article. Being inside the content root counts as two hints.
_HINT_BONUS = 4


@dataclass(frozen=True)
class ExtractionConfig:
    """Settings for main content extraction.

    A window of `window_lines` lines is dense if it has at least `surge_chars` characters. On sparser pages, the page's
    maximum window total is the threshold instead. With `use_hints`, tags and class names adjust line weights and the
    number of blank lines between lines.
    """

    window_lines: int = 3
    surge_chars: int = 80
    use_hints: bool = True


@dataclass(frozen=True)
class _TextRegion:
    """The lines from `start` to `dive` (exclusive), delimited by empty windows.

    `surge` is the first line of the region's first dense window, or None if it has none.
    """

    start: int
    surge: int | None
    dive: int


def with_main_text(
    pages: DataFrame, config: ExtractionConfig = ExtractionConfig()
) -> DataFrame:
    """Add `text`: the main content of each page's `html`, one block per line, without markup or boilerplate.

    Null pages and pages without an article give an empty string. Malformed markup is parsed as a browser would, and
    invalid numeric character references decode to U+FFFD. If regions tie on score, the first is chosen. Rows are
    processed independently, without truncation or a shuffle, so duplicates are preserved and empty input gives empty
    output. An existing `text` column is replaced, and all other columns are kept.
    """

    def extract_batch(htmls: pa.Array) -> dict:
        return {
            "text": [
                extract_main_text(html or "", config) for html in htmls.to_pylist()
            ]
        }

    return with_computed_columns(
        pages, F.make_valid_utf8("html"), extract_batch, "text string"
    )


def extract_main_text(html: str, config: ExtractionConfig = ExtractionConfig()) -> str:
    """Return the text of the highest-scoring region from its first dense window, plus any regions that continue it."""
    lines = extract_text_lines(html, config.use_hints)
    regions = _find_text_regions(lines, config)

    def score_region(region: _TextRegion) -> tuple[bool, int]:
        region_lines = lines[region.surge : region.dive]
        has_headline = any(line.is_headline for line in region_lines)
        in_article = region_lines[0].is_marked
        bonus = _HINT_BONUS ** (
            in_article + (2 if region_lines[0].in_home else has_headline)
        )
        return (
            has_headline and in_article,
            sum(line.weight for line in region_lines) * bonus,
        )

    if not (
        best_region := max(
            (r for r in regions if r.surge is not None), key=score_region, default=None
        )
    ):
        return ""
    container_ids = {
        line.box for line in lines[best_region.surge : best_region.dive] if line.weight
    }
    headline_idx, content_lines = (
        _find_headline(lines, best_region.start, config.window_lines),
        [],
    )
    for region in regions:
        # The article continues within its own container, even after an ad. Elsewhere, a dense window is required.
        in_same_container = [
            i
            for i in range(region.start, region.dive)
            if lines[i].weight and lines[i].box in container_ids
        ]
        starts = [i for i in in_same_container if lines[i].box]
        if region.surge is not None and (
            in_same_container or headline_idx < region.dive <= best_region.start
        ):
            starts.append(region.surge)
        content_lines += lines[min(starts, default=region.dive) : region.dive]
    return "\n".join(line.text for line in content_lines)


def _find_headline(lines: list[Line], start: int, window_lines: int) -> int:
    """Return the index of a headline just above `start` or earlier in the same content root, or else `start`."""
    for i, line in enumerate(lines[:start]):
        is_just_above = start - i <= window_lines and all(
            between.weight for between in lines[i:start]
        )
        shares_content_root = line.in_home and lines[start].in_home
        if (
            line.is_headline
            and not lines[start].is_headline
            and (shares_content_root or is_just_above)
        ):
            return i
    return start


def _find_text_regions(
    lines: list[Line], config: ExtractionConfig
) -> list[_TextRegion]:
    """Split lines into regions by sliding-window weight. A headline or an article line makes its window dense."""
    window = config.window_lines
    threshold = config.surge_chars
    weighted_indices = [i for i, line in enumerate(lines) if line.weight]
    if not weighted_indices:
        return []
    positions = np.cumsum([1 + min(line.gap, window) for line in lines]) - 1
    weights = np.zeros(positions[-1] + 1, np.int64)
    weights[positions] = [
        line.weight + threshold * (line.is_marked or line.is_headline) for line in lines
    ]
    window_sums = np.convolve(weights, np.ones(window, np.int64))
    is_dense = window_sums >= min(threshold, window_sums.max())
    region_ids = np.cumsum(window_sums == 0)[positions].tolist()

    regions = []
    for _, (*indices,) in groupby(weighted_indices, region_ids.__getitem__):
        first_dense = next((i for i in indices if is_dense[positions[i]]), None)
        dense_start = (
            None
            if first_dense is None
            else next(
                i for i in indices if positions[i] > positions[first_dense] - window
            )
        )
        regions.append(_TextRegion(indices[0], dense_start, indices[-1] + 1))
    return regions
