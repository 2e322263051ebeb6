"""Extract the main text of web pages using per-line text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010): ratios are
smoothed with a Gaussian kernel and split into two clusters by a threshold. Ratios alone misclassify
long comments and notices as content and miss an article's short lines. To correct for this, lines
that the markup identifies as boilerplate count as empty, and dense regions are expanded to their
containers. The best-scoring group of containers with the same DOM path is taken as the article.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.llm.documents import iter_batch_slices, use_small_batches, sanitise_text
from baudbook.llm.html_lines import (
    HEADING_TAGS,
    TEXT_BLOCK_TAGS,
    Element,
    Line,
    read_lines,
)
from baudbook.operators.skew import ensure_min_parallelism

# Factor by which each signal for or against article content boosts or penalises a ratio.
_PREFERENCE_FACTOR = 4
# Shorter lines with a link, outside a paragraph or heading, are boilerplate (e.g. bylines, menus).
_MAX_LINK_BOILERPLATE_CHARS = 100


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Replace each page's `html` with its main `text` and the text length `n_chars`.

    Blocks are joined with newlines, with character references decoded and whitespace collapsed.
    `sigma` is the smoothing width in lines. Null, empty or boilerplate-only HTML yields empty text,
    and ties between regions go to the first. Returns one row per input row, overwriting any
    existing `text` and `n_chars` columns and preserving the rest.
    """

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        html_pages = (
            page
            for batch_slice in iter_batch_slices(html)
            for page in html[batch_slice].to_pylist()
        )
        return pa.array([main_text(page, sigma) for page in html_pages], pa.string())

    use_small_batches(pages.sparkSession)
    return (
        ensure_min_parallelism(pages)
        .withColumn("text", extract(sanitise_text("html")))
        .withColumn("n_chars", F.length("text").cast("bigint"))
        .drop("html")
    )


def main_text(html: str, sigma: float = 1.0) -> str:
    """Return the main text of one page."""
    page = _Page(*read_lines(html))
    ratios = page.ratios()
    if not ratios.any():
        return ""
    regions = page.strongest_regions(ratios * classify_dense_lines(ratios, sigma))
    return "\n".join(line.text for line in page.article(regions))


def classify_dense_lines(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Return a mask of the lines whose raw and smoothed ratios are both in the upper cluster.

    Clustering uses square roots so that one very long paragraph does not form its own cluster.
    """
    sqrt_ratios = np.sqrt(ratios)
    smoothed = gaussian_smooth(sqrt_ratios, sigma)
    density = np.minimum(sqrt_ratios, smoothed)
    return (ratios > 0) & (density >= min(two_means_threshold(smoothed), density.max()))


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth a series with a Gaussian kernel, zero-padding both ends."""
    radius = math.ceil(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the k-means (k=2) decision threshold, with the lower centroid fixed at zero."""
    threshold = values[values > 0].mean() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) > threshold:
        threshold = next_threshold
    return threshold


class _Page:
    """A parsed page that scores and selects lines based on their position in the DOM."""

    def __init__(self, lines: list[Line], elements: list[Element]) -> None:
        self._lines = lines
        self._elements = [element for element in elements if self._span(element)]
        # Maps each element to the container whose text flow it belongs to.
        self._homes: dict[Element, Element] = {}
        self._in_article: set[Element] = set()
        for element in self._elements:
            container = self._homes.get(element.parent)
            is_article_section = (
                element.tag in ("section", "header", "td")
                and container.tag == "article"
            )
            self._homes[element] = (
                container
                if element.tag in TEXT_BLOCK_TAGS or is_article_section
                else element
            )
            if element.tag in ("article", "main") or element.parent in self._in_article:
                self._in_article.add(element)
        self._clutter = np.cumsum([0, *map(_is_link_boilerplate, lines)])
        self._eligible = self._eligible_lines()
        self._title = self._title_among(
            lines[index].element for index in self._eligible
        )

    def ratios(self) -> np.ndarray:
        """Return each line's text-to-tag ratio, excluding link text.

        The ratio is zero for boilerplate, and reduced above the title and in link-heavy containers.
        """
        ratios = np.zeros(len(self._lines))
        title_ancestors = _ancestry(self._title)
        for index in self._eligible:
            line = self._lines[index]
            container = self._home(index)
            is_above_title = self._title is not None and index < self._title.first_line
            penalty = is_above_title + 2 * (
                self._is_cluttered(container) and container not in title_ancestors
            )
            ratio = len(line.text) * (1 - line.link_share) / max(line.tags, 1)
            ratios[index] = ratio / _PREFERENCE_FACTOR**penalty
        return ratios

    def strongest_regions(self, dense_ratios: np.ndarray) -> Counter[Element]:
        """Return the containers of dense lines on the best-scoring path, with their summed ratios.

        A path's best container has full weight and the others have a quarter. This lets an article
        split across similar containers add up, without many short comments outweighing it.
        """
        scores_by_path: dict[int, Counter[Element]] = defaultdict(Counter)
        dense_indices = np.flatnonzero(dense_ratios).tolist()
        for index in dense_indices:
            scores_by_path[self._home(index).path][self._home(index)] += dense_ratios[
                index
            ]
        after_title = [
            index
            for index in dense_indices
            if self._title and index >= self._title.end_line
        ]
        leading_paths = {
            self._home(i).path
            for i in after_title
            if self._clutter[i] == self._clutter[after_title[0]]
        }

        def score_path(path: int) -> float:
            [(best_region, best_score)] = scores_by_path[path].most_common(1)
            total = best_score + (scores_by_path[path].total() - best_score) / 4
            return total * _PREFERENCE_FACTOR ** (
                (path in leading_paths) + (best_region in self._in_article)
            )

        return scores_by_path[max(scores_by_path, key=score_path)]

    def article(self, regions: Counter[Element]) -> list[Line]:
        """Return the title and the lines in and between the regions, excluding boilerplate."""
        [(best_region, _)] = regions.most_common(1)
        # Sibling paragraphs or sections can belong to the article even if they are not dense.
        is_paragraph = len(self._span(best_region)) == 1 and not self._is_whole(
            best_region.parent or best_region
        )
        title_container = self._homes.get(self._title)
        if best_region is title_container and not best_region.has_class:
            regions = {best_region}
        elif best_region.has_class or is_paragraph:
            regions = {
                *regions,
                *(e for e in self._elements if _are_similar_siblings(e, best_region)),
            }
        protected = {
            *_ancestry(best_region),
            *(regions if best_region.has_class else ()),
        }
        link_heavy = self._with_descendants(
            lambda e: self._homes[e] is e
            and e not in protected
            and self._is_cluttered(e)
        )
        spans = [self._span(region) for region in regions if region not in link_heavy]
        start, stop = min(span.start for span in spans), max(
            span.stop for span in spans
        )
        if (
            title_container
            and not self._is_whole(title_container)
            and start <= title_container.end_line
        ):
            start = min(start, self._title.first_line)

        def is_article_line(index: int) -> bool:
            line = self._lines[index]
            if line.element is self._title:
                return index < stop
            is_article_prose = (
                _is_prose(line) and self._home(index).path == best_region.path
            )
            is_content = line.element not in link_heavy and (
                is_article_prose or line.link_share <= 0.5
            )
            return start <= index < stop and is_content

        return [
            self._lines[index] for index in self._eligible if is_article_line(index)
        ]

    def _eligible_lines(self) -> list[int]:
        """Return the indices of non-boilerplate lines, within the main content element if any."""
        main = next(
            (element for element in self._elements if element.tag == "main"), None
        )
        titles = [element for element in self._elements if element.tag == "h1"]
        title = next(
            filter(self._in_article.__contains__, titles),
            titles[-1] if titles else None,
        )
        char_offsets = np.cumsum([0, *(len(line.text) for line in self._lines)])
        title_ancestors = _ancestry(title)
        main_ancestors = _ancestry(main)

        def is_layout_wrapper(element: Element) -> bool:
            """Return whether an element wraps the main content or most of the page."""
            if element in main_ancestors or element.tag in ("body", "html"):
                return True
            span = self._span(element)
            has_most_text = (
                2 * (char_offsets[span.stop] - char_offsets[span.start])
                > char_offsets[-1]
            )
            wraps_page = (
                has_most_text
                and element in title_ancestors
                or len(span) == len(self._lines) > 2
            )
            return wraps_page and element.tag not in (
                "aside",
                "footer",
                "header",
                "nav",
            )

        boilerplate = self._with_descendants(
            lambda e: e.is_furniture and not is_layout_wrapper(e)
        )
        content_roots = [
            e
            for e in title_ancestors
            if e.tag in ("article", "main") and e not in boilerplate
        ]
        if content_roots:
            # Keep the title even if it is inside the article's own <header>.
            boilerplate.discard(title)
        candidate_indices = [
            i for i, line in enumerate(self._lines) if line.element not in boilerplate
        ]
        for root in filter(None, [*content_roots[:1], main]):
            indices_in_root = [
                index for index in candidate_indices if index in self._span(root)
            ]
            if any(
                self._lines[index].element is not title for index in indices_in_root
            ):
                return indices_in_root
        return candidate_indices

    def _title_among(self, elements: Iterable[Element]) -> Element | None:
        headings = (element for element in elements if element.tag in ("h1", "h2"))
        return min(
            headings, key=lambda e: (e not in self._in_article, e.tag), default=None
        )

    def _with_descendants(self, predicate: Callable[[Element], bool]) -> set[Element]:
        selected = set()
        for element in self._elements:
            if element.parent in selected or predicate(element):
                selected.add(element)
        return selected

    def _home(self, index: int) -> Element:
        return self._homes[self._lines[index].element]

    def _span(self, element: Element) -> range:
        return range(element.first_line, min(element.end_line, len(self._lines)))

    def _is_whole(self, element: Element) -> bool:
        return len(self._span(element)) == len(self._lines)

    def _is_cluttered(self, element: Element) -> bool:
        span = self._span(element)
        return bool(
            3 * (self._clutter[span.stop] - self._clutter[span.start]) >= len(span)
        )


def _is_prose(line: Line) -> bool:
    return line.element.tag == "p" or line.element.tag in HEADING_TAGS


def _is_link_boilerplate(line: Line) -> bool:
    return (
        line.link_share > 0
        and len(line.text) < _MAX_LINK_BOILERPLATE_CHARS
        and not _is_prose(line)
    )


def _are_similar_siblings(element: Element, other: Element) -> bool:
    return element.parent is other.parent and element.path == other.path


def _ancestry(element: Element | None) -> dict[Element, None]:
    """Return an element and its ancestors, innermost first, as an ordered set."""
    ancestors = {}
    while element:
        ancestors[element] = None
        element = element.parent
    return ancestors
