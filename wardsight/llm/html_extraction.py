"""Extract the main text of web pages using line-block text density.

With the markup stripped, an article is a dense run of lines surrounded by nearly empty ones. Density is the sum of
text lengths over a sliding window of lines. The main text starts where it rises sharply and ends where it drops to zero.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardsight.llm.batches import run_start_mask, with_computed_columns
from wardsight.llm.markup import MAIN_REGION, Line, extract_text_lines

# Weight of characters outside the region that the page's markup identifies as its main content.
_UNMARKED_WEIGHT = 0.1


@dataclass(frozen=True)
class LineBlockConfig:
    """Parameters for line-block text extraction.

    Attributes:
        window: number of lines per block. This many consecutive empty lines end a text segment.
        surge_chars: minimum character count of a dense block. The page's densest block always qualifies.
        surge_share: a segment is ignored if its dense text is less than this fraction of the largest segment's.
    """

    window: int = 3
    surge_chars: int = 120
    surge_share: float = 0.4

    def _profile(self, lines: list[Line]) -> tuple[np.ndarray, np.ndarray]:
        """Return the weighted length of every line in the stripped page, and the positions of ``lines`` in it.

        Container tags become empty lines. A marked content region has empty lines around it but none inside.
        """
        lengths, regions, gaps = np.array(
            [(line.prose, line.region, line.gap) for line in lines]
        ).T
        # Closing a container of several blocks is a stronger boundary than closing a single block's wrapper.
        has_sibling = (np.append(1, gaps[1:]) == 0) | (np.append(gaps[1:], 1) == 0)
        steps = 1 + np.minimum(
            gaps + ((gaps > 1) & (has_sibling | np.roll(has_sibling, 1))), self.window
        )

        longest_article = np.bincount(
            regions, lengths * (regions > MAIN_REGION)
        ).argmax()
        is_content = regions == (longest_article or MAIN_REGION)
        if lengths[is_content].any():
            steps = np.where(
                run_start_mask(is_content),
                1 + self.window,
                np.where(is_content, lengths > 0, steps),
            )
            lengths = np.where(is_content, lengths, _UNMARKED_WEIGHT * lengths)
        positions = np.cumsum(steps)
        return np.bincount(positions, lengths), positions

    def main_text(self, html: str) -> str:
        """Return the prose lines from the start of the first qualifying dense segment to the end of the last."""
        lines = extract_text_lines(html)
        if not any(line.prose for line in lines):
            return ""
        lengths, positions = self._profile(lines)
        # Block i ends at line i. Padding guarantees a zero-density block at the end of the page.
        density = np.convolve(np.append(lengths, 0), np.ones(self.window))
        is_dense = density >= min(density.max(), self.surge_chars)
        boundaries = np.flatnonzero(density == 0)
        segment_ids = np.cumsum(density == 0)
        segment_scores = np.bincount(segment_ids, density * is_dense)[segment_ids]
        peaks = np.flatnonzero(
            is_dense & (segment_scores >= self.surge_share * segment_scores.max())
        )
        start = boundaries[boundaries < peaks[0]].max(initial=-1)
        end = boundaries[boundaries > peaks[-1]].min()
        return "\n".join(
            line.text
            for line, position in zip(lines, positions)
            if start < position < end and line.prose
        )


def extract_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add a ``text`` column with the main content of each page's ``html``, one block element per line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed.
    The text is empty if the HTML is null or contains no prose. Pages are processed independently and never truncated,
    so duplicate rows are preserved and no shuffle is needed. An existing ``text`` column is replaced; all other
    columns are unchanged.
    """

    def extract_batch(html_batch: pa.Array) -> dict:
        raw_pages = html_batch.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return {
            "text": [
                config.main_text(raw_page.decode("utf-8-sig", "replace"))
                for raw_page in raw_pages
            ]
        }

    return with_computed_columns(pages, "html", extract_batch, "text string")
