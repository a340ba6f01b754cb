"""Main text extraction from web pages, based on line-block text density.

Once markup is stripped, an article is a contiguous run of long lines, while boilerplate is short
lines separated by blank ones. Line lengths are summed over a sliding window. Main text is detected
where that sum reaches a threshold, and ends where it drops to zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.llm.corpus import sanitize_text
from legwork.llm.markup import extract_lines
from legwork.llm.workers import make_text_udf


def extract_main_text(
    pages: DataFrame, block_lines: int = 2, surge_chars: int = 120
) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text` (one block per line) and `n_chars`.

    Null, empty and boilerplate-only pages produce empty text. Unclosed and unmatched tags are
    tolerated. Rows are processed independently, without truncation or a shuffle, so duplicate rows
    and null ids or URLs are preserved. Other columns are ignored, and empty input returns no rows.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        texts = [
            main_text(html, block_lines, surge_chars) for html in htmls.to_pylist()
        ]
        return pa.array(texts, pa.string())

    text = make_text_udf(pages.sparkSession, extract_batch, "string")(
        sanitize_text("html")
    )
    extracted = pages.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str, block_lines: int = 2, surge_chars: int = 120) -> str:
    """Return the non-empty lines in the page's text-dense ranges, joined by newlines."""
    lines = _extract_candidate_lines(html)
    line_ranges = find_dense_line_ranges(
        np.array([len(line) for line in lines]), block_lines, surge_chars
    )
    return "\n".join(
        line for start, stop in line_ranges for line in lines[start:stop] if line
    )


def find_dense_line_ranges(
    lengths: np.ndarray, block_lines: int, surge_chars: int
) -> list[tuple[int, int]]:
    """Return the half-open `(start, stop)` line ranges that contain main text.

    A block is dense if it has at least `surge_chars` characters or, if none does, is the densest on
    the page. Each range extends back to the previous empty block, so it includes any headline and
    short introduction.
    """
    if not lengths.any():
        return []
    # Block b ends with line b.
    block_chars = np.convolve(lengths, np.ones(block_lines, np.int64))
    dense_blocks = np.flatnonzero(block_chars >= min(surge_chars, block_chars.max()))
    starts, stops = (
        np.flatnonzero(np.diff(block_chars > 0, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    is_dense = dense_blocks.searchsorted(starts) < dense_blocks.searchsorted(stops)
    return list(
        zip(starts[is_dense].tolist(), (stops[is_dense] - block_lines + 1).tolist())
    )


def _extract_candidate_lines(html: str) -> list[str]:
    """Return the non-blank article lines, if any, or else all lines with link-heavy ones blanked."""
    lines = extract_lines(html)
    article_lines = [line.text for line in lines if line.in_article]
    return article_lines or ["" if line.is_links else line.text for line in lines]
