"""Main-text extraction by maximum-scoring subsequence (Pasternack and Roth, 2009).

Words get positive scores and tags negative scores, depending on token kind and page zone. The content
is the contiguous region with the highest sum, found in one linear scan. Boilerplate words are neither
scored nor returned, so an advert in the middle of an article is excluded. The weights are learned
from labelled pages with an averaged structured perceptron.

Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
joined with newlines.

Edge cases: a null, empty or boilerplate-only page yields an empty string. Long or malformed pages are
parsed in full. The result depends only on each row's page, so ids, duplicate rows and other columns
have no effect. Ties are broken in favour of the first region.
"""

from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from nextbuy.llm.batches import apply_text_udf
from nextbuy.llm.extraction.markup import (
    BLOCKS,
    LAYOUT_BLOCKS,
    Element,
    find_article_elements,
    parse,
)
from nextbuy.sources.workspace import collect_at_most

MAX_LABELLED_PAGES = 2000

# There is one weight per combination of page zone and token kind.
(
    WORD,
    LINK_WORD,
    STRAY_WORD,
    INLINE_TAG,
    LINK_TAG,
    TEXT_TAG,
    STRAY_TAG,
    LAYOUT_TAG,
    FURNITURE_TAG,
) = KINDS = range(9)
WORD_KINDS = (WORD, LINK_WORD, STRAY_WORD)
UNMARKED, IN_ARTICLE, BESIDE_ARTICLE = ZONES = range(3)

_SIGNS = np.tile([1.0 if kind in WORD_KINDS else -1.0 for kind in KINDS], len(ZONES))
_EPOCHS = 40
_LEARNING_RATE = 0.2
_MAX_LOG_RATIO = 5


class Blocks(NamedTuple):
    """A page's lines. Row ``2i`` of ``counts`` counts the tokens before line ``i``, row ``2i + 1`` those in it."""

    lines: list[str]
    counts: np.ndarray


def main_text(page: Column, weights: np.ndarray) -> Column:
    """Extract the article from a column of HTML pages as plain text."""
    return apply_text_udf(partial(_extract_batch, weights), "string", page)


def learn_weights(
    labelled_pages: DataFrame, max_pages: int = MAX_LABELLED_PAGES
) -> np.ndarray:
    """Fit weights so that the highest-scoring region of each page's ``html`` matches its ``text``.

    The table must be small: more than ``max_pages`` rows raises an error. Pages that contain no line of their
    labelled text are skipped. Updates are multiplicative, so word weights stay positive and tag weights negative.
    """
    examples = []
    for page, text in sorted(
        collect_at_most(
            labelled_pages.select("html", "text").dropna(), max_pages, "labelled pages"
        )
    ):
        blocks = parse_blocks(page)
        target = set(text.split("\n"))
        label_scores = [
            score for line in blocks.lines for score in (0, 1 if line in target else -1)
        ]
        if 1 in label_scores:
            examples.append((blocks.counts, find_best_region(label_scores)))

    log_weights = np.zeros((len(ZONES), len(KINDS)))
    history = []
    # Start with a strong prior for explicitly marked articles; training can override it.
    log_weights[IN_ARTICLE, WORD_KINDS], log_weights[BESIDE_ARTICLE, WORD_KINDS] = (
        _MAX_LOG_RATIO,
        -_MAX_LOG_RATIO,
    )
    for _ in range(_EPOCHS):
        # Train with tag weights both halved and doubled to enforce a margin on both sides.
        for (counts, target), tag_scale in product(examples, (0.5, 2)):
            weights = np.where(_SIGNS > 0, 1, -tag_scale) * np.exp(log_weights.ravel())
            predicted = find_best_region((counts @ weights).tolist())
            gradient = weights * (
                counts[target].sum(axis=0) - counts[predicted].sum(axis=0)
            )
            if gradient.any():
                log_weights = _constrain_log_weights(
                    log_weights
                    + _LEARNING_RATE
                    * (gradient / np.abs(gradient).max()).reshape(log_weights.shape)
                )
        history.append(log_weights)
    return _SIGNS * np.exp(np.mean(history[_EPOCHS // 2 :], axis=0).ravel())


def _constrain_log_weights(log_weights: np.ndarray) -> np.ndarray:
    """Clip log weights to prevent divergence on non-separable pages. A plain unmarked word is fixed at weight 1."""
    log_weights = log_weights.clip(-_MAX_LOG_RATIO, _MAX_LOG_RATIO)
    log_weights[UNMARKED, WORD] = 0
    plain_log_weights = log_weights[:, [WORD]]
    log_weights[:, WORD_KINDS] = log_weights[:, WORD_KINDS].clip(
        plain_log_weights - 2, plain_log_weights
    )
    return log_weights


def find_best_region(scores: list[float]) -> slice:
    """Find the maximum-sum subarray that starts and ends at odd indices, using Kadane's algorithm."""
    best_region = slice(0, 0)
    best_sum = 0.0
    start = 1
    running_sum = 0.0
    for index in range(1, len(scores), 2):
        running_sum += scores[index - 1]
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += scores[index]
        if running_sum > best_sum:
            best_region = slice(start, index + 1)
            best_sum = running_sum
    return best_region


def parse_blocks(page: str) -> Blocks:
    """Split a page into lines at block tags, and count the tokens within and between lines."""
    tokens, elements = parse(page)
    zones = _assign_zones(elements)
    lines, rows, fragments = [], [], []
    gap_counts = [0] * len(_SIGNS)
    line_counts = [0] * len(_SIGNS)
    for element, text in [*tokens, (elements[0], None)]:
        zone_offset = zones[element] * len(KINDS)
        if text is not None:
            if not element.is_furniture:
                fragments.append(text)
                kind = (
                    STRAY_WORD
                    if element.is_stray
                    else LINK_WORD if element.is_link else WORD
                )
                line_counts[zone_offset + kind] += len(text.split())
        elif element.name not in BLOCKS:
            if not element.is_furniture:
                line_counts[
                    zone_offset + (LINK_TAG if element.name == "a" else INLINE_TAG)
                ] += 1
        elif not (element.is_furniture and element.parent.is_furniture):
            if line := " ".join("".join(fragments).split()):
                lines.append(line)
                rows += [gap_counts, line_counts]
                gap_counts = [0] * len(_SIGNS)
            fragments, line_counts = [], [0] * len(_SIGNS)
            gap_counts[
                zones[element.parent or element] * len(KINDS) + _classify_block(element)
            ] += 1
    return Blocks(lines, np.array(rows, np.float32).reshape(-1, len(_SIGNS)))


def _assign_zones(elements: list[Element]) -> dict[Element, int]:
    article_elements = find_article_elements(elements)
    zones = {elements[0]: BESIDE_ARTICLE if article_elements else UNMARKED}
    for element in elements[1:]:
        zones[element] = zones[element.parent]
        if element in article_elements:
            zones[element] = IN_ARTICLE if element.article_rank > 1 else UNMARKED
    return zones


def _classify_block(element: Element) -> int:
    if element.is_furniture or not element.n_words and element.name in LAYOUT_BLOCKS:
        return FURNITURE_TAG
    if element.name not in LAYOUT_BLOCKS or element.name == "table":
        return TEXT_TAG
    if element.holds_blocks:
        return LAYOUT_TAG
    return STRAY_TAG if element.is_stray else TEXT_TAG


def extract(page: str, weights: np.ndarray) -> str:
    """Extract the main text of a single page."""
    blocks = parse_blocks(page)
    region = find_best_region((blocks.counts @ weights).tolist())
    return "\n".join(blocks.lines[region.start // 2 : region.stop // 2])


def _extract_batch(weights: np.ndarray, pages: pa.Array) -> pa.Array:
    return pa.array([extract(page, weights) for page in pages.to_pylist()], pa.string())
