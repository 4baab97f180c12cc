"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model predicts the log-odds that each node contains main text. Independent predictions can be
inconsistent: a paragraph selected inside a rejected comment section, or an article selected without
any of its children. Decoding finds the most probable selection consistent with the hierarchy.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.llm.boosting import BoostedTrees
from nightaudit.llm.dom import Forest
from nightaudit.llm.frames import with_measures
from nightaudit.llm.layouts import generate_labelled_pages

BLOCK_SEPARATOR = "\n\n"


def decode_hierarchy(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the most probable consistent set of nodes.

    Selecting a node requires selecting its parent and, unless it is a leaf, at least one child.
    """
    gain = log_odds.astype(float)
    positive_sum = np.zeros(len(forest))
    best_child_gain = np.full(len(forest), -np.inf)
    for level in [*reversed(forest.levels), forest.roots]:
        inner = level[np.isfinite(best_child_gain[level])]
        gain[inner] += np.where(
            positive_sum[inner] > 0, positive_sum[inner], best_child_gain[inner]
        )
        children = level[forest.depth[level] > 0]
        np.add.at(positive_sum, forest.parent[children], np.maximum(gain[children], 0))
        np.maximum.at(best_child_gain, forest.parent[children], gain[children])
    mask = gain > 0
    for level in forest.levels:
        parent = forest.parent[level]
        mask[level] = mask[parent] & (
            mask[level] | (gain[level] == best_child_gain[parent])
        )
    return mask


@dataclass(frozen=True)
class Extractor:
    trees: BoostedTrees

    @classmethod
    def from_examples(cls, examples: Iterable[tuple[str, str]]) -> Extractor:
        """Train on ``(html, main_text)`` pairs, with text in the block format of :meth:`extract`."""
        pages, texts = zip(*examples)
        forest = Forest(pages)
        blocks = dict(
            zip(forest.roots, (set(text.split(BLOCK_SEPARATOR)) for text in texts))
        )
        is_main = np.array(
            [text in blocks[root] for text, root in zip(forest.texts, forest.root)]
        )
        return cls(BoostedTrees.fit(forest.features(), forest.below(is_main) > 0))

    def texts(self, pages: list[str | None]) -> list[str]:
        forest = Forest(pages)
        is_main = decode_hierarchy(forest, self.trees.log_odds(forest.features()))
        leaves = np.flatnonzero(is_main & (forest.chars > 0))
        return [
            BLOCK_SEPARATOR.join(forest.texts[leaf] for leaf in page_leaves.tolist())
            for page_leaves in np.split(
                leaves, np.searchsorted(leaves, forest.roots[1:])
            )
        ]

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add a ``text`` column with the main text of each row's full ``html``, without a shuffle.

        Blocks appear in page order, separated by a blank line. A single ``<br>`` becomes a space,
        and two end a block. Null HTML and pages without main text produce an empty string.
        """
        return with_measures(
            pages,
            "html",
            lambda html: {"text": self.texts(html.to_pylist())},
            "text string",
        )


@cache
def default_extractor(pages: int = 2_000) -> Extractor:
    """Return an extractor for common layouts. Training takes a few seconds, once per process."""
    return Extractor.from_examples(generate_labelled_pages(pages))


def fit(train_df: DataFrame, max_pages: int = 2_000) -> Extractor:
    """Train an extractor on up to ``max_pages`` rows of ``html`` and ``text``, sampled by hash.

    Rows with a null in either column are ignored. Returns the default extractor if none remain.
    """
    examples = (
        train_df.select("html", "text")
        .dropna()
        .orderBy(F.xxhash64("html"))
        .take(max_pages)
    )
    return Extractor.from_examples(examples) if examples else default_extractor()
