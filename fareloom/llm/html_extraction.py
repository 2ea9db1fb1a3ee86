"""Main text extraction for web pages.

Gradient-boosted trees predict the log odds that each DOM node's subtree contains article text.
Classifying nodes independently could keep a paragraph inside a dropped sidebar, so each page is
decoded jointly to find the most likely selection that includes every ancestor of a selected node.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.llm.batches import map_texts
from fareloom.llm.boosting import BoostedTrees
from fareloom.llm.columns import bounded_sample, text_or_empty, with_struct_column
from fareloom.llm.html_dom import ARTICLE, TITLE, Forest, parse_pages
from fareloom.llm.html_features import node_features, is_boilerplate
from fareloom.llm.html_layouts import ARTICLE_LETTER, generate_example_layouts

MAX_TRAINING_PAGES = 200
MAX_TRAINING_PAGE_BYTES = 250_000
EXAMPLE_LAYOUTS = 1200
MIN_ARTICLE_FRACTION = 0.8


def decode_tree(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximises total log odds while including every ancestor of a selected node."""
    gains = log_odds.tolist()
    parents = forest.parent.tolist()
    for node in reversed(range(len(gains))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    return forest.path_count(np.array(gains) <= 0) == 0


@dataclass(frozen=True)
class TextExtractor:
    trees: BoostedTrees

    def main_texts(self, pages: Sequence[bytes], separator: str = " ") -> list[str]:
        forest = parse_pages(page.decode(errors="replace") for page in pages)
        text_mask = decode_tree(forest, self.trees.log_odds(node_features(forest))) & (
            forest.chars > 0
        )
        page_spans = zip(forest.roots, forest.end[forest.roots])
        return [
            separator.join(compress(forest.texts[root:end], text_mask[root:end]))
            for root, end in page_spans
        ]

    def extract(
        self, pages: DataFrame, html_column: str = "html", separator: str = " "
    ) -> DataFrame:
        """Add each page's article as a ``text`` column, replacing any existing column of that name.

        Selected blocks are joined with ``separator`` in document order. Pages are never truncated, and
        each row is processed independently, including duplicates. Null or empty pages and pages without
        an article produce an empty string. A subtree is dropped if keeping and dropping it are equally
        likely. Empty input returns an empty DataFrame.
        """
        text = map_texts(
            lambda: lambda batch: self.main_texts(batch, separator),
            "string",
            html_column,
        )
        return with_struct_column(pages, "text", text)


def _build_training_examples(
    forest: Forest, in_article: np.ndarray, node_mask: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Return node features plus a final label column indicating whether the subtree contains article text."""
    labels = forest.subtree_sum(in_article & (forest.chars > 0)) > 0
    return np.column_stack([node_features(forest), labels])[node_mask]


def _layout_examples(count: int) -> np.ndarray:
    forest = parse_pages(generate_example_layouts(count))
    return _build_training_examples(
        forest, np.array([ARTICLE_LETTER in text for text in forest.texts])
    )


def _weakly_labelled_examples(pages: Sequence[str]) -> np.ndarray:
    """Build examples from pages with a single ``article`` element that contains a title and most of the prose."""
    forest = parse_pages(pages)
    is_content = ~is_boilerplate(forest)
    in_article = is_content & (forest.path_count(forest.has(ARTICLE)) > 0)
    prose_chars = (forest.chars - forest.link_chars) * is_content

    def sum_per_page(values: np.ndarray) -> np.ndarray:
        return forest.subtree_sum(values)[forest.roots]

    is_reliable = (sum_per_page(forest.has(ARTICLE) & is_content) == 1) & (
        sum_per_page(forest.has(TITLE) & in_article) > 0
    )
    is_reliable &= sum_per_page(
        prose_chars * in_article
    ) >= MIN_ARTICLE_FRACTION * sum_per_page(prose_chars)
    return _build_training_examples(forest, in_article, is_reliable[forest.page])


def _labelled_examples(pages: Sequence[str], articles: Sequence[str]) -> np.ndarray:
    forest = parse_pages(pages)
    padded_articles = [f" {' '.join(article.split())} " for article in articles]
    return _build_training_examples(
        forest,
        np.array(
            [
                f" {text} " in padded_articles[page]
                for text, page in zip(forest.texts, forest.page)
            ]
        ),
    )


def train_text_extractor(
    pages: DataFrame,
    html_column: str = "html",
    article_column: str | None = None,
    max_training_pages: int = MAX_TRAINING_PAGES,
    max_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
    layouts: int = EXAMPLE_LAYOUTS,
) -> TextExtractor:
    """Train an extractor on ``layouts`` synthetic pages and a bounded sample of the input pages.

    Up to ``max_training_pages`` distinct pages are sampled by hash, and those within ``max_page_bytes``
    are collected to the driver. If ``article_column`` is set, it provides the ground-truth text, and rows
    where it is null are skipped. Otherwise, weak labels are derived from the pages' ``article`` elements.
    If no page is usable, the model is trained on the synthetic layouts only.
    """
    article = F.col(article_column) if article_column else F.lit("")
    candidates = pages.select(
        text_or_empty(html_column).alias("html"), article.alias("article")
    )
    sample = bounded_sample(
        candidates.filter(F.col("article").isNotNull()), max_training_pages
    )
    rows = sample.filter(
        F.octet_length("html") + F.octet_length("article") <= max_page_bytes
    ).collect()
    examples = [_layout_examples(layouts)]
    if rows:
        html_pages, articles = zip(*sorted(rows))
        examples.append(
            _labelled_examples(html_pages, articles)
            if article_column
            else _weakly_labelled_examples(html_pages)
        )
    training_data = np.concatenate(examples)
    return TextExtractor(BoostedTrees.fit(training_data[:, :-1], training_data[:, -1]))
