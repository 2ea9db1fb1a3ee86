"""DOM node features for the extraction model: densities, attribute cues, depth, sibling statistics and position."""

import numpy as np

from fareloom.llm.html_dom import (
    ARTICLE,
    COMMENTS,
    CONTENT,
    CONTROL,
    CUES,
    FURNITURE,
    HEADER,
    HEADING,
    LIST,
    PARAGRAPH,
    TITLE,
    Forest,
)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def is_boilerplate(forest: Forest) -> np.ndarray:
    """Return a mask of the elements flagged ``FURNITURE`` or ``COMMENTS`` and their descendants.

    Flags on page wrappers are ignored, even on a form or an element with a class like ``has-sidebar``.
    A wrapper contains a title and over a third of the page's text. On a page without a title, it is a
    ``FURNITURE`` element that contains over half of the text and another ``FURNITURE`` element.
    """
    root = forest.roots[forest.page]
    has_boilerplate_cue = forest.has(FURNITURE | COMMENTS)
    chars = forest.subtree_sum(forest.chars)
    title_counts = forest.subtree_sum(forest.has(TITLE))
    is_untitled_wrapper = (
        forest.has(FURNITURE)
        & (forest.subtree_sum(forest.has(FURNITURE)) > 1)
        & (2 * chars > chars[root])
    )
    is_wrapper = np.where(
        title_counts[root] > 0,
        (title_counts > 0) & (3 * chars > chars[root]),
        is_untitled_wrapper,
    )
    return forest.path_count(has_boilerplate_cue & ~is_wrapper) > 0


def _argmax_per_page(forest: Forest, scores: np.ndarray) -> np.ndarray:
    """For each node, return the index of the node with the highest integer score on its page (first on ties)."""
    num_nodes = len(scores)
    max_keys = np.maximum.reduceat(
        scores.astype(np.int64) * num_nodes + (num_nodes - 1 - forest.nodes),
        forest.roots,
    )
    return (num_nodes - 1 - max_keys % num_nodes)[forest.page]


def _anchor_distance_features(
    forest: Forest, depth: np.ndarray, anchor: np.ndarray
) -> list[np.ndarray]:
    """Return the distances from each node and its anchor to their lowest common ancestor, and their relative order."""
    lca_depth = forest.path_count((forest.nodes <= anchor) & (anchor < forest.end))
    return [
        depth - lca_depth,
        depth[anchor] - lca_depth,
        np.sign(forest.nodes - anchor),
    ]


def _sibling_statistics(forest: Forest, chars: np.ndarray) -> list[np.ndarray]:
    parent = forest.parent
    sibling_counts = np.bincount(parent, minlength=len(parent))[parent]
    _, tag_group, group_sizes = np.unique(
        parent * (forest.tag.max() + 1) + forest.tag,
        return_inverse=True,
        return_counts=True,
    )
    char_offsets = np.cumsum(forest.chars) - forest.chars
    return [
        np.log1p(sibling_counts),
        group_sizes[tag_group] / sibling_counts,
        _safe_ratio(np.bincount(tag_group, chars)[tag_group], chars[parent]),
        _safe_ratio(chars, chars[parent]),
        _safe_ratio(char_offsets - char_offsets[parent], chars[parent]),
    ]


def node_features(forest: Forest) -> np.ndarray:
    """Return a feature matrix with one row per node. Features are independent of other pages and of language."""
    parent = forest.parent
    root = forest.roots[forest.page]
    subtree_sum = forest.subtree_sum
    is_text = forest.chars > 0
    block = np.where(is_text, parent, forest.nodes)
    depth = forest.path_count(np.ones(len(parent), bool))
    chars = subtree_sum(forest.chars)
    text_node_counts = subtree_sum(is_text)
    in_boilerplate = is_boilerplate(forest)
    prose_chars = (forest.chars - forest.link_chars) * ~in_boilerplate
    punctuation_counts = np.array(
        [text.count(".") + text.count(",") for text in forest.texts]
    )

    # The main container is the element with the most prose in its direct child paragraphs. Use the last title
    # before the end of that container, falling back to the first title after it.
    is_paragraph = forest.has(PARAGRAPH | TITLE | HEADING | LIST) | (
        text_node_counts == 1
    )
    container = np.where(is_paragraph[block], parent[block], block)
    direct_prose_chars = np.bincount(container, prose_chars, len(parent))
    main_container = _argmax_per_page(forest, direct_prose_chars)
    title_priority = np.where(
        forest.nodes < forest.end[main_container], forest.nodes + 1, 1
    )
    title = _argmax_per_page(
        forest, title_priority * (forest.has(TITLE) & ~in_boilerplate)
    )

    densities = [
        np.log1p(chars),
        np.log1p(_safe_ratio(chars, text_node_counts)),
        np.log1p(_safe_ratio(chars, subtree_sum(forest.inline_tags + ~is_text))),
        _safe_ratio(subtree_sum(forest.link_chars), chars),
        _safe_ratio(subtree_sum(prose_chars), subtree_sum(prose_chars)[root]),
        subtree_sum(forest.has(CONTROL)) > 0,
    ]
    sibling_stats = _sibling_statistics(forest, chars)
    region_masks = [
        in_boilerplate,
        *(forest.path_count(forest.has(cue)) > 0 for cue in (ARTICLE, CONTENT, HEADER)),
    ]
    region_fractions = [
        _safe_ratio(subtree_sum(forest.chars * mask), chars) for mask in region_masks
    ]
    features = [
        is_text,
        depth,
        _safe_ratio(subtree_sum(punctuation_counts), chars),
        _safe_ratio(direct_prose_chars[container], direct_prose_chars[main_container]),
        title != root,
        *(mask[title] for mask in region_masks[1:]),
        _safe_ratio(subtree_sum(prose_chars), subtree_sum(prose_chars)[root])[
            parent[title]
        ],
        *densities,
        *(density[parent[block]] for density in densities),
        *(statistic[block] for statistic in sibling_stats),
        *(statistic[parent[block]] for statistic in sibling_stats),
        *(forest.has(cue)[block] for cue in CUES),
        *region_fractions,
        *(
            _safe_ratio(subtree_sum(prose_chars * mask), subtree_sum(prose_chars))[root]
            for mask in region_masks[1:3]
        ),
        *_anchor_distance_features(forest, depth, main_container),
        *_anchor_distance_features(forest, depth, title),
    ]
    return np.array(features, np.float32).T
