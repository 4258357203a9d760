"""Main text extraction from web pages, using boosted trees over DOM nodes and hierarchical decoding.

The model predicts the log odds that each node's subtree contains article text. Decoding then finds the most
likely set of nodes, subject to the constraint that a node is kept only if its parent is.
"""

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import make_text_udf
from tickloom.llm.boosting import BoostedTrees, fit_boosted_trees
from tickloom.llm.page_examples import MARKER, generate_synthetic_pages
from tickloom.llm.page_tree import (
    COMMENT_HINT,
    FORM,
    LANDMARK,
    MARGIN,
    MARGIN_HINT,
    TEXT,
    PageForest,
)
from tickloom.llm.sampling import bounded_sample


def with_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add `text`: the article extracted from the full `html`, without menus, sidebars, notices, ads, forms or comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in page order with
    a blank line. Null, empty or textless pages produce an empty string; malformed HTML is parsed as far as possible.
    Each result depends only on the row's `html`, so duplicate pages get the same text. Empty input returns an empty
    DataFrame. An existing `text` column is replaced and all others are preserved.
    """
    return pages.withColumn(
        "text",
        make_text_udf(lambda html: extract_main_texts(html, model), "string")("html"),
    )


def extract_main_texts(pages: pa.Array, model: BoostedTrees) -> pa.Array:
    forest = PageForest(pages.to_pylist())
    has_text = forest.below(forest.characters()) > 0
    logits = np.zeros(len(has_text))
    logits[has_text] = model.logits(forest.features()[has_text])
    keep_mask = decode(forest.parent, logits)
    return pa.array(
        ["\n\n".join(blocks) for blocks in _extract_text_blocks(forest, keep_mask)],
        pa.string(),
    )


def decode(parents: np.ndarray, logits: np.ndarray) -> np.ndarray:
    """Return the node mask that maximises the sum of `logits` while including the parent of every selected node.

    Parents must precede their children, and a root is its own parent. Ties are resolved by keeping the node.
    """
    gains = logits.tolist()
    parent_ids = parents.tolist()
    for node in reversed(range(len(gains))):
        if gains[node] > 0 and parent_ids[node] != node:
            gains[parent_ids[node]] += gains[node]
    keep_mask = [gain >= 0 for gain in gains]
    for node, parent in enumerate(parent_ids):
        keep_mask[node] &= keep_mask[parent]
    return np.array(keep_mask, bool)


def fit_main_text_model(
    pages: DataFrame,
    sample_size: int = 100,
    n_synthetic: int = 500,
    max_bytes: int = 200_000,
) -> BoostedTrees:
    """Fit the model without manual labels, on at most `sample_size` pages of up to `max_bytes` each.

    Sampled pages that mark their article with a semantic tag provide weak labels for the corpus's own layouts. Their
    articles are also embedded in `n_synthetic` synthetic layouts, to cover pages with less informative markup.
    """
    sampled = bounded_sample(
        pages.select("html"), sample_size, F.octet_length("html") <= max_bytes
    )
    forest = PageForest(
        ["", *(html for (html,) in sampled.select(F.make_valid_utf8("html")).collect())]
    )
    is_boilerplate = np.isin(forest.group, (MARGIN, FORM)) | (
        forest.hints & (COMMENT_HINT | MARGIN_HINT) > 0
    )
    in_article = (forest.above(forest.group == LANDMARK) > 0) & (
        forest.above(is_boilerplate) == 0
    )

    synthetic = PageForest(
        generate_synthetic_pages(_extract_text_blocks(forest, in_article), n_synthetic)
    )
    has_marker = np.array([MARKER in text for text in synthetic.texts])
    features, labels = zip(
        _build_training_examples(forest, in_article),
        _build_training_examples(synthetic, has_marker),
    )
    return fit_boosted_trees(np.concatenate(features), np.concatenate(labels))


def _build_training_examples(
    forest: PageForest, in_article: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels for nodes that contain text, using only pages with known article text."""
    char_counts = forest.characters()
    labels = forest.below(char_counts * in_article) > 0
    train_mask = (forest.below(char_counts) > 0) & labels[forest.roots][forest.page]
    return forest.features()[train_mask], labels[train_mask]


def _extract_text_blocks(forest: PageForest, keep_mask: np.ndarray) -> list[list[str]]:
    """Return each page's text blocks, built from the text nodes selected by `keep_mask`."""
    text_nodes = np.flatnonzero(keep_mask & (forest.group == TEXT))
    blocks = [[] for _ in forest.roots]
    keyed_nodes = zip(
        forest.page[text_nodes].tolist(),
        forest.block[text_nodes].tolist(),
        text_nodes.tolist(),
    )
    for (page, _), block_nodes in groupby(keyed_nodes, key=lambda entry: entry[:2]):
        if text := " ".join(
            "".join(forest.texts[node] for _, _, node in block_nodes).split()
        ):
            blocks[page].append(text)
    return blocks
