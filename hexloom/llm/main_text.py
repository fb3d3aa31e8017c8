"""Main text extraction from web pages using shallow text features (Kohlschütter et al., 2010).

A page is flattened into blocks, and a decision tree classifies each as content or boilerplate using the features
in :mod:`hexloom.llm.block_features`. Some features are relative to the article's opening block, which a
second, small tree predicts first. Both trees are trained on the same labelled pages, with no hand-written rules.
Pages are processed independently, so no shuffle is needed.
"""

from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from hexloom.llm.block_features import (
    BLOCK_FEATURES,
    ARTICLE_START_FEATURES,
    PageFeatures,
)
from hexloom.llm.decision_tree import Tree, predict_probabilities, fit_tree
from hexloom.llm.tasks import (
    Batches,
    Columns,
    flatten_lists,
    list_array,
    map_batches,
    strings,
)

MAX_TRAINING_BLOCKS = 200_000


class BlockClassifier(NamedTuple):
    """A pair of decision trees: ``opening`` finds the article's opening block, and ``main`` classifies each block."""

    opening: Tree
    main: Tree


def _predict_opening_block(page: PageFeatures, opening: Tree) -> int:
    """Return the index of the most likely opening block, choosing the first on ties."""
    probabilities = predict_probabilities(
        opening, ARTICLE_START_FEATURES, page.opening_features()
    )
    return probabilities.index(max(probabilities))


def extract_page_text(html: str, tree: BlockClassifier) -> str:
    """Return the blocks of a page that are classified as main text, joined by single spaces."""
    if not (page := PageFeatures(html)).blocks:
        return ""
    probabilities = predict_probabilities(
        tree.main,
        BLOCK_FEATURES,
        page.block_features(_predict_opening_block(page, tree.opening)),
    )
    return " ".join(
        block.text
        for block, probability in zip(page.blocks, probabilities)
        if probability >= 0.5
    )


def _build_page_examples(
    html: str, main_blocks: set[str], opening: Tree | None
) -> tuple[list[tuple], list[bool]]:
    """Build a page's features and labels for the opening tree, or for the main tree if ``opening`` is given."""
    page = PageFeatures(html)
    is_main = [block.text in main_blocks for block in page.blocks]
    true_start = is_main.index(True) if any(is_main) else None
    if opening is None or not page.blocks:
        return page.opening_features(), [
            index == true_start for index in range(len(is_main))
        ]
    # Fall back to the labelled opening if the predicted one is boilerplate. Otherwise the main tree
    # would learn to reject blocks near an opening.
    predicted_start = _predict_opening_block(page, opening)
    return (
        page.block_features(
            predicted_start
            if is_main[predicted_start] or true_start is None
            else true_start
        ),
        is_main,
    )


def _list_examples(batches: Batches, opening: Tree | None) -> Columns:
    for batch in batches:
        pages = zip(strings(batch["html"]), map(set, batch["main_blocks"].to_pylist()))
        features, labels = (
            list(chain(*page_values))
            for page_values in zip(
                *(_build_page_examples(*page, opening) for page in pages)
            )
        )
        if labels:
            matrix = np.array(features, dtype=np.float32)
            yield list_array(
                matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
            ), labels


def _extract(batches: Batches, tree: BlockClassifier) -> Columns:
    for batch in batches:
        yield *batch.drop_columns(["html"]).columns, [
            extract_page_text(html, tree) for html in strings(batch["html"])
        ]


def train_block_classifier(
    labelled_df: DataFrame,
    max_blocks: int = MAX_TRAINING_BLOCKS,
    max_depth: int = 28,
    min_gain: float = 4.0,
) -> BlockClassifier:
    """Train both trees on pages (``html``) whose ``main_blocks`` list the texts of the blocks to keep.

    At most ``max_blocks`` blocks per tree are sampled by hash and collected. With no examples, all text is kept.
    """
    pages_df = labelled_df.filter("main_blocks IS NOT NULL").select(
        "html", "main_blocks"
    )

    def train_tree(feature_names: tuple[str, ...], opening: Tree | None) -> Tree:
        examples_df = map_batches(
            pages_df, _list_examples, "features array<float>, label boolean", opening
        )
        table = (
            examples_df.orderBy(xxhash64("features", "label"))
            .limit(max_blocks)
            .toArrow()
        )
        columns = (
            flatten_lists(table["features"].combine_chunks())[0]
            .reshape(-1, len(feature_names))
            .T.copy()
        )
        features = dict(zip(feature_names, columns))
        labels = table["label"].to_numpy()
        # Upweight opening blocks because they are rare, and long blocks because misclassifying them costs more.
        weights = 1 + (
            4 * labels if opening is None else np.minimum(features["words"] // 15, 5)
        )
        return fit_tree(features, labels, max_depth, min_gain, weights)

    opening = train_tree(ARTICLE_START_FEATURES, None)
    return BlockClassifier(opening, train_tree(BLOCK_FEATURES, opening))


def extract_main_text(pages_df: DataFrame, tree: BlockClassifier) -> DataFrame:
    """Replace each row's ``html`` with ``text``: its main text blocks, in order, joined by single spaces.

    Character references are decoded, and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages give an empty string. Long pages are parsed in full, in linear time, and truncated
    markup is closed at the end of the page. Duplicate rows are preserved, and empty input gives empty output.
    An existing ``text`` column is replaced; other columns pass through unchanged, including nulls.
    """
    input_df = pages_df.drop("text")
    return map_batches(
        input_df,
        _extract,
        StructType(list(input_df.drop("html").schema)).add("text", "string"),
        tree,
    )
