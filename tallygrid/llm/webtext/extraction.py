"""Train the block classifier and apply it to a DataFrame of web pages."""

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.batches import Columns, map_column, text_or_empty
from tallygrid.llm.sampling import bounded_sample
from tallygrid.llm.webtext.blocks import flatten
from tallygrid.llm.webtext.examples import MAIN_WORD, generate_example_pages
from tallygrid.llm.webtext.features import FEATURES, compute_block_features
from tallygrid.llm.webtext.tree import Tree, fit_tree, predict

_MAX_DEPTH = 7
_MIN_LEAF = 8


def extract_main_text(pages_df: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Map each ``page_id, url, html`` row to ``page_id, url, text, n_chars`` without a shuffle.

    ``text`` contains the blocks classified as main text, including the headline, in document order
    and separated by blank lines. Character references are decoded, and whitespace within a block is
    collapsed. Null or empty pages, and pages with no main text, produce an empty string. Duplicate
    rows and null IDs and URLs are preserved, and empty input gives an empty result.
    """
    tree = default_tree() if tree is None else tree

    def extract_chunk(chunk: pa.Array) -> Columns:
        texts = [extract_page_text(html, tree) for html in chunk.to_pylist()]
        return texts, list(map(len, texts))

    html_df = pages_df.select("page_id", "url", text_or_empty("html"))
    return map_column(html_df, "html", extract_chunk, "text STRING, n_chars LONG")


def extract_page_text(html: str, tree: Tree) -> str:
    """Extract the main text from a single page."""
    return "\n\n".join(
        text for text, row in _featurize_html(html) if predict(tree, row)
    )


def extract_page_blocks(pages_df: DataFrame) -> DataFrame:
    """Return ``page_id, block, text, features`` per block, to label for :func:`train_tree`."""
    featurized_df = map_column(
        pages_df.select("page_id", text_or_empty("html")),
        "html",
        lambda chunk: [[_featurize_html(html) for html in chunk.to_pylist()]],
        "blocks ARRAY<STRUCT<text: STRING, features: ARRAY<DOUBLE>>>",
    )
    exploded_df = featurized_df.select(
        "page_id", F.posexplode("blocks").alias("block", "content")
    )
    return exploded_df.select("page_id", "block", "content.*")


def train_tree(blocks_df: DataFrame, max_rows: int = 100_000) -> Tree:
    """Fit a decision tree on at most ``max_rows`` labelled blocks.

    ``blocks_df`` is the output of :func:`extract_page_blocks` plus a boolean ``is_main`` column.
    """
    labelled_df = blocks_df.filter("is_main IS NOT NULL")
    sample_df = bounded_sample(labelled_df, F.struct("page_id", "block"), max_rows)
    return _fit_labelled_blocks(sample_df.select("features", "is_main").collect())


@cache
def default_tree() -> Tree:
    """Return the decision tree trained on the built-in example pages."""
    blocks = (
        block for page in generate_example_pages() for block in _featurize_html(page)
    )
    return _fit_labelled_blocks(
        [(row, text.startswith(MAIN_WORD)) for text, row in blocks]
    )


def _featurize_html(html: str) -> list[tuple[str, list[float]]]:
    blocks, elements = flatten(html)
    return list(
        zip(
            (block.text for block in blocks),
            compute_block_features(blocks, elements).tolist(),
        )
    )


def _fit_labelled_blocks(samples: list[tuple[list[float], bool]]) -> Tree:
    features = np.array([row for row, _ in samples]).reshape(-1, len(FEATURES))
    return fit_tree(
        features, np.array([label for _, label in samples], bool), _MAX_DEPTH, _MIN_LEAF
    )
