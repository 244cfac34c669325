"""Tests for text extraction. The synthetic page layouts are not in the tree's training set."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallygrid.llm.queries import page_texts
from tallygrid.llm.webtext.blocks import flatten
from tallygrid.llm.webtext.extraction import (
    default_tree,
    extract_main_text,
    extract_page_text,
    extract_page_blocks,
    train_tree,
)
from tallygrid.llm.webtext.features import FEATURES, compute_block_features
from tallygrid.llm.webtext.tree import format_tree
from tests.helpers import get_executed_plan, collect_sorted_rows
from tests.llm.samples import generate_prose

SCHEMA = "page_id LONG, url STRING, html STRING"
HTML_FRAGMENTS = [*"<>/!&#;=\"' [a1\0", "<p>", "</p>", "<td>", "<h1>", "<svg>", "<br>"]
PARAGRAPHS = [
    generate_prose(1, 39),
    "Yes.",
    generate_prose(2, 30),
    generate_prose(3, 8),
]
PAGE_PARTS = {
    "title": "<h1>A title</h1>",
    "story": "".join(f"<p>{text}</p>" for text in PARAGRAPHS),
    "unclosed": "".join(f"<p><b>{text}" for text in PARAGRAPHS),
    "boxes": "".join(f"<div class=q7>{text}</div>" for text in PARAGRAPHS),
    "sections": "".join(f"<div><div><p>{text}</p></div></div>" for text in PARAGRAPHS),
    "breaks": "<br>\n<br/>".join(PARAGRAPHS),
    "menu": "<ul><li><a href=/>Home<li><a href=/>World news<li><a href=/>About us</a></ul>",
    "short": "All rights reserved by the owner.",
    "long": generate_prose(4, 35),
}
LAYOUTS = [
    "<header>{menu}</header><article>{title}{story}<section class=comments><article><p>{long}</p>"
    "</article><p>{long}</p><p>{long}</p></section></article><aside>{long}</aside>",
    "<body class=has-sidebar><form><div class=with-sidebar>{menu}<div class='post tags'>{title}"
    "{unclosed}</div><div id=sideBar>{long}</div></div></form>",
    "<div role=dialog>{long}</div><div role=main>{title}<div class=advert>{long}</div>{boxes}"
    "<form>{short}<input></form></div><div>{short}</div>",
    "<div class=a1>{menu}</div><div class=b2>{title}{story}</div><div class=c3>"
    "<div><a href=/>Kim</a><p>{long}</p></div><div><a href=/>Alex</a><p>{long}</p></div></div>"
    "<div class=d4>{short}</div>",
    "<div class=a1>{short}</div>{menu}<div class=b2>{title}{boxes}</div><div>{short}</div>",
    "<div><div>{menu}</div><div>{title}{sections}</div><div><p>{short}</p>{menu}</div></div>",
    "<table><tr><td>{menu}<td>{title}{breaks}<tr><td>{short}</table>",
    "<main>{title}{story}</main><aside><article><p>{long}</p></article></aside>",
    "<div>{title}{story}</div><article><h2><a href=/>Next</a></h2><p>{short}</p></article>",
    "<div><h1>The site</h1>{menu}</div><article>{title}{story}</article>",
    "<div class=layout-sidebar><article><h2>A title</h2>{story}</article></div><p>{short}",
    "<article><header>{title}<p>{short}</p></header>{story}<p hidden>{long}</p>"
    "<div style='display: none'>{long}</div><noscript>{short}</noscript>{menu}</article>",
]


@pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_unseen_layouts(layout):
    text = extract_page_text(layout.format(**PAGE_PARTS), default_tree())
    assert text.split("\n\n") == ["A title", *PARAGRAPHS]


def test_decodes_html_entities_once_and_strips_markup():
    page = """<title>no</title><article><p> a&amp;lt; &#233;&#x41;&nbsp;&copy;\n\tb<i>c</i>d<br>e
        <script>"</p>no"</script><!-- <p>no --><style>no{}</style>1 < 2<![bogus]><img alt="no>">"""
    assert extract_page_text(page, default_tree()) == "a&lt; éA © bcd e 1 < 2"


def test_block_features_include_adjacent_blocks():
    page = "<div><a href=/>ab cd</a></div><p>one <a href=/>two</a></p><div>x y z</div>"
    middle_features = dict(zip(FEATURES, compute_block_features(*flatten(page))[1]))
    names = [
        f"{prefix}{name}"
        for prefix in ("previous_", "", "next_")
        for name in FEATURES[:2]
    ]
    assert [middle_features[name] for name in names] == [2, 1, 2, 0.5, 3, 0]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_non_empty_whitespace_normalised_blocks(fragments):
    text = extract_page_text("".join(fragments), tree=True)
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_edge_case_pages_each_produce_one_row(spark):
    nested_page = "<article>" + "<div><b>" * 20_000 + "deep &#" + "9" * 5_000 + ";"
    long_page = "<article>" + "<p>a paragraph" * 20_000
    rows = [
        (None, None, None),
        (1, "u", ""),
        (1, "u", ""),
        (2, "u", nested_page),
        (3, "u", long_page),
    ]
    pages_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'extra' AS text", "0 AS n_chars"
    )
    texts = [
        "",
        "",
        "",
        "deep \N{REPLACEMENT CHARACTER}",
        "\n\n".join(["a paragraph"] * 20_000),
    ]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    assert collect_sorted_rows(extract_main_text(pages_df)) == expected
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_trains_tree_on_custom_labels(spark):
    page = "<p>drop this</p><p><a href=/>drop this</a></p><p>keep this</p>" * 10
    pages_df = spark.createDataFrame([(1, "u", page)], SCHEMA)
    tree = train_tree(
        extract_page_blocks(pages_df).withColumn(
            "is_main", F.col("text").startswith("keep")
        )
    )
    assert (
        format_tree(tree, FEATURES)
        == "if previous_link_density <= 0.5\n  False\nelse\n  True\n"
    )
    assert extract_main_text(pages_df, tree).first().text == "\n\n".join(
        ["keep this"] * 10
    )


def test_extracts_sample_articles_without_shuffle(spark, sample_dir):
    def extract_expected_article(page):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = pq.read_table(f"{sample_dir}/pages.parquet")
    result_df = page_texts(spark, sample_dir)
    expected = sorted(
        (page["page_id"], extract_expected_article(page["html"]))
        for page in pages.to_pylist()
    )
    assert collect_sorted_rows(result_df.select("page_id", "text")) == expected
    assert "Exchange" not in get_executed_plan(result_df)
