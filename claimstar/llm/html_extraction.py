"""Extract the main content from web pages.

Each page is flattened into text blocks. A decision tree classifies each block as content or boilerplate from
its word count and link density, those of its neighbours, its final punctuation and its page region. Based on
Kohlschütter, Fankhauser and Nejdl, "Boilerplate Detection using Shallow Text Features" (2010).
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, inline

from claimstar.llm.decision_tree import Split, predict_row, fit_tree_by_category
from claimstar.llm.html_blocks import FEATURES, extract_block_features

# Marks the start of each article block in the bundled training pages.
_ARTICLE_MARK = "¶"


def extract_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Add a ``text`` column with the ``html`` blocks that ``tree`` classifies as content, space-joined in order.

    Character references are decoded and whitespace is collapsed to single spaces. Null or empty HTML, or a
    page without an article, yields an empty string. Rows are processed independently, without a shuffle.
    """

    def extract_page_text(html: str) -> str:
        return " ".join(
            text
            for text, features in zip(*extract_block_features(html), strict=True)
            if predict_row(tree, features)
        )

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py() or "") for html in html_batch], pa.string()
        )

    return pages.withColumn("text", extract_text_udf("html"))


def train_block_tree(
    labelled_pages: DataFrame,
    max_blocks: int = 100_000,
    max_depth: int = 8,
    leaf_size: int = 2,
) -> Split | bool:
    """Train the block classifier on pages with ``html`` and ``article`` (the texts of the content blocks).

    At most ``max_blocks`` blocks are sampled by hash and collected to the driver. A null ``article`` means the
    page has no content blocks.
    """

    @arrow_udf("array<struct<text: string, features: array<double>>>")
    def extract_blocks_udf(html_batch: pa.Array) -> pa.Array:
        pages = (
            zip(*extract_block_features(html.as_py() or ""), strict=True)
            for html in html_batch
        )
        rows = [
            [(text, list(map(float, features))) for text, features in page]
            for page in pages
        ]
        return pa.array(
            rows,
            pa.list_(
                pa.struct({"text": pa.string(), "features": pa.list_(pa.float64())})
            ),
        )

    examples = (
        labelled_pages.select("article", inline(extract_blocks_udf("html")))
        .selectExpr(
            "features",
            "array_contains(article, text) <=> true AS keep",
            "xxhash64(text, features) AS draw",
        )
        .orderBy("draw")
        .take(max_blocks)
    )
    features = np.array([example.features for example in examples]).reshape(
        -1, len(FEATURES)
    )
    labels = np.array([example.keep for example in examples], bool)
    return fit_tree_by_category(
        features, labels, FEATURES.index("region"), max_depth, leaf_size
    )


def load_labelled_pages(spark: SparkSession) -> DataFrame:
    """Load the bundled training set of hand-labelled synthetic pages in common layouts."""
    annotated_pages = (
        Path(__file__)
        .with_name("labelled_pages.html")
        .read_text(encoding="utf-8")
        .split("\n\n")
    )
    rows = [
        (
            page.replace(_ARTICLE_MARK, ""),
            [
                text.replace(_ARTICLE_MARK, "")
                for text in extract_block_features(page)[0]
                if _ARTICLE_MARK in text
            ],
        )
        for page in annotated_pages
    ]
    return spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), ["html", "article"])
    ).coalesce(1)
