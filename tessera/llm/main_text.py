"""The main text of web pages: flat text blocks, classified by a decision tree.

A block is judged by its own number of words and share of linked words, by those of the blocks before and after it, and
by whether the markup places it in an article or beside one. The tree is trained on a small labelled table; it is then a
few nested tests that go along to the tasks that cut the pages into blocks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.inputs import read_table
from tessera.llm.page_blocks import Block, page_blocks
from tessera.llm.sample_pages import labelled_pages

#: Depth of the tree, and the fewest labelled blocks that a leaf may rest on.
DEPTH, SMALLEST_LEAF = 8, 4
_NO_BLOCK = Block("", 0, 0, False, False)


def block_features(blocks: list[Block]) -> list[list[float]]:
    """Words and share of linked words of each block and its neighbours, and what the markup says of them."""
    found = []
    for before, here, after in zip([_NO_BLOCK, *blocks], blocks, [*blocks[1:], _NO_BLOCK]):
        three = (before, here, after)
        sizes = [float(b.words) for b in three]
        links = [b.linked / max(1, b.words) for b in three]
        found.append([*sizes, *links, float(here.in_main), float(here.beside), *(float(b.in_main and not b.beside) for b in (before, after))])
    return found


class MainTextTree:
    """A trained tree: a node is True or False (main text or not), or (feature, limit, node up to the limit, node above)."""

    def __init__(self, root: bool | tuple):
        self.root = root

    def is_main(self, features: list[float]) -> bool:
        node = self.root
        while isinstance(node, tuple):
            feature, limit, low, high = node
            node = low if features[feature] <= limit else high
        return node

    def main_text(self, html: str | None) -> str:
        blocks = page_blocks(html)
        return "\n\n".join(b.text for b, features in zip(blocks, block_features(blocks)) if self.is_main(features))


def fit_main_text_tree(spark: SparkSession, pages: list[list[tuple[Block, bool]]] | None = None) -> MainTextTree:
    """Train the tree on pages given as lists of (block, whether it is main text); by default on those of ``sample_pages``."""
    pages = labelled_pages() if pages is None else pages
    rows = [(x, float(main)) for page in pages for x, (_, main) in zip(block_features([block for block, _ in page]), page)]
    table = spark.createDataFrame(rows, "x array<double>, label double").select(array_to_vector("x").alias("features"), "label")
    model = DecisionTreeClassifier(maxDepth=DEPTH, minInstancesPerNode=SMALLEST_LEAF, maxBins=256, seed=1).fit(table)

    def node(found):
        if found.subtreeDepth() == 0:
            return found.prediction() == 1.0
        split = found.split()
        return split.featureIndex(), split.threshold(), node(found.leftChild()), node(found.rightChild())

    return MainTextTree(node(model._call_java("rootNode")))


def extract_main_text(pages: DataFrame, tree: MainTextTree, html_column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page, and ``n_chars``, its length; columns of these names are replaced.

    White space within a block is one space, and blocks are joined by an empty line in the order of the page. Null and
    empty pages, and pages without an article, have an empty text. Every row stays, repeated ones too.
    """

    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        return html.map(tree.main_text)

    return pages.withColumn("text", text_of(F.col(html_column))).withColumn("n_chars", F.length("text").cast("long"))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_main_text_tree(spark)).drop("html")
