"""The main text of web pages, cut from menus, notices and other boilerplate by a minimum cut.

Each text block of a page is a node. What a classifier makes of its wording, and what the markup
says about its place, is the capacity of its edge to the content or to the boilerplate terminal.
Neighbouring blocks, and blocks of one parent element, are joined by smoothness edges. The minimum
cut then labels all blocks of a page at once.

The classifier (logistic regression) learns how content reads from pages whose markup names its
parts; that helps on pages whose markup doesn't.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.html_blocks import Block, blocks
from tablelearn.sources.tables import read_table

#: Capacity that the markup's word on a block has, and the most that its wording can have.
MARKUP_CAPACITY = 6.0
WORDING_CAPACITY = 3.0
#: Capacity between neighbouring blocks of one parent; less with each element between them.
SMOOTHNESS = 1.0
MARKS = ".,;:!?…。，！？"
FEATURES = 7
#: About so many pages are drawn to learn from, and at most so many of their blocks.
SAMPLE_PAGES = 500
SAMPLE_BLOCKS = 20_000


def wording(block: Block) -> list[float]:
    """Features of a block's text alone: a constant, length, share of links, sentence marks."""
    text = block.text
    marks = sum(map(text.count, MARKS))
    return [1.0, math.log1p(len(text)) / 5, block.linked / len(text), float(text[-1] in ".!?…。！？\"”»"),
            min(1.0, 20 * marks / len(text)), float(block.tag in ("li", "td", "th")),
            float(block.tag in ("h1", "h2", "h3"))]


def fit_wording(features: np.ndarray, is_content: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights of a regularised logistic regression with equal weight for both classes."""
    weights = np.zeros(features.shape[1])
    if not len(features) or is_content.all() or not is_content.any():
        return weights
    share = np.where(is_content, 0.5 / is_content.sum(), 0.5 / (~is_content).sum())
    for _ in range(rounds):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (share * (is_content - p)) - 0.01 * weights
        curve = (features * (share * p * (1 - p))[:, None]).T @ features
        weights += np.linalg.solve(curve + 0.01 * np.eye(len(weights)), slope)
    return weights


def learn_wording(pages: DataFrame) -> np.ndarray:
    """Fit the classifier on the blocks of a bounded sample of pages that the markup labels."""
    def labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(*wording(block), float(block.role > 0)) for page in batch["html"]
                    for block in blocks(page) if block.role]
            yield pd.DataFrame({"row": pd.Series(map(list, rows), dtype=object)})

    share = SAMPLE_PAGES / max(1, pages.count())
    drawn = F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < share * (1 << 30)
    rows = [row.row for row in pages.where(drawn & F.col("html").isNotNull()).select("html")
            .mapInPandas(labelled, "row array<double>").limit(SAMPLE_BLOCKS).collect()]
    table = np.array(rows).reshape(-1, FEATURES + 1)
    return fit_wording(table[:, :-1], table[:, -1] > 0)


def minimum_cut(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the content side of a minimum cut.

    ``gains`` is each node's capacity to the content terminal, or with a minus to the other one;
    ``edges`` have a capacity in both directions. A node that outweighs all its open neighbours
    is settled at once, which leaves few for the search of augmenting paths.
    """
    gains, open_edges = list(gains), [dict() for _ in gains]
    for a, b, capacity in edges:
        open_edges[a][b] = open_edges[a].get(b, 0.0) + capacity
        open_edges[b][a] = open_edges[b].get(a, 0.0) + capacity
    side: list[bool | None] = [None] * len(gains)
    waiting = deque(range(len(gains)))
    while waiting:
        node = waiting.popleft()
        if side[node] is None and abs(gains[node]) >= sum(open_edges[node].values()):
            side[node] = gains[node] > 0
            for other, capacity in open_edges[node].items():
                gains[other] += capacity if side[node] else -capacity
                del open_edges[other][node]
                waiting.append(other)
            open_edges[node] = {}

    # Flow runs from nodes with a gain to nodes with a loss, each time by a shortest path.
    while True:
        reached = {node: node for node, own in enumerate(gains) if side[node] is None and own > 1e-12}
        waiting, end = deque(reached), None
        while waiting and end is None:
            node = waiting.popleft()
            for other, capacity in open_edges[node].items():
                if capacity > 1e-12 and other not in reached:
                    reached[other] = node
                    waiting.append(other)
                    if gains[other] < -1e-12:
                        end = other
                        break
        if end is None:
            return [node in reached if own is None else own for node, own in enumerate(side)]
        path = [end]
        while reached[path[-1]] != path[-1]:
            path.append(reached[path[-1]])
        flow = min(-gains[end], gains[path[-1]],
                   *(open_edges[a][b] for b, a in zip(path, path[1:])))
        gains[end] += flow
        gains[path[-1]] -= flow
        for b, a in zip(path, path[1:]):
            open_edges[a][b] -= flow
            open_edges[b][a] += flow


def main_text(page: str | None, weights: np.ndarray) -> str:
    """The content blocks of a page, with an empty line between them."""
    found = blocks(page or "")
    if not found:
        return ""
    likely = np.clip(np.array([wording(block) for block in found]) @ weights,
                     -WORDING_CAPACITY, WORDING_CAPACITY)
    gains = [float(own) + MARKUP_CAPACITY * block.role for own, block in zip(likely, found)]
    edges, last = [], {}
    for k, block in enumerate(found):
        if k:
            before = found[k - 1].path
            common = next((i for i, (a, b) in enumerate(zip(before, block.path)) if a != b),
                          min(len(before), len(block.path)))
            edges.append((k - 1, k, SMOOTHNESS / max(1, len(before) + len(block.path) - 2 * common - 1)))
        parent = block.path[:-1]
        if last.get(parent, k - 1) != k - 1:  # a sibling, but for blocks in between
            edges.append((last[parent], k, SMOOTHNESS / 2))
        last[parent] = k
    return "\n\n".join(block.text for block, kept in zip(found, minimum_cut(gains, edges)) if kept)


def main_texts(pages: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` (empty if there is none) and ``n_chars`` of every row of
    ``pages(page_id, url, html)``. Missing, empty and broken pages and repeated rows are kept.

    The classifier is learned from the same pages unless ``weights`` of an earlier one are given.
    """
    weights = learn_wording(pages) if weights is None else weights

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page, weights) for page in batch], dtype=object)

    return pages.select("page_id", "url", extracted("html").alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page in ``pages``."""
    return main_texts(read_table(spark, root, "pages"))
