"""Main texts of web pages, chosen by boosted trees over the parts of each page.

Every part of a page gets a probability to belong to the main text, from its
names, depth, text density, links and siblings.  The parts are then decided
together: going down from the top of the page, the main text may begin once and
end once, so nothing is kept inside a part that was left out of it.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.boosted_trees import BoostedTrees
from quarry.llm.page_layouts import layout
from quarry.llm.page_tree import PARTS, PageTree
from quarry.llm.words import slices, texts

_SPACES = re.compile("[\x09-\x0d\x20]+")
_MARKS = re.compile("[.,;!?]")
_KINDS = {**dict.fromkeys(("h1", "h2", "h3", "h4", "h5", "h6"), 1), "p": 2, "li": 3, "td": 4}

#: Characters that one page adds to the texts in the training layouts.
FILLING_CHARS = 100_000

#: Fills the layouts if no page that was drawn holds text.
PLAIN_FILLING = (
    "The river rises in the hills, and it runs through three towns on its way to the sea.",
    "Most of the houses were built in the last century; a few of them are much older.",
    "Nobody knew how long the work would take, so they began early and stayed until dark.",
    "In spring the market opens again, with bread, flowers and tools from the villages around.",
)

OUTSIDE, MAIN, LEFT_OUT = range(3)


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    html_column: str = "html",
    sample_pages: int = 200,
    layouts: int = 1000,
) -> DataFrame:
    """``<id_column>, text`` for every page.

    The text holds one line for each block of the main text, with single
    spaces.  The trees learn from ``layouts`` random layouts, filled with texts
    of up to ``sample_pages`` pages; everything else covers all pages.

    A null or empty page, and one without a main text, gives an empty text.
    Repeated rows each get a row.  Other columns are ignored.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(html_column).cast("string").alias("html"))
    filled = rows.where("length(html) > 0").select(F.xxhash64("id", "html").alias("draw"), "html")
    # About twice as many pages as needed are drawn, so that no task sends the driver more than a few.
    share = 2 * sample_pages / max(filled.count(), 1)
    drawn = filled.where(F.col("draw") / F.lit(2.0**64) + 0.5 <= share)
    sample = drawn.mapInArrow(_fillings, "draw long, filling array<string>").orderBy("draw", "filling").limit(sample_pages)
    model = learn_layouts([text for r in sample.collect() for text in r.filling], layouts)
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_extract(model), f"id {id_type}, text string").withColumnRenamed("id", id_column)


def page_filling(page: str) -> list[str]:
    """The different texts of a page, up to :data:`FILLING_CHARS` characters of them."""
    found, left = {}, FILLING_CHARS
    for *_, text in PageTree(page).runs:
        text = _SPACES.sub(" ", text).strip()[:left]
        if text and text not in found:
            found[text] = None
            left -= len(text)
    return list(found)


def _fillings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        found = [page_filling(t.decode("utf-8", "replace")) for t in texts(batch.column("html"))]
        yield pa.record_batch({"draw": batch.column("draw"), "filling": pa.array(found, pa.list_(pa.string()))})


def learn_layouts(found: list[str], layouts: int, seed: int = 0) -> BoostedTrees:
    """Trees that tell main texts from other parts, learnt from layouts that are filled with the texts ``found``."""
    filling = sorted({t for t in found if len(t) > 20}) or sorted(set(found)) or list(PLAIN_FILLING)
    rng = random.Random(seed)
    trees = [PageTree(layout(rng, filling), mark="keep") for _ in range(layouts)]
    labels = np.concatenate([np.isin(np.arange(len(t.tags)), list(t.marked)) for t in trees])
    return BoostedTrees().fit(describe(trees), labels.astype(float))


class _Forest:
    """The parts of several pages in one list, and where each level of depth lies in it."""

    def __init__(self, trees: list[PageTree]):
        sizes = [len(t.tags) for t in trees]
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])
        self.parents = np.concatenate([np.array(t.parents) + o for t, o in zip(trees, self.offsets)])
        self.depths = np.concatenate([t.depths for t in trees])
        self.page = np.repeat(self.offsets[:-1], sizes)
        order = np.argsort(self.depths, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(self.depths[order])) + 1)

    def sum_up(self, values: np.ndarray) -> np.ndarray:
        """Each part's own values and those of all parts inside it."""
        total = values.astype(float)
        for level in reversed(self.levels[1:]):
            np.add.at(total, self.parents[level], total[level])
        return total


def describe(trees: list[PageTree]) -> np.ndarray:
    """One row of features for every part of every page."""
    forest = _Forest(trees)
    n, parents = len(forest.parents), forest.parents
    own, links, marks = np.zeros(n), np.zeros(n), np.zeros(n)
    for tree, offset in zip(trees, forest.offsets):
        for part, _, in_link, text in tree.runs:
            own[offset + part] += len(text)
            links[offset + part] += len(text) * in_link
            marks[offset + part] += len(_MARKS.findall(text))
    hints = np.concatenate([t.hints for t in trees])
    around = hints.copy()
    for level in forest.levels[1:]:
        around[level] |= around[parents[level]]
    bits = 1 << np.arange(len(PARTS))
    inside, linked, marked = (forest.sum_up(v) for v in (own, links, marks))
    size = forest.sum_up(np.ones(n))
    first = np.arange(n) == forest.page
    before = np.concatenate([[0], np.cumsum(own)])[:-1]
    siblings = np.bincount(parents[~first], minlength=n)[parents]
    order = np.lexsort((np.arange(n), parents))
    rank = np.empty(n)
    rank[order] = np.arange(n) - np.searchsorted(parents[order], parents[order])
    kinds = np.concatenate([[_KINDS.get(tag, 0) for tag in t.tags] for t in trees])
    return np.column_stack(
        [
            (hints[:, None] & bits) > 0,
            (around[:, None] & bits) > 0,
            np.log1p(own),
            np.log1p(inside),
            inside / size,
            linked / np.maximum(inside, 1),
            marked / np.maximum(inside, 1),
            inside / np.maximum(inside[parents], 1),
            inside / np.maximum(inside[forest.page], 1),
            (before - before[forest.page]) / np.maximum(inside[forest.page], 1),
            forest.depths,
            siblings,
            rank / np.maximum(siblings, 1),
            kinds[:, None] == np.arange(1, 5),
        ]
    ).astype(float)


def decide(trees: list[PageTree], odds: np.ndarray) -> list[np.ndarray]:
    """The most likely state of all parts, given that a part left out stays so to its end."""
    forest = _Forest(trees)
    no, yes = -np.logaddexp(0, odds), -np.logaddexp(0, -odds)
    best = np.column_stack([no, yes, no])
    for level in reversed(forest.levels[1:]):
        own = best[level]
        follow = [np.maximum(own[:, OUTSIDE], own[:, MAIN]), np.maximum(own[:, MAIN], own[:, LEFT_OUT]), own[:, LEFT_OUT]]
        np.add.at(best, forest.parents[level], np.column_stack(follow))
    state = np.zeros(len(odds), np.int64)
    for level in forest.levels[1:]:
        above, own = state[forest.parents[level]], best[level]
        outside = np.where(own[:, MAIN] > own[:, OUTSIDE], MAIN, OUTSIDE)
        inside = np.where(own[:, MAIN] >= own[:, LEFT_OUT], MAIN, LEFT_OUT)
        state[level] = np.choose(above, [outside, inside, LEFT_OUT])
    return np.split(state, forest.offsets[1:-1])


def _main_text(tree: PageTree, state: np.ndarray) -> str:
    blocks: dict[int, list[str]] = {}
    keep = (state == MAIN).tolist()
    for part, block, _, text in tree.runs:
        if keep[part]:
            blocks.setdefault(block, []).append(text)
    joined = (_SPACES.sub(" ", "".join(pieces)).strip(" ") for pieces in blocks.values())
    return "\n".join(text for text in joined if text)


def _extract(model: BoostedTrees) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            trees = [PageTree(t.decode("utf-8", "replace")) for t in texts(batch.column("html"))]
            states = decide(trees, model.predict(describe(trees)))
            found = [_main_text(tree, state) for tree, state in zip(trees, states)]
            yield pa.record_batch({"id": batch.column("id"), "text": pa.array(found, pa.string())})

    return run
