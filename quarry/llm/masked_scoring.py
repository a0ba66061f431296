"""Language-model scores of documents by masked pseudo-likelihood.

A small network predicts every token of a document from the tokens on both of its
sides, and the logarithms of these probabilities are added up.  Texts that read
like the corpus score high, and word salad, tables and foreign text score low.

Every token has vectors of its own.  The network finds it by a series of yes-or-no
choices in a Huffman tree over the token counts of the whole corpus, so a frequent
token costs few choices and all probabilities sum to one.  It learns from every
token of every document: each task trains on its own documents, and the results
are averaged after every round.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import shared_tokenizer
from quarry.llm.words import slices
from quarry.session import cut_lineage

#: Tokens looked at on each side, and the width of the hidden layer, whose first unit is always one.
SIDE, WIDTH = 2, 16

#: Size of the first step of every row in training, and the largest log odds of a choice.
RATE, LARGEST = 0.2, 80

#: Nodes that are computed for all tokens together.
TOP_NODES = 32

#: Tokens that go through the network together.
AT_ONCE = 8192

#: Text bytes whose tokens are written together, and token bytes that a task holds at a time.
TRAINING_BYTES, HELD_BYTES = 16 << 20, 1 << 20

_NEIGHBOURS = [i for i in range(-SIDE, SIDE + 1) if i]


def score_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    rounds: int = 3,
    seed: int = 0,
) -> DataFrame:
    """``<id_column>, n_tokens, log_likelihood, log_likelihood_per_token`` for every document.

    The network and the token counts are learnt from ``docs`` itself; every round
    trains on another part of the tokens, and all rounds together on each of them
    once.  A null or empty text has no tokens, a log-likelihood of 0 and no value
    per token.  Repeated rows each get a row.  Other columns are ignored.  How rows
    are spread over tasks changes scores slightly.  The tokenizer's file is read
    here and sent to the tasks; see :class:`~quarry.llm.tokens.CachedTokenizer` for
    what it may be.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Tasks whose networks are averaged must see the same mixture, so documents are dealt to them in turn.
    tokens = rows.mapInArrow(_encode(tokenizer), f"id {id_type}, tokens binary")
    tokens = cut_lineage(tokens.repartition(size // TRAINING_BYTES + 1))
    totals = tokens.select("tokens").mapInArrow(_count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts = dict(totals.collect())  # at most as many rows as the tokenizer has tokens
    scored = tokens.mapInArrow(
        _score(train(tokens.select("tokens"), Vocabulary(counts), rounds, seed)),
        f"id {id_type}, n_tokens long, log_likelihood double",
    )
    per_token = F.col("log_likelihood") / F.nullif("n_tokens", F.lit(0))
    return scored.withColumn("log_likelihood_per_token", per_token).withColumnRenamed("id", id_column)


class Vocabulary:
    """The tokens of a corpus by falling frequency, and the choices that lead to each in a Huffman tree.

    Nodes are numbered from the root by falling frequency.  ``top`` has the branches
    (-1 or 1) that lead to each token at the first nodes, and 0 at those not on its way.
    """

    def __init__(self, counts: dict[int, int]):
        order = sorted(counts, key=lambda token: (-counts[token], token))
        self.size, last = len(order), len(order) - 2
        self.places = np.zeros(max(order, default=0) + 1, np.int32)
        self.places[order] = np.arange(self.size)
        #: How likely the second branch of each node is without regard to neighbours, as log odds.
        self.odds = np.zeros(last + 1 if order else 0, np.float32)
        waiting = [(counts[token], place - self.size) for place, token in enumerate(order)]  # tokens are below zero
        heapq.heapify(waiting)
        above = {}
        for node in range(last, -1, -1):
            (first, a), (second, b) = heapq.heappop(waiting), heapq.heappop(waiting)
            above[a], above[b] = (node, -1), (node, 1)
            self.odds[node] = np.log(second / first)
            heapq.heappush(waiting, (first + second, node))
        self.top = np.zeros((self.size, min(TOP_NODES, len(self.odds))), np.int8)
        ways = []
        for place in range(self.size):
            at, way = place - self.size, []
            while at in above:
                at, side = above[at]
                if at < TOP_NODES:
                    self.top[place, at] = side
                else:
                    way.append((at, side))
            ways.append(way)
        self._depths = np.array([len(way) for way in ways], np.int64)
        self._starts = np.cumsum(self._depths) - self._depths
        self._nodes = np.array([node for way in ways for node, _ in way], np.int32)
        self._sides = np.array([side for way in ways for _, side in way], np.float32)

    def deep_choices(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nodes below the top on the ways to the targets, the branch taken at each, and which target it is for."""
        depths = self._depths[targets]
        owners = np.repeat(np.arange(len(targets)), depths)
        at = np.arange(len(owners)) + np.repeat(self._starts[targets] - np.cumsum(depths) + depths, depths)
        return self._nodes.take(at), self._sides.take(at), owners


class Network:
    """Adds up a vector for each neighbour, and takes the choices that lead to the token between them.

    ``values`` has a row for every token at each neighbouring place, one there for
    the end of a text, and then one for every node of the tree.  Most choices fall at the first nodes,
    which are computed for all tokens together.

    The network reads blocks of places in the vocabulary, as :func:`blocks` makes them.
    """

    def __init__(self, vocabulary: Vocabulary, values: np.ndarray):
        self.vocabulary, self.values = vocabulary, values
        self._firsts = [i * (vocabulary.size + 1) for i in range(len(_NEIGHBOURS) + 1)]
        self.inputs, self.nodes = values[: self._firsts[-1]], values[self._firsts[-1] :]

    @classmethod
    def start(cls, vocabulary: Vocabulary, seed: int) -> Network:
        """A network that knows how frequent the tokens are, and nothing of their neighbours."""
        inputs = np.random.default_rng(seed).normal(0, 0.3, (len(_NEIGHBOURS) * (vocabulary.size + 1), WIDTH))
        nodes = np.zeros((len(vocabulary.odds), WIDTH))
        nodes[:, 0] = vocabulary.odds
        return cls(vocabulary, np.concatenate([inputs, nodes]).astype(np.float32))

    def _read(self, block: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """The tokens of a block, the rows of their neighbours, and what the network makes of these."""
        at = SIDE + np.flatnonzero(block[SIDE:-SIDE] < self.vocabulary.size)
        rows = [block.take(at + shift) + first for shift, first in zip(_NEIGHBOURS, self._firsts)]
        hidden = self.inputs.take(rows[0], 0)
        for own in rows[1:]:
            hidden += self.inputs.take(own, 0)
        np.tanh(hidden, out=hidden)
        hidden[:, 0] = 1
        return block.take(at), rows, hidden

    def _top(self, hidden: np.ndarray, targets: np.ndarray, sign: int) -> tuple[np.ndarray, np.ndarray]:
        """The branches that lead to the targets at the first nodes, and 1 + exp of ``sign`` times their log odds."""
        sides = self.vocabulary.top.take(targets, 0).astype(np.float32)
        odds = hidden @ (sign * self.nodes[: sides.shape[1]].T)
        odds *= sides
        np.exp(np.minimum(odds, LARGEST, out=odds), out=odds)
        odds += 1
        return sides, odds

    def log_probabilities(self, block: np.ndarray) -> np.ndarray:
        """One for each token of the block."""
        targets, _, hidden = self._read(block)
        sides, costs = self._top(hidden, targets, -1)
        np.log(costs, out=costs)
        top = np.einsum("ij,ij,ij->i", costs, sides, sides)
        nodes, sides, owners = self.vocabulary.deep_choices(targets)
        scores = np.einsum("ij,ij->i", hidden.take(owners, 0), self.nodes.take(nodes, 0)) * sides
        deep = np.log(1 + np.exp(np.minimum(-scores, LARGEST)))
        return -top - np.bincount(owners, deep, len(targets))

    def learn(self, block: np.ndarray, squares: np.ndarray, uses: np.ndarray) -> None:
        """One step along the gradient, with a rate for each row by its past ``squares``."""
        targets, neighbours, hidden = self._read(block)
        sides, odds = self._top(hidden, targets, 1)
        slopes = np.divide(sides, odds, out=odds)
        first, size = len(self.inputs), sides.shape[1]
        back = slopes @ self.nodes[:size]
        self._step(slice(first, first + size), slopes.T @ hidden, np.einsum("ij,ij->j", sides, sides), squares, uses)

        nodes, sides, owners = self.vocabulary.deep_choices(targets)
        if len(nodes):
            ways, vectors = hidden.take(owners, 0), self.nodes.take(nodes, 0)
            scores = np.minimum(np.einsum("ij,ij->i", ways, vectors) * sides, LARGEST)
            slopes = (sides / (1 + np.exp(scores)))[:, None]
            vectors *= slopes
            ways *= slopes
            begins = np.flatnonzero(np.diff(owners, prepend=-1))
            back[owners[begins]] += np.add.reduceat(vectors, begins)
            self._step_rows(nodes + first, ways, squares, uses)
        back *= 1 - hidden * hidden
        for own in neighbours:
            self._step_rows(own, back, squares, uses)

    def _step_rows(self, rows: np.ndarray, slopes: np.ndarray, squares: np.ndarray, uses: np.ndarray) -> None:
        """Adds up the slopes of equal rows."""
        low = rows.min()
        # Sorting is fastest for 16-bit numbers, which hold the rows of most vocabularies.
        order = np.argsort((rows - low).astype(np.min_scalar_type(rows.max() - low)), kind="stable")
        rows = rows.take(order)
        begins = np.flatnonzero(np.diff(rows, prepend=-1))
        counts = np.diff(begins, append=len(order))
        self._step(rows[begins], np.add.reduceat(slopes.take(order, 0), begins), counts, squares, uses)

    def _step(self, rows, slope: np.ndarray, counts: np.ndarray, squares: np.ndarray, uses: np.ndarray) -> None:
        squares[rows] += np.einsum("ij,ij->i", slope, slope) / WIDTH
        uses[rows] += counts
        self.values[rows] += RATE * slope / np.sqrt(squares[rows] + 1e-8)[:, None]


def blocks(items: np.ndarray, lengths: np.ndarray, none: int) -> Iterator[np.ndarray]:
    """Joined texts in blocks that overlap by the neighbours of their tokens, with ``none`` beyond the ends of a text."""
    padded = np.full(len(items) + SIDE * (len(lengths) + 1), none, np.int32)
    padded[np.arange(len(items)) + SIDE * (1 + np.repeat(np.arange(len(lengths)), lengths))] = items
    for i in range(SIDE, len(padded) - SIDE, AT_ONCE):
        yield padded[i - SIDE : i + AT_ONCE + SIDE]


def _encode(tokenizer: Broadcast) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_tokenizer(tokenizer.value)
        for batch in slices(batches, "text"):
            tokens = [ids.astype("<u4").tobytes() for ids in encoder.encode(batch.column("text"))]
            yield pa.record_batch({"id": batch.column("id"), "tokens": pa.array(tokens, pa.binary())})

    return run


def _joined(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts, and their number in each."""
    held = [np.frombuffer(tokens, "<u4") for tokens in batch.column("tokens").to_pylist()]
    return np.concatenate([np.zeros(0, "<u4"), *held]), np.array([len(own) for own in held], np.int64)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in slices(batches, "tokens", HELD_BYTES):
        own = np.bincount(_joined(batch)[0], minlength=len(counts))
        own[: len(counts)] += counts
        counts = own
    found = np.flatnonzero(counts)
    yield pa.record_batch({"token": pa.array(found, pa.int64()), "n": pa.array(counts[found], pa.int64())})


def train(tokens: DataFrame, vocabulary: Vocabulary, rounds: int, seed: int) -> Network:
    """The average of what all tasks learn, after a number of rounds that each start from the last average."""
    network = Network.start(vocabulary, seed)
    context = tokens.sparkSession.sparkContext
    groups = int(tokens.rdd.getNumPartitions() ** 0.5) + 1
    for part in range(rounds):
        learnt = tokens.mapInArrow(_learn(context.broadcast(network), part, rounds), "total binary")
        # Networks are added up in two steps, none of which holds more than one sum.
        summed = learnt.repartition(groups).mapInArrow(_add_up, "total binary").coalesce(1)
        total = summed.mapInArrow(_add_up, "total binary").first()
        if total is None:
            continue
        total = np.frombuffer(total.total).reshape(-1, WIDTH + 1)
        used = total[:, WIDTH] > 0
        values = network.values.copy()
        values[used] = total[used, :WIDTH] / total[used, WIDTH:]
        network = Network(vocabulary, values)
    return network


def _learn(start: Broadcast, part: int, parts: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Trains on every ``parts``-th block, and weighs each row of the network by how often it was used."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = start.value.vocabulary
        network = Network(vocabulary, start.value.values.copy())
        squares, uses = np.zeros((2, len(network.values)), np.float32)
        uses, number = uses.astype(float), 0
        for batch in slices(batches, "tokens", HELD_BYTES):
            tokens, lengths = _joined(batch)
            items = vocabulary.places[tokens]
            for block in blocks(items, lengths, vocabulary.size):
                if number % parts == part:
                    network.learn(block, squares, uses)
                number += 1
        if uses.any():
            total = np.column_stack([network.values * uses[:, None], uses])
            yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})

    return run


def _add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for values in batch.column("total"):
            values = np.frombuffer(values.as_py())
            total = values if total is None else total + values
    if total is not None:
        yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})


def _score(network: Network) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "tokens", HELD_BYTES):
            tokens, lengths = _joined(batch)
            items = network.vocabulary.places[tokens]
            logs = [network.log_probabilities(block) for block in blocks(items, lengths, network.vocabulary.size)]
            text = np.repeat(np.arange(len(lengths)), lengths)
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "n_tokens": pa.array(lengths),
                    "log_likelihood": pa.array(np.bincount(text, np.concatenate([np.zeros(0), *logs]), len(lengths)), pa.float64()),
                }
            )

    return run
