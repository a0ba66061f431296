import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import masked_scoring
from quarry.llm.masked_scoring import SIDE, Network, Vocabulary, blocks, score_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, n_tokens string"


@pytest.fixture(scope="module")
def words():
    """Several thousand words that are one token each."""
    found = sorted(w[1:] for w in Tokenizer.from_file(FILE).get_vocab() if re.fullmatch("Ġ[a-z]{3,}", w))
    return random.Random(0).sample(found, 3000)


def sentences(rng, words, n):
    """Made-up text in which every word depends on the one before."""
    word, out = 0, []
    for _ in range(n):
        word = (word * 7 + rng.choice([1, 2, 3])) % len(words)
        out.append(words[word])
    return out


def test_likely_texts_score_higher_than_the_same_words_shuffled(spark, words):
    rng = random.Random(1)
    docs = [(i, " ".join(sentences(rng, words, 4000)), "clash") for i in range(400)]
    held_out = [sentences(rng, words, 400) for _ in range(10)]
    docs += [(1000 + i, " ".join(own), "") for i, own in enumerate(held_out)]
    docs += [(2000 + i, " ".join(rng.sample(own, len(own))), "") for i, own in enumerate(held_out)]
    found = score_documents(spark.createDataFrame(docs, SCHEMA).repartition(4), FILE)
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(docs)
    for i in range(10):
        assert rows[1000 + i].log_likelihood_per_token > rows[2000 + i].log_likelihood_per_token + 1
        # Counts alone reach about -8, the logarithm of one in 3,000.
        assert rows[1000 + i].log_likelihood_per_token > -7


def test_probabilities_of_all_tokens_sum_to_one():
    rng = np.random.default_rng(0)
    vocabulary = Vocabulary({7 * i: int(n) for i, n in enumerate(rng.integers(1, 10_000, 500))})
    network = Network.start(vocabulary, 3)
    network.nodes += rng.normal(0, 0.5, network.nodes.shape)
    around = rng.integers(0, 500, 2 * SIDE)
    logs = [network.log_probabilities(np.insert(around, SIDE, token)) for token in range(500)]
    assert np.isclose(np.exp(np.concatenate(logs)).sum(), 1, atol=1e-4)


def test_training_follows_the_gradient():
    rng = np.random.default_rng(1)
    vocabulary = Vocabulary({i: 500 - i for i in range(200)})
    start = Network.start(vocabulary, 0)
    start.nodes += rng.normal(0, 0.3, start.nodes.shape)
    block = np.concatenate([[200] * SIDE, rng.integers(0, 200, 60), [200] * SIDE])
    squares = np.full(len(start.values), 1e12, np.float32)  # so large that all rows take equal small steps
    moved = Network(vocabulary, start.values.copy().astype(np.float64))
    moved.learn(block, squares, np.zeros(len(squares)))
    slope = (moved.values - start.values) / masked_scoring.RATE * 1e6
    for row, unit in [(int(block[5]), 3), (len(start.inputs), 0), (len(start.inputs) + 60, 4)]:
        values = []
        for step in (1e-3, -1e-3):
            other = Network(vocabulary, start.values.astype(np.float64))
            other.values[row, unit] += step
            values.append(other.log_probabilities(block).sum())
        assert np.isclose((values[0] - values[1]) / 2e-3, slope[row, unit], rtol=0.02, atol=0.01)


def test_blocks_hold_every_token_once_between_its_neighbours(monkeypatch):
    monkeypatch.setattr(masked_scoring, "AT_ONCE", 3)
    found = [
        [own.tolist() for own in np.lib.stride_tricks.sliding_window_view(block, 2 * SIDE + 1)]
        for block in blocks(np.array([1, 2, 3, 4, 5, 6]), np.array([0, 1, 0, 4, 1]), 0)
    ]
    assert [own for block in found for own in block if own[SIDE]] == [
        [0, 0, 1, 0, 0], [0, 0, 2, 3, 4], [0, 2, 3, 4, 5], [2, 3, 4, 5, 0], [3, 4, 5, 0, 0], [0, 0, 6, 0, 0]
    ]


def test_odd_rows(spark):
    rows = [(None, None, None), (1, "", None), (1, "", None), (2, "one", None), (3, "long " * 200_000, None)]
    found = score_documents(spark.createDataFrame(rows, SCHEMA), FILE).collect()
    assert len(found) == 5 and max(r.n_tokens for r in found) >= 200_000
    assert all((r.n_tokens == 0) == (r.log_likelihood_per_token is None) for r in found)
    assert all(r.log_likelihood <= 0 for r in found)
    assert score_documents(spark.createDataFrame([], SCHEMA), FILE).count() == 0
    assert score_documents(spark.createDataFrame([(1, "a", "")], SCHEMA), FILE).first().log_likelihood == 0
