"""Check HMM recursions against path enumeration and model scores against a unigram baseline."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake import workspace
from orderlake.llm import queries
from orderlake.llm.hmm import CLASSES, TrainingConfig, train_and_score, train_hmm
from orderlake.llm.markov import Chain
from orderlake.llm.word_blocks import unpack_rows
from tests.comparing import assert_rows
from tests.llm import brute
from tests.llm.corpora import documents, edge_case_rows, generate_text, read_stored_rows

SEQUENCES = [[0, 3, 1, 1, 2], [2], [1, 0, 3]]
SYMBOLS = np.concatenate(SEQUENCES)
BOUNDS = np.cumsum([0, *map(len, SEQUENCES)])


@pytest.fixture(scope="module")
def chain() -> Chain:
    dirichlet = np.random.default_rng(1).dirichlet
    return Chain(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )


def path_probabilities(
    chain: Chain, sequence: list[int]
) -> dict[tuple[int, ...], float]:
    """Return the joint probability of ``sequence`` and each possible state path."""
    return {
        path: chain.initial[path[0]]
        * math.prod(chain.transition[step] for step in pairwise(path))
        * math.prod(chain.emission[pair] for pair in zip(sequence, path))
        for path in product(range(3), repeat=len(sequence))
    }


@pytest.mark.parametrize("passage", [1, 2, 3, 256])
def test_forward_algorithm_matches_path_enumeration(chain, passage):
    expected = [
        math.log10(sum(path_probabilities(chain, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert chain.log10_probabilities(SYMBOLS, BOUNDS, passage) == pytest.approx(
        expected
    )


def test_scaling_prevents_underflow_on_long_sequences(chain):
    uniform_chain = Chain(chain.initial, chain.transition, np.full((4, 3), 0.25))
    (log_prob,) = uniform_chain.log10_probabilities(
        np.arange(5000) % 4, np.array([0, 5000])
    )
    assert log_prob == pytest.approx(5000 * math.log10(0.25))


@pytest.mark.parametrize("passage", [1, 2, 3, 256])
def test_expected_counts_match_path_enumeration(chain, passage):
    emissions = np.zeros((4, 3))
    transitions = np.zeros((3, 3))
    starts = np.zeros(3)
    for sequence in SEQUENCES:
        joint = path_probabilities(chain, sequence)
        for path, probability in joint.items():
            weight = probability / sum(joint.values())
            starts[path[0]] += weight
            for table, cells in (
                (emissions, zip(sequence, path)),
                (transitions, pairwise(path)),
            ):
                for cell in cells:
                    table[cell] += weight
    expected = np.vstack([emissions, transitions, starts])
    assert chain.expected_counts(SYMBOLS, BOUNDS, passage)[:-1] == pytest.approx(
        expected
    )


@pytest.mark.parametrize("states", [3, 8])
@pytest.mark.parametrize("passage", [11, 512])
def test_counts_match_forward_backward_on_long_sequences_of_rare_symbols(
    states, passage
):
    rng = np.random.default_rng(states)
    initial, *transition = rng.dirichlet(np.ones(states), states + 1)
    chain = Chain(
        initial, np.array(transition), 10.0 ** rng.uniform(-33, -30, (5, states))
    )
    sequences = [rng.integers(0, 5, length) for length in (1, 8, 9, 70, 70, 600)]

    emissions = np.zeros((5, states))
    transitions = np.zeros((states, states))
    starts = np.zeros(states)
    for sequence in sequences:
        emission_probs = chain.emission[sequence]
        forward = [initial * emission_probs[0]]
        backward = np.ones(states)
        for row in emission_probs[1:]:
            forward.append(forward[-1] / forward[-1].sum() @ chain.transition * row)
        for t in reversed(range(len(sequence))):
            posterior = forward[t] * backward / (forward[t] @ backward)
            emissions[sequence[t]] += posterior
            weights = chain.transition * emission_probs[t] * backward
            if t:
                transitions += (
                    forward[t - 1][:, None] * weights / (forward[t - 1] @ weights).sum()
                )
            backward = weights.sum(axis=1) / weights.sum()
        starts += posterior

    bounds = np.cumsum([0, *map(len, sequences)])
    actual = chain.expected_counts(np.concatenate(sequences), bounds, passage)
    assert actual[:-1] == pytest.approx(
        np.vstack([emissions, transitions, starts]), rel=1e-9
    )


def test_train_and_score_matches_scoring_after_training(spark):
    rows = [(n, generate_text(n, 10 * n, "a bo ki lu me".split())) for n in range(12)]
    docs_df = documents(
        spark, [*rows, rows[4], rows[6], (None, "ki unseen"), (13, None), (15, "")]
    )
    is_train = F.col("doc_id") % 3 != 0
    config = TrainingConfig(warm_up=1, tolerance=math.inf)
    model, scores_df = train_and_score(docs_df, is_train, config)
    assert model.train_tokens == sum(
        len(brute.words(row.text)) + 1 for row in docs_df.where(is_train).collect()
    )
    assert_rows(scores_df, [tuple(row) for row in model.score(docs_df).collect()])


@pytest.mark.parametrize("block_bytes", [30_000, 1 << 21])
def test_states_learn_topics_and_token_counts_match_on_edge_cases(spark, block_bytes):
    rng = random.Random(1)
    topics = [[f"{name}{n}" for n in range(8)] for name in ("up", "down")]
    train_rows = [(n, " ".join(rng.choices(topics[n % 2], k=200))) for n in range(200)]
    train_rows += [row for row in edge_case_rows() if row[0] != 9008]
    grouped = topics[0] * 4 + topics[1] * 4
    interleaved = [word for pair in zip(*topics) for word in pair] * 4
    rows = [(1, " ".join(grouped)), (2, " ".join(interleaved)), *edge_case_rows()]

    config = TrainingConfig(states=2, prior=10, block_bytes=block_bytes)
    model = train_hmm(documents(spark, train_rows), config)
    scores_df = model.score(documents(spark, rows))
    assert_rows(scores_df.drop("score"), brute.unigram_scores(rows, train_rows))
    scores = {row.doc_id: row.score for row in scores_df.collect()}
    assert all(-math.inf < score < 0 for score in scores.values())
    assert scores[1] > scores[2] + 10
    assert all(
        current > previous - 1e-3 for previous, current in pairwise(model.history)
    )


def test_scores_match_reference_forward_pass_regardless_of_partitioning(spark):
    long_word = "unusually" * 4
    train_rows = [
        (n, f"{generate_text(n, 20 * n, 'a bo ki lu me'.split())} {long_word}")
        for n in range(20)
    ]
    rows = [*train_rows, (20, None), (21, f"unseen {generate_text(21, 9)} abo")]
    base_params = {"states": 3, "warm_up": 2, "tolerance": math.inf}
    model = train_hmm(documents(spark, train_rows), TrainingConfig(**base_params))
    sharded_config = TrainingConfig(
        **base_params, passage=7, block_bytes=2000, part_symbols=100
    )
    sharded_model = train_hmm(documents(spark, train_rows), sharded_config)
    assert model.parts == 1 and sharded_model.parts > 10

    counts = Counter(
        word for _, text in train_rows for word in [*brute.words(text), ""]
    )
    vocab = {word for _, text in rows for word in [*brute.words(text), ""]}
    table = [(word.encode(), counts[word]) for word in vocab]
    table = spark.createDataFrame(table, "word binary, occurrences long")
    symbols = dict(
        table.select(table.word.cast("string"), TrainingConfig().symbol()).collect()
    )
    frequent = {word for word in vocab if not 0 <= symbols[word] <= CLASSES}
    assert (
        frequent == {word for word in vocab if word and counts[word] >= 5}
        and long_word in frequent
    )
    emission_weights = {
        symbol: values
        for part in unpack_rows(model.estimate.shares().toArrow().to_batches())
        for symbol, values in zip(part["symbols"], part["values"].reshape(-1, 3))
    }
    unknown_mass = sum(
        0.1 * emission_weights[symbol] for symbol in range(1, CLASSES + 1)
    )
    known_mass = sum(
        (counts[word] + 0.1) * emission_weights[symbols[word]] for word in counts
    )
    assert known_mass + unknown_mass == pytest.approx(np.ones(3))

    def compute_log_prob(text: str | None) -> float:
        state_probs = model.estimate.initial
        log_prob = 0.0
        for word in [*brute.words(text), ""]:
            state_probs = (
                state_probs * emission_weights[symbols[word]] * (counts[word] + 0.1)
            )
            log_prob += math.log10(state_probs.sum())
            state_probs = state_probs / state_probs.sum() @ model.estimate.transition
        return log_prob

    expected = [(doc_id, compute_log_prob(text)) for doc_id, text in rows]
    for trained_model in (model, sharded_model):
        assert_rows(
            trained_model.score(documents(spark, rows))["doc_id", "score"], expected
        )


def test_training_limits_parquet_batch_and_row_group_sizes(
    spark, tmp_path, monkeypatch
):
    store = workspace.store
    original_conf = spark.conf.getAll
    rng = random.Random(1)
    large_df = spark.createDataFrame(
        [(rng.randbytes(1 << 20),) for _ in range(24)], "values binary"
    )

    def store_large_rows(*_) -> None:
        assert int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")) <= 16
        store(large_df.coalesce(1), str(tmp_path / "table"))
        raise InterruptedError

    monkeypatch.setattr(workspace, "store", store_large_rows)
    with pytest.raises(InterruptedError):
        train_and_score(documents(spark, [(1, "a b")]), F.lit(True))
    (metadata,) = map(pq.read_metadata, tmp_path.glob("table/*.parquet"))
    row_group_sizes = [
        metadata.row_group(i).num_rows for i in range(metadata.num_row_groups)
    ]
    assert sum(row_group_sizes) == 24 and max(row_group_sizes) <= 9
    assert spark.conf.getAll == original_conf


def test_model_trained_on_empty_input_returns_finite_scores(spark):
    model = train_hmm(documents(spark, []))
    rows = [(1, "a b"), (2, None)]
    assert model.score(documents(spark, [])).collect() == []
    scores_df = model.score(documents(spark, rows))
    assert_rows(scores_df.drop("score"), brute.unigram_scores(rows, []))
    assert all(-math.inf < row.score < 0 for row in scores_df.collect())


def test_likelihoods_query_beats_unigram_baseline_on_held_out_texts(spark, medium):
    rows = read_stored_rows(medium)
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 10]
    result_df = queries.likelihoods(spark, medium)
    expected = brute.unigram_scores(rows, train_rows)
    assert_rows(
        result_df.select("doc_id", "n_tokens", "n_known", "base_score"), expected
    )

    scored_rows = result_df.collect()
    n_train_tokens = sum(row.n_tokens for row in scored_rows if not row.held_out)
    assert {row.train_tokens for row in scored_rows} == {n_train_tokens}
    held_out = [row for row in scored_rows if row.held_out]
    assert len(held_out) == len(rows) - len(train_rows)
    gain = sum(row.score - row.base_score for row in held_out) / sum(
        r.n_tokens for r in held_out
    )
    assert gain > 0.2
