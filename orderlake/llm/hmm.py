"""A hidden Markov language model, trained by Baum-Welch over all partitions of a corpus.

Each state emits a *symbol*: end-of-text, a word that occurs at least ``min_count`` times, or the
suffix class of a rarer word. A class's probability is split among its words by smoothed count, with
one extra share for unknown words, so the model is a proper distribution. The vocabulary and
emissions grow with the corpus, so they are stored as tables and joined to it (see ``word_blocks``).
Only the state transitions are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from orderlake.llm import texts as tx
from orderlake.llm.markov import SEGMENT_LENGTH, Chain
from orderlake.llm.word_blocks import (
    END_OF_TEXT,
    REPLY_SCHEMA,
    Batches,
    Sequences,
    SymbolLookup,
    WordBlocks,
    few_rows_at_once,
    map_groups,
    pack_row,
    route_symbols,
    unpack_rows,
)
from orderlake.operators.joins import lookup, union_by_name, disable_broadcast
from orderlake.workspace import ScratchSpace, measured

SMOOTHING = 0.1
END_SYMBOL = 0
CLASSES = 1 << 10

# Partition id for the rows of Chain.expected_counts that follow the emission counts.
_STATE_COUNTS_PART = -1
_PART_SCHEMA = "part long, symbols binary, values binary"
_COUNTS = f"{_PART_SCHEMA}, masses binary, totals array<double>"


@dataclass(frozen=True)
class TrainingConfig:
    """HMM training settings. Each iteration processes every text as one complete sequence.

    The last three settings limit per-task memory and do not affect the model.

    Attributes:
        states: number of hidden states.
        min_count: minimum number of occurrences for a word to get its own symbol.
        prior: weight, in tokens, of the unigram prior on each state's emissions.
        warm_up: iterations before convergence is checked, so that the states can differentiate.
        tolerance: after warm-up, stop when the log10 likelihood per token improves by less.
        passage: number of tokens between forward-backward checkpoints.
        block_bytes: approximate size of a text block whose emissions are looked up together.
        part_symbols: approximate number of symbols per partition of the emission table.
    """

    states: int = 8
    min_count: int = 5
    prior: float = 2000.0
    warm_up: int = 6
    tolerance: float = 0.003
    passage: int = SEGMENT_LENGTH
    block_bytes: int = 96 << 20
    part_symbols: int = 1 << 14

    def symbol(self) -> Column:
        """Map ``word`` to its hash if it has enough ``occurrences``, else to its suffix class."""
        word = F.col("word")
        suffix_class = 1 + F.pmod(F.xxhash64(F.substring(word, -3, 3)), F.lit(CLASSES))
        word_symbol = F.when(F.col("occurrences") >= self.min_count, F.xxhash64(word))
        return F.when(word == END_OF_TEXT, END_SYMBOL).otherwise(
            F.coalesce(word_symbol, suffix_class)
        )


@dataclass(frozen=True)
class ParameterEstimate:
    """Model parameters estimated from a materialized table of expected ``counts`` (the M-step).

    Attributes:
        counts: one row per ``part``, with its ``symbols``, ``masses`` and counts (``values``).
            A symbol's mass is the total smoothed count of its words.
        totals: total emission count for each state.
        log10_probability: log10 likelihood of the training symbols under the previous estimate.
    """

    counts: DataFrame
    totals: np.ndarray
    initial: np.ndarray
    transition: np.ndarray
    log10_probability: float

    @classmethod
    def of(
        cls,
        counts: DataFrame,
        n_states: int,
        materialize: Callable[[DataFrame], DataFrame],
    ) -> ParameterEstimate:
        is_state_counts = F.col("part") == _STATE_COUNTS_PART
        emission_totals = F.when(~is_state_counts, F.col("totals"))
        totals = {
            str(state): F.sum(emission_totals[state]) for state in range(n_states)
        }
        counts, observation = measured(
            counts, moves=F.max(F.when(is_state_counts, F.hex("values"))), **totals
        )
        counts = materialize(counts)
        state_counts = np.frombuffer(
            bytes.fromhex(observation.get["moves"]), "<f8"
        ).reshape(-1, n_states)
        transition = state_counts[:-2] + SMOOTHING
        initial = state_counts[-2] + SMOOTHING
        return cls(
            counts,
            np.array([observation.get[str(state)] for state in range(n_states)]),
            initial / initial.sum(),
            transition / transition.sum(axis=1, keepdims=True),
            state_counts[-1, 0],
        )

    def shares(self) -> DataFrame:
        """Return the emission partitions with probabilities per unit mass as ``values``."""
        totals = self.totals

        def normalize(batches: Batches) -> Batches:
            for row in unpack_rows(batches):
                values = (
                    row["values"].reshape(-1, len(totals))
                    / totals
                    / row["masses"][:, None]
                )
                yield pack_row(part=row["part"], symbols=row["symbols"], values=values)

        return self.counts.where(F.col("part") != _STATE_COUNTS_PART).mapInArrow(
            normalize, _PART_SCHEMA
        )


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A trained hidden Markov language model.

    Attributes:
        parts: number of hash partitions for the symbols in ``estimate``.
        vocabulary: each training ``word`` with its ``occurrences``. The empty word is end-of-text.
        train_tokens, train_types: total and distinct training token counts.
        history: log10 probability per training symbol at each iteration.
    """

    training: TrainingConfig
    estimate: ParameterEstimate
    parts: int
    vocabulary: DataFrame
    train_tokens: int
    train_types: int
    history: tuple[float, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two scores for each row of ``docs``.

        Tokens are the lowercased words plus end-of-text, so null or empty text has one token.
        ``score`` is the log10 probability of the full text under the model. ``base_score`` is the
        same measure under a unigram baseline with additive smoothing. Duplicate rows are preserved,
        ids may be null, other columns are ignored, and empty input produces an empty result.
        """
        with ScratchSpace(docs.sparkSession) as scratch, few_rows_at_once(
            docs.sparkSession
        ):
            blocks = WordBlocks.of(docs, self.training.block_bytes, scratch.keep)
            routes = scratch.keep(
                _build_routes(blocks, self.vocabulary, self.training, self.parts)
            )
            return scratch.result(self.score_blocks(blocks, routes))

    def score_blocks(self, blocks: WordBlocks, routes: DataFrame) -> DataFrame:
        """Score texts that are already tokenized and routed to this model. See :meth:`score`."""
        config = self.training
        state_probs = (self.estimate.initial, self.estimate.transition)
        smoothed_total = self.train_tokens + SMOOTHING * (self.train_types + 1)

        def score_sequences(
            symbol_lookup: SymbolLookup, batches: Iterator[Sequences]
        ) -> Batches:
            chain = Chain(*state_probs, symbol_lookup.values)
            occurrences = symbol_lookup.occurrences()
            log_masses = np.log10(occurrences + SMOOTHING)
            for batch in batches:
                slots = batch.slots
                bounds = batch.bounds
                lengths = np.diff(batch.bounds)
                doc_log_masses = np.add.reduceat(log_masses[slots], bounds[:-1])
                log_probs_per_mass = chain.log10_probabilities(
                    symbol_lookup.rows[slots], bounds, config.passage
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(batch.doc_ids, to_arrow_type(id_type)),
                        "n_tokens": lengths,
                        "n_known": tx.segment_sums(occurrences[slots] > 0, bounds),
                        "base_score": doc_log_masses
                        - lengths * math.log10(smoothed_total),
                        "score": doc_log_masses + log_probs_per_mass,
                    }
                )

        id_type = blocks.texts.schema["doc_ids"].dataType.elementType
        schema = f"doc_id {id_type.simpleString()}, "
        schema += "n_tokens long, n_known long, base_score double, score double"
        return blocks.map(routes, self.estimate.shares(), score_sequences, schema)


def train_hmm(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> HiddenMarkovModel:
    """Train an HMM on ``docs``. Null text counts as empty; with no rows, symbols get equal mass."""
    with ScratchSpace(docs.sparkSession) as scratch, few_rows_at_once(
        docs.sparkSession
    ):
        blocks = WordBlocks.of(docs, config.block_bytes, scratch.keep)
        return _train_on_blocks(blocks, config, scratch)[0]


def train_and_score(
    docs: DataFrame, train_filter: Column, config: TrainingConfig = TrainingConfig()
) -> tuple[HiddenMarkovModel, DataFrame]:
    """Train on the rows matching ``train_filter`` and return the model and scores for all ``docs``.

    Equivalent to :func:`train_hmm` followed by :meth:`HiddenMarkovModel.score`, but the training
    texts are tokenized and joined to the vocabulary only once. Rows where ``train_filter`` is null
    are scored but excluded from training.
    """
    with ScratchSpace(docs.sparkSession) as scratch, few_rows_at_once(
        docs.sparkSession
    ):
        blocks = WordBlocks.of(
            docs.where(train_filter), config.block_bytes, scratch.keep
        )
        model, routes = _train_on_blocks(blocks, config, scratch)
        train_scores = scratch.result(model.score_blocks(blocks, routes))
    return model, train_scores.union(
        model.score(docs.where(~train_filter.eqNullSafe(True)))
    )


def _train_on_blocks(
    blocks: WordBlocks, config: TrainingConfig, scratch: ScratchSpace
) -> tuple[HiddenMarkovModel, DataFrame]:
    """Train on ``blocks``. Return the model and a routing table valid until ``scratch`` closes."""
    vocabulary, observation = measured(
        blocks.words.groupBy("word").agg(F.sum("occurrences").alias("occurrences")),
        tokens=F.zeroifnull(F.sum("occurrences")),
        types=F.count("*"),
        own=F.count_if(F.col("occurrences") >= config.min_count),
    )
    vocabulary = scratch.result(vocabulary)
    n_tokens = observation.get["tokens"]
    n_types = observation.get["types"]
    n_partitions = 1 + (observation.get["own"] + CLASSES) // config.part_symbols
    routes = scratch.keep(_build_routes(blocks, vocabulary, config, n_partitions))
    prior = config.prior / (n_tokens + SMOOTHING * (n_types + CLASSES + 1))

    counts = _initial_counts(vocabulary, config, n_partitions)
    history = []
    estimate = ParameterEstimate.of(counts, config.states, scratch.keep)
    for iteration in count(1) if n_tokens else ():
        partial_counts = _expectation_step(
            blocks, routes.drop("occurrences"), estimate, config
        )
        counts = _aggregate_counts(estimate, partial_counts, prior)
        previous = estimate
        estimate = ParameterEstimate.of(counts, config.states, scratch.keep)
        scratch.release(previous.counts)
        history.append(estimate.log10_probability / n_tokens)
        if iteration > config.warm_up and history[-1] - history[-2] < config.tolerance:
            break
    final_estimate = ParameterEstimate.of(
        estimate.counts, config.states, scratch.result
    )
    scratch.release(estimate.counts)
    model = HiddenMarkovModel(
        config,
        final_estimate,
        n_partitions,
        vocabulary,
        n_tokens,
        n_types,
        tuple(history),
    )
    return model, routes


def _build_routes(
    blocks: WordBlocks, vocabulary: DataFrame, config: TrainingConfig, n_partitions: int
) -> DataFrame:
    words = lookup(
        blocks.words.drop("occurrences"), disable_broadcast(vocabulary), "word", "left"
    )
    return route_symbols(
        words.fillna(0, ["occurrences"]), config.symbol(), n_partitions
    )


def _initial_counts(
    vocabulary: DataFrame, config: TrainingConfig, n_partitions: int
) -> DataFrame:
    """Initialize counts with strong self-transitions and randomly perturbed unigram emissions."""
    n_states = config.states

    def initialize_partition(batches: Batches) -> Batches:
        rows = pa.Table.from_batches(batches).sort_by("symbol")
        partition_ids, symbols, masses = (
            rows[name].to_numpy() for name in ("part", "symbol", "mass")
        )
        if partition_ids[0] == _STATE_COUNTS_PART:
            transition = 0.98 * np.eye(n_states) + 0.02 / n_states
            counts = 1e6 * np.vstack([transition, np.zeros((2, n_states))])
        else:
            seeds = tx.mixed(symbols.view(np.uint64))[:, None] + np.arange(
                n_states, dtype=np.uint64
            )
            noise = tx.mixed(seeds).view(np.int64) / 2.0**63
            counts = masses[:, None] * np.exp(math.sqrt(3) * noise)
        yield _counts_row(partition_ids[0], symbols, counts, masses)

    spark = vocabulary.sparkSession
    symbol = F.col("symbol")
    unknown_masses = spark.range(CLASSES + 1, numPartitions=1).select(
        "id", F.lit(SMOOTHING)
    )
    # End-of-text has no unknown words, so its row in unknown_masses already provides its smoothing.
    smoothing = F.when(F.col("word") == END_OF_TEXT, 0).otherwise(SMOOTHING)
    word_masses = vocabulary.select(
        config.symbol(), F.col("occurrences") + smoothing
    ).union(unknown_masses)
    masses = (
        word_masses.toDF("symbol", "mass")
        .groupBy(symbol)
        .agg(F.sum("mass").alias("mass"))
    )
    state_rows = spark.range(n_states + 2, numPartitions=1).select(
        "id", F.lit(0), F.lit(_STATE_COUNTS_PART)
    )
    rows = masses.withColumn("part", F.pmod(symbol, F.lit(n_partitions))).union(
        state_rows
    )
    return map_groups(rows, "part", "part", initialize_partition, _COUNTS)


def _expectation_step(
    blocks: WordBlocks,
    routes: DataFrame,
    estimate: ParameterEstimate,
    config: TrainingConfig,
) -> DataFrame:
    """Run the E-step: compute each block's expected counts, keyed by symbol partition."""
    state_probs = (estimate.initial, estimate.transition)
    totals = estimate.totals

    def compute_expected_counts(
        symbol_lookup: SymbolLookup, batches: Iterator[Sequences]
    ) -> Batches:
        chain = Chain(
            *state_probs,
            np.divide(symbol_lookup.values, totals, out=symbol_lookup.values),
        )
        counts = chain.no_counts()
        for batch in batches:
            symbols = symbol_lookup.rows.take(batch.slots)
            chain.expected_counts(symbols, batch.bounds, config.passage, counts)
        emission_counts, state_counts = np.split(counts, [len(symbol_lookup.values)])
        yield from symbol_lookup.replies(emission_counts)
        yield pack_row(
            part=_STATE_COUNTS_PART,
            places=np.arange(len(state_counts)),
            values=state_counts,
        )

    return blocks.map(
        routes,
        estimate.counts,
        compute_expected_counts,
        REPLY_SCHEMA,
        single_precision=True,
    )


def _aggregate_counts(
    estimate: ParameterEstimate, partial_counts: DataFrame, prior: float
) -> DataFrame:
    """Sum ``partial_counts`` per partition of ``estimate``, adding ``prior`` times symbol mass.

    Every emission is also smoothed; otherwise a word seen only a few times would have near-zero
    probability in the other states.
    """
    n_states = len(estimate.totals)

    def sum_counts(batches: Batches) -> Batches:
        rows = unpack_rows(batches)
        partition = next(rows)
        smoothing = 0 if partition["part"] == _STATE_COUNTS_PART else SMOOTHING
        counts = np.repeat(
            prior * partition["masses"][:, None] + smoothing, n_states, axis=1
        )
        for row in rows:
            counts[row["places"]] += row["values"].reshape(-1, n_states)
        yield _counts_row(
            partition["part"], partition["symbols"], counts, partition["masses"]
        )

    rows = union_by_name(
        [estimate.counts.select("part", "symbols", "masses"), partial_counts]
    )
    return map_groups(rows, "part", "masses", sum_counts, _COUNTS)


def _counts_row(
    partition_id: int, symbols: np.ndarray, counts: np.ndarray, masses: np.ndarray
) -> pa.RecordBatch:
    totals = counts.sum(axis=0).tolist()
    return pack_row(
        part=partition_id, symbols=symbols, values=counts, masses=masses, totals=totals
    )
