"""A quality classifier built from a few interpretable rules over text statistics.

Every path in a forest of shallow trees is a candidate rule, and a lasso logistic regression selects
the useful ones (Friedman and Popescu, "Predictive learning via rule ensembles", 2008). The result
is a plain column expression.
"""

from __future__ import annotations

import math
import operator
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm import texts as tx
from orderlake.llm.tables import bounded_sample, with_fields
from orderlake.operators.joins import lookup

_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "stop_share": b".,;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
}
STATISTICS = (
    "word_count",
    "mean_word_length",
    "words_per_line",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "letterless_word_share",
    "duplicate_line_share",
    *_BYTE_CLASSES,
)

_BRANCH_PATTERN = re.compile(r"( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of ``(statistic, low, high)``, each meaning ``low < statistic <= high``."""

    ranges: tuple[tuple[str, float, float], ...] = ()

    def narrowed(self, statistic: str, low: float, high: float) -> Rule:
        ranges = {name: bounds for name, *bounds in self.ranges}
        old_low, old_high = ranges.get(statistic, (low, high))
        ranges[statistic] = max(low, old_low), min(high, old_high)
        return Rule(tuple(sorted((name, *bounds) for name, bounds in ranges.items())))

    def indicator(self) -> Column:
        """Return a column that is 1.0 for rows matching the rule and 0.0 otherwise."""
        return F.when(F.expr(str(self)), 1.0).otherwise(0.0)

    def __str__(self) -> str:
        """Render the rule as a SQL predicate."""
        return " AND ".join(
            f"{name} {op} {bound!r}D"
            for name, low, high in self.ranges
            for op, bound in ((">", low), ("<=", high))
            if math.isfinite(bound)
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as ``intercept`` plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Return the probability of label 1, computed from the :func:`with_statistics` columns."""
        terms = (rule.indicator() * weight for rule, weight in self.weights.items())
        return 1 / (1 + F.exp(-reduce(operator.add, terms, F.lit(self.intercept))))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the text statistics and ``score`` to ``docs``, replacing columns with those names.

        Null and empty texts get the same score. Each row is scored independently and in full, so
        duplicate rows get identical results and empty input produces empty output.
        """
        return with_statistics(docs).withColumn("score", self.score())


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a double column for each of ``STATISTICS``. Texts with no words get zeros."""
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    return with_fields(
        docs, tx.make_text_udf(_compute_statistics, schema)("text"), STATISTICS
    )


def with_labels(rows: DataFrame, labels: DataFrame, label_column: str) -> DataFrame:
    """Join ``labels[label_column]`` to ``rows`` on ``doc_id`` as ``label``, dropping unmatched rows.

    Null labels and ids with conflicting labels are excluded, and identical labels are deduplicated.
    """
    value = F.col(label_column).cast("double")
    label_ranges = labels.groupBy("doc_id").agg(
        F.min(value).alias("label"), F.max(value).alias("other")
    )
    consistent_labels = label_ranges.where(F.col("label") == F.col("other")).drop(
        "other"
    )
    return lookup(rows.drop("label"), consistent_labels, "doc_id")


def fit_rule_ensemble(
    examples: DataFrame,
    sample_size: int = 20_000,
    trees: int = 24,
    depth: int = 3,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most ``sample_size`` rows of ``examples``.

    The input needs the ``STATISTICS`` columns, a 0/1 ``label``, and ``doc_id``, which is used only
    for sampling. Unless both labels are present, the model has no rules and scores every text with
    the smoothed proportion of label 1.

    Args:
        penalty: L1 regularization strength. Higher values select fewer rules.
    """
    rows = examples.select("doc_id", *STATISTICS, "label", F.lit(0).alias("stratum"))
    sampled_df = bounded_sample(rows, "stratum", sample_size)
    sample = sampled_df.drop("doc_id", "stratum").toArrow().sort_by("draw")
    n_positive = pc.sum(sample["label"]).as_py() or 0
    rules = []
    if 0 < n_positive < len(sample):
        train_df = examples.sparkSession.createDataFrame(sample).coalesce(1)
        forest = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, maxBins=64, minInstancesPerNode=3, seed=1
        ).fit(_with_features(train_df, [F.col(name) for name in STATISTICS]))
        rules = sorted(
            {rule for tree in forest.trees for rule in _paths(tree.toDebugString)}
        )
    if not rules:
        return RuleEnsemble(
            math.log((n_positive + 1) / (len(sample) - n_positive + 1)), {}
        )

    lasso = LogisticRegression(
        regParam=penalty,
        elasticNetParam=1.0,
        standardization=False,
        tol=1e-5,
        maxIter=2**31 - 1,
    ).fit(_with_features(train_df, [rule.indicator() for rule in rules]))
    weights = zip(rules, lasso.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in weights if weight}
    )


def _with_features(df: DataFrame, columns: list[Column]) -> DataFrame:
    return df.select("label", array_to_vector(F.array(*columns)).alias("features"))


def _paths(tree: str) -> Iterator[Rule]:
    """Parse a tree's debug string and yield the decision path to each non-root node as a rule."""
    path: list[tuple[int, Rule]] = [(0, Rule())]
    for indent, feature, op, threshold in _BRANCH_PATTERN.findall(tree):
        while path[-1][0] >= len(indent):
            path.pop()
        bounds = (
            (float(threshold), math.inf) if op == ">" else (-math.inf, float(threshold))
        )
        path.append(
            (len(indent), path[-1][1].narrowed(STATISTICS[int(feature)], *bounds))
        )
        yield path[-1][1]


def _compute_statistics(texts: pa.Array) -> dict:
    words = tx.split_words(texts)
    word_ids, vocabulary = words.numbered()
    doc_indices = words.owners
    denominator = np.maximum(words.counts, 1)
    word_bytes = tx.segment_sums(tx.byte_lengths(words.values), words.bounds)
    letterless = pc.invert(
        pc.match_substring_regex(vocabulary.view(pa.large_string()), r"\p{L}")
    )
    pair_doc_indices, _, frequencies = tx.pair_counts(doc_indices, word_ids)
    max_frequencies = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequencies, pair_doc_indices, frequencies)
    n_lines, n_duplicate_lines = tx.count_duplicate_lines(texts)
    data, bounds = tx.to_flat_buffer(texts)
    numerators = {
        "mean_word_length": word_bytes,
        "distinct_word_share": np.bincount(pair_doc_indices, minlength=len(texts)),
        "top_word_share": max_frequencies,
        "stutter_share": tx.segment_sums(
            ~tx.run_starts(doc_indices, word_ids), words.bounds
        ),
        "letterless_word_share": tx.segment_sums(
            np.array(letterless)[word_ids], words.bounds
        ),
    }
    return {
        "word_count": words.counts,
        "words_per_line": words.counts / np.maximum(n_lines, 1),
        "duplicate_line_share": n_duplicate_lines / np.maximum(n_lines, 1),
        **{name: numerator / denominator for name, numerator in numerators.items()},
        **{
            name: tx.byte_counts(data, bounds, byte_class) / np.maximum(word_bytes, 1)
            for name, byte_class in _BYTE_CLASSES.items()
        },
    }
