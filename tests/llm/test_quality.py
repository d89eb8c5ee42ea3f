"""Test that the rule ensemble recovers a known rule, stays sparse, and predicts held-out labels."""

from __future__ import annotations

import math
import random
import string
import zlib
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake.llm import quality, queries
from orderlake.llm.quality import (
    STATISTICS,
    Rule,
    RuleEnsemble,
    fit_rule_ensemble,
    with_labels,
    with_statistics,
)
from tests.comparing import assert_rows
from tests.llm import brute
from tests.llm.corpora import documents, edge_case_rows, read_stored_rows


def make_examples(spark, num_rows: int, seed: int = 0):
    """Generate random features, labeled positive when word count is high and digit share is low."""
    rng = random.Random(seed)
    rows = [(doc_id, *(rng.random() for _ in STATISTICS)) for doc_id in range(num_rows)]
    schema = ", ".join(["doc_id long", *(f"{name} double" for name in STATISTICS)])
    is_positive = (F.col("word_count") > 0.4) & (F.col("digit_share") <= 0.7)
    return spark.createDataFrame(rows, schema).withColumn(
        "label", is_positive.cast("double")
    )


def test_computes_statistics_for_short_text(spark):
    stats = with_statistics(
        documents(spark, [(1, "No no 12\nok, $5!\nNo no 12")])
    ).first()
    assert (stats.word_count, stats.mean_word_length, stats.words_per_line) == (
        8,
        18 / 8,
        8 / 3,
    )
    assert (stats.distinct_word_share, stats.top_word_share) == (4 / 8, 4 / 8)
    assert (stats.stutter_share, stats.letterless_word_share) == (2 / 8, 3 / 8)
    assert (stats.duplicate_line_share, stats.digit_share) == (1 / 3, 5 / 18)


def reference_statistics(text: str | None) -> tuple[float, ...]:
    words, text = brute.words(brute.ascii_lower(text)), text or ""
    lines = [line for line in text.split("\n") if brute.words(line)]
    num_words = max(len(words), 1)
    num_bytes = len("".join(words).encode())
    punctuation_groups = ".,;:", "!?", "#$%&*+/<=>@[\\]^_`{|}~"
    return (
        float(len(words)),
        num_bytes / num_words,
        len(words) / max(len(lines), 1),
        len(set(words)) / num_words,
        max(Counter(words).values(), default=0) / num_words,
        sum(word == next_word for word, next_word in pairwise(words)) / num_words,
        sum(not any(map(str.isalpha, word)) for word in words) / num_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        *(
            sum(map(text.count, chars)) / max(num_bytes, 1)
            for chars in (string.ascii_uppercase, string.digits, *punctuation_groups)
        ),
    )


def test_statistics_match_reference(spark, small):
    rows = read_stored_rows(small) + edge_case_rows()
    stats_df = with_statistics(documents(spark, rows)).select("doc_id", *STATISTICS)
    assert_rows(
        stats_df, [(doc_id, *reference_statistics(text)) for doc_id, text in rows]
    )


def test_converts_every_tree_path_to_rule():
    tree = """DecisionTreeClassificationModel: depth=2
      If (feature 0 <= 7.5)
       If (feature 0 <= 1.0E-4)
        Predict: 0.0
       Else (feature 0 > 1.0E-4)
        Predict: 1.0
      Else (feature 0 > 7.5)
       If (feature 2 <= 3.0)
        Predict: 0.0
       Else (feature 2 > 3.0)
        Predict: 1.0"""
    assert list(map(str, quality._paths(tree))) == [
        "word_count <= 7.5D",
        "word_count <= 0.0001D",
        "word_count > 0.0001D AND word_count <= 7.5D",
        "word_count > 7.5D",
        "word_count > 7.5D AND words_per_line <= 3.0D",
        "word_count > 7.5D AND words_per_line > 3.0D",
    ]


def test_weights_satisfy_lasso_optimality_conditions(spark, monkeypatch):
    candidates = set()
    original_paths = quality._paths
    penalty = 0.01
    monkeypatch.setattr(
        quality,
        "_paths",
        lambda tree: candidates.update(original_paths(tree)) or original_paths(tree),
    )
    ensemble = fit_rule_ensemble(make_examples(spark, 400), trees=4, penalty=penalty)
    rules = sorted(candidates)
    residual = F.col("label") - ensemble.score()
    scored_df = make_examples(spark, 400).withColumn("residual", residual)
    gradients = scored_df.agg(
        *(F.avg(F.col("residual") * rule.indicator()) for rule in rules)
    ).first()
    assert 0 < len(ensemble.weights) < len(rules)
    for rule, gradient in zip(rules, gradients):
        assert abs(gradient) <= 1.1 * penalty
        if rule in ensemble.weights:
            assert gradient == pytest.approx(
                math.copysign(penalty, ensemble.weights[rule]), rel=0.1
            )


def test_recovers_conjunction_with_few_rules(spark):
    ensemble = fit_rule_ensemble(
        make_examples(spark, 3000), sample_size=1500, penalty=0.005
    )
    assert 0 < len(ensemble.weights) <= 25
    top_rule = max(ensemble.weights, key=lambda rule: abs(ensemble.weights[rule]))
    assert {name for name, _, _ in top_rule.ranges} == {"word_count", "digit_share"}
    is_correct = (ensemble.score() >= 0.5) == (F.col("label") == 1)
    assert make_examples(spark, 500, seed=1).where(is_correct).count() > 480


def test_rules_compile_to_native_expressions_and_score_edge_cases(spark):
    rule = (
        Rule()
        .narrowed("word_count", 0.0, math.inf)
        .narrowed("word_count", -math.inf, 60.0)
    )
    ensemble = RuleEnsemble(-1.0, {rule: 3.0})
    rows = edge_case_rows()
    predictions = ensemble.predict(documents(spark, rows)).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        log_odds = 2 if 0 < row.word_count <= 60 else -1
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)))
        assert all(math.isfinite(row[name]) for name in STATISTICS)
    plan = (
        make_examples(spark, 1)
        .select(ensemble.score())
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "Python" not in plan.toString()


def test_ignores_null_and_conflicting_labels(spark):
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 0),
        (4, None),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    docs_df = documents(
        spark, [(1, ""), (2, ""), (3, ""), (None, ""), (4, ""), (5, "")]
    )
    labeled_df = with_labels(docs_df, labels_df, "quality")
    assert_rows(labeled_df.select("doc_id", "label"), [(1, 1.0), (4, 0.0)])


def test_empty_or_single_class_training_set_produces_no_rules(spark):
    assert fit_rule_ensemble(make_examples(spark, 0)) == RuleEnsemble(0.0, {})
    positive_df = make_examples(spark, 3).withColumn("label", F.lit(1.0))
    assert fit_rule_ensemble(positive_df) == RuleEnsemble(math.log(4), {})
    assert RuleEnsemble(0.0, {}).predict(documents(spark, [])).collect() == []


def test_query_is_accurate_on_held_out_labels(spark, large):
    labels_table = pq.read_table(
        f"{large}/labels.parquet", columns=["doc_id", "quality"]
    )
    true_labels = dict(zip(*labels_table.to_pydict().values()))
    predictions = queries.quality_scores(spark, large).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in predictions
    )
    held_out = [
        row for row in predictions if row.held_out and row.doc_id in true_labels
    ]
    is_correct = [row.predicted == true_labels[row.doc_id] for row in held_out]
    assert sum(is_correct) / len(is_correct) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, small, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels_df = queries.read_table(spark, small, "labels")
    assert labels_df.where(is_held_out).count() > 0
    flipped_label = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{small}/documents.parquet")
    expected = queries.quality_scores(spark, small).collect()
    assert_rows(queries.quality_scores(spark, str(tmp_path)), expected)
