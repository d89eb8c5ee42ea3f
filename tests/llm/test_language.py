"""Check language identification on held-out texts and rejection of texts far from all centroids."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake.llm import queries
from orderlake.llm.language import fit_language_model
from tests.comparing import assert_rows
from tests.llm import brute
from tests.llm.corpora import documents, edge_case_rows, generate_text

# Synthetic languages; the first is written in two scripts.
SYLLABLES = [
    ("north", "sk ja vik ør tt".split()),
    ("north", "ск я вик ор тт".split()),
    ("south", "ma lo ci ña que".split()),
]


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(n, 40, syllables))
        for n in range(40)
        for lang, syllables in SYLLABLES
    ]
    rows += [
        (None, generate_text(1, 40)),
        ("south", None),
        ("digits", "12 34"),
        rows[0],
        rows[0],
    ]
    return fit_language_model(
        make_labelled_df(spark, rows), centroids=3, sample_per_language=50
    )


def test_multiple_centroids_identify_language_with_two_scripts(spark, model):
    assert set(model.languages) == {"north", "south"}
    rows = [
        (n, generate_text(100 + n, 40, syllables))
        for n, (_, syllables) in enumerate(SYLLABLES)
    ]
    predictions = model.predict(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == [lang for lang, _ in SYLLABLES]
    assert all(
        not row.rejected and row.score > 0.8 and row.margin > 0.5 for row in predictions
    )


def test_unseen_language_is_rejected_but_assigned_nearest_label(spark, model):
    prediction = model.predict(
        documents(spark, [(1, generate_text(1, 40, "thr ugh ew pf zy".split()))])
    ).first()
    assert prediction.rejected and prediction.lang_pred in ("north", "south")


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*edge_case_rows(), (1, "12 + 34 — 😀"), (2, "字"), (3, "a")]
    predictions = model.predict(documents(spark, rows)).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= 1


def test_learns_language_from_heavily_duplicated_texts(spark):
    unique_df = make_labelled_df(
        spark, [("south", generate_text(n, 40, SYLLABLES[2][1])) for n in range(5)]
    )
    duplicated_df = unique_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(12_000)))
    ).drop("copy")
    numeric_rows = [("north", "12 34")] * 5000
    model = fit_language_model(
        duplicated_df.union(
            make_labelled_df(spark, [("north", "sk ja vik"), *numeric_rows])
        )
    )
    assert set(model.languages) == {"north", "south"}
    assert {row.lang_pred for row in model.predict(unique_df).collect()} == {"south"}


def test_scores_match_reference_tfidf_cosine_similarity(spark):
    def count_ngrams(text: str) -> Counter:
        data = re.sub(rb"[^a-z\x80-\xff]", b" ", f" {text.lower()} ".encode())
        ngrams = (gram for order in (2, 3, 4) for gram in brute.windows(data, order))
        return Counter(gram for gram in ngrams if b"  " not in gram)

    def normalize(vector: dict) -> Counter:
        norm = math.hypot(*vector.values())
        return Counter({gram: weight / norm for gram, weight in vector.items()})

    def vectorize(text: str) -> Counter:
        idf = {
            gram: 1 + math.log((1 + len(rows)) / (1 + doc_freq[gram]))
            for gram in count_ngrams(text)
        }
        return normalize(
            {
                gram: (1 + math.log(n)) * idf[gram]
                for gram, n in count_ngrams(text).items()
            }
        )

    rows = [
        ("north", "Ja, vik ja!"),
        ("north", "sk ør"),
        ("south", "ma lo ña"),
        ("south", "lo ja"),
    ]
    doc_freq = Counter(gram for _, text in rows for gram in count_ngrams(text))
    centroids = {
        lang: normalize(
            sum((vectorize(text) for label, text in rows if label == lang), Counter())
        )
        for lang in ("north", "south")
    }
    model = fit_language_model(make_labelled_df(spark, rows), centroids=1)
    for row in model.predict(
        documents(spark, [(1, "JA vik lo"), (2, "ÑA ña, que")])
    ).collect():
        similarities = sorted(
            (
                sum(
                    weight * centroid[gram]
                    for gram, weight in vectorize(row.text).items()
                ),
                lang,
            )
            for lang, centroid in centroids.items()
        )
        (second_best, _), (best, lang) = similarities
        assert row.lang_pred == lang
        assert (row.score, row.margin) == pytest.approx(
            (best, best - second_best), abs=1e-5
        )


def test_ties_are_broken_alphabetically(spark):
    model = fit_language_model(
        make_labelled_df(spark, [(lang, "same text") for lang in "cab"])
    )
    assert model.predict(documents(spark, [(1, "same")])).first().lang_pred == "a"


def test_handles_empty_training_and_prediction_input(spark, model):
    empty_model = fit_language_model(make_labelled_df(spark, []))
    predictions_df = empty_model.predict(documents(spark, [(1, "word"), (2, None)]))
    assert_rows(
        predictions_df.select("lang_pred", "score", "rejected"),
        [("und", 0.0, True)] * 2,
    )
    assert model.predict(documents(spark, [])).collect() == []


def test_languages_query_is_accurate_on_held_out_texts(spark, medium):
    docs_table = pq.read_table(
        f"{medium}/documents.parquet", columns=["doc_id", "lang"]
    )
    labels = dict(zip(*docs_table.to_pydict().values()))
    predictions = queries.languages(spark, medium).collect()
    assert len(predictions) == len(docs_table)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    held_out = [row for row in predictions if row.held_out and labels[row.doc_id]]
    is_correct = [row.lang_pred == labels[row.doc_id] for row in held_out]
    assert sum(is_correct) / len(is_correct) > 0.95


def test_held_out_labels_do_not_leak_into_training(spark, small, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs_df = queries.read_table(spark, small, "documents")
    masked_df = docs_df.withColumn(
        "lang", F.when(is_held_out, "secret").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(
        queries.languages(spark, str(tmp_path)),
        queries.languages(spark, small).collect(),
    )
