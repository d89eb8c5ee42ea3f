"""End-to-end tests for the corpus pipeline, where each stage reads the previous stage's output."""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.workspace import materialize, shared_folder
from tests.comparing import assert_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.llm.test_tokens import WORDS, reference_token_ids

BOILERPLATE = generate_text(1, 60)
QUESTION = generate_text(2, 14)


def write_benchmark(data_dir: Path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    texts = {
        1: generate_text(11, 200),
        2: "buy now " * 100,
        3: generate_text(11, 200) + " edited",
        4: f"{generate_text(14, 100)}1{BOILERPLATE}",
        5: f"{generate_text(15, 100)}2{BOILERPLATE}",
        6: f"{generate_text(16, 100)} {QUESTION}",
    }
    edge_cases = [
        (9008, generate_text(9008, 30_000)),
        (9009, generate_text(9009, 60)),
        (9009, generate_text(9010, 60)),
    ]
    edge_cases.append((None, generate_text(9011, 60)))
    docs_df = documents(spark, [*texts.items(), *edge_case_rows()]).withColumn(
        "n_chars", F.length("text")
    )
    expected_ids_by_stage = [
        [1, 3, 4, 5, 6, 9009],
        [1, 4, 5, 6],
        [1, 4, 5, 6],
        [1, 4, 5],
    ]

    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), ids in zip(cleaning_stages, expected_ids_by_stage, strict=True):
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, write_benchmark(tmp_path)))
        assert_rows(
            docs_df.select("doc_id"),
            [(doc_id,) for doc_id in ids] + [(doc_id,) for doc_id, _ in edge_cases],
        )
        assert_columns_preserved(docs_df, input_df)

    expected = [
        (1, texts[1]),
        (4, generate_text(14, 100) + "1"),
        (5, generate_text(15, 100) + "2"),
        *edge_cases,
    ]
    assert_rows(
        docs_df["doc_id", "text", "n_chars"],
        [(doc_id, text, len(text)) for doc_id, text in expected],
    )
    encoded_df = encode(spark, docs_df, str(tmp_path)).select("doc_id", "n_tokens")
    assert_rows(
        encoded_df,
        [(doc_id, len(reference_token_ids(WORDS, text))) for doc_id, text in expected],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, write_benchmark(tmp_path)).collect() == []


def test_cleans_up_intermediate_tables_and_recovers_from_lost_shuffle_output(
    spark, small
):
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    baseline = corpus_pipeline.run(spark, small).collect()
    existing_paths = set(shared_dir.iterdir())
    assert 100 < sum(row.n_tokens > 0 for row in baseline) < 200

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    finished = threading.Event()
    injected_failures = []

    def drop_shuffle_output() -> None:
        while not finished.wait(2 + len(injected_failures)):
            if (
                active_stage_ids := spark.sparkContext.statusTracker().getActiveStageIds()
            ):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                injected_failures.append(active_stage_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            result_df = corpus_pipeline.run(spark, small)
        finally:
            finished.set()
    future.result()
    assert injected_failures
    assert_rows(result_df, baseline)
    assert len(set(shared_dir.iterdir()) - existing_paths) == 1
