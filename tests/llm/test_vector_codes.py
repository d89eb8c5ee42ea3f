"""Test product quantization with distance-bound pruning against brute-force k-means."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.llm import queries
from orderlake.llm.nearest import Shortlist
from orderlake.llm.vector_codes import QuantizerConfig, compress_vectors
from tests.comparing import assert_rows
from tests.llm import brute


def table(spark, rows: list[tuple]):
    """Build a DataFrame from (id, vector) ``rows``, with extra columns to test name collisions."""
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).coalesce(3)
    return vectors_df.withColumns(
        {name: F.lit("own") for name in ("row", "point", "code", "a.b")}
    )


@examples(deadline=None, max_examples=200)
@given(
    st.integers(0),
    st.integers(1, 12),
    st.integers(0, 5),
    st.sampled_from([3, 90, 10**8]),
)
def test_bounds_and_nearest_centroid_stay_correct_after_updates(
    seed, num_centroids, width, max_coord
):
    rng = np.random.default_rng(seed)
    width = min(width, num_centroids - 1)
    points, codebook = (
        rng.integers(-max_coord, max_coord, (count, 2)) for count in (60, num_centroids)
    )
    shortlist = Shortlist.search(points, codebook, width).rounded()
    for max_shift in (max_coord // 4, 1, 0, max_coord // 20, 1):
        new_codebook = codebook + rng.integers(
            -max_shift, max_shift + 1, codebook.shape
        )
        shortlist = shortlist.followed(points, codebook, new_codebook)[0].rounded()
        codebook = new_codebook
        squared_distances = ((points[:, None] - codebook) ** 2).sum(axis=2)
        assert (shortlist.entries[:, 0] == squared_distances.argmin(axis=1)).all()
        distances = np.sqrt(squared_distances)
        assert (shortlist.upper >= distances.min(axis=1)).all()
        for rank in range(shortlist.lower.shape[1]):
            np.put_along_axis(distances, shortlist.entries[:, rank, None], np.inf, 1)
            assert (shortlist.lower[:, rank] <= distances.min(axis=1)).all()
        width = max(0, width - max_shift % 2)
        shortlist = shortlist.narrowed(width)


@pytest.mark.parametrize("runners_up", [0, 12])
def test_shortlist_size_affects_search_depth_but_not_codes(spark, runners_up):
    vectors = np.random.default_rng(1).normal(0, 0.3, (600, 4)).tolist()
    config = QuantizerConfig(parts=2, entries=16, rounds=5, runners_up=runners_up)
    result = compress_vectors(table(spark, list(enumerate(vectors))), config)
    codes, errors, codebooks = brute.product_codes(vectors, 2, 16, 5)
    assert_rows(
        result.codes["vec_id", "code", "error"], list(zip(range(600), codes, errors))
    )
    assert result.codebooks.tolist() == codebooks

    first_round, *_, last_round = result.depths
    assert first_round[-1] == sum(first_round) == sum(last_round) == 1200
    assert last_round[0] > 600
    if runners_up:
        assert len(last_round) < len(first_round) and last_round[-1] < 300


def test_invalid_vectors_are_dropped_or_unencoded_without_affecting_valid_rows(spark):
    rng = np.random.default_rng(2)
    valid_rows = [(n // 2, (rng.integers(-2, 2, 4) / 256).tolist()) for n in range(40)]
    valid_rows = [
        *sorted(valid_rows),
        (30, [1e6, -1e6, -0.001, 0.0]),
        (30, [1e6, -1e6, -0.001, 0.0]),
    ]
    valid_rows.append((None, [0.5] * 4))
    dropped_rows = [
        (-1, None),
        *((-2, [0.0, 0.0, 0.0, x]) for x in (None, math.nan, -math.inf)),
    ]
    unencoded_rows = [(-3, []), (-4, [1.0] * 3), (1, [1.0] * 6), (-5, [1e300] * 4)]
    vectors_df = table(spark, unencoded_rows + dropped_rows + valid_rows[::-1])
    result = compress_vectors(vectors_df, QuantizerConfig(parts=2, entries=8))

    codes, errors, _ = brute.product_codes(
        [vector for _, vector in valid_rows], 2, 8, 2
    )
    expected = [
        (vec_id, "own", "own", "own", *outputs)
        for (vec_id, _), *outputs in zip(valid_rows, codes, errors)
    ]
    expected += [
        (vec_id, "own", "own", "own", None, None) for vec_id, _ in unencoded_rows
    ]
    assert result.codes.columns == ["vec_id", "row", "point", "a.b", "code", "error"]
    assert_rows(result.codes, expected)


def test_vectors_round_trip_when_fewer_than_centroids(spark):
    rows = [(1, [0.3, -0.7, 0.1, 0.0]), (2, [0.9, 0.2, -0.4, 0.6]), (3, [])]
    result = compress_vectors(table(spark, rows), QuantizerConfig(parts=2))
    decoded = dict(
        result.codes.select("vec_id", result.decoded(F.col("code"))).collect()
    )
    assert decoded.pop(3) is None
    for vec_id, vector in rows[:2]:
        assert decoded[vec_id] == pytest.approx(vector, abs=0.5 / 256)


def test_empty_input_or_null_vector_returns_no_codes(spark):
    for rows in ([], [(1, None)]):
        result = compress_vectors(table(spark, rows))
        assert result.codes["vec_id", "code", "error"].collect() == []
        assert result.codebooks.size == 0


def test_query_matches_brute_force_k_means(spark, small):
    rows = pq.read_table(f"{small}/embeddings.parquet").sort_by("vec_id").to_pylist()
    codes, errors, codebooks = brute.product_codes(
        [row["embedding"] for row in rows], 16, 64, 2
    )
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    digest = brute.sha256(",".join(map(str, np.ravel(codebooks))).encode())
    expected = [
        (row["vec_id"], code.hex(), error, error_by_label[row["label"]], digest)
        for row, code, error in zip(rows, codes, errors)
    ]
    assert_rows(queries.vector_codes(spark, small), expected)
