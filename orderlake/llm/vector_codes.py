"""Integer product quantisation that compresses embeddings to one byte per subvector.

Each subspace has a codebook, trained by k-means over all vectors. Between iterations every vector
is stored with a centroid shortlist per subvector (see ``nearest``), so later iterations compute only
the distances that the bounds cannot prune. Only per-centroid sums are shuffled, never the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from orderlake.llm import texts as tx
from orderlake.llm.nearest import BOUND_TYPE, Shortlist
from orderlake.llm.tables import unpacked
from orderlake.workspace import ScratchSpace, measured

_STATE_SCHEMA = (
    "nearest array<smallint>, error long, depths array<smallint>, "
    "code binary, entries binary, upper binary, lower binary"
)
_COMPONENTS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class QuantizerConfig:
    """Code layout and codebook training settings for product quantisation.

    Attributes:
        parts: number of equal-length subvectors per vector, which is also the code size in bytes.
        entries: number of centroids per codebook, at most 256.
        rounds: number of k-means centroid updates.
        scale: fixed-point scale; a component x is converted to the integer floor(scale * x).
        runners_up: initial number of runner-up centroids per shortlist. Does not affect the codes.
        coverage: shortlists are truncated to a size that still resolves this fraction of the
            subvectors that they resolved in the previous iteration.
    """

    parts: int = 16
    entries: int = 64
    rounds: int = 2
    scale: int = 256
    runners_up: int = 8
    coverage: float = 0.95

    def __post_init__(self) -> None:
        if not 1 <= self.entries <= 256:
            raise ValueError(f"A byte cannot name one of {self.entries} entries.")

    @property
    def greatest_norm(self) -> float:
        """The maximum scaled norm for which every squared distance and error fits in 64 bits."""
        return 3e9 / (1 + math.sqrt(self.parts))


@dataclass(frozen=True)
class CompressedVectors:
    """Encoded vectors and the codebooks needed to decode them.

    Attributes:
        codes: the input rows, with a ``code`` and its squared ``error`` in place of the vector.
        codebooks: integer array indexed by subspace, centroid and dimension within the subspace.
        depths: per-iteration histogram of subvectors with 0, 1, 2... failed bound checks. The last
            bin counts the subvectors that required a full codebook search.
    """

    codes: DataFrame
    codebooks: np.ndarray
    scale: int
    depths: tuple[tuple[int, ...], ...]

    def decoded(self, code: Column) -> Column:
        """Reconstruct the approximate vector for ``code``, or return null if the code is null."""
        num_subspaces, num_centroids, subvector_dim = self.codebooks.shape
        flat_centroids = F.lit(((self.codebooks + 0.5) / self.scale).ravel())

        def get_centroid(subspace: Column) -> Column:
            index = F.conv(F.hex(F.substring(code, subspace + 1, 1)), 16, 10).cast(
                "int"
            )
            return F.slice(
                flat_centroids,
                (subspace * num_centroids + index) * subvector_dim + 1,
                subvector_dim,
            )

        return F.flatten(
            F.transform(F.sequence(F.lit(0), F.lit(num_subspaces - 1)), get_centroid)
        )


def compress_vectors(
    vectors: DataFrame, config: QuantizerConfig = QuantizerConfig()
) -> CompressedVectors:
    """Train codebooks on the ``embedding`` column of ``vectors`` and encode each embedding.

    Centroids are initialised from the vectors with the lowest ``vec_id``, or from all vectors if
    there are fewer than ``entries``. Null ids sort last and equal ids are ordered by vector. Each
    subvector is assigned to its nearest centroid, with ties going to the lowest index. A centroid
    is updated to the floored mean of its subvectors, or left unchanged if its cluster is empty.
    Duplicate rows are counted separately.

    Vectors that are null or have a null or non-finite component are dropped. Vectors that cannot be
    encoded are excluded from training and returned with a null code and error: those that are empty,
    not divisible into ``parts``, of a different dimension than the first, or above ``greatest_norm``.
    Other columns are preserved, except that ``code`` and ``error`` are overwritten. Empty input
    returns no rows and empty codebooks.
    """
    rows = _to_integer_vectors(vectors, config)
    codebooks = _initial_codebooks(rows, config)
    num_subspaces, num_centroids, subvector_dim = codebooks.shape
    is_encodable = F.col("point").isNotNull() & (
        F.size("point") == num_subspaces * subvector_dim
    )
    state = rows.where(is_encodable)
    prev_codebooks = None
    output_rows = rows.where(~is_encodable).selectExpr(
        "row", "binary(NULL) code", "bigint(NULL) error"
    )
    shortlist_size, depths = min(config.runners_up, num_centroids - 1), []

    with ScratchSpace(vectors.sparkSession) as scratch:
        for iteration in range(config.rounds + 1) if num_centroids else ():
            if iteration:
                prev_codebooks, codebooks = codebooks, _update_codebooks(
                    state, codebooks
                )
            metrics = {
                str(depth): F.sum(F.col("depths")[depth])
                for depth in range(shortlist_size + 2)
            }
            assigned, observation = measured(
                _assignment_step(state, prev_codebooks, codebooks, shortlist_size),
                **metrics,
            )
            if iteration < config.rounds:
                assigned = assigned.drop("depths", "code", "error")
            else:
                assigned = assigned.select("row", "code", "error")
            prev_state, state = state, scratch.keep(assigned)
            scratch.release(prev_state)
            depths.append(tuple(observation.get[depth] for depth in metrics))
            shortlist_size = _adaptive_shortlist_size(depths[-1], config.coverage)
        output_rows = state.unionByName(output_rows) if num_centroids else output_rows
        codes = scratch.result(unpacked(output_rows, "row", ["code", "error"]))
    return CompressedVectors(codes, codebooks, config.scale, tuple(depths))


def _to_integer_vectors(vectors: DataFrame, config: QuantizerConfig) -> DataFrame:
    """Scale each finite vector to an integer ``point`` and pack the other columns into ``row``.

    ``point`` is null if the vector is empty, cannot be split evenly or exceeds the maximum norm.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))
    is_encodable = (F.size(vector) > 0) & (F.size(vector) % config.parts == 0)
    is_encodable &= norm * config.scale <= config.greatest_norm
    point = F.transform(vector, lambda x: F.floor(x * config.scale).cast("int"))
    rows = (
        vectors.where(is_finite)
        .select(F.struct("*"), F.when(is_encodable, point))
        .toDF("row", "point")
    )
    return rows.withColumn("row", F.col("row").dropFields("embedding"))


def _initial_codebooks(rows: DataFrame, config: QuantizerConfig) -> np.ndarray:
    def select_seeds(candidates: DataFrame) -> list[list[int]]:
        ordered = candidates.orderBy(F.col("row.vec_id").asc_nulls_last(), "point")
        return [row.point for row in ordered.select("point").take(config.entries)]

    seeds = select_seeds(rows.dropna(subset=["point"]))
    if not seeds:
        return np.zeros((config.parts, 0, 0), np.int64)
    if len(set(map(len, seeds))) > 1:
        seeds = select_seeds(rows.where(F.size("point") == len(seeds[0])))
    return (
        np.array(seeds, np.int64)
        .reshape(len(seeds), config.parts, -1)
        .swapaxes(0, 1)
        .copy()
    )


def _assignment_step(
    state: DataFrame,
    prev_codebooks: np.ndarray | None,
    codebooks: np.ndarray,
    shortlist_size: int,
) -> DataFrame:
    """Assign subvectors to their nearest centroids, reusing any shortlists for ``prev_codebooks``."""
    num_subspaces = len(codebooks)

    def assign_centroids(block: pa.RecordBatch) -> pa.RecordBatch:
        points = (
            block["point"]
            .flatten()
            .to_numpy()
            .reshape(len(block), num_subspaces, -1)
            .astype(np.int64)
        )
        prev_shortlists = (
            None if prev_codebooks is None else _read_shortlists(block, num_subspaces)
        )
        shortlists = []
        depths = np.full((len(block), num_subspaces), shortlist_size + 1)
        for i in range(num_subspaces):
            if prev_shortlists is None:
                shortlist = Shortlist.search(points[:, i], codebooks[i], shortlist_size)
            else:
                truncated = prev_shortlists[i].narrowed(shortlist_size)
                shortlist, depths[:, i] = truncated.followed(
                    points[:, i], prev_codebooks[i], codebooks[i]
                )
            shortlists.append(shortlist.rounded())
        nearest = np.stack([s.entries[:, 0] for s in shortlists], axis=1)
        columns = {
            "row": block["row"],
            "point": block["point"],
            "nearest": _to_int16_lists(nearest),
            "error": ((codebooks[np.arange(num_subspaces), nearest] - points) ** 2).sum(
                axis=(1, 2)
            ),
            "depths": _to_int16_lists(
                (depths[:, :, None] == np.arange(shortlist_size + 2)).sum(axis=1)
            ),
            "code": _rows_to_binary(nearest),
        }
        for name in ("entries", "upper", "lower"):
            columns[name] = _rows_to_binary(
                np.stack([getattr(s, name) for s in shortlists], axis=1)
            )
        return pa.record_batch(columns)

    rows_per_block = max(
        1, _COMPONENTS_PER_BATCH // (num_subspaces * codebooks.shape[2])
    )
    schema = StructType(
        [state.schema["row"], state.schema["point"], *DataType.fromDDL(_STATE_SCHEMA)]
    )
    return state.drop("nearest").mapInArrow(
        _make_block_mapper(assign_centroids, rows_per_block), schema
    )


def _make_block_mapper(
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch], max_rows: int
) -> Callable:
    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                kernel(batch[start : start + max_rows])
                for start in range(0, len(batch), max_rows)
            )

    return map_batches


def _read_shortlists(block: pa.RecordBatch, num_subspaces: int) -> list[Shortlist]:
    centroid_ids, upper, lower = (
        tx.to_flat_buffer(block[name])[0]
        .view(dtype)
        .reshape(len(block), num_subspaces, -1)
        for name, dtype in (
            ("entries", np.uint8),
            ("upper", BOUND_TYPE),
            ("lower", BOUND_TYPE),
        )
    )
    return [
        Shortlist(centroid_ids[:, i], upper[:, i, 0], lower[:, i])
        for i in range(num_subspaces)
    ]


def _rows_to_binary(values: np.ndarray) -> pa.Array:
    """Serialise each row of ``values`` as one binary value."""
    data = np.ascontiguousarray(values).reshape(-1).view(np.uint8)
    return tx.from_flat_buffer(
        data, np.arange(len(values) + 1) * values[0].nbytes
    ).cast(pa.binary())


def _to_int16_lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.astype(np.int16).ravel())


def _update_codebooks(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Return ``codebooks`` with the centroid of each non-empty cluster set to its floored mean."""
    subvector_dim = codebooks.shape[2]
    components = state.select(
        "nearest", F.posexplode("point").alias("position", "value")
    )
    centroid_id = F.col("nearest")[
        F.floor(F.col("position") / subvector_dim).cast("int")
    ].alias("entry")
    totals = (
        components.groupBy("position", centroid_id)
        .agg(F.sum("value"), F.count("*"))
        .toArrow()
    )
    position, centroid_id, total, count = (
        column.to_numpy() for column in totals.columns
    )
    updated = codebooks.copy()
    updated[position // subvector_dim, centroid_id, position % subvector_dim] = (
        total // count
    )
    return updated


def _adaptive_shortlist_size(depths: tuple[int, ...], coverage: float) -> int:
    """Return the runner-up count needed for ``coverage`` of the subvectors that avoided a full search."""
    cumulative = np.cumsum(depths[:-1])
    current_size = len(depths) - 2
    required_size = (
        int(np.searchsorted(cumulative, coverage * cumulative[-1]))
        if cumulative[-1]
        else current_size
    )
    return min(max(required_size, 1), current_size)
