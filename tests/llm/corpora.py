"""Small test corpora. All texts are synthetic, including the edge cases and corrupted ones."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "doc",
    "doc_key",
    "data",
    "spans",
    "component",
    "kept",
    "score",
    "n_words",
    "row",
)
MIXED_UNICODE_TEXT = "Ünï ÇODE 字字 😀 e\u0301 İ ΟΔΟΣ \x00\x1f\x7f\u00a0\u2028 "
MIXED_UNICODE_TEXT += "it's <|endoftext|> 12,5 #*$"

_SYLLABLES = "ba ke di mo lu sha ter in ol qué ñu ßo".split()


def words(seed: int, count: int, syllables: Sequence[str] = _SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: int, count: int, syllables: Sequence[str] = _SYLLABLES) -> str:
    """Generate ``count`` random words. Texts from different seeds share no passages."""
    return " ".join(words(seed, count, syllables))


def edge_case_rows() -> list[Row]:
    """Return edge cases: null, empty, blank or very long text, null ids, duplicate ids and rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "one"),
        (9005, "ONE"),
        (9006, MIXED_UNICODE_TEXT),
        (9007, "x" * 3000),
        (9008, generate_text(9008, 30_000)),
        (9009, generate_text(9009, 60)),
        (9009, generate_text(9009, 60)),
        (9009, generate_text(9010, 60)),
        (None, generate_text(9011, 60)),
        (None, None),
        (-7, "same line\nsame line\n\nsame line\r\n \nsame line"),
    ]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a DataFrame of ``rows`` plus ``CONFLICTING_COLUMNS``, in up to three partitions."""
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        pa.schema([("doc_id", pa.int64()), ("text", pa.string())]),
    )
    extra_columns = {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(table).coalesce(3).withColumns(extra_columns)


def read_stored_rows(
    data_dir: str, table: str = "documents", key: str = "doc_id"
) -> list[Row]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=[key, "text"])
    return list(zip(arrow_table[key].to_pylist(), arrow_table["text"].to_pylist()))


def assert_columns_preserved(result_df: DataFrame, docs_df: DataFrame) -> None:
    """Assert that ``result_df`` keeps the schema and extra column values of :func:`documents`."""
    assert result_df.dtypes == docs_df.dtypes
    extra_values = {
        tuple(row) for row in result_df.select(*CONFLICTING_COLUMNS).collect()
    }
    assert extra_values <= {tuple(f"own {name}" for name in CONFLICTING_COLUMNS)}
