"""Access to cleaned orders, lines and dimensions, from raw deliveries or the stored Silver layer.

Features, reports and models take a :class:`Silver` and work the same with either source.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from orderlake.entities import (
    CUSTOMERS,
    DELIVERED_AT,
    LINES,
    ORDERS,
    PRODUCTS,
    SOURCE_FILE,
    Entity,
)
from orderlake.operators.cleaning import (
    clean,
    get_dedup_columns,
    deduplicate_latest,
    get_valid_records,
)
from orderlake.operators.joins import lookup, disable_broadcast
from orderlake.operators.modelling import (
    build_fact,
    date_bounds,
    has_skewed_orders,
    join_lines_to_orders,
)
from orderlake.sources.files import read_in_small_splits


class Silver(ABC):
    """Interface to the cleaned star schema.

    Attributes:
        orders: one row per valid order.
        fact: one row per line of those orders, plus one per order without lines.
        customers: one row per customer.
        products: one row per product.
    """

    orders: DataFrame
    fact: DataFrame
    customers: DataFrame
    products: DataFrame

    @cached_property
    def latest_date(self) -> Column:
        """The latest order date across channels, as a lazy scalar subquery that triggers no job."""
        return date_bounds(self.orders).select("last_date").scalar()

    @abstractmethod
    def sales(
        self, *columns: str, where: Column | None = None, few: bool = False
    ) -> DataFrame:
        """Select ``columns`` from fact rows that have an order line, for orders matching ``where``.

        Args:
            few: hint that ``where`` is highly selective. Affects only the query plan.
        """


class Deliveries(Silver):
    """Raw records of the four entities, cleaned on demand.

    Args:
        reader: returns an entity's rows as strings, with ``source_file`` and optionally
            ``delivered_at``.
    """

    def __init__(self, reader: Callable[[Entity], DataFrame]):
        self.raw = cache(reader)

    @classmethod
    def from_extracts(cls, spark: SparkSession, folder: str) -> Deliveries:
        """Load deliveries archived as one ``<entity>.parquet`` table per entity."""

        def read_extract(entity: Entity) -> DataFrame:
            path = f"{folder}/{entity.name}.parquet"
            extract = read_in_small_splits(spark, path, extract_schema(entity))
            return extract.withColumnRenamed("file_name", SOURCE_FILE)

        return cls(read_extract)

    def where(self, condition: Column) -> Deliveries:
        """Filter the raw rows of every entity by ``condition``."""
        return Deliveries(lambda entity: self.raw(entity).where(condition))

    def before(self, day: date) -> Deliveries:
        """Filter to rows delivered before the start of ``day``."""
        return self.where(F.col(DELIVERED_AT) < _midnight(day))

    def since(self, day: date) -> Deliveries:
        """Filter to rows delivered on or after ``day``."""
        return self.where(F.col(DELIVERED_AT) >= _midnight(day))

    def records(self, entity: Entity) -> DataFrame:
        """Return the raw rows with their lineage columns, excluding the delivery timestamp."""
        return self.raw(entity).drop(DELIVERED_AT)

    def clean(self, entity: Entity) -> DataFrame:
        return clean(self.records(entity), entity)

    def line_values(self, *columns: str, of: DataFrame | None = None) -> DataFrame:
        """Return the key and ``columns`` of cleaned lines, optionally only for orders in ``of``.

        Unused columns and the lines of other orders are pruned early to reduce cleaning work.
        """
        raw_lines = self.records(LINES)
        if of is not None:
            raw_lines = lookup(
                raw_lines, disable_broadcast(of.select("order_id")), "order_id", "semi"
            )
        return deduplicate_latest(
            get_valid_records(raw_lines, LINES).select(
                get_dedup_columns(LINES, columns)
            ),
            LINES,
        )

    def planned_fact(self) -> DataFrame:
        """Build ``fact`` with a skew-aware plan, chosen by first running a job to count lines."""
        raw_lines = self.records(LINES)
        return build_fact(
            self.orders,
            get_valid_records(raw_lines, LINES),
            has_skewed_orders(raw_lines),
        )

    @cached_property
    def orders(self) -> DataFrame:
        return self.clean(ORDERS)

    @cached_property
    def lines(self) -> DataFrame:
        """One row per valid order line, including lines with no matching order."""
        return self.clean(LINES)

    @cached_property
    def fact(self) -> DataFrame:
        return build_fact(self.orders, get_valid_records(self.records(LINES), LINES))

    @cached_property
    def customers(self) -> DataFrame:
        return self.clean(CUSTOMERS)

    @cached_property
    def products(self) -> DataFrame:
        return self.clean(PRODUCTS)

    def sales(
        self, *columns: str, where: Column | None = None, few: bool = False
    ) -> DataFrame:
        orders = self.orders if where is None else self.orders.where(where)
        line_columns = (name for name in columns if name in LINES.columns)
        lines = self.line_values(*line_columns, of=orders if few else None)
        return join_lines_to_orders(lines, orders).select(*columns)


class StoredSilver(Silver):
    """Silver data backed by a materialized fact table; filters are pushed down to the Parquet scan.

    Args:
        read_dimension: returns the stored ``dim_customer`` or ``dim_product`` table by name.
    """

    def __init__(
        self, fact: DataFrame, read_dimension: Callable[[str], DataFrame] | None = None
    ):
        self.fact = fact
        self._read_dimension = read_dimension

    @cached_property
    def orders(self) -> DataFrame:
        return self.fact.select(
            [c for c in ORDERS.columns if c in self.fact.columns]
        ).distinct()

    @cached_property
    def latest_date(self) -> Column:
        """The latest order date, computed eagerly because date filter pushdown needs a literal."""
        return F.lit(date_bounds(self.fact).select("last_date").first()[0]).cast("date")

    @cached_property
    def customers(self) -> DataFrame:
        return self._dimension("dim_customer")

    @cached_property
    def products(self) -> DataFrame:
        return self._dimension("dim_product")

    def sales(
        self, *columns: str, where: Column | None = None, few: bool = False
    ) -> DataFrame:
        df = self.fact if where is None else self.fact.where(where)
        return df.where(F.col(LINES.measure).isNotNull()).select(*columns)

    def _dimension(self, name: str) -> DataFrame:
        if self._read_dimension is None:
            raise LookupError(f"This fact table was opened without its {name}.")
        return self._read_dimension(name)


def extract_schema(entity: Entity) -> StructType:
    """Return the extract schema: CSV fields as strings, file name and delivery timestamp (UTC)."""
    return entity.text_schema.add("file_name", StringType()).add(
        DELIVERED_AT, TimestampNTZType()
    )


def _midnight(day: date) -> Column:
    return F.lit(day).cast(TimestampNTZType())
