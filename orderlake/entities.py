"""Columns, business keys, types and validation rules for the four CSV source entities."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.types import StringType, StructField, StructType

from orderlake.functions.parsing import read_date, read_flag, read_number

SOURCE_FILE = "source_file"
LOAD_TIME = "ingestion_timestamp"
DELIVERED_AT = "delivered_at"


@dataclass(frozen=True, eq=False)
class Entity:
    """Schema and validation rules for one source entity.

    Attributes:
        name: Table name, also used as the prefix of the entity's file names.
        columns: Expected CSV columns. Their order is also the tie-break order for deduplication.
        key: Business key. Source data may contain duplicate keys, and nulls compare as equal.
        readers: Parser for each non-string column.
        measure: Optional column that must be positive for a row to be valid.
    """

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    readers: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    measure: str | None = None

    @property
    def file_pattern(self) -> str:
        return f"{self.name}*.csv"

    @property
    def text_schema(self) -> StructType:
        return StructType([StructField(name, StringType()) for name in self.columns])


ORDERS = Entity(
    name="orders_header",
    columns=(
        "order_id",
        "customer_id",
        "order_date",
        "canal",
        "flag_promo_pedido",
        "order_net_amount",
        "order_gross_amount",
    ),
    key=("order_id",),
    readers={
        "order_date": read_date,
        "flag_promo_pedido": read_flag,
        "order_net_amount": read_number,
        "order_gross_amount": read_number,
    },
    measure="order_net_amount",
)

LINES = Entity(
    name="orders_detail",
    columns=(
        "order_id",
        "line_id",
        "product_id",
        "product_category",
        "qty_units",
        "unit_price",
        "discount_amount",
        "promo_flag",
        "line_net_amount",
        "order_net_amount_replicated",
    ),
    key=("order_id", "line_id"),
    readers={
        "qty_units": read_number,
        "unit_price": read_number,
        "discount_amount": read_number,
        "promo_flag": read_flag,
        "line_net_amount": read_number,
        "order_net_amount_replicated": read_number,
    },
    measure="qty_units",
)

CUSTOMERS = Entity(
    name="customers",
    columns=(
        "customer_id",
        "customer_name",
        "canal",
        "sales_zone",
        "tax_id",
        "phone",
        "notes",
    ),
    key=("customer_id",),
)

PRODUCTS = Entity(
    name="products",
    columns=(
        "product_id",
        "product_name",
        "product_category",
        "brand",
        "list_price",
        "description",
    ),
    key=("product_id",),
)

ENTITIES = (ORDERS, LINES, CUSTOMERS, PRODUCTS)
