"""Small test datasets. All names, IDs, phone numbers and corrupted values are synthetic."""

from __future__ import annotations

import csv
import random
from collections import defaultdict
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderlake.entities import CUSTOMERS, ENTITIES, LINES, ORDERS, PRODUCTS, Entity

FIRST_DELIVERY = datetime(2024, 1, 1, 2)


def record(entity: Entity, on: date | str = FIRST_DELIVERY, **fields) -> dict:
    """Build a raw row for the delivery date ``on``, casting non-null fields to strings."""
    delivered_at = datetime.fromisoformat(str(on))
    values = {
        name: None if value is None else str(value) for name, value in fields.items()
    }
    return {
        "file_name": f"{entity.name}_{delivered_at:%Y%m%d}.csv",
        "delivered_at": delivered_at,
    } | values


def header(order, customer="C1", day="2024-05-31", amount=10, **overrides) -> dict:
    fields = {"order_id": order, "customer_id": customer, "order_date": day}
    return record(
        ORDERS,
        **fields | {"canal": "tradicional", "order_net_amount": amount} | overrides,
    )


def line(order, line_number=1, product="P1", total=10, **overrides) -> dict:
    fields = {
        "order_id": order,
        "line_id": line_number,
        "product_id": product,
        "qty_units": 1,
    }
    return record(LINES, **fields | {"order_net_amount_replicated": total} | overrides)


def customer(customer_id, **overrides) -> dict:
    return record(CUSTOMERS, customer_id=customer_id, **overrides)


def product(product_id, **overrides) -> dict:
    return record(PRODUCTS, product_id=product_id, **overrides)


def baskets(product_lists: Sequence[Sequence[str]]) -> dict[str, list[dict]]:
    """Build header and detail rows with one order per list of products."""
    return {
        "orders_header": [header(f"O{order}") for order in range(len(product_lists))],
        "orders_detail": [
            line(f"O{order}", line_number, product_id)
            for order, product_ids in enumerate(product_lists)
            for line_number, product_id in enumerate(product_ids)
        ],
    }


def write_extracts(output_dir: Path, **rows: Sequence[dict]) -> str:
    """Write one Parquet extract per table. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    lineage = [("file_name", pa.string()), ("delivered_at", pa.timestamp("us"))]
    schemas = {
        e.name: [*((name, pa.string()) for name in e.columns), *lineage]
        for e in ENTITIES
    }
    schemas["landing_lines"] = [
        lineage[0],
        ("line_no", pa.int64()),
        ("line_text", pa.string()),
    ]
    for name, schema in schemas.items():
        table = pa.Table.from_pylist(list(rows.get(name, ())), pa.schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_csv(output_dir: Path, **rows: Sequence[dict]) -> str:
    """Write rows to CSV files by ``file_name``. An entity without rows gets a header-only file."""
    output_dir.mkdir(exist_ok=True)
    for entity in ENTITIES:
        records_by_file = defaultdict(list)
        for row in rows.get(entity.name, ()):
            records_by_file[row["file_name"]].append(
                [row.get(name) for name in entity.columns]
            )
        for name, records in (records_by_file or {f"{entity.name}.csv": []}).items():
            with open(output_dir / name, "w", newline="", encoding="utf-8") as file:
                csv.writer(file).writerows([entity.columns, *records])
    return str(output_dir)


def make_landing_lines(files: dict[str, Sequence[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows with many conflicting duplicates, month-end dates, nulls and malformed values.

    Amounts are multiples of 0.25 so that floating-point sums do not depend on summation order.
    """
    rng = random.Random(seed)
    delivery_dates = [
        FIRST_DELIVERY + timedelta(weeks=week) for week in range(0, 80, 2)
    ]
    customer_ids = [f"C{i}" for i in range(24)] + ["C0"] * 12 + ["c1", "C1 ", "Ç", "😀"]
    product_ids = [f"P{i}" for i in range(8)] + ["P0"] * 4 + ["p1", "￦", "😀"]
    categories = ["té", "té", "TÉ", "sopas", "sopas ", "arroz", "arroz", "a,b"]
    channels = ["tradicional"] * 12 + [
        "moderno",
        "Tradicional",
        " tradicional ",
        "EN LÍNEA",
    ]
    month_ends = ["2024-02-29", "2024-08-30", "2024-08-31", "2024-11-28", "2024-11-29"]
    month_ends += ["2024-11-30", "2025-01-30", "2025-01-31", "2025-02-28", "2025-03-01"]
    bad_numbers = [
        "1,5",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "\t2",
        "2\n",
        " ",
        "-",
        "٣",
    ]
    bad_dates = [
        "31/01/2024",
        "2024-02-30",
        "2024",
        "2024-1-5",
        "2024-01-05x",
        "0000-01-01",
        " ",
    ]

    def maybe_corrupt(value, bad_values=()):
        return rng.choice([None, "", *bad_values]) if rng.random() < 0.12 else value

    def random_number(max_quarters):
        value = rng.randint(-max_quarters // 8, max_quarters) / 4
        return maybe_corrupt(
            rng.choice(["{}", "{}", " {} ", "{:+}", "{:E}"]).format(value), bad_numbers
        )

    def random_flag():
        return maybe_corrupt(
            rng.choice([0, 0, 1, 2, -1, " +1 "]), ["1.0", "S", "2147483648", "\t1"]
        )

    def random_date():
        uniform_date = str(date(2024, 1, 1) + timedelta(rng.randint(0, 510)))
        iso_date = rng.choice([uniform_date] * 4 + [rng.choice(month_ends)])
        template = rng.choice(["{}", "{}", " {} ", "{}T23:59", "{} noon"])
        return maybe_corrupt(template.format(iso_date), bad_dates)

    def random_order_id():
        return maybe_corrupt(f"O{rng.randint(0, 400)}", ["O1 ", "o1"])

    headers = [
        header(
            random_order_id(),
            maybe_corrupt(rng.choice(customer_ids)),
            random_date(),
            random_number(rng.choice([40] * 9 + [4000])),
            canal=maybe_corrupt(rng.choice(channels)),
            flag_promo_pedido=random_flag(),
            order_gross_amount=random_number(60),
            on=rng.choice(delivery_dates),
        )
        for _ in range(900)
    ]
    headers += [
        header("O900", day="2025-05-31", canal="moderno", on=delivery_dates[-1])
    ]
    headers += [header(order, day="2024-06-03") for order in ("O901", "O902", "O903")]
    lines = [
        line(
            random_order_id(),
            maybe_corrupt(rng.choice([1, 2, 3, 4, "01"])),
            maybe_corrupt(rng.choice(product_ids)),
            random_number(16),
            product_category=maybe_corrupt(rng.choice(categories)),
            qty_units=random_number(24),
            unit_price=random_number(40),
            discount_amount=random_number(8),
            promo_flag=random_flag(),
            line_net_amount=random_number(40),
            on=rng.choice(delivery_dates),
        )
        for _ in range(2000)
    ]
    customers = [
        customer(
            maybe_corrupt(rng.choice(customer_ids)),
            customer_name=maybe_corrupt(
                rng.choice(['Shop "A", Ltd', " padded ", "#1", "back\\slash\\"])
            ),
            canal=maybe_corrupt(rng.choice(channels)),
            sales_zone=maybe_corrupt(rng.choice(["Norte", "Río", "norte"])),
            tax_id=maybe_corrupt(f"T{rng.randint(0, 40)}"),
            phone=maybe_corrupt(rng.choice("T0") + str(rng.randint(0, 30))),
            notes=maybe_corrupt(rng.choice(["007", "two\nlines", '""', "😀" * 3])),
            on=rng.choice(delivery_dates),
        )
        for _ in range(120)
    ]
    products = [
        product(
            maybe_corrupt(rng.choice(product_ids[1:])),
            product_name=maybe_corrupt(rng.choice("abc")),
            brand=maybe_corrupt(rng.choice(["X", "Y"])),
            list_price=random_number(40),
            on=rng.choice(delivery_dates[::8]),
        )
        for _ in range(50)
    ]
    tables = dict(
        zip((e.name for e in ENTITIES), (headers, lines, customers, products))
    )
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 10)
    return tables | {"landing_lines": make_landing_lines(EDGE_CASE_FILES)}


_ORDER_HEADER = ",".join(ORDERS.columns)
_CUSTOMER_HEADER = ",".join(CUSTOMERS.columns)

EDGE_CASE_FILES = {
    "orders_header_1.csv": [
        "",
        "  ",
        "﻿" + _ORDER_HEADER,
        'O1, C1 ,"2024,01","say ""hi""","",#,back\\',
        "O2,C2",
        "O3,a,b,c,d,e,f,surplus,",
        _ORDER_HEADER,
        "\t",
        ",,,,,,",
        "O2,C2",
    ],
    "orders_header_2.csv": [_ORDER_HEADER.upper()],
    "orders_header_3.csv": [_ORDER_HEADER.replace(",", ";"), "O1;C1"],
    "orders_header_4.csv": [
        ",".join(f'"{name}"' for name in ORDERS.columns[::-1]),
        "#1,2",
    ],
    "orders_header_5.csv": [" ", ""],
    "orders_header_6.csv.tmp": [_ORDER_HEADER, "O9"],
    "ORDERS_HEADER_7.CSV": [_ORDER_HEADER, "O9"],
    "orders_detail.csv": [
        "a,b",
        '"open,1',
        'in"side,1',
        '"x"y,1',
        '"' + 'x""' * 20000 + '",1',
    ],
    "products_1.csv": ['a,"b', "1,2,3", '1,"2', 'a,"b'],
    "customers_1.csv": [
        '﻿PHONE,route,"Customer_Id",phone, canal,NOTES',
        '1,r,C1,2,x,"a, ""b"" \\"',
        'PHONE,route,"Customer_Id",phone, canal,NOTES',
        '"",r',
        '"",r',
    ],
    "customers_2.csv": [_CUSTOMER_HEADER + ",canal", "C2,n,c,z,t,p,,last"],
}
