"""Report edge cases, including amounts that overflow the reference SQL statements."""

from __future__ import annotations

import math

import pytest

from orderlake.reports.bridge import sales_bridge
from orderlake.reports.returns import sales_after_returns
from orderlake.reports.segments import customer_abc
from tests.comparing import assert_rows
from tests.samples import header, line


@pytest.mark.parametrize("mistyped", [1e30, 1e308, math.inf])
def test_abc_classification_handles_extreme_amounts(spark, mistyped):
    sales = [("huge", mistyped), ("usual", 12.5), ("small", 0.01), ("none", 0.0)]
    classes = customer_abc(
        spark.createDataFrame(sales, ["customer_id", "ventas_total_3m"])
    )
    expected = [("huge", 1, 1.0, "A"), ("usual", 2, 1.0, "C"), ("small", 3, 1.0, "C")]
    assert_rows(classes.drop("sales"), expected)


def test_sales_bridge_separates_volume_price_mix_and_assortment_effects(deliver):
    items_by_order = {
        "then": [("cheap", 10, 10), ("dear", 10, 30), ("lost", 1, 7)],
        "now": [
            ("cheap", 10, 11),
            ("dear", 30, 99),
            ("new", 1, 5),
            (None, 1, 9),
            ("dear", 1, 0),
        ],
        "too early": [("cheap", 1, 1)],
    }
    lines = [
        line(order_id, line_id, product, qty_units=units, line_net_amount=sales)
        for order_id, items in items_by_order.items()
        for line_id, (product, units, sales) in enumerate(items)
    ]
    lines.append(line("now", 9, "cheap", product_category="other", line_net_amount=2))
    order_dates = {"then": "2023-03-01", "now": "2024-05-31", "too early": "2023-02-28"}
    headers = [header(order_id, day=day) for order_id, day in order_dates.items()]
    assert_rows(
        sales_bridge(deliver(orders_header=headers, orders_detail=lines)),
        [
            (None, 47.0, 115.0, 7.0, 5.0, 2.0, 1.1, 1.25),
            ("other", 0.0, 2.0, 0.0, 2.0, *[None] * 3),
        ],
    )


def test_only_later_reversals_cancel_orders_and_unmatched_reversals_are_credits(
    deliver,
):
    later = "2024-06-01"
    headers = [
        header("O1", "cancelled"),
        header("O1", "someone else", "2030-01-01", -1, on=later),
        header("O2", "kept", on=later),
        header("O2", "kept", amount=-10, on=later),
        *[header("N1", "kept", amount=-12.5)] * 2,
        header("N2", "kept", "2024-06-01", -1),
        header(None, "kept"),
    ]
    assert_rows(
        sales_after_returns(deliver(orders_header=headers)),
        [
            ("cancelled", 1, 10.0, 1, 10.0, 0, 0.0, 0.0, False),
            ("kept", 1, 10.0, 0, 0.0, 1, 12.5, -2.5, True),
        ],
    )
