"""Feature configuration: sales channel, trailing window length and as-of date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import in_window
from orderlake.sources.silver import Silver


@dataclass(frozen=True)
class FeatureSpec:
    """Feature computation settings. The defaults produce the published ``dim_features``.

    Attributes:
        channel: Sales channel, matched exactly against the orders' ``canal`` column.
        months: Length of the trailing window in calendar months.
        as_of: Window end date. If set, orders with a later or null date are excluded. Defaults
            to the latest order date across all channels rather than the current date, so that
            reruns on the same data are deterministic.
        amount: Order line column that holds the replicated order total.
        undefined_gap: Default mean gap for customers with fewer than two dated orders.
    """

    channel: str = "tradicional"
    months: int = 3
    as_of: date | None = None
    amount: str = "order_net_amount_replicated"
    undefined_gap: float | None = 0.0

    def __post_init__(self) -> None:
        if self.months < 1:
            raise ValueError(
                f"The window must span at least one month, not {self.months}."
            )

    @property
    def suffix(self) -> str:
        """Column name suffix for windowed features."""
        return f"_{self.months}m"

    def anchor(self, silver: Silver) -> Column:
        """Return the window's inclusive end date."""
        return silver.latest_date if self.as_of is None else F.lit(self.as_of)

    def in_channel(self) -> Column:
        return F.col("canal") == self.channel

    def is_recent(self, silver: Silver) -> Column:
        """Return a predicate for the channel's orders within the trailing window."""
        return self.in_channel() & in_window(
            F.col("order_date"), self.anchor(silver), self.months
        )

    def in_dated_history(self) -> Column:
        """Return a predicate for the channel's orders dated on or before the anchor date."""
        day = F.col("order_date")
        return self.in_channel() & (
            day.isNotNull() if self.as_of is None else day <= self.as_of
        )

    def dated_history(self, orders_df: DataFrame) -> DataFrame:
        return orders_df.where(self.in_dated_history())


DEFAULT_SPEC = FeatureSpec()
