"""Persistent mapping from natural keys to integer surrogate keys that are stable across loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.joins import lookup
from orderlake.operators.ranking import running_totals
from orderlake.sources.ledger import ENTRY, Ledger
from orderlake.workspace import ScratchSpace


class KeyRegistry:
    """Assigns each ``natural_key`` value a gapless surrogate key, from 1, in the column ``name``.

    A surrogate key is committed before it can be used, and is never changed or reassigned.
    Null is treated as a regular value. The registry supports only one writer at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, natural_key: Sequence[str], name: str
    ):
        self.natural_key = list(natural_key)
        self.name = name
        self._ledger = Ledger(spark, path)

    def read(self) -> DataFrame:
        """Return every registered natural key with its surrogate key."""
        return self._ledger.read().drop(ENTRY)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add surrogate keys to ``df``, registering new natural keys in sorted order.

        Sorted key ranges are numbered in parallel, so no single task processes all keys. The result
        does not depend on row order, partitioning or retries. ``df`` is evaluated more than once.
        """
        new_keys = df.select(*self.natural_key).distinct()
        latest_entry = self._ledger.latest()
        max_key = 0
        if latest_entry:
            new_keys = lookup(
                new_keys, self.read(), self.natural_key, "anti", null_matches=True
            )
            max_key = self._ledger.note(latest_entry)["greatest"] or 0
        with ScratchSpace(df.sparkSession) as scratch:
            key_counts = new_keys.withColumn("_keys", F.lit(1))
            numbered_keys = running_totals(
                key_counts, ["_keys"], self.natural_key, keep=scratch.keep
            )
            surrogate_key = (F.col("_keys_through") + max_key).alias(self.name)
            self._ledger.append(
                numbered_keys.select(*self.natural_key, surrogate_key),
                even_if_empty=not latest_entry,
                greatest=F.max(self.name),
            )
        return lookup(df, self.read(), self.natural_key, null_matches=True)
