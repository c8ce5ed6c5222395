"""Process multiple trailing windows together without duplicating payments per window."""

import operator
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerwatch.plans.ledger import WINDOW_DAYS, days_before, filter_to_window

AS_OF_DATE = "as_of_date"
# Window membership is stored as a bitmask in a signed 64-bit integer.
MAX_WINDOWS = 63


@dataclass(frozen=True)
class Windows:
    """A set of trailing windows with distinct end dates. The windows may overlap."""

    ends: tuple[date, ...]

    def __post_init__(self) -> None:
        if len(self.ends) > MAX_WINDOWS:
            raise ValueError(f"one pass covers at most {MAX_WINDOWS} as-of dates")

    def select(self, transactions: DataFrame) -> DataFrame:
        """Return the transactions from the start of the first window to the end of the last."""
        extra_days = (max(self.ends) - min(self.ends)).days if self.ends else 0
        return filter_to_window(
            transactions, max(self.ends, default=None), WINDOW_DAYS + extra_days
        )

    def of_date(self) -> Column:
        """Return the `windows` bitmask, with a bit set for each window containing `tx_date`."""
        tx_date = F.col("tx_date")
        bits = [
            F.when(
                tx_date.between(days_before(end_date, WINDOW_DAYS - 1), end_date),
                1 << bit,
            ).otherwise(0)
            for bit, end_date in enumerate(self.ends)
        ]
        return reduce(operator.add, bits, F.lit(0).cast("long")).alias("windows")

    def spread(self, aggregates: DataFrame, id_column: str) -> DataFrame:
        """Explode each row into one row per window in its bitmask, identified by `as_of_date`.

        Repartitions the few aggregate rows by entity first to avoid shuffling the exploded rows.
        """
        end_dates = F.posexplode(F.lit(list(self.ends)).cast("array<date>")).alias(
            "bit", AS_OF_DATE
        )
        exploded = aggregates.repartition(id_column).select("*", end_dates)
        return exploded.where(F.bit_get("windows", "bit") == 1)
