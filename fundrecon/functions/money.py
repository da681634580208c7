"""Money arithmetic: exact sums and output rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Exact type for summing money: each double is fixed to ten decimals, so a
#: sum does not depend on the order in which partitions combine.
EXACT_MONEY = "decimal(38,10)"
OUTPUT_MONEY = "decimal(38,2)"


def exact(c: Column) -> Column:
    return c.cast(EXACT_MONEY)


def round_money(c: Column) -> Column:
    """Two decimals, half away from zero (decimal rounding, not binary)."""
    return F.round(c.cast(EXACT_MONEY), 2).cast(OUTPUT_MONEY)
