"""Fixed-decimal text of report numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_decimals(value: Column, digits: int = 2) -> Column:
    """The double rounded to ``digits`` decimals as text, ties to even on its exact binary value.

    0.125 gives ``0.12``, 2.675 gives ``2.67`` (its binary value lies below 2.675) and 1234.5
    gives ``1234.50``. The sign is kept; there is no thousands separator and no exponent. Null
    stays null. ``format_number`` rounds half to even on the exact binary value of the double;
    only its grouping commas are removed.
    """
    if digits < 0:
        raise ValueError("digits must be non-negative")
    return F.when(value.isNotNull(), F.regexp_replace(F.format_number(value, digits), ",", ""))
