"""Running totals over a whole table in two passes, without bringing its rows together."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def totals_before(rows: DataFrame, part: str, amount: Column) -> tuple[DataFrame, int]:
    """What all lower-numbered partitions hold of ``amount``, for each of ``part``, and the grand total.

    ``part`` numbers the tasks that wrote ``rows``. One row for each of them
    comes to the driver, so the first result is small enough to broadcast.
    """
    found = sorted(tuple(r) for r in rows.groupBy(part).agg(F.sum(amount)).collect())
    ends = list(accumulate((total for _, total in found), initial=0))
    before = [(k, end) for (k, _), end in zip(found, ends, strict=False)]
    return rows.sparkSession.createDataFrame(before, f"{part} long, before long"), ends[-1]
