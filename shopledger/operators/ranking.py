"""Top-n with a rank column.

``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``: every task keeps
its own n best rows and only those n x tasks rows meet in one place.  The rank
is numbered afterwards over the n survivors only, so no window ever sorts the
whole input in a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with ``rank_col`` 1..n first.

    ``order`` should break every tie (end with the grouping keys) so the
    result is repeatable.
    """
    best = df.orderBy(*order).limit(n)
    numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(rank_col, *[c for c in df.columns])
