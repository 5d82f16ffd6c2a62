"""Exact money arithmetic.

Prices are held as doubles rounded to four decimal places.  Summing doubles
gives results that depend on partition and summing order, which can move a
customer across a segment threshold or change a ranking between runs.  So
every amount is summed as ``DECIMAL`` (exact and order-independent) and cast
to ``DOUBLE`` only on output; means are the exact sum over the count.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,4)"
QUANTITY_TYPE = "decimal(10,0)"


def price_dec(col: str | Column = "unit_price") -> Column:
    """Unit price as a four-place decimal."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(PRICE_TYPE)


def amount_dec(quantity: str | Column = "quantity", price: str | Column = "unit_price") -> Column:
    """Line amount ``quantity * unit_price`` as an exact decimal(29,4)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return q.cast(QUANTITY_TYPE) * price_dec(price)


def exact_mean(sum_col: Column, count_col: Column) -> Column:
    """``sum / count`` as a double; NULL when the count is zero."""
    return F.try_divide(sum_col.cast("double"), count_col.cast("double"))
