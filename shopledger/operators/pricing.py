"""Prices over time, and whether returns were paid back at a price once charged."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.money import PRICE_TYPE, price_dec
from shopledger.operators.cleaning import LINES_CTE_SQL

WINDOW_DAYS = 90


def price_history(lines: DataFrame) -> DataFrame:
    """Periods of constant price per product, from clean lines with a code and time.

    A date's price is the highest of its lines, as discounts lower single lines.
    Lines are first summed up per product and date, so a product sold on every
    line of a billion still has one row a date where prices are compared.
    """
    days = (
        lines.filter(F.col("stock_code").isNotNull() & F.col("invoice_ts").isNotNull())
        .groupBy("stock_code", "invoice_date")
        .agg(F.max(price_dec()).alias("price"), F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity").cast("bigint")).alias("units"))
    )
    in_time = Window.partitionBy("stock_code").orderBy("invoice_date")
    changed = F.coalesce(F.col("price") != F.lag("price").over(in_time), F.lit(True))
    return (
        days.withColumn("changed", changed.cast("int"))
        .withColumn("period", F.sum("changed").over(in_time))
        .groupBy("stock_code", "period")
        .agg(
            F.min("invoice_date").alias("valid_from"),
            F.max("invoice_date").alias("valid_to"),
            F.first("price").cast("double").alias("unit_price"),
            F.sum("lines").alias("order_count"),
            F.sum("units").alias("total_quantity"),
        )
        .drop("period")
    )


def return_price_check(raw: DataFrame, periods: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Every returned line of ``raw`` with the highest price of its product in the
    ``window_days`` dates up to the return, from :func:`price_history`, and what was paid back above it.

    Each product and return date is asked once.  Time is cut into buckets as
    long as the window, which therefore touches two of them, and joined by
    product and bucket: the join grows with the periods near a date, not with all of them.
    """
    returned = raw.filter(F.col("quantity") < 0).withColumn("day", F.col("invoice_ts").cast("date"))
    bucket = lambda day: F.floor(F.unix_date(day) / window_days)
    first_day = F.date_sub("day", window_days - 1)
    asked = (
        returned.select("stock_code", "day")
        .dropna()
        .distinct()
        .withColumn("bucket", F.explode(F.array_distinct(F.array(bucket(F.col("day")), bucket(first_day)))))
    )
    charged = periods.select(
        *("stock_code", "valid_from", "valid_to", F.col("unit_price").alias("price")),
        F.explode(F.sequence(bucket(F.col("valid_from")), bucket(F.col("valid_to")))).alias("bucket"),
    )
    highest = (
        asked.join(charged, ["stock_code", "bucket"])
        .filter((F.col("valid_from") <= F.col("day")) & (F.col("valid_to") >= first_day))
        .groupBy("stock_code", "day")
        .agg(F.max("price").alias("highest_price"))
    )
    above = (price_dec() - price_dec("highest_price")) * -F.col("quantity").cast("bigint")
    return returned.join(highest, ["stock_code", "day"], "left").select(
        *("invoice_no", "stock_code", "invoice_ts", "quantity", "unit_price", "highest_price"),
        F.when(above > 0, above).when(above.isNotNull(), 0).cast("double").alias("overpaid"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the table ``invoice_lines``.

PRICE_HISTORY_SQL = f"""WITH {LINES_CTE_SQL},
d AS (SELECT stock_code, invoice_date, max(CAST(unit_price AS {PRICE_TYPE})) AS price, count(*) AS n, sum(quantity) AS units
      FROM clean WHERE stock_code IS NOT NULL AND invoice_ts IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY invoice_date)
              - row_number() OVER (PARTITION BY stock_code, price ORDER BY invoice_date) AS run FROM d)
SELECT stock_code, min(invoice_date) AS valid_from, max(invoice_date) AS valid_to, CAST(price AS DOUBLE) AS unit_price,
       CAST(sum(n) AS BIGINT) AS order_count, CAST(sum(units) AS BIGINT) AS total_quantity
FROM r GROUP BY stock_code, price, run"""

RETURN_PRICE_CHECK_SQL = f"""WITH h AS ({PRICE_HISTORY_SQL}),
{LINES_CTE_SQL},
r AS (SELECT row_number() OVER () AS id, * FROM conformed WHERE quantity < 0),
m AS (SELECT r.id, max(h.unit_price) AS highest_price
      FROM r JOIN h ON h.stock_code = r.stock_code AND h.valid_from <= CAST(r.invoice_ts AS DATE)
                   AND h.valid_to > CAST(r.invoice_ts AS DATE) - 90 GROUP BY 1)
SELECT invoice_no, stock_code, invoice_ts, quantity, unit_price, highest_price,
       CASE WHEN unit_price IS NOT NULL AND highest_price IS NOT NULL THEN
         CAST(greatest((CAST(unit_price AS {PRICE_TYPE}) - CAST(highest_price AS {PRICE_TYPE})) * -quantity, 0) AS DOUBLE) END AS overpaid
FROM r LEFT JOIN m USING (id)"""
