"""What numbered deliveries of invoice lines change.

A partner shop sends its invoices in numbered deliveries and may send an invoice
again later, as a whole; the rows of its highest delivery then replace all earlier
ones.  Lines without an invoice number can't be replaced and all stay.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.money import amount_dec
from shopledger.operators.cleaning import LINES_CTE_SQL, clean_lines
from shopledger.schema import RAW_COLUMNS


def table_changes(lines: DataFrame) -> DataFrame:
    """Per delivery, every distinct line whose number of copies among the stored lines
    changed, from conformed lines with their ``delivery_no``.

    A line counts for the delivery that brought it and against the one that next brings
    its invoice.  Lines are first counted by content, and only those counts are joined
    with the short list of invoice versions, so no version is compared with another.
    """
    counts = lines.groupBy("delivery_no", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    versions = lines.select("invoice_no", "delivery_no").filter(F.col("invoice_no").isNotNull()).distinct()
    replaced = F.lead("delivery_no").over(Window.partitionBy("invoice_no").orderBy("delivery_no"))
    replacements = versions.withColumn("replaced_by", replaced).filter(F.col("replaced_by").isNotNull())
    change = lambda delivery, copies: F.struct(F.col(delivery).alias("delivery_no"), copies.alias("copies_change"))
    gone = (
        counts.join(replacements, ["invoice_no", "delivery_no"])
        .select(*RAW_COLUMNS, change("replaced_by", -F.col("copies")).alias("change"))
    )
    come = counts.select(*RAW_COLUMNS, change("delivery_no", F.col("copies")).alias("change"))
    return (
        come.unionByName(gone)
        .groupBy("change.delivery_no", *RAW_COLUMNS)
        .agg(F.sum("change.copies_change").alias("copies_change"))
        .filter(F.col("copies_change") != 0)
    )


def monthly_sales_by_delivery(changes: DataFrame) -> DataFrame:
    """Monthly sales of the clean lines as they stood after each delivery, for the months
    that it changed, from :func:`table_changes` alone.

    Revenue and lines add up.  A customer counts for a month from the delivery that brings
    their first line in it until one that takes away their last.
    """
    weighted = clean_lines(changes, keep=("delivery_no", "copies_change"))
    by_customer = weighted.groupBy("year", "month", "customer_id", "delivery_no").agg(
        F.sum(amount_dec().cast("decimal(28,4)") * F.col("copies_change").cast("decimal(10,0)")).alias("revenue"),
        F.sum("copies_change").alias("lines"),
    )
    so_far = F.sum("lines").over(Window.partitionBy("year", "month", "customer_id").orderBy("delivery_no"))
    active = (so_far > 0).cast("int") - (so_far - F.col("lines") > 0).cast("int")
    by_month = by_customer.withColumn("customers", active).groupBy("delivery_no", "year", "month").agg(
        *(F.sum(c).alias(c) for c in ("revenue", "lines", "customers"))
    )
    up_to = Window.partitionBy("year", "month").orderBy("delivery_no")
    return by_month.select(
        *("delivery_no", "year", "month"),
        F.sum("revenue").over(up_to).cast("double").alias("total_revenue"),
        F.sum("lines").over(up_to).alias("order_count"),
        F.sum("customers").over(up_to).alias("unique_customers"),
    )


def monthly_sales_after(by_delivery: DataFrame, delivery_no: int) -> DataFrame:
    """The monthly sales after one delivery, from :func:`monthly_sales_by_delivery`."""
    values = ("total_revenue", "order_count", "unique_customers")
    latest = F.max_by(F.struct(*values), "delivery_no").alias("latest")
    known = by_delivery.filter(F.col("delivery_no") <= delivery_no).groupBy("year", "month").agg(latest)
    return known.select("year", "month", *(f"latest.{v}" for v in values)).filter(F.col("order_count") > 0)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the table ``line_deliveries``.

#: The common table expressions of the cleaning, over ``delivered`` and with the delivery number.
DELIVERED_LINES_CTE_SQL = LINES_CTE_SQL.replace("SELECT invoice_no", "SELECT delivery_no, invoice_no").replace(
    "FROM invoice_lines", "FROM delivered"
)

#: All lines. DuckDB skips the test for NaN where a file's statistics, which leave NaN out, show none; text has no such statistics.
ALL_DELIVERIES_SQL = "SELECT * REPLACE (CAST(CAST(unit_price AS VARCHAR) AS DOUBLE) AS unit_price) FROM line_deliveries"

TABLE_CHANGES_SQL = f"""WITH delivered AS ({ALL_DELIVERIES_SQL}),
{DELIVERED_LINES_CTE_SQL},
stored AS (SELECT d.after, c.* FROM (SELECT DISTINCT delivery_no AS after FROM line_deliveries) d JOIN conformed c ON c.delivery_no <= d.after
           QUALIFY c.invoice_no IS NULL OR c.delivery_no = max(c.delivery_no) OVER (PARTITION BY d.after, c.invoice_no)),
following AS (SELECT after, lead(after) OVER (ORDER BY after) AS next FROM (SELECT DISTINCT after FROM stored)),
both_sides AS (SELECT after AS delivery_no, {", ".join(RAW_COLUMNS)}, 1 AS n FROM stored
               UNION ALL SELECT next, {", ".join(RAW_COLUMNS)}, -1 FROM stored JOIN following USING (after) WHERE next IS NOT NULL)
SELECT delivery_no, {", ".join(RAW_COLUMNS)}, CAST(sum(n) AS BIGINT) AS copies_change
FROM both_sides GROUP BY ALL HAVING sum(n) <> 0"""
