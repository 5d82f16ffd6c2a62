"""Returns and repeated lines: the rows the cleaning profiles leave out or
count twice.

Cancellations (invoice numbers with a leading 'C') are dropped by sign from
every revenue figure, so revenue is gross; :func:`returns_summary` shows what
was given back, per month.  Lines that arrive twice, identical in every
column, stay in every figure; :func:`repeated_lines` measures them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.money import amount_dec
from shopledger.operators.cleaning import AMOUNT_SQL, LINES_CTE_SQL
from shopledger.schema import RAW_COLUMNS


def is_cancellation():
    return F.col("invoice_no").startswith("C")


def returns_summary(raw: DataFrame) -> DataFrame:
    """Per calendar month of the invoice time (NULL year and month for lines
    without a time): cancelled lines and invoices, units and value given back
    (positive numbers; lines without a quantity or price add nothing), and
    the customers involved.  Input: conformed raw lines."""
    cancelled = raw.filter(is_cancellation())
    return cancelled.groupBy(F.year("invoice_ts").alias("year"), F.month("invoice_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("cancelled_lines"),
        F.count_distinct("invoice_no").alias("cancelled_invoices"),
        F.coalesce(-F.sum(F.col("quantity").cast("bigint")), F.lit(0).cast("bigint")).alias("returned_units"),
        F.coalesce((-F.sum(amount_dec())).cast("double"), F.lit(0.0)).alias("returned_value"),
        F.count_distinct("customer_id").alias("customers"),
    )


def repeated_lines(raw: DataFrame) -> DataFrame:
    """One row: all lines, distinct lines (identical in all eight columns,
    NULLs equal), groups that occur more than once, the extra copies and
    their value.  Groups on the whole row.  Hardly any line is repeated, so the
    lines are dealt out by invoice first: no task keeps all lines of its input
    file in memory, and lines of one invoice, alike in most columns, compress well."""
    groups = raw.select(*RAW_COLUMNS).repartition("invoice_no", "invoice_ts").groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    extra = F.col("copies") - F.lit(1)
    return groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0).cast("bigint")).alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("copies") > 1).alias("repeated_groups"),
        F.coalesce(F.sum(extra), F.lit(0).cast("bigint")).alias("extra_copies"),
        F.coalesce(F.sum(extra.cast("decimal(20,0)") * amount_dec()).cast("double"), F.lit(0.0)).alias(
            "extra_value"
        ),
    )


def match_returns(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line of ``raw`` with a negative quantity, with the customer's latest
    clean line of the same product up to that time; NULL without one.

    Sales and returns are read in one order per customer and product, so a
    return costs one row, however many sales precede it.  Sales at one time
    count once, by their greatest invoice number.
    """
    keys = ["customer_id", "stock_code", "invoice_ts"]
    returned = raw.filter(F.col("quantity") < 0).select("invoice_no", *keys, "quantity")
    whole = F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("invoice_ts").isNotNull()
    sales = (
        lines.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.max("invoice_no").alias("sale_no"))
        .select(*keys, F.struct(F.col("sale_no").alias("no"), F.col("invoice_ts").alias("ts")).alias("sale"))
    )
    sales_first = Window.partitionBy("customer_id", "stock_code").orderBy("invoice_ts", F.col("sale").isNull())
    so_far = sales_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = (
        returned.filter(whole)
        .unionByName(sales, allowMissingColumns=True)
        .withColumn("match", F.last("sale", ignorenulls=True).over(so_far))
        .filter(F.col("sale").isNull())
    )
    return matched.unionByName(returned.filter(~whole), allowMissingColumns=True).select(
        "invoice_no",
        *("stock_code", "customer_id", "invoice_ts", "quantity"),
        F.col("match.no").alias("sale_invoice_no"),
        F.col("match.ts").alias("sale_ts"),
        F.date_diff(F.col("invoice_ts").cast("date"), F.col("match.ts").cast("date")).alias("days_to_return"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the table ``invoice_lines``.

RETURNS_SUMMARY_SQL = f"""WITH {LINES_CTE_SQL}
SELECT CAST(year(invoice_ts) AS INTEGER) AS year, CAST(month(invoice_ts) AS INTEGER) AS month,
       count(*) AS cancelled_lines, count(DISTINCT invoice_no) AS cancelled_invoices,
       coalesce(-CAST(sum(quantity) AS BIGINT), 0) AS returned_units,
       coalesce(-CAST(sum({AMOUNT_SQL}) AS DOUBLE), 0) AS returned_value,
       count(DISTINCT customer_id) AS customers
FROM conformed WHERE starts_with(invoice_no, 'C')
GROUP BY 1, 2"""

REPEATED_LINES_SQL = f"""WITH {LINES_CTE_SQL},
g AS (SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country,
             count(*) AS copies
      FROM conformed
      GROUP BY invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country)
SELECT coalesce(CAST(sum(copies) AS BIGINT), 0) AS total_rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE copies > 1) AS repeated_groups,
       coalesce(CAST(sum(copies - 1) AS BIGINT), 0) AS extra_copies,
       coalesce(CAST(sum(CAST(copies - 1 AS DECIMAL(20,0)) * {AMOUNT_SQL}) AS DOUBLE), 0) AS extra_value
FROM g"""

MATCH_RETURNS_SQL = f"""WITH {LINES_CTE_SQL},
r AS (SELECT row_number() OVER () AS id, * FROM conformed WHERE quantity < 0),
m AS (SELECT r.*, c.invoice_no AS sale_invoice_no, c.invoice_ts AS sale_ts
      FROM r LEFT JOIN clean c
        ON c.customer_id = r.customer_id AND c.stock_code = r.stock_code AND c.invoice_ts <= r.invoice_ts
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY c.invoice_ts DESC NULLS LAST, c.invoice_no DESC NULLS LAST) = 1)
SELECT invoice_no, stock_code, customer_id, invoice_ts, quantity, sale_invoice_no, sale_ts,
       CAST(CAST(invoice_ts AS DATE) - CAST(sale_ts AS DATE) AS INTEGER) AS days_to_return
FROM m"""
