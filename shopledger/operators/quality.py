"""Data quality: spellings that the analyses keep apart, and invoices whose
lines disagree.

Country texts are compared exactly everywhere ('germany' and ' Germany' are
separate markets), and product codes can be sold under several names.
These jobs show where that happens, so the source systems can be fixed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.text import title_case
from shopledger.operators.cleaning import LINES_CTE_SQL, TITLE_CASE_SQL


def country_spellings(raw: DataFrame) -> DataFrame:
    """One row per spelling of a country name that is written more than one
    way (after dropping spaces at both ends and lower-casing): the shared
    key, the spelling, its lines, and how many spellings the key has.  The
    spelling count comes from a window over the per-spelling rows, which
    Spark streams and spills, so no group is ever held as one value."""
    key = F.lower(F.trim(F.col("country")))
    per_spelling = (
        raw.filter(F.col("country").isNotNull())
        .groupBy(key.alias("country_key"), F.col("country"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return (
        per_spelling.withColumn("spellings", F.count(F.lit(1)).over(Window.partitionBy("country_key")))
        .filter(F.col("spellings") > 1)
        .select("country_key", "country", "lines", "spellings")
    )


def product_name_variants(raw: DataFrame) -> DataFrame:
    """One row per stock code sold under more than one raw name: raw names,
    names left after trimming and title-casing, and lines.  Codes whose
    variants all merge after cleaning have ``clean_names`` = 1.  The distinct
    counts read one row per code and name, not every line."""
    named = raw.filter(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
    return (
        named.groupBy("stock_code", "description")
        .agg(F.count(F.lit(1)).alias("lines"))
        .groupBy("stock_code")
        .agg(
            F.count(F.lit(1)).alias("raw_names"),
            F.count_distinct(title_case("description")).alias("clean_names"),
            F.sum("lines").alias("lines"),
        )
        .filter(F.col("raw_names") > 1)
    )


def inconsistent_invoices(raw: DataFrame) -> DataFrame:
    """One row per invoice number whose lines do not all carry the same
    customer, time and country (distinct non-NULL values counted), with its
    lines and the number of distinct customers, times and countries.  The
    distinct counts read one row per combination, usually one per invoice."""
    per_invoice = (
        raw.filter(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no", "customer_id", "invoice_ts", "country")
        .agg(F.count(F.lit(1)).alias("lines"))
        .groupBy("invoice_no")
        .agg(
            F.sum("lines").alias("lines"),
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("invoice_ts").alias("times"),
            F.count_distinct("country").alias("countries"),
        )
    )
    return per_invoice.filter((F.col("customers") > 1) | (F.col("times") > 1) | (F.col("countries") > 1))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the table ``invoice_lines``.

COUNTRY_SPELLINGS_SQL = f"""WITH {LINES_CTE_SQL},
s AS (SELECT lower(trim(country, ' ')) AS country_key, country, count(*) AS lines
      FROM conformed WHERE country IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, count(*) OVER (PARTITION BY country_key) AS spellings FROM s)
SELECT country_key, country, lines, spellings FROM c WHERE spellings > 1"""

PRODUCT_NAME_VARIANTS_SQL = f"""WITH {LINES_CTE_SQL}
SELECT stock_code, count(DISTINCT description) AS raw_names,
       count(DISTINCT {TITLE_CASE_SQL}) AS clean_names, count(*) AS lines
FROM conformed WHERE stock_code IS NOT NULL AND description IS NOT NULL
GROUP BY stock_code HAVING count(DISTINCT description) > 1"""

INCONSISTENT_INVOICES_SQL = f"""WITH {LINES_CTE_SQL}
SELECT invoice_no, count(*) AS lines, count(DISTINCT customer_id) AS customers,
       count(DISTINCT invoice_ts) AS times, count(DISTINCT country) AS countries
FROM conformed WHERE invoice_no IS NOT NULL
GROUP BY invoice_no
HAVING count(DISTINCT customer_id) > 1 OR count(DISTINCT invoice_ts) > 1 OR count(DISTINCT country) > 1"""
