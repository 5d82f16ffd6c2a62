"""Composite runs: the fourteen main results, the full run with export and
report, and the light-profile run behind the dashboard.

``run_all`` only builds plans; each result is computed when it is written or
collected.  The runs first store small summary tables, with four passes over the
clean lines, and derive all main results from those.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.config import DEFAULT_SETTINGS, AnalysisSettings
from shopledger.operators import cleaning, customers, geography, products, profiling, temporal
from shopledger.operators.reporting import report_lines
from shopledger.schema import RAW_COLUMNS
from shopledger.sources import storage

log = logging.getLogger(__name__)

MAIN_RESULTS = (
    "kpis",
    "top_products_by_quantity",
    "top_products_by_revenue",
    "customer_segments",
    "segment_summary",
    "top_customers",
    "hourly_sales",
    "daily_sales",
    "monthly_sales",
    "peak_hours",
    "country_analysis",
    "category_analysis",
    "customer_retention",
    "retention_summary",
)

LIGHT_RESULTS = (
    "raw_overview",
    "top_products_by_quantity_light",
    "top_spenders_with_invoices",
    "top_countries_light",
    "monthly_trend",
    "top_descriptions",
    "spend_histogram",
    "basket_summary",
)


#: The small tables that all main results derive from: these take one pass over the lines each,
SUMMARIES = {
    "customer_months": customers.customer_month_rows,
    "products": products.product_rows,
    "hours": temporal.hour_rows,
    "months": temporal.monthly_sales,
}

#: and these derive from ``customer_months``.
CUSTOMER_SUMMARIES = {
    "customers": customers.customers_from_months,
    "customer_countries": customers.customer_countries_from_months,
}

LIGHT_SUMMARIES = {"customers": customers.light_customer_rows, "products": products.light_product_rows}


def summaries(lines: DataFrame) -> dict[str, DataFrame]:
    """The summary tables of clean lines, as lazy DataFrames."""
    return _with_customers({name: summarize(lines) for name, summarize in SUMMARIES.items()})


def _with_customers(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return tables | {name: summarize(tables["customer_months"]) for name, summarize in CUSTOMER_SUMMARIES.items()}


def stored_summaries(lines: DataFrame, path: str, reuse: bool = False) -> dict[str, DataFrame]:
    """:func:`summaries`, stored under ``path`` as :func:`stored` does, those of
    the lines first."""
    first = stored({name: summarize(lines) for name, summarize in SUMMARIES.items()}, path, reuse)
    return first | stored({name: df for name, df in _with_customers(first).items() if name in CUSTOMER_SUMMARIES}, path, reuse)


def stored(tables: dict[str, DataFrame], path: str, reuse: bool = False) -> dict[str, DataFrame]:
    """``tables`` written under ``path`` and read back.  With ``reuse``, a
    complete stored copy is taken as it is, so ``path`` must then be specific to
    the data that the tables derive from."""

    def store(name: str) -> str:
        place = f"{path}/{name}"
        return (reuse and storage.latest_version(tables[name].sparkSession, place)) or storage.write_table(tables[name], place)

    versions = storage.run_concurrently([lambda n=n: store(n) for n in tables])
    return {name: df.sparkSession.read.parquet(version) for (name, df), version in zip(tables.items(), versions)}


def run_all(lines: DataFrame, settings: AnalysisSettings = DEFAULT_SETTINGS) -> dict[str, DataFrame]:
    """The fourteen main results over clean lines, as lazy DataFrames."""
    return results_from(summaries(lines), settings)


def results_from(summaries: dict[str, DataFrame], settings: AnalysisSettings = DEFAULT_SETTINGS) -> dict[str, DataFrame]:
    """The fourteen main results from the summary tables, without reading the lines again."""
    cust, prod, hours = summaries["customers"], summaries["products"], summaries["hours"]
    segments = customers.segments_from_rows(cust, settings.high_value, settings.medium_value)
    retention = customers.retention_from_rows(cust, settings.occasional_max, settings.regular_max)
    return {
        "kpis": profiling.kpis_from_rows(cust, prod),
        "top_products_by_quantity": products.rank_by_quantity(prod, settings.top_products),
        "top_products_by_revenue": products.rank_by_revenue(prod, settings.top_products),
        "customer_segments": segments,
        "segment_summary": customers.segment_summary(segments),
        "top_customers": customers.rank_customers(summaries["customer_countries"], settings.top_customers),
        "hourly_sales": temporal.hourly_from_rows(hours),
        "daily_sales": temporal.daily_from_rows(hours),
        "monthly_sales": summaries["months"],
        "peak_hours": temporal.rank_hours(hours, settings.peak_hours),
        "country_analysis": geography.countries_from_pairs(summaries["customer_countries"]),
        "category_analysis": products.categories_from_rows(prod),
        "customer_retention": retention,
        "retention_summary": customers.retention_summary(retention),
    }


def run_light(
    raw: DataFrame, settings: AnalysisSettings = DEFAULT_SETTINGS, stage: str | None = None
) -> dict[str, DataFrame]:
    """The eight light-profile results: the raw profile, then best sellers,
    top spenders, top countries, monthly trend, top names, spend histogram
    and basket figures over light lines.  With a folder ``stage``, the
    per-customer and per-product rows are stored there once for all results
    that derive from them."""
    light = cleaning.clean_lines_light(raw, settings.min_quantity, settings.min_unit_price)
    rows = {name: summarize(light) for name, summarize in LIGHT_SUMMARIES.items()}
    if stage:
        rows = stored(rows, stage)
    n = settings.top_light
    return {
        "raw_overview": profiling.raw_overview(raw),
        "top_products_by_quantity_light": products.rank_light_products(rows["products"], n),
        "top_spenders_with_invoices": customers.rank_spenders_with_invoices(rows["customers"], n),
        "top_countries_light": geography.top_countries_light(light, n),
        "monthly_trend": temporal.monthly_trend(light),
        "top_descriptions": products.rank_descriptions(rows["products"], n),
        "spend_histogram": customers.histogram_from_rows(rows["customers"], settings.histogram_bins),
        "basket_summary": profiling.basket_summary(light),
    }


def clean_and_store(raw: DataFrame, path: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Clean raw lines by the full profile and store them as the new version
    of the table at ``path``; the cleaning funnel and the dataset summary are
    stored beside it (``<path>_reports``) and logged.  Returns the rows read
    back."""
    spark = raw.sparkSession
    version = storage.write_processed(
        cleaning.clean_lines(raw, settings.min_quantity, settings.min_unit_price), path
    )
    stored = storage.read_processed_version(spark, version)
    storage.run_concurrently(
        [
            lambda: _store_report(
                cleaning.cleaning_funnel(raw, settings.min_quantity, settings.min_unit_price),
                f"{path}_reports/cleaning_funnel",
                "cleaning funnel",
            ),
            lambda: _store_report(
                profiling.dataset_summary(stored), f"{path}_reports/dataset_summary", "dataset summary"
            ),
        ]
    )
    return stored


def _store_report(df: DataFrame, path: str, what: str) -> None:
    version = storage.write_table(df, path)
    row = df.sparkSession.read.parquet(version).first()
    log.info("%s: %s", what, row.asDict() if row else {})


def load_or_build(raw: DataFrame, path: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The stored clean lines at ``path`` when a complete version exists (no
    freshness check); otherwise build, store and read them back.  A version
    whose write was cut short has no commit marker and is never returned."""
    spark = raw.sparkSession
    if storage.is_complete(spark, path):
        return storage.read_processed(spark, path)
    return clean_and_store(raw, path, settings)


def write_report(results: dict[str, DataFrame], path: str) -> DataFrame:
    """Write the business report as one small text file and return its lines."""
    lines = report_lines(results)
    ordered = lines.orderBy("section_no", "line_no")
    ordered.select("text").coalesce(1).write.text(storage.new_version(path))
    return lines


def staged_results(lines: DataFrame, work_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> dict[str, DataFrame]:
    """The fourteen main results from summary tables stored in ``work_dir``."""
    return results_from(stored_summaries(lines, f"{work_dir}/stage"), settings)


def full_analysis_run(
    raw: DataFrame, work_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS, clean_table: str | None = None
) -> DataFrame:
    """Load or build the clean table (at ``clean_table``, by default in
    ``work_dir``), compute the fourteen results, export them as JSON Lines,
    write the text report.  Returns one row per result with its row count, read
    back from the export."""
    lines = load_or_build(raw, clean_table or f"{work_dir}/clean_lines", settings)
    _store_report(profiling.dataset_summary(lines), f"{work_dir}/reports/dataset_summary", "dataset summary")
    results = staged_results(lines, work_dir, settings)
    exported = storage.export_json(results, f"{work_dir}/export")
    write_report(storage.read_exported(results, f"{work_dir}/export"), f"{work_dir}/reports/report_text")
    return exported.select("result_name", F.col("records").alias("row_count"))


def simple_analysis_run(raw: DataFrame, work_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The light-profile run: log the rows the light profile removes, store
    each of the eight results as a table for the dashboard and return their
    row counts, read back from the stored tables."""
    spark: SparkSession = raw.sparkSession
    _store_report(
        cleaning.cleaning_funnel(raw, settings.min_quantity, settings.min_unit_price).select(
            "initial_rows", "light_rows", "light_removed"
        ),
        f"{work_dir}/reports/light_profile",
        "light profile",
    )
    results = run_light(raw, settings, f"{work_dir}/stage")
    paths = {name: f"{work_dir}/dashboard/{name}" for name in results}
    written = storage.run_concurrently(
        [lambda n=n, d=d: storage.write_table(d, paths[n]) for n, d in results.items()]
    )
    versions = dict(zip(results, written))
    counts = [
        spark.read.parquet(versions[name]).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("result_name"), "row_count"
        )
        for name in results
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def load_all_sources(sources: dict[str, DataFrame], work_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Store the raw lines of all ``sources`` as one table, and the clean lines
    made from it as another; returns the clean lines with their ``source``.

    Each run replaces both tables by new versions, so running again doubles
    nothing and new lines join the old ones.
    """
    raw = None
    for name, lines in sources.items():
        named = lines.select(*RAW_COLUMNS, F.lit(name).alias("source"))
        raw = named if raw is None else raw.unionByName(named)
    stored = raw.sparkSession.read.parquet(storage.write_table(raw, f"{work_dir}/raw_lines"))
    kept = cleaning.clean_lines(stored, settings.min_quantity, settings.min_unit_price, keep=("source",))
    return raw.sparkSession.read.parquet(storage.write_table(kept, f"{work_dir}/clean_lines"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the table ``invoice_lines``: row counts of the
# results of each run, from the results' own reference queries.

def _row_counts_sql(queries: dict[str, str], column: str = "row_count") -> str:
    parts = [
        f"SELECT '{name}' AS result_name, (SELECT count(*) FROM ({sql}) q) AS {column}"
        for name, sql in queries.items()
    ]
    return "\nUNION ALL\n".join(parts)


_MAIN_RESULT_SQL = (
    {
        "kpis": profiling.KPIS_SQL,
        "top_products_by_quantity": products.TOP_PRODUCTS_BY_QUANTITY_SQL,
        "top_products_by_revenue": products.TOP_PRODUCTS_BY_REVENUE_SQL,
        "customer_segments": customers.CUSTOMER_SEGMENTS_SQL,
        "segment_summary": customers.SEGMENT_SUMMARY_SQL,
        "top_customers": customers.TOP_CUSTOMERS_SQL,
        "hourly_sales": temporal.HOURLY_SALES_SQL,
        "daily_sales": temporal.DAILY_SALES_SQL,
        "monthly_sales": temporal.MONTHLY_SALES_SQL,
        "peak_hours": temporal.PEAK_HOURS_SQL,
        "country_analysis": geography.COUNTRY_ANALYSIS_SQL,
        "category_analysis": products.CATEGORY_ANALYSIS_SQL,
        "customer_retention": customers.CUSTOMER_RETENTION_SQL,
        "retention_summary": customers.RETENTION_SUMMARY_SQL,
    }
)

FULL_ANALYSIS_ROW_COUNTS_SQL = _row_counts_sql(_MAIN_RESULT_SQL)

EXPORT_RECORDS_SQL = _row_counts_sql(_MAIN_RESULT_SQL, column="records")

LIGHT_RUN_ROW_COUNTS_SQL = _row_counts_sql(
    {
        "raw_overview": profiling.RAW_OVERVIEW_SQL,
        "top_products_by_quantity_light": products.TOP_PRODUCTS_BY_QUANTITY_LIGHT_SQL,
        "top_spenders_with_invoices": customers.TOP_SPENDERS_WITH_INVOICES_SQL,
        "top_countries_light": geography.TOP_COUNTRIES_LIGHT_SQL,
        "monthly_trend": temporal.MONTHLY_TREND_SQL,
        "top_descriptions": products.TOP_DESCRIPTIONS_SQL,
        "spend_histogram": customers.SPEND_HISTOGRAM_SQL,
        "basket_summary": profiling.BASKET_SUMMARY_SQL,
    }
)
