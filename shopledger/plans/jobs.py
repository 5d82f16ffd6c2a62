"""Runnable jobs: one function ``(spark, data_dir) -> DataFrame`` per analysis.

``data_dir`` is the folder holding the tables (``invoice_lines.parquet``,
``export_rows.parquet``, ``workbook_files.parquet``).  Jobs that store
tables (clean table, exports, quarantines, streaming state) write them under
the shared folder named by ``spark.checkpoint.dir``, in a sub-folder keyed
by the library version, the source table and its size and modification
time (see :func:`shopledger.sources.storage.store_path`), so a changed table
or library never reuses an old stored copy or streaming checkpoint.

Analyses re-derive the clean lines from the raw table on every run: the
cleaning is a narrow filter-and-project that fuses into the Parquet scan, and
the scan reads only the columns each analysis needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators import (
    approx,
    baskets,
    catalogue,
    cleaning,
    customers,
    deliveries,
    geography,
    insights,
    pivots,
    planning,
    pricing,
    products,
    profiling,
    quality,
    reach,
    reporting,
    returns,
    seasons,
    sequences,
    temporal,
)
from shopledger.plans import runs
from shopledger.sources import conform, storage, tables, workbooks
from shopledger.streaming import customers as customer_streams
from shopledger.streaming import deliveries as delivery_streams
from shopledger.streaming import jobs as streaming


def _table(data_dir: str, name: str) -> str:
    return tables.table_path(data_dir, name)


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed raw invoice lines."""
    return conform.conform_invoice_lines(tables.read_invoice_lines(spark, data_dir))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines (full profile); the implied predicates reach the scan."""
    loaded = cleaning.source_prefilter(tables.read_invoice_lines(spark, data_dir))
    return cleaning.clean_lines(conform.conform_invoice_lines(loaded))


def light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Light-profile lines; the implied predicates reach the scan."""
    loaded = cleaning.source_prefilter(tables.read_invoice_lines(spark, data_dir), keep_undescribed=True)
    return cleaning.clean_lines_light(conform.conform_invoice_lines(loaded))


# --- sources ---------------------------------------------------------------


def conform_invoice_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded lines in the typed raw schema (NaN to NULL, whole customer numbers)."""
    return raw_lines(spark, data_dir)


def conform_export_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the text export; write the quarantine and the typed raw table;
    return the typed rows read back."""
    typed, quarantine = conform.conform_export_rows(tables.read_export_rows(spark, data_dir))
    source = _table(data_dir, tables.EXPORT_ROWS)
    typed_version, _ = storage.run_concurrently(
        [
            lambda: storage.write_table(typed, storage.store_path(spark, source, "export_raw_lines")),
            lambda: storage.write_table(quarantine, storage.store_path(spark, source, "export_quarantine")),
        ]
    )
    return spark.read.parquet(typed_version)


def export_value_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and failing values per column of the text export."""
    return conform.export_value_errors(tables.read_export_rows(spark, data_dir))


def ingest_workbooks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the uploaded workbooks not decoded yet, append their lines and the
    reasons for unreadable files to one stored table, and return all its lines.

    A run's lines are added as a whole or not at all, and only once."""
    files = tables.read_workbook_files(spark, data_dir)
    table = storage.stream_path(spark, _table(data_dir, tables.WORKBOOK_FILES), "workbook_raw_lines")
    held = storage.read_appended(spark, table, workbooks.DECODED_SCHEMA).select(F.col("source_path").alias("path")).distinct()
    storage.write_table(workbooks.decode_workbook_files(files.join(held, "path", "left_anti")), table)
    return workbooks.workbook_lines(storage.read_appended(spark, table, workbooks.DECODED_SCHEMA))


def validate_workbooks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: readable, sheets, data rows, date system, bytes."""
    return workbooks.validate_workbook_files(tables.read_workbook_files(spark, data_dir))


# --- storage and runs ------------------------------------------------------


def clean_path(spark: SparkSession, data_dir: str) -> str:
    return storage.store_path(spark, _table(data_dir, tables.INVOICE_LINES), "clean_lines")


def clean_and_store_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines stored as a new version of the clean table, read back."""
    return runs.clean_and_store(raw_lines(spark, data_dir), clean_path(spark, data_dir))


def load_or_build_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored clean table, built and stored first when none is complete."""
    return runs.load_or_build(raw_lines(spark, data_dir), clean_path(spark, data_dir))


def full_analysis_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the fourteen main results after storing, exporting and reporting them."""
    work = storage.store_path(spark, _table(data_dir, tables.INVOICE_LINES), "full_run")
    return runs.full_analysis_run(raw_lines(spark, data_dir), work, clean_table=clean_path(spark, data_dir))


def simple_analysis_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the eight light-profile results after storing them for the dashboard."""
    work = storage.store_path(spark, _table(data_dir, tables.INVOICE_LINES), "light_run")
    return runs.simple_analysis_run(raw_lines(spark, data_dir), work)


def export_results_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records written per main result in a new JSON Lines export."""
    work = storage.store_path(spark, _table(data_dir, tables.INVOICE_LINES), "full_run")
    lines = runs.load_or_build(raw_lines(spark, data_dir), clean_path(spark, data_dir))
    return storage.export_json(runs.staged_results(lines, work), f"{work}/export")


def load_all_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines of the typed table, the text export and the workbooks, from
    one stored raw table.  Export rows that fail typing and unreadable workbooks
    are stored beside it."""
    work = storage.stream_path(spark, data_dir, "all_sources")
    typed, quarantine = conform.conform_export_rows(tables.read_export_rows(spark, data_dir))
    decoded = workbooks.decode_workbook_files(tables.read_workbook_files(spark, data_dir))
    _, decoded_version = storage.run_concurrently(
        [
            lambda: storage.write_table(quarantine, f"{work}/export_quarantine"),
            lambda: storage.write_table(decoded, f"{work}/workbook_decoded"),
        ]
    )
    staged = spark.read.parquet(decoded_version)
    storage.write_table(workbooks.workbook_errors(staged), f"{work}/workbook_errors")
    sources = {
        tables.INVOICE_LINES: raw_lines(spark, data_dir),
        tables.EXPORT_ROWS: typed,
        tables.WORKBOOK_FILES: workbooks.workbook_lines(staged),
    }
    return runs.load_all_sources(sources, work)


# --- profiles --------------------------------------------------------------


def cleaning_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cleaning rule, and kept and removed by the light profile."""
    return cleaning.cleaning_funnel(raw_lines(spark, data_dir))


def returns_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled lines, invoices, units and value given back per month."""
    return returns.returns_summary(raw_lines(spark, data_dir))


def repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines repeated identically: distinct lines, repeated groups, extra copies, value."""
    return returns.repeated_lines(raw_lines(spark, data_dir))


def country_spellings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of country names written more than one way."""
    return quality.country_spellings(raw_lines(spark, data_dir))


def product_name_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes sold under more than one name."""
    return quality.product_name_variants(raw_lines(spark, data_dir))


def inconsistent_invoices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose lines disagree on customer, time or country."""
    return quality.inconsistent_invoices(raw_lines(spark, data_dir))


def clean_lines_light_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Light-profile lines: anonymous and non-positive lines dropped, names raw."""
    return light(spark, data_dir)


def raw_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, time range and distinct customers, products and countries before cleaning."""
    return profiling.raw_overview(raw_lines(spark, data_dir))


def dataset_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the clean lines: size, columns, range, distinct counts, revenue."""
    return profiling.dataset_summary(clean(spark, data_dir))


def describe_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of quantity, price and amount."""
    return profiling.describe_numeric(clean(spark, data_dir))


def kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: revenue, lines, customers, products, ratios, date range."""
    return profiling.kpis(clean(spark, data_dir))


def basket_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice-level basket value and size and mean customer spend (light lines)."""
    return profiling.basket_summary(light(spark, data_dir))


def preview_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten clean lines in a repeatable order."""
    return profiling.preview_lines(clean(spark, data_dir))


# --- customers -------------------------------------------------------------


def customer_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value per customer."""
    return customers.customer_stats(clean(spark, data_dir))


def customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value per customer with its value segment."""
    return customers.customer_segments(clean(spark, data_dir))


def segment_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean figures of each value segment."""
    return customers.segment_summary(customers.segments_from_rows(customers.customer_rows(clean(spark, data_dir))))


def segment_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each value segment's percentage of customers."""
    summary = customers.segment_summary(customers.segments_from_rows(customers.customer_rows(clean(spark, data_dir))))
    return customers.segment_shares(summary)


def customer_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase-frequency class and lifespan per customer."""
    return customers.customer_retention(clean(spark, data_dir))


def retention_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean purchases and mean lifespan of each frequency class."""
    return customers.retention_summary(customers.customer_retention(clean(spark, data_dir)))


def retention_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each frequency class's percentage of customers."""
    summary = customers.retention_summary(customers.customer_retention(clean(spark, data_dir)))
    return customers.retention_shares(summary)


def spend_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram of spend per customer (light lines)."""
    return customers.spend_histogram(light(spark, data_dir))


def high_value_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of customers in the High Value segment."""
    return customers.high_value_share(clean(spark, data_dir))


def customer_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment, class, spend, lines, lifespan and countries per customer."""
    return customers.customer_profile(clean(spark, data_dir))


def segment_retention_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and spend per (segment, frequency class)."""
    return customers.segment_retention_matrix(clean(spark, data_dir))


def top_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best (customer, country) pairs by spend."""
    return customers.top_customers(clean(spark, data_dir))


def top_spenders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best customers by spend across countries."""
    return customers.top_spenders(clean(spark, data_dir))


def top_spenders_with_invoices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best customers by spend with invoices and units (light lines)."""
    return customers.top_spenders_with_invoices(light(spark, data_dir))


# --- products --------------------------------------------------------------


def product_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and lines per (code, cleaned name)."""
    return products.product_sales(clean(spark, data_dir))


def category_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per category, the leading capitals of the stock code."""
    return products.category_analysis(clean(spark, data_dir))


def top_products_by_quantity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best sellers by units."""
    return products.top_products_by_quantity(clean(spark, data_dir))


def top_products_by_quantity_light_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best sellers by units with raw names (light lines)."""
    return products.top_products_by_quantity_light(light(spark, data_dir))


def top_products_by_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best sellers by revenue."""
    return products.top_products_by_revenue(clean(spark, data_dir))


def top_descriptions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten raw names with the most units (light lines)."""
    return products.top_descriptions(light(spark, data_dir))


def top_products_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined revenue of the three best sellers."""
    return products.top_products_revenue(clean(spark, data_dir))


def product_monthly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per stock code and month."""
    return products.product_monthly_sales(clean(spark, data_dir))


# --- time and geography ----------------------------------------------------


def hourly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and lines per hour of day."""
    return temporal.hourly_sales(clean(spark, data_dir))


def daily_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and lines per weekday, Sunday first."""
    return temporal.daily_sales(clean(spark, data_dir))


def monthly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, lines and active customers per month."""
    return temporal.monthly_sales(clean(spark, data_dir))


def monthly_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and customers by 'yyyy-MM' label (light lines)."""
    return temporal.monthly_trend(light(spark, data_dir))


def weekday_hour_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and lines per (weekday, hour)."""
    return temporal.weekday_hour_sales(clean(spark, data_dir))


def calendar_daily_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, lines, invoices and customers per calendar date."""
    return temporal.calendar_daily_sales(clean(spark, data_dir))


def peak_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest hours by lines."""
    return temporal.peak_hours(clean(spark, data_dir))


def best_sales_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday with the most revenue."""
    return temporal.best_sales_day(clean(spark, data_dir))


def country_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, lines, customers and mean line value per country."""
    return geography.country_analysis(clean(spark, data_dir))


def country_monthly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, lines and customers per country and month."""
    return geography.country_monthly_sales(clean(spark, data_dir))


def top_countries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten countries with the most revenue."""
    return geography.top_countries(clean(spark, data_dir))


def top_countries_light_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten countries with the most revenue (light lines)."""
    return geography.top_countries_light(light(spark, data_dir))


def market_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue lead of the first market over the second."""
    return geography.market_gap(clean(spark, data_dir))


def _summaries(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The summary tables of this version of the invoice lines, stored by the first job that needs them."""
    path = storage.store_path(spark, _table(data_dir, tables.INVOICE_LINES), "full_run/stage")
    return runs.stored_summaries(clean(spark, data_dir), path, reuse=True)


def leaders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winners of the main rankings in one row."""
    return insights.leaders(_summaries(spark, data_dir))


# --- planning and campaigns ------------------------------------------------


def _staged(spark: SparkSession, data_dir: str, df: DataFrame, name: str) -> DataFrame:
    """``df``, stored once for an analysis that reads it several times."""
    path = storage.store_path(spark, _table(data_dir, tables.INVOICE_LINES), f"stage/{name}")
    return spark.read.parquet(storage.write_table(df, path))


def rfm_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend scores per customer."""
    return planning.rfm_scores(_staged(spark, data_dir, planning.customer_values(clean(spark, data_dir)), "customer_values"))


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of each first-purchase month who still buy in later months."""
    return planning.cohort_retention(clean(spark, data_dir))


def product_abc_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products classed A, B or C by cumulative revenue."""
    totals = _staged(spark, data_dir, planning.product_totals(clean(spark, data_dir)), "product_totals")
    return planning.product_abc_classes(totals)


def demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per product in the next 28 days, with a backtest."""
    return planning.demand_forecast(clean(spark, data_dir))


def match_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned lines with the purchase they most likely undo."""
    return returns.match_returns(raw_lines(spark, data_dir), clean(spark, data_dir))


def product_associations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought on the same invoice, with support, confidence and lift."""
    return baskets.product_associations(_staged(spark, data_dir, baskets.baskets(clean(spark, data_dir)), "baskets"))


def product_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five products per customer that go with what they bought."""
    rules = _staged(spark, data_dir, product_associations_job(spark, data_dir), "product_rules")
    return baskets.product_recommendations(clean(spark, data_dir), rules)


def similar_product_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different codes whose product names are equal or at most two edits apart."""
    return catalogue.similar_product_names(_staged(spark, data_dir, catalogue.product_names(clean(spark, data_dir)), "product_names"))


def price_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of constant price per product."""
    return pricing.price_history(clean(spark, data_dir))


def return_price_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned lines with the highest price lately charged and what was paid back above it."""
    return pricing.return_price_check(raw_lines(spark, data_dir), price_history_job(spark, data_dir))


def sales_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by country, category and month with all subtotals."""
    return pivots.sales_cube(clean(spark, data_dir))


def customer_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated customers active in the 28 days up to each date, from one stored summary per date."""
    return reach.customer_reach(_staged(spark, data_dir, reach.daily_reach(clean(spark, data_dir)), "daily_reach"))


def purchase_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that at least 5 % of the customers buy one after another."""
    bought = sequences.purchase_dates(clean(spark, data_dir))
    return sequences.purchase_sequences(bought, lambda df, name: _staged(spark, data_dir, df, name))


def seasonal_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue as the sum of trend, weekday, yearly and remaining parts."""
    return seasons.seasonal_profile(_staged(spark, data_dir, calendar_daily_sales_job(spark, data_dir), "daily_sales"))


def repurchase_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's chance of buying again within 90 days, with a backtest."""
    return planning.repurchase_forecast(_staged(spark, data_dir, planning.customer_dates(clean(spark, data_dir)), "customer_dates"))


# --- deliveries of a partner shop --------------------------------------------


def table_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that each delivery added to or removed from the stored ones.  Stores them,
    and the monthly sales after each delivery that follow from them."""
    lines = conform.conform_invoice_lines(tables.read_line_deliveries(spark, data_dir), keep=("delivery_no",))
    path = storage.store_path(spark, _table(data_dir, tables.LINE_DELIVERIES), "deliveries")
    changes = spark.read.parquet(storage.write_table(deliveries.table_changes(lines), f"{path}/changes"))
    storage.write_table(deliveries.monthly_sales_by_delivery(changes), f"{path}/monthly_sales")
    return changes


def apply_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams new deliveries into the partner's clean lines; returns them as they now stand."""
    folder, glob = _stream_source(spark, data_dir, tables.LINE_DELIVERIES)
    stream = streaming.read_line_stream(spark, folder, glob, schema=delivery_streams.DELIVERED_SCHEMA)
    table = storage.stream_path(spark, _table(data_dir, tables.LINE_DELIVERIES), "stream/delivered_lines")
    delivery_streams.apply_deliveries(stream, table, f"{table}_checkpoint")
    return delivery_streams.read_delivered_lines(spark, table)


# --- reports ---------------------------------------------------------------


def report_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business report as numbered text lines."""
    return reporting.report_lines(runs.results_from(_summaries(spark, data_dir)))


def chart_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbers behind the report charts, in long form."""
    return reporting.chart_series(runs.results_from(_summaries(spark, data_dir)))


# --- approximate -----------------------------------------------------------


def approx_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact line count with sketch-estimated distinct customers and products."""
    return approx.approx_kpis(clean(spark, data_dir))


def approx_monthly_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated active customers per month."""
    return approx.approx_monthly_customers(clean(spark, data_dir))


def approx_product_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated distinct customers per stock code."""
    return approx.approx_product_reach(clean(spark, data_dir))


def spend_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of spend per customer."""
    return approx.spend_quantiles(clean(spark, data_dir))


# --- streaming -------------------------------------------------------------


def _stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """(folder, file glob) of a table: its own folder when it is a directory
    of part files, else the data folder filtered to the table's file."""
    path = tables.table_path(data_dir, name)
    p, fs = storage.hadoop_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path, "*.parquet"
    return data_dir, f"{name}.parquet"


def _line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    streaming.use_rocksdb_state_store(spark)
    folder, glob = _stream_source(spark, data_dir, tables.INVOICE_LINES)
    return streaming.read_line_stream(spark, folder, glob)


def stream_clean_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams new lines into the stored clean table; returns the table."""
    path = storage.stream_path(spark, _table(data_dir, tables.INVOICE_LINES), "clean_lines")
    streaming.append_clean_lines(_line_stream(spark, data_dir), path)
    return storage.read_processed(spark, path)


def stream_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams new lines into the customers' purchases; returns their visits."""
    table = storage.stream_path(spark, _table(data_dir, tables.INVOICE_LINES), "stream/purchases")
    customer_streams.stream_visits(_line_stream(spark, data_dir), table, f"{table}_checkpoint")
    return customer_streams.read_visits(spark, table)


def stream_lapsed_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams new lines into the customers' purchase dates; returns who stopped buying for 90 days."""
    table = storage.stream_path(spark, _table(data_dir, tables.INVOICE_LINES), "stream/purchase_dates")
    customer_streams.stream_lapsed_customers(_line_stream(spark, data_dir), table, f"{table}_checkpoint")
    return customer_streams.read_lapsed_customers(spark, table)


def stream_hourly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams new lines into running revenue per date and hour; returns it."""
    table = storage.stream_path(spark, _table(data_dir, tables.INVOICE_LINES), "stream/hourly_revenue")
    streaming.stream_hourly_revenue(_line_stream(spark, data_dir), table, f"{table}_checkpoint")
    return streaming.read_hourly_revenue(spark, table)


def stream_customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams new lines into running spend and segment per customer; returns it."""
    table = storage.stream_path(spark, _table(data_dir, tables.INVOICE_LINES), "stream/customer_segments")
    streaming.stream_customer_segments(_line_stream(spark, data_dir), table, f"{table}_checkpoint")
    return streaming.read_customer_segments(spark, table)


def stream_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams new lines into running headline figures; returns them."""
    table = storage.stream_path(spark, _table(data_dir, tables.INVOICE_LINES), "stream/kpis")
    streaming.stream_kpis(_line_stream(spark, data_dir), table, f"{table}_checkpoint")
    return streaming.read_kpis(spark, table)


def stream_ingest_workbooks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams new uploads through the decoder; returns all ingested lines."""
    folder, glob = _stream_source(spark, data_dir, tables.WORKBOOK_FILES)
    listing = streaming.read_workbook_listing_stream(spark, folder, glob)
    base = storage.stream_path(spark, _table(data_dir, tables.WORKBOOK_FILES), "stream/workbooks")
    streaming.stream_ingest_workbooks(listing, f"{base}/raw_lines", f"{base}/errors", f"{base}/checkpoint")
    return streaming.read_ingested_workbook_lines(spark, f"{base}/raw_lines")
