"""Runnable jobs: each takes a SparkSession and a folder of raw tables and returns a DataFrame.

The folder holds one Parquet table per name (customers.parquet,
products.parquet, ...). Reports read the tables lazily; nothing is computed
until the caller acts on the returned DataFrame. Jobs that write (cleaned
tables, CSV exports, laid-out tables) put their output in a new folder under
the session's shared work folder (see `tillroll.session.work_dir`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.text import standardize
from tillroll.operators import defects
from tillroll.plans import (accounts, changes, cleaners, cube, customers, forecast, identity, mart, products,
                            quality, reps, revenue, validation)
from tillroll.session import scratch_path
from tillroll.sources import catalog, csv, layout
from tillroll.streaming import quarantine
from tillroll.tables import RetailTables

Job = Callable[[SparkSession, str], DataFrame]


def _on_tables(report: Callable[[RetailTables], DataFrame]) -> Job:
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return report(RetailTables.load(spark, base_dir))
    job.__name__ = report.__name__
    job.__qualname__ = report.__name__
    job.__doc__ = report.__doc__
    return job


# Revenue
total_revenue = _on_tables(revenue.total_revenue)
monthly_revenue = _on_tables(revenue.monthly_revenue)
quarterly_revenue = _on_tables(revenue.quarterly_revenue)
yearly_revenue = _on_tables(revenue.yearly_revenue)
mom_revenue_growth = _on_tables(revenue.mom_revenue_growth)
aov_overall = _on_tables(revenue.aov_overall)
aov_by_channel = _on_tables(revenue.aov_by_channel)
aov_by_month = _on_tables(revenue.aov_by_month)
aov_by_segment = _on_tables(revenue.aov_by_segment)
orders_by_status = _on_tables(revenue.orders_by_status)
channel_distribution = _on_tables(revenue.channel_distribution)
orders_by_channel_status = _on_tables(revenue.orders_by_channel_status)
monthly_order_volume = _on_tables(revenue.monthly_order_volume)
net_revenue_by_channel = _on_tables(revenue.net_revenue_by_channel)
daily_revenue_drop_flags = _on_tables(revenue.daily_revenue_drop_flags)
revenue_time_rollup = _on_tables(revenue.revenue_time_rollup)
store_revenue_rollup = _on_tables(revenue.store_revenue_rollup)
late_arrivals = _on_tables(revenue.late_arrivals)
marketplace_revenue = _on_tables(revenue.marketplace_revenue)
store_performance = _on_tables(revenue.store_performance)
net_revenue_by_region = _on_tables(revenue.net_revenue_by_region)
monthly_kpi_scorecard = _on_tables(revenue.monthly_kpi_scorecard)
net_revenue_by_rep = _on_tables(reps.net_revenue_by_rep)
customer_retention_rate = _on_tables(customers.customer_retention_rate)

# Customers
total_customers = _on_tables(customers.total_customers)
new_customers = _on_tables(customers.new_customers)
new_customers_by_month = _on_tables(customers.new_customers_by_month)
returning_customers = _on_tables(customers.returning_customers)
repeat_purchase_rate = _on_tables(customers.repeat_purchase_rate)
avg_customer_spend = _on_tables(customers.avg_customer_spend)
spend_by_segment = _on_tables(customers.spend_by_segment)
top_customers = _on_tables(customers.top_customers)
customer_lifetime_value = _on_tables(customers.customer_lifetime_value)
clv_by_segment = _on_tables(customers.clv_by_segment)
monthly_cohort_retention = _on_tables(customers.monthly_cohort_retention)
new_vs_returning_revenue = _on_tables(customers.new_vs_returning_revenue)
approx_distinct_buyers_by_month = _on_tables(customers.approx_distinct_buyers_by_month)
customer_churn_flags = _on_tables(customers.customer_churn_flags)

# Products
best_sellers = _on_tables(products.best_sellers)
worst_sellers = _on_tables(products.worst_sellers)
product_revenue_pareto = _on_tables(products.product_revenue_pareto)
category_revenue = _on_tables(products.category_revenue)
category_growth = _on_tables(products.category_growth)
product_profitability = _on_tables(products.product_profitability)
category_profitability = _on_tables(products.category_profitability)
product_return_rate = _on_tables(products.product_return_rate)
category_price_summary = _on_tables(products.category_price_summary)
return_reasons_by_category = _on_tables(products.return_reasons_by_category)
category_pairs = _on_tables(products.category_pairs)

# Quality assessment of raw tables
table_overview = _on_tables(quality.table_overview)
column_profile = _on_tables(quality.column_profile)
missing_values_report = _on_tables(quality.missing_values_report)
exact_duplicate_report = _on_tables(quality.exact_duplicate_report)
pk_uniqueness_report = _on_tables(quality.pk_uniqueness_report)
business_key_duplicates = _on_tables(quality.business_key_duplicates)
referential_integrity_report = _on_tables(quality.referential_integrity_report)
numeric_profile = _on_tables(quality.numeric_profile)
categorical_profile = _on_tables(quality.categorical_profile)
date_range_profile = _on_tables(quality.date_range_profile)
approx_column_profile = _on_tables(quality.approx_column_profile)
approx_numeric_quantiles = _on_tables(quality.approx_numeric_quantiles)
quality_assessment = _on_tables(quality.quality_assessment)

# Validation of loaded tables
row_counts = _on_tables(validation.row_counts)
row_count_check = _on_tables(validation.row_count_check)
duplicate_primary_keys = _on_tables(validation.duplicate_primary_keys)
orphan_counts = _on_tables(validation.orphan_counts)
domain_violations = _on_tables(validation.domain_violations)
product_range_check = _on_tables(validation.product_range_check)
order_range_check = _on_tables(validation.order_range_check)
item_range_check = _on_tables(validation.item_range_check)
refund_range_check = _on_tables(validation.refund_range_check)
quota_range_check = _on_tables(validation.quota_range_check)
order_date_check = _on_tables(validation.order_date_check)
returns_before_order = _on_tables(validation.returns_before_order)
registration_date_check = _on_tables(validation.registration_date_check)
store_opening_range = _on_tables(validation.store_opening_range)
business_rule_checks = _on_tables(validation.business_rule_checks)
null_summary = _on_tables(validation.null_summary)
segment_distribution = _on_tables(validation.segment_distribution)
return_reason_summary = _on_tables(validation.return_reason_summary)
check_constraints = _on_tables(validation.check_constraints)


# Cleaning
def clean_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned customers (see `tillroll.plans.cleaners.annotate_customers`)."""
    return cleaners.clean_customers(RetailTables.load(spark, base_dir).customers)


def clean_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned catalog with imputed costs."""
    return cleaners.clean_products(RetailTables.load(spark, base_dir).products)


def clean_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned stores."""
    return cleaners.clean_stores(RetailTables.load(spark, base_dir).stores)


def clean_sales_reps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned sales reps."""
    return cleaners.clean_sales_reps(RetailTables.load(spark, base_dir).sales_reps)


def clean_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned order headers against cleaned customers, stores and reps."""
    m = RetailTables.load(spark, base_dir)
    return cleaners.clean_orders(m.order_headers, cleaners.clean_customers(m.customers),
                                 cleaners.clean_stores(m.stores),
                                 cleaners.clean_sales_reps(m.sales_reps))


def clean_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned order lines against cleaned orders and products."""
    m = RetailTables.load(spark, base_dir)
    orders = cleaners.clean_orders(m.order_headers, cleaners.clean_customers(m.customers),
                                   cleaners.clean_stores(m.stores),
                                   cleaners.clean_sales_reps(m.sales_reps))
    return cleaners.clean_order_items(m.order_items, orders, cleaners.clean_products(m.products))


def clean_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned returns against cleaned orders, lines and customers."""
    clean = cleaners.clean_tables(RetailTables.load(spark, base_dir), materialize=False)
    return clean.returns


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows removed and values changed by every cleaning step of every table."""
    return cleaners.cleaning_audit(RetailTables.load(spark, base_dir))


def retention_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw against cleaned row counts per table, with a total."""
    raw = RetailTables.load(spark, base_dir)
    return cleaners.retention_summary(raw, cleaners.clean_tables(raw, annotations={}))


def standardize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text standardization of the cleaners applied to every product name."""
    products_raw = RetailTables.load(spark, base_dir).products
    return products_raw.select("product_id", standardize("product_name").alias("clean_name"))


def new_customers_in(spark: SparkSession, base_dir: str, start: dt.date,
                     end: dt.date) -> DataFrame:
    """New customers in any period [start, end)."""
    return customers.new_customers(RetailTables.load(spark, base_dir), start, end)


def row_count_check_against(spark: SparkSession, base_dir: str,
                            expected: dict[str, int]) -> DataFrame:
    """Row counts against caller-supplied expectations."""
    return validation.row_count_check(RetailTables.load(spark, base_dir), expected)


# Sales reps and identities
rep_quota_attainment = _on_tables(reps.rep_quota_attainment)
rep_hierarchy_rollup = _on_tables(reps.rep_hierarchy_rollup)
rep_team_rollup = _on_tables(reps.rep_team_rollup)
customer_identity_merge = _on_tables(identity.customer_identity_merge)

# Forecasting and alerting
monthly_revenue_forecast = _on_tables(forecast.monthly_revenue_forecast)
daily_revenue_anomalies = _on_tables(forecast.daily_revenue_anomalies)


# Defect injection with fixed, repeatable parameters
def inject_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with 10% of emails and 5% of phones cleared (seed 7)."""
    return defects.inject_nulls(RetailTables.load(spark, base_dir).customers, "customer_id",
                                {"email": 0.10, "phone": 0.05}, seed=7)


def inject_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products with 2% of rows loaded twice (seed 7)."""
    return defects.inject_duplicates(RetailTables.load(spark, base_dir).products, "product_id",
                                     0.02, seed=7)


def inject_reregistrations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with 1% registered again under a new id 30 days later (seed 7)."""
    return defects.inject_reregistrations(RetailTables.load(spark, base_dir).customers,
                                          "customer_id", "registration_date", 0.01, seed=7)


# Jobs that write: each puts its output in a new folder under the shared work folder.
def clean_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean all seven tables in dependency order, write them, and report rows written per table."""
    out = scratch_path(spark, "clean-all")
    return cleaners.clean_all(RetailTables.load(spark, base_dir), out, mode="overwrite")


def build_sales_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean all tables, then write the line-level sales facts and their dimensions; returns the facts."""
    clean = cleaners.clean_tables(RetailTables.load(spark, base_dir))
    return mart.build_sales_mart(clean, scratch_path(spark, "sales-mart"))


def sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return monthly sales for every combination of region, category, channel and team."""
    return cube.sales_cube(RetailTables.load(spark, base_dir), scratch_path(spark, "sales-cube"))


def cleaning_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean all tables, then write and return the log of removed rows and changed values."""
    raw = RetailTables.load(spark, base_dir)
    return changes.cleaning_change_log(raw, cleaners.clean_tables(raw), scratch_path(spark, "change-log"))


def merge_customer_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge accounts that share an email, moving their orders and returns; returns the surviving accounts."""
    return accounts.merge_customer_accounts(RetailTables.load(spark, base_dir), scratch_path(spark, "merged-accounts"))


def write_clean_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the seven tables as CSV folders and report rows written per table."""
    out = scratch_path(spark, "csv-export")
    return csv.write_clean_csv(spark, dict(RetailTables.load(spark, base_dir).items()), out, mode="overwrite")


def write_partitioned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lay out order headers by order year and month, sorted by order_id; returns the rows read back."""
    out = scratch_path(spark, "orders-by-month")
    return layout.write_partitioned(RetailTables.load(spark, base_dir).order_headers, out, mode="overwrite")


def load_and_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the target tables in a new database, load the given tables, and run post-load checks."""
    location = scratch_path(spark, "warehouse")
    database = "retail_" + location.rsplit("-", 1)[-1][:12]
    return catalog.load_and_check(RetailTables.load(spark, base_dir), database, location,
                                  replace=True)


def quarantine_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the order headers: passing rows to a target, failing rows to quarantine; returns the failures."""
    m = RetailTables.load(spark, base_dir)
    target, held = scratch_path(spark, "orders-target"), scratch_path(spark, "orders-quarantine")
    quarantine.ingest_orders(m.order_headers, m.customers, target, held)
    return quarantine.quarantined(spark, held)
