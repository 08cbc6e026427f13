"""Merging customer accounts that share an email, with their orders and returns.

Dropping all but the first registration of an email loses the purchases made under the others.
Here the first account survives and takes over what was bought and returned under the others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import sqltext
from tillroll.functions.text import strip_edges, valid_email_or_null
from tillroll.operators.cleaning import lookup
from tillroll.operators.skew import hot_keys, salted_join
from tillroll.tables import RetailTables


def merged_accounts(customers: DataFrame) -> DataFrame:
    """customer_id and survivor_id of every account that goes into an earlier one with the same email.

    Emails are compared as cleaned; an account without a valid one stays alone. The earliest registration
    survives (missing dates last, then the smaller id). An id that occurs in several rows is one account.
    """
    email = valid_email_or_null(F.lower(strip_edges("email")))
    registered = F.col("registration_date")
    first = F.struct(registered.isNull().alias("undated"), registered.alias("date"), "customer_id")
    rows = customers.select("customer_id", email.alias("email"), first.alias("first")).filter(
        F.col("email").isNotNull() & F.col("customer_id").isNotNull())
    accounts = rows.groupBy("customer_id").agg(F.min(F.struct("first", "email")).alias("a")).select(
        "customer_id", "a.first", "a.email")
    survivors = accounts.groupBy("email").agg(F.min("first").alias("s")).select("email", F.col("s.customer_id").alias("survivor_id"))
    return (salted_join(accounts.select("customer_id", "email"), survivors, "email", spread_by="customer_id")
            .filter(F.col("customer_id") != F.col("survivor_id")).select("customer_id", "survivor_id"))


def move_to_survivors(df: DataFrame, merged: DataFrame) -> DataFrame:
    """The rows with merged customer ids replaced by their survivors; other ids, also NULL, stay."""
    moved = lookup(df, merged, "customer_id", {"survivor_id": "_survivor"}, salt_hot=hot_keys(df, "customer_id"))
    return moved.withColumn("customer_id", F.coalesce("_survivor", "customer_id")).drop("_survivor")


def merge_customer_accounts(m: RetailTables, out_dir: str, mode: str = "overwrite") -> DataFrame:
    """Write customers, order_headers and returns after the merge, and merged_accounts, below `out_dir`.

    Returns, per surviving account, the accounts merged into it and its orders and returns after the move.
    """
    spark = m.customers.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(out_dir, name)
        df.write.mode(mode).parquet(path)
        return spark.read.parquet(path)

    merged = written(merged_accounts(m.customers), "merged_accounts")
    survivors = written(m.customers.join(merged, "customer_id", "left_anti"), "customers")
    orders = written(move_to_survivors(m.order_headers, merged), "order_headers")
    returns = written(move_to_survivors(m.returns, merged), "returns")

    taken_over = merged.groupBy(F.col("survivor_id").alias("customer_id")).agg(F.count(F.lit(1)).alias("merged_accounts"))
    bought = orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("order_count"), F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"))
    returned = returns.groupBy("customer_id").agg(F.count(F.lit(1)).alias("return_count"))
    accounts = survivors.select("customer_id").distinct()
    for part in (taken_over, bought, returned):
        accounts = accounts.join(part, "customer_id", "left")
    return accounts.fillna(0, ["merged_accounts", "order_count", "return_count"]).select(
        "customer_id", "merged_accounts", "order_count", "return_count", "first_order", "last_order")


_EMAIL = sqltext.strip_edges("email")
MERGE_CUSTOMER_ACCOUNTS_SQL = f"""
WITH c AS (SELECT customer_id, registration_date, CASE WHEN regexp_full_match(lower({_EMAIL}),
                  '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{{2,}}') THEN lower({_EMAIL}) END AS mail FROM customers),
s AS (SELECT customer_id, CASE WHEN mail IS NULL THEN customer_id ELSE first_value(customer_id) OVER (
             PARTITION BY mail ORDER BY registration_date NULLS LAST, customer_id) END AS survivor FROM c),
o AS (SELECT survivor, count(DISTINCT order_id) AS n, min(order_date) AS lo, max(order_date) AS hi
      FROM order_headers JOIN s USING (customer_id) GROUP BY survivor),
r AS (SELECT survivor, count(*) AS n FROM returns JOIN s USING (customer_id) GROUP BY survivor),
a AS (SELECT survivor, count(*) - 1 AS merged FROM s GROUP BY survivor)
SELECT a.survivor AS customer_id, merged AS merged_accounts, coalesce(o.n, 0) AS order_count,
       coalesce(r.n, 0) AS return_count, lo AS first_order, hi AS last_order
FROM a LEFT JOIN o USING (survivor) LEFT JOIN r USING (survivor)
"""
