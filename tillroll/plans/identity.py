"""Customer identity resolution: registrations that share an email or a phone are one person.

Re-registrations reuse an email (sometimes in another case) or a phone under a
new customer_id. Links are followed transitively, so A and C are one identity
when A shares an email with B and B shares a phone with C.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import digits_only, strip_edges
from tillroll.operators.graph import key_components
from tillroll.operators.skew import salted_join
from tillroll.tables import RetailTables


def identity_keys(customers: DataFrame) -> DataFrame:
    """(node, key) pairs: the trimmed lower-case email and the phone's digits (10 or more)."""
    email = F.lower(strip_edges("email"))
    phone = digits_only("phone")
    emails = customers.select(F.col("customer_id").alias("node"),
                              F.when(email != "", F.concat(F.lit("email:"), email)).alias("key"))
    phones = customers.select(F.col("customer_id").alias("node"),
                              F.when(F.length(phone) >= 10, F.concat(F.lit("phone:"), phone))
                              .alias("key"))
    return emails.unionByName(phones).filter(F.col("key").isNotNull())


def customer_identity_merge(m: RetailTables) -> DataFrame:
    """Per customer row: its identity (smallest customer_id of its group) and the group's size."""
    customers = m.customers.filter(F.col("customer_id").isNotNull())
    components = key_components(identity_keys(customers),
                                customers.select(F.col("customer_id").alias("node")))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("identity_size"))
    return (salted_join(components, sizes, "component", spread_by="node")
            .select(F.col("node").alias("customer_id"), F.col("component").alias("identity_id"),
                    "identity_size"))
