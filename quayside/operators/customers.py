"""Customers as their sales show them, in a form that later sales can be added to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The phone keeps the time of the sale that named it.  ``products`` holds each product id
#: once, so its length is bounded by the catalogue, not by the sales.
CUSTOMER_SCHEMA = ("email string, sales bigint, products array<bigint>, first_purchase date, last_purchase date, "
                   "last_seen timestamp, phone struct<at: timestamp, value: string>")


def customer_states(silver: DataFrame) -> DataFrame:
    """One state per customer from silver sales, each message once.

    A customer is an email without case and surrounding spaces; sales without one are
    left out.  Tasks add up their own rows first, so a customer may have any number.
    """
    phone = F.when(F.col("phone").isNotNull(), F.struct(F.col("enqueuedTime").alias("at"), F.col("phone").alias("value")))
    return (silver.withColumn("email", F.lower(F.trim("email"))).where("email <> ''").groupBy("email").agg(
        F.count("*").alias("sales"), F.collect_set("productid").alias("products"),
        F.min("purchasedate").alias("first_purchase"), F.max("purchasedate").alias("last_purchase"),
        F.max("enqueuedTime").alias("last_seen"), F.max(phone).alias("phone")))


def added_states(states: DataFrame) -> DataFrame:
    """One state per customer from a few states of different sales."""
    return states.groupBy("email").agg(
        F.sum("sales").alias("sales"), F.array_distinct(F.flatten(F.collect_list("products"))).alias("products"),
        F.min("first_purchase").alias("first_purchase"), F.max("last_purchase").alias("last_purchase"),
        F.max("last_seen").alias("last_seen"), F.max("phone").alias("phone"))


def customer_profiles(states: DataFrame) -> DataFrame:
    """States as a report: the number of different products, and the phone alone."""
    return states.select("email", "sales", F.size("products").cast("bigint").alias("products"), "first_purchase",
                         "last_purchase", "last_seen", F.col("phone.value").alias("phone"))
