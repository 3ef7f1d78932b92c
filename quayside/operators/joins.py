"""Sales enriched with product columns.

The product dimension has one row per product and stays small however many
sales arrive, so it is broadcast once its row count has been checked against a
bound.  Beyond the bound the join is a shuffle join on (product, salt): each
sale gets one of ``salts`` values from a hash of the sale and each product row
is repeated once per salt, so the sales of a hot product spread over that many
partitions.  This also holds in streams, where adaptive execution does not
split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest product dimension, in rows, that is shipped to every task.
BROADCAST_MAX_ROWS = 2_000_000
# Salt values for the shuffle join used beyond that bound.
SALTS = 16

GOLD_COLUMNS = [
    "productid", "salesid", "purchasedate", "saleslocation",
    "productorigin", "productprice", "productstatus",
]
LEFT_JOIN_COLUMNS = [
    "salesid", "productid", "purchasedate", "productorigin",
    "productprice", "saleslocation", "productstatus",
]


def checked_broadcast(small: DataFrame, rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint only for a side whose counted rows are within the bound."""
    return F.broadcast(small) if rows <= max_rows else small


def _sales_side(sales: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    return sales.select(
        *keep,
        F.col("productid"),
        F.col("id").alias("salesid"),
        F.col("purchasedate"),
        F.col("location").alias("saleslocation"),
    )


def _product_side(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("productid").cast("bigint").alias("p_productid"),
        F.col("origin").alias("productorigin"),
        F.col("price").alias("productprice"),
        F.col("status").alias("productstatus"),
    )


def sales_with_products(sales: DataFrame, products: DataFrame, how: str = "inner",
                        product_rows: int | None = None, max_rows: int = BROADCAST_MAX_ROWS,
                        salts: int = SALTS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Equi-join of sales and products on ``productid``.

    ``inner`` drops sales with null or unknown products; ``left`` keeps them
    with null product columns.  Null-key products match nothing.  Works with a
    streaming ``sales`` side and a static ``products`` side.  With a known
    ``product_rows`` within ``max_rows`` the products are broadcast; above it
    the join is salted.  Further columns of ``sales`` to ``keep`` come first.
    """
    right = _product_side(products).where(F.col("p_productid").isNotNull())
    left = _sales_side(sales, keep)
    columns = GOLD_COLUMNS if how == "inner" else LEFT_JOIN_COLUMNS
    salted = product_rows is not None and product_rows > max_rows and salts > 1
    if how == "left":
        # A sale without a product id cannot match.  Its join key gets a flag
        # that no product carries and a hash of the sale as the value, so in a
        # shuffle join such sales spread over all partitions.
        no_id = F.col("productid").isNull()
        left = left.withColumn("_k_none", no_id).withColumn(
            "_k", F.when(no_id, F.xxhash64("salesid", "purchasedate", "saleslocation"))
            .otherwise(F.col("productid")))
        right = right.withColumn("_p_none", F.lit(False))
        cond = (F.col("_k_none") == F.col("_p_none")) & (F.col("_k") == F.col("p_productid"))
    else:
        cond = F.col("productid") == F.col("p_productid")
    if salted:
        left = left.withColumn("_salt", F.pmod(F.xxhash64("salesid", "purchasedate", "saleslocation"),
                                               F.lit(salts)).cast("int"))
        right = right.withColumn("_p_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        cond = cond & (F.col("_salt") == F.col("_p_salt"))
    elif product_rows is not None:
        right = checked_broadcast(right, product_rows, max_rows)
    return left.join(right, cond, how).select(*keep, *columns)
