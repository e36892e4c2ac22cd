"""Raw table -> processed table transforms.

Each ``clean_*`` takes a raw DataFrame and returns the processed one. The
``profile`` picks the column layout:

* ``standard`` (default): every source column, exact decimals, timestamps kept,
  the approval time named ``order_approved_timestamp``; supports every report.
* ``dates``: timestamps cut to calendar dates, the order approval time and the
  review message dropped (the original full-load layout).
* ``mapped``: the layout of the managed-job load: line totals rounded to cents,
  review message dropped, products keep their source and English names.

Money is always an exact decimal. Rows are never deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions import total_price
from orderlake.operators.joins import broadcast_lookup
from orderlake.specs import DELIVERED, PROCESSED_COLUMNS

PROFILES = ("standard", "dates", "mapped")


def _dates(df: DataFrame) -> DataFrame:
    """Casts every timestamp column to its calendar date."""
    return df.select(
        *[
            F.to_date(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def clean_customers(df: DataFrame, profile: str = "standard") -> DataFrame:
    """Buyer records as given: zip prefixes stay text, city and state untouched."""
    return df.select(*PROCESSED_COLUMNS["customers"])


def clean_sellers(df: DataFrame, profile: str = "standard") -> DataFrame:
    """Seller rows as given."""
    return df.select(*PROCESSED_COLUMNS["sellers"])


def clean_order_payments(df: DataFrame, profile: str = "standard") -> DataFrame:
    """Payment rows as given, value as exact decimal."""
    return df.select(*PROCESSED_COLUMNS["order_payments"])


def with_total_price(items: DataFrame, multiply_by_item_id: bool = True) -> DataFrame:
    """Adds ``total_price``: ``(price + freight_value) * order_item_id``, or the plain sum."""
    return items.withColumn("total_price", total_price(multiply_by_item_id=multiply_by_item_id))


def clean_order_items(df: DataFrame, profile: str = "standard") -> DataFrame:
    """Order lines plus ``total_price = (price + freight_value) * order_item_id``."""
    total = total_price()
    if profile == "mapped":
        total = F.round(total, 2).cast("decimal(18,2)")
    out = df.select(*PROCESSED_COLUMNS["order_items"][:-1], total.alias("total_price"))
    return _dates(out) if profile == "dates" else out


def clean_order_reviews(df: DataFrame, profile: str = "standard") -> DataFrame:
    """Reviews with the message kept byte for byte (dropped in the dates/mapped layouts)."""
    cols = PROCESSED_COLUMNS["order_reviews"]
    if profile in ("dates", "mapped"):
        cols = [c for c in cols if c != "review_comment_message"]
    out = df.select(*cols)
    return _dates(out) if profile == "dates" else out


def clean_orders(df: DataFrame, profile: str = "standard") -> DataFrame:
    """Delivered orders only (status exactly ``delivered``), approval time renamed."""
    out = df.where(F.col("order_status") == F.lit(DELIVERED)).withColumnRenamed(
        "order_approved_at", "order_approved_timestamp"
    )
    cols = PROCESSED_COLUMNS["orders"]
    if profile == "dates":
        cols = [c for c in cols if c != "order_approved_timestamp"]
    out = out.select(*cols)
    return _dates(out) if profile == "dates" else out


def translate_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products paired with each translation row of exactly equal category text.

    NULL and untranslated categories drop out. The translation is broadcast once its size is checked.
    """
    return broadcast_lookup(products, translation, "product_category", "product_category_name")


def clean_products(products: DataFrame, translation: DataFrame, profile: str = "standard") -> DataFrame:
    """Translated products: id, weight as an integer and the English ``category``."""
    joined = translate_products(products, translation)
    if profile == "mapped":
        return joined.select(
            "product_id",
            "product_category",
            "product_name_length",
            "product_description_length",
            "product_weight_g",
            "product_category_name",
            "product_category_name_english",
        )
    return joined.select(
        "product_id",
        F.col("product_weight_g").cast("int").alias("product_weight_g"),
        F.col("product_category_name_english").alias("category"),
    )


def clean_table(name: str, raw: dict[str, DataFrame], profile: str = "standard") -> DataFrame:
    """The processed table ``name`` built from the raw tables in ``raw``."""
    if name == "products":
        return clean_products(raw["products"], raw["product_category_name_translation"], profile)
    fn = {
        "customers": clean_customers,
        "order_items": clean_order_items,
        "order_payments": clean_order_payments,
        "order_reviews": clean_order_reviews,
        "orders": clean_orders,
        "sellers": clean_sellers,
    }[name]
    src = "order_headers" if name == "orders" else name
    return fn(raw[src], profile)
