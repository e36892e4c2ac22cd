"""Table declarations: raw schemas, processed names, constraints and load rules.

Every raw table is declared once here. Readers bind CSV columns by position to
these schemas, the constraint check and the database load use the declared
lengths, and the incremental loader uses the compared columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STRING = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
DATE = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)

# Status value that marks a finished order; compared exactly (case and spaces count).
DELIVERED = "delivered"


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class RawTable:
    """A source table as the operational database exports it."""

    name: str
    schema: T.StructType
    batched: bool = False
    # Constraints declared by the source database.
    not_null: tuple[str, ...] = ()
    primary_key: str | None = None
    # Declared maximum text length per column (None: unbounded text).
    max_length: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def source_columns(self) -> list[str]:
        """Columns of the source row, without the batch date."""
        return [c for c in self.columns if c != "load_date"]


RAW_TABLES: dict[str, RawTable] = {
    t.name: t
    for t in [
        RawTable(
            "customers",
            _schema(
                ("customer_id", STRING),
                ("customer_unique_id", STRING),
                ("customer_zip_code_prefix", STRING),
                ("customer_city", STRING),
                ("customer_state", STRING),
                ("load_date", DATE),
            ),
            batched=True,
            not_null=("customer_id", "customer_unique_id"),
            primary_key="customer_id",
            max_length={
                "customer_id": 255,
                "customer_unique_id": 255,
                "customer_zip_code_prefix": 50,
                "customer_city": 255,
                "customer_state": 2,
            },
        ),
        RawTable(
            "order_headers",
            _schema(
                ("order_id", STRING),
                ("customer_id", STRING),
                ("order_status", STRING),
                ("order_purchase_timestamp", TS),
                ("order_approved_at", TS),
                ("order_delivered_carrier_date", TS),
                ("order_delivered_customer_date", TS),
                ("order_estimated_delivery_date", TS),
                ("load_date", DATE),
            ),
            batched=True,
            not_null=("order_id", "customer_id"),
            primary_key="order_id",
            max_length={"order_id": 255, "customer_id": 255, "order_status": 100},
        ),
        RawTable(
            "order_items",
            _schema(
                ("order_id", STRING),
                ("order_item_id", INT),
                ("product_id", STRING),
                ("seller_id", STRING),
                ("shipping_limit_date", TS),
                ("price", MONEY),
                ("freight_value", MONEY),
                ("load_date", DATE),
            ),
            batched=True,
            not_null=("order_id",),
            max_length={"order_id": 50, "product_id": 50, "seller_id": 50},
        ),
        RawTable(
            "order_payments",
            _schema(
                ("order_id", STRING),
                ("payment_sequential", INT),
                ("payment_type", STRING),
                ("payment_installments", INT),
                ("payment_value", MONEY),
                ("load_date", DATE),
            ),
            batched=True,
            not_null=("order_id",),
            max_length={"order_id": 50, "payment_type": 20},
        ),
        RawTable(
            "order_reviews",
            _schema(
                ("review_id", STRING),
                ("order_id", STRING),
                ("review_score", INT),
                ("review_comment_title", STRING),
                ("review_comment_message", STRING),
                ("review_creation_date", TS),
                ("review_answer_timestamp", TS),
                ("load_date", DATE),
            ),
            batched=True,
            not_null=("review_id", "order_id"),
            max_length={"review_id": 50, "order_id": 50},
        ),
        RawTable(
            "products",
            _schema(
                ("product_id", STRING),
                ("product_category", STRING),
                ("product_name_length", INT),
                ("product_description_length", INT),
                ("product_photos_qty", INT),
                ("product_weight_g", LONG),
                ("product_length_cm", INT),
                ("product_height_cm", INT),
                ("product_width_cm", INT),
            ),
            not_null=("product_id",),
            primary_key="product_id",
            max_length={"product_id": 255, "product_category": 150},
        ),
        RawTable(
            "sellers",
            _schema(
                ("seller_id", STRING),
                ("seller_zip_code_prefix", STRING),
                ("seller_city", STRING),
                ("seller_state", STRING),
            ),
            not_null=("seller_id",),
            max_length={
                "seller_id": 50,
                "seller_zip_code_prefix": 50,
                "seller_city": 100,
                "seller_state": 2,
            },
        ),
        RawTable(
            "product_category_name_translation",
            _schema(
                ("product_category_name", STRING),
                ("product_category_name_english", STRING),
            ),
            max_length={"product_category_name": 100, "product_category_name_english": 100},
        ),
    ]
}

TRANSLATION = "product_category_name_translation"

# Processed table name -> raw table it is built from.
PROCESSED_FROM_RAW: dict[str, str] = {
    "customers": "customers",
    "order_items": "order_items",
    "order_payments": "order_payments",
    "order_reviews": "order_reviews",
    "orders": "order_headers",
    "products": "products",
    "sellers": "sellers",
}

PROCESSED_TABLES = list(PROCESSED_FROM_RAW)

# Columns of each processed table in the standard profile, in order.
PROCESSED_COLUMNS: dict[str, list[str]] = {
    "customers": [
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ],
    "order_items": [
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
        "total_price",
    ],
    "order_payments": [
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ],
    "order_reviews": [
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ],
    "orders": [
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_timestamp",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ],
    "products": ["product_id", "product_weight_g", "category"],
    "sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
}


@dataclass(frozen=True)
class IncrementalRule:
    """How a batch-fed table is appended: which processed columns identify a stored row.

    ``prune_on`` names a compared event-time column: a stored row can equal a
    batch row only when that column is equal, so history outside the batch's
    range of it (and not NULL) never needs to be read. ``free_text`` names compared
    columns without a length limit, which are never broadcast.
    """

    table: str
    raw: str
    compare: tuple[str, ...]
    prune_on: str | None = None
    free_text: tuple[str, ...] = ()

    @property
    def probe_on(self) -> list[str]:
        """The compared columns whose size is bounded."""
        return [c for c in self.compare if c not in self.free_text]


# A batch row is new when no row of an earlier batch equals it on these columns
# (NULL equal to NULL). Orders ignore the carrier time, reviews ignore the message.
INCREMENTAL_RULES: dict[str, IncrementalRule] = {
    r.table: r
    for r in [
        IncrementalRule("customers", "customers", ("customer_id",)),
        IncrementalRule(
            "order_items",
            "order_items",
            (
                "order_id",
                "order_item_id",
                "product_id",
                "seller_id",
                "shipping_limit_date",
                "price",
                "freight_value",
            ),
            prune_on="shipping_limit_date",
        ),
        IncrementalRule(
            "order_payments",
            "order_payments",
            (
                "order_id",
                "payment_sequential",
                "payment_type",
                "payment_installments",
                "payment_value",
            ),
        ),
        IncrementalRule(
            "orders",
            "order_headers",
            (
                "order_id",
                "customer_id",
                "order_status",
                "order_purchase_timestamp",
                "order_approved_timestamp",
                "order_delivered_customer_date",
                "order_estimated_delivery_date",
            ),
            prune_on="order_purchase_timestamp",
        ),
        IncrementalRule(
            "order_reviews",
            "order_reviews",
            (
                "review_id",
                "order_id",
                "review_score",
                "review_comment_title",
                "review_creation_date",
                "review_answer_timestamp",
            ),
            prune_on="review_creation_date",
            free_text=("review_comment_title",),
        ),
    ]
}

BATCH_TABLES = list(INCREMENTAL_RULES)
