"""Load rules of the nine marketplace tables.

Each rule names the raw extract, the loaded table, the typed columns with
their length limits, the key, and how "first" is decided among rows sharing a
key: by arrival time (``ingested_at``) or by the row order of the extract
files.  The rules restate the relational schema of the source system:
identifiers up to 50 characters, postal prefixes up to 10, names up to 100.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Col:
    name: str
    dtype: str  # Spark SQL type name of the loaded column
    max_len: int | None = None
    source: str | None = None  # raw column name when it differs

    @property
    def raw(self) -> str:
        return self.source or self.name


@dataclass(frozen=True)
class LoadRule:
    source: str
    target: str
    columns: tuple[Col, ...]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    first_by: str = "arrival"  # "arrival": earliest ingested_at; "file": file row order
    report_column: bool = False  # quarantine names the failing column
    extra_order: tuple[str, ...] = field(default=())

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


ID, ZIP, NAME = 50, 10, 100

ORDERS = LoadRule(
    source="purchases",
    target="orders",
    columns=(
        Col("order_id", "string", ID),
        Col("customer_id", "string", ID),
        Col("order_status", "string", ID),
        Col("order_purchase_timestamp", "timestamp_ntz"),
        Col("order_approved_at", "timestamp_ntz"),
        Col("order_delivered_carrier_date", "timestamp_ntz"),
        Col("order_delivered_customer_date", "timestamp_ntz"),
        Col("order_estimated_delivery_date", "timestamp_ntz"),
    ),
    key=("order_id",),
    required=("order_id",),
)

ORDER_ITEMS = LoadRule(
    source="purchase_items",
    target="order_items",
    columns=(
        Col("order_id", "string", ID),
        Col("order_item_id", "int"),
        Col("product_id", "string", ID),
        Col("seller_id", "string", ID),
        Col("shipping_limit_date", "timestamp_ntz"),
        Col("price", "double"),
        Col("freight_value", "double"),
    ),
    key=("order_id", "order_item_id"),
    required=("order_id", "order_item_id"),
)

PAYMENTS = LoadRule(
    source="payments",
    target="payments",
    columns=(
        Col("order_id", "string", ID),
        Col("payment_sequential", "int"),
        Col("payment_type", "string", ID),
        Col("payment_installments", "int"),
        Col("payment_value", "double"),
    ),
    key=("order_id", "payment_sequential"),
    required=("order_id", "payment_sequential"),
)

REVIEWS = LoadRule(
    source="reviews",
    target="reviews",
    columns=(
        Col("review_id", "string", ID),
        Col("order_id", "string", ID),
        Col("review_score", "int"),
        Col("review_comment_title", "string"),
        Col("review_comment_message", "string"),
        Col("review_creation_date", "timestamp_ntz"),
        Col("review_answer_timestamp", "timestamp_ntz"),
    ),
    key=("review_id",),
    required=("review_id",),
)

CUSTOMERS = LoadRule(
    source="buyers",
    target="customers",
    columns=(
        Col("customer_id", "string", ID),
        Col("customer_unique_id", "string", ID),
        Col("customer_zip_code_prefix", "string", ZIP),
        Col("customer_city", "string", NAME),
        Col("customer_state", "string", NAME),
    ),
    key=("customer_id",),
    required=("customer_id",),
)

SELLERS = LoadRule(
    source="shops",
    target="sellers",
    columns=(
        Col("seller_id", "string", ID),
        Col("seller_zip_code_prefix", "string", ZIP),
        Col("seller_city", "string", NAME),
        Col("seller_state", "string", NAME),
    ),
    key=("seller_id",),
    required=("seller_id",),
)

PRODUCTS = LoadRule(
    source="products",
    target="products",
    columns=(
        Col("product_id", "string", ID),
        Col("product_category_name", "string", NAME),
        Col("product_name_length", "int", source="product_name_lenght"),
        Col("product_description_length", "int", source="product_description_lenght"),
        Col("product_photos_qty", "int"),
        Col("product_weight_g", "int"),
        Col("product_length_cm", "int"),
        Col("product_height_cm", "int"),
        Col("product_width_cm", "int"),
    ),
    key=("product_id",),
    required=("product_id",),
    report_column=True,
)

GEOLOCATION = LoadRule(
    source="zip_geo",
    target="geolocation",
    columns=(
        Col("zip_code_prefix", "string", ZIP, source="geolocation_zip_code_prefix"),
        Col("lat", "double", source="geolocation_lat"),
        Col("lng", "double", source="geolocation_lng"),
        Col("city", "string", NAME, source="geolocation_city"),
        Col("state", "string", NAME, source="geolocation_state"),
    ),
    key=("zip_code_prefix",),
    required=("zip_code_prefix",),
    first_by="file",
)

CATEGORY_TRANSLATION = LoadRule(
    source="category_names",
    target="category_translation",
    columns=(
        Col("product_category_name", "string", NAME),
        Col("product_category_name_english", "string"),
    ),
    key=("product_category_name",),
    required=("product_category_name",),
    first_by="file",
)

ALL_RULES = (
    ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    REVIEWS,
    CUSTOMERS,
    SELLERS,
    PRODUCTS,
    GEOLOCATION,
    CATEGORY_TRANSLATION,
)
RULES_BY_TARGET = {r.target: r for r in ALL_RULES}
RULES_BY_SOURCE = {r.source: r for r in ALL_RULES}
