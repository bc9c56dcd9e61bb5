"""Table names, declared raw column types, keys and relationships."""

from __future__ import annotations

MONEY = "decimal(18,2)"

# Declared types of the raw export, by column name.  Time columns stay text
# in the raw layer; the cleaners parse them.
RAW_TYPES: dict[str, dict[str, str]] = {
    "shop_orders": {
        "order_id": "string", "customer_id": "string", "order_status": "string",
        "order_purchase_timestamp": "string", "order_approved_at": "string",
        "order_delivered_carrier_date": "string", "order_delivered_customer_date": "string",
        "order_estimated_delivery_date": "string",
    },
    "order_items": {
        "order_id": "string", "order_item_id": "bigint", "product_id": "string",
        "seller_id": "string", "shipping_limit_date": "string",
        "price": MONEY, "freight_value": MONEY,
    },
    "payments": {
        "order_id": "string", "payment_sequential": "bigint", "payment_type": "string",
        "payment_installments": "bigint", "payment_value": MONEY,
    },
    "reviews": {
        "review_id": "string", "order_id": "string", "review_score": "bigint",
        "review_comment_title": "string", "review_comment_message": "string",
        "review_creation_date": "string", "review_answer_timestamp": "string",
    },
    "customers": {
        "customer_id": "string", "customer_unique_id": "string",
        "customer_zip_code_prefix": "string", "customer_city": "string", "customer_state": "string",
    },
    "products": {
        "product_id": "string", "product_category_name": "string",
        "product_name_lenght": "double", "product_description_lenght": "double",
        "product_photos_qty": "double", "product_weight_g": "double",
        "product_length_cm": "double", "product_height_cm": "double", "product_width_cm": "double",
    },
    "sellers": {
        "seller_id": "string", "seller_zip_code_prefix": "string",
        "seller_city": "string", "seller_state": "string",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": "string", "geolocation_lat": "double",
        "geolocation_lng": "double", "geolocation_city": "string", "geolocation_state": "string",
    },
    "category_translation": {
        "product_category_name": "string", "product_category_name_english": "string",
    },
}

RAW_TABLES = list(RAW_TYPES)

ORDER_TIME_COLUMNS = [
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
]

# Lifecycle order of the order timestamps (the estimate is not part of it).
LIFECYCLE_COLUMNS = ORDER_TIME_COLUMNS[:4]

PRODUCT_MEASURES = [
    "product_name_lenght", "product_description_lenght", "product_photos_qty",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
]

# Stated keys of the raw tables, single or composite.
KEYS: list[tuple[str, list[str]]] = [
    ("customers", ["customer_id"]),
    ("shop_orders", ["order_id"]),
    ("order_items", ["order_id", "order_item_id"]),
    ("products", ["product_id"]),
    ("sellers", ["seller_id"]),
    ("reviews", ["review_id"]),
    ("payments", ["order_id", "payment_sequential"]),
]

# Documented relationships: (child table, child column, parent table, parent column).
RELATIONSHIPS: list[tuple[str, str, str, str]] = [
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("payments", "order_id", "shop_orders", "order_id"),
    ("reviews", "order_id", "shop_orders", "order_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
]

# Time columns of the raw tables, for parse-failure counts.
RAW_TIME_COLUMNS: list[tuple[str, str]] = (
    [("shop_orders", c) for c in ORDER_TIME_COLUMNS]
    + [("order_items", "shipping_limit_date")]
    + [("reviews", "review_creation_date"), ("reviews", "review_answer_timestamp")]
)
