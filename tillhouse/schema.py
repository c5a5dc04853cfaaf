"""Table names, schemas and keys for the warehouse and its inputs."""

from __future__ import annotations

from dataclasses import dataclass

PRICE_TYPE = "decimal(10,2)"
AMOUNT_TYPE = "decimal(20,2)"

# The fields of a sale, in the order in which a feed row is validated and staged.
FEED_FIELDS = (
    "transaction_id",
    "transaction_date",
    "product_name",
    "price",
    "store_name",
    "sales_representative_name",
    "client_name",
)
NAME_FIELDS = ("product_name", "store_name", "sales_representative_name", "client_name")

# Maximum length of each field, in code points.
MAX_LENGTHS = {"transaction_id": 128, **dict.fromkeys(NAME_FIELDS, 255)}

# Placeholder client shared by all anonymous buyers.
WALK_IN_CLIENT = "Walk-in Guest"


@dataclass(frozen=True)
class Dimension:
    """A dimension table that assigns a surrogate key to each name within the `scope` columns."""

    table: str
    id: str
    name: str
    scope: tuple[str, ...] = ()


STORES = Dimension("dim_stores", "store_id", "store_name")
REPRESENTATIVES = Dimension("dim_reps", "sales_repr_id", "sales_representative_name")
CLIENTS = Dimension("dim_clients", "client_id", "client_name")
PRODUCTS = Dimension("dim_products", "product_id", "product_name", scope=("store_id",))

NAME_DIMENSIONS = (STORES, REPRESENTATIVES, CLIENTS)
# Products come after stores because a product's natural key includes the store id.
DIMENSIONS = (STORES, PRODUCTS, REPRESENTATIVES, CLIENTS)
DIMENSION_TABLES = tuple(dimension.table for dimension in DIMENSIONS)

STAGING = "staging_rows"
SALES = "fact_transactions"
SALE_KEY = ["transaction_id"]

WAREHOUSE_SCHEMAS = {
    STAGING: (
        f"transaction_id string, transaction_date date, product_name string, price {PRICE_TYPE}, "
        "store_name string, sales_representative_name string, client_name string"
    ),
    STORES.table: "store_id bigint, store_name string",
    REPRESENTATIVES.table: "sales_repr_id bigint, sales_representative_name string",
    CLIENTS.table: "client_id bigint, client_name string",
    PRODUCTS.table: f"product_id bigint, product_name string, price {PRICE_TYPE}, store_id bigint",
    SALES: (
        "transaction_id string, transaction_date date, product_id bigint, store_id bigint, "
        "client_id bigint, sales_repr_id bigint"
    ),
}

RAW_FIELDS_SCHEMA = ", ".join(f"{field} string" for field in FEED_FIELDS)

REJECTED_ROWS = "rejected_rows"
REFUSED_FILES = "refused_files"
REPEATED_ROWS = "repeated_rows"
RECEIVED_UPLOADS = "received_uploads"
FINISHED_LOADS = "finished_loads"
MERGED_CLIENTS = "merged_clients"

# Audit tables, created on first write.
RECORD_SCHEMAS = {
    REJECTED_ROWS: (
        f"upload_id string, row_no bigint, {RAW_FIELDS_SCHEMA}, column_name string, reason string, "
        "fingerprint string"
    ),
    REFUSED_FILES: (
        "file string, reason string, record_no bigint, missing_columns string, fingerprint string"
    ),
    REPEATED_ROWS: (
        f"upload_id string, row_no bigint, {WAREHOUSE_SCHEMAS[STAGING]}, changed boolean, "
        "fingerprint string"
    ),
    RECEIVED_UPLOADS: "upload_id string, digest bigint, n_records bigint, n_staged bigint",
    FINISHED_LOADS: (
        "staging_files array<string>, store_id bigint, product_id bigint, sales_repr_id bigint, "
        "client_id bigint"
    ),
    MERGED_CLIENTS: "removed_id bigint, kept_id bigint",
}

INPUT_SCHEMAS = {
    "feed_files": "file_id bigint, file_name string, csv_text string",
    "feed_rows": f"row_no bigint, upload_id bigint, received_at timestamp_ntz, {RAW_FIELDS_SCHEMA}",
    "price_overrides": f"product_name string, price {PRICE_TYPE}",
    "report_requests": (
        "request_id bigint, query_name string, store_name string, product_name string"
    ),
}
