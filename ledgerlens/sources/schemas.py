"""Declared schemas of the raw and clean tables (Spark DDL)."""

RAW_CUSTOMERS = "customer_id bigint, name string, email string, signup_date string, country string"
RAW_PRODUCTS = "product_id bigint, product_name string, category string, cost_price double"
RAW_TRANSACTIONS = (
    "transaction_id bigint, customer_id bigint, product_id bigint, transaction_date string, "
    "quantity bigint, price double, status string, loaded_at timestamp_ntz"
)

CLEAN_CUSTOMERS = (
    "customer_id bigint, name string, email string, signup_date date, country string, "
    "email_missing boolean"
)
CLEAN_PRODUCTS = RAW_PRODUCTS
CLEAN_TRANSACTIONS = (
    "transaction_id bigint, customer_id bigint, product_id bigint, transaction_date date, "
    "quantity bigint, price double, status string, loaded_at timestamp_ntz, status_missing boolean"
)

# Names of the raw tables in a table folder.
CUSTOMERS = "shop_customers"
PRODUCTS = "shop_products"
TRANSACTIONS = "shop_transactions"
FEED = "transaction_feed"

# Raw CSV exports: ids are opaque text there, so they are read as strings.
CSV_CUSTOMERS = "customer_id string, name string, email string, signup_date string, country string"
CSV_PRODUCTS = "product_id string, product_name string, category string, cost_price double"
CSV_TRANSACTIONS = (
    "transaction_id string, customer_id string, product_id string, transaction_date string, "
    "quantity bigint, price double, status string"
)
CSV_FILES = {"customers": ("customers.csv", CSV_CUSTOMERS),
             "products": ("products.csv", CSV_PRODUCTS),
             "transactions": ("transactions.csv", CSV_TRANSACTIONS)}

# The same exports with number ids, fractional quantities and the arrival time.
TYPED_CSV = {"customers": RAW_CUSTOMERS, "products": RAW_PRODUCTS,
             "transactions": RAW_TRANSACTIONS.replace("quantity bigint", "quantity double")}
