"""A small hand-made dataset with every defect the cleaning handles.

All names, emails and ids are made up for the tests.  Expected report values
were worked out by hand from the rules.
"""

from __future__ import annotations

CUSTOMERS = [
    ("cu1", "Ann", "ann@example.com", "2023-01-05", "USA"),
    ("cu2", "Bo", "", "2023/02/10", " u.s. "),
    ("cu3", "Cy", "cy@example.com", " 2023 - 03 - 15", "Great Britain"),
    ("cu4", "Di", "N/A", "not a date", "de"),
    ("cu5", "Ed", "ed@example.com", "2024-01-20", "France"),
    ("cu6", "Flo", "flo@example.com", "2024-02-29", "france"),
    ("cu7", "Gus", "gus@example.com", "2024-03-01", "NA"),
]
CUSTOMERS_SCHEMA = "customer_id string, name string, email string, signup_date string, country string"

PRODUCTS = [
    ("pr1", "Pen", "Office", 4.0),
    ("pr2", "Mug", "Home", 10.0),
    ("pr2", "Mug", "Home", 10.0),
    ("pr3", "Sticker", "Promo", 0.0),
    ("pr4", "Lamp", "", 20.0),
]
PRODUCTS_SCHEMA = "product_id string, product_name string, category string, cost_price double"

TRANSACTIONS = [
    ("tx1", "cu1", "pr1", "2023-02-28", 2, 10.0, "Completed"),
    ("tx2", "cu2", "pr2", "2023/06/15", 1, 30.0, "Completed"),
    ("tx3", "cu1", "pr1", " 2023 / 11 / 30", 1, None, ""),
    ("tx4", "cu3", "pr1", "2024-02-28", 3, 20.0, "Cancelled"),
    ("tx5", "cu4", "pr2", "2024-02-29", 2, 25.0, "Completed"),
    ("tx5", "cu4", "pr3", "2024-02-29", 5, 2.0, "Completed"),
    ("tx6", "cu5", "pr9", "2024-05-10", 1, 40.0, "Refunded"),
    ("tx7", "cu6", "pr4", "2024-05-20", 1, None, "Completed"),
    ("tx8", "cu4", "pr1", "2024-05-31", 1, 12.0, "Completed"),
    ("tx9", "cu2", "pr1", "2024-02-30", 1, 14.0, "Completed"),
    ("tx10", None, "pr2", "2024-05-15", 1, 30.0, "Completed"),
]
TRANSACTIONS_SCHEMA = ("transaction_id string, customer_id string, product_id string, transaction_date string, "
                       "quantity bigint, price double, status string")

INF = float("inf")

MONTHLY_TRENDS = [
    ("2023-02", 8, 20, 12, 150, None),
    ("2023-06", 10, 30, 20, 200, 50),
    ("2023-11", 4, 13, 9, 225, -56.6667),
    ("2024-02", 32, 120, 88, 275, 823.0769),
    ("2024-05", 34, 82, 28, 82.3529, -31.6667),
]
PRODUCT_METRICS = [
    ("pr1", 32, 119, 87, 271.875),
    ("pr2", 40, 110, 70, 175),
    ("pr3", 0, 10, 10, INF),
    ("pr4", 20, 0, 0, 0),
    ("pr9", 0, 40, 0, None),
]
CATEGORY_METRICS = [
    ("Home", 40, 110, 70, 175),
    ("Office", 32, 119, 87, 271.875),
    ("Promo", 0, 10, 10, INF),
]
MONTHLY_AOV = [
    ("2023-02", 20, 1, 20),
    ("2023-06", 30, 1, 30),
    ("2023-11", 13, 1, 13),
    ("2024-02", 120, 2, 60),
    ("2024-05", 82, 4, 20.5),
]
CUSTOMER_BEHAVIOR = [
    ("cu4", 2, 8, 72, 24, "2024-02-29", "2024-05-31", "High"),
    ("cu3", 1, 3, 60, 60, "2024-02-28", "2024-02-28", "High"),
    ("cu2", 2, 2, 44, 22, "2023-06-15", "2023-06-15", "Medium"),
    ("cu5", 1, 1, 40, 40, "2024-05-10", "2024-05-10", "Medium"),
    ("cu1", 2, 3, 33, 16.5, "2023-02-28", "2023-11-30", "Low"),
    ("cu6", 1, 1, 0, None, "2024-05-20", "2024-05-20", "Low"),
]
SEGMENT_SUMMARY = [
    ("Low", 2, 33, 16.5, 13.2530),
    ("Medium", 2, 84, 42, 33.7349),
    ("High", 2, 132, 66, 53.0120),
]
ACTIVE_CUSTOMERS = [(15, 6), (12, 6), (9, 5), (6, 5), (3, 3)]
REPEAT_RATE = [(15, 33.3333), (12, 16.6667), (9, 20), (6, 20), (3, 33.3333)]
COUNTRIES = [("United States", 2), ("France", 1), ("Germany", 1), ("United Kingdom", 1), ("france", 1)]
