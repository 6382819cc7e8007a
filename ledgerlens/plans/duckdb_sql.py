"""DuckDB SQL stating what the main queries return.

Each constant is a complete query over views named after the raw tables
(``shop_customers``, ``shop_products``, ``shop_transactions``).  The test
suite runs them in DuckDB and compares the results with the Spark queries.
They restate the rules independently: date spellings are matched with
regular expressions and validated with ``try_strptime``; medians, distinct
counts and sums use DuckDB's own aggregates.
"""

# Missing-value tokens, as a SQL list.
_TOKENS = ("'', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', "
           "'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'")


def _nn(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def _date(col: str) -> str:
    t = f"replace(regexp_replace({_nn(col)}, '\\s+', '', 'g'), '/', '-')"
    return f"""CAST(COALESCE(
      CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({t}, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN try_strptime({t}, '%m-%d-%Y') END,
      CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN try_strptime({t}, '%d-%m-%Y') END,
      CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN try_strptime({t}, '%Y%m%d') END,
      CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') THEN try_strptime({t}, '%d-%b-%Y') END,
      CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}T[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
           THEN try_strptime({t}, '%Y-%m-%dT%H:%M:%S') END) AS DATE)"""


def _ratio(a: str, b: str) -> str:
    return (f"(CASE WHEN ({a}) IS NULL OR ({b}) IS NULL THEN NULL WHEN ({b}) = 0 THEN "
            f"CASE WHEN ({a}) > 0 THEN 'Infinity'::DOUBLE WHEN ({a}) < 0 THEN '-Infinity'::DOUBLE END "
            f"ELSE ({a})::DOUBLE / ({b}) END)")


_COUNTRY = """CASE
  WHEN k IN ('us', 'usa', 'united states') THEN 'United States'
  WHEN k IN ('uk', 'united kingdom', 'great britain') THEN 'United Kingdom'
  WHEN k IN ('ca', 'canada') THEN 'Canada'
  WHEN k IN ('de', 'germany') THEN 'Germany'
  WHEN k IN ('au', 'australia') THEN 'Australia'
  ELSE country END"""

CLEAN_TRANSACTIONS_SQL = f"""
WITH t0 AS (
  SELECT transaction_id, customer_id, product_id, {_date('transaction_date')} AS transaction_date,
         quantity, price, {_nn('status')} AS status, loaded_at
  FROM shop_transactions),
med AS (SELECT product_id, median(price) AS m FROM t0
        WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY product_id)
SELECT t0.transaction_id, t0.customer_id, t0.product_id, t0.transaction_date, t0.quantity,
       COALESCE(t0.price, med.m) AS price, COALESCE(t0.status, 'Unknown') AS status, t0.loaded_at,
       t0.status IS NULL AS status_missing
FROM t0 LEFT JOIN med ON t0.product_id = med.product_id
"""

CLEAN_CUSTOMERS_SQL = f"""
WITH c0 AS (
  SELECT customer_id, {_nn('name')} AS name, {_nn('email')} AS email,
         {_date('signup_date')} AS signup_date, {_nn('country')} AS country
  FROM shop_customers),
c1 AS (SELECT *, replace(lower(regexp_replace(country, '^\\s+|\\s+$', '', 'g')), '.', '') AS k FROM c0)
SELECT customer_id, name, COALESCE(email, 'unknown') AS email, signup_date,
       {_COUNTRY} AS country, email IS NULL AS email_missing
FROM c1
"""

CLEAN_PRODUCTS_SQL = f"""
SELECT DISTINCT product_id, {_nn('product_name')} AS product_name, {_nn('category')} AS category, cost_price
FROM shop_products
"""

_LINES_CTE = f"""
WITH ct AS ({CLEAN_TRANSACTIONS_SQL}),
cp AS ({CLEAN_PRODUCTS_SQL}),
lines AS (
  SELECT ct.transaction_id, ct.customer_id, ct.product_id, ct.transaction_date, ct.quantity, ct.price,
         ct.status, cp.product_name, cp.category, cp.cost_price,
         strftime(ct.transaction_date, '%Y-%m') AS month,
         cp.cost_price * ct.quantity AS cost_amount,
         ct.price * ct.quantity AS selling_amount,
         ct.price * ct.quantity - cp.cost_price * ct.quantity AS profit
  FROM ct LEFT JOIN cp ON ct.product_id IS NOT DISTINCT FROM cp.product_id)
"""

LINE_FINANCIALS_SQL = _LINES_CTE + f"""
SELECT *, {_ratio('profit', 'cost_amount')} * 100 AS profit_pct FROM lines
"""

_SUMS = """
  CAST(COALESCE(SUM(CAST(cost_amount AS DECIMAL(38,6))), 0) AS DOUBLE) AS total_cost,
  CAST(COALESCE(SUM(CAST(selling_amount AS DECIMAL(38,6))), 0) AS DOUBLE) AS total_revenue,
  CAST(COALESCE(SUM(CAST(profit AS DECIMAL(38,6))), 0) AS DOUBLE) AS total_profit"""

MONTHLY_TRENDS_SQL = _LINES_CTE + f""",
m AS (SELECT month, {_SUMS} FROM lines WHERE month IS NOT NULL GROUP BY month),
g AS (SELECT *, lag(total_revenue) OVER (ORDER BY month) AS prev FROM m)
SELECT month, total_cost, total_revenue, total_profit,
       {_ratio('total_profit', 'total_cost')} * 100 AS profit_pct,
       {_ratio('total_revenue - prev', 'prev')} * 100 AS revenue_growth_pct
FROM g
"""

PRODUCT_METRICS_SQL = _LINES_CTE + f""",
m AS (SELECT product_id, {_SUMS} FROM lines WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT *, {_ratio('total_profit', 'total_cost')} * 100 AS profit_pct FROM m
"""

CATEGORY_METRICS_SQL = _LINES_CTE + f""",
m AS (SELECT category, {_SUMS} FROM lines WHERE category IS NOT NULL GROUP BY category)
SELECT *, {_ratio('total_profit', 'total_cost')} * 100 AS profit_pct FROM m
"""

MONTHLY_AOV_SQL = _LINES_CTE + f""",
m AS (SELECT month, CAST(COALESCE(SUM(CAST(selling_amount AS DECIMAL(38,6))), 0) AS DOUBLE) AS total_revenue,
             CAST(COUNT(DISTINCT transaction_id) AS BIGINT) AS total_transactions
      FROM lines WHERE month IS NOT NULL GROUP BY month)
SELECT *, {_ratio('total_revenue', 'total_transactions')} AS aov FROM m
"""

TOP_PRODUCTS_SQL = f"""
WITH pm AS ({PRODUCT_METRICS_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_id) AS INTEGER) AS position,
       product_id, total_revenue, profit_pct
FROM pm ORDER BY total_revenue DESC, product_id LIMIT 10
"""

CUSTOMER_BEHAVIOR_SQL = _LINES_CTE + """,
cb AS (
  SELECT customer_id,
         CAST(COUNT(DISTINCT transaction_id) AS BIGINT) AS total_transactions,
         CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity,
         CAST(COALESCE(SUM(CAST(selling_amount AS DECIMAL(38,6))), 0) AS DOUBLE) AS total_revenue,
         CAST(SUM(CAST(selling_amount AS DECIMAL(38,6))) AS DOUBLE) / COUNT(selling_amount) AS avg_order_value,
         MIN(transaction_date) AS first_purchase, MAX(transaction_date) AS last_purchase
  FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT total_revenue, row_number() OVER (ORDER BY total_revenue) - 1 AS rk,
             COUNT(*) OVER () AS n FROM cb),
e AS (SELECT MAX(CASE WHEN rk = (n - 1) // 3 THEN total_revenue END) AS e1,
             MAX(CASE WHEN rk = 2 * (n - 1) // 3 THEN total_revenue END) AS e2 FROM r)
SELECT cb.*, CASE WHEN total_revenue <= e1 THEN 'Low' WHEN total_revenue <= e2 THEN 'Medium'
                  ELSE 'High' END AS value_segment
FROM cb, e
"""

TOP_10_CUSTOMERS_SQL = f"""
WITH b AS ({CUSTOMER_BEHAVIOR_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS INTEGER) AS position, *
FROM b ORDER BY total_revenue DESC, customer_id LIMIT 10
"""

SEGMENT_SUMMARY_SQL = f"""
WITH b AS ({CUSTOMER_BEHAVIOR_SQL}),
s AS (SELECT value_segment, CAST(COUNT(*) AS BIGINT) AS num_customers,
             CAST(SUM(CAST(total_revenue AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue
      FROM b GROUP BY value_segment)
SELECT value_segment, num_customers, total_revenue,
       total_revenue / num_customers AS avg_revenue_per_customer,
       {_ratio('total_revenue', 'SUM(total_revenue) OVER ()')} * 100 AS revenue_pct
FROM s
"""

REFERENCE_DATE_SQL = _LINES_CTE + """
SELECT MAX(transaction_date) AS ref_date FROM lines
"""

_WINDOWS_CTE = _LINES_CTE + """,
ref AS (SELECT MAX(transaction_date) AS ref_date FROM lines),
periods AS (SELECT * FROM (VALUES (1, 15), (2, 12), (3, 9), (4, 6), (5, 3)) p(o, period_months)),
cut AS (SELECT o, period_months,
               CAST(ref_date - to_months(period_months) AS DATE) AS cutoff FROM periods, ref),
w AS (SELECT cut.o, cut.period_months, lines.customer_id, lines.transaction_id
      FROM cut LEFT JOIN lines ON lines.transaction_date >= cut.cutoff AND lines.customer_id IS NOT NULL)
"""

ACTIVE_CUSTOMERS_SUMMARY_SQL = _WINDOWS_CTE + """
SELECT CAST(period_months AS INTEGER) AS period_months,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS active_customers
FROM w GROUP BY o, period_months ORDER BY o
"""

REPEAT_CUSTOMER_SUMMARY_SQL = _WINDOWS_CTE + """,
pc AS (SELECT o, period_months, customer_id, COUNT(DISTINCT transaction_id) AS k
       FROM w GROUP BY o, period_months, customer_id)
SELECT CAST(period_months AS INTEGER) AS period_months,
       CASE WHEN COUNT(customer_id) > 0
            THEN COUNT(CASE WHEN customer_id IS NOT NULL AND k > 1 THEN 1 END)::DOUBLE / COUNT(customer_id) * 100
       END AS repeat_customer_rate_pct
FROM pc GROUP BY o, period_months ORDER BY o
"""

CUSTOMER_COUNTRY_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_CUSTOMERS_SQL})
SELECT country, CAST(COUNT(customer_id) AS BIGINT) AS customer_count
FROM c WHERE country IS NOT NULL GROUP BY country
"""

MONTHLY_CATEGORY_TRENDS_SQL = _LINES_CTE + f""",
m AS (SELECT month, category, {_SUMS} FROM lines
      WHERE month IS NOT NULL AND category IS NOT NULL GROUP BY month, category),
g AS (SELECT *, lag(total_revenue) OVER (PARTITION BY category ORDER BY month) AS prev FROM m)
SELECT month, category, total_cost, total_revenue, total_profit,
       {_ratio('total_profit', 'total_cost')} * 100 AS profit_pct,
       {_ratio('total_revenue - prev', 'prev')} * 100 AS revenue_growth_pct
FROM g
"""

REVENUE_ROLLUP_SQL = _LINES_CTE + f""",
d AS (SELECT *, CAST(year(transaction_date) AS INTEGER) AS y,
             CAST(quarter(transaction_date) AS INTEGER) AS q FROM lines WHERE month IS NOT NULL)
SELECT 'month' AS level, y AS year, q AS quarter, month, {_SUMS} FROM d GROUP BY y, q, month
UNION ALL
SELECT 'quarter', y, q, NULL, {_SUMS} FROM d GROUP BY y, q
UNION ALL
SELECT 'year', y, NULL, NULL, {_SUMS} FROM d GROUP BY y
UNION ALL
SELECT 'total', NULL, NULL, NULL, {_SUMS} FROM d
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = _LINES_CTE + """,
p AS (SELECT category, product_id,
             CAST(COALESCE(SUM(CAST(selling_amount AS DECIMAL(38,6))), 0) AS DOUBLE) AS total_revenue
      FROM lines WHERE category IS NOT NULL AND product_id IS NOT NULL GROUP BY category, product_id),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, product_id) AS rn FROM p)
SELECT category, CAST(rn AS INTEGER) AS position, product_id, total_revenue FROM r WHERE rn <= 3
"""

STATUS_REVENUE_SUMMARY_SQL = _LINES_CTE + """
SELECT month, status, CAST(COUNT(*) AS BIGINT) AS line_count,
       CAST(COALESCE(SUM(CAST(selling_amount AS DECIMAL(38,6))), 0) AS DOUBLE) AS total_revenue
FROM lines WHERE month IS NOT NULL GROUP BY month, status
"""

PRODUCT_MONTHLY_MEDIAN_PRICE_SQL = f"""
WITH ct AS ({CLEAN_TRANSACTIONS_SQL})
SELECT product_id, strftime(transaction_date, '%Y-%m') AS month, median(price) AS median_price,
       CAST(COUNT(*) AS BIGINT) AS line_count
FROM ct WHERE product_id IS NOT NULL AND transaction_date IS NOT NULL AND price IS NOT NULL
GROUP BY 1, 2
"""

MEDIAN_PRICE_BY_PRODUCT_SQL = """
SELECT product_id, median(price) AS median_price, CAST(COUNT(price) AS BIGINT) AS price_count
FROM shop_transactions WHERE product_id IS NOT NULL GROUP BY product_id
"""

MISSING_STATUS_ROWS_SQL = f"""
SELECT * FROM shop_transactions WHERE status IS NULL OR status IN ({_TOKENS})
"""

STANDARDIZE_DATES_SQL = f"""
WITH raw AS (SELECT transaction_date AS raw_text FROM shop_transactions
             UNION SELECT signup_date FROM shop_customers)
SELECT raw_text, {_date('raw_text')} AS parsed FROM raw WHERE raw_text IS NOT NULL
"""

STANDARDIZE_COUNTRY_SQL = f"""
WITH raw AS (SELECT DISTINCT country AS raw_country FROM shop_customers WHERE country IS NOT NULL),
c0 AS (SELECT raw_country, {_nn('raw_country')} AS country FROM raw),
c1 AS (SELECT *, replace(lower(regexp_replace(country, '^\\s+|\\s+$', '', 'g')), '.', '') AS k FROM c0)
SELECT raw_country, {_COUNTRY} AS country FROM c1
"""

_BEHAVIOR_BASE = _LINES_CTE + """,
cb AS (
  SELECT customer_id, COUNT(DISTINCT transaction_id) AS total_transactions,
         CAST(COALESCE(SUM(CAST(selling_amount AS DECIMAL(38,6))), 0) AS DOUBLE) AS total_revenue,
         MIN(transaction_date) AS first_purchase, MAX(transaction_date) AS last_purchase
  FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id)
"""

CUSTOMER_RFM_SCORES_SQL = _BEHAVIOR_BASE + """,
ref AS (SELECT MAX(transaction_date) AS ref_date FROM lines),
base AS (SELECT customer_id, CAST(ref_date - last_purchase AS INTEGER) AS recency_days,
                CAST(total_transactions AS BIGINT) AS frequency, total_revenue AS monetary FROM cb, ref),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY recency_days) - 1 AS r_rk, COUNT(recency_days) OVER () AS r_n,
         row_number() OVER (ORDER BY frequency) - 1 AS f_rk, COUNT(frequency) OVER () AS f_n,
         row_number() OVER (ORDER BY monetary) - 1 AS m_rk, COUNT(monetary) OVER () AS m_n FROM base),
edges AS (
  SELECT k,
         MAX(CASE WHEN recency_days IS NOT NULL AND r_rk = k * (r_n - 1) // 5 THEN recency_days END) AS re,
         MAX(CASE WHEN frequency IS NOT NULL AND f_rk = k * (f_n - 1) // 5 THEN frequency END) AS fe,
         MAX(CASE WHEN monetary IS NOT NULL AND m_rk = k * (m_n - 1) // 5 THEN monetary END) AS me
  FROM ranked, range(1, 5) t(k) GROUP BY k)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(CASE WHEN recency_days IS NOT NULL THEN 6 - (1 + (SELECT COUNT(*) FROM edges WHERE re < recency_days)) END AS INTEGER) AS r_score,
       CAST(CASE WHEN frequency IS NOT NULL THEN 1 + (SELECT COUNT(*) FROM edges WHERE fe < frequency) END AS INTEGER) AS f_score,
       CAST(CASE WHEN monetary IS NOT NULL THEN 1 + (SELECT COUNT(*) FROM edges WHERE me < monetary) END AS INTEGER) AS m_score
FROM base
"""

COHORT_RETENTION_SQL = _BEHAVIOR_BASE + """,
co AS (SELECT customer_id, strftime(first_purchase, '%Y-%m') AS cohort_month FROM cb WHERE first_purchase IS NOT NULL),
sz AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM co GROUP BY cohort_month),
act AS (SELECT DISTINCT customer_id, month FROM lines WHERE customer_id IS NOT NULL AND month IS NOT NULL),
j AS (SELECT co.cohort_month, act.customer_id,
             (CAST(substr(act.month, 1, 4) AS INTEGER) * 12 + CAST(substr(act.month, 6, 2) AS INTEGER))
           - (CAST(substr(co.cohort_month, 1, 4) AS INTEGER) * 12 + CAST(substr(co.cohort_month, 6, 2) AS INTEGER)) AS ms
      FROM act JOIN co USING (customer_id))
SELECT j.cohort_month, CAST(ms AS INTEGER) AS months_since, CAST(COUNT(*) AS BIGINT) AS active_customers,
       CAST(cohort_size AS BIGINT) AS cohort_size, COUNT(*) / cohort_size * 100 AS retention_pct
FROM j JOIN sz USING (cohort_month) GROUP BY j.cohort_month, ms, cohort_size
"""

SIGNUP_TO_FIRST_PURCHASE_SQL = _BEHAVIOR_BASE + f""",
cc AS ({CLEAN_CUSTOMERS_SQL}),
s AS (SELECT customer_id, MIN(signup_date) AS signup_date FROM cc GROUP BY customer_id)
SELECT s.customer_id, s.signup_date, cb.first_purchase,
       CAST(cb.first_purchase - s.signup_date AS INTEGER) AS days_to_first_purchase
FROM s LEFT JOIN cb USING (customer_id)
"""

COUNTRY_REVENUE_SQL = _LINES_CTE + f""",
cc AS ({CLEAN_CUSTOMERS_SQL}),
pairs AS (SELECT DISTINCT customer_id, country FROM cc WHERE country IS NOT NULL)
SELECT country, CAST(COUNT(DISTINCT lines.customer_id) AS BIGINT) AS customers,
       CAST(COALESCE(SUM(CAST(selling_amount AS DECIMAL(38,6))), 0) AS DOUBLE) AS total_revenue
FROM lines JOIN pairs ON lines.customer_id = pairs.customer_id GROUP BY country
"""

REPEAT_RATE_BY_SEGMENT_SQL = f"""
WITH b AS ({CUSTOMER_BEHAVIOR_SQL})
SELECT value_segment, CAST(COUNT(*) AS BIGINT) AS num_customers,
       CAST(COUNT(*) FILTER (WHERE total_transactions > 1) AS BIGINT) AS repeat_customers,
       COUNT(*) FILTER (WHERE total_transactions > 1) / COUNT(*) * 100 AS repeat_rate_pct
FROM b GROUP BY value_segment
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = _BEHAVIOR_BASE + """,
act AS (SELECT DISTINCT month, customer_id FROM lines WHERE month IS NOT NULL)
SELECT month, CAST(COUNT(customer_id) AS BIGINT) AS active_customers,
       CAST(COUNT(*) FILTER (WHERE strftime(cb.first_purchase, '%Y-%m') = act.month) AS BIGINT) AS new_customers,
       CAST(COUNT(customer_id) - COUNT(*) FILTER (WHERE strftime(cb.first_purchase, '%Y-%m') = act.month) AS BIGINT)
         AS returning_customers
FROM act LEFT JOIN cb USING (customer_id) GROUP BY month
"""

DUPLICATE_TRANSACTION_LINES_SQL = """
SELECT *, CAST(COUNT(*) AS BIGINT) AS copies FROM shop_transactions GROUP BY ALL HAVING COUNT(*) > 1
"""

RESENT_TRANSACTION_LINES_SQL = """
SELECT transaction_id, customer_id, product_id, transaction_date, quantity, price, status,
       CAST(COUNT(*) AS BIGINT) AS copies, MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
FROM shop_transactions GROUP BY ALL HAVING COUNT(DISTINCT loaded_at) > 1
"""

CONFLICTING_PRODUCT_ROWS_SQL = f"""
WITH p AS ({CLEAN_PRODUCTS_SQL})
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(DISTINCT product_name) AS BIGINT) AS distinct_names,
       CAST(COUNT(DISTINCT cost_price) AS BIGINT) AS distinct_costs,
       CAST(COUNT(DISTINCT category) AS BIGINT) AS distinct_categories
FROM p WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1
"""

ORPHAN_TRANSACTION_LINES_SQL = """
WITH f AS (
  SELECT transaction_id, customer_id, product_id, loaded_at,
         product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
           AS missing_product,
         customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
           AS missing_customer
  FROM shop_transactions)
SELECT * FROM f WHERE missing_product OR missing_customer
"""

INVALID_DATE_ROWS_SQL = f"""
SELECT 'shop_transactions' AS table_name, transaction_id AS row_id, transaction_date AS raw_text
FROM shop_transactions WHERE {_nn('transaction_date')} IS NOT NULL AND {_date('transaction_date')} IS NULL
UNION ALL
SELECT 'shop_customers', customer_id, signup_date
FROM shop_customers WHERE {_nn('signup_date')} IS NOT NULL AND {_date('signup_date')} IS NULL
"""

SHARED_EMAIL_ACCOUNTS_SQL = f"""
WITH e AS (SELECT DISTINCT lower(regexp_replace({_nn('email')}, '^\\s+|\\s+$', '', 'g')) AS email, customer_id
           FROM shop_customers)
SELECT email, CAST(COUNT(*) AS BIGINT) AS customer_count, list_sort(list(customer_id)) AS customer_ids
FROM e WHERE email IS NOT NULL AND customer_id IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
"""

CUSTOMER_ID_CONFLICTS_SQL = """
WITH v AS (SELECT *, COUNT(*) AS n FROM shop_customers GROUP BY ALL)
SELECT customer_id, CAST(SUM(n) AS BIGINT) AS row_count, CAST(COUNT(*) AS BIGINT) AS distinct_rows
FROM v GROUP BY customer_id HAVING SUM(n) > 1
"""

LATE_ARRIVING_LINES_SQL = f"""
WITH ct AS ({CLEAN_TRANSACTIONS_SQL})
SELECT transaction_id, product_id, transaction_date, loaded_at,
       CAST(floor(epoch_us(loaded_at - CAST(transaction_date AS TIMESTAMP)) / 86400000000) AS INTEGER) AS delay_days
FROM ct WHERE transaction_date IS NOT NULL AND loaded_at > CAST(transaction_date AS TIMESTAMP) + INTERVAL 7 DAY
"""

PRICE_IMPUTATION_AUDIT_SQL = """
WITH med AS (SELECT product_id, median(price) AS m FROM shop_transactions
             WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY product_id)
SELECT t.transaction_id, t.product_id, t.loaded_at, med.m AS imputed_price
FROM shop_transactions t LEFT JOIN med ON t.product_id = med.product_id WHERE t.price IS NULL
"""

PROFILE_SHAPE_SQL = """
SELECT 'shop_customers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(5 AS INTEGER) AS column_count
FROM shop_customers
UNION ALL SELECT 'shop_products', COUNT(*), 4 FROM shop_products
UNION ALL SELECT 'shop_transactions', COUNT(*), 8 FROM shop_transactions
"""

BASKET_PAIRS_SQL = f"""
WITH ct AS ({CLEAN_TRANSACTIONS_SQL}),
items AS (SELECT DISTINCT transaction_id, product_id FROM ct
          WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, CAST(COUNT(*) AS BIGINT) AS orders
FROM items a JOIN items b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 3
"""

RETURN_RATE_BY_CATEGORY_SQL = _LINES_CTE + f""",
c AS (SELECT category, COUNT(*) AS line_count,
             COUNT(*) FILTER (WHERE lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g'))
                              IN ('cancelled', 'refunded')) AS lost_lines,
             CAST(COALESCE(SUM(CAST(selling_amount AS DECIMAL(38,6))), 0) AS DOUBLE) AS total_revenue,
             CAST(COALESCE(SUM(CASE WHEN lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g'))
                                        IN ('cancelled', 'refunded')
                                   THEN CAST(selling_amount AS DECIMAL(38,6)) END), 0) AS DOUBLE) AS lost_revenue
      FROM lines WHERE category IS NOT NULL GROUP BY category)
SELECT category, CAST(line_count AS BIGINT) AS line_count, CAST(lost_lines AS BIGINT) AS lost_lines,
       total_revenue, lost_revenue,
       {_ratio('lost_lines', 'line_count')} * 100 AS lost_line_pct,
       {_ratio('lost_revenue', 'total_revenue')} * 100 AS lost_revenue_pct
FROM c
"""

MONTHLY_REVENUE_RESTATEMENT_SQL = f"""
WITH t AS (
  SELECT product_id, quantity, price, loaded_at, {_date('transaction_date')} AS day FROM shop_transactions),
m AS (SELECT DISTINCT strftime(day, '%Y-%m') AS month, date_trunc('month', day) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS closing
      FROM t WHERE day IS NOT NULL),
seen AS (
  SELECT m.month, true AS reported, t.* FROM m JOIN t ON t.loaded_at < m.closing
  UNION ALL SELECT m.month, false, t.* FROM m CROSS JOIN t),
med AS (SELECT month, reported, product_id, median(price) AS price FROM seen
        WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY ALL),
cp AS ({CLEAN_PRODUCTS_SQL}),
sums AS (
  SELECT seen.month,
         COALESCE(SUM(CAST(COALESCE(seen.price, med.price) * quantity AS DECIMAL(38,6))) FILTER (WHERE seen.reported), 0)::DOUBLE AS reported_revenue,
         COALESCE(SUM(CAST(COALESCE(seen.price, med.price) * quantity AS DECIMAL(38,6))) FILTER (WHERE NOT seen.reported), 0)::DOUBLE AS current_revenue
  FROM seen LEFT JOIN med ON (seen.month, seen.reported, seen.product_id) = (med.month, med.reported, med.product_id)
       LEFT JOIN cp ON seen.product_id IS NOT DISTINCT FROM cp.product_id
  WHERE strftime(day, '%Y-%m') = seen.month GROUP BY seen.month),
late AS (SELECT m.month, COUNT(*) FILTER (WHERE loaded_at >= closing) AS late_rows
         FROM m JOIN t ON strftime(day, '%Y-%m') = m.month GROUP BY m.month)
SELECT month, reported_revenue, current_revenue, late_rows, {_ratio('current_revenue', 'reported_revenue')} * 100 AS restated_pct
FROM sums JOIN late USING (month)
"""

REVENUE_CHANGE_DRIVERS_SQL = _LINES_CTE + """,
m AS (SELECT month, COALESCE(SUM(selling_amount), 0) AS revenue, lag(month) OVER (ORDER BY month) AS before
      FROM lines WHERE month IS NOT NULL GROUP BY month),
p AS (SELECT month, product_id, SUM(quantity) AS q, SUM(selling_amount) AS r
      FROM lines WHERE month IS NOT NULL AND selling_amount IS NOT NULL GROUP BY ALL),
sides AS (
  SELECT m.month, product_id, 0 AS q0, 0 AS r0, q AS q1, r AS r1 FROM m JOIN p ON p.month = m.month WHERE before IS NOT NULL
  UNION ALL SELECT m.month, product_id, q, r, 0, 0 FROM m JOIN p ON p.month = m.before),
e AS (SELECT month, product_id, SUM(q0) AS q0, SUM(r0) AS r0, SUM(q1) AS q1, SUM(r1) AS r1 FROM sides GROUP BY ALL)
SELECT m.month, any_value(m.revenue - b.revenue) AS revenue_change,
       COALESCE(SUM((q1 - q0) * r0 / q0) FILTER (WHERE q0 <> 0 AND q1 <> 0), 0) AS volume_effect,
       COALESCE(SUM(r1 - q1 * r0 / q0) FILTER (WHERE q0 <> 0 AND q1 <> 0), 0) AS price_effect,
       COALESCE(SUM(r1) FILTER (WHERE q0 = 0 OR q1 = 0), 0) AS new_products,
       0 - COALESCE(SUM(r0) FILTER (WHERE q0 = 0 OR q1 = 0), 0) AS lost_products
FROM m JOIN m AS b ON b.month = m.before LEFT JOIN e ON e.month = m.month GROUP BY m.month
"""

SEGMENT_MIGRATION_SQL = _LINES_CTE + """,
spent AS (SELECT CAST(year(transaction_date) AS INTEGER) AS year, customer_id,
                 COALESCE(SUM(CAST(selling_amount AS DECIMAL(38,6))), 0)::DOUBLE AS revenue
          FROM lines WHERE transaction_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL),
sorted AS (SELECT year, list(revenue ORDER BY revenue) AS v FROM spent GROUP BY year),
seg AS (SELECT year, customer_id, revenue, CASE WHEN revenue <= v[(len(v) - 1) // 3 + 1] THEN 'Low'
               WHEN revenue <= v[2 * (len(v) - 1) // 3 + 1] THEN 'Medium' ELSE 'High' END AS segment
        FROM spent JOIN sorted USING (year)),
years AS (SELECT year FROM sorted WHERE year - 1 IN (SELECT year FROM sorted)),
pairs AS (SELECT DISTINCT years.year, customer_id FROM years JOIN seg ON seg.year IN (years.year, years.year - 1))
SELECT pairs.year, COALESCE(a.segment, 'None') AS from_segment, COALESCE(b.segment, 'None') AS to_segment, COUNT(*) AS customers,
       COALESCE(SUM(a.revenue), 0) AS revenue_before, COALESCE(SUM(b.revenue), 0) AS revenue_after
FROM pairs LEFT JOIN seg AS a ON a.customer_id = pairs.customer_id AND a.year = pairs.year - 1
     LEFT JOIN seg AS b ON b.customer_id = pairs.customer_id AND b.year = pairs.year
GROUP BY ALL
"""

# One row per table and column with a rule.  An unknown id is one that the other table lacks.
RAW_DATA_VALIDATION_SQL = f"""
WITH differing AS (SELECT customer_id FROM (SELECT DISTINCT * FROM shop_customers) GROUP BY customer_id HAVING COUNT(*) > 1),
conflicting AS (SELECT product_id FROM ({CLEAN_PRODUCTS_SQL}) WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1),
c AS (SELECT 'shop_customers' AS t, unnest([
        ('customer_id', customer_id IN (FROM differing)), ('signup_date', {_date('signup_date')} IS NULL),
        ('email', {_nn('email')} IS NULL), ('country', {_nn('country')} IS NULL)]) AS r FROM shop_customers),
p AS (SELECT 'shop_products' AS t, unnest([
        ('product_id', product_id IS NULL OR product_id IN (FROM conflicting)), ('category', {_nn('category')} IS NULL),
        ('cost_price', cost_price IS NULL OR cost_price < 0)]) AS r FROM shop_products),
s AS (SELECT 'shop_transactions' AS t, unnest([
        ('transaction_date', {_date('transaction_date')} IS NULL), ('status', {_nn('status')} IS NULL),
        ('quantity', quantity IS NULL OR quantity < 0), ('price', price IS NULL OR price < 0),
        ('customer_id', customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM shop_customers)),
        ('product_id', product_id IS NULL OR product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL))]) AS r
      FROM shop_transactions)
SELECT t AS table_name, r[1] AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE r[2]) AS failed_count,
       COUNT(*) FILTER (WHERE r[2]) / COUNT(*) * 100 AS failed_pct
FROM (FROM c UNION ALL FROM p UNION ALL FROM s) GROUP BY ALL
"""

PRODUCT_ABC_CLASSES_SQL = f"""
WITH m AS ({PRODUCT_METRICS_SQL}),
s AS (SELECT product_id, total_revenue, SUM(total_revenue) OVER () AS everything,
             COALESCE(SUM(total_revenue) OVER (ORDER BY total_revenue DESC GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above FROM m),
p AS (SELECT product_id, total_revenue, {_ratio('above', 'everything')} * 100 AS revenue_above_pct FROM s)
SELECT *, CASE WHEN revenue_above_pct < 80 THEN 'A' WHEN revenue_above_pct < 95 THEN 'B' ELSE 'C' END AS abc_class FROM p
"""
