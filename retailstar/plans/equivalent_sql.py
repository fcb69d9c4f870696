"""DuckDB statements that state what the jobs return, over the raw tables.

The raw tables are registered as views under their own names
(``product_file``, ``customer_file``, ``order_feed``, ``feed_text``). Every
statement starts from the same definitions of the dimensions, the typed
feed and the sales fact (``WAREHOUSE_CTES``), written independently of the
DataFrame code, so the tests can compare each job with its statement.

Calendar parts are cast to INT and integer sums to BIGINT; money is summed
as decimals and cast to DOUBLE once; half-to-even rounding is ``round_even``
and ``+ 0.0`` removes negative zero. DuckDB numbers Sunday 0, so the
weekend is ``dayofweek IN (0, 6)``.
"""

from __future__ import annotations

#: Order-time text: optional leading blanks, m/d/y, spaces, h:mi, 1-4 digits each.
_TIME_RE = r"'^ *([0-9]{1,4})/([0-9]{1,4})/([0-9]{1,4}) +([0-9]{1,4}):([0-9]{1,4})'"


def _parse_time(col: str) -> str:
    part = [f"TRY_CAST(regexp_extract({col}, {_TIME_RE}, {i}) AS BIGINT)" for i in range(1, 6)]
    value = (f"(TIMESTAMP '0001-01-01 00:00:00' + to_months((({part[2]}) - 1) * 12 + ({part[0]}) - 1)"
             f" + to_days(({part[1]}) - 1) + to_hours({part[3]}) + to_minutes({part[4]}))")
    return (f"(CASE WHEN regexp_matches({col}, {_TIME_RE}) AND year({value}) BETWEEN 1 AND 9999 "
            f"THEN {value} END)")


#: Price text: blanks, '$' and commas removed, then an optionally signed decimal rounded half up.
def _clean_price(col: str) -> str:
    stripped = f"regexp_replace({col}, '[\\s$,]', '', 'g')"
    return (f"(CASE WHEN regexp_matches({stripped}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
            f"THEN TRY_CAST(round(TRY_CAST({stripped} AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END)")


CLEAN_PRICE_EXPR = _clean_price("product_price")
ORDER_TIME_EXPR = _parse_time("order_date")

WAREHOUSE_CTES = f"""
WITH products AS (
  SELECT product_id, product_name,
         COALESCE({CLEAN_PRICE_EXPR}, CAST(0 AS DECIMAL(10,2))) AS product_price,
         supplier_id, supplier_name, store_id, store_name
  FROM product_file
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no) = 1
), customers AS (
  SELECT customer_id, customer_name, gender
  FROM customer_file
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1
), stores AS (
  SELECT DISTINCT store_id, store_name FROM products
), suppliers AS (
  SELECT supplier_id, supplier_name FROM products
  QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY product_id) = 1
), typed AS (
  SELECT order_id, {ORDER_TIME_EXPR} AS order_date, product_id, quantity_ordered, customer_id,
         file_name, received_at
  FROM order_feed
), good AS (
  SELECT * FROM typed
  WHERE order_date IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
    AND quantity_ordered IS NOT NULL AND customer_id IS NOT NULL
), fact AS (
  SELECT c.customer_id, c.customer_name, c.gender, p.product_id, p.product_name,
         p.product_price AS price, p.supplier_id, p.supplier_name, p.store_id, p.store_name,
         g.order_id, g.order_date, g.quantity_ordered,
         CAST(abs(p.product_price) * g.quantity_ordered AS DECIMAL(21,2)) AS total_sales
  FROM good g
  JOIN products p ON g.product_id = p.product_id
  JOIN customers c ON g.customer_id = c.customer_id
), fact_2019 AS (
  SELECT * FROM fact
  WHERE order_date >= TIMESTAMP '2019-01-01 00:00:00' AND order_date < TIMESTAMP '2020-01-01 00:00:00'
)
"""

LOAD_CUSTOMERS_SQL = WAREHOUSE_CTES + "SELECT * FROM customers"

LOAD_PRODUCTS_SQL = WAREHOUSE_CTES + "SELECT * FROM products"

DERIVE_STORES_SQL = WAREHOUSE_CTES + "SELECT * FROM stores"

DERIVE_SUPPLIERS_SQL = WAREHOUSE_CTES + "SELECT * FROM suppliers"

TYPE_TRANSACTIONS_SQL = WAREHOUSE_CTES + """
SELECT *, (order_date IS NULL OR order_id IS NULL OR product_id IS NULL
           OR quantity_ordered IS NULL OR customer_id IS NULL) AS malformed
FROM typed"""

ENRICH_TRANSACTIONS_SQL = WAREHOUSE_CTES + "SELECT * FROM fact"

REJECTED_TRANSACTIONS_SQL = WAREHOUSE_CTES + """
SELECT g.*, p.product_id IS NULL AS missing_product, c.customer_id IS NULL AS missing_customer
FROM good g
LEFT JOIN (SELECT product_id FROM products) p ON g.product_id = p.product_id
LEFT JOIN (SELECT customer_id FROM customers) c ON g.customer_id = c.customer_id
WHERE p.product_id IS NULL OR c.customer_id IS NULL"""

STORED_FACT_SQL = WAREHOUSE_CTES + "SELECT *, CAST(year(order_date) AS INT) AS order_year FROM fact"

APPENDED_TWICE_SQL = WAREHOUSE_CTES + """
SELECT *, CAST(year(order_date) AS INT) AS order_year FROM fact
UNION ALL
SELECT *, CAST(year(order_date) AS INT) AS order_year FROM fact"""

EXPORT_FACT_CSV_SQL = WAREHOUSE_CTES + """
SELECT CAST(customer_id AS VARCHAR) AS CUSTOMER_ID, customer_name AS CUSTOMER_NAME,
       gender AS GENDER, CAST(product_id AS VARCHAR) AS PRODUCT_ID, product_name AS PRODUCT_NAME,
       CAST(price AS VARCHAR) AS PRICE, CAST(supplier_id AS VARCHAR) AS SUPPLIER_ID,
       supplier_name AS SUPPLIER_NAME, CAST(store_id AS VARCHAR) AS STORE_ID,
       store_name AS STORE_NAME, CAST(order_id AS VARCHAR) AS ORDER_ID,
       strftime(order_date, '%Y-%m-%d %H:%M:%S') AS ORDER_DATE,
       CAST(quantity_ordered AS VARCHAR) AS QUANTITY_ORDERED, CAST(total_sales AS VARCHAR) AS TOTAL_SALES
FROM fact"""

FACT_ROW_COUNT_SQL = WAREHOUSE_CTES + "SELECT CAST(count(*) AS BIGINT) AS row_count FROM fact"

LOAD_PROGRESS_SQL = WAREHOUSE_CTES + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM fact) AS rows_loaded,
       (SELECT CAST(count(*) AS BIGINT) FROM good g
         WHERE g.product_id NOT IN (SELECT product_id FROM products)
            OR g.customer_id NOT IN (SELECT customer_id FROM customers)) AS rows_rejected,
       (SELECT CAST(count(*) AS BIGINT) FROM typed) - (SELECT CAST(count(*) AS BIGINT) FROM good)
         AS rows_malformed"""

TOP_PRODUCT_REVENUE_SQL = WAREHOUSE_CTES + """
SELECT p.product_name, CAST(sum(f.total_sales) AS DOUBLE) AS revenue,
       CAST(month(f.order_date) AS INT) AS month,
       CASE WHEN dayofweek(f.order_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS sales_type,
       CAST(year(f.order_date) AS INT) AS year
FROM fact_2019 f JOIN products p ON f.product_id = p.product_id
GROUP BY p.product_name, month, sales_type, year
ORDER BY revenue DESC, product_name, month, sales_type
LIMIT 5"""

MONTHLY_TOP_PRODUCTS_SQL = WAREHOUSE_CTES + """
, grouped AS (
  SELECT p.product_name, CAST(sum(f.total_sales) AS DOUBLE) AS revenue,
         CAST(month(f.order_date) AS INT) AS month,
         CASE WHEN dayofweek(f.order_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS sales_type,
         CAST(year(f.order_date) AS INT) AS year
  FROM fact_2019 f JOIN products p ON f.product_id = p.product_id
  GROUP BY p.product_name, month, sales_type, year
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product_name, sales_type)
                 AS INT) AS rank
  FROM grouped
)
SELECT month, rank, product_name, sales_type, revenue, year FROM ranked WHERE rank <= 5
ORDER BY month, rank"""

STORE_QUARTERLY_GROWTH_SQL = WAREHOUSE_CTES + """
, q AS (
  SELECT store_id, store_name, CAST(year(order_date) AS INT) AS revenue_year,
         CAST(quarter(order_date) AS INT) AS revenue_quarter,
         round_even(CAST(sum(total_sales) AS DOUBLE), 0) + 0.0 AS current_quarter_revenue
  FROM fact_2019 GROUP BY store_id, store_name, revenue_year, revenue_quarter
), l AS (
  SELECT *, lag(current_quarter_revenue) OVER (PARTITION BY store_id
              ORDER BY revenue_quarter, store_name) AS previous_quarter_revenue
  FROM q
)
SELECT store_id, store_name, revenue_year, revenue_quarter, current_quarter_revenue,
       previous_quarter_revenue,
       CASE WHEN previous_quarter_revenue <> 0 THEN
         round_even((current_quarter_revenue - previous_quarter_revenue) / previous_quarter_revenue
                    * 100.0, 0) + 0.0 END AS revenue_growth_rate
FROM l ORDER BY store_id, revenue_quarter, store_name"""

SUPPLIER_CONTRIBUTION_SQL = WAREHOUSE_CTES + """
SELECT s.store_name, p.supplier_name, p.product_name,
       round_even(CAST(sum(f.total_sales) AS DOUBLE) * 100.0, 0) / 100.0 + 0.0 AS total_sales
FROM fact f JOIN products p ON f.product_id = p.product_id JOIN stores s ON f.store_id = s.store_id
GROUP BY s.store_name, p.supplier_name, p.product_name
ORDER BY 1, 2, 3"""

SEASONAL_PRODUCT_SALES_SQL = WAREHOUSE_CTES + """
SELECT p.product_name, CAST(sum(f.total_sales) AS DOUBLE) AS total_sales,
       CASE WHEN month(f.order_date) IN (3, 4, 5) THEN 'Spring'
            WHEN month(f.order_date) IN (6, 7, 8) THEN 'Summer'
            WHEN month(f.order_date) IN (9, 10, 11) THEN 'Fall'
            WHEN month(f.order_date) IN (12, 1, 2) THEN 'Winter' END AS season
FROM fact f JOIN products p ON f.product_id = p.product_id
GROUP BY p.product_name, season
ORDER BY season, total_sales DESC, product_name"""

MONTHLY_REVENUE_VOLATILITY_SQL = WAREHOUSE_CTES + """
, m AS (
  SELECT f.store_id, s.store_name, f.supplier_id, p.supplier_name,
         CAST(year(f.order_date) AS INT) AS revenue_year, CAST(month(f.order_date) AS INT) AS revenue_month,
         CAST(sum(f.total_sales) AS DOUBLE) AS rev
  FROM fact_2019 f JOIN stores s ON f.store_id = s.store_id JOIN products p ON f.product_id = p.product_id
  GROUP BY f.store_id, s.store_name, f.supplier_id, p.supplier_name, revenue_year, revenue_month
), l AS (
  SELECT *, lag(rev) OVER (PARTITION BY store_id, supplier_id
                           ORDER BY revenue_year, revenue_month, supplier_name NULLS FIRST) AS prev
  FROM m
)
SELECT store_id, store_name, supplier_id, supplier_name, revenue_year, revenue_month,
       round_even(rev * 100.0, 0) / 100.0 + 0.0 AS current_month_revenue,
       round_even(prev * 100.0, 0) / 100.0 + 0.0 AS previous_month_revenue,
       CASE WHEN prev <> 0 THEN round_even((rev - prev) / prev * 100.0 * 100.0, 0) / 100.0 + 0.0 END
         AS revenue_volatility_percentage
FROM l ORDER BY store_id, supplier_id, revenue_year, revenue_month, supplier_name NULLS FIRST"""

ORDER_PRODUCT_PAIRS_SQL = WAREHOUSE_CTES + """
, lines AS (SELECT order_id, product_id, count(*) AS n FROM fact GROUP BY order_id, product_id)
SELECT a.order_id, a.product_id AS product1_id, b.product_id AS product2_id,
       CAST(a.n * b.n AS BIGINT) AS frequency
FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id"""

PRODUCT_AFFINITY_SQL = WAREHOUSE_CTES + """
, lines AS (SELECT order_id, product_id, count(*) AS n FROM fact GROUP BY order_id, product_id)
, pairs AS (
  SELECT a.order_id, a.product_id AS a_id, b.product_id AS b_id, CAST(a.n * b.n AS BIGINT) AS frequency
  FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
  ORDER BY frequency DESC, order_id, a_id, b_id LIMIT 5
)
SELECT p1.product_name AS product1, p2.product_name AS product2, x.frequency
FROM pairs x JOIN products p1 ON x.a_id = p1.product_id JOIN products p2 ON x.b_id = p2.product_id
ORDER BY x.frequency DESC, x.order_id, x.a_id, x.b_id"""

CROSS_ORDER_PAIR_FREQUENCY_SQL = WAREHOUSE_CTES + """
, lines AS (SELECT DISTINCT order_id, product_id FROM fact)
, pairs AS (
  SELECT a.product_id AS product1_id, b.product_id AS product2_id, CAST(count(*) AS BIGINT) AS order_count
  FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2 ORDER BY order_count DESC, product1_id, product2_id LIMIT 100
)
SELECT x.product1_id, x.product2_id, p1.product_name AS product1, p2.product_name AS product2,
       x.order_count
FROM pairs x JOIN products p1 ON x.product1_id = p1.product_id
JOIN products p2 ON x.product2_id = p2.product_id
ORDER BY x.order_count DESC, x.product1_id, x.product2_id"""

YEARLY_REVENUE_ROLLUP_SQL = WAREHOUSE_CTES + """
SELECT s.store_name, su.supplier_name, p.product_name, CAST(year(f.order_date) AS INT) AS revenue_year,
       CAST(sum(f.total_sales) AS DOUBLE) AS yearly_revenue
FROM fact f JOIN stores s ON f.store_id = s.store_id
JOIN suppliers su ON f.supplier_id = su.supplier_id
JOIN products p ON f.product_id = p.product_id
GROUP BY ROLLUP (s.store_name, su.supplier_name, p.product_name, revenue_year)
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST"""

HALF_YEAR_PRODUCT_SALES_SQL = WAREHOUSE_CTES + """
SELECT p.product_name,
       CAST(coalesce(sum(CASE WHEN month(f.order_date) <= 6 THEN f.total_sales END), 0) AS DOUBLE) AS h1_revenue,
       CAST(coalesce(sum(CASE WHEN month(f.order_date) <= 6 THEN f.quantity_ordered END), 0) AS BIGINT) AS h1_quantity,
       CAST(coalesce(sum(CASE WHEN month(f.order_date) > 6 THEN f.total_sales END), 0) AS DOUBLE) AS h2_revenue,
       CAST(coalesce(sum(CASE WHEN month(f.order_date) > 6 THEN f.quantity_ordered END), 0) AS BIGINT) AS h2_quantity,
       CAST(sum(f.total_sales) AS DOUBLE) AS yearly_revenue,
       CAST(sum(f.quantity_ordered) AS BIGINT) AS yearly_quantity
FROM fact_2019 f JOIN products p ON f.product_id = p.product_id
GROUP BY p.product_name ORDER BY p.product_name"""

PRODUCT_SALES_SPIKES_SQL = WAREHOUSE_CTES + """
, d AS (SELECT product_id, order_date, sum(total_sales) AS s FROM fact GROUP BY product_id, order_date)
, t AS (SELECT product_id, sum(s) AS total, count(*) AS n FROM d GROUP BY product_id)
SELECT p.product_name, d.order_date, CAST(d.s AS DOUBLE) AS daily_sales,
       CAST(t.total AS DOUBLE) / t.n AS daily_avg_sales,
       CASE WHEN d.s * t.n > 2 * t.total THEN 'OUTLIER' ELSE 'NORMAL' END AS sales_flag
FROM d JOIN t ON d.product_id = t.product_id JOIN products p ON d.product_id = p.product_id
ORDER BY p.product_name, d.order_date, d.product_id"""

DAILY_PRODUCT_SPIKES_SQL = WAREHOUSE_CTES + """
, d AS (SELECT product_id, CAST(order_date AS DATE) AS order_day, sum(total_sales) AS s
        FROM fact GROUP BY product_id, order_day)
, t AS (SELECT product_id, sum(s) AS total, count(*) AS n FROM d GROUP BY product_id)
SELECT d.product_id, p.product_name, d.order_day, CAST(d.s AS DOUBLE) AS day_sales,
       CAST(t.total AS DOUBLE) / t.n AS avg_day_sales,
       CASE WHEN d.s * t.n > 2 * t.total THEN 'OUTLIER' ELSE 'NORMAL' END AS sales_flag
FROM d JOIN t ON d.product_id = t.product_id JOIN products p ON d.product_id = p.product_id
ORDER BY d.product_id, d.order_day"""

STORE_QUARTERLY_SALES_SQL = WAREHOUSE_CTES + """
SELECT s.store_name, CAST(year(f.order_date) AS INT) AS year, CAST(quarter(f.order_date) AS INT) AS quarter,
       CAST(sum(f.total_sales) AS DOUBLE) AS quarterly_sales
FROM fact f JOIN stores s ON f.store_id = s.store_id
GROUP BY s.store_name, year, quarter"""

REVENUE_BY_GENDER_QUARTER_SQL = WAREHOUSE_CTES + """
SELECT gender, CAST(year(order_date) AS INT) AS year, CAST(quarter(order_date) AS INT) AS quarter,
       CAST(sum(total_sales) AS DOUBLE) AS revenue, CAST(sum(quantity_ordered) AS BIGINT) AS quantity,
       CAST(count(*) AS BIGINT) AS lines
FROM fact GROUP BY gender, year, quarter
ORDER BY gender NULLS FIRST, year, quarter"""

SUPPLIER_QUARTERLY_SHARE_SQL = WAREHOUSE_CTES + """
, g AS (
  SELECT s.store_name, su.supplier_name, CAST(year(f.order_date) AS INT) AS year,
         CAST(quarter(f.order_date) AS INT) AS quarter, sum(f.total_sales) AS rev
  FROM fact f JOIN stores s ON f.store_id = s.store_id
  JOIN suppliers su ON f.supplier_id = su.supplier_id
  GROUP BY s.store_name, su.supplier_name, year, quarter
), t AS (
  SELECT *, sum(rev) OVER (PARTITION BY store_name, year, quarter) AS total FROM g
)
SELECT store_name, supplier_name, year, quarter, CAST(rev AS DOUBLE) AS revenue,
       CAST(total AS DOUBLE) AS store_revenue,
       CASE WHEN total <> 0 THEN
         round_even(CAST(rev AS DOUBLE) / CAST(total AS DOUBLE) * 100.0 * 100.0, 0) / 100.0 + 0.0
       END AS share_pct
FROM t"""

CUSTOMER_FIRST_PURCHASE_SQL = WAREHOUSE_CTES + """
, ranked AS (
  SELECT customer_id, order_date, order_id, product_id, store_id,
         row_number() OVER (PARTITION BY customer_id
                            ORDER BY order_date, product_id, store_id, order_id) AS rn,
         count(*) OVER (PARTITION BY customer_id) AS lines
  FROM fact
), orders AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders FROM fact GROUP BY customer_id
)
SELECT r.customer_id, r.order_date AS first_order_time, r.order_id AS first_order_id,
       r.product_id AS first_product_id, r.store_id AS first_store_id,
       CAST(r.lines AS BIGINT) AS lines, CAST(o.orders AS BIGINT) AS orders
FROM ranked r JOIN orders o ON r.customer_id = o.customer_id WHERE r.rn = 1"""

CUSTOMER_SEGMENTS_SQL = WAREHOUSE_CTES + """
, buyers AS (
  SELECT customer_id, max(order_date) AS last_order, count(DISTINCT order_id) AS orders, sum(total_sales) AS revenue
  FROM fact GROUP BY customer_id
)
SELECT customer_id, last_order, CAST(orders AS BIGINT) AS orders, CAST(revenue AS DOUBLE) AS revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INT) AS revenue_score
FROM buyers"""

MATCH_RETURNS_SQL = WAREHOUSE_CTES + """
, returned AS (
  SELECT *, row_number() OVER () AS n FROM fact WHERE quantity_ordered < 0
)
SELECT r.order_id, r.order_date AS return_date, r.customer_id, r.product_id, r.quantity_ordered, r.total_sales,
       p.order_id AS purchase_order_id, p.order_date AS purchase_date,
       CAST(CAST(r.order_date AS DATE) - CAST(p.order_date AS DATE) AS INT) AS days_since_purchase
FROM returned r
LEFT JOIN fact p ON p.customer_id = r.customer_id AND p.product_id = r.product_id
  AND p.quantity_ordered > 0 AND p.order_date < r.order_date
QUALIFY row_number() OVER (PARTITION BY r.n ORDER BY p.order_date DESC NULLS LAST, p.order_id DESC) = 1"""

FEED_RECONCILIATION_SQL = WAREHOUSE_CTES + """
, c AS (
  SELECT t.file_name,
         CASE WHEN t.order_date IS NULL OR t.order_id IS NULL OR t.product_id IS NULL
                   OR t.quantity_ordered IS NULL OR t.customer_id IS NULL THEN 'malformed'
              WHEN p.product_id IS NULL OR c.customer_id IS NULL THEN 'rejected'
              ELSE 'loaded' END AS outcome,
         abs(p.product_price) * t.quantity_ordered AS line_total
  FROM typed t
  LEFT JOIN products p ON t.product_id = p.product_id
  LEFT JOIN (SELECT customer_id FROM customers) c ON t.customer_id = c.customer_id
)
SELECT file_name, CAST(count(*) AS BIGINT) AS feed_rows,
       CAST(count(*) FILTER (WHERE outcome = 'loaded') AS BIGINT) AS loaded_rows,
       CAST(count(*) FILTER (WHERE outcome = 'rejected') AS BIGINT) AS rejected_rows,
       CAST(count(*) FILTER (WHERE outcome = 'malformed') AS BIGINT) AS malformed_rows,
       coalesce(CAST(sum(line_total) FILTER (WHERE outcome = 'loaded') AS DOUBLE), 0.0) AS revenue
FROM c GROUP BY file_name"""

REPEATED_FEED_LINES_SQL = """
SELECT order_id, order_date, product_id, quantity_ordered, customer_id,
       CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT file_name) AS BIGINT) AS files,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM order_feed
GROUP BY order_id, order_date, product_id, quantity_ordered, customer_id
HAVING count(*) >= 2"""

LATE_FEED_LINES_SQL = f"""
WITH t AS (SELECT file_name, received_at, {ORDER_TIME_EXPR} AS order_time FROM order_feed)
SELECT file_name, CAST(count(*) AS BIGINT) AS late_rows,
       CAST(max(date_diff('minute', order_time, received_at)) AS BIGINT) AS max_delay_minutes
FROM t WHERE received_at > order_time + INTERVAL 1 DAY
GROUP BY file_name"""

PARSE_ORDER_DATE_SQL = f"""
SELECT order_date AS order_date_text, {ORDER_TIME_EXPR} AS order_time, CAST(count(*) AS BIGINT) AS rows
FROM order_feed WHERE order_date IS NOT NULL GROUP BY order_date"""

CLEAN_PRICE_SQL = f"""
SELECT line_no, product_id, product_price, {CLEAN_PRICE_EXPR} AS price FROM product_file"""

SUPPLIER_NAME_CONFLICTS_SQL = WAREHOUSE_CTES + """
, n AS (
  SELECT supplier_id, CAST(count(DISTINCT supplier_name) AS BIGINT) AS name_count,
         list_sort(list(DISTINCT supplier_name) FILTER (WHERE supplier_name IS NOT NULL)) AS names
  FROM products GROUP BY supplier_id HAVING count(DISTINCT supplier_name) >= 2
)
SELECT n.supplier_id, n.name_count, n.names, s.supplier_name AS kept_name
FROM n JOIN suppliers s ON n.supplier_id = s.supplier_id"""

STORE_NAME_CONFLICTS_SQL = WAREHOUSE_CTES + """
SELECT store_id, CAST(count(DISTINCT store_name) AS BIGINT) AS name_count,
       list_sort(list(DISTINCT store_name) FILTER (WHERE store_name IS NOT NULL)) AS names
FROM products GROUP BY store_id HAVING count(DISTINCT store_name) >= 2"""

DROPPED_DIMENSION_LINES_SQL = """
WITH c AS (SELECT customer_id AS key_id, line_no,
                  min(line_no) OVER (PARTITION BY customer_id) AS kept_line_no FROM customer_file),
p AS (SELECT product_id AS key_id, line_no,
             min(line_no) OVER (PARTITION BY product_id) AS kept_line_no FROM product_file)
SELECT 'customer_file' AS source, line_no, key_id, kept_line_no FROM c WHERE line_no > kept_line_no
UNION ALL
SELECT 'product_file' AS source, line_no, key_id, kept_line_no FROM p WHERE line_no > kept_line_no"""

#: Uploaded feed lines split into text fields: one trailing carriage return removed, line 1 of
#: each file and blank lines dropped; a comma followed by an even number of double quotes up to
#: the end of the line separates fields (it lies outside quotes); a field wholly enclosed in
#: quotes loses them, a doubled quote inside standing for one.
_UPLOAD_SPLIT_CTES = r"""
upload_body AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS text
  FROM feed_text WHERE line_no <> 1
), upload_kept AS (
  SELECT *, string_split(text, '') AS ch FROM upload_body WHERE NOT regexp_matches(text, '^\s*$')
), upload_marked AS (
  SELECT file_name, line_no, line,
         string_split(array_to_string(list_transform(range(1, len(ch) + 1), lambda i:
           CASE WHEN ch[i] = ',' AND len(list_filter(ch[i + 1:], lambda c: c = '"')) % 2 = 0
                THEN chr(31) ELSE ch[i] END), ''), chr(31)) AS raw
  FROM upload_kept
), upload_fields AS (
  SELECT file_name, line_no, line,
         list_transform(raw, lambda f: CASE WHEN regexp_matches(f, '^"(?s:.*)"$')
                                            THEN replace(f[2:len(f) - 1], '""', '"') ELSE f END) AS f
  FROM upload_marked
), uploaded AS (
  SELECT file_name, line_no, line, f[1] AS order_id_text,
         CASE WHEN len(f) >= 2 THEN f[2] END AS order_date_text,
         CASE WHEN len(f) >= 3 THEN f[3] END AS product_id_text,
         CASE WHEN len(f) >= 4 THEN f[4] END AS quantity_text,
         CASE WHEN len(f) >= 5 THEN f[5] END AS customer_id_text
  FROM upload_fields
)"""


def _int_text(col: str, kind: str) -> str:
    return (f"(CASE WHEN regexp_matches({col}, '^[ \t]*-?[0-9]+[ \t]*$') "
            f"THEN TRY_CAST(trim({col}, ' ' || chr(9)) AS {kind}) END)")


READ_TRANSACTIONS_SQL = "WITH " + _UPLOAD_SPLIT_CTES + """
SELECT file_name, line_no, order_id_text AS order_id, order_date_text AS order_date,
       product_id_text AS product_id, quantity_text AS quantity_ordered,
       customer_id_text AS customer_id
FROM uploaded"""

_UPLOADED_TYPED_SQL = WAREHOUSE_CTES + ", " + _UPLOAD_SPLIT_CTES + f"""
, uploaded_values AS (
  SELECT file_name, line_no, line, {_int_text("order_id_text", "BIGINT")} AS order_id,
         {_parse_time("order_date_text")} AS order_date,
         {_int_text("product_id_text", "BIGINT")} AS product_id,
         {_int_text("quantity_text", "INTEGER")} AS quantity_ordered,
         {_int_text("customer_id_text", "BIGINT")} AS customer_id
  FROM uploaded
), uploaded_typed AS (
  SELECT *, CASE WHEN order_id IS NULL THEN 'order_id' WHEN order_date IS NULL THEN 'order_date'
                 WHEN product_id IS NULL THEN 'product_id'
                 WHEN quantity_ordered IS NULL THEN 'quantity_ordered'
                 WHEN customer_id IS NULL THEN 'customer_id' END AS reason
  FROM uploaded_values
)
"""

LOAD_UPLOADED_FEED_SQL = _UPLOADED_TYPED_SQL + """
SELECT c.customer_id, c.customer_name, c.gender, p.product_id, p.product_name,
       p.product_price AS price, p.supplier_id, p.supplier_name, p.store_id, p.store_name,
       u.order_id, u.order_date, u.quantity_ordered,
       CAST(abs(p.product_price) * u.quantity_ordered AS DECIMAL(21,2)) AS total_sales
FROM uploaded_typed u
JOIN products p ON u.product_id = p.product_id
JOIN customers c ON u.customer_id = c.customer_id
WHERE u.reason IS NULL"""

UPLOADED_LINE_QUARANTINE_SQL = _UPLOADED_TYPED_SQL + """
SELECT file_name, line_no, line, reason FROM uploaded_typed WHERE reason IS NOT NULL"""

BUILD_WAREHOUSE_SQL = WAREHOUSE_CTES + """
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customers
UNION ALL SELECT 'products', CAST(count(*) AS BIGINT) FROM products
UNION ALL SELECT 'stores', CAST(count(*) AS BIGINT) FROM stores
UNION ALL SELECT 'suppliers', CAST(count(*) AS BIGINT) FROM suppliers
UNION ALL SELECT 'sales_fact', CAST(0 AS BIGINT)"""

#: The ten reports a warehouse run publishes, with the statement of each.
_PUBLISHED_REPORTS = {
    "top_product_revenue": TOP_PRODUCT_REVENUE_SQL,
    "store_quarterly_growth": STORE_QUARTERLY_GROWTH_SQL,
    "supplier_contribution": SUPPLIER_CONTRIBUTION_SQL,
    "seasonal_product_sales": SEASONAL_PRODUCT_SALES_SQL,
    "monthly_revenue_volatility": MONTHLY_REVENUE_VOLATILITY_SQL,
    "product_affinity": PRODUCT_AFFINITY_SQL,
    "yearly_revenue_rollup": YEARLY_REVENUE_ROLLUP_SQL,
    "half_year_product_sales": HALF_YEAR_PRODUCT_SALES_SQL,
    "product_sales_spikes": PRODUCT_SALES_SPIKES_SQL,
    "store_quarterly_sales": STORE_QUARTERLY_SALES_SQL,
}

WAREHOUSE_REPORTS_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
    for name, sql in _PUBLISHED_REPORTS.items())

#: Queries whose result a statement states, by query name.
BY_QUERY = {
    "load_customers": LOAD_CUSTOMERS_SQL,
    "load_products": LOAD_PRODUCTS_SQL,
    "derive_stores": DERIVE_STORES_SQL,
    "derive_suppliers": DERIVE_SUPPLIERS_SQL,
    "type_transactions": TYPE_TRANSACTIONS_SQL,
    "enrich_transactions": ENRICH_TRANSACTIONS_SQL,
    "rejected_transactions": REJECTED_TRANSACTIONS_SQL,
    "load_sales_fact": STORED_FACT_SQL,
    "append_fact": APPENDED_TWICE_SQL,
    "stream_enrich": ENRICH_TRANSACTIONS_SQL,
    "stream_to_warehouse": STORED_FACT_SQL,
    "incremental_file_load": STORED_FACT_SQL,
    "load_progress": LOAD_PROGRESS_SQL,
    "fact_row_count": FACT_ROW_COUNT_SQL,
    "build_warehouse": BUILD_WAREHOUSE_SQL,
    "read_transactions": READ_TRANSACTIONS_SQL,
    "load_uploaded_feed": LOAD_UPLOADED_FEED_SQL,
    "stream_uploaded_feed": LOAD_UPLOADED_FEED_SQL,
    "uploaded_line_quarantine": UPLOADED_LINE_QUARANTINE_SQL,
    "warehouse_reports_run": WAREHOUSE_REPORTS_RUN_SQL,
    "export_fact_csv": EXPORT_FACT_CSV_SQL,
    "top_product_revenue": TOP_PRODUCT_REVENUE_SQL,
    "monthly_top_products": MONTHLY_TOP_PRODUCTS_SQL,
    "store_quarterly_growth": STORE_QUARTERLY_GROWTH_SQL,
    "supplier_contribution": SUPPLIER_CONTRIBUTION_SQL,
    "seasonal_product_sales": SEASONAL_PRODUCT_SALES_SQL,
    "monthly_revenue_volatility": MONTHLY_REVENUE_VOLATILITY_SQL,
    "order_product_pairs": ORDER_PRODUCT_PAIRS_SQL,
    "product_affinity": PRODUCT_AFFINITY_SQL,
    "cross_order_pair_frequency": CROSS_ORDER_PAIR_FREQUENCY_SQL,
    "yearly_revenue_rollup": YEARLY_REVENUE_ROLLUP_SQL,
    "half_year_product_sales": HALF_YEAR_PRODUCT_SALES_SQL,
    "product_sales_spikes": PRODUCT_SALES_SPIKES_SQL,
    "daily_product_spikes": DAILY_PRODUCT_SPIKES_SQL,
    "store_quarterly_sales": STORE_QUARTERLY_SALES_SQL,
    "stream_store_quarterly_sales": STORE_QUARTERLY_SALES_SQL,
    "revenue_by_gender_quarter": REVENUE_BY_GENDER_QUARTER_SQL,
    "supplier_quarterly_share": SUPPLIER_QUARTERLY_SHARE_SQL,
    "customer_first_purchase": CUSTOMER_FIRST_PURCHASE_SQL,
    "customer_segments": CUSTOMER_SEGMENTS_SQL,
    "match_returns": MATCH_RETURNS_SQL,
    "feed_reconciliation": FEED_RECONCILIATION_SQL,
    "repeated_feed_lines": REPEATED_FEED_LINES_SQL,
    "late_feed_lines": LATE_FEED_LINES_SQL,
    "parse_order_date": PARSE_ORDER_DATE_SQL,
    "clean_price": CLEAN_PRICE_SQL,
    "supplier_name_conflicts": SUPPLIER_NAME_CONFLICTS_SQL,
    "store_name_conflicts": STORE_NAME_CONFLICTS_SQL,
    "dropped_dimension_lines": DROPPED_DIMENSION_LINES_SQL,
    "merge_customer_delivery": LOAD_CUSTOMERS_SQL,
    "merge_product_delivery": LOAD_PRODUCTS_SQL,
}
