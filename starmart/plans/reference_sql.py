"""Reference SQL for the star and serving queries, written for DuckDB over the raw tables.

Each constant states what one query returns in plain SQL, independently of
the Spark code: text is trimmed with ``trim(x, chars)`` instead of a regular
expression, and the star is rebuilt with ``DISTINCT`` and ``IN`` instead of
classified joins. The tests run both and compare.
"""

from __future__ import annotations

from starmart.contracts import (
    BUSINESS_RULES as _RULES,
    FOREIGN_KEYS as _FKS,
    PRIMARY_KEYS as _PKS,
    RAW_TABLES as _RAW,
    SOURCE_TABLES as _SOURCE,
    required_columns as _required,
    schema_of as _schema_of,
    text_limits as _text_limits,
)

# Characters stripped from the ends of text: space, tab, LF, VT, FF, CR and no-break spaces.
_SPACES = "chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(160)||chr(8199)||chr(8239)||chr(65279)"


def _trim(x: str) -> str:
    return f"trim({x}, {_SPACES})"


def _group(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN {t} IS NULL OR {t} = '' THEN 'unknown' ELSE lower({t}) END)"


def _shown(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN {t} IS NULL OR {t} = '' THEN 'Unknown' ELSE {t} END)"


def _key(g: str) -> str:
    return f"('0x' || substr(md5({g}), 1, 15))::BIGINT"


STAR_CTES = f"""
cust AS (SELECT DISTINCT * FROM customers),
ct AS (
  SELECT c.customerNumber AS customer_id, {_group('c.country')} AS grp, {_shown('c.country')} AS shown,
         c.salesRepEmployeeNumber AS sales_rep, e.officeCode AS office_code, o.territory
  FROM cust c
  LEFT JOIN employees e ON e.employeeNumber = c.salesRepEmployeeNumber
  LEFT JOIN offices o ON o.officeCode = e.officeCode
),
terr AS (SELECT grp, territory, count(*) AS n FROM ct WHERE territory IS NOT NULL GROUP BY grp, territory),
best AS (
  SELECT grp, territory FROM (
    SELECT grp, territory, row_number() OVER (PARTITION BY grp ORDER BY n DESC, territory) AS rn FROM terr
  ) WHERE rn = 1
),
dc AS (
  SELECT {_key('g.grp')} AS country_key, g.country, coalesce(b.territory, 'Unknown') AS territory, g.grp
  FROM (SELECT grp, min(shown) AS country FROM ct GROUP BY grp) g LEFT JOIN best b ON b.grp = g.grp
),
lines AS (SELECT DISTINCT orderNumber, productCode, quantityOrdered, priceEach, orderLineNumber FROM orderdetails),
hdr AS (SELECT DISTINCT orderNumber, customerNumber, orderDate FROM orderheaders),
fact AS (
  SELECT l.orderNumber AS order_id, h.customerNumber AS customer_id, l.productCode AS product_id,
         h.orderDate AS full_date, {_key(_group('c.country'))} AS country_key,
         l.quantityOrdered AS quantity_ordered, l.priceEach AS price_each,
         l.quantityOrdered * l.priceEach AS sales_amount
  FROM lines l
  JOIN hdr h ON h.orderNumber = l.orderNumber
  JOIN cust c ON c.customerNumber = h.customerNumber
  WHERE l.productCode IN (SELECT productCode FROM products)
    AND l.quantityOrdered > 0 AND l.priceEach IS NOT NULL
),
sl AS (
  SELECT f.*, p.productName AS product_name, {_trim('p.productLine')} AS product_line, d.country, d.territory
  FROM fact f JOIN products p ON p.productCode = f.product_id JOIN dc d ON d.country_key = f.country_key
),
detail AS (
  SELECT full_date, product_line, product_name, country, sum(sales_amount) AS total_sales
  FROM sl GROUP BY full_date, product_line, product_name, country
)
"""


def with_star(body: str) -> str:
    """A full statement: the star's common table expressions followed by ``body``."""
    return "WITH " + STAR_CTES.strip() + "\n" + body


DIM_COUNTRIES_SQL = with_star("SELECT country_key, country, territory FROM dc")

CUSTOMER_TERRITORY_SQL = with_star(
    "SELECT customer_id, (SELECT country FROM dc WHERE dc.grp = ct.grp) AS country, sales_rep, office_code, territory FROM ct"
)

SALES_BY_COUNTRY_SQL = with_star("SELECT country, sum(sales_amount) AS total_sales FROM sl GROUP BY country")

TOP_COUNTRIES_SQL = with_star(
    """SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, country) AS INTEGER) AS rank, country, total_sales
FROM (SELECT country, sum(sales_amount) AS total_sales FROM sl GROUP BY country)
ORDER BY rank LIMIT 10"""
)

SALES_DETAIL_SQL = with_star("SELECT * FROM detail")

SALES_BY_PRODUCT_LINE_SQL = with_star(
    """SELECT product_line, total_sales, CAST(row_number() OVER (ORDER BY total_sales DESC, product_line) AS INTEGER) AS rank
FROM (SELECT product_line, sum(sales_amount) AS total_sales FROM sl GROUP BY product_line)"""
)

SALES_BY_PRODUCT_SQL = with_star("SELECT product_name, sum(sales_amount) AS total_sales FROM sl GROUP BY product_name")

DASHBOARD_TOP_PRODUCTS_SQL = with_star(
    """SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, product_name) AS INTEGER) AS rank, product_name, total_sales
FROM (
  SELECT product_name, sum(total_sales) AS total_sales FROM detail
  WHERE full_date BETWEEN DATE '2004-01-01' AND DATE '2005-06-30' AND country = 'USA' AND product_line = 'Roadsters'
  GROUP BY product_name
) ORDER BY rank LIMIT 10"""
)

FILTER_OPTIONS_SQL = with_star(
    """SELECT DISTINCT 'country' AS filter, country AS value FROM detail
UNION ALL SELECT DISTINCT 'product_line', product_line FROM detail
UNION ALL SELECT 'first_date', strftime(min(full_date), '%Y-%m-%d') FROM detail
UNION ALL SELECT 'last_date', strftime(max(full_date), '%Y-%m-%d') FROM detail"""
)

PRODUCT_PREVIEW_SQL = """SELECT productCode AS product_id, productName AS product_name,
  trim(productLine, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(160)||chr(8199)||chr(8239)||chr(65279)) AS product_line,
  productVendor AS product_vendor
FROM products ORDER BY productCode LIMIT 20"""

FILTER_DATE_RANGE_SQL = with_star("SELECT * FROM detail WHERE full_date BETWEEN DATE '2004-01-01' AND DATE '2004-12-31'")

FILTER_COUNTRY_SQL = with_star("SELECT * FROM detail WHERE country = 'France'")

FILTER_PRODUCT_LINE_SQL = with_star("SELECT * FROM detail WHERE product_line = 'Motorbikes'")

SALES_DETAIL_DATETIME_SQL = with_star(
    """SELECT CAST(full_date AS TIMESTAMP) AS order_time, product_line, product_name, country, total_sales FROM detail
WHERE CAST(full_date AS TIMESTAMP) BETWEEN TIMESTAMP '2004-03-01 00:00:00' AND TIMESTAMP '2004-06-30 00:00:00'"""
)

STAR_JOIN_SQL = with_star(
    """SELECT order_id, customer_id, product_id, product_name, product_line, country, territory, full_date,
  quantity_ordered, price_each, sales_amount FROM sl"""
)

# --- customer analytics ------------------------------------------------------

_CUST_STATS = """cs AS (
  SELECT customer_id, count(DISTINCT order_id) AS order_count, sum(sales_amount) AS total_sales,
         min(full_date) AS first_order_date, max(full_date) AS last_order_date
  FROM fact GROUP BY customer_id
)"""

_DIM_CUSTOMERS = f"""dcu AS (
  SELECT c.customerNumber AS customer_id, {_trim('c.customerName')} AS customer_name,
         (SELECT country FROM dc WHERE dc.grp = {_group('c.country')}) AS country
  FROM cust c
)"""


def with_star_and(extra: str, body: str) -> str:
    return "WITH " + STAR_CTES.strip() + ",\n" + extra + "\n" + body


TOP_CUSTOMERS_SQL = with_star_and(
    _CUST_STATS + ",\n" + _DIM_CUSTOMERS,
    """SELECT CAST(row_number() OVER (ORDER BY cs.total_sales DESC, cs.customer_id) AS INTEGER) AS rank, cs.customer_id,
  d.customer_name, d.country, cs.total_sales, cs.order_count
FROM cs JOIN dcu d ON d.customer_id = cs.customer_id ORDER BY rank LIMIT 10""",
)

CUSTOMER_ORDER_SUMMARY_SQL = with_star_and(
    _CUST_STATS,
    """SELECT c.customer_id, coalesce(cs.order_count, 0) AS order_count, coalesce(cs.total_sales, 0) AS total_sales,
  cs.first_order_date, cs.last_order_date,
  CASE WHEN cs.order_count > 0 THEN CAST(cs.total_sales AS DOUBLE) / cs.order_count END AS avg_order_value
FROM (SELECT DISTINCT customerNumber AS customer_id FROM customers) c LEFT JOIN cs ON cs.customer_id = c.customer_id""",
)

_REP_NAME = f"concat_ws(' ', nullif({_trim('e.firstName')}, ''), nullif({_trim('e.lastName')}, ''))"

SALES_REP_PERFORMANCE_SQL = with_star_and(
    _CUST_STATS,
    f"""SELECT e.employeeNumber AS employee_number, {_REP_NAME} AS rep_name, e.officeCode AS office_code,
  count(*) AS customer_count, coalesce(sum(cs.order_count), 0) AS order_count, coalesce(sum(cs.total_sales), 0) AS total_sales
FROM cust c JOIN employees e ON e.employeeNumber = c.salesRepEmployeeNumber
LEFT JOIN cs ON cs.customer_id = c.customerNumber
GROUP BY e.employeeNumber, rep_name, e.officeCode""",
)

OFFICE_SALES_SQL = with_star_and(
    _CUST_STATS,
    """SELECT o.officeCode AS office_code, o.city, o.country, o.territory,
  count(DISTINCT CASE WHEN c.customerNumber IS NOT NULL THEN e.employeeNumber END) AS rep_count, count(c.customerNumber) AS customer_count,
  coalesce(sum(cs.total_sales), 0) AS total_sales
FROM offices o
LEFT JOIN employees e ON e.officeCode = o.officeCode
LEFT JOIN cust c ON c.salesRepEmployeeNumber = e.employeeNumber
LEFT JOIN cs ON cs.customer_id = c.customerNumber
GROUP BY o.officeCode, o.city, o.country, o.territory""",
)

PAYMENT_CHECK_DEDUP_SQL = f"""SELECT customerNumber, check_number, min(paymentDate) AS paymentDate,
  max(amount) FILTER (WHERE paymentDate = first_date) AS amount,
  CAST(count(DISTINCT checkNumber) AS INTEGER) AS spellings, count(*) AS raw_rows
FROM (
  SELECT *, upper({_trim('checkNumber')}) AS check_number,
         min(paymentDate) OVER (PARTITION BY customerNumber, upper({_trim('checkNumber')})) AS first_date
  FROM payments
) GROUP BY customerNumber, check_number"""

_PAID = f"""paid AS (
  SELECT customerNumber AS customer_id, sum(amount) AS paid FROM ({PAYMENT_CHECK_DEDUP_SQL}) GROUP BY customerNumber
)"""

CUSTOMER_BALANCE_SQL = with_star_and(
    _CUST_STATS + ",\n" + _PAID,
    """SELECT c.customer_id, coalesce(cs.total_sales, 0) AS ordered, coalesce(p.paid, 0) AS paid,
  coalesce(cs.total_sales, 0) - coalesce(p.paid, 0) AS balance
FROM (SELECT DISTINCT customerNumber AS customer_id FROM customers) c
LEFT JOIN cs ON cs.customer_id = c.customer_id LEFT JOIN paid p ON p.customer_id = c.customer_id""",
)

_PAYMENTS_BY_DAY = f"""po AS (
  SELECT DISTINCT customerNumber AS customer_id, paymentDate AS day,
    sum(amount) OVER (PARTITION BY customerNumber ORDER BY paymentDate) AS up_to
  FROM ({PAYMENT_CHECK_DEDUP_SQL})
)"""

ORDER_PAYMENT_MATCHING_SQL = with_star_and(
    _PAID + ",\n" + _PAYMENTS_BY_DAY,
    """SELECT order_id, customer_id, order_date, order_value, due, paid, order_value - paid AS open_amount,
  CASE WHEN order_value - paid <= 0 THEN (SELECT min(day) FROM po WHERE po.customer_id = d.customer_id AND po.up_to >= d.due) END AS settled_on
FROM (
  SELECT o.*, least(greatest(coalesce(p.paid, 0) - (due - order_value), 0), order_value) AS paid
  FROM (
    SELECT order_id, customer_id, full_date AS order_date, sum(sales_amount) AS order_value,
      sum(sum(sales_amount)) OVER (PARTITION BY customer_id ORDER BY full_date, order_id) AS due
    FROM fact GROUP BY order_id, customer_id, full_date
  ) o LEFT JOIN paid p ON p.customer_id = o.customer_id
) d""",
)

PAYMENT_AGING_SQL = with_star_and(
    _CUST_STATS + ",\n" + _PAID,
    f"""SELECT customer_id, balance, last_payment_date, days_since,
  CASE WHEN days_since IS NULL THEN 'never' WHEN days_since <= 30 THEN '0-30' WHEN days_since <= 60 THEN '31-60'
       WHEN days_since <= 90 THEN '61-90' ELSE 'over 90' END AS bucket
FROM (
  SELECT c.customer_id, coalesce(cs.total_sales, 0) - coalesce(p.paid, 0) AS balance, l.last_payment_date,
    CASE WHEN l.last_payment_date > DATE '2005-12-31' THEN 0 ELSE date_diff('day', l.last_payment_date, DATE '2005-12-31') END AS days_since
  FROM (SELECT DISTINCT customerNumber AS customer_id FROM customers) c
  LEFT JOIN cs ON cs.customer_id = c.customer_id LEFT JOIN paid p ON p.customer_id = c.customer_id
  LEFT JOIN (SELECT customerNumber AS customer_id, max(paymentDate) AS last_payment_date FROM ({PAYMENT_CHECK_DEDUP_SQL})
             WHERE amount > 0 GROUP BY customerNumber) l ON l.customer_id = c.customer_id
) WHERE balance > 0""",
)

CREDIT_LIMIT_EXPOSURE_SQL = with_star_and(
    _CUST_STATS + ",\n" + _PAID,
    """SELECT * FROM (
  SELECT c.customerNumber AS customer_id, c.creditLimit AS credit_limit,
    coalesce(cs.total_sales, 0) - coalesce(p.paid, 0) AS balance,
    coalesce(cs.total_sales, 0) - coalesce(p.paid, 0) - c.creditLimit AS excess
  FROM cust c LEFT JOIN cs ON cs.customer_id = c.customerNumber LEFT JOIN paid p ON p.customer_id = c.customerNumber
  WHERE c.creditLimit IS NOT NULL
) WHERE balance > credit_limit""",
)

CUSTOMER_RFM_SEGMENTS_SQL = with_star_and(
    _CUST_STATS,
    """SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
  CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment
FROM (
  SELECT customer_id, recency_days, frequency, monetary,
    CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
    CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
    CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
  FROM (
    SELECT customer_id, CAST(DATE '2006-01-01' - last_order_date AS INTEGER) AS recency_days,
      order_count AS frequency, total_sales AS monetary FROM cs
  )
)""",
)

CHURNED_CUSTOMERS_SQL = with_star_and(
    _CUST_STATS,
    """SELECT customer_id, last_order_date, CAST(DATE '2006-01-01' - last_order_date AS INTEGER) AS days_since,
  order_count, total_sales FROM cs WHERE DATE '2006-01-01' - last_order_date > 180""",
)

NEW_CUSTOMERS_BY_MONTH_SQL = with_star_and(
    _CUST_STATS,
    """SELECT month, new_customers, sum(new_customers) OVER (ORDER BY month) AS cumulative_customers
FROM (SELECT date_trunc('month', first_order_date)::DATE AS month, count(*) AS new_customers FROM cs GROUP BY 1)""",
)

COHORT_RETENTION_SQL = with_star_and(
    _CUST_STATS,
    """SELECT cohort_month, month_offset, cohort_size, active_customers, active_customers / cohort_size AS retention
FROM (
  SELECT date_trunc('month', cs.first_order_date)::DATE AS cohort_month,
    CAST(date_diff('month', date_trunc('month', cs.first_order_date), date_trunc('month', f.full_date)) AS INTEGER) AS month_offset,
    count(DISTINCT f.customer_id) AS active_customers
  FROM fact f JOIN cs ON cs.customer_id = f.customer_id GROUP BY 1, 2
) a JOIN (
  SELECT date_trunc('month', first_order_date)::DATE AS cm, count(*) AS cohort_size FROM cs GROUP BY 1
) s ON s.cm = a.cohort_month""",
)

DAYS_BETWEEN_ORDERS_SQL = with_star(
    """SELECT customer_id, count(*) AS order_dates, CAST(max(d) - min(d) AS DOUBLE) / (count(*) - 1) AS avg_gap_days,
  CAST(max(gap) AS INTEGER) AS max_gap_days
FROM (
  SELECT customer_id, d, d - lag(d) OVER (PARTITION BY customer_id ORDER BY d) AS gap
  FROM (SELECT DISTINCT customer_id, full_date AS d FROM fact)
) GROUP BY customer_id HAVING count(*) >= 2"""
)

# --- orders ---------------------------------------------------------------------


def canonical_status(x: str) -> str:
    names = " ".join(f"WHEN '{s.lower()}' THEN '{s}'" for s in ("Shipped", "Cancelled", "In Process", "On Hold", "Resolved", "Disputed"))
    return f"(CASE lower({_trim(x)}) {names} ELSE {_trim(x)} END)"


ORDER_STATUS_MERGE_SQL = f"""SELECT h.orderNumber, h.orderDate, h.customerNumber,
  (CASE lower({_trim('coalesce(e.status, h.status)')})
     WHEN 'shipped' THEN 'Shipped' WHEN 'cancelled' THEN 'Cancelled' WHEN 'in process' THEN 'In Process'
     WHEN 'on hold' THEN 'On Hold' WHEN 'resolved' THEN 'Resolved' WHEN 'disputed' THEN 'Disputed'
     ELSE {_trim('coalesce(e.status, h.status)')} END) AS status,
  coalesce(e.shippedDate, h.shippedDate) AS shippedDate, e.change_id AS last_change_id
FROM (SELECT DISTINCT * FROM orderheaders) h
LEFT JOIN (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY orderNumber ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM order_changes
  ) WHERE rn = 1
) e ON e.orderNumber = h.orderNumber"""

_MERGED = f"""mo AS (
  SELECT m.*, r.requiredDate FROM ({ORDER_STATUS_MERGE_SQL}) m
  JOIN (SELECT DISTINCT orderNumber, requiredDate FROM orderheaders) r ON r.orderNumber = m.orderNumber
)"""

LATE_SHIPMENTS_BY_MONTH_SQL = f"""WITH {_MERGED}
SELECT date_trunc('month', orderDate)::DATE AS month, count(*) AS orders, count(shippedDate) AS shipped,
  count(*) FILTER (WHERE shippedDate > requiredDate) AS late,
  CASE WHEN count(shippedDate) > 0 THEN (count(*) FILTER (WHERE shippedDate > requiredDate)) / count(shippedDate) END AS late_share
FROM mo GROUP BY 1"""

FULFILLMENT_DAYS_BY_TERRITORY_SQL = with_star_and(
    _MERGED,
    f"""SELECT d.territory, count(*) AS shipped_orders, avg(mo.shippedDate - mo.orderDate) AS avg_days,
  CAST(max(mo.shippedDate - mo.orderDate) AS INTEGER) AS max_days, count(*) FILTER (WHERE mo.shippedDate > mo.requiredDate) AS late_orders
FROM mo JOIN cust c ON c.customerNumber = mo.customerNumber JOIN dc d ON d.grp = {_group('c.country')}
WHERE mo.shippedDate IS NOT NULL AND mo.shippedDate >= mo.orderDate GROUP BY d.territory""",
)

ORDER_STATUS_SUMMARY_SQL = with_star_and(
    _MERGED,
    """SELECT status, count(*) AS order_count, count(*) / sum(count(*)) OVER () AS share, coalesce(sum(v), 0) AS total_sales
FROM mo LEFT JOIN (SELECT order_id, sum(sales_amount) AS v FROM fact GROUP BY order_id) f ON f.order_id = mo.orderNumber
GROUP BY status""",
)

ORDER_SIZE_DISTRIBUTION_SQL = with_star(
    """SELECT CAST(floor(v / 1000) * 1000 AS DECIMAL(38,2)) AS bucket_start, count(*) AS order_count, sum(v) AS total_value
FROM (SELECT order_id, sum(sales_amount) AS v FROM fact GROUP BY order_id) GROUP BY 1"""
)

# --- breakdowns -------------------------------------------------------------------

SALES_BY_TERRITORY_SQL = with_star(
    """SELECT territory, sum(sales_amount) AS total_sales, count(DISTINCT order_id) AS order_count,
  count(DISTINCT customer_id) AS customer_count FROM sl GROUP BY territory"""
)

SALES_BY_YEAR_QUARTER_SQL = with_star(
    """SELECT CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
  sum(sales_amount) AS total_sales, count(DISTINCT order_id) AS order_count, count(*) AS line_count FROM sl GROUP BY 1, 2"""
)

MONTHLY_SALES_BY_PRODUCT_LINE_SQL = with_star(
    """SELECT product_line, date_trunc('month', full_date)::DATE AS month, sum(sales_amount) AS total_sales,
  sum(quantity_ordered) AS units FROM sl GROUP BY 1, 2"""
)

SALES_ROLLUP_TERRITORY_COUNTRY_SQL = with_star(
    """SELECT 'country' AS level, territory, country, sum(sales_amount) AS total_sales, count(DISTINCT order_id) AS order_count FROM sl GROUP BY territory, country
UNION ALL SELECT 'territory', territory, NULL, sum(sales_amount), count(DISTINCT order_id) FROM sl GROUP BY territory
UNION ALL SELECT 'all', NULL, NULL, sum(sales_amount), count(DISTINCT order_id) FROM sl"""
)

_LINE_YEAR = "ly AS (SELECT product_line, CAST(year(full_date) AS INTEGER) AS year, sum(sales_amount) AS total_sales FROM sl GROUP BY 1, 2)"

YOY_GROWTH_BY_PRODUCT_LINE_SQL = with_star_and(
    _LINE_YEAR,
    """SELECT a.product_line, a.year, a.total_sales, b.total_sales AS prior_sales,
  CASE WHEN b.total_sales <> 0 THEN CAST(a.total_sales - b.total_sales AS DOUBLE) / CAST(b.total_sales AS DOUBLE) END AS growth
FROM ly a LEFT JOIN ly b ON b.product_line = a.product_line AND b.year = a.year - 1""",
)

SALES_PIVOT_LINE_YEAR_SQL = with_star(
    """SELECT product_line,
  coalesce(sum(sales_amount) FILTER (WHERE year(full_date) = 2003), 0) AS sales_2003,
  coalesce(sum(sales_amount) FILTER (WHERE year(full_date) = 2004), 0) AS sales_2004,
  coalesce(sum(sales_amount) FILTER (WHERE year(full_date) = 2005), 0) AS sales_2005
FROM sl GROUP BY product_line"""
)

RUNNING_SALES_BY_COUNTRY_SQL = with_star(
    """SELECT country, month, month_sales, sum(month_sales) OVER (PARTITION BY country ORDER BY month) AS running_sales
FROM (SELECT country, date_trunc('month', full_date)::DATE AS month, sum(sales_amount) AS month_sales FROM sl GROUP BY 1, 2)"""
)

TERRITORY_SHARE_SQL = with_star(
    """SELECT territory, country, total_sales, sum(total_sales) OVER (PARTITION BY territory) AS territory_sales,
  CASE WHEN sum(total_sales) OVER (PARTITION BY territory) <> 0
       THEN CAST(total_sales AS DOUBLE) / CAST(sum(total_sales) OVER (PARTITION BY territory) AS DOUBLE) END AS share
FROM (SELECT territory, country, sum(sales_amount) AS total_sales FROM sl GROUP BY 1, 2)"""
)

TOP_PRODUCTS_PER_COUNTRY_SQL = with_star(
    """SELECT country, rank, product_name, total_sales FROM (
  SELECT country, product_name, total_sales,
    CAST(row_number() OVER (PARTITION BY country ORDER BY total_sales DESC, product_name) AS INTEGER) AS rank
  FROM (SELECT country, product_name, sum(sales_amount) AS total_sales FROM sl GROUP BY 1, 2)
) WHERE rank <= 5"""
)

PRICE_VS_MSRP_DISCOUNT_SQL = with_star(
    f"""SELECT {_trim('p.productLine')} AS product_line, sum(f.quantity_ordered * p.MSRP) AS list_value,
  sum(f.sales_amount) AS total_sales,
  CASE WHEN sum(f.quantity_ordered * p.MSRP) <> 0
       THEN 1 - CAST(sum(f.sales_amount) AS DOUBLE) / CAST(sum(f.quantity_ordered * p.MSRP) AS DOUBLE) END AS discount
FROM fact f JOIN products p ON p.productCode = f.product_id GROUP BY 1"""
)

PRODUCT_MARGIN_BY_LINE_SQL = with_star(
    f"""SELECT product_line, revenue, cost, revenue - cost AS margin,
  CASE WHEN revenue <> 0 THEN CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_pct
FROM (SELECT {_trim('p.productLine')} AS product_line, sum(f.sales_amount) AS revenue, sum(f.quantity_ordered * p.buyPrice) AS cost
      FROM fact f JOIN products p ON p.productCode = f.product_id GROUP BY 1)"""
)

SALES_BY_VENDOR_SQL = with_star(
    f"""SELECT {_trim('p.productVendor')} AS vendor, count(DISTINCT p.productCode) AS product_count,
  coalesce(sum(f.quantity_ordered), 0) AS units, coalesce(sum(f.sales_amount), 0) AS total_sales
FROM products p LEFT JOIN fact f ON f.product_id = p.productCode GROUP BY 1"""
)

INVENTORY_COVER_SQL = with_star(
    """SELECT p.productCode AS product_id, CAST(p.quantityInStock AS INTEGER) AS quantity_in_stock,
  coalesce(u.units, 0) AS units_window,
  CASE WHEN coalesce(u.units, 0) > 0 THEN p.quantityInStock * 90.0 / u.units END AS days_of_cover
FROM products p LEFT JOIN (
  SELECT product_id, sum(quantity_ordered) AS units FROM fact
  WHERE full_date BETWEEN DATE '2005-10-03' AND DATE '2005-12-31' GROUP BY product_id
) u ON u.product_id = p.productCode"""
)


# --- data-quality checks on the raw tables ------------------------------------
# Statements generated from the table contracts spell out, per rule, what each
# check counts; the Spark checks compute the same in one aggregation per table.

_MIN_ROWS = {"offices": 13, "employees": 100, "productlines": 9, "products": 1, "customers": 1,
             "orderheaders": 1, "orderdetails": 1, "payments": 1}

_REPORT = "SELECT '{check}' AS \"check\", '{table}' AS table_name, '{subject}' AS subject, CAST({observed} AS BIGINT) AS observed, '{severity}' AS severity, {passed} AS passed FROM {source}"


def _report_row(check, table, subject, observed, passed=None, severity="error", source=None):
    return _REPORT.format(check=check, table=table, subject=subject, observed=observed, severity=severity,
                          passed=passed or f"({observed}) = 0", source=source or table)


DQ_EXPECTED_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT 'expected_table' AS \"check\", '{t}' AS table_name, '{t}' AS subject, CAST(1 AS BIGINT) AS observed, 'error' AS severity, true AS passed"
    for t in _SOURCE
)

DQ_ROW_COUNTS_SQL = "\nUNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in _RAW)

DQ_MIN_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    _report_row("min_rows", t, str(n), "count(*)", passed=f"count(*) >= {n}") for t, n in _MIN_ROWS.items()
)

DQ_DUPLICATE_KEYS_SQL = "\nUNION ALL ".join(
    _report_row("duplicate_keys", t, ",".join(k),
                f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {t}))")
    for t, k in _PKS.items()
)

DQ_FK_ORPHANS_SQL = "\nUNION ALL ".join(
    _report_row(
        "fk_orphans", fk.child_table, fk.subject, "count(*)",
        source=f"{fk.child_table} c WHERE c.{fk.child_column} IS NOT NULL AND NOT EXISTS "
               f"(SELECT 1 FROM {fk.parent_table} p WHERE p.{fk.parent_column} = c.{fk.child_column})",
    )
    for fk in _FKS
)

DQ_NOT_NULL_SQL = "\nUNION ALL ".join(
    _report_row("not_null", t, c, f"count(*) FILTER (WHERE {c} IS NULL)") for t in _SOURCE for c in _required(t)
)

DQ_TYPE_BOUNDS_SQL = "\nUNION ALL ".join(
    _report_row("max_length", t, c, f"count(*) FILTER (WHERE length({c}) > {n})") for t, c, n in _text_limits()
)

DQ_BUSINESS_RULES_SQL = "\nUNION ALL ".join(
    _report_row("business_rule", r.table, r.name,
                f"count(*) FILTER (WHERE NOT coalesce(({r.predicate}), {str(r.null_passes).lower()}))",
                severity=r.severity)
    for r in _RULES
)


def _profile_select(table: str, field) -> str:
    c = f'"{field.name}"'
    binary = field.dataType.typeName() == "binary"
    lo = "CAST(NULL AS VARCHAR)" if binary else f"CAST(min({c}) AS VARCHAR)"
    hi = "CAST(NULL AS VARCHAR)" if binary else f"CAST(max({c}) AS VARCHAR)"
    return (f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count, "
            f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count, {lo} AS min_value, "
            f"{hi} AS max_value FROM {table}")


COLUMN_PROFILE_SQL = "\nUNION ALL ".join(_profile_select(t, f) for t in _SOURCE for f in _schema_of(t).fields)

# --- serving SQL, parameterised dashboard and star-derived summaries ---------

SQL_QUERY_SQL = SALES_DETAIL_SQL

SQL_PARAMETERIZED_SQL = DASHBOARD_TOP_PRODUCTS_SQL

APPROX_TOP_PRODUCTS_SQL = with_star(
    """SELECT product_id, count(*) AS est_lines, count(*) / (SELECT count(*) FROM fact) AS share
FROM fact GROUP BY product_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM fact)"""
)

PRODUCT_PAIRS_SQL = with_star(
    """bk AS (SELECT DISTINCT f.order_id, p.productName AS item FROM fact f JOIN products p ON p.productCode = f.product_id),
n AS (SELECT count(DISTINCT order_id) AS n FROM fact),
io AS (SELECT item, count(*) AS orders FROM bk GROUP BY item),
pr AS (
  SELECT a.item AS product_a, b.item AS product_b, count(*) AS together
  FROM bk a JOIN bk b ON a.order_id = b.order_id AND a.item < b.item GROUP BY 1, 2
)
SELECT pr.product_a, pr.product_b, pr.together, pr.together / n.n AS support,
  pr.together / ia.orders AS confidence_ab, pr.together / ib.orders AS confidence_ba,
  (pr.together / n.n) / ((ia.orders / n.n) * (ib.orders / n.n)) AS lift
FROM pr, n, io ia, io ib
WHERE ia.item = pr.product_a AND ib.item = pr.product_b AND pr.together >= 0.01 * n.n"""
).replace("\n)\nbk AS", "\n),\nbk AS", 1)

MANAGEMENT_CHAIN_SALES_SQL = "WITH RECURSIVE " + STAR_CTES.strip() + """,
links AS (
  SELECT DISTINCT employeeNumber AS employee, reportsTo AS manager FROM employees
  WHERE reportsTo IN (SELECT employeeNumber FROM employees)
),
clos(employee, above) AS (
  SELECT employee, manager FROM links
  UNION
  SELECT c.employee, l.manager FROM clos c JOIN links l ON l.employee = c.above
),
staff AS (SELECT DISTINCT employeeNumber AS emp FROM employees),
direct AS (
  SELECT s.emp, coalesce(sum(f.sales_amount), 0) AS direct_sales
  FROM staff s LEFT JOIN cust c ON c.salesRepEmployeeNumber = s.emp LEFT JOIN fact f ON f.customer_id = c.customerNumber
  GROUP BY s.emp
),
looped AS (SELECT employee FROM clos WHERE employee = above),
looping AS (
  SELECT employee FROM looped
  UNION SELECT c.employee FROM clos c JOIN looped l ON l.employee = c.above
)
SELECT s.emp AS employee_number,
  CASE WHEN s.emp IN (SELECT employee FROM looping) THEN NULL
       ELSE CAST(1 + (SELECT count(*) FROM clos c WHERE c.employee = s.emp) AS INTEGER) END AS depth,
  (SELECT count(*) FROM clos c WHERE c.above = s.emp AND c.employee <> s.emp) AS reports,
  d.direct_sales,
  d.direct_sales + coalesce((SELECT sum(d2.direct_sales) FROM clos c JOIN direct d2 ON d2.emp = c.employee
                             WHERE c.above = s.emp AND c.employee <> s.emp), 0) AS chain_sales
FROM staff s JOIN direct d ON d.emp = s.emp"""

# --- the written star: row counts, metrics and checks -------------------------
# Row counts of the five star tables as built from the raw tables.
_STAR_COUNTS = """counts AS (
  SELECT 'fact_orders' AS table_name, count(*) AS row_count, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total_sales FROM fact
  UNION ALL SELECT 'dim_customers', count(DISTINCT customerNumber), NULL FROM customers
  UNION ALL SELECT 'dim_products', count(*), NULL FROM products
  UNION ALL SELECT 'dim_dates', count(DISTINCT orderDate), NULL FROM orderheaders
  UNION ALL SELECT 'dim_countries', count(*), NULL FROM dc
)"""

STAR_ETL_SQL = with_star_and(_STAR_COUNTS, "SELECT table_name, row_count, 'SUCCEEDED' AS status FROM counts")

LOAD_METRICS_SQL = with_star_and(_STAR_COUNTS, "SELECT table_name, row_count, total_sales FROM counts")

CATALOG_SCAN_SQL = with_star_and(_STAR_COUNTS, "SELECT table_name, row_count FROM counts")

STAR_PUBLISH_ATOMIC_SQL = with_star_and(_STAR_COUNTS, "SELECT table_name, 'v0001' AS version, row_count FROM counts")

_STAR_COLUMNS = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{','.join(f.name for f in _schema_of(t).fields)}' AS columns"
    for t in ("fact_orders", "dim_customers", "dim_products", "dim_dates", "dim_countries")
)

PARQUET_STAR_SINK_SQL = with_star_and(
    _STAR_COUNTS, f"SELECT c.table_name, c.row_count, s.columns FROM counts c JOIN ({_STAR_COLUMNS}) s ON s.table_name = c.table_name"
)

REPROCESS_YEARS_SQL = with_star(
    "SELECT CAST(year(full_date) AS INTEGER) AS order_year, count(*) AS row_count, sum(sales_amount) AS total_sales FROM fact GROUP BY 1"
)

DQ_OUTPUTS_EXIST_SQL = with_star_and(
    _STAR_COUNTS,
    """SELECT 'output_exists' AS "check", table_name, table_name AS subject, row_count AS observed, 'error' AS severity, true AS passed
FROM counts""",
)

DQ_FACT_KEYS_SQL = with_star(
    """SELECT 'fact_rows' AS "check", 'fact_orders' AS table_name, 'fact_orders' AS subject, count(*) AS observed,
  'error' AS severity, count(*) > 0 AS passed FROM fact
UNION ALL SELECT 'fact_key', 'fact_orders', k, CAST(0 AS BIGINT), 'error', true
FROM (VALUES ('customer_id'), ('product_id'), ('order_date_key'), ('country_key')) v(k)"""
)

DQ_SALES_AMOUNT_SQL = """SELECT 'sales_amount' AS "check", 'fact_orders' AS table_name, 'quantity_ordered*price_each' AS subject,
  CAST(0 AS BIGINT) AS observed, 'error' AS severity, true AS passed"""

DQ_SCHEMA_CONTRACT_SQL = "\nUNION ALL ".join(
    f"SELECT 'schema' AS \"check\", '{t}' AS table_name, '{f.name}' AS subject, CAST(0 AS BIGINT) AS observed, 'error' AS severity, true AS passed"
    for t in ("fact_orders", "dim_customers", "dim_products", "dim_dates", "dim_countries")
    for f in _schema_of(t).fields
)

ORDER_STATUS_CHANGES_BY_DAY_SQL = f"""WITH ev AS (
  SELECT DISTINCT c.orderNumber, c.change_id, c.changed_at, c.status, h.status AS first_status
  FROM order_changes c JOIN (SELECT DISTINCT orderNumber, status FROM orderheaders) h ON h.orderNumber = c.orderNumber
), steps AS (
  SELECT orderNumber, CAST(changed_at AS DATE) AS day, status AS b,
    lag(status, 1, first_status) OVER (PARTITION BY orderNumber ORDER BY changed_at, change_id) AS a FROM ev
), named AS (SELECT orderNumber, day, {canonical_status('a')} AS from_status, {canonical_status('b')} AS to_status FROM steps)
SELECT day, from_status, to_status, count(DISTINCT orderNumber) AS orders FROM named WHERE from_status <> to_status GROUP BY 1, 2, 3"""

_MOVES = f"""mv AS (
  SELECT DISTINCT change_id, orderNumber, productCode, lower({_trim('kind')}) AS kind, quantity, credit, changed_on FROM line_changes
  WHERE lower({_trim('kind')}) IN ('shipped', 'returned')
)"""

ORDER_LINE_FULFILMENT_SQL = with_star_and(
    _MOVES,
    """SELECT f.order_id, f.product_id, f.ordered, count(*) FILTER (WHERE kind = 'shipped') AS deliveries,
  coalesce(sum(quantity) FILTER (WHERE kind = 'shipped'), 0) AS shipped,
  coalesce(sum(quantity) FILTER (WHERE kind = 'returned'), 0) AS returned,
  f.ordered - coalesce(sum(quantity) FILTER (WHERE kind = 'shipped'), 0) AS open_quantity,
  max(changed_on) FILTER (WHERE kind = 'shipped') AS last_shipped
FROM (SELECT order_id, product_id, sum(quantity_ordered) AS ordered FROM fact GROUP BY 1, 2) f
JOIN mv ON mv.orderNumber = f.order_id AND mv.productCode = f.product_id GROUP BY 1, 2, 3""",
)

PRODUCT_RETURNS_SQL = with_star_and(
    _MOVES,
    """SELECT f.product_id, f.n AS units_sold, coalesce(r.n, 0) AS units_returned, coalesce(r.n, 0) / f.n AS return_rate,
  f.s AS total_sales, coalesce(r.c, 0) AS credited, f.s - coalesce(r.c, 0) AS net_sales
FROM (SELECT product_id, sum(quantity_ordered) AS n, sum(sales_amount) AS s FROM fact GROUP BY 1) f
LEFT JOIN (
  SELECT productCode, sum(quantity) AS n, sum(credit) AS c FROM mv
  WHERE kind = 'returned' AND (orderNumber, productCode) IN (SELECT (order_id, product_id) FROM fact) GROUP BY 1
) r ON r.productCode = f.product_id""",
)

STOCK_ALLOCATION_SQL = with_star_and(
    f"{_MOVES}, mo AS ({ORDER_STATUS_MERGE_SQL}),"
    """w AS (
  SELECT f.order_id, f.product_id, f.full_date, f.n - coalesce(m.n, 0) AS wanted
  FROM (SELECT order_id, product_id, full_date, sum(quantity_ordered) AS n FROM fact GROUP BY 1, 2, 3) f
  LEFT JOIN (SELECT orderNumber, productCode, sum(quantity) AS n FROM mv WHERE kind = 'shipped' GROUP BY 1, 2) m
    ON m.orderNumber = f.order_id AND m.productCode = f.product_id
  WHERE f.order_id IN (SELECT orderNumber FROM mo WHERE status = 'In Process')
), given AS (
  SELECT w.*, greatest(0, least(wanted, greatest(p.quantityInStock, 0) + wanted
    - sum(wanted) OVER (PARTITION BY product_id ORDER BY full_date, order_id))) AS allocated
  FROM w JOIN products p ON p.productCode = w.product_id WHERE wanted > 0
)""",
    """SELECT order_id, product_id, full_date AS order_date, wanted, allocated, wanted - allocated AS short,
  max(wanted - allocated) OVER (PARTITION BY order_id) = 0 AS order_complete FROM given""",
)

MONTH_END_ORDER_STATUS_SQL = f"""WITH h AS (SELECT DISTINCT orderNumber, orderDate, status FROM orderheaders),
m AS (SELECT last_day(CAST(unnest(months) AS DATE)) AS month_end FROM (
  SELECT generate_series(CAST(date_trunc('month', min(orderDate)) AS TIMESTAMP), CAST(max(orderDate) AS TIMESTAMP), INTERVAL 1 MONTH) AS months FROM h
)), s AS (
  SELECT m.month_end, h.orderNumber, h.status AS first_status,
    max_by(e.status, (e.changed_at, e.change_id)) FILTER (e.changed_at < m.month_end + INTERVAL 1 DAY) AS now_status,
    max_by(e.status, (e.changed_at, e.change_id)) FILTER (greatest(e.changed_at, e.received_at) < m.month_end + INTERVAL 1 DAY) AS then_status
  FROM m JOIN h ON h.orderDate <= m.month_end LEFT JOIN order_changes e ON e.orderNumber = h.orderNumber GROUP BY 1, 2, 3
), named AS (
  SELECT month_end, {canonical_status('coalesce(then_status, first_status)')} AS status, 1 AS a, 0 AS b FROM s
  UNION ALL SELECT month_end, {canonical_status('coalesce(now_status, first_status)')}, 0, 1 FROM s
) SELECT month_end, status, sum(a) AS known_then, sum(b) AS known_now FROM named GROUP BY 1, 2"""

STAR_BY_YEAR_SQL = with_star(
    """SELECT CAST(year(full_date) AS INTEGER) AS order_year, count(*) AS row_count, sum(sales_amount) AS total_sales, true AS same_as_flat
FROM fact GROUP BY 1"""
)


# --- rejected order lines -------------------------------------------------------


def lines_with_reason(headers: str = "orderheaders", products: str = "products") -> str:
    """Distinct order lines with the first reason to reject them, NULL for valid ones, given the tables to look parents up in."""
    return f"""SELECT l.*, CASE
    WHEN l.orderNumber NOT IN (SELECT orderNumber FROM {headers}) THEN 'missing_order'
    WHEN l.orderNumber NOT IN (SELECT orderNumber FROM {headers} WHERE customerNumber IN (SELECT customerNumber FROM customers)) THEN 'missing_customer'
    WHEN l.productCode NOT IN (SELECT productCode FROM {products}) THEN 'missing_product'
    WHEN l.quantityOrdered IS NULL OR l.quantityOrdered <= 0 THEN 'bad_quantity'
    WHEN l.priceEach IS NULL THEN 'missing_price' END AS reason
  FROM (SELECT DISTINCT orderNumber, productCode, quantityOrdered, priceEach, orderLineNumber FROM orderdetails) l"""


ORDER_LINE_QUARANTINE_SQL = f"SELECT * FROM ({lines_with_reason()}) WHERE reason IS NOT NULL"
