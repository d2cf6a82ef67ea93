"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is a complete query over the input tables, registered as
views under their names (feed_primary, feed_secondary, products,
order_headers, order_items, order_csv_lines, lookup_requests,
report_requests, api_responses). The tests run these in DuckDB and compare
them with the Spark jobs of the same name; they are a second, independent
statement of the semantics, not the implementation.
"""

# The raw catalog: both feeds, feed 2 under canonical names.
_RAW = r"""
raw AS (
  SELECT 1 AS feed_rank, file_name, pos, product_id, name, category, brand, price, rating, reviews_count
  FROM feed_primary
  UNION ALL
  SELECT 2, file_name, pos, item_id, product_title, department, manufacturer, cost, avg_review_score, num_reviews
  FROM feed_secondary
)"""

# Numeric parsing of a raw catalog relation named by {src}, into {dst}.
_PARSE = r"""
{dst} AS (
  SELECT feed_rank, file_name, pos, product_id, name, category, brand,
    CASE WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') THEN round(price::DECIMAL(38,10), 2) END AS price,
    CASE WHEN regexp_full_match(rating, '-?[0-9]+(\.[0-9]+)?') THEN round(rating::DECIMAL(38,10), 2) END AS rating,
    COALESCE(CASE WHEN regexp_full_match(reviews_count, '-?[0-9]+(\.[0-9]+)?')
                  THEN trunc(reviews_count::DECIMAL(38,10))::BIGINT END, 0) AS reviews_count
  FROM {src}
)"""

# Keep the first complete row per product id of {src} into {dst}, narrowed to stored types.
_KEEP_FIRST = r"""
{dst} AS (
  SELECT product_id, name, category, brand,
         TRY_CAST(price AS DECIMAL(10,2)) AS price, TRY_CAST(rating AS DECIMAL(3,2)) AS rating,
         TRY_CAST(reviews_count AS INTEGER) AS reviews_count
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY feed_rank, file_name, pos) AS rn
        FROM {src} WHERE product_id IS NOT NULL AND name IS NOT NULL)
  WHERE rn = 1
)"""

_CLEAN = ("WITH " + _RAW + "," + _PARSE.format(src="raw", dst="parsed") + ","
          + _KEEP_FIRST.format(src="parsed", dst="clean"))

RAW_FEED_UNION = "WITH " + _RAW + " SELECT * FROM raw"

CATALOG_CLEAN = _CLEAN + " SELECT * FROM clean"

PRODUCT_LOOKUP_BATCH = "WITH " + _RAW + r""",
first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY feed_rank, file_name, pos) AS rn
                 FROM raw WHERE product_id IS NOT NULL) WHERE rn = 1
)
SELECT r.request_id, f.product_id, f.name, f.category, f.brand, f.price, f.rating, f.reviews_count
FROM lookup_requests r JOIN first f ON r.product_id = f.product_id
"""

LOOKUP_MISSES = "WITH " + _RAW + r"""
SELECT product_id, count(*) AS n_requests, min(requested_at) AS first_requested_at
FROM lookup_requests r
WHERE NOT EXISTS (SELECT 1 FROM raw WHERE raw.product_id = r.product_id)
GROUP BY product_id
"""

INCOMPLETE_PRODUCTS = "WITH " + _RAW + r"""
SELECT feed_rank, file_name, pos,
       CASE WHEN product_id IS NULL THEN 'missing_product_id' ELSE 'missing_name' END AS reason,
       product_id, name
FROM raw WHERE product_id IS NULL OR name IS NULL
"""

DUPLICATE_PRODUCTS = "WITH " + _RAW + r""",
complete AS (SELECT * FROM raw WHERE product_id IS NOT NULL AND name IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY feed_rank, file_name, pos) AS rn FROM complete),
kept AS (SELECT * FROM ranked WHERE rn = 1)
SELECT c.product_id, k.feed_rank AS kept_feed_rank, k.file_name AS kept_file_name, k.pos AS kept_pos,
       count(*) AS n_rows,
       count(*) FILTER (WHERE c.name IS DISTINCT FROM k.name OR c.category IS DISTINCT FROM k.category
                        OR c.brand IS DISTINCT FROM k.brand OR c.price IS DISTINCT FROM k.price
                        OR c.rating IS DISTINCT FROM k.rating
                        OR c.reviews_count IS DISTINCT FROM k.reviews_count) AS n_conflicting
FROM complete c JOIN kept k ON c.product_id = k.product_id
GROUP BY c.product_id, k.feed_rank, k.file_name, k.pos
HAVING count(*) >= 2
"""

UNPARSABLE_PRODUCT_VALUES = "WITH " + _RAW + r""",
vals AS (
  SELECT 'price' AS field, price AS raw_value FROM raw
  UNION ALL SELECT 'rating', rating FROM raw
  UNION ALL SELECT 'reviews_count', reviews_count FROM raw
)
SELECT field, raw_value, count(*) AS n_rows FROM vals
WHERE raw_value IS NOT NULL AND NOT regexp_full_match(raw_value, '-?[0-9]+(\.[0-9]+)?')
GROUP BY field, raw_value
"""

PRODUCTS_UPSERT = _CLEAN + r"""
SELECT * FROM products WHERE product_id NOT IN (SELECT product_id FROM clean)
UNION ALL SELECT * FROM clean
"""

CATALOG_UPSERT_CHANGES = _CLEAN + r""",
j AS (
  SELECT COALESCE(p.product_id, c.product_id) AS product_id, p.product_id IS NOT NULL AS in_store,
         c.product_id IS NOT NULL AS in_batch,
         list_filter([CASE WHEN p.name IS DISTINCT FROM c.name THEN 'name' END,
                      CASE WHEN p.category IS DISTINCT FROM c.category THEN 'category' END,
                      CASE WHEN p.brand IS DISTINCT FROM c.brand THEN 'brand' END,
                      CASE WHEN p.price IS DISTINCT FROM c.price THEN 'price' END,
                      CASE WHEN p.rating IS DISTINCT FROM c.rating THEN 'rating' END,
                      CASE WHEN p.reviews_count IS DISTINCT FROM c.reviews_count THEN 'reviews_count' END],
                     lambda x: x IS NOT NULL) AS diff
  FROM products p FULL OUTER JOIN clean c ON p.product_id = c.product_id
)
SELECT product_id,
       CASE WHEN NOT in_store THEN 'inserted' WHEN NOT in_batch THEN 'kept'
            WHEN len(diff) = 0 THEN 'unchanged' ELSE 'updated' END AS action,
       CASE WHEN in_store AND in_batch THEN diff ELSE []::VARCHAR[] END AS changed_columns
FROM j
"""

FEED_CONFLICTS = "WITH " + _RAW + "," + _PARSE.format(src="raw", dst="parsed") + r""",
p1 AS (SELECT * FROM parsed WHERE feed_rank = 1),
p2 AS (SELECT * FROM parsed WHERE feed_rank = 2),""" + _KEEP_FIRST.format(src="p1", dst="c1") + "," \
    + _KEEP_FIRST.format(src="p2", dst="c2") + r"""
SELECT a.product_id,
       a.name IS DISTINCT FROM b.name AS name_differs,
       a.category IS DISTINCT FROM b.category AS category_differs,
       a.brand IS DISTINCT FROM b.brand AS brand_differs,
       a.price IS DISTINCT FROM b.price AS price_differs,
       a.rating IS DISTINCT FROM b.rating AS rating_differs,
       a.reviews_count IS DISTINCT FROM b.reviews_count AS reviews_differs,
       (b.price - a.price)::DECIMAL(11,2) AS price_diff
FROM c1 a JOIN c2 b ON a.product_id = b.product_id
"""

API_RESPONSE_SUMMARY = r"""
WITH c AS (
  SELECT *, CASE WHEN status IS NULL THEN 'connection_failed'
                 WHEN status >= 400 THEN 'http_error'
                 WHEN body IS NULL OR NOT json_valid(body) OR json_type(body::JSON) <> 'ARRAY' THEN 'not_an_array'
                 ELSE 'ok' END AS outcome
  FROM api_responses
)
SELECT outcome, count(*) AS n_fetches,
       COALESCE(sum(CASE WHEN outcome = 'ok' THEN json_array_length(body::JSON) ELSE 0 END), 0)::BIGINT AS n_objects,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM c GROUP BY outcome
"""

# The sales fact over the stored tables.
_FACT = r"""
fact AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price_at_order,
         p.name, p.category, p.brand,
         COALESCE(p.price, 0)::DECIMAL(10,2) AS price, COALESCE(p.rating, 0)::DECIMAL(3,2) AS rating,
         COALESCE(p.reviews_count, 0)::INTEGER AS reviews_count,
         h.customer_id, h.order_date,
         (i.quantity * COALESCE(i.unit_price_at_order, 0))::DECIMAL(21,2) AS item_revenue
  FROM order_items i JOIN order_headers h ON i.order_id = h.order_id
  LEFT JOIN products p ON i.product_id = p.product_id
)"""

SALES_FACT = "WITH " + _FACT + " SELECT * FROM fact"

FACT_FILTER = "WITH " + _FACT + r"""
SELECT * FROM fact
WHERE category = 'Kitchen' AND order_date >= DATE '2023-03-01' AND order_date <= DATE '2023-08-31'
"""

REPORT_FACETS = "WITH " + _FACT + r""",
v AS (SELECT DISTINCT 'category' AS facet, category AS value FROM fact WHERE category IS NOT NULL
      UNION SELECT DISTINCT 'brand', brand FROM fact WHERE brand IS NOT NULL)
SELECT facet, value, row_number() OVER (PARTITION BY facet ORDER BY value)::INTEGER AS rank FROM v
"""

DATE_BOUNDS = "WITH " + _FACT + " SELECT min(order_date) AS min_date, max(order_date) AS max_date FROM fact"

SALES_KPIS = "WITH " + _FACT + r"""
SELECT COALESCE(sum(item_revenue), 0)::DECIMAL(31,2) AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       COALESCE(sum(quantity), 0)::BIGINT AS total_products_sold
FROM fact
"""

FORMATTED_KPIS = "WITH " + _FACT + r""",
k AS (SELECT COALESCE(sum(item_revenue), 0) AS r, count(DISTINCT order_id) AS o,
             COALESCE(sum(quantity), 0) AS u FROM fact)
SELECT '$' || format('{:,.2f}', r::DOUBLE) AS total_revenue, format('{:,}', o) AS total_orders,
       format('{:,}', u::BIGINT) AS total_products_sold
FROM k
"""

DAILY_REVENUE = "WITH " + _FACT + r""",
d AS (SELECT order_date, sum(item_revenue) AS revenue FROM fact GROUP BY order_date),
s AS (SELECT unnest(generate_series((SELECT min(order_date) FROM d)::TIMESTAMP,
                                   (SELECT max(order_date) FROM d)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS order_date)
SELECT s.order_date, COALESCE(d.revenue, 0)::DECIMAL(31,2) AS revenue
FROM s LEFT JOIN d ON s.order_date = d.order_date
WHERE (SELECT count(*) FROM d) > 0
"""

DAILY_ORDERS = "WITH " + _FACT + r""",
d AS (SELECT order_date, count(DISTINCT order_id) AS n_orders, count(*) AS n_lines, sum(quantity) AS units
      FROM fact GROUP BY order_date),
s AS (SELECT unnest(generate_series((SELECT min(order_date) FROM d)::TIMESTAMP,
                                   (SELECT max(order_date) FROM d)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS order_date)
SELECT s.order_date, COALESCE(n_orders, 0)::BIGINT AS n_orders, COALESCE(n_lines, 0)::BIGINT AS n_lines,
       COALESCE(units, 0)::BIGINT AS units
FROM s LEFT JOIN d ON s.order_date = d.order_date
WHERE (SELECT count(*) FROM d) > 0
"""

REVENUE_BY_CATEGORY = "WITH " + _FACT + r""",
c AS (SELECT category, sum(item_revenue)::DECIMAL(31,2) AS total_revenue FROM fact
      WHERE category IS NOT NULL GROUP BY category)
SELECT category, total_revenue,
       row_number() OVER (ORDER BY total_revenue DESC, category)::INTEGER AS rank FROM c
"""

REVENUE_BY_BRAND = "WITH " + _FACT + r""",
c AS (SELECT brand, sum(item_revenue)::DECIMAL(31,2) AS total_revenue, sum(quantity)::BIGINT AS total_quantity
      FROM fact WHERE brand IS NOT NULL GROUP BY brand)
SELECT brand, total_revenue, total_quantity,
       row_number() OVER (ORDER BY total_revenue DESC, brand)::INTEGER AS rank FROM c
"""

CATEGORY_SHARE = "WITH " + _FACT + r""",
c AS (SELECT category, sum(item_revenue)::DECIMAL(31,2) AS total_revenue FROM fact
      WHERE category IS NOT NULL GROUP BY category)
SELECT category, total_revenue,
       CASE WHEN sum(total_revenue) OVER () <> 0
            THEN (total_revenue::DOUBLE / (sum(total_revenue) OVER ())::DOUBLE) END AS share
FROM c
"""

PRODUCT_SUMMARY = "WITH " + _FACT + r"""
SELECT product_id, any_value(name) AS product_name, any_value(category) AS category,
       any_value(brand) AS brand, any_value(price) AS price, any_value(rating) AS average_rating,
       any_value(reviews_count) AS total_reviews, sum(quantity)::BIGINT AS total_quantity_sold,
       sum(item_revenue)::DECIMAL(31,2) AS total_revenue, count(DISTINCT order_id) AS number_of_orders
FROM fact GROUP BY product_id
"""

TOP_PRODUCTS = "WITH " + _FACT + r""",
p AS (SELECT product_id, sum(item_revenue)::DECIMAL(31,2) AS total_revenue, sum(quantity)::BIGINT AS total_quantity,
             any_value(name) AS product_name, any_value(category) AS category, any_value(brand) AS brand
      FROM fact GROUP BY product_id)
SELECT row_number() OVER (ORDER BY total_revenue DESC, product_id)::INTEGER AS rank, product_id,
       total_revenue, total_quantity, product_name, category, brand
FROM p ORDER BY total_revenue DESC, product_id LIMIT 10
"""

KPIS_BY_CATEGORY = "WITH " + _FACT + r"""
SELECT category, sum(item_revenue)::DECIMAL(31,2) AS total_revenue, count(DISTINCT order_id) AS total_orders,
       sum(quantity)::BIGINT AS total_products_sold
FROM fact WHERE category IS NOT NULL GROUP BY category
"""

DAILY_REVENUE_BY_CATEGORY = "WITH " + _FACT + r""",
d AS (SELECT category, order_date, sum(item_revenue) AS revenue FROM fact
      WHERE category IS NOT NULL GROUP BY category, order_date),
b AS (SELECT category, min(order_date) AS lo, max(order_date) AS hi FROM d GROUP BY category),
s AS (SELECT category, unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY))::DATE AS order_date FROM b)
SELECT s.category, s.order_date, COALESCE(d.revenue, 0)::DECIMAL(31,2) AS revenue
FROM s LEFT JOIN d ON s.category = d.category AND s.order_date = d.order_date
"""

TOP_PRODUCTS_BY_CATEGORY = "WITH " + _FACT + r""",
p AS (SELECT category, product_id, sum(item_revenue)::DECIMAL(31,2) AS total_revenue,
             sum(quantity)::BIGINT AS total_quantity
      FROM fact WHERE category IS NOT NULL GROUP BY category, product_id),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, product_id)::INTEGER AS rank FROM p)
SELECT category, rank, product_id, total_revenue, total_quantity FROM r WHERE rank <= 10
"""

REVENUE_BY_CATEGORY_BRAND = "WITH " + _FACT + r"""
SELECT category, brand, sum(item_revenue)::DECIMAL(31,2) AS total_revenue, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT order_id) AS number_of_orders
FROM fact WHERE category IS NOT NULL AND brand IS NOT NULL GROUP BY category, brand
"""

PRICE_DRIFT = r"""
SELECT i.product_id, count(*) AS n_lines,
       count(*) FILTER (WHERE i.unit_price_at_order IS NOT NULL AND p.price IS NOT NULL
                        AND i.unit_price_at_order <> p.price) AS n_differing,
       count(*) FILTER (WHERE i.unit_price_at_order = 0) AS n_zero_priced,
       count(*) FILTER (WHERE i.unit_price_at_order IS NULL) AS n_unpriced,
       any_value(p.price) AS current_price,
       COALESCE(sum(i.quantity * i.unit_price_at_order), 0)::DECIMAL(31,2) AS revenue_at_order,
       (sum(i.quantity) * any_value(p.price))::DECIMAL(31,2) AS revenue_at_current
FROM order_items i JOIN products p ON i.product_id = p.product_id
GROUP BY i.product_id
"""

CONSTRAINT_AUDIT = r"""
SELECT 'products' AS table_name, 'pk_product_id' AS constraint_name,
       (count(*) - count(DISTINCT product_id))::BIGINT AS n_violations FROM products
UNION ALL SELECT 'products', 'nn_name', count(*) FILTER (WHERE name IS NULL) FROM products
UNION ALL SELECT 'products', 'len_product_id', count(*) FILTER (WHERE length(product_id) > 50) FROM products
UNION ALL SELECT 'products', 'len_name', count(*) FILTER (WHERE length(name) > 255) FROM products
UNION ALL SELECT 'products', 'len_category', count(*) FILTER (WHERE length(category) > 100) FROM products
UNION ALL SELECT 'products', 'len_brand', count(*) FILTER (WHERE length(brand) > 100) FROM products
UNION ALL SELECT 'order_headers', 'pk_order_id',
       count(*) - count(DISTINCT order_id) FROM order_headers
UNION ALL SELECT 'order_headers', 'nn_customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM order_headers
UNION ALL SELECT 'order_headers', 'nn_order_date', count(*) FILTER (WHERE order_date IS NULL) FROM order_headers
UNION ALL SELECT 'order_headers', 'len_order_id', count(*) FILTER (WHERE length(order_id) > 50) FROM order_headers
UNION ALL SELECT 'order_headers', 'len_customer_id', count(*) FILTER (WHERE length(customer_id) > 50) FROM order_headers
UNION ALL SELECT 'order_items', 'pk_order_item_id',
       count(*) - count(DISTINCT order_item_id) FROM order_items
UNION ALL SELECT 'order_items', 'nn_order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'nn_product_id', count(*) FILTER (WHERE product_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'nn_quantity', count(*) FILTER (WHERE quantity IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'len_order_id', count(*) FILTER (WHERE length(order_id) > 50) FROM order_items
UNION ALL SELECT 'order_items', 'len_product_id', count(*) FILTER (WHERE length(product_id) > 50) FROM order_items
"""

FOREIGN_KEY_AUDIT = r"""
SELECT 'fk_order' AS constraint_name, order_id AS missing_key, count(*) AS n_lines
FROM order_items i WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = i.order_id)
GROUP BY order_id
UNION ALL
SELECT 'fk_product', product_id, count(*)
FROM order_items i WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
GROUP BY product_id
"""

FACT_ROWS_DROPPED = r"""
SELECT 'no_order_header' AS reason, count(*) AS n_lines,
       COALESCE(sum(quantity * COALESCE(unit_price_at_order, 0)), 0)::DECIMAL(31,2) AS revenue
FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = i.order_id)
UNION ALL
SELECT 'no_product', count(*), COALESCE(sum(quantity * COALESCE(unit_price_at_order, 0)), 0)::DECIMAL(31,2)
FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
"""

# Landed order lines with parsed date and quantity.
_TYPED = r"""
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(substr(order_date, 1, 10) AS DATE) END AS order_date_parsed,
    CASE WHEN regexp_full_match(quantity, '-?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS quantity_parsed
  FROM order_csv_lines
)"""

ORDER_CSV_TYPED = "WITH " + _TYPED + r"""
SELECT file_name, line_no, order_id, customer_id, product_id, order_date_parsed, quantity_parsed,
  CASE WHEN order_id IS NULL THEN 'missing_order_id'
       WHEN customer_id IS NULL THEN 'missing_customer_id'
       WHEN product_id IS NULL THEN 'missing_product_id'
       WHEN order_date_parsed IS NULL THEN 'bad_order_date'
       WHEN quantity_parsed IS NULL THEN 'bad_quantity'
       WHEN length(order_id) > 50 OR length(customer_id) > 50 OR length(product_id) > 50 THEN 'too_long'
  END AS violation
FROM typed
"""

ORDER_HEADER_EXTRACT = r"""
SELECT file_name, order_id, customer_id, order_date, min(line_no) AS first_line_no, count(*) AS n_lines
FROM order_csv_lines GROUP BY file_name, order_id, customer_id, order_date
"""

LINE_PRICE_STAMP = _CLEAN + r"""
SELECT l.file_name, l.line_no, l.product_id, c.product_id IS NOT NULL AS in_catalog,
       CASE WHEN c.product_id IS NOT NULL THEN c.price ELSE 0 END::DECIMAL(10,2) AS unit_price_at_order
FROM order_csv_lines l LEFT JOIN clean c ON l.product_id = c.product_id
WHERE l.product_id IS NOT NULL
"""

ORDER_ITEM_ID_ASSIGN = r"""
SELECT file_name, line_no,
       (COALESCE((SELECT max(order_item_id) FROM order_items), 0)
        + row_number() OVER (ORDER BY landed_at, file_name, line_no))::BIGINT AS order_item_id
FROM order_csv_lines
"""

DUPLICATE_ORDER_LINES = r"""
SELECT file_name, min(line_no) AS first_line_no, order_id, product_id, count(*) AS n_copies
FROM order_csv_lines
GROUP BY file_name, order_id, customer_id, order_date, product_id, quantity
HAVING count(*) >= 2
"""

LATE_ORDER_LINES = "WITH " + _TYPED + r"""
SELECT (CAST(timezone('UTC', landed_at) AS DATE) - order_date_parsed)::INTEGER AS days_late,
       count(*) AS n_lines, count(DISTINCT file_name) AS n_files
FROM typed WHERE order_date_parsed IS NOT NULL
GROUP BY 1
"""

DEFAULT_PRICED_LINES = _CLEAN + r"""
SELECT l.product_id, count(*) AS n_lines, count(DISTINCT l.file_name) AS n_files, any_value(p.price) AS stored_price
FROM order_csv_lines l JOIN products p ON l.product_id = p.product_id
WHERE l.product_id NOT IN (SELECT product_id FROM clean)
GROUP BY l.product_id
"""

ORDER_HEADERS_INSERT_IGNORE = "WITH " + _TYPED + r""",
first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) AS rn
                 FROM typed WHERE order_id IS NOT NULL AND order_date_parsed IS NOT NULL) WHERE rn = 1
)
SELECT order_id, customer_id, order_date_parsed AS order_date FROM first
WHERE order_id NOT IN (SELECT order_id FROM order_headers)
"""

REQUEST_KPIS = "WITH " + _FACT + r"""
SELECT r.request_id,
       COALESCE(sum(f.item_revenue), 0)::DECIMAL(31,2) AS total_revenue,
       count(DISTINCT f.order_id) AS total_orders,
       COALESCE(sum(f.quantity), 0)::BIGINT AS total_products_sold
FROM report_requests r LEFT JOIN fact f
  ON (r.category IS NULL OR f.category = r.category)
 AND (r.brand IS NULL OR f.brand = r.brand)
 AND (r.start_date IS NULL OR f.order_date >= r.start_date)
 AND (r.end_date IS NULL OR f.order_date <= r.end_date)
GROUP BY r.request_id
"""


# ---------------------------------------------------------------- loaders

# The cleaned feed catalog before narrowing, its rule check, and the stored
# products after the validated feed ingest ("cat").
_KEEP_FIRST_WIDE = r"""
{dst} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS rn
    FROM {src} WHERE product_id IS NOT NULL AND name IS NOT NULL)
  WHERE rn = 1
)"""

_RULES = r"""(length(product_id) > 50 OR length(name) > 255 OR length(category) > 100 OR length(brand) > 100
  OR abs(price) >= 100000000 OR abs(rating) >= 10 OR reviews_count NOT BETWEEN -2147483648 AND 2147483647)"""

_FEED_INGEST = (_CLEAN + "," + _KEEP_FIRST_WIDE.format(src="parsed", dst="wide", keys="product_id",
                                                       order="feed_rank, file_name, pos") + r""",
stats AS (SELECT count(*) AS n, count(*) FILTER (WHERE """ + _RULES + r""") AS bad FROM wide),
cat AS (
  SELECT * FROM products WHERE (SELECT n = 0 OR bad > 0 FROM stats)
  UNION ALL SELECT * FROM products
    WHERE (SELECT n > 0 AND bad = 0 FROM stats) AND product_id NOT IN (SELECT product_id FROM clean)
  UNION ALL SELECT * FROM clean WHERE (SELECT n > 0 AND bad = 0 FROM stats)
)""")

CATALOG_FEED_INGEST = _FEED_INGEST + " SELECT * FROM cat"

# Landed lines judged against the ingested catalog, file verdicts, and the
# stored tables after every accepted file is loaded.
_ORDER_LOAD = _FEED_INGEST + "," + _TYPED + r""",
judged AS (
  SELECT t.*,
    CASE WHEN order_id IS NULL THEN 'missing_order_id'
         WHEN customer_id IS NULL THEN 'missing_customer_id'
         WHEN product_id IS NULL THEN 'missing_product_id'
         WHEN order_date_parsed IS NULL THEN 'bad_order_date'
         WHEN quantity_parsed IS NULL THEN 'bad_quantity'
         WHEN length(order_id) > 50 OR length(customer_id) > 50 OR length(product_id) > 50 THEN 'too_long'
         WHEN product_id NOT IN (SELECT product_id FROM cat) THEN 'unknown_product'
    END AS violation
  FROM typed t
),
files AS (SELECT file_name, landed_at, count(*) AS lines_in, count(violation) AS bad FROM judged GROUP BY file_name, landed_at),
accepted AS (SELECT j.* FROM judged j JOIN files f ON j.file_name = f.file_name WHERE f.bad = 0),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) AS rn
                          FROM accepted) WHERE rn = 1),
new_headers AS (SELECT order_id, customer_id, order_date_parsed AS order_date, file_name FROM firsts
                WHERE order_id NOT IN (SELECT order_id FROM order_headers)),
headers_after AS (SELECT * FROM order_headers UNION ALL SELECT order_id, customer_id, order_date FROM new_headers),
new_items AS (
  SELECT (COALESCE((SELECT max(order_item_id) FROM order_items), 0)
          + row_number() OVER (ORDER BY a.landed_at, a.file_name, a.line_no))::BIGINT AS order_item_id,
         a.order_id, a.product_id, a.quantity_parsed AS quantity,
         (CASE WHEN c.product_id IS NOT NULL THEN c.price ELSE 0 END)::DECIMAL(10,2) AS unit_price_at_order
  FROM accepted a LEFT JOIN clean c ON a.product_id = c.product_id
),
items_after AS (SELECT * FROM order_items UNION ALL SELECT * FROM new_items)"""

ORDER_BATCH_VIOLATIONS = _ORDER_LOAD + r"""
SELECT file_name, violation, count(*) AS n_lines, min(line_no) AS first_line_no
FROM judged WHERE violation IS NOT NULL GROUP BY file_name, violation
"""

ORDER_FILE_LOAD = _ORDER_LOAD + r"""
SELECT f.file_name, f.landed_at, f.lines_in, CASE WHEN f.bad > 0 THEN 'rejected' ELSE 'loaded' END AS status,
       (SELECT count(*) FROM new_headers h WHERE h.file_name = f.file_name) AS headers_written,
       CASE WHEN f.bad > 0 THEN 0 ELSE f.lines_in END AS lines_written
FROM files f
"""

ORDER_HEADERS_AFTER_LOAD = _ORDER_LOAD + " SELECT * FROM headers_after"

ORDER_ITEMS_AFTER_LOAD = _ORDER_LOAD + " SELECT * FROM items_after"

FULL_INGEST_RUN = _ORDER_LOAD + r""",
rep AS (SELECT count(*) AS n_files, count(*) FILTER (WHERE bad > 0) AS rejected FROM files),
st AS (SELECT CASE WHEN rejected = 0 THEN 'ok' WHEN rejected = n_files THEN 'failed' ELSE 'partial' END AS s FROM rep)
SELECT 'products' AS table_name, (SELECT count(*) FROM raw) AS rows_in,
       (SELECT CASE WHEN bad = 0 THEN n ELSE 0 END FROM stats) AS rows_written,
       (SELECT CASE WHEN bad = 0 THEN 'ok' ELSE 'failed' END FROM stats) AS status
UNION ALL
SELECT 'order_headers', (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id, order_date FROM order_csv_lines)),
       (SELECT count(*) FROM new_headers), (SELECT s FROM st)
UNION ALL
SELECT 'order_items', (SELECT count(*) FROM order_csv_lines), (SELECT count(*) FROM new_items), (SELECT s FROM st)
"""

# The sales fact over the stored tables after the full ingest.
_FACT_AFTER = r"""
fact AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price_at_order,
         p.name, p.category, p.brand,
         COALESCE(p.price, 0)::DECIMAL(10,2) AS price, COALESCE(p.rating, 0)::DECIMAL(3,2) AS rating,
         COALESCE(p.reviews_count, 0)::INTEGER AS reviews_count,
         h.customer_id, h.order_date,
         (i.quantity * COALESCE(i.unit_price_at_order, 0))::DECIMAL(21,2) AS item_revenue
  FROM items_after i JOIN headers_after h ON i.order_id = h.order_id
  LEFT JOIN cat p ON i.product_id = p.product_id
)"""

SALES_FACT_AFTER_LOAD = _ORDER_LOAD + "," + _FACT_AFTER + " SELECT * FROM fact"

SALES_KPIS_AFTER_LOAD = _ORDER_LOAD + "," + _FACT_AFTER + r"""
SELECT COALESCE(sum(item_revenue), 0)::DECIMAL(31,2) AS total_revenue, count(DISTINCT order_id) AS total_orders,
       COALESCE(sum(quantity), 0)::BIGINT AS total_products_sold
FROM fact
"""

DAILY_REVENUE_AFTER_LOAD = _ORDER_LOAD + "," + _FACT_AFTER + r""",
d AS (SELECT order_date, sum(item_revenue) AS revenue FROM fact GROUP BY order_date),
s AS (SELECT unnest(generate_series((SELECT min(order_date) FROM d)::TIMESTAMP,
                                   (SELECT max(order_date) FROM d)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS order_date)
SELECT s.order_date, COALESCE(d.revenue, 0)::DECIMAL(31,2) AS revenue
FROM s LEFT JOIN d ON s.order_date = d.order_date
"""

# ---------------------------------------------------------------- product API

# Objects of successful array bodies, keys renamed, values as text.
_API_ROWS = r"""
objs AS (
  SELECT seq, fetched_at, unnest(range(json_array_length(body::JSON)::BIGINT)) AS pos, body
  FROM api_responses
  WHERE status IS NOT NULL AND status < 400 AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'
),
api_raw AS (
  SELECT seq, pos::INTEGER AS pos,
    COALESCE(json_extract_string(body, '$[' || pos || '].product_id'), json_extract_string(body, '$[' || pos || '].item_id')) AS product_id,
    COALESCE(json_extract_string(body, '$[' || pos || '].name'), json_extract_string(body, '$[' || pos || '].product_title')) AS name,
    COALESCE(json_extract_string(body, '$[' || pos || '].category'), json_extract_string(body, '$[' || pos || '].department')) AS category,
    COALESCE(json_extract_string(body, '$[' || pos || '].brand'), json_extract_string(body, '$[' || pos || '].manufacturer')) AS brand,
    COALESCE(json_extract_string(body, '$[' || pos || '].price'), json_extract_string(body, '$[' || pos || '].cost')) AS price,
    COALESCE(json_extract_string(body, '$[' || pos || '].rating'), json_extract_string(body, '$[' || pos || '].avg_review_score')) AS rating,
    COALESCE(json_extract_string(body, '$[' || pos || '].reviews_count'), json_extract_string(body, '$[' || pos || '].num_reviews')) AS reviews_count
  FROM objs
)"""

API_PAYLOAD_PARSE = "WITH " + _API_ROWS + " SELECT * FROM api_raw"

CATALOG_API_INGEST = "WITH " + _API_ROWS + r""",
api_as_raw AS (SELECT seq AS feed_rank, '' AS file_name, pos, product_id, name, category, brand, price, rating,
                      reviews_count FROM api_raw),""" + _PARSE.format(src="api_as_raw", dst="api_parsed") + "," \
    + _KEEP_FIRST_WIDE.format(src="api_parsed", dst="runs", keys="feed_rank, product_id", order="pos") + r""",
valid AS (SELECT feed_rank FROM runs GROUP BY feed_rank
          HAVING count(*) > 0 AND count(*) FILTER (WHERE """ + _RULES + r""") = 0),
latest AS (
  SELECT * FROM (SELECT r.*, row_number() OVER (PARTITION BY product_id ORDER BY feed_rank DESC) AS rn2
                 FROM runs r WHERE feed_rank IN (SELECT feed_rank FROM valid)) WHERE rn2 = 1
)
SELECT * FROM products WHERE product_id NOT IN (SELECT product_id FROM latest)
UNION ALL
SELECT product_id, name, category, brand, price::DECIMAL(10,2), rating::DECIMAL(3,2), reviews_count::INTEGER FROM latest
"""

# ---------------------------------------------------------------- per-request reports

_REQUEST_MATCH = r"""
matched AS (
  SELECT r.request_id, f.*
  FROM report_requests r JOIN fact f
    ON (r.category IS NULL OR f.category = r.category)
   AND (r.brand IS NULL OR f.brand = r.brand)
   AND (r.start_date IS NULL OR f.order_date >= r.start_date)
   AND (r.end_date IS NULL OR f.order_date <= r.end_date)
)"""

REQUEST_DAILY_REVENUE = "WITH " + _FACT + "," + _REQUEST_MATCH + r""",
d AS (SELECT request_id, order_date, sum(item_revenue) AS revenue FROM matched GROUP BY request_id, order_date),
b AS (SELECT request_id, min(order_date) AS lo, max(order_date) AS hi FROM d GROUP BY request_id),
s AS (SELECT request_id, unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY))::DATE AS order_date FROM b)
SELECT s.request_id, s.order_date, COALESCE(d.revenue, 0)::DECIMAL(31,2) AS revenue
FROM s LEFT JOIN d ON s.request_id = d.request_id AND s.order_date = d.order_date
"""

REQUEST_TOP_PRODUCTS = "WITH " + _FACT + "," + _REQUEST_MATCH + r""",
p AS (SELECT request_id, product_id, sum(item_revenue)::DECIMAL(31,2) AS total_revenue,
             sum(quantity)::BIGINT AS total_quantity
      FROM matched GROUP BY request_id, product_id),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY total_revenue DESC, product_id)::INTEGER AS rank FROM p)
SELECT request_id, rank, product_id, total_revenue, total_quantity FROM r WHERE rank <= 10
"""

FORMATTED_PRODUCT_SUMMARY = "WITH " + _FACT + r""",
s AS (SELECT product_id, any_value(name) AS product_name, any_value(category) AS category,
             any_value(brand) AS brand, any_value(price) AS price, any_value(rating) AS rating,
             any_value(reviews_count) AS total_reviews, sum(quantity)::BIGINT AS total_quantity_sold,
             sum(item_revenue) AS total_revenue, count(DISTINCT order_id) AS number_of_orders
      FROM fact GROUP BY product_id)
SELECT product_id, product_name, category, brand, '$' || format('{:,.2f}', price::DOUBLE) AS price,
       format('{:.2f}', rating::DOUBLE) AS average_rating, total_reviews, total_quantity_sold,
       '$' || format('{:,.2f}', total_revenue::DOUBLE) AS total_revenue, number_of_orders
FROM s
"""

CATALOG_FROM_ALL_SOURCES = _FEED_INGEST + "," + _API_ROWS + r""",
api_as_raw AS (SELECT seq AS feed_rank, '' AS file_name, pos, product_id, name, category, brand, price, rating,
                      reviews_count FROM api_raw),""" + _PARSE.format(src="api_as_raw", dst="api_parsed") + "," \
    + _KEEP_FIRST_WIDE.format(src="api_parsed", dst="runs", keys="feed_rank, product_id", order="pos") + r""",
valid AS (SELECT feed_rank FROM runs GROUP BY feed_rank
          HAVING count(*) > 0 AND count(*) FILTER (WHERE """ + _RULES + r""") = 0),
latest AS (
  SELECT * FROM (SELECT r.*, row_number() OVER (PARTITION BY product_id ORDER BY feed_rank DESC) AS rn2
                 FROM runs r WHERE feed_rank IN (SELECT feed_rank FROM valid)) WHERE rn2 = 1
)
SELECT * FROM cat WHERE product_id NOT IN (SELECT product_id FROM latest)
UNION ALL
SELECT product_id, name, category, brand, price::DECIMAL(10,2), rating::DECIMAL(3,2), reviews_count::INTEGER FROM latest
"""

STREAMING_CATEGORY_REVENUE = _ORDER_LOAD + "," + _FACT_AFTER + r""",
c AS (SELECT category, sum(item_revenue)::DECIMAL(31,2) AS total_revenue FROM fact
      WHERE category IS NOT NULL GROUP BY category)
SELECT category, total_revenue, row_number() OVER (ORDER BY total_revenue DESC, category)::INTEGER AS rank FROM c
"""

# ---------------------------------------------------------------- landed-file audits

HEADER_CONFLICTS = "WITH " + _TYPED + r""",
l AS (SELECT *, COALESCE(CAST(order_date_parsed AS VARCHAR), 'raw:' || order_date) AS dk
      FROM typed WHERE order_id IS NOT NULL),
v AS (SELECT order_id, count(*) AS n_variants FROM (SELECT DISTINCT order_id, customer_id, dk FROM l) GROUP BY order_id),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) AS rn
                         FROM l) WHERE rn = 1),
diff AS (SELECT DISTINCT l.order_id FROM l JOIN order_headers h ON l.order_id = h.order_id
         WHERE l.customer_id IS DISTINCT FROM h.customer_id OR l.dk IS DISTINCT FROM CAST(h.order_date AS VARCHAR))
SELECT v.order_id, v.n_variants, h.order_id IS NOT NULL AS stored,
       CASE WHEN h.order_id IS NOT NULL THEN h.customer_id ELSE f.customer_id END AS winning_customer_id,
       CASE WHEN h.order_id IS NOT NULL THEN h.order_date ELSE f.order_date_parsed END AS winning_order_date
FROM v JOIN first f ON v.order_id = f.order_id LEFT JOIN order_headers h ON v.order_id = h.order_id
WHERE v.n_variants > 1 OR v.order_id IN (SELECT order_id FROM diff)
"""

REPLAYED_ORDER_FILES = r"""
WITH c AS (
  SELECT file_name, any_value(landed_at) AS landed_at, count(*) AS n_lines,
         string_agg(concat_ws('|', line_no::VARCHAR,
                              COALESCE('"' || order_id || '"', 'NULL'), COALESCE('"' || customer_id || '"', 'NULL'),
                              COALESCE('"' || order_date || '"', 'NULL'), COALESCE('"' || product_id || '"', 'NULL'),
                              COALESCE('"' || quantity || '"', 'NULL')), chr(10) ORDER BY line_no) AS content
  FROM order_csv_lines GROUP BY file_name
),
r AS (SELECT *, first_value(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name) AS original_file_name,
             row_number() OVER (PARTITION BY content ORDER BY landed_at, file_name) AS rn FROM c)
SELECT file_name, original_file_name, n_lines FROM r WHERE rn > 1
"""

# ---------------------------------------------------------------- dashboard

# The stacked dashboard; {shown} says which rows of the fact the filtered sections count.
_DASHBOARD = r""",
shown AS (SELECT * FROM fact WHERE {shown}),
cat_rev AS (SELECT category, sum(item_revenue)::DECIMAL(31,2) AS total_revenue FROM shown
            WHERE category IS NOT NULL GROUP BY category),
prod AS (SELECT product_id, sum(item_revenue)::DECIMAL(31,2) AS total_revenue, sum(quantity)::BIGINT AS total_quantity,
                count(DISTINCT order_id) AS number_of_orders FROM shown GROUP BY product_id),
d AS (SELECT order_date, sum(item_revenue) AS revenue FROM shown GROUP BY order_date),
s AS (SELECT unnest(generate_series((SELECT min(order_date) FROM d)::TIMESTAMP,
                                   (SELECT max(order_date) FROM d)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS order_date)
SELECT DISTINCT 'facet' AS section, 'category' AS item, 'value' AS metric, category AS value FROM fact WHERE category IS NOT NULL
UNION ALL SELECT DISTINCT 'facet', 'brand', 'value', brand FROM fact WHERE brand IS NOT NULL
UNION ALL SELECT 'bounds', '', 'min_date', CAST(min(order_date) AS VARCHAR) FROM fact
UNION ALL SELECT 'bounds', '', 'max_date', CAST(max(order_date) AS VARCHAR) FROM fact
UNION ALL SELECT 'kpi', '', 'total_revenue', CAST(COALESCE(sum(item_revenue), 0)::DECIMAL(31,2) AS VARCHAR) FROM shown
UNION ALL SELECT 'kpi', '', 'total_orders', CAST(count(DISTINCT order_id) AS VARCHAR) FROM shown
UNION ALL SELECT 'kpi', '', 'total_products_sold', CAST(COALESCE(sum(quantity), 0)::BIGINT AS VARCHAR) FROM shown
UNION ALL SELECT 'daily', CAST(s.order_date AS VARCHAR), 'revenue', CAST(COALESCE(d.revenue, 0)::DECIMAL(31,2) AS VARCHAR)
          FROM s LEFT JOIN d ON s.order_date = d.order_date
UNION ALL SELECT 'category', category, 'total_revenue', CAST(total_revenue AS VARCHAR) FROM cat_rev
UNION ALL SELECT 'category', category, 'share',
          regexp_replace(regexp_replace(CAST(round(total_revenue::DOUBLE / (SELECT sum(total_revenue) FROM cat_rev)::DOUBLE, 6)
                                             ::DECIMAL(20,6) AS VARCHAR), '0+$', ''), '\.$', '')
          FROM cat_rev
UNION ALL SELECT 'top', product_id, m.metric, m.value FROM (
          SELECT product_id, total_revenue, total_quantity FROM prod ORDER BY total_revenue DESC, product_id LIMIT 10) t,
          LATERAL (SELECT 'total_revenue' AS metric, CAST(t.total_revenue AS VARCHAR) AS value
                   UNION ALL SELECT 'total_quantity', CAST(t.total_quantity AS VARCHAR)) m
UNION ALL SELECT 'product', product_id, 'total_quantity_sold', CAST(total_quantity AS VARCHAR) FROM prod
UNION ALL SELECT 'product', product_id, 'total_revenue', CAST(total_revenue AS VARCHAR) FROM prod
UNION ALL SELECT 'product', product_id, 'number_of_orders', CAST(number_of_orders AS VARCHAR) FROM prod
"""

SALES_DASHBOARD = "WITH " + _FACT + _DASHBOARD.format(shown="true")

FILTERED_DASHBOARD = "WITH " + _FACT + _DASHBOARD.format(
    shown="category = 'Kitchen' AND order_date BETWEEN DATE '2023-03-01' AND DATE '2023-08-31'")

STORE_RESET = r"""
SELECT * FROM (VALUES
  ('products', 1, 'product_id', 'string'), ('products', 2, 'name', 'string'),
  ('products', 3, 'category', 'string'), ('products', 4, 'brand', 'string'),
  ('products', 5, 'price', 'decimal(10,2)'), ('products', 6, 'rating', 'decimal(3,2)'),
  ('products', 7, 'reviews_count', 'int'),
  ('order_headers', 1, 'order_id', 'string'), ('order_headers', 2, 'customer_id', 'string'),
  ('order_headers', 3, 'order_date', 'date'),
  ('order_items', 1, 'order_item_id', 'bigint'), ('order_items', 2, 'order_id', 'string'),
  ('order_items', 3, 'product_id', 'string'), ('order_items', 4, 'quantity', 'int'),
  ('order_items', 5, 'unit_price_at_order', 'decimal(10,2)')
) AS t(table_name, position, column_name, data_type)
"""

# ---------------------------------------------------------------- added reports

MONTHLY_REVENUE = "WITH " + _FACT + r""",
m AS (SELECT date_trunc('month', order_date)::DATE AS month_start, sum(item_revenue) AS revenue,
             count(DISTINCT order_id) AS n_orders, sum(quantity) AS units FROM fact GROUP BY 1),
s AS (SELECT unnest(generate_series((SELECT min(month_start) FROM m)::TIMESTAMP,
                                   (SELECT max(month_start) FROM m)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month_start)
SELECT strftime(s.month_start, '%Y-%m') AS order_month, COALESCE(revenue, 0)::DECIMAL(31,2) AS revenue,
       COALESCE(n_orders, 0)::BIGINT AS n_orders, COALESCE(units, 0)::BIGINT AS units
FROM s LEFT JOIN m ON s.month_start = m.month_start
"""

CUSTOMER_SUMMARY = "WITH " + _FACT + r"""
SELECT customer_id, count(DISTINCT order_id) AS n_orders, count(*) AS n_lines, sum(quantity)::BIGINT AS units,
       sum(item_revenue)::DECIMAL(31,2) AS revenue, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM fact GROUP BY customer_id
"""

PRODUCT_API_SERVICE = "WITH " + _RAW + r""",
first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY feed_rank, file_name, pos) AS rn
                 FROM raw WHERE product_id IS NOT NULL) WHERE rn = 1
)
SELECT r.request_id, r.requested_at, CASE WHEN f.product_id IS NULL THEN 404 ELSE 200 END AS status,
       r.product_id AS requested_id, f.name, f.category, f.brand, f.price, f.rating, f.reviews_count
FROM lookup_requests r LEFT JOIN first f ON r.product_id = f.product_id
"""

CATALOG_QUALITY_SUMMARY = _CLEAN + r""",
won AS (SELECT feed_rank, count(*) AS products_won FROM (
          SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY feed_rank, file_name, pos) AS rn
          FROM parsed WHERE product_id IS NOT NULL AND name IS NOT NULL) WHERE rn = 1 GROUP BY feed_rank),
q AS (
  SELECT feed_rank, count(*) AS raw_rows,
         count(*) FILTER (WHERE product_id IS NULL) AS missing_product_id,
         count(*) FILTER (WHERE product_id IS NOT NULL AND name IS NULL) AS missing_name,
         count(*) FILTER (WHERE product_id IS NOT NULL AND name IS NOT NULL) AS complete_rows,
         count(DISTINCT CASE WHEN product_id IS NOT NULL AND name IS NOT NULL THEN product_id END) AS distinct_products,
         count(*) FILTER (WHERE price IS NOT NULL AND NOT regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?')) AS unparsable_price,
         count(*) FILTER (WHERE rating IS NOT NULL AND NOT regexp_full_match(rating, '-?[0-9]+(\.[0-9]+)?')) AS unparsable_rating,
         count(*) FILTER (WHERE reviews_count IS NOT NULL
                          AND NOT regexp_full_match(reviews_count, '-?[0-9]+(\.[0-9]+)?')) AS unparsable_reviews_count
  FROM raw GROUP BY feed_rank
)
SELECT q.*, COALESCE(won.products_won, 0) AS products_won FROM q LEFT JOIN won ON q.feed_rank = won.feed_rank
"""

# ---------------------------------------------------------------- history and customers

# What the stored catalog, the feeds and every valid API run wrote.
_WRITES = _FEED_INGEST + "," + _API_ROWS + r""",
api_as_raw AS (SELECT seq AS feed_rank, '' AS file_name, pos, product_id, name, category, brand, price, rating,
                      reviews_count FROM api_raw),""" + _PARSE.format(src="api_as_raw", dst="api_parsed") + "," \
    + _KEEP_FIRST_WIDE.format(src="api_parsed", dst="runs", keys="feed_rank, product_id", order="pos") + r""",
valid AS (SELECT feed_rank FROM runs GROUP BY feed_rank HAVING count(*) FILTER (WHERE """ + _RULES + r""") = 0),
api_writes AS (
  SELECT r.product_id, r.name, r.category, r.brand, r.price::DECIMAL(10,2) AS price, r.rating::DECIMAL(3,2) AS rating,
         r.reviews_count::INTEGER AS reviews_count, a.seq, a.fetched_at
  FROM runs r JOIN valid v ON r.feed_rank = v.feed_rank JOIN api_responses a ON a.seq = r.feed_rank)"""

CATALOG_HISTORY = _WRITES + r""",
writes AS (
  SELECT 0 AS step, NULL::BIGINT AS seq, NULL::TIMESTAMPTZ AS fetched_at, * FROM products
  UNION ALL SELECT 1, NULL, NULL, * FROM clean WHERE (SELECT n > 0 AND bad = 0 FROM stats)
  UNION ALL SELECT 2, seq, fetched_at, product_id, name, category, brand, price, rating, reviews_count FROM api_writes),
valued AS (SELECT *, [name, category, brand, price::VARCHAR, rating::VARCHAR, reviews_count::VARCHAR] AS vals FROM writes),
changed AS (SELECT * FROM (SELECT *, lag(vals) OVER (PARTITION BY product_id ORDER BY step, seq) AS earlier FROM valued)
            WHERE earlier IS NULL OR earlier IS DISTINCT FROM vals)
SELECT product_id, row_number() OVER w::INTEGER AS version, ['stored', 'feeds', 'api'][step + 1] AS set_by, seq, fetched_at,
       name, category, brand, price, rating, reviews_count, lead(step) OVER w IS NULL AS is_current
FROM changed WINDOW w AS (PARTITION BY product_id ORDER BY step, seq)
"""

PRICE_AT_ORDER_DATE = _WRITES + "," + _TYPED + r""",
lines AS (SELECT file_name, line_no, product_id, order_date_parsed AS order_date FROM typed
          WHERE product_id IS NOT NULL AND order_date_parsed IS NOT NULL),
api_set AS (SELECT l.file_name, l.line_no, max(w.seq) AS seq, arg_max([w.price], w.seq)[1] AS price
            FROM lines l JOIN api_writes w ON w.product_id = l.product_id AND w.fetched_at::DATE <= l.order_date
            GROUP BY l.file_name, l.line_no)
SELECT l.*, CASE WHEN a.seq IS NOT NULL THEN a.price ELSE c.price END AS price,
       CASE WHEN a.seq IS NOT NULL THEN 'api' WHEN c.product_id IS NOT NULL THEN 'catalog' END AS set_by, a.seq
FROM lines l LEFT JOIN api_set a ON a.file_name = l.file_name AND a.line_no = l.line_no LEFT JOIN cat c ON c.product_id = l.product_id
"""

REVENUE_RESTATEMENTS = _ORDER_LOAD + "," + _FACT_AFTER + r""",
numbered AS (SELECT row_number() OVER (ORDER BY landed_at, file_name, line_no)
                    + COALESCE((SELECT max(order_item_id) FROM order_items), 0) AS order_item_id, landed_at::DATE AS reported_on FROM accepted),
known AS (SELECT f.order_date, n.reported_on, f.item_revenue FROM fact f LEFT JOIN numbered n ON n.order_item_id = f.order_item_id),
days AS (SELECT order_date, reported_on, count(*) AS n_lines, sum(item_revenue)::DECIMAL(31,2) AS revenue_added
         FROM known WHERE reported_on IS NOT NULL GROUP BY ALL),
bases AS (SELECT d.*, COALESCE((SELECT sum(k.item_revenue) FROM known k WHERE k.order_date = d.order_date
                                AND (k.reported_on IS NULL OR k.reported_on < d.reported_on)), 0)::DECIMAL(31,2) AS revenue_before FROM days d)
SELECT order_date, reported_on, n_lines, revenue_before, revenue_added, (revenue_before + revenue_added)::DECIMAL(31,2) AS revenue_after
FROM bases
"""

REQUEST_FACETS_BY_WINDOW = "WITH " + _FACT + r""",
sold AS (SELECT DISTINCT 'category' AS facet, category AS value, order_date FROM fact WHERE category IS NOT NULL
         UNION ALL SELECT DISTINCT 'brand', brand, order_date FROM fact WHERE brand IS NOT NULL)
SELECT DISTINCT r.request_id, s.facet, s.value FROM report_requests r JOIN sold s
  ON (r.start_date IS NULL OR s.order_date >= r.start_date) AND (r.end_date IS NULL OR s.order_date <= r.end_date)
"""

PRODUCTS_BOUGHT_TOGETHER = "WITH " + _FACT + r""",
b AS (SELECT DISTINCT order_id, product_id FROM fact),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n_orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT p.*, (SELECT n FROM n WHERE product_id = product_a) AS orders_a, (SELECT n FROM n WHERE product_id = product_b) AS orders_b FROM p
"""

CUSTOMER_COHORTS = "WITH " + _FACT + r""",
m AS (SELECT *, date_trunc('month', order_date)::DATE AS month,
             min(date_trunc('month', order_date)::DATE) OVER (PARTITION BY customer_id) AS cohort_month FROM fact),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM m GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
       (SELECT cohort_size FROM sizes s WHERE s.cohort_month = m.cohort_month) AS cohort_size,
       count(DISTINCT customer_id) AS n_customers, count(DISTINCT order_id) AS n_orders, sum(item_revenue)::DECIMAL(31,2) AS revenue
FROM m GROUP BY cohort_month, month
"""
