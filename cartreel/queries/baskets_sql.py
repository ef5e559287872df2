"""DuckDB SQL for the product and basket queries. ``WITH_*`` constants are shared CTEs."""

WITH_BASKETS = r"""
dated AS MATERIALIZED (
    SELECT member_id, item, received_at, CAST(CASE
        WHEN regexp_full_match(purchase_date, '\d{4}-\d{2}-\d{2}')
            THEN try_strptime(purchase_date, '%Y-%m-%d')
        WHEN regexp_full_match(purchase_date, '\d{2}-\d{2}-\d{4}')
            THEN try_strptime(purchase_date, ['%m-%d-%Y', '%d-%m-%Y'])
    END AS DATE) AS purchase_date
    FROM purchases
),
lines AS (
    FROM dated WHERE member_id IS NOT NULL AND purchase_date IS NOT NULL AND item IS NOT NULL
),
formed AS MATERIALIZED (
    SELECT member_id, purchase_date, list_sort(list_distinct(list(item))) AS items,
           count(*) AS purchase_rows, max(received_at) AS last_received_at,
           row_number() OVER (ORDER BY member_id, purchase_date) AS basket
    FROM lines GROUP BY member_id, purchase_date
)"""

_WITH_POSITIONS = f"""{WITH_BASKETS},
products AS (
    SELECT item, CAST(row_number() OVER (ORDER BY item) - 1 AS INT) AS place
    FROM purchases WHERE item IS NOT NULL GROUP BY item
)"""

_WIDTH_EXPR = "(SELECT CAST(count(*) AS INT) FROM products) AS width"

PRODUCT_FREQUENCY = """
SELECT item, count(*) AS purchase_rows FROM purchases WHERE item IS NOT NULL GROUP BY item
"""

TOP_PRODUCTS = f"""
SELECT CAST(row_number() OVER (ORDER BY purchase_rows DESC, item) AS INT) AS rank, *
FROM ({PRODUCT_FREQUENCY}) QUALIFY rank <= 10
"""

MEMBER_BASKETS = f"""
WITH {WITH_BASKETS}
SELECT member_id, purchase_date, items, CAST(len(items) AS INT) AS n_items FROM formed
"""

BASKET_TOTALS = f"""
WITH {WITH_BASKETS}
SELECT count(*) AS purchase_rows, count(DISTINCT item) AS products,
       count(DISTINCT (member_id, purchase_date))
           FILTER (member_id IS NOT NULL AND purchase_date IS NOT NULL) AS basket_groups,
       (SELECT count(*) FROM formed) AS baskets
FROM dated
"""

BASKET_PREVIEW = f"""
WITH {WITH_BASKETS}
SELECT CAST(basket AS INT) AS rank, member_id, purchase_date, items FROM formed WHERE basket <= 10
"""

PURCHASE_ONE_HOT = f"""
WITH {_WITH_POSITIONS}
SELECT member_id, purchase_date, {_WIDTH_EXPR}, place AS hot_column
FROM dated LEFT JOIN products USING (item)
"""

BASKET_COUNT_MATRIX = f"""
WITH {_WITH_POSITIONS},
cells AS (
    SELECT member_id, purchase_date, place, count(*) AS n
    FROM dated LEFT JOIN products USING (item)
    WHERE member_id IS NOT NULL AND purchase_date IS NOT NULL GROUP BY ALL
)
SELECT member_id, purchase_date, {_WIDTH_EXPR},
       coalesce(list(place ORDER BY place) FILTER (place IS NOT NULL), []) AS positions,
       coalesce(list(n ORDER BY place) FILTER (place IS NOT NULL), []) AS counts
FROM cells GROUP BY member_id, purchase_date
"""

BASKETS_FROM_MATRIX = (
    f"WITH {WITH_BASKETS} SELECT member_id, purchase_date, items FROM formed"
)

MERGE_BASKET_LOADS = f"WITH {WITH_BASKETS} SELECT * EXCLUDE (basket) FROM formed"

EXACT_PRODUCT_BUYERS = f"""
WITH {WITH_BASKETS}
SELECT item, period, count(*) AS purchase_rows, count(DISTINCT member_id) AS buyers
FROM (SELECT *, unnest([strftime(purchase_date, '%Y-%m'), 'all']) AS period FROM lines)
GROUP BY item, period
"""
