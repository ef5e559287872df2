"""Frequent itemsets and association rules in DuckDB SQL."""

from cartreel.queries.baskets_sql import WITH_BASKETS
from cartreel.queries.catalog_sql import WITH_FILMS, WITH_VALID_RATINGS


def _build_mining_ctes(baskets_query: str) -> str:
    """Build CTEs that mine ``itemsets`` and ``rules`` per scope from ``scope, basket, items``."""
    return f"""
WITH RECURSIVE {WITH_BASKETS},
scoped AS MATERIALIZED ({baskets_query}),
totals AS (SELECT scope, count(*) AS total FROM scoped GROUP BY scope),
named AS (SELECT scope, basket, unnest(items) AS item FROM scoped),
codes AS MATERIALIZED (
    SELECT item, row_number() OVER (ORDER BY item) AS code FROM named GROUP BY item
),
members AS MATERIALIZED (SELECT scope, basket, code FROM named JOIN codes USING (item)),
occurrences AS (
    SELECT scope, total, basket, CAST([] AS BIGINT[]) AS chosen, CAST(0 AS BIGINT) AS newest
    FROM scoped JOIN totals USING (scope)
    UNION ALL
    SELECT scope, total, basket, list_append(o.chosen, code), code
    FROM occurrences o JOIN members USING (scope, basket) WHERE code > newest
    QUALIFY count(*) OVER (PARTITION BY scope, o.chosen, code) * 10000 >= greatest(3 * total, 50000)
),
counted AS (
    SELECT scope, total, chosen, count(*) AS baskets, unnest(chosen) AS code
    FROM occurrences GROUP BY scope, total, chosen
),
itemsets AS MATERIALIZED (
    SELECT scope, total, list(item ORDER BY item) AS itemset, baskets
    FROM counted JOIN codes USING (code) GROUP BY scope, total, chosen, baskets
),
splits AS (
    SELECT *, {_subset_sql("itemset", 1)} AS antecedent, {_subset_sql("itemset", 0)} AS consequent
    FROM (SELECT *, unnest(range(1, (1 << len(itemset)) - 1)) AS mask FROM itemsets)
),
led AS MATERIALIZED (
    SELECT s.* EXCLUDE (mask), a.baskets AS left_count
    FROM splits s JOIN itemsets a ON a.scope = s.scope AND a.itemset = antecedent
),
rules AS MATERIALIZED (
    SELECT s.*, s.baskets / s.total AS support, s.baskets / left_count AS confidence,
           s.baskets * s.total / (left_count * b.baskets) AS lift
    FROM led s JOIN itemsets b ON b.scope = s.scope AND b.itemset = consequent
    WHERE s.baskets * s.total >= 3 * left_count * b.baskets
)"""


def _subset_sql(items_col: str, bit: int) -> str:
    return f"list_filter({items_col}, lambda name, i: (mask >> (i - 1)) & 1 = {bit})"


_WITH_MINED_RULES = _build_mining_ctes("SELECT 0 AS scope, basket, items FROM formed")
_RULE_COLUMNS = "antecedent, consequent, baskets, support, confidence, lift"

FREQUENT_ITEMSETS = f"""{_WITH_MINED_RULES}
SELECT itemset, CAST(len(itemset) AS INT) AS n_items, baskets, baskets / total AS support
FROM itemsets
"""

ASSOCIATION_RULES = f"{_WITH_MINED_RULES} SELECT {_RULE_COLUMNS} FROM rules"

BASKET_ANALYSIS_JOB = f"""{_WITH_MINED_RULES}
SELECT itemset, {_RULE_COLUMNS} FROM rules
QUALIFY row_number() OVER (PARTITION BY itemset ORDER BY len(antecedent), antecedent) = 1
"""

PAIR_RULES = f"""{_WITH_MINED_RULES}
SELECT antecedent[1] AS antecedent, consequent[1] AS consequent, baskets, support, confidence, lift
FROM rules WHERE len(itemset) = 2
"""

APPEND_RULE_RESULTS = f"""{_WITH_MINED_RULES}
SELECT unnest(['csv', 'json', 'parquet']) AS file_format, run,
       antecedent, consequent, support, confidence, lift
FROM (SELECT 'all' AS run, * FROM rules
      UNION ALL SELECT 'confident', * FROM rules WHERE baskets * 20 >= left_count)
"""

CLOSED_ITEMSETS = f"""{_WITH_MINED_RULES},
supersets AS (
    SELECT {_subset_sql("itemset", 1)} AS part, max(baskets) AS best
    FROM (SELECT *, unnest(range(1, (1 << len(itemset)) - 1)) AS mask FROM itemsets) GROUP BY part
)
SELECT itemset, baskets, best IS NULL AS maximal
FROM itemsets LEFT JOIN supersets ON part = itemset WHERE best IS DISTINCT FROM baskets
"""

NON_REDUNDANT_RULES = f"""{_WITH_MINED_RULES},
simpler AS (
    SELECT *, {_subset_sql("antecedent", 1)} AS part
    FROM (SELECT *, unnest(range((1 << len(antecedent)) - 1)) AS mask FROM rules)
)
SELECT antecedent, consequent, confidence, lift,
       confidence - max(whole.baskets / coalesce(lead.baskets, s.total)) AS improvement
FROM simpler s
JOIN itemsets whole ON whole.itemset = list_sort(part || consequent)
LEFT JOIN itemsets lead ON lead.itemset = part
GROUP BY antecedent, consequent, confidence, lift
HAVING bool_and(s.baskets * coalesce(lead.baskets, s.total) > whole.baskets * left_count)
"""

BASKET_SUGGESTIONS = f"""{_WITH_MINED_RULES},
latest AS (
    SELECT *, unnest(items) AS held
    FROM (SELECT member_id, arg_max(items, purchase_date) AS items FROM formed GROUP BY member_id)
),
fired AS (
    SELECT member_id, items, confidence, unnest(consequent) AS item
    FROM latest JOIN rules ON held = antecedent[1]
    WHERE list_has_all(items, antecedent) AND baskets * 20 >= left_count
),
candidates AS (
    SELECT member_id, item, max(confidence) AS confidence, count(*) AS n_rules
    FROM fired WHERE NOT list_contains(items, item) GROUP BY member_id, item
)
SELECT member_id,
       CAST(row_number() OVER (
           PARTITION BY member_id ORDER BY confidence DESC, item) AS INT) AS rank,
       item, confidence, n_rules
FROM candidates QUALIFY rank <= 10
"""

_QUARTERLY_BASKETS = """
SELECT CAST(date_trunc('quarter', purchase_date) AS DATE) AS scope, basket, items FROM formed"""

QUARTERLY_RULES = f"""{_build_mining_ctes(_QUARTERLY_BASKETS)}
SELECT scope AS quarter_start, {_RULE_COLUMNS}, NOT EXISTS (
    FROM rules earlier WHERE earlier.scope + INTERVAL 3 MONTH = r.scope
    AND earlier.antecedent = r.antecedent AND earlier.consequent = r.consequent) AS is_new
FROM rules r
"""

_TRAINING_BASKETS = (
    "SELECT 0 AS scope, basket, items FROM formed WHERE purchase_date < '2024-10-01'"
)

RULE_HOLDOUT_CHECK = f"""{_build_mining_ctes(_TRAINING_BASKETS)},
test AS (FROM formed WHERE purchase_date >= '2024-10-01'),
seen AS MATERIALIZED (
    SELECT itemset, count(*) FILTER (list_has_all(items, itemset)) AS n
    FROM (SELECT DISTINCT unnest([itemset, antecedent, consequent]) AS itemset FROM rules)
    LEFT JOIN (SELECT items, unnest(items) AS held FROM test) ON held = itemset[1] GROUP BY itemset
)
SELECT antecedent, consequent, confidence AS train_confidence, lift AS train_lift,
       i.n AS test_baskets, i.n / nullif(a.n, 0) AS test_confidence,
       i.n * (SELECT count(*) FROM test) / nullif(a.n * b.n, 0) AS test_lift,
       a.n * b.n > 0 AND i.n * (SELECT count(*) FROM test) >= 3 * a.n * b.n AS holds
FROM rules r JOIN seen i ON i.itemset = r.itemset
JOIN seen a ON a.itemset = antecedent JOIN seen b ON b.itemset = consequent
"""

_OLD_AND_NEW_BASKETS = """
SELECT 'new' AS scope, basket, items FROM formed
UNION ALL
SELECT 'old', row_number() OVER (), list_distinct(list(item))
FROM lines WHERE received_at < '2024-10-01' GROUP BY member_id, purchase_date"""

REFRESH_FREQUENT_ITEMSETS = f"""{_build_mining_ctes(_OLD_AND_NEW_BASKETS)}
SELECT itemset, max(baskets) FILTER (scope = 'old') AS old_baskets,
       max(baskets) FILTER (scope = 'new') AS new_baskets,
       CASE WHEN old_baskets IS NULL THEN 'entered'
            WHEN new_baskets IS NULL THEN 'left' ELSE 'stayed' END AS status
FROM itemsets GROUP BY itemset
"""

PRODUCT_PAIR_STATISTICS = f"""
WITH {WITH_BASKETS},
members AS MATERIALIZED (SELECT basket, unnest(items) AS item FROM formed),
frequent AS (
    SELECT item, CAST(count(*) AS HUGEINT) AS n, (SELECT count(*) FROM formed) AS total
    FROM members GROUP BY item HAVING n >= 5 AND n * 10000 >= 3 * (SELECT count(*) FROM formed)
),
together AS (
    SELECT a.item AS item_a, b.item AS item_b, count(*) AS n
    FROM members a JOIN members b USING (basket) GROUP BY ALL
)
SELECT a.item AS item_a, b.item AS item_b, coalesce(t.n, 0) AS baskets,
       a.n * b.n / a.total AS expected, baskets / expected AS lift,
       a.total * pow(a.total * baskets - a.n * b.n, 2)
           / nullif(a.n * b.n * (a.total - a.n) * (a.total - b.n), 0) AS chi_square
FROM frequent a JOIN frequent b ON a.item < b.item
LEFT JOIN together t ON t.item_a = a.item AND t.item_b = b.item
"""

NEXT_VISIT_RULES = f"""
WITH {WITH_BASKETS},
visits AS MATERIALIZED (
    SELECT basket, items, lead(items) OVER (PARTITION BY member_id ORDER BY purchase_date) AS later
    FROM formed QUALIFY later IS NOT NULL
),
firsts AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS a
    FROM (SELECT basket, unnest(items) AS item, count(*) OVER () AS total FROM visits)
),
seconds AS (
    SELECT *, count(*) OVER (PARTITION BY next_item) AS b
    FROM (SELECT basket, unnest(later) AS next_item FROM visits)
)
SELECT item, next_item, count(*) AS transitions, transitions / total AS support,
       transitions / a AS confidence, transitions * total / (a * b) AS lift
FROM firsts JOIN seconds USING (basket) GROUP BY item, next_item, a, b, total
HAVING transitions >= 5 AND transitions * 10000 >= 3 * total AND transitions * total >= 3 * a * b
"""

CO_LIKED_FILM_RULES = f"""
WITH {WITH_FILMS}, {WITH_VALID_RATINGS},
likes AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY catalog_id) AS n, count(DISTINCT user_id) OVER () AS total
    FROM (SELECT DISTINCT user_id, catalog_id, title
          FROM usable JOIN id_map USING (item_id) WHERE rating >= 4)
)
SELECT a.catalog_id, b.catalog_id AS other_id, b.title AS other_title, count(*) AS users,
       users / a.n AS confidence, users * a.total / (a.n * b.n) AS lift
FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.catalog_id <> b.catalog_id
GROUP BY a.catalog_id, b.catalog_id, b.title, a.n, b.n, a.total
HAVING users >= 5 AND users * a.total >= 3 * a.n * b.n
"""

RULE_SIGNIFICANCE = f"""{_WITH_MINED_RULES},
overlaps_from AS (
    SELECT antecedent, consequent, r.baskets, len(r.itemset) AS k, r.total AS n, left_count AS a,
           s.baskets AS b, unnest(range(r.baskets, least(left_count, s.baskets) + 1)) AS x
    FROM rules r JOIN itemsets s ON s.itemset = consequent
),
chances AS (
    SELECT *, lgamma(a + 1) + lgamma(b + 1) + lgamma(n - a + 1) + lgamma(n - b + 1) - lgamma(n + 1)
        - lgamma(x + 1) - lgamma(a - x + 1) - lgamma(b - x + 1) - lgamma(n - a - b + x + 1) AS log_p
    FROM overlaps_from
),
tested AS (
    SELECT antecedent, consequent, baskets, k, (SELECT count(*) FROM codes) AS d,
           (peak + ln(sum(exp(log_p - peak)))) / ln(10) AS log10_p
    FROM (SELECT *, max(log_p) OVER (PARTITION BY antecedent, consequent) AS peak FROM chances)
    GROUP BY antecedent, consequent, baskets, k, peak
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY log10_p) AS place,
           (lgamma(d + 1) - lgamma(k + 1) - lgamma(d - k + 1)) / ln(10) + log10(2 ** k - 2) AS tests
    FROM tested
)
SELECT antecedent, consequent, baskets, log10_p,
       least(min(log10_p + tests - log10(place)) OVER (PARTITION BY k ORDER BY place DESC), 0)
           AS log10_q, log10_q <= log10(0.05) AS significant
FROM ranked
"""

TUNE_RULE_THRESHOLDS = f"""{_WITH_MINED_RULES},
choices AS MATERIALIZED (
    SELECT row_number() OVER () AS choice, *
    FROM unnest([0.0003, 0.001, 0.003]) s(s), unnest([0, 0.05, 0.5]) c(c), unnest([1.5, 3]) l(l)
),
chosen AS MATERIALIZED (
    SELECT choice, antecedent, consequent
    FROM led r JOIN itemsets b ON b.itemset = consequent JOIN choices
        ON r.baskets >= s * r.total AND r.baskets >= c * left_count
        AND r.baskets * r.total >= l * (left_count * b.baskets)
),
offers AS MATERIALIZED (
    SELECT choice, antecedent, list_distinct(flatten(list(consequent))) AS offered
    FROM chosen GROUP BY ALL
),
covered AS (
    SELECT DISTINCT choice, basket
    FROM offers JOIN named ON item = antecedent[1] JOIN scoped USING (basket)
    WHERE list_has_all(items, antecedent) AND NOT list_has_all(items, offered)
)
SELECT s::DOUBLE AS min_support, c::DOUBLE AS min_confidence, l::DOUBLE AS min_lift,
       (SELECT count(*) FROM itemsets WHERE baskets >= s * total) AS itemsets,
       (SELECT count(*) FROM chosen WHERE choice = o.choice) AS rules,
       (SELECT count(DISTINCT item) FROM (SELECT choice, unnest(offered) AS item FROM offers)
        WHERE choice = o.choice) AS products,
       (SELECT count(*) FROM covered WHERE choice = o.choice) AS covered_baskets
FROM choices o
"""
