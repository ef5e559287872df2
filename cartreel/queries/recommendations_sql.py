"""DuckDB SQL for the recommenders. Queries that need latent factors read the ``model`` table."""

from cartreel.queries.baskets_sql import WITH_BASKETS
from cartreel.queries.catalog_sql import (
    WEIGHTED_RATING_CHART,
    WITH_FILMS,
    WITH_RESOLVED,
    WITH_VALID_RATINGS,
)
from cartreel.queries.ratings_sql import (
    BIAS_ESTIMATE,
    JOIN_BIASES,
    JOIN_MODEL,
    MODEL_ESTIMATE,
    MODEL_SCORE,
    with_biases,
)
from cartreel.queries.text_sql import WITH_FAMILIES, WITH_NEIGHBORS

WITH_CANDIDATES = f"""{WITH_NEIGHBORS}, {WITH_RESOLVED},
pools AS MATERIALIZED (
    SELECT request_id, rank AS text_rank, user_id, r.catalog_id AS seed_id, f.catalog_id, item_id,
           f.title, vote_count, vote_average, year, score
    FROM resolved r JOIN neighbors n ON n.catalog_id = r.catalog_id
    JOIN linked f ON f.catalog_id = neighbor_id
    JOIN id_map m ON m.catalog_id = neighbor_id AND is_primary
    WHERE rank <= 25
),
answers AS (
    SELECT request_id, text_rank AS rank, seed_id, catalog_id, title, score
    FROM pools WHERE text_rank <= 10
)"""

_WITH_FILM_RATINGS = f"""{WITH_NEIGHBORS}, {WITH_VALID_RATINGS},
film_ratings AS (
    SELECT user_id, catalog_id, rating, rated_at FROM usable JOIN id_map USING (item_id)
)"""


def _with_history_recommendations(condition: str) -> str:
    return f"""{_WITH_FILM_RATINGS},
history AS (
    SELECT user_id, catalog_id, max(rating) >= 4 AS liked
    FROM film_ratings WHERE {condition} GROUP BY ALL
),
received AS (
    SELECT user_id, neighbor_id AS catalog_id, sum(score) AS score, count(*) AS n_sources
    FROM history JOIN neighbors USING (catalog_id)
    WHERE liked AND score > 0 GROUP BY user_id, neighbor_id
),
lists AS (
    SELECT user_id,
           CAST(row_number() OVER (
               PARTITION BY user_id ORDER BY round(score, 9) DESC, row_no) AS INT) AS rank,
           catalog_id, score, n_sources
    FROM received ANTI JOIN history USING (user_id, catalog_id) JOIN linked USING (catalog_id)
    QUALIFY rank <= 10
)"""


def _rerank_sql(estimate_expr: str, joins: str) -> str:
    return f"""
SELECT request_id,
       CAST(row_number() OVER (
           PARTITION BY request_id ORDER BY round(est, 9) DESC, text_rank) AS INT) AS rank,
       user_id, catalog_id, title, vote_count, vote_average, year, est
FROM (SELECT pools.*, {estimate_expr} AS est FROM pools {joins}) QUALIFY rank <= 10
"""


SIMILAR_TITLES_JOB = f"WITH {WITH_CANDIDATES} FROM answers"

HYBRID_CANDIDATES = f"WITH {WITH_CANDIDATES} SELECT * EXCLUDE (seed_id) FROM pools"

HYBRID_BIAS_RECOMMENDATIONS = f"""
WITH {WITH_CANDIDATES}, {with_biases()} {_rerank_sql(BIAS_ESTIMATE, JOIN_BIASES)}
"""

HYBRID_LISTS_FROM_MODEL = (
    f"WITH {WITH_CANDIDATES} {_rerank_sql(MODEL_ESTIMATE, JOIN_MODEL)}"
)

VARIED_SIMILAR_TITLES = f"""
WITH RECURSIVE {WITH_CANDIDATES}, {WITH_FAMILIES},
varied AS (
    SELECT n.catalog_id AS seed_id, rank AS text_rank, neighbor_id, score
    FROM all_neighbors n JOIN families own USING (catalog_id)
    JOIN families other ON other.catalog_id = neighbor_id WHERE other.family_id <> own.family_id
    QUALIFY row_number() OVER (PARTITION BY n.catalog_id, other.family_id ORDER BY rank) = 1
)
SELECT request_id,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY text_rank) AS INT) AS rank,
       seed_id, f.catalog_id, f.title, score
FROM resolved r JOIN varied ON seed_id = r.catalog_id JOIN linked f ON f.catalog_id = neighbor_id
QUALIFY rank <= 10
"""

EXPLAIN_SIMILAR_TITLES = f"""
WITH {WITH_CANDIDATES},
parts AS (
    SELECT seed_id, p.catalog_id, a.term, a.weight * b.weight AS contribution
    FROM (SELECT DISTINCT seed_id, catalog_id FROM answers WHERE seed_id <> catalog_id) p
    JOIN vectors a ON a.catalog_id = seed_id
    JOIN vectors b ON b.catalog_id = p.catalog_id AND b.term = a.term
)
SELECT seed_id, catalog_id,
       CAST(row_number() OVER (PARTITION BY seed_id, catalog_id
           ORDER BY round(contribution, 9) DESC, term) AS INT) AS rank,
       term, contribution,
       contribution / sum(contribution) OVER (PARTITION BY seed_id, catalog_id) AS share
FROM parts QUALIFY rank <= 3
"""

RECOMMENDATION_EXPOSURE = f"""
WITH {WITH_CANDIDATES}
SELECT f.catalog_id,
       (SELECT count(*) FROM resolved r WHERE r.catalog_id = f.catalog_id) AS requested,
       count(rank) AS recommended, count(*) FILTER (score = 0) AS as_filler, min(rank) AS best_rank,
       count(rank) / (SELECT greatest(count(*), 1) FROM answers) AS share
FROM linked f LEFT JOIN answers a ON a.catalog_id = f.catalog_id GROUP BY f.catalog_id
"""

HISTORY_RECOMMENDATIONS = f"WITH {_with_history_recommendations('true')} FROM lists"

_WITH_TRAINING_RECOMMENDATIONS = _with_history_recommendations(
    "rated_at < '2024-10-01'"
)

HISTORY_RANKING_QUALITY = f"""
WITH {_WITH_TRAINING_RECOMMENDATIONS},
relevant AS (
    SELECT DISTINCT user_id, catalog_id
    FROM film_ratings ANTI JOIN history USING (user_id, catalog_id)
    WHERE rated_at >= '2024-10-01' AND rating >= 4
),
per_user AS (
    SELECT user_id, k, count(*) AS wanted, count(*) FILTER (rank <= k) AS found,
           coalesce(sum(1 / log2(rank + 1)) FILTER (rank <= k), 0) AS gain
    FROM (SELECT *, unnest(range(1, 11)) AS k
          FROM relevant LEFT JOIN lists USING (user_id, catalog_id))
    GROUP BY user_id, k
)
SELECT CAST(k AS INT) AS k, count(user_id) AS users,
       CAST(coalesce(sum(found), 0) AS BIGINT) AS hits,
       avg(found / k) AS "precision", avg(found / wanted) AS recall,
       avg(gain / list_sum([1 / log2(r + 1) FOR r IN range(1, least(k, wanted) + 1)])) AS ndcg
FROM range(1, 11) AS depths(k) LEFT JOIN per_user USING (k) GROUP BY k
"""

UNRATED_FILM_ESTIMATES = f"""
WITH {_WITH_FILM_RATINGS},
means AS (SELECT catalog_id, avg(rating) AS rating FROM film_ratings GROUP BY catalog_id),
sources AS (
    SELECT n.catalog_id, score, rating
    FROM neighbors n JOIN means ON means.catalog_id = neighbor_id WHERE score > 0
),
borrowed AS (
    SELECT catalog_id, count(score) AS n_sources,
           coalesce(sum(score * rating) / sum(score), (SELECT avg(rating) FROM usable)) AS raw
    FROM linked ANTI JOIN means USING (catalog_id) LEFT JOIN sources USING (catalog_id)
    GROUP BY catalog_id
)
SELECT catalog_id, n_sources, CASE WHEN raw < 1 THEN 1 WHEN raw > 5 THEN 5 ELSE raw END AS est
FROM borrowed
"""

TOP_FILMS_FROM_MODEL = f"""
WITH {WITH_FILMS}, {WITH_VALID_RATINGS},
unrated AS (
    FROM (SELECT DISTINCT user_id FROM usable)
    JOIN (FROM id_map SEMI JOIN usable USING (item_id)) ON is_primary
    ANTI JOIN (FROM usable JOIN id_map USING (item_id)) USING (user_id, catalog_id)
),
scored AS (
    SELECT user_id, catalog_id, {MODEL_SCORE} AS score, {MODEL_ESTIMATE} AS est
    FROM unrated {JOIN_MODEL}
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 11) DESC, catalog_id) AS rank,
       catalog_id, score, est
FROM scored QUALIFY rank <= 10
"""

FALLBACK_LISTS_FROM_MODEL = f"""
WITH hybrid AS MATERIALIZED ({HYBRID_LISTS_FROM_MODEL}),
taste AS MATERIALIZED ({TOP_FILMS_FROM_MODEL}),
chart AS MATERIALIZED ({WEIGHTED_RATING_CHART}), {WITH_FILMS}, {WITH_RESOLVED},
untitled AS (SELECT request_id, user_id FROM resolved WHERE matches = 0),
chosen AS (
    SELECT request_id, rank, catalog_id, 'hybrid' AS source FROM hybrid
    UNION ALL
    SELECT request_id, rank, catalog_id, 'taste' FROM untitled JOIN taste USING (user_id)
    UNION ALL
    SELECT request_id, rank, catalog_id, 'chart'
    FROM untitled ANTI JOIN taste USING (user_id) JOIN chart ON chart.rank <= 10
)
SELECT request_id, rank, catalog_id, title, source FROM chosen JOIN clean USING (catalog_id)
"""

BEST_SELLER_HIT_RATE = f"""
WITH {WITH_BASKETS},
bought AS (
    SELECT member_id, unnest(items) AS item, purchase_date < '2024-10-01' AS early FROM formed
),
offered AS (
    FROM (SELECT DISTINCT member_id FROM bought WHERE early)
    JOIN (SELECT item, count(*) AS n FROM bought WHERE early GROUP BY item) ON true
    ANTI JOIN (FROM bought WHERE early) USING (member_id, item)
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY n DESC, item) <= 10
)
SELECT count(*) AS offers, count(early) / count(*) AS bought_later
FROM offered LEFT JOIN (SELECT DISTINCT * FROM bought WHERE NOT early) USING (member_id, item)
"""
