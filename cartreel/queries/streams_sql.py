"""Batch queries in DuckDB SQL that reproduce the final results of the streaming jobs."""

from cartreel.queries.baskets_sql import WITH_BASKETS
from cartreel.queries.catalog_sql import WITH_VALID_RATINGS
from cartreel.queries.ratings_sql import WITH_HOLDOUT_ERRORS
from cartreel.queries.recommendations_sql import WITH_CANDIDATES
from cartreel.queries.rules_sql import PAIR_RULES

STREAM_WEEKLY_TOP_PRODUCTS = f"""
WITH {WITH_BASKETS},
weekly AS (
    SELECT CAST(date_trunc('week', purchase_date) AS DATE) AS week_start, item, count(*) AS n
    FROM dated WHERE purchase_date IS NOT NULL AND item IS NOT NULL GROUP BY ALL
)
SELECT week_start,
       CAST(row_number() OVER (PARTITION BY week_start ORDER BY n DESC, item) AS INT) AS rank,
       item, n AS purchase_rows
FROM weekly QUALIFY rank <= 10
"""

STREAM_PAIR_RULES = PAIR_RULES

STREAM_LATEST_RATINGS = f"""
WITH {WITH_VALID_RATINGS} FROM usable
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
"""

STREAM_RATING_ERRORS = f"""
WITH {WITH_HOLDOUT_ERRORS}
SELECT CAST(rated_at AS DATE) AS rating_date, count(*) AS n_ratings,
       count(*) FILTER (new_user OR new_item) AS n_unknown, avg(error) AS mean_error,
       avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM errors GROUP BY rating_date
"""

STREAM_SIMILAR_TITLES = f"""
WITH {WITH_CANDIDATES}
SELECT request_id, r.catalog_id AS seed_id,
       coalesce(list(a.catalog_id ORDER BY rank) FILTER (rank IS NOT NULL), []) AS catalog_ids,
       coalesce(list(a.title ORDER BY rank) FILTER (rank IS NOT NULL), []) AS titles
FROM resolved r LEFT JOIN answers a USING (request_id) GROUP BY request_id, r.catalog_id
"""
