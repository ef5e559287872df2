"""DuckDB SQL for the rating model queries.

Latent factors cannot be trained in SQL, so the ``*_FROM_MODEL`` statements read them from a
``model`` table that holds the rows of a trained model.
"""

from cartreel.queries.catalog_sql import WITH_VALID_RATINGS

BIAS_ESTIMATE = """least(5, greatest(1,
    (FROM overall) + coalesce(user_biases.bias, 0) + coalesce(item_biases.bias, 0)))"""
JOIN_BIASES = (
    "LEFT JOIN user_biases USING (user_id) LEFT JOIN item_biases USING (item_id)"
)

MODEL_SCORE = """(SELECT max(mean) FROM model) + coalesce(u.bias, 0) + coalesce(i.bias, 0)
    + coalesce(list_dot_product(u.factors, i.factors), 0)"""
MODEL_ESTIMATE = f"least(5, greatest(1, {MODEL_SCORE}))"
JOIN_MODEL = """LEFT JOIN (FROM model WHERE kind = 'user') u ON u.id = user_id
    LEFT JOIN (FROM model WHERE kind = 'item') i ON i.id = item_id"""


def with_biases(condition: str = "true", passes: int = 1) -> str:
    """Build the ``overall``, ``user_biases`` and ``item_biases`` CTEs from valid ratings.

    Only ratings that match ``condition`` are used for training.
    """
    iteration_ctes = "".join(f"""
items_{step} AS MATERIALIZED (
    SELECT item_id, count(*) AS n, sum(rating - (FROM overall) - u.bias) / (25 + count(*)) AS bias
    FROM training JOIN users_{step - 1} u USING (user_id) GROUP BY item_id
),
users_{step} AS MATERIALIZED (
    SELECT user_id, count(*) AS n, sum(rating - (FROM overall) - i.bias) / (10 + count(*)) AS bias
    FROM training JOIN items_{step} i USING (item_id) GROUP BY user_id
),""" for step in range(1, passes + 1))
    return f"""{WITH_VALID_RATINGS},
training AS MATERIALIZED (FROM usable WHERE {condition}),
overall AS MATERIALIZED (SELECT avg(rating) FROM training),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM training), {iteration_ctes}
user_biases AS (FROM users_{passes}),
item_biases AS (FROM items_{passes})"""


_BIAS_ROWS = """(
    SELECT 'user' AS kind, user_id AS id, n AS n_ratings, bias FROM user_biases
    UNION ALL SELECT 'item', item_id, n, bias FROM item_biases)"""

WITH_HOLDOUT_ERRORS = f"""{with_biases("rated_at < '2024-10-01'")},
errors AS (
    SELECT rated_at, {BIAS_ESTIMATE} - rating AS error,
           user_biases.n IS NULL AS new_user, item_biases.n IS NULL AS new_item
    FROM usable {JOIN_BIASES} WHERE rated_at >= '2024-10-01' AND EXISTS (FROM training)
)"""

RATING_BIASES = f"""
WITH {with_biases()} SELECT kind, id, n_ratings, (FROM overall) AS mean, bias FROM {_BIAS_ROWS}
"""

REFINED_RATING_BIASES = f"WITH {with_biases(passes=10)} FROM {_BIAS_ROWS}"

HOLDOUT_RATING_ERRORS = f"""
WITH {WITH_HOLDOUT_ERRORS}
SELECT segment, count(*) AS n_test, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM (SELECT error, unnest(['all', CASE WHEN new_user AND new_item THEN 'both_new'
                                        WHEN new_user THEN 'new_user'
                                        WHEN new_item THEN 'new_item'
                                        ELSE 'both_known' END]) AS segment FROM errors)
GROUP BY segment
"""

TRAINING_ERRORS_FROM_MODEL = f"""
WITH {with_biases()}
SELECT sqrt(avg(pow({MODEL_ESTIMATE} - rating, 2))) AS rmse,
       sqrt(avg(pow({BIAS_ESTIMATE} - rating, 2))) AS bias_rmse
FROM usable {JOIN_BIASES} {JOIN_MODEL}
"""

ESTIMATES_FROM_MODEL = f"""
SELECT user_id, item_id, u.id IS NOT NULL AS known_user, i.id IS NOT NULL AS known_item,
       {MODEL_ESTIMATE} AS est
FROM score_pairs {JOIN_MODEL}
"""
