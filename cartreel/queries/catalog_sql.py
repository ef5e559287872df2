"""DuckDB SQL for the film catalog queries. ``WITH_*`` constants are shared CTEs."""

CATALOG_ID = (
    r"try_cast(regexp_extract(catalog_id, '^ *([+-]?[0-9]+)(\.0)? *$', 1) AS BIGINT)"
)
_NAME_PATTERN = """(''[^'']*''|"[^"]*")"""
_ENTRY_PATTERN = rf"\{{''id'': \d+, ''name'': {_NAME_PATTERN}\}}"

WITH_VALID_RATINGS = """
usable AS (FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating))"""

WITH_FILMS = rf"""
identified AS (SELECT * REPLACE ({CATALOG_ID} AS catalog_id) FROM film_metadata),
links AS (SELECT item_id, {CATALOG_ID} AS catalog_id FROM film_links),
clean AS MATERIALIZED (
    SELECT catalog_id, row_no, title, overview, tagline,
           coalesce(overview || coalesce(tagline, ''), '') AS description,
           CASE WHEN regexp_full_match(genres, '\[{_ENTRY_PATTERN}(, {_ENTRY_PATTERN})*\]')
                THEN [name[2:-2] FOR name IN regexp_extract_all(genres, '{_ENTRY_PATTERN}', 1)]
                ELSE [] END AS genres,
           CASE WHEN regexp_full_match(release_date, ' *\d{{4}}(-\d\d?){{0,2}} *')
                THEN CAST(nullif(year(try_strptime(
                    trim(release_date), ['%Y-%m-%d', '%Y-%m', '%Y'])), 0) AS INT) END AS year,
           CASE WHEN isfinite(vote_count) THEN vote_count END AS vote_count,
           CASE WHEN isfinite(vote_average) THEN vote_average END AS vote_average,
           count(*) OVER (PARTITION BY catalog_id) AS copies
    FROM identified WHERE catalog_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY catalog_id ORDER BY row_no) = 1
),
linked AS MATERIALIZED (FROM clean SEMI JOIN links USING (catalog_id)),
id_map AS (
    SELECT item_id, catalog_id, title,
           item_id = min(item_id) OVER (PARTITION BY catalog_id) AS is_primary
    FROM links JOIN clean USING (catalog_id)
)"""

WITH_RESOLVED = """
resolved AS MATERIALIZED (
    SELECT request_id, user_id, title, count(catalog_id) AS matches,
           arg_min(catalog_id, row_no) AS catalog_id
    FROM (SELECT DISTINCT request_id, user_id, title FROM title_requests)
    LEFT JOIN linked USING (title) GROUP BY request_id, user_id, title
)"""

WITH_EDITED = f"""
winners AS (
    FROM (SELECT * REPLACE ({CATALOG_ID} AS catalog_id) FROM film_edits)
    WHERE catalog_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY catalog_id ORDER BY edited_at DESC, edit_id DESC) = 1
),
edited AS (
    SELECT catalog_id, title, overview, tagline, edit_id FROM winners WHERE NOT removed
    UNION ALL
    SELECT catalog_id, title, overview, tagline, NULL
    FROM clean ANTI JOIN winners USING (catalog_id)
)"""

_VOTE_AGGREGATES = """
    round(quantile_cont(trunc(vote_count), 0.95) FILTER (isfinite(vote_count)), 6) AS min_votes,
    avg(trunc(vote_average)) FILTER (isfinite(vote_average)) AS mean_vote"""
_WEIGHTED_RATING = (
    "(vote_count * vote_average + min_votes * mean_vote) / (vote_count + min_votes)"
)
_CHART_FILTER = (
    "vote_average IS NOT NULL AND vote_count > 0 AND vote_count >= min_votes"
)

CLEAN_CATALOG = f"""
WITH {WITH_FILMS}
SELECT catalog_id, row_no, title, year, vote_count, vote_average, copies FROM clean
"""

FILM_GENRES = f"WITH {WITH_FILMS} SELECT catalog_id, genres FROM clean"

LINKED_IDS = f"WITH {WITH_FILMS} FROM links WHERE catalog_id IS NOT NULL"

LINKED_CATALOG = (
    f"WITH {WITH_FILMS} SELECT catalog_id, row_no, title, description FROM linked"
)

FILM_ID_MAP = f"WITH {WITH_FILMS} FROM id_map"

RESOLVE_TITLES = (
    f"WITH {WITH_FILMS}, {WITH_RESOLVED} SELECT * EXCLUDE (user_id) FROM resolved"
)

_NORMALIZED_TITLE = r"regexp_replace(lower(title), '[\s\pZ]+', '', 'g') AS plain"

# DuckDB computes edit distance on bytes, so first map each character in a title pair to one byte.
_AS_BYTES = """list_reduce(
    [chr(1 + list_position(alphabet, c) % 127) FOR c IN string_split({}, '')],
    lambda a, b: a || b)"""

SUGGEST_TITLES = f"""
WITH {WITH_FILMS}, {WITH_RESOLVED},
compared AS (
    SELECT request_id, r.title, f.catalog_id, f.title AS suggested_title, row_no,
           list_distinct(string_split(r.plain || f.plain, '')) AS alphabet,
           r.plain AS typed, f.plain AS known
    FROM (SELECT *, {_NORMALIZED_TITLE} FROM resolved WHERE matches = 0) r
    JOIN (SELECT *, {_NORMALIZED_TITLE} FROM linked) f ON abs(len(r.plain) - len(f.plain)) <= 1
    WHERE r.plain <> '' AND f.plain <> ''
)
SELECT request_id, title, catalog_id, suggested_title,
       damerau_levenshtein({_AS_BYTES.format("typed")}, {_AS_BYTES.format("known")})::INT AS edits
FROM compared WHERE edits <= 1
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY edits, row_no) = 1
"""

MERGE_FILM_EDITS = f"WITH {WITH_FILMS}, {WITH_EDITED} FROM edited"

RATING_LINK_AUDIT = f"""
WITH {WITH_FILMS}, {WITH_VALID_RATINGS}
SELECT usable.item_id, links.catalog_id,
       CASE WHEN links.item_id IS NULL THEN 'no_link'
            WHEN links.catalog_id IS NULL THEN 'bad_link'
            WHEN clean.catalog_id IS NULL THEN 'no_film' ELSE 'ok' END AS status,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM usable LEFT JOIN links ON links.item_id = usable.item_id
LEFT JOIN clean ON clean.catalog_id = links.catalog_id GROUP BY ALL
"""

VOTE_STATISTICS = f"""
SELECT {_VOTE_AGGREGATES}, avg(vote_average) FILTER (isfinite(vote_average)) AS plain_mean_vote
FROM film_metadata
"""

WEIGHTED_RATING_CHART = f"""
WITH {WITH_FILMS}
SELECT catalog_id, row_number() OVER (ORDER BY round({_WEIGHTED_RATING}, 9) DESC, row_no) AS rank,
       title, year, vote_count, vote_average, {_WEIGHTED_RATING} AS weighted_rating
FROM clean JOIN ({VOTE_STATISTICS}) ON {_CHART_FILTER}
"""

GENRE_CHARTS = f"""
WITH {WITH_FILMS},
members AS (SELECT *, unnest(list_distinct(genres)) AS genre FROM clean),
per_genre AS (SELECT genre, {_VOTE_AGGREGATES} FROM members GROUP BY genre)
SELECT genre,
       CAST(row_number() OVER (
           PARTITION BY genre ORDER BY round({_WEIGHTED_RATING}, 9) DESC, row_no) AS INT) AS rank,
       catalog_id, title, {_WEIGHTED_RATING} AS weighted_rating
FROM members JOIN per_genre USING (genre) WHERE {_CHART_FILTER} QUALIFY rank <= 10
"""
