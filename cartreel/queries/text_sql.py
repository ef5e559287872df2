"""The TF-IDF text model in DuckDB SQL, using brute-force all-pairs similarity."""

from cartreel.queries.catalog_sql import WITH_EDITED, WITH_FILMS


def _counts(films_table: str) -> str:
    """Build the term-count query, special-casing two letters that DuckDB lowercases differently."""
    lowercased = r"""lower(regexp_replace(replace(description, 'İ', 'i' || chr(775)),
                                      '([\p{Lu}\p{Ll}])Σ([^\p{Lu}\p{Ll}]|$)', '\1ς\2', 'g'))"""
    return rf"""
    WITH split AS (
        SELECT catalog_id, regexp_extract_all({lowercased}, '[\pL\pN_]{{2,}}') AS words FROM {films_table}
    ),
    kept AS (
        SELECT catalog_id, word, lead(word) OVER (PARTITION BY catalog_id ORDER BY place) AS later
        FROM (SELECT catalog_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM split) ANTI JOIN stop_words USING (word)
    )
    SELECT catalog_id, term, count(*) AS occurrences
    FROM (SELECT catalog_id, unnest([word, word || ' ' || later]) AS term FROM kept)
    WHERE term IS NOT NULL GROUP BY catalog_id, term"""


def _vectors(counts_table: str, films_table: str) -> str:
    n_docs = f"(SELECT count(*) FROM {films_table})"
    return f"""
    SELECT catalog_id, term, doc_freq,
           raw / sqrt(sum(raw * raw) OVER (PARTITION BY catalog_id)) AS weight
    FROM (SELECT *, occurrences * (ln(({n_docs} + 1) / (doc_freq + 1)) + 1) AS raw
          FROM {counts_table} JOIN vocabulary USING (term))"""


def _build_tfidf_ctes(films_table: str) -> str:
    return f"""
counts AS MATERIALIZED ({_counts(films_table)}),
vocabulary AS MATERIALIZED (SELECT term, count(*) AS doc_freq FROM counts GROUP BY term),
vectors AS MATERIALIZED ({_vectors("counts", films_table)})"""


_WITH_VECTORS = f"{WITH_FILMS}, {_build_tfidf_ctes('linked')}"

_SCORES_CTE = """
scores AS (
    SELECT a.catalog_id, b.catalog_id AS neighbor_id, sum(a.weight * b.weight) AS score
    FROM vectors a JOIN vectors b USING (term) GROUP BY ALL
)"""

_WITH_SCORES = f"{_WITH_VECTORS}, {_SCORES_CTE}"


def _build_neighbor_ctes(films_table: str) -> str:
    return f"""
all_neighbors AS NOT MATERIALIZED (
    SELECT a.catalog_id,
           CAST(row_number() OVER (PARTITION BY a.catalog_id ORDER BY
               round(coalesce(s.score, 0), 9) DESC, b.row_no, b.catalog_id) - 1 AS INT) AS rank,
           b.catalog_id AS neighbor_id, coalesce(s.score, 0) AS score
    FROM {films_table} a JOIN {films_table} b ON true
    LEFT JOIN scores s ON s.catalog_id = a.catalog_id AND s.neighbor_id = b.catalog_id
),
neighbors AS MATERIALIZED (FROM all_neighbors WHERE rank BETWEEN 1 AND 30)"""


WITH_NEIGHBORS = f"{_WITH_SCORES}, {_build_neighbor_ctes('linked')}"

TERM_COUNTS = f"WITH {_WITH_VECTORS} FROM counts"

TFIDF_VECTORS = f"WITH {_WITH_VECTORS} FROM vectors"

TFIDF_SHAPE = f"""
WITH {_WITH_VECTORS}
SELECT (SELECT count(*) FROM linked) AS films,
       (SELECT count(*) FROM linked) - count(DISTINCT catalog_id) AS empty_films,
       count(DISTINCT term) AS terms, count(DISTINCT term) FILTER (term LIKE '% %') AS word_pairs,
       count(*) AS entries
FROM counts
"""

_WITH_UPDATED_CATALOG = f"""{WITH_FILMS}, {WITH_EDITED},
revised AS MATERIALIZED (
    SELECT catalog_id, row_no, coalesce(e.overview || coalesce(e.tagline, ''), '') AS description
    FROM edited e SEMI JOIN links USING (catalog_id) LEFT JOIN clean USING (catalog_id)
), {_build_tfidf_ctes("revised")}"""

REFRESH_TEXT_INDEX = f"WITH {_WITH_UPDATED_CATALOG} FROM vectors"

CATALOG_UPDATE_JOB = f"""
SELECT catalog_id, neighbor_id, o.rank AS old_rank, o.score AS old_score,
       n.rank AS new_rank, n.score AS new_score,
       CASE WHEN o.rank IS NULL THEN 'entered' WHEN n.rank IS NULL THEN 'left'
            WHEN o.rank <> n.rank THEN 'moved' ELSE 'stayed' END AS status
FROM (WITH {WITH_NEIGHBORS} FROM neighbors) o
FULL JOIN (WITH {_WITH_UPDATED_CATALOG}, {_SCORES_CTE}, {_build_neighbor_ctes("revised")} FROM neighbors) n
    USING (catalog_id, neighbor_id)
"""

TUNE_TEXT_VOCABULARY = f"""
WITH {_WITH_VECTORS},
floors AS (SELECT unnest([0, 2, 5]) AS least),
pruned AS MATERIALIZED (
    SELECT least, catalog_id, term,
           weight / sqrt(sum(weight * weight) OVER (PARTITION BY least, catalog_id)) AS weight
    FROM vectors JOIN floors ON doc_freq >= least
),
listed AS MATERIALIZED (
    SELECT least, s.catalog_id, neighbor_id
    FROM (SELECT least, a.catalog_id, b.catalog_id AS neighbor_id, sum(a.weight * b.weight) AS score
          FROM pruned a JOIN pruned b USING (least, term)
          WHERE a.catalog_id <> b.catalog_id GROUP BY ALL) s
    JOIN linked ON linked.catalog_id = neighbor_id
    QUALIFY row_number() OVER (
        PARTITION BY least, s.catalog_id ORDER BY round(score, 9) DESC, row_no) <= 10
),
sizes AS (
    SELECT least, count(DISTINCT term) AS terms, count(term) AS entries,
           (SELECT count(*) FROM linked) - count(DISTINCT catalog_id) AS empty_films
    FROM floors LEFT JOIN pruned USING (least) GROUP BY least
)
SELECT s.least AS min_doc_freq, terms, entries, empty_films, count(l.least) AS neighbors,
       count(w.least) AS retained, count(*) FILTER (list_has_any(a.genres, b.genres)) AS sharing
FROM sizes s LEFT JOIN listed l ON l.least = s.least
LEFT JOIN (FROM listed WHERE least = 0) w
    ON w.catalog_id = l.catalog_id AND w.neighbor_id = l.neighbor_id
LEFT JOIN clean a ON a.catalog_id = l.catalog_id LEFT JOIN clean b ON b.catalog_id = l.neighbor_id
GROUP BY ALL
"""

POSITIVE_SCORES = f"WITH {_WITH_SCORES} FROM scores WHERE catalog_id <> neighbor_id"

SIMILAR_FILM_PAIRS = f"""
WITH {_WITH_SCORES}
SELECT catalog_id AS left_id, neighbor_id AS right_id, score
FROM scores WHERE catalog_id < neighbor_id AND round(score, 9) >= 0.2
"""

WITH_FAMILIES = """
edges AS MATERIALIZED (FROM scores WHERE round(score, 9) >= 0.2),
reach AS (
    SELECT catalog_id, catalog_id AS reached FROM linked
    UNION
    SELECT reach.catalog_id, neighbor_id FROM reach JOIN edges ON edges.catalog_id = reached
),
families AS (
    SELECT catalog_id, min(reached) AS family_id, count(*) AS family_size FROM reach GROUP BY ALL
)"""

FILM_FAMILIES = f"WITH RECURSIVE {_WITH_SCORES}, {WITH_FAMILIES} FROM families"

FILM_NEIGHBORS = f"WITH {WITH_NEIGHBORS} FROM neighbors"

RESUME_NEIGHBOR_BUILD = f"""
WITH {WITH_NEIGHBORS}
SELECT catalog_id,
       coalesce(list(neighbor_id ORDER BY rank) FILTER (rank IS NOT NULL), []) AS neighbor_ids,
       coalesce(list(score ORDER BY rank) FILTER (rank IS NOT NULL), []) AS scores
FROM linked LEFT JOIN neighbors USING (catalog_id) GROUP BY catalog_id
"""

UNLINKED_FILM_NEIGHBORS = f"""
WITH {_WITH_VECTORS},
outside AS (FROM clean ANTI JOIN linked USING (catalog_id)),
outside_counts AS ({_counts("outside")}),
scores AS (
    SELECT a.catalog_id, b.catalog_id AS neighbor_id, sum(a.weight * b.weight) AS score
    FROM ({_vectors("outside_counts", "linked")}) a JOIN vectors b USING (term) GROUP BY ALL
)
SELECT s.catalog_id,
       CAST(row_number() OVER (
           PARTITION BY s.catalog_id ORDER BY round(score, 9) DESC, row_no) AS INT) AS rank,
       neighbor_id, score
FROM scores s JOIN linked ON linked.catalog_id = neighbor_id QUALIFY rank <= 10
"""

NEIGHBOR_GENRE_AGREEMENT = f"""
WITH {WITH_NEIGHBORS},
compared AS (
    SELECT rank, score, len(list_intersect(a.genres, b.genres)) AS common,
           len(list_distinct(a.genres || b.genres)) AS either
    FROM neighbors n JOIN clean a USING (catalog_id) JOIN clean b ON b.catalog_id = neighbor_id
    WHERE score > 0 AND neighbor_id <> n.catalog_id AND len(a.genres) > 0 AND len(b.genres) > 0
)
SELECT rank, count(*) AS pairs, count(*) FILTER (common > 0) AS sharing,
       avg(common / either) AS mean_overlap, avg(score) AS mean_score
FROM compared GROUP BY rank
"""
