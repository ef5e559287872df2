"""DuckDB equivalents of the results in ``queries`` that can be expressed in SQL."""

_LOWERCASE_TEXT_SQL = """translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

# Covers only the columns of ``document_licenses`` that come from fixed-phrase matching.
LICENSE_MENTIONS = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER reading AS two,
        two || ' ' || lead(word, 2) OVER reading AS three
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), mentions AS (
    SELECT doc_id, place, CASE
        WHEN two = 'cc by' THEN 'cc-by'
        WHEN three = 'general public license' THEN 'gpl'
        WHEN three = 'all rights reserved' THEN 'reserved' END AS label
    FROM places WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN mentions USING (doc_id) GROUP BY doc_id
"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
            unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)
), counts AS MATERIALIZED (
    SELECT lang, phrase, length, count(*) AS f
    FROM (
        SELECT lang, length, unnest(list_transform(range(1, len(words) - length + 2),
            lambda i: array_to_string(words[i : i + length - 1], ' '))) AS phrase
        FROM (SELECT *, unnest([1, 2, 3]) AS length FROM pieces))
    GROUP BY ALL
), cuts AS MATERIALIZED (
    SELECT lang, phrase, a, k, array_to_string(words[:k], ' ') AS head,
        array_to_string(words[k + 1 :], ' ') AS tail
    FROM (
        SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words,
            unnest(range(1, length)) AS k
        FROM counts WHERE f >= 10)
), weakest AS (
    SELECT c.lang, c.phrase, a, h.f AS l, t.f AS r,
        (1000000::HUGEINT * a * a // (h.f::HUGEINT * t.f))::BIGINT AS score
    FROM cuts c
    JOIN counts h ON h.lang = c.lang AND h.phrase = c.head
    JOIN counts t ON t.lang = c.lang AND t.phrase = c.tail
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
), inner_phrases AS (
    SELECT lang, phrase, max(a) AS longer
    FROM (SELECT lang, a, unnest([head, tail]) AS phrase FROM cuts) GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE length = 1 GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang) LEFT JOIN inner_phrases USING (lang, phrase)
WHERE longer IS NULL OR 2 * longer < a
QUALIFY rank <= 2000
"""
