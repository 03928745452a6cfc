"""Reference DuckDB SQL for the columns that can be expressed in SQL. Tests compare query results against it."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_DOCS_SQL = """SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents"""
_WORD_POSITIONS_SQL = """SELECT n, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM docs"""
_FORWARD_WINDOW_SQL = "PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND"

# DuckDB has no CRC-32, so the `folds` table supplies the `held_out` flag for each `doc_id`.
ADD_ONE_SCORES_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, held_out, list_append({_WORDS_EXPR}, ' ') AS tokens
    FROM ({_LOWERCASE_DOCS_SQL}) JOIN folds USING (doc_id)
), occurrences AS (
    SELECT n, doc_id, held_out, unnest(tokens) AS token FROM docs
), counts AS (
    SELECT token, count(*) AS c FROM occurrences WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM occurrences LEFT JOIN counts USING (token)
GROUP BY n, doc_id, held_out
"""

TEXT_COUNTS_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS text, {_WORDS_EXPR} AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT n, place, string_agg(word, ' ') OVER ({_FORWARD_WINDOW_SQL} 7 FOLLOWING) AS content
    FROM ({_WORD_POSITIONS_SQL})
    QUALIFY place <= n_words - 7
), covered AS (
    SELECT n, unnest(range(place, place + 8)) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY n, content) > 1)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM docs LEFT JOIN (SELECT n, count(DISTINCT place) AS repeated FROM covered GROUP BY n) USING (n)
"""

JACCARD_COMPONENTS_SQL = f"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, {_WORDS_EXPR} AS words FROM ({_LOWERCASE_DOCS_SQL})
), shingles AS (
    SELECT DISTINCT n, string_agg(word, ' ') OVER ({_FORWARD_WINDOW_SQL} 4 FOLLOWING) AS shingle
    FROM ({_WORD_POSITIONS_SQL})
    QUALIFY place <= greatest(n_words - 4, 1)
), postings AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY n) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.n, b.n AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.n <> b.n
    GROUP BY a.n, b.n, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(n, doc_id) AS (
    SELECT n, doc_id FROM docs UNION SELECT other, doc_id FROM reached JOIN links USING (n)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM docs
JOIN (SELECT n, min(doc_id) AS component_id FROM reached GROUP BY n) USING (n)
LEFT JOIN (SELECT DISTINCT n, size FROM postings) USING (n)
LEFT JOIN (SELECT n, count(*) AS n_links FROM links GROUP BY n) USING (n)
"""
