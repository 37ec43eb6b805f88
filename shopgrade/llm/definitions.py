"""Brute-force DuckDB SQL reference implementations of selected queries.

Used only by tests to verify query results, not by any job.
"""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS w
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.w, v.w)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 20 = 0 AND q.vec_id != v.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 20
"""

DUPLICATE_DOCUMENTS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM (SELECT doc_id, {_WORDS} AS w FROM documents)
    WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY 1
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (s)
    GROUP BY 1, 2
), links AS (
    SELECT a, b
    FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)
), reachable AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY 1, 2
"""

DOCUMENT_PERPLEXITY_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(w) AS w, generate_subscripts(w, 1) AS place
    FROM (SELECT doc_id, {_WORDS} AS w FROM documents)
), trigrams AS (
    SELECT *, lag(w, 1) OVER text AS v, lag(w, 2) OVER text AS u
    FROM words
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
        count(w) OVER (PARTITION BY w) - count(w) OVER (PARTITION BY w, doc_id) AS c1,
        count(v) OVER (PARTITION BY w, v) - count(v) OVER (PARTITION BY w, v, doc_id) AS c2,
        count(u) OVER (PARTITION BY w, v, u) - count(u) OVER (PARTITION BY w, v, u, doc_id) AS c3
    FROM trigrams
), scored AS (
    SELECT doc_id, least(place, 3) - sign(c1) - sign(c2) - sign(c3) AS backoffs,
        CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER text
             WHEN c2 > 0 THEN c2 / lag(c1) OVER text
             ELSE greatest(c1, 1) / greatest(c0, 1) END AS ratio
    FROM elsewhere
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(ratio) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
    coalesce(sum(log10(ratio * pow(0.4, backoffs))), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents
), windows AS (
    SELECT item_id::VARCHAR AS item, least(len(w), 13) AS size,
        unnest([array_to_string(w[i:i + 12], ' ') FOR i IN range(1, greatest(len(w) - 11, 2))]) AS s
    FROM (SELECT item_id, {_ALPHANUMERIC_WORDS} AS w FROM benchmark)
    WHERE len(w) > 0
), stretches AS (
    SELECT doc_id, size, unnest(range(1, len(w) - size + 2)) AS start,
        unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)]) AS s
    FROM texts JOIN (SELECT DISTINCT size FROM windows) ON size <= len(w)
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + size)) AS place
    FROM stretches JOIN windows USING (size, s)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY 1, 2
"""
