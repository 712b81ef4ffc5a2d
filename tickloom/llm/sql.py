"""Brute-force DuckDB SQL reference implementations of selected corpus queries.

They compare all pairs and are not meant to scale. Tests validate the Spark results against them.
"""

NEAR_DUPLICATE_DOCUMENTS = r"""
WITH RECURSIVE
lowered AS (
    SELECT doc_id,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM lowered),
words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place,
           len(parts) AS n_words
    FROM split),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER in_order, lead(word, 2) OVER in_order) AS shingle
    FROM words
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 85 * (one.n_shingles + other.n_shingles - count(*))),
reached AS (
    SELECT doc_id, doc_id AS partner FROM documents
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON links.doc_id = reached.partner)
SELECT doc_id, n_shingles, min(partner) AS component_id, min(partner) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

URL_VERDICTS = """
WITH
rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'),
           ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'),
           ('block', 'net', '/fr/')),
located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, located.host, located.path, rules.host || rules.path AS rule,
       coalesce(rules.verdict, 'allow') AS verdict
FROM located LEFT JOIN rules
    ON ends_with('.' || located.host, '.' || rules.host) AND starts_with(located.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

NEAR_DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE
usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda value: isfinite(value))) = len(embedding)
      AND len(list_filter(embedding, lambda value: value <> 0)) > 0),
pairs AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS partner,
           list_cosine_similarity(one.vector, other.vector) AS cosine
    FROM usable AS one JOIN usable AS other
        ON one.label = other.label AND len(one.vector) = len(other.vector)),
links AS (SELECT vec_id, partner FROM pairs WHERE cosine >= 0.93 AND vec_id <> partner),
degrees AS (
    SELECT vec_id, count(partner) AS n_links
    FROM embeddings LEFT JOIN links USING (vec_id)
    GROUP BY vec_id),
reached AS (
    SELECT vec_id, vec_id AS partner FROM embeddings
    UNION
    SELECT reached.vec_id, links.partner FROM reached JOIN links ON links.vec_id = reached.partner)
SELECT vec_id, n_links, min(partner) AS component_id, min(partner) = vec_id AS kept
FROM degrees JOIN reached USING (vec_id)
GROUP BY vec_id, n_links
"""
