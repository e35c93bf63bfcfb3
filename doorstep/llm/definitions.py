"""Reference implementations of some of the corpus queries in DuckDB SQL."""

_LOWERCASE_TEXT_SQL = "translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Transitive closure of links(a, b) from each of nodes(id). Links must be stored in both directions.
_REACHABILITY_CTE = """
reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reached.id, links.b FROM reached JOIN links ON links.a = reached.other
),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id),
degrees AS (SELECT id, count(b) AS n_links FROM nodes LEFT JOIN links ON a = id GROUP BY id)"""

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS lowered FROM documents)
WINDOW same_text AS (PARTITION BY lowered)
"""

TRIGRAM_DUPLICATES_SQL = rf"""
WITH RECURSIVE
worded AS (
    SELECT doc_id AS id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
nodes AS (
    SELECT id, list_distinct([
        array_to_string(words[i:i + 2], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))
    ]) AS shingles
    FROM worded
),
entries AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
links AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b
    FROM entries x JOIN entries y ON x.shingle = y.shingle AND x.id <> y.id
    GROUP BY x.id, y.id, x.size, y.size
    HAVING 100 * count(*) >= 90 * (x.size + y.size - count(*))
),{_REACHABILITY_CTE}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, n_links
FROM nodes JOIN components USING (id) JOIN degrees USING (id)
"""

EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE
nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    FROM nodes
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b
    FROM usable x JOIN usable y ON x.id <> y.id
    WHERE CASE WHEN len(x.v) = len(y.v) THEN list_cosine_similarity(x.v, y.v) END >= 0.95
),{_REACHABILITY_CTE}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept
FROM components JOIN degrees USING (id)
"""

ARCHIVED_PAGES_SQL = """
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha1(payload) AS payload_digest,
       if(stored_id <> page_id AND strlen(payload) >= 1000, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', stored_id, NULL) AS refers_to
FROM (
    SELECT page_id,
           ifnull(html, '') AS payload,
           max(page_id) OVER (PARTITION BY ifnull(html, '')) AS stored_id
    FROM pages
)
"""
