"""Brute-force DuckDB reference implementations of the queries that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Connected components, labelled by smallest id. Expects `nodes(id)` and symmetric edges in `links(id, other)`.
_COMPONENTS = """
    reached(id, other) AS (
        SELECT id, id FROM nodes
        UNION
        SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
    ), components AS (
        SELECT id, min(other) AS component_id FROM reached GROUP BY id
    )
"""

NEAR_DEDUP = f"""
    WITH RECURSIVE split AS (
        SELECT doc_id AS id, {_WORDS.format(text=_LOWER_CASE)} AS words FROM documents
    ), starts AS (
        SELECT id, words, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS start
        FROM split WHERE len(words) > 0
    ), shingles AS (
        SELECT DISTINCT id, array_to_string(words[start:start + 4], ' ') AS shingle FROM starts
    ), nodes AS (
        SELECT id, count(shingle) AS size FROM split LEFT JOIN shingles USING (id) GROUP BY id
    ), pairs AS (
        SELECT a.id, b.id AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ), links AS MATERIALIZED (
        SELECT pairs.id, other FROM pairs JOIN nodes a ON a.id = pairs.id JOIN nodes b ON b.id = other
        WHERE 100 * shared >= 85 * (a.size + b.size - shared)
    ), {_COMPONENTS}
    SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept
    FROM nodes JOIN components USING (id)
"""

WARC_ARCHIVES = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
        FROM pages
    ), firsts AS (
        SELECT *, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) AS original FROM payloads
    )
    SELECT page_id, payload_bytes, payload_digest,
           if(payload_bytes >= 100 AND original IS NOT NULL, 'revisit', 'response') AS record_type,
           if(payload_bytes >= 100, original, NULL) AS refers_to
    FROM firsts
"""

PASSAGE_DEDUP = f"""
    WITH split AS (
        SELECT doc_id, {_WORDS.format(text="text")} AS words FROM documents
    ), places AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size FROM split
    ), windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS phrase FROM places
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    ), judged AS (
        SELECT *, place + 19 <= size AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeated
        FROM windows
    ), covered AS (
        SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
    )
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id
"""

EMBEDDING_DEDUP = f"""
    WITH RECURSIVE nodes AS (
        SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings
    ), usable AS MATERIALIZED (
        SELECT * FROM nodes
        WHERE len(list_filter(vector, lambda value: isfinite(value))) = len(vector)
          AND len(list_filter(vector, lambda value: value != 0)) > 0
    ), links AS MATERIALIZED (
        SELECT a.id, b.id AS other FROM usable a, usable b
        WHERE a.id != b.id
          AND CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) END >= 0.9
    ), {_COMPONENTS}
    SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
    FROM components LEFT JOIN links USING (id)
    GROUP BY id, component_id
"""

LINE_DEDUP = r"""
    WITH split AS (
        SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents
    ), places AS (
        SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place, len(lines) AS size FROM split
    ), windows AS (
        SELECT *, string_agg(line, chr(10)) OVER ahead AS passage FROM places
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    ), judged AS (
        SELECT *, place + 2 <= size AND regexp_matches(passage, '[^\x20\x09-\x0D]')
                  AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeated
        FROM windows
    ), covered AS (
        SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS removed FROM judged
    ), rewritten AS (
        SELECT doc_id, count(*) AS n_lines, count(*) FILTER (removed) AS n_removed,
               coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') AS text
        FROM covered GROUP BY doc_id
    )
    SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed, rewritten.text
    FROM documents LEFT JOIN rewritten USING (doc_id)
"""
