"""DuckDB reference queries that the tests use to verify the final results of some streaming jobs."""

from bugsift.plans.corpus_sql import BUILD_CORPUS
from bugsift.plans.text_sql import WORDS, stem_dictionary

STREAM_FETCH_OUTCOMES = """
    SELECT date_trunc('hour', timezone('UTC', fetched_at)) AS hour_start,
           count(*) FILTER (status = 200 AND html <> '') AS ok_fetches,
           count(*) FILTER (status = 200 AND coalesce(html, '') = '') AS empty_fetches,
           count(*) FILTER (status IS DISTINCT FROM 200) AS error_fetches,
           count(*) FILTER (stored_at > fetched_at + INTERVAL 1 HOUR) AS late_fetches
    FROM (SELECT DISTINCT * FROM issue_pages)
    GROUP BY hour_start
"""

STREAM_JOIN_LABELS = f"SELECT issue_id, classified, summary FROM ({BUILD_CORPUS}) WHERE origin = 'audited'"

STREAM_VOCABULARY = f"""
    WITH words AS MATERIALIZED (
        SELECT doc, unnest({WORDS}) AS word FROM (SELECT row_number() OVER () AS doc, summary FROM issue_summaries)
    ), stems AS MATERIALIZED ({stem_dictionary("words")})
    SELECT stem AS term, count(DISTINCT doc) AS doc_count, count(*) AS total_count
    FROM words JOIN stems USING (word)
    GROUP BY stem
    HAVING length(min(stem)) >= 3 AND doc_count >= 2
"""
