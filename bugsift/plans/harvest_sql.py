"""DuckDB SQL reference queries used to test the harvest jobs that do not depend on page titles."""

from bugsift.functions.issues import BROWSE_URL

EXPAND_ISSUE_RANGES = f"""
    SELECT issue_id, '{BROWSE_URL}' || issue_id AS url, count(*) AS range_count
    FROM (
        SELECT project || '-' || (first_no + unnest(range(end_no - first_no))) AS issue_id
        FROM issue_ranges
        WHERE project IS NOT NULL
    )
    GROUP BY issue_id
"""

LOOKUP_ISSUE_PAGES = f"""
    SELECT issue_id,
           CASE WHEN usable THEN 'ok' WHEN status = 200 THEN 'empty' WHEN url IS NULL THEN 'missing' ELSE 'error' END
               AS page_status,
           if(usable, fetches.fetch_id, NULL) AS fetch_id, if(usable, length(html), NULL)::INT AS html_chars
    FROM (SELECT DISTINCT issue_id FROM issue_labels WHERE issue_id IS NOT NULL)
    LEFT JOIN (SELECT *, coalesce(status = 200 AND html <> '', false) AS usable FROM issue_pages) AS fetches
        ON url = '{BROWSE_URL}' || issue_id
    QUALIFY row_number() OVER (
        PARTITION BY issue_id ORDER BY usable DESC, status = 200 DESC NULLS LAST, fetched_at DESC, fetches.fetch_id DESC
    ) = 1
"""

RESUME_HARVEST = f"""
    WITH unworded AS (
        (SELECT issue_id FROM issue_labels UNION SELECT issue_id FROM ({EXPAND_ISSUE_RANGES}))
        EXCEPT SELECT issue_id FROM issue_summaries WHERE summary IS NOT NULL
    )
    SELECT issue_id, url, count(DISTINCT fetch_id) AS attempts,
           last(status ORDER BY fetched_at, fetch_id) AS last_status,
           timezone('UTC', max(fetched_at)) AS last_fetched_at
    FROM (SELECT issue_id, '{BROWSE_URL}' || issue_id AS url FROM unworded WHERE issue_id IS NOT NULL)
    LEFT JOIN issue_pages USING (url)
    GROUP BY issue_id, url
    HAVING count(*) FILTER (status = 200 AND html <> '') = 0
"""
