"""DuckDB SQL reference queries used by the tests to verify the label jobs."""

from bugsift.plans.corpus_sql import BUILD_CORPUS

COLLAPSE_LABELS = """
    SELECT issue_id, classified, if(classified = 'BUG', 'BUG', 'NUG') AS binary_class,
           if(classified = 'BUG', 1, 0) AS label
    FROM issue_labels
"""

INCOMPLETE_HAND_LABELS = """
    SELECT issue_id, summary, classified,
           concat_ws(',', if(issue_id IS NULL, 'issue_id', NULL), if(summary IS NULL, 'summary', NULL),
                     if(classified IS NULL, 'classified', NULL)) AS missing
    FROM hand_labelled
    WHERE issue_id IS NULL OR summary IS NULL OR classified IS NULL
"""

TABLE_SHAPES = """
    SELECT 'issue_labels' AS table_name, count(*) AS row_count, 3 AS column_count,
           count(DISTINCT issue_id) AS distinct_ids
    FROM issue_labels
    UNION ALL SELECT 'issue_summaries', count(*), 3, count(DISTINCT issue_id) FROM issue_summaries
    UNION ALL SELECT 'hand_labelled', count(*), 4, count(DISTINCT issue_id) FROM hand_labelled
"""

MISFILED_ISSUES = """
    SELECT issue_id, classified, issue_type, if(classified = 'BUG', 'FN', 'FP') AS outcome
    FROM issue_labels
    WHERE if(classified = 'BUG', 1, 0) <> if(issue_type = 'BUG', 1, 0)
"""

TRACKER_TYPE_METRICS = """
    WITH filed AS (
        SELECT split_part(issue_id, '-', 1) AS key, coalesce(classified = 'BUG', false) AS bug,
               coalesce(issue_type = 'BUG', false) AS alarm
        FROM issue_labels
        WHERE issue_id IS NOT NULL
    ), counted AS (
        SELECT if(key IS NULL, 'all', 'project') AS scope, coalesce(key, '*') AS project,
               count(*) FILTER (bug AND alarm) AS tp, count(*) FILTER (NOT bug AND NOT alarm) AS tn,
               count(*) FILTER (NOT bug AND alarm) AS fp, count(*) FILTER (bug AND NOT alarm) AS fn
        FROM filed
        GROUP BY ROLLUP (key)
    )
    SELECT *, tp / greatest(tp + fp, 1) AS bug_precision, tp / greatest(tp + fn, 1) AS bug_recall,
           if(tp = 0, 0, 2 * bug_precision * bug_recall / (bug_precision + bug_recall)) AS f1,
           (tp + tn) / greatest(tp + tn + fp + fn, 1) AS accuracy
    FROM counted
"""

CLASS_BY_TRACKER_TYPE = """
    SELECT *, row_count / sum(row_count) OVER (PARTITION BY issue_type) AS share_of_type,
           row_count / sum(row_count) OVER (PARTITION BY classified) AS share_of_class
    FROM (
        SELECT coalesce(issue_type, '(none)') AS issue_type, coalesce(classified, '(none)') AS classified,
               count(*) AS row_count
        FROM issue_labels
        GROUP BY 1, 2
    )
"""

RECONCILE_LABELS_AND_SUMMARIES = """
    SELECT split_part(issue_id, '-', 1) AS project,
           coalesce(sum(labelled), 0)::BIGINT AS label_rows, coalesce(sum(worded), 0)::BIGINT AS summary_rows,
           count(labelled * worded) AS matched_ids, count(*) - count(worded) AS label_only_ids,
           count(*) - count(labelled) AS summary_only_ids, coalesce(sum(labelled * worded), 0)::BIGINT AS joined_rows
    FROM (SELECT issue_id, count(*) AS labelled FROM issue_labels GROUP BY issue_id)
    FULL JOIN (SELECT issue_id, count(*) AS worded FROM issue_summaries GROUP BY issue_id) USING (issue_id)
    WHERE issue_id IS NOT NULL
    GROUP BY project
"""

CONFLICTING_LABELS = f"""
    SELECT issue_id, count(*) FILTER (classified = 'BUG') AS bug_rows,
           count(*) FILTER (classified <> 'BUG') AS nug_rows,
           if(min(origin) = max(origin), min(origin), 'both') AS origins
    FROM ({BUILD_CORPUS})
    GROUP BY issue_id
    HAVING bug_rows > 0 AND nug_rows > 0
"""

HAND_LABEL_RUNS = """
    WITH issues AS (
        SELECT split_part(issue_id, '-', 1) AS project, split_part(issue_id, '-', 2)::BIGINT AS number,
               bool_and(classified = 'BUG') AS bug
        FROM hand_labelled
        WHERE classified IS NOT NULL AND regexp_full_match(issue_id, '[A-Z0-9]+-[0-9]{1,18}')
        GROUP BY ALL
    )
    SELECT project, min(number) AS first_no, max(number) AS last_no, count(*) AS issues
    FROM (SELECT *, count(*) FILTER (NOT bug) OVER (PARTITION BY project ORDER BY number) AS run FROM issues)
    WHERE bug
    GROUP BY project, run
    HAVING count(*) >= 20
"""
