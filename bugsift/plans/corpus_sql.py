"""DuckDB SQL reference implementations of the corpus jobs, used by the tests to verify their output."""

from bugsift.plans.text_sql import TOKENS, WORDS, stem_dictionary

BUILD_CORPUS = """
    SELECT issue_id, 'audited' AS origin, if(classified = 'BUG', 'BUG', 'NUG') AS classified, summary
    FROM issue_labels JOIN issue_summaries USING (issue_id)
    UNION ALL
    SELECT issue_id, 'hand', classified, summary
    FROM hand_labelled
    WHERE issue_id IS NOT NULL AND summary IS NOT NULL AND classified IS NOT NULL
"""


def _hash_uniform_sql(seed: str) -> str:
    return f"(('0x' || md5({seed} || ':' || issue_id)[:8])::BIGINT / 4294967296)"


# Shared CTEs: number the corpus rows, unnest their stems, and assign train/test splits per corpus.
WITH_DOCUMENTS = f"""
    WITH numbered AS MATERIALIZED (
        SELECT *, row_number() OVER () AS doc, (classified = 'BUG')::INT AS label,
               split_part(issue_id, '-', 1) AS project, {TOKENS} AS tokens, {WORDS} AS words
        FROM ({BUILD_CORPUS})
    ), occurrences AS (
        SELECT doc, generate_subscripts(words, 1) AS word_no, unnest(words) AS word FROM numbered
    ), terms AS MATERIALIZED (
        SELECT doc, word_no, stem AS term
        FROM occurrences JOIN (SELECT word, min(stem) AS stem FROM ({stem_dictionary("occurrences")}) GROUP BY word)
            USING (word)
        WHERE length(stem) >= 3
    ), documents AS (
        SELECT numbered.*, coalesce(stems, '') AS stems, coalesce(stem_count, 0)::INT AS stem_count
        FROM numbered LEFT JOIN (
            SELECT doc, string_agg(term, ' ' ORDER BY word_no) AS stems, count(*) AS stem_count FROM terms GROUP BY doc
        ) USING (doc)
    ), placed AS (
        SELECT *, if({_hash_uniform_sql("if(corpus = 'old', '4567', '1234')")} < 0.8, 'train', 'test') AS side
        FROM (SELECT *, unnest(if(origin = 'audited', ['old', 'complete'], ['complete'])) AS corpus FROM documents)
    )
"""

PREPROCESS_CORPUS = f"{WITH_DOCUMENTS} SELECT issue_id, origin, classified, stems, stem_count FROM documents"

SPLIT_CORPUS = f"""
    {WITH_DOCUMENTS}
    SELECT corpus, issue_id, side,
           if(side = 'train', if({_hash_uniform_sql("'4444'")} < 0.8, 'fit', 'check'), NULL) AS tuning_side,
           if(side = 'train', floor(3 * {_hash_uniform_sql("'3'")})::INT, NULL) AS fold
    FROM placed
"""

CLASS_COUNTS = f"""
    {WITH_DOCUMENTS}
    SELECT corpus, classified, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY corpus) AS share
    FROM placed
    GROUP BY corpus, classified
"""

PREVIEW_CORPUS = f"""
    {WITH_DOCUMENTS}
    SELECT corpus,
           row_number() OVER (PARTITION BY corpus ORDER BY issue_id, classified, summary NULLS FIRST)::INT AS row_no,
           issue_id, classified, summary, stems
    FROM placed
    QUALIFY row_no <= if(corpus = 'old', 20, 10)
"""

PREPROCESSING_FUNNEL = f"""
    {WITH_DOCUMENTS}
    SELECT origin, label, count(*) AS documents, count(*) - count(summary) AS null_summaries,
           sum(len(tokens))::BIGINT AS tokens, sum(len(words))::BIGINT AS words, sum(stem_count)::BIGINT AS stems,
           count(*) FILTER (stem_count = 0) AS empty_documents
    FROM documents
    GROUP BY origin, label
"""
