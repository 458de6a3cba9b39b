"""DuckDB SQL reference queries used to test the vocabulary and feature jobs."""

from bugsift.plans.corpus_sql import WITH_DOCUMENTS

_WITH_VOCABULARY = f"""
    {WITH_DOCUMENTS}, counted AS (
        SELECT corpus, side, term, count(DISTINCT doc) AS doc_count, count(*) AS total_count
        FROM placed JOIN terms USING (doc)
        GROUP BY ALL
    ), ranked AS (
        SELECT *, (row_number() OVER (PARTITION BY corpus, side ORDER BY total_count DESC, term) - 1)::INT AS term_index
        FROM counted
        WHERE doc_count >= 2
        QUALIFY term_index < 262144
    ), vocabulary AS (
        SELECT corpus, term, term_index, doc_count, total_count FROM ranked WHERE side = 'train'
    ), unseen AS (
        SELECT corpus, term, ranked.doc_count AS test_docs
        FROM ranked ANTI JOIN vocabulary USING (corpus, term)
    ), entries AS (
        SELECT corpus, doc, term, term_index, count(*)::INT AS term_count
        FROM placed JOIN terms USING (doc) JOIN vocabulary USING (corpus, term)
        GROUP BY ALL
    )
"""

FIT_VOCABULARY = f"{_WITH_VOCABULARY} SELECT * FROM vocabulary"

UNSEEN_TERMS = f"""
    {_WITH_VOCABULARY}
    SELECT unseen.*, coalesce(doc_count, 0) AS train_docs
    FROM unseen LEFT JOIN (SELECT * FROM counted WHERE side = 'train') USING (corpus, term)
"""

DROP_UNSEEN_TOKENS = f"""
    {_WITH_VOCABULARY}
    SELECT corpus, issue_id, coalesce(string_agg(term, ' ' ORDER BY word_no) FILTER (test_docs IS NULL), '') AS stems,
           count(test_docs)::INT AS dropped
    FROM placed LEFT JOIN terms USING (doc) LEFT JOIN unseen USING (corpus, term)
    WHERE side = 'test'
    GROUP BY corpus, issue_id, doc
"""

BUILD_FEATURE_TABLES = f"""
    {_WITH_VOCABULARY}
    SELECT corpus, side, issue_id, label, term, term_index, term_count,
           term_count / sum(term_count) OVER (PARTITION BY corpus, doc) AS l1_weight
    FROM placed LEFT JOIN entries USING (corpus, doc)
"""

VOCABULARY_COVERAGE = f"""
    {_WITH_VOCABULARY}
    SELECT corpus, side, project, count(*) AS documents, sum(stem_count)::BIGINT AS stems,
           coalesce(sum(known), 0)::BIGINT AS known_stems, coalesce(sum(known) / sum(stem_count), 0) AS coverage,
           count(*) - count(known) AS termless_documents
    FROM placed LEFT JOIN (SELECT corpus, doc, sum(term_count) AS known FROM entries GROUP BY ALL) USING (corpus, doc)
    GROUP BY corpus, side, project
"""

TOP_TERMS_PER_PROJECT = f"""
    {WITH_DOCUMENTS}
    SELECT project, label, row_number() OVER (PARTITION BY project, label ORDER BY count(*) DESC, term)::INT AS place,
           term, count(*) AS total_count, count(DISTINCT doc) AS doc_count
    FROM documents JOIN terms USING (doc)
    GROUP BY project, label, term
    QUALIFY place <= 10
"""

UPDATE_MODEL_STATISTICS = f"""
    {WITH_DOCUMENTS}
    SELECT term, count(DISTINCT doc) AS doc_count,
           count(*) FILTER (label = 1) AS bug_count, count(*) FILTER (label = 0) AS nug_count,
           CASE WHEN min(origin) = 'hand' THEN 'inserted' WHEN max(origin) = 'hand' THEN 'updated' ELSE 'kept' END
               AS action,
           count(DISTINCT doc) FILTER (origin = 'audited') < 2 AND count(DISTINCT doc) >= 2 AS newly_eligible
    FROM placed JOIN terms USING (doc)
    WHERE corpus = 'complete' AND side = 'train'
    GROUP BY term
"""
