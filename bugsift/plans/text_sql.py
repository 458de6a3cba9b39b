"""DuckDB SQL reference queries used by the tests to verify the text jobs."""

from bugsift.functions.porter import (
    DERIVATIONAL_SUFFIXES,
    DOUBLE_SUFFIXES,
    RESIDUAL_SUFFIXES,
    PLURAL_SUFFIXES,
)
from bugsift.functions.tokens import STOP_WORDS

_CLEANED = r"""
    regexp_replace(replace(regexp_replace(
        replace(lower(regexp_replace(regexp_replace(summary, '[\r\n]', ' ', 'g'), '\[.*\]', ' ')), '"', ''),
        '[-!#$%&''()*,./:;=?^_{|}~]|[0-9]+', ' ', 'g'
    ), 'asf jira', ''), '[ \t\v\f]+', ' ', 'g')
"""
_STOP_LIST = ", ".join(f"$${word}$$" for word in STOP_WORDS)

# These expressions require a column named summary.
TOKENS = f"list_filter(string_split(coalesce({_CLEANED}, ''), ' '), lambda token: token <> '')"
WORDS = f"list_filter({TOKENS}, lambda token: NOT list_contains([{_STOP_LIST}], token))"

# In the stemming steps, uppercase Y marks a y that acts as a consonant.
_MEASURE = "len(regexp_extract_all(base, '[aeiouy][^aeiouy]'))"
_SHORT_SYLLABLE = (
    f"({_MEASURE} = 1 AND regexp_matches(base, '[^aeiouy][aeiouy][^aeiouywxY]$'))"
)


def _suffix_rule_sql(replacements: dict[str, str], min_measure: int) -> tuple[str, str]:
    cases = " ".join(
        f"WHEN '{suffix}' THEN '{replacement}'"
        for suffix, replacement in replacements.items()
    )
    condition = f"{_MEASURE} >= {min_measure} AND (ending <> 'ion' OR regexp_matches(base, '[st]$'))"
    return (
        "|".join(replacements),
        f"WHEN {condition} THEN base || CASE ending {cases} END",
    )


_PARTICIPLE = f"""
    WHEN ending = 'eed' THEN if({_MEASURE} > 0, base || 'ee', stem)
    WHEN NOT regexp_matches(base, '[aeiouy]') THEN stem
    WHEN regexp_matches(base, '(at|bl|iz)$') OR {_SHORT_SYLLABLE} THEN base || 'e'
    WHEN lower(base[-1]) = base[-2] AND regexp_matches(base, '[^aeiouylsz]$') THEN base[:-2]
    WHEN true THEN base
"""
_STEPS = (
    _suffix_rule_sql(PLURAL_SUFFIXES, 0),
    ("eed|ed|ing", _PARTICIPLE),
    ("y|Y", "WHEN regexp_matches(base, '[aeiouy]') THEN base || 'i'"),
    _suffix_rule_sql(DOUBLE_SUFFIXES, 1),
    _suffix_rule_sql(DERIVATIONAL_SUFFIXES, 1),
    _suffix_rule_sql(RESIDUAL_SUFFIXES, 2),
    ("e", f"WHEN {_MEASURE} > 0 AND NOT {_SHORT_SYLLABLE} THEN base"),
    ("l", f"WHEN {_MEASURE} > 1 AND base LIKE '%l' THEN base"),
)


def stem_dictionary(relation: str) -> str:
    """Build a query that maps each distinct ``word`` in ``relation`` to its Porter ``stem``."""
    query = f"""
        SELECT word, regexp_replace(regexp_replace(word, '^y', 'Y'), '([aeiouy])y', '\\1Y', 'g') AS stem
        FROM (SELECT DISTINCT word FROM {relation})
    """
    for suffixes, when_clauses in _STEPS:
        query = f"""
            SELECT word, CASE WHEN ending = '' THEN stem {when_clauses} ELSE stem END AS stem
            FROM (
                SELECT *, regexp_extract(stem, '({suffixes})$') AS ending,
                       regexp_replace(stem, '({suffixes})$', '') AS base
                FROM ({query})
            )
        """
    return f"SELECT word, replace(stem, 'Y', 'y') AS stem FROM ({query})"


CLEAN_SUMMARIES = f"SELECT issue_id, {_CLEANED} AS cleaned FROM issue_summaries"

STRIP_ISSUE_TAGS = r"""
    SELECT issue_id,
           regexp_replace(summary, '(?s)\[.*\]', ' ') AS greedy,
           regexp_replace(summary, '(?s)\[.*?\]', ' ', 'g') AS each_tag,
           regexp_replace(regexp_replace(summary, '-|[0-9]+', ' ', 'g'), '\[[A-Za-z ]+[\s\v]\]', '', 'g')
               AS id_tags_only
    FROM issue_summaries
"""

TOKENIZE_SUMMARIES = f"""
    SELECT issue_id, (generate_subscripts(tokens, 1) - 1)::INT AS token_no, unnest(tokens) AS token
    FROM (SELECT issue_id, string_split(rtrim(cleaned, ' '), ' ') AS tokens FROM ({CLEAN_SUMMARIES})
          WHERE cleaned <> ' ')
"""

REMOVE_STOP_WORDS = f"""
    SELECT issue_id, coalesce(array_to_string({WORDS}, ' '), '') AS words,
           (len({TOKENS}) - len({WORDS}))::INT AS removed
    FROM issue_summaries
"""

STEM_TERMS = f"""
    WITH words AS (SELECT unnest({WORDS}) AS word FROM issue_summaries)
    SELECT word, stem, length(stem) >= 3 AS kept, count(*) AS occurrences
    FROM words JOIN ({stem_dictionary("words")}) USING (word)
    GROUP BY word, stem
"""
