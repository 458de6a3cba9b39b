"""Extract titles from HTML pages and parse issue summaries from them.

Pages are scanned in the JVM. Only the titles are sent to Python, for HTML entity decoding.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    get,
    greatest,
    instr,
    length,
    lit,
    regexp_extract_all,
    substring,
    when,
)
from pyspark.sql.types import StringType

from bugsift.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Issue page titles have the format "[ID] summary - ASF JIRA"; these delimiters enclose the summary.
TAG_END = "]"
SITE_MARKER = "- ASF"

# The regex consumes entire comments, scripts, styles and tags, so it never matches a title inside them.
# Possessive quantifiers keep matching linear and avoid stack overflows, regardless of page length.
_TAG_NAME_END = r"(?=[\s/>])"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+"""
_NON_TITLE_CONTENT = "|".join(
    [
        r"[^<]++",
        r"<!--(?:-?>|.*?(?:--!?>|\z))",
        *(
            rf"<{tag}{_TAG_NAME_END}{_ATTRIBUTES}.*?(?:</{tag}{_TAG_NAME_END}|\z)"
            for tag in ("script", "style")
        ),
        rf"<(?!title{_TAG_NAME_END})(?:/?[a-z]{_ATTRIBUTES})?+",
    ]
)
_NEXT_TITLE = (
    rf"(?:{_NON_TITLE_CONTENT})*+<title{_ATTRIBUTES}>(.*?)(?:</title{_TAG_NAME_END}|\z)"
)

# Truncate to eight digits, which already exceeds the maximum code point: int() rejects thousands of digits.
_DECIMAL_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def extract_raw_titles(page: Column) -> Column:
    """Extract the undecoded text of all title elements in order. An unclosed title extends to the end of the page."""
    return regexp_extract_all(page, lit(rf"(?is)\G{_NEXT_TITLE}"), 1)


def extract_first_raw_title(page: Column) -> Column:
    """Extract the undecoded text of the first title element, or null. Scanning stops at the first match."""
    return get(regexp_extract_all(page, lit(rf"(?is)\A{_NEXT_TITLE}"), 1), 0)


def _decode_batch(texts: pa.Array) -> pa.Array:
    needs_decoding = pc.match_substring(texts, "&").fill_null(False)
    decoded = [
        html.unescape(_DECIMAL_ENTITY.sub(r"&#\1", text))
        for text in texts.filter(needs_decoding).to_pylist()
    ]
    return pc.replace_with_mask(texts, needs_decoding, pa.array(decoded, texts.type))


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities once, so ``&amp;lt;`` becomes ``&lt;``."""
    return arrow_udf(_decode_batch, StringType())(text)


def extract_title_summary(
    title: Column, start: str = TAG_END, end: str = SITE_MARKER, chop_last: bool = False
) -> Column:
    """Extract the untrimmed text between the first ``start`` and the first ``end`` delimiter of a title.

    A missing delimiter leaves that side of the title intact, and out-of-order delimiters give an empty
    string. ``chop_last`` reproduces legacy scrapes, which dropped the last character when ``end`` was missing.
    """
    start_pos = instr(title, start)
    end_pos = instr(title, end)
    summary_start = when(start_pos > 0, start_pos + len(start)).otherwise(1)
    summary_end = when(end_pos > 0, end_pos - 1).otherwise(
        length(title) - int(chop_last)
    )
    return substring(
        title, summary_start, greatest(summary_end - summary_start + 1, lit(0))
    )
