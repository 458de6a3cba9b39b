"""Text cleaning for issue summaries. All functions propagate nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_replace, replace, when

# Punctuation treated as word separators. Other characters, such as + < > @ and backslash, stay part of a word.
PUNCTUATION = "!#$%&'()*,./:;=?^_{|}~"

# The remainder of the issue tracker's page title suffix after lowercasing.
BOILERPLATE = "asf jira"


def _build_char_class(characters: str) -> str:
    return (
        "["
        + "".join(char if char.isalnum() else "\\" + char for char in characters)
        + "]"
    )


def flatten_newlines(text: Column) -> Column:
    """Replace each carriage return and line feed with a space."""
    return regexp_replace(text, r"[\r\n]", " ")


def strip_bracketed(text: Column, greedy: bool = True) -> Column:
    """Replace bracketed tags with a space.

    Greedy mode matches from the first ``[`` to the last ``]``, including any words between tags;
    otherwise each tag is replaced separately. Both patterns are anchored, so a pasted stack trace
    with many unclosed brackets is still scanned in linear time.
    """
    pattern = r"(?s)\A([^\[]*+)\[.*\]" if greedy else r"\G([^\[]*+)\[[^\]]*+\]"
    return when(text.contains("["), regexp_replace(text, pattern, "$1 ")).otherwise(
        text
    )


def lowercase(text: Column) -> Column:
    """Convert text to lowercase using Unicode rules."""
    return lower(text)


def strip_quotes(text: Column) -> Column:
    """Remove double quotes without inserting a space."""
    return replace(text, lit('"'))


def strip_punctuation(text: Column, marks: str = PUNCTUATION) -> Column:
    """Replace each punctuation mark with a space."""
    return regexp_replace(text, _build_char_class(marks), " ")


def split_hyphens(text: Column) -> Column:
    """Replace each hyphen with a space."""
    return replace(text, lit("-"), lit(" "))


def strip_digits(text: Column) -> Column:
    """Replace each run of ASCII digits with a single space, including inside words."""
    return regexp_replace(text, "[0-9]+", " ")


def strip_id_tags(text: Column) -> Column:
    """Remove id tags such as ``[AB-12]`` after their hyphen and digits have been replaced with spaces."""
    return regexp_replace(text, r"\[[A-Za-z ]+\s\]", "")


def strip_boilerplate(text: Column, phrase: str = BOILERPLATE) -> Column:
    """Remove every occurrence of ``phrase``, which defaults to the issue tracker's name."""
    return replace(text, lit(phrase))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space. The result is not trimmed."""
    return regexp_replace(text, r"\s+", " ")


CLEANING_STEPS = (
    flatten_newlines,
    strip_bracketed,
    lowercase,
    strip_quotes,
    strip_punctuation,
    split_hyphens,
    strip_digits,
    strip_id_tags,
    strip_boilerplate,
    collapse_whitespace,
)


def strip_noise(text: Column) -> Column:
    """Apply all ``CLEANING_STEPS`` except the last, using fewer passes over the text.

    Steps that substitute a space are combined into one regex. ``strip_id_tags`` is skipped because
    greedy bracket removal already strips every id tag.
    """
    unquoted = strip_quotes(lowercase(strip_bracketed(text)))
    separator_pattern = _build_char_class(PUNCTUATION + "-\r\n") + "|[0-9]+"
    return strip_boilerplate(regexp_replace(unquoted, separator_pattern, " "))


def clean_text(text: Column) -> Column:
    """Clean text, with the same result as applying ``CLEANING_STEPS`` in order."""
    return collapse_whitespace(strip_noise(text))
