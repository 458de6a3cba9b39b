"""Tokenization, stop word removal and stemming. Token order and duplicates are preserved."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    coalesce,
    length,
    lit,
    lower,
    replace,
    rtrim,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from bugsift.functions.porter import stem_batches
from bugsift.functions.text import strip_noise

# Articles, pronouns, prepositions and conjunctions, in alphabetical order. Words such as "not",
# "when" and "should" are deliberately omitted: they are strong signals of whether an issue is a bug.
STOP_WORDS = tuple("""
    a although an and at but by for he her hers herself him himself his i in it it's its itself
    me my myself of off on or our ours ourselves out she she's so that that'll the their theirs
    them themselves these they this those though we what which who whom with yet you you'd
    you'll you're you've your yours yourself yourselves
    """.split())

MIN_STEM_LENGTH = 3


def tokenize(text: Column) -> Column:
    """Lowercase and split on each whitespace character, matching MLlib's ``Tokenizer``.

    Empty tokens are kept unless they are trailing. An empty string yields one empty token.
    """
    trimmed = rtrim(text, lit(" \t\n\v\f\r"))
    is_whitespace_only = (trimmed == "") & (text != "")
    return when(is_whitespace_only, array()).otherwise(split(lower(trimmed), r"\s"))


def tokenize_summary(summary: Column) -> Column:
    """Clean a summary and return its non-empty tokens. A null summary yields an empty array."""
    text = strip_noise(coalesce(summary, lit("")))
    # Literal replacements and a literal split take a third of the time of a regex split.
    for whitespace_char in "\t\v\f":
        text = replace(text, lit(whitespace_char), lit(" "))
    return array_remove(split(text, " "), "")


def remove_stop_words(tokens: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Drop tokens that exactly match a stop word."""
    return F.filter(tokens, lambda token: ~token.isin(*stop_words))


def stem_words(words: Column) -> Column:
    """Replace each word in an array with its Porter stem."""
    return arrow_udf(stem_batches, ArrayType(StringType()))(words)


def drop_short_tokens(tokens: Column, min_length: int = MIN_STEM_LENGTH) -> Column:
    """Drop tokens with fewer than ``min_length`` code points."""
    return F.filter(tokens, lambda token: length(token) >= min_length)


def stem_summary(summary: Column) -> Column:
    """Build the classifier input terms: clean, tokenize, remove stop words, stem and drop short stems."""
    return drop_short_tokens(stem_words(remove_stop_words(tokenize_summary(summary))))


def text_key(stems: Column) -> Column:
    """Hash an array of stems to a 128-bit key. Documents with the same key get the same score from any model."""
    return struct(xxhash64(stems).alias("low"), xxhash64(lit(1), stems).alias("high"))
