"""Reference implementations of text cleaning, tokenization and stemming."""

from __future__ import annotations

import re
from collections import Counter
from functools import cache

from bugsift.functions.tokens import STOP_WORDS

STEPS = {
    "flatten_newlines": lambda text: re.sub("[\r\n]", " ", text),
    "strip_bracketed": lambda text: re.sub(r"(?s)\[.*\]", " ", text),
    "lowercase": str.lower,
    "strip_quotes": lambda text: text.replace('"', ""),
    "strip_punctuation": lambda text: "".join(
        " " if char in "!#$%&'()*,./:;=?^_{|}~" else char for char in text
    ),
    "split_hyphens": lambda text: text.replace("-", " "),
    "strip_digits": lambda text: re.sub("[0-9]+", " ", text),
    "strip_id_tags": lambda text: re.sub(r"(?a)\[[A-Za-z ]+\s\]", "", text),
    "strip_boilerplate": lambda text: text.replace("asf jira", ""),
    "collapse_whitespace": lambda text: re.sub("[ \t\v\f]+", " ", text),
}

# Porter stemmer rules for steps 2 to 4, written as suffix>replacement.
STEP_2 = """ational>ate tional>tion enci>ence anci>ance izer>ize abli>able alli>al entli>ent eli>e ousli>ous
    ization>ize ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous aliti>al iviti>ive biliti>ble"""
STEP_3 = "icate>ic ative> alize>al iciti>ic ical>ic ful> ness>"
STEP_4 = "al> ance> ence> er> ic> able> ible> ant> ement> ment> ent> ion> ou> ism> ate> iti> ous> ive> ize>"


def _is_consonant(word, index):
    if word[index] == "y":
        return index == 0 or not _is_consonant(word, index - 1)
    return word[index] not in "aeiou"


def _m(word):
    return sum(
        not _is_consonant(word, index - 1) and _is_consonant(word, index)
        for index in range(1, len(word))
    )


def _has_vowel(word):
    return any(not _is_consonant(word, index) for index in range(len(word)))


def _ends_cvc(word):
    ending = [_is_consonant(word, index) for index in range(len(word))][-3:]
    return ending == [True, False, True] and word[-1] not in "wxy"


def _apply_suffix_rules(word, rules, condition):
    for suffix, replacement in sorted(
        (rule.split(">") for rule in rules.split()), key=lambda rule: -len(rule[0])
    ):
        if word.endswith(suffix):
            base = word[: -len(suffix)]
            return base + replacement if condition(base, suffix) else word
    return word


@cache
def porter(word):
    word = _apply_suffix_rules(
        word, "sses>ss ies>i ss>ss s>", lambda base, suffix: True
    )
    stem = _apply_suffix_rules(
        word,
        "eed>ee ed> ing>",
        lambda base, suffix: _m(base) if suffix == "eed" else _has_vowel(base),
    )
    if len(word) - len(stem) >= 2:
        if stem[-2:] in ("at", "bl", "iz"):
            stem += "e"
        elif (
            stem[-2:-1] == stem[-1]
            and _is_consonant(stem, len(stem) - 1)
            and stem[-1] not in "lsz"
        ):
            stem = stem[:-1]
        elif _m(stem) == 1 and _ends_cvc(stem):
            stem += "e"
    word = _apply_suffix_rules(stem, "y>i", lambda base, suffix: _has_vowel(base))
    word = _apply_suffix_rules(word, STEP_2, lambda base, suffix: _m(base) > 0)
    word = _apply_suffix_rules(word, STEP_3, lambda base, suffix: _m(base) > 0)
    word = _apply_suffix_rules(
        word,
        STEP_4,
        lambda base, suffix: _m(base) > 1 and (suffix != "ion" or base[-1] in "st"),
    )
    word = _apply_suffix_rules(
        word,
        "e>",
        lambda base, suffix: _m(base) > 1 or (_m(base) == 1 and not _ends_cvc(base)),
    )
    return _apply_suffix_rules(word, "ll>l", lambda base, suffix: _m(base + "l") > 1)


def clean(text):
    for step in STEPS.values():
        text = text and step(text)
    return text


def tokens(summary):
    return [token for token in (clean(summary) or "").split(" ") if token]


def words(summary):
    return [token for token in tokens(summary) if token not in STOP_WORDS]


@cache
def stems(summary):
    return tuple(stem for stem in map(porter, words(summary)) if len(stem) >= 3)


def clean_summaries(tables):
    return [
        (issue_id, clean(summary)) for issue_id, summary, _ in tables["issue_summaries"]
    ]


def strip_issue_tags(tables):
    for issue_id, text, _ in tables["issue_summaries"]:
        without_id_tags = text and STEPS["strip_id_tags"](re.sub("-|[0-9]+", " ", text))
        without_tags = text and re.sub(r"(?s)\[.*?\]", " ", text)
        yield issue_id, text and STEPS["strip_bracketed"](
            text
        ), without_tags, without_id_tags


def cleaning_step_effects(tables):
    texts = [
        summary for _, summary, _ in tables["issue_summaries"] if summary is not None
    ]
    for step_number, (name, step) in enumerate(STEPS.items(), start=1):
        before, texts = texts, list(map(step, texts))
        yield step_number, name, sum(map(str.__ne__, before, texts)), sum(
            map(len, before)
        ) - sum(map(len, texts))


def tokenize_summaries(tables):
    for issue_id, cleaned in clean_summaries(tables):
        if cleaned not in (None, " "):
            yield from (
                (issue_id, *token)
                for token in enumerate(cleaned.rstrip(" ").split(" "))
            )


def remove_stop_words(tables):
    for issue_id, summary, _ in tables["issue_summaries"]:
        yield issue_id, " ".join(words(summary)), len(tokens(summary)) - len(
            words(summary)
        )


def stem_terms(tables):
    counts = Counter(
        word for _, summary, _ in tables["issue_summaries"] for word in words(summary)
    )
    return [
        (word, porter(word), len(porter(word)) >= 3, count)
        for word, count in counts.items()
    ]


def frequencies(stem_lists):
    """Map each term to its document frequency and total occurrence count."""
    stem_lists = list(stem_lists)
    doc_freqs = Counter(term for terms in stem_lists for term in set(terms))
    occurrences = Counter(term for terms in stem_lists for term in terms)
    return {term: (doc_freqs[term], occurrences[term]) for term in doc_freqs}


def stream_vocabulary(tables):
    term_stats = frequencies(
        stems(summary) for _, summary, _ in tables["issue_summaries"]
    )
    return [(term, *counts) for term, counts in term_stats.items() if counts[0] >= 2]
