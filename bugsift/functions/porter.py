"""Porter stemmer, as published in M. F. Porter, "An algorithm for suffix stripping" (1980)."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache

import pyarrow as pa

from bugsift.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

REMEMBERED_WORDS = 1 << 18

# The paper's suffixes and their replacements for steps 1a, 2, 3 and 4.
PLURAL_SUFFIXES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
RESIDUAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)


def _cv_pattern(word: str) -> str:
    """Return the consonant-vowel pattern of a word: ``v`` for vowels and ``c`` for everything else."""
    pattern = ["v"]
    for letter in word:
        pattern.append(
            "v" if letter in "aeiou" or (letter == "y" and pattern[-1] == "c") else "c"
        )
    return "".join(pattern[1:])


def _measure(word: str) -> int:
    return _cv_pattern(word).count("vc")


def _is_one_short_syllable(word: str) -> bool:
    return (
        _measure(word) == 1
        and _cv_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def _replace_suffix(
    word: str, replacements: Mapping[str, str], min_measure: int
) -> str:
    """Replace the longest matching suffix if the remaining stem's measure is at least ``min_measure``."""
    suffix = max(filter(word.endswith, replacements), key=len, default=None)
    if suffix is None:
        return word
    base = word.removesuffix(suffix)
    if _measure(base) < min_measure or (
        suffix == "ion" and not base.endswith(("s", "t"))
    ):
        return word
    return base + replacements[suffix]


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return _replace_suffix(word, {"eed": "ee"}, 1)
    base = _replace_suffix(word, {"ed": "", "ing": ""}, 0)
    if base == word or "v" not in _cv_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")) or _is_one_short_syllable(base):
        return base + "e"
    has_double_consonant = base.endswith(base[-1] * 2) and _cv_pattern(base).endswith(
        "c"
    )
    return base[:-1] if has_double_consonant and base[-1] not in "lsz" else base


def stem(word: str) -> str:
    """Return the Porter stem of a lowercase word."""
    word = _strip_participle(_replace_suffix(word, PLURAL_SUFFIXES, 0))
    if word.endswith("y") and "v" in _cv_pattern(word[:-1]):
        word = word[:-1] + "i"
    for replacements, min_measure in (
        (DOUBLE_SUFFIXES, 1),
        (DERIVATIONAL_SUFFIXES, 1),
        (RESIDUAL_SUFFIXES, 2),
    ):
        word = _replace_suffix(word, replacements, min_measure)
    if (
        word.endswith("e")
        and _measure(word[:-1]) > 0
        and not _is_one_short_syllable(word[:-1])
    ):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def stem_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Stem batches of word lists, converting only each batch's distinct words to Python strings."""
    cached_stem = lru_cache(REMEMBERED_WORDS)(stem)
    for batch in batches:
        words = batch.values.dictionary_encode()
        stems = pa.array(
            map(cached_stem, words.dictionary.to_pylist()), words.dictionary.type
        )
        yield type(batch).from_arrays(
            batch.offsets, stems.take(words.indices), mask=batch.is_null()
        )
