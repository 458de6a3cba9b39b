"""Fixtures for the training-data operator tests."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from bugsift.llm.support.tokenizer import TokenEncoder
from bugsift.operators import relational, skew


@pytest.fixture(scope="session")
def encoder() -> TokenEncoder:
    return TokenEncoder()


@pytest.fixture(scope="session")
def plain_ids(encoder: TokenEncoder) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that gets a document's token IDs directly from the tokenizers library."""
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture
def as_if_huge(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the hot-key and broadcast thresholds to exercise the code paths for large datasets."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 8)
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 2)
