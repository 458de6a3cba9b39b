"""Column expressions for issue ids, URLs and class labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring_index, when

BROWSE_URL = "https://issues.example.org/browse/"

BUG = "BUG"
NUG = "NUG"


def issue_url(issue_id: Column, base_url: str = BROWSE_URL) -> Column:
    """Build the URL of an issue's page."""
    return concat(lit(base_url), issue_id)


def project_of(issue_id: Column) -> Column:
    """Extract the project key: the id up to its first hyphen, or the whole id if it has none."""
    return substring_index(issue_id, "-", 1)


def is_valid_issue_id(issue_id: Column, max_digits: int | None = None) -> Column:
    """Check that an id is exactly a project key (ASCII uppercase letters or digits), a hyphen and a number."""
    return issue_id.rlike(rf"\A[A-Z0-9]+-[0-9]{{1,{max_digits or ''}}}\z")


def binarize_label(label: Column, positive: str = BUG, negative: str = NUG) -> Column:
    """Keep labels equal to ``positive`` and map all other values, including null, to ``negative``."""
    return when(label == positive, positive).otherwise(negative)


def encode_label(label: Column, positive: str = BUG) -> Column:
    """Encode labels equal to ``positive`` as 1 and all other values, including null, as 0."""
    return label.eqNullSafe(positive).cast("int")
