"""Operators that generate issue ids and extract their summaries from a crawl log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    length,
    lit,
    max_by,
    posexplode,
    struct,
    substr,
    when,
)

from bugsift.functions.issues import BROWSE_URL
from bugsift.functions.titles import (
    decode_entities,
    extract_first_raw_title,
    extract_raw_titles,
    extract_title_summary,
)
from bugsift.operators.expansion import explode_range

FETCH_ORDER = ("fetched_at", "fetch_id")
PAGE_STATUSES = ("ok", "empty", "error", "missing")


def is_http_ok() -> Column:
    """Check whether a fetch returned HTTP 200. Timeouts have a null status and evaluate to false."""
    return col("status").eqNullSafe(200)


def is_usable() -> Column:
    """Check whether a fetch returned HTTP 200 with a non-empty body."""
    return is_http_ok() & col("html").isNotNull() & (col("html") != "")


def issue_id_range(ranges: DataFrame) -> DataFrame:
    """Explode each half-open range into one row per ``issue_id``, with its ``row_index`` within the range.

    Ranges that are empty, reversed or have a null field produce no rows.
    """
    start, end = col("first_no"), col("end_no")
    exploded = explode_range(
        ranges.filter(col("project").isNotNull() & (start < end)),
        start,
        end - 1,
        "number",
    )
    return exploded.select(
        "range_id",
        (col("number") - start).alias("row_index"),
        concat_ws("-", "project", col("number").cast("string")).alias("issue_id"),
    )


def issue_fetches(pages: DataFrame, base_url: str = BROWSE_URL) -> DataFrame:
    """Keep fetches whose URL starts with ``base_url``, and add the unmodified URL suffix as ``issue_id``."""
    return pages.filter(col("url").startswith(base_url)).withColumn(
        "issue_id", substr("url", lit(len(base_url) + 1))
    )


def lookup_pages(
    issue_ids: DataFrame, pages: DataFrame, base_url: str = BROWSE_URL
) -> DataFrame:
    """Add ``page_status`` and the latest usable page's metadata to a table of distinct issue ids.

    The metadata is ``fetch_id``, ``html_chars`` and ``raw_title``. It is extracted and pre-aggregated per
    URL on the map side, so page bodies are never shuffled and repeated fetches collapse to one row.
    """
    version = col("version")
    fetches = issue_fetches(pages, base_url).withColumn(
        "version", when(is_usable(), struct(*FETCH_ORDER))
    )
    metadata = fetches.select(
        "issue_id",
        "version",
        is_http_ok().alias("answered"),
        when(version.isNotNull(), length("html")).alias("html_chars"),
        when(version.isNotNull(), extract_first_raw_title(col("html"))).alias(
            "raw_title"
        ),
    )
    latest = metadata.groupBy("issue_id").agg(
        bool_or("answered").alias("answered"),
        F.max(version)["fetch_id"].alias("fetch_id"),
        max_by("html_chars", version).alias("html_chars"),
        max_by("raw_title", version).alias("raw_title"),
    )
    page_status = (
        when(col("fetch_id").isNotNull(), "ok")
        .when(col("answered"), "empty")
        .when(col("answered").isNotNull(), "error")
        .otherwise("missing")
    )
    # Force a sort-merge join: Spark estimates size from the pre-explode rows and could broadcast billions of ids.
    joined = issue_ids.hint("merge").join(latest, "issue_id", "left")
    return joined.withColumn("page_status", page_status).drop("answered")


def with_summary(df: DataFrame) -> DataFrame:
    """Replace ``raw_title`` with the ``summary`` parsed from it, which is null if there is no title."""
    decoded = df.withColumn("raw_title", decode_entities(col("raw_title")))
    return decoded.withColumn("summary", extract_title_summary(col("raw_title"))).drop(
        "raw_title"
    )


def build_summaries(
    issue_ids: DataFrame, pages: DataFrame, base_url: str = BROWSE_URL
) -> DataFrame:
    """Add ``page_status`` and ``summary`` (null if not found) to a table of distinct issue ids."""
    return with_summary(lookup_pages(issue_ids, pages, base_url)).drop(
        "fetch_id", "html_chars"
    )


def found_summaries(
    issue_ids: DataFrame, pages: DataFrame, base_url: str = BROWSE_URL
) -> DataFrame:
    """Return ``issue_id`` and ``summary`` for a table of distinct issue ids, dropping those with no summary."""
    matched = lookup_pages(issue_ids, pages.filter(is_usable()), base_url).filter(
        col("raw_title").isNotNull()
    )
    return with_summary(matched).select("issue_id", "summary")


def page_titles(pages: DataFrame) -> DataFrame:
    """Extract and decode every ``title`` of each fetch, with a 1-based ``title_no``.

    Log rows are deduplicated after title extraction to avoid shuffling page bodies.
    """
    titles = pages.select(
        "fetch_id",
        posexplode(extract_raw_titles(col("html"))).alias("position", "raw_title"),
    )
    return titles.distinct().select(
        "fetch_id",
        (col("position") + 1).alias("title_no"),
        decode_entities(col("raw_title")).alias("title"),
    )
