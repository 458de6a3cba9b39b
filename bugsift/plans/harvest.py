"""Jobs that extract issue summaries from the crawler's fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    nullif,
    regexp_extract,
    struct,
)

from bugsift.functions.issues import issue_url
from bugsift.functions.titles import (
    SITE_MARKER,
    TAG_END,
    decode_entities,
    extract_first_raw_title,
    extract_title_summary,
)
from bugsift.operators.corpus import count_copies
from bugsift.operators.expansion import expand_copies
from bugsift.operators.merges import merge_summaries
from bugsift.operators.ordering import index_rows
from bugsift.operators.pages import (
    FETCH_ORDER,
    PAGE_STATUSES,
    build_summaries,
    found_summaries,
    is_usable,
    issue_fetches,
    lookup_pages,
    page_titles,
)
from bugsift.operators.relational import union_all
from bugsift.operators.skew import find_hot_keys_from_counts, lookup_join
from bugsift.plans.inputs import read_audited_ids, read_requested_issues, with_project
from bugsift.runtime import shuffle_width
from bugsift.sources.csv_files import write_project_sheets
from bugsift.sources.store import Table
from bugsift.sources.tables import read_table
from bugsift.sources.workspace import checkpoint, resolve_output_dir


def _publish_harvest(
    sheet_rows: DataFrame, harvested: DataFrame, output_dir: str | None
) -> None:
    output_path = resolve_output_dir(sheet_rows.sparkSession, output_dir)
    write_project_sheets(sheet_rows, f"{output_path}/sheets")
    failed_pages = harvested.filter(col("page_status") != "ok").select(
        "issue_id", "page_status"
    )
    Table(sheet_rows.sparkSession, f"{output_path}/failed_pages").replace(failed_pages)


def harvest_labelled_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the summary from the page title, or null if missing, for every label row with an issue id.

    The label table has no text, so this job supplies it. The rows are written to ``sheets`` as
    per-project CSV files; ``failed_pages`` lists the ids that have no usable page.
    """
    labels = read_table(spark, data_dir, "issue_labels").filter(
        col("issue_id").isNotNull()
    )
    pages = read_table(spark, data_dir, "issue_pages")
    harvested = checkpoint(build_summaries(count_copies(labels, "issue_id"), pages))
    sheet_rows = index_rows(
        with_project(harvested.drop("page_status")), ["issue_id"], by=["project"]
    )
    _publish_harvest(sheet_rows, harvested, output_dir)
    return expand_copies(harvested, "issue_id", "summary")


def harvest_new_issues(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the summary, or null if missing, of every issue in the requested ranges for manual labelling.

    The rows are written to ``sheets`` as per-project CSV files, indexed by position within their
    range; ``failed_pages`` lists the ids that have no usable page.
    """
    requested = read_requested_issues(spark, data_dir)
    request_counts = count_copies(requested, "issue_id")
    harvested = checkpoint(
        build_summaries(request_counts, read_table(spark, data_dir, "issue_pages"))
    )
    summaries = harvested.select("issue_id", "summary").dropna()
    hot_keys = find_hot_keys_from_counts(harvested, "issue_id")
    enriched = checkpoint(
        lookup_join(requested, summaries, "issue_id", hot_keys, "left")
    )
    sheet_rows = with_project(enriched).repartitionByRange(
        shuffle_width(spark), "project", "range_id", "row_index"
    )
    _publish_harvest(sheet_rows, harvested, output_dir)
    return enriched.select("range_id", "row_index", "issue_id", "summary")


def merge_harvested_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the audited issues' harvested summaries into ``summaries``, a stored copy of the summary table.

    Existing values are preserved when a page yields no summary, so a failed fetch causes no data loss.
    ``action`` records whether a row was inserted, updated, matched but unchanged, or kept without a match.
    """
    table = Table(spark, f"{resolve_output_dir(spark, output_dir)}/summaries")
    if not table.exists():
        table.replace(
            read_table(spark, data_dir, "issue_summaries").select("issue_id", "summary")
        )
    updates = found_summaries(
        read_audited_ids(spark, data_dir), read_table(spark, data_dir, "issue_pages")
    )
    return table.replace(merge_summaries(table.read(), updates)).read()


def resume_harvest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the audited or requested issues that have neither a summary nor a usable page to ``work_list``.

    Each row includes the attempt count and the latest fetch status, so the crawler can back off.
    The sources are unioned and aggregated once per id to avoid skew from frequently fetched URLs.
    """
    labels, summaries = (
        read_table(spark, data_dir, name)
        for name in ("issue_labels", "issue_summaries")
    )
    target_ids = labels.select("issue_id").unionByName(
        read_requested_issues(spark, data_dir).select("issue_id")
    )
    fetches = issue_fetches(read_table(spark, data_dir, "issue_pages"))
    status_records = union_all(
        target_ids.withColumns({"wanted": lit(True), "done": lit(False)}),
        summaries.filter(col("summary").isNotNull()).select(
            "issue_id", lit(True).alias("done")
        ),
        fetches.select(
            "issue_id", *FETCH_ORDER, "status", is_usable().alias("done")
        ).distinct(),
    )
    grouped_by_issue = status_records.filter(col("issue_id").isNotNull()).groupBy(
        "issue_id"
    )
    issue_status = grouped_by_issue.agg(
        (bool_or("wanted") & ~bool_or("done")).alias("pending"),
        count("fetch_id").alias("attempts"),
        F.max(struct(*FETCH_ORDER, "status")).alias("last"),
    )
    pending_issues = issue_status.filter("pending").select(
        "issue_id",
        issue_url(col("issue_id")).alias("url"),
        "attempts",
        col("last.status").alias("last_status"),
        col("last.fetched_at").alias("last_fetched_at"),
    )
    return (
        Table(spark, f"{resolve_output_dir(spark, output_dir)}/work_list")
        .replace(pending_issues)
        .read()
    )


def expand_issue_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per requested issue, with its URL and the number of ranges that include it."""
    issues = (
        read_requested_issues(spark, data_dir)
        .groupBy("issue_id")
        .agg(count("*").alias("range_count"))
    )
    return issues.select(
        "issue_id", issue_url(col("issue_id")).alias("url"), "range_count"
    )


def lookup_issue_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each audited issue's latest usable fetch, or the failure reason: empty body, error or never fetched."""
    pages = lookup_pages(
        read_audited_ids(spark, data_dir), read_table(spark, data_dir, "issue_pages")
    )
    return pages.select("issue_id", "page_status", "fetch_id", "html_chars")


def harvest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each project's audited issues by page status, along with the number that yield a summary."""
    pages = lookup_pages(
        read_audited_ids(spark, data_dir), read_table(spark, data_dir, "issue_pages")
    )
    return (
        with_project(pages)
        .groupBy("project")
        .agg(
            count("*").alias("issues"),
            *(
                count_if(col("page_status") == status).alias(f"{status}_pages")
                for status in PAGE_STATUSES
            ),
            count("raw_title").alias("with_summary"),
        )
    )


def misdirected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audited issues whose page title does not start with the expected issue id tag.

    The harvest still extracts a summary from these titles, even though they belong to a sign-in page
    or another issue. ``shown_id`` is the content of the title's tag, or null if there is no tag.
    """
    pages = lookup_pages(
        read_audited_ids(spark, data_dir),
        read_table(spark, data_dir, "issue_pages").filter(is_usable()),
    )
    has_expected_tag = col("raw_title").startswith(
        concat(lit("["), "issue_id", lit(TAG_END))
    )
    title = decode_entities(col("raw_title"))
    titles = pages.filter(~has_expected_tag).select(
        "issue_id", "fetch_id", title.alias("title")
    )
    shown_id = nullif(regexp_extract("title", r"\A\s*+\[([^\]]*+)\]", 1), lit(""))
    return titles.withColumn("shown_id", shown_id).filter(
        ~col("shown_id").eqNullSafe(col("issue_id"))
    )


def extract_page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the decoded text of every title element in every fetch, regardless of HTTP status."""
    return page_titles(read_table(spark, data_dir, "issue_pages"))


def cut_title_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the summary from each successful fetch's first title, with flags for the issue tag and site marker.

    ``legacy_summary`` reproduces older harvests, which dropped the last character when the site marker
    was missing. A title without the tag and marker usually indicates a sign-in page rather than an issue.
    """
    pages = read_table(spark, data_dir, "issue_pages").filter(is_usable())
    first_title = explode(array_compact(array(extract_first_raw_title(col("html")))))
    title = col("title")
    titles = (
        pages.select("fetch_id", first_title.alias("title"))
        .distinct()
        .withColumn("title", decode_entities(title))
    )
    return titles.select(
        "fetch_id",
        extract_title_summary(title).alias("summary"),
        extract_title_summary(title, chop_last=True).alias("legacy_summary"),
        title.contains(TAG_END).alias("has_tag"),
        title.contains(SITE_MARKER).alias("has_marker"),
    )


JOBS = (
    harvest_labelled_summaries,
    harvest_new_issues,
    merge_harvested_summaries,
    resume_harvest,
    expand_issue_ranges,
    lookup_issue_pages,
    harvest_coverage,
    misdirected_pages,
    extract_page_titles,
    cut_title_summaries,
)
