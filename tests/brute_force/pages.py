"""Reference implementations of the crawl log jobs, using Python's HTML parser."""

from __future__ import annotations

import re
from collections import Counter, namedtuple
from datetime import timedelta
from functools import cache
from html.parser import HTMLParser

from tests.brute_force.corpus import group_by, project

BASE = "https://issues.example.org/browse/"

Fetch = namedtuple("Fetch", "fetch_id url status html fetched_at stored_at")


class _TitleParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.found, self.inside = [], False

    def handle_starttag(self, tag, attrs):
        if tag == "title":
            self.found.append("")
            self.inside = True

    def handle_endtag(self, tag):
        self.inside = self.inside and tag != "title"

    def handle_data(self, data):
        if self.inside:
            self.found[-1] += data


@cache
def titles(page):
    parser = _TitleParser()
    parser.feed(page or "")
    parser.close()
    return parser.found


def cut(title, default_end=None):
    return title[
        title.find("]") + 1 : title.index("- ASF") if "- ASF" in title else default_end
    ]


def summary_of(fetch):
    return cut(titles(fetch.html)[0]) if fetch and titles(fetch.html) else None


def usable(fetch):
    return fetch.status == 200 and bool(fetch.html)


def latest(attempts):
    return max(
        attempts, key=lambda fetch: (fetch.fetched_at, fetch.fetch_id), default=None
    )


@cache
def fetches(tables):
    return [Fetch(*row) for row in set(tables["issue_pages"])]


@cache
def _fetches_by_url(tables):
    return group_by(fetches(tables), lambda fetch: fetch.url)


def fetches_of(tables, issue_id):
    return _fetches_by_url(tables).get(BASE + issue_id, [])


def latest_usable_fetch(tables, issue_id):
    return latest(filter(usable, fetches_of(tables, issue_id)))


def audited_ids(tables):
    return [
        issue_id for issue_id, _, _ in tables["issue_labels"] if issue_id is not None
    ]


def harvest_labelled_summaries(tables):
    return [
        (issue_id, summary_of(latest_usable_fetch(tables, issue_id)))
        for issue_id in audited_ids(tables)
    ]


def harvest_new_issues(tables):
    for range_id, project_key, start, end in tables["issue_ranges"]:
        if None not in (project_key, start, end):
            for number in range(start, end):
                yield range_id, number - start, f"{project_key}-{number}", summary_of(
                    latest_usable_fetch(tables, f"{project_key}-{number}")
                )


def expand_issue_ranges(tables):
    counts = Counter(row[2] for row in harvest_new_issues(tables))
    return [(issue_id, BASE + issue_id, count) for issue_id, count in counts.items()]


def lookup_issue_pages(tables):
    for issue_id in set(audited_ids(tables)):
        statuses = {fetch.status for fetch in fetches_of(tables, issue_id)}
        if page := latest_usable_fetch(tables, issue_id):
            yield issue_id, "ok", page.fetch_id, len(page.html)
        else:
            yield issue_id, (
                "empty" if 200 in statuses else "error" if statuses else "missing"
            ), None, None


def harvest_coverage(tables):
    for project_key, rows in group_by(
        lookup_issue_pages(tables), lambda row: project(row[0])
    ).items():
        statuses = Counter(row[1] for row in rows)
        summary_count = sum(
            summary_of(latest_usable_fetch(tables, row[0])) is not None for row in rows
        )
        yield project_key, len(rows), statuses["ok"], statuses["empty"], statuses[
            "error"
        ], statuses["missing"], summary_count


def misdirected_pages(tables):
    for issue_id in set(audited_ids(tables)):
        if (page := latest_usable_fetch(tables, issue_id)) and titles(page.html):
            tag = re.match(r"(?a)\s*\[([^\]]+)\]", titles(page.html)[0])
            if not tag or tag[1] != issue_id:
                yield issue_id, page.fetch_id, titles(page.html)[0], tag and tag[1]


def extract_page_titles(tables):
    return [
        (fetch.fetch_id, *title)
        for fetch in fetches(tables)
        for title in enumerate(titles(fetch.html), start=1)
    ]


def cut_title_summaries(tables):
    for fetch in fetches(tables):
        if fetch.status == 200 and titles(fetch.html):
            title = titles(fetch.html)[0]
            yield fetch.fetch_id, cut(title), cut(
                title, -1
            ), "]" in title, "- ASF" in title


def merge_harvested_summaries(tables):
    updates = {
        issue_id: summary
        for issue_id, summary in harvest_labelled_summaries(tables)
        if summary is not None
    }
    existing_by_id = group_by(tables["issue_summaries"], lambda row: row[0])
    yield from (
        (*row[:2], "kept") for row in tables["issue_summaries"] if row[0] not in updates
    )
    for issue_id, summary in updates.items():
        old_summaries = {row[1] for row in existing_by_id.get(issue_id, [])}
        yield issue_id, summary, (
            "inserted"
            if not old_summaries
            else "unchanged" if old_summaries == {summary} else "updated"
        )


def resume_harvest(tables):
    target_ids = {
        *audited_ids(tables),
        *(row[0] for row in expand_issue_ranges(tables)),
    }
    for issue_id in target_ids - {
        row[0] for row in tables["issue_summaries"] if row[1] is not None
    }:
        if not latest_usable_fetch(tables, issue_id):
            attempts = fetches_of(tables, issue_id)
            last_fetch = latest(attempts)
            yield issue_id, BASE + issue_id, len(
                attempts
            ), last_fetch and last_fetch.status, last_fetch and last_fetch.fetched_at


def issue_fetches(tables):
    url_pattern = re.compile(re.escape(BASE) + "[A-Z0-9]+-[0-9]+")
    valid_fetches = [
        fetch
        for fetch in fetches(tables)
        if usable(fetch) and url_pattern.fullmatch(fetch.url)
    ]
    return group_by(valid_fetches, lambda fetch: fetch.url.removeprefix(BASE))


def stream_page_summaries(tables):
    for issue_id, group in issue_fetches(tables).items():
        yield issue_id, latest(group).fetch_id, latest(group).fetched_at, summary_of(
            latest(group)
        )


def stream_fetch_outcomes(tables):
    fetches_by_hour = group_by(
        fetches(tables),
        lambda fetch: fetch.fetched_at.replace(minute=0, second=0, microsecond=0),
    )
    for hour, group in fetches_by_hour.items():
        usable_count = sum(map(usable, group))
        failed_count = sum(fetch.status != 200 for fetch in group)
        late_count = sum(
            fetch.stored_at - fetch.fetched_at > timedelta(hours=1) for fetch in group
        )
        yield hour, usable_count, len(
            group
        ) - usable_count - failed_count, failed_count, late_count
