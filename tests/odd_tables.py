"""Small input tables covering edge cases. All IDs, texts, pages and malformed CSV files are synthetic."""

from __future__ import annotations

import csv
import html
import io
import random
from datetime import UTC, datetime, timedelta

from bugsift.functions.issues import BROWSE_URL

START = datetime(2024, 3, 30, 22, 0, tzinfo=UTC)

BUG_WORDS = (
    "crashes fails leaking broken hangs wrong exception corrupted timeouts".split()
)
OTHER_WORDS = "adding supports documentation refactoring upgrade cleanup faster optional renamed".split()
SHARED_WORDS = "the cache of indexes when saving not parser queries in relational ponies using it's".split()
CLASSES = ["BUG", "BUG", "BUG", "RFE", "IMPROVEMENT", "TASK", "DOCUMENTATION"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "123",
    "s is as",
    "[UI] Crash in v2 [win] on save",
    "x [a\nb] crashes\r\nfails",
    "] backwards [ crashes",
    "[AB-12]x[ui]y [ok\t] [a\u2028b] hangs",
    'Can\'t open "my-file", a"b',
    "log4j >= 1.2 c++ <tag> back\\slash\\",
    "Slow - ASF JIRA",
    "ASF, JIRA basf jirafe asf\njira asf\tjira asf7jira",
    "tab\tvertical\vfeed\fno\xa0break lone\rreturn",
    "ÜBER Ärger café café 索引 🔥🔥 🔥🔥🔥 ٣٤٥ ￦￦￦",
    "NULL",
    '"',
    "#comment, really",
    "crashes " * 300 + "[" * 50,
]
EDGE_CASE_IDS = [
    None,
    "",
    "-7",
    "NOHYPHEN",
    "ab-1",
    " AB-1",
    "AB-1 ",
    "AB-1-2",
    "É/X=1-3",
    "AB-2\n",
]

EDGE_CASE_PAGES = [
    "<html><body>no title</body></html>",
    "<title></title>",
    "<TITLE lang='a>b'\n>[AB-1] Upper\ncase - ASF JIRA</TITLE >",
    "<!-- <title>comment</title> --><title>[AB-1] After a comment - ASF JIRA</title>",
    '<script type="x">let t = "<title>script</title>";</script><title>Plain crashes</title>',
    "<style>/* <title>style</title> */</style><title>a - ASF [x]</title>",
    '<meta content="<title>attribute</title>"><titles>no</titles><title>[AB-8] [ui] Fix - ASF JIRA</title>',
    "<title>[AB-1] &amp;lt; &eacute; &#x1F41B; &#8594; R&D &nosuch; & &#93; - ASF JIRA</title>",
    "<title>&#91;AB-1&#93; encoded marks &#45; ASF JIRA</title>",
    "<title>[AB-1] First - ASF JIRA</title> 1 < 2 <p>it's <svg><title>Second</title></svg>",
    "<p>cut off</p><title>[AB-1] never closed 🔥",
    "<title>]</title>",
    "<div class='x'>filler</div>" * 4000
    + "<title>[AB-1] Late title - ASF JIRA</title>",
]


def _random_summary(rng: random.Random, classified: str | None) -> str:
    class_words = (
        BUG_WORDS if (classified == "BUG") != (rng.random() < 0.15) else OTHER_WORDS
    )
    rare_word = "".join(rng.choices("bkmz", k=3)) + "ex"
    words = [
        *rng.choices(class_words, k=rng.randint(1, 3)),
        *rng.choices(SHARED_WORDS, k=3),
        rare_word,
    ]
    return f" {' '.join(words).capitalize()} "


def _sheet(header: str, records: list[tuple], newline: str = "\n") -> str:
    lines = [header]
    for record in records:
        line = io.StringIO()
        csv.writer(line).writerow(record)
        lines.append(line.getvalue().removesuffix("\r\n"))
    return newline.join(lines) + newline


def _issue_tables(rng: random.Random) -> tuple[list[tuple], list[tuple], list[tuple]]:
    labels, summaries, hand_labels = [], [], []
    for project, size in (("AB", 110), ("CD", 60), ("X2", 30)):
        for number in range(1, size):
            classified = rng.choice(CLASSES)
            labels.append(
                (
                    f"{project}-{number}",
                    classified,
                    rng.choice([classified, "BUG", "TASK", None]),
                )
            )
            if number % 6:
                summaries.append(
                    (
                        f"{project}-{number}",
                        _random_summary(rng, classified),
                        str(number),
                    )
                )
        for number in range(500, 500 + size, 2):
            classified = (
                "BUG" if 520 <= number < 570 else rng.choice(["BUG", "NUG", "NUG"])
            )
            hand_labels.append(
                (
                    f"{project}-{number}",
                    _random_summary(rng, classified),
                    classified,
                    str(number),
                )
            )
    for number, text in enumerate(EDGE_CASE_TEXTS):
        labels.append(
            (
                f"ODD-{number}",
                rng.choice(["BUG", "bug", "BUG ", "UNKNOWN", None]),
                "bug",
            )
        )
        summaries.append((f"ODD-{number}", text, None))
        hand_labels.append(
            (
                f"ODD-{number + 10}",
                text,
                rng.choice(["BUG", " NUG", "?", "", None]),
                None,
            )
        )
    for issue_id in EDGE_CASE_IDS:
        labels.append((issue_id, "BUG", "(none)"))
        summaries.append((issue_id, _random_summary(rng, "BUG"), "0"))
        hand_labels.append((issue_id, _random_summary(rng, "NUG"), "NUG", "0"))
    labels += (
        [("AB-3", "BUG", "BUG")] * 7
        + [("AB-3", "RFE", "BUG")] * 2
        + rng.sample(labels, 15)
    )
    summaries += [("AB-3", " repeated crashes ", "1")] * 4 + rng.sample(summaries, 15)
    summaries += [
        ("CD-7", " page crashes saving 7 ", "1"),
        ("CD-12", " page crashes saving 12 ", "1"),
    ] * 2
    hand_labels += [
        ("AB-0530", "same number", "BUG", "1"),
        ("AB-" + "9" * 19, "too long", "BUG", "1"),
    ]
    hand_labels += rng.sample(hand_labels[:-2], 8)
    return labels, summaries, hand_labels


def _pages(rng: random.Random) -> list[tuple]:
    def render_page(issue_id: str, summary: str) -> str:
        return f"<html><head><title>[{issue_id}]{html.escape(summary)}- ASF JIRA</title></head></html>"

    fetches = [
        (f"AB-{number + 1}", 200, body, number)
        for number, body in enumerate(EDGE_CASE_PAGES)
    ]
    fetches += [
        (f"CD-{i}", 200, render_page("CD-0", f" page crashes saving {i} "), i)
        for i in range(5, 20)
    ]
    fetches += [
        (
            f"NEW-{i}",
            200,
            render_page("NEW-0", _random_summary(rng, rng.choice(CLASSES))),
            70,
        )
        for i in range(8)
    ]
    fetches += [
        ("X2-1", 200, render_page("X2-1", f" probe {minute} "), minute)
        for minute in range(0, 400, 9)
    ]
    fetches += [
        ("AB-18", 200, render_page("AB-18", " good, then failing "), 1),
        ("AB-18", 503, "<title>Unavailable</title>", 90),
        ("AB-24", 200, render_page("AB-24", " same instant, lower id "), 5),
        ("AB-24", 200, render_page("AB-24", ' same instant,\r\n"higher" id '), 5),
        ("AB-30", 200, "", 2),
        ("AB-30", 404, None, 3),
        ("AB-36", 200, None, 2),
        ("AB-42", 500, "oops", 1),
        ("AB-42", None, None, 2),
        ("AB-48", 200, render_page("AB-48", " had a title "), 1),
        ("AB-48", 200, "<p>lost its title</p>", 2),
        ("NEW-9", 200, render_page("NEW-9", " zzzz "), 2),
        ("NEW-10", 429, "slow down", 2),
        *(
            (url_suffix, 200, render_page("AB-54", " other address "), 4)
            for url_suffix in ("AB-54/", "AB-54?x=1", "ab-1", "", "-7")
        ),
    ]
    rows = []
    for fetch_id, (url_suffix, status, body, minute) in enumerate(fetches):
        fetched_at = START + timedelta(minutes=minute)
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(hours=1),
                timedelta(hours=1, microseconds=1),
                timedelta(days=9),
            ]
        )
        rows.append(
            (
                fetch_id,
                BROWSE_URL + url_suffix,
                status,
                body,
                fetched_at,
                fetched_at + delay,
            )
        )
    rows.append(
        (
            -1,
            "https://issues.example.org/projects",
            200,
            "<title>Projects</title>",
            START,
            START,
        )
    )
    rows += rng.sample(rows, 25)
    rng.shuffle(rows)
    return rows


def _uploads(
    labels: list[tuple], summaries: list[tuple], hand_labels: list[tuple]
) -> list[tuple]:
    label_header = "ID,CLASSIFIED,TYPE"
    summary_header = ",ID,SUMMARY"
    hand_label_header = ",ID,SUMMARY,CLASSIFIED"
    hand_label_csv = _sheet(
        hand_label_header, [(row[3], *row[:3]) for row in hand_labels[60:]], "\r\n"
    )
    files = [
        ("labels", 5, _sheet(label_header, labels[40:])),
        (
            "labels",
            9,
            f"{label_header}\r\nAB-1,RFE,\r\nUP-1,BUG,BUG\r\n\r\nAB-1,TASK,RFE\r\nAB-1,,BUG\r\n,BUG,BUG",
        ),
        (
            "labels",
            2,
            f"{label_header}\nAB-1,SPEC,BUG\nUP-1,RFE,RFE\nUP-2,BUG\nUP-3,BUG,BUG,extra\nUP-4,BUG,BUG,\n",
        ),
        (
            "labels",
            2,
            f'{label_header}\nUP-2,"",TASK\nUP-2,TEST,"TEST"\n \n""\n,,\nAB-3,"a,""b""\n",x\n\n\n',
        ),
        ("labels", 1, label_header),
        ("labels", 1, f"{label_header.lower()}\nAB-2,BUG,BUG\n"),
        ("labels", 1, f"\n{label_header}\nAB-2,BUG,BUG\n"),
        (
            "summaries",
            1,
            _sheet(summary_header, [(row[2], *row[:2]) for row in summaries]),
        ),
        ("summaries", 1, f"{summary_header}\r\n"),
        ("summaries", 1, f"{hand_label_header}\n0,AB-50,wrong folder,BUG\n"),
        ("summaries", 1, None),
        (
            "hand",
            1,
            _sheet(hand_label_header, [(row[3], *row[:3]) for row in hand_labels[:60]]),
        ),
        ("hand", 1, hand_label_csv),
        ("hand", 3, hand_label_csv),
        ("hand", 1, ""),
        (
            "hand",
            1,
            f"\N{ZERO WIDTH NO-BREAK SPACE}{hand_label_header}\n0,AB-50,marked,BUG\n",
        ),
        ("notes", 1, "unknown,kind\n"),
    ]
    return [
        (upload_id, kind, f"{kind}.csv", START + timedelta(days=day), content)
        for upload_id, (kind, day, content) in enumerate(files)
    ]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    labels, summaries, hand_labels = _issue_tables(rng)
    max_int64 = 2**63 - 1
    ranges = [
        ("NEW", 0, 12),
        ("NEW", 6, 14),
        ("NEW", 6, 14),
        ("AB", 1, 15),
        ("NEW", 5, 5),
        ("NEW", 9, 2),
    ]
    ranges += [(None, 1, 3), ("NEW", None, 3), ("NEW", 1, None)]
    ranges += [("a b", -2, 1), ("", 7, 8), ("BIG", max_int64 - 2, max_int64)]
    return {
        "issue_labels": labels,
        "issue_summaries": summaries,
        "hand_labelled": hand_labels,
        "issue_pages": _pages(rng),
        "issue_ranges": [(range_id, *bounds) for range_id, bounds in enumerate(ranges)],
        "csv_uploads": _uploads(labels, summaries, hand_labels),
    }
