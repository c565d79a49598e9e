import random
from datetime import date, datetime

import pytest

from reachpoint.llm import drop_blocked, judge_captures
from reachpoint.llm.url_filter import validity_intervals
from reachpoint.scale.limits import BROADCAST_VALUES, TASK_VALUES
from tests.llm.support import table
from tests.support import collect_sorted_rows

# All hosts and lists in this file are synthetic test data.


def day(day_of_month):
    return None if day_of_month is None else date(2024, 3, day_of_month)


def make_change_table(spark, rows):
    schema = "list_name string, entry string, verdict string, listed boolean, changed_on date"
    return table(spark, [(*row[:4], day(row[4])) for row in rows], schema)


def make_capture_table(spark, rows):
    return table(spark, rows, "capture_id bigint, url string, fetched_at timestamp_ntz")


def test_builds_validity_intervals_from_change_log(spark):
    history = [(True, d) for d in (2, 2, 4, 9)] + [(False, d) for d in (1, 6, 7, 9)]
    rows = [("l", "A.test./x/", "block", *change) for change in history]
    rows += [("l", "a.test/x", "allow", True, 12), (None, "b.test", "block", True, 3)]
    rows += [("l", "c.test", "block", True, None), ("l", "c.test", None, True, 1)]
    rows += [
        ("l", "c.test", "block", None, 1),
        *(("l", entry, "block", True, 1) for entry in (None, "")),
    ]
    assert collect_sorted_rows(
        validity_intervals(make_change_table(spark, rows)).drop("shape")
    ) == [
        (None, "b.test", True, day(3), None),
        ("l", "a.test/x", False, day(12), None),
        ("l", "a.test/x", True, day(2), day(6)),
        ("l", "a.test/x", True, day(9), day(12)),
    ]


def test_handles_url_variants_and_interval_boundaries(spark, capsys):
    changes_df = make_change_table(
        spark,
        [
            ("l", "bad.test", "block", True, 10),
            ("l", "bad.test", None, False, 20),
            ("l", "mixed.test/ads", "block", True, 1),
            ("m", "ok.bad.test", "allow", True, 1),
            ("l", "[::1]", "block", True, 1),
            ("l", "long.test/" + "a/" * 999, "block", True, 1),
        ],
    )
    blocked_urls = [
        " HTTPS://user:x@WWW.Bad.Test.:8080?q#f ",
        "long.test/" + "a/" * 100_000,
        "//mixed.test//ads/1 2",
        "http://mixed.test/ads?x=/y",
        "http://[::1]:80/",
    ]
    allowed_urls = [
        "http://notbad.test",
        "http://bad.test@good.test/bad.test",
        "http://ok.bad.test/x",
    ]
    allowed_urls += [
        "mixed.test/adsl",
        "mixed.test/ADS",
        "mixed.test?/ads",
        None,
        "",
        "://",
        "a b",
    ]
    rows = [
        (url, datetime(2024, 3, 15), url in blocked_urls)
        for url in blocked_urls + allowed_urls
    ]
    rows += [("bad.test", datetime(2024, 3, d, 23, 59), d == 19) for d in (9, 19)]
    rows += [("bad.test", datetime(2024, 3, d), d == 10) for d in (10, 20)]
    rows += [("bad.test", None, False)]
    captures_df = make_capture_table(
        spark, 2 * [(n or None, url, ts) for n, (url, ts, _) in enumerate(rows)]
    )

    verdicts = collect_sorted_rows(
        judge_captures(captures_df, changes_df).select("capture_id", "blocked")
    )
    assert verdicts == [(n or None, row[2]) for n, row in enumerate(rows)]
    allowed_df = drop_blocked(captures_df, changes_df)
    assert allowed_df.columns == captures_df.columns
    expected_counts = [(n, 2) for n, is_blocked in verdicts if not is_blocked]
    assert (
        collect_sorted_rows(allowed_df.groupBy("capture_id").count()) == expected_counts
    )
    judge_captures(captures_df, changes_df).explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


@pytest.mark.parametrize("broadcast_values", [10**6, 10])
def test_verdicts_match_change_log_replay(spark, configure, broadcast_values):
    configure(BROADCAST_VALUES.setting, broadcast_values)
    configure(TASK_VALUES.setting, 3200)
    rng = random.Random(0)

    def random_url():
        host = ".".join(
            [*rng.choices("ab", k=rng.randrange(3)), rng.choice("hhhxy"), "test"]
        )
        return "/".join([host, *rng.choices("pq", k=rng.randrange(3))])

    change_log = [
        (
            rng.choice("lm"),
            random_url(),
            rng.choice(["block", "allow"]),
            rng.random() < 0.6,
            rng.randint(2, 25),
        )
        for _ in range(150)
    ]
    rows = [
        (n, random_url(), datetime(2024, 3, rng.randint(1, 28), n % 24))
        for n in range(900)
    ]

    def replay_changes(url, fetched_at):
        state = {}
        for name, entry, verdict, listed, change_day in sorted(
            change_log, key=lambda c: (c[4], c[3], c[2])
        ):
            (host, *path), (url_host, *url_path) = entry.split("/"), url.split("/")
            is_match = (
                f".{url_host}".endswith(f".{host}") and url_path[: len(path)] == path
            )
            if is_match and change_day <= fetched_at.day:
                precedence = len(host), len(path), verdict == "block", name, entry
                state[name, entry] = listed and precedence
        return max(filter(None, state.values()), default=(0, 0, False, None, None))[2:]

    result_df = judge_captures(
        make_capture_table(spark, rows), make_change_table(spark, change_log)
    )
    assert collect_sorted_rows(
        result_df.select("capture_id", "blocked", "list_name", "entry")
    ) == [(n, *replay_changes(url, ts)) for n, url, ts in rows]


def test_empty_tables(spark):
    captures_df = make_capture_table(spark, [(1, "a.test", datetime(2024, 3, 5))])
    assert drop_blocked(captures_df, make_change_table(spark, [])).count() == 1
    changes_df = make_change_table(spark, [("l", "a.test", "block", True, 1)])
    assert judge_captures(make_capture_table(spark, []), changes_df).isEmpty()
