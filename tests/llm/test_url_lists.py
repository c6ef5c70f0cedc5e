"""Tests for URL verdicts against a reference that replays the lists for each capture. All lists and URLs are synthetic."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.llm.corpus import documents
from tests.support import to_multiset, get_executed_plan
from vaultwright.llm import url_lists
from vaultwright.runtime import create_local_df

ENTRY_SCHEMA = "list_name string, pattern string, dated timestamp_ntz, listed boolean"
CAPTURE_SCHEMA = "url string, fetched_at timestamp_ntz"
START = datetime(2024, 3, 10, 2, 30)
UNLISTED_VERDICT = False, None, None, None


def timestamp_after(seconds):
    return START + timedelta(seconds=seconds)


def collect_verdicts(spark, captures, entries):
    input_dfs = documents(spark, captures, CAPTURE_SCHEMA), documents(
        spark, entries, ENTRY_SCHEMA
    )
    verdicts_df = url_lists.apply_url_lists(
        *input_dfs, blocking=["malware", "spam"], allowing=["reviewed"]
    )
    return to_multiset(
        verdicts_df.select(
            "url", "fetched_at", "blocked", "list_name", "pattern", "valid_from"
        )
    )


def compute_expected_verdict(url, fetched_at, entries):
    host, *path = url.removeprefix("https://").split("/")
    sorted_entries = sorted(
        (entry for entry in entries if entry[2] <= fetched_at),
        key=lambda entry: entry[2:],
    )
    matches = []
    for list_name, pattern, valid_from, listed in {
        entry[:2]: entry for entry in sorted_entries
    }.values():
        domain, *prefix = pattern.split("/")
        if (
            listed
            and f".{host}".endswith(f".{domain}")
            and path[: len(prefix)] == prefix
        ):
            matches.append(
                (
                    len(prefix),
                    len(domain),
                    list_name != "reviewed",
                    list_name,
                    pattern,
                    valid_from,
                )
            )
    return max(matches)[2:] if matches else UNLISTED_VERDICT


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_point_in_time_verdicts_match_reference_across_time_scales(request, session):
    rng = random.Random(1)

    def random_host_and_path():
        host = rng.choice(
            ["hot.example.com"] * 4
            + ["example.com", "a.hot.example.com", "shot.example.com", "x.org"]
        )
        return "/".join([host, *rng.choices(["a", "ab"], k=rng.choice([0, 0, 1, 2]))])

    def random_timestamp():
        return timestamp_after(
            rng.choice([-1, 1])
            * rng.randrange(rng.choice([20, 5000, 300_000, 2_000_000_000]))
        )

    entries = [
        (
            rng.choice(["malware", "spam", "reviewed"]),
            random_host_and_path(),
            random_timestamp(),
            rng.random() < 0.3,
        )
        for _ in range(900)
    ]
    captures = [
        (f"https://{random_host_and_path()}", random_timestamp()) for _ in range(600)
    ]
    expected = Counter(
        (*capture, *compute_expected_verdict(*capture, entries)) for capture in captures
    )
    assert {row[2:4] for row in expected} == {
        (True, "malware"),
        (True, "spam"),
        (False, "reviewed"),
        (False, None),
    }
    assert (
        collect_verdicts(request.getfixturevalue(session), captures, entries)
        == expected
    )


def test_handles_edge_case_urls_and_entries_without_python_udfs_or_cross_joins(
    spark, monkeypatch
):
    plans, original_staged = [], url_lists.staged

    def recording_staged(df, name, **metrics):
        plans.append(get_executed_plan(df))
        return original_staged(df, name, **metrics)

    monkeypatch.setattr(url_lists, "staged", recording_staged)
    entries = [
        *[("spam", "HTTP://Example.COM./", START, True)] * 2,
        *(("spam", pattern, START, True) for pattern in (None, "", "/path")),
        ("unnamed list", "example.org", START, True),
        (None, "example.org", START, True),
        ("spam", "example.org", None, True),
        ("spam", "example.org", START, None),
    ]
    matched_urls = [
        "ftp://me@WWW.example.com:21?x#y",
        "example.com",
        "example.com",
        "http://example.com" + "/a" * 20_000,
    ]
    unmatched_urls = [
        None,
        "",
        "/path",
        "http://example.com@example.org/",
        "http://example.org/example.com",
        "::: %",
    ]
    blocked = [(url, timestamp_after(0.5)) for url in matched_urls]
    unlisted = [
        *((url, START) for url in unmatched_urls),
        ("example.com", None),
        ("example.com", timestamp_after(-0.5)),
    ]
    assert collect_verdicts(spark, blocked + unlisted, entries) == Counter(
        [
            *((*row, True, "spam", "example.com", START) for row in blocked),
            *((*row, *UNLISTED_VERDICT) for row in unlisted),
        ]
    )
    assert plans and not any(
        operator in plan
        for plan in plans
        for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_handles_empty_entries_or_captures(spark):
    assert collect_verdicts(spark, [("example.com", START)], []) == {
        ("example.com", START, *UNLISTED_VERDICT): 1
    }
    assert not collect_verdicts(spark, [], [("spam", "example.com", START, True)])


def test_builds_validity_intervals_from_entries(spark):
    changes = [(0, True), (10, False), (20, False), (20, True), (900_000, True)]
    entries_df = create_local_df(
        spark,
        [
            ("spam", "example.com", timestamp_after(seconds), listed)
            for seconds, listed in changes
        ],
        ENTRY_SCHEMA,
    )
    intervals_df = url_lists.build_validity_intervals(entries_df).select(
        "valid_from", "valid_to"
    )
    assert sorted(to_multiset(intervals_df)) == [
        (START, timestamp_after(10)),
        (timestamp_after(20), timestamp_after(900_000)),
        (timestamp_after(900_000), None),
    ]
