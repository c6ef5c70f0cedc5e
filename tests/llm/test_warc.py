"""Tests for WARC archives against a direct parse of the files, and for the index against a plain sort. All pages are synthetic."""

import gzip
import hashlib
import random
import re
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpus import documents, generate_text
from tests.support import to_multiset
from vaultwright.llm.run_merge import (
    loser_tree_merge,
    merge_runs,
    split_run_into_blocks,
)
from vaultwright.llm.urls import url_key
from vaultwright.llm.warc import read_index, read_warc, resolve_revisits, write_warc
from vaultwright.runtime import create_local_df

PAGE_SCHEMA = "page_id bigint, url string, html string, fetched_at timestamp_ntz"
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)
DUPLICATE_HTML = "<p>é</p>" * 20

PAGES = [
    *(
        (
            page_id,
            "http://www.example.com/news/",
            DUPLICATE_HTML,
            DST_GAP_TIMESTAMP - timedelta(days=page_id),
        )
        for page_id in range(10, 40)
    ),
    *(
        (
            page_id,
            f"https://site{page_id % 7}.example.org/{page_id}",
            generate_text(30, page_id),
            DST_GAP_TIMESTAMP,
        )
        for page_id in range(40, 80)
    ),
    *(
        (page_id, "https://example.net/", "x" * size, None)
        for page_id, size in ((1, 99), (2, 99), (3, 100), (4, 100))
    ),
    (5, None, None, None),
    (
        6,
        "http://example.com/a b\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\n\r\n",
        DST_GAP_TIMESTAMP,
    ),
    (7, "", generate_text(100_000, 7), None),
    (8, "http://example.com/twice", "y" * 200, None),
    (8, "http://example.com/twice", "y" * 200, None),
    (None, "http://example.com/no-id", DUPLICATE_HTML, None),
]


@pytest.fixture(scope="module")
def archive(spark_at_scale, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "a name with spaces"
    write_warc(
        documents(spark_at_scale, PAGES, PAGE_SCHEMA),
        str(archive_dir),
        file_bytes=5000,
        fan_in=4,
    )
    return archive_dir


@given(st.lists(st.lists(st.text("abé", max_size=3)).map(sorted), max_size=9))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(sum(runs, []))


def test_merge_splits_hot_key_across_bounded_range_partitions(spark):
    rng = random.Random(1)
    runs = [
        sorted(
            f"{rng.choice(['hot', 'hot', 'é', '😀', 'ｚ'])} {rng.random()}"
            for _ in range(60)
        )
        for _ in range(9)
    ]
    blocks = [
        block
        for run_id, lines in enumerate(runs)
        for block in split_run_into_blocks(str(run_id), lines, size=4)
    ]
    merged_df = merge_runs(
        spark.createDataFrame(pa.Table.from_batches(blocks)), fences_per_range=10
    ).rows
    assert sum(
        (row.lines for row in merged_df.orderBy("part", "position").collect()), []
    ) == sorted(sum(runs, []))
    assert max(
        line_count
        for _, line_count in merged_df.groupBy("part")
        .agg(F.sum(F.size("lines")))
        .collect()
    ) <= 4 * (10 + 9)


def test_pages_round_trip_and_revisits_refer_to_lowest_page_id(spark_at_scale, archive):
    original_ids = {**dict.fromkeys([*range(11, 40), None], 10), 4: 3}
    records_df = resolve_revisits(read_warc(spark_at_scale, str(archive)), "payload")
    assert to_multiset(
        records_df.select("page_id", "payload", "fetched_at", "original_page_id")
    ) == Counter(
        (
            page_id,
            (html or "").encode(),
            fetched_at or datetime(1970, 1, 1),
            original_ids.get(page_id),
        )
        for page_id, _, html, fetched_at in PAGES
    )


def test_files_can_be_read_sequentially_without_index(archive):
    record_counts = Counter()
    for path in archive.glob("*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
            size = int(fields["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[size : size + 4] == b"\r\n\r\n"
            )
            payload = remaining[:size].split(b"\r\n\r\n", 1)[1]
            remaining = remaining[size + 4 :]
            digest_matches = (
                fields["WARC-Payload-Digest"]
                == f"sha256:{hashlib.sha256(payload).hexdigest()}"
            )
            record_counts[
                fields["WARC-Type"], digest_matches, "WARC-Refers-To" in fields
            ] += 1
    assert record_counts == {
        ("response", True, False): len(PAGES) - 31,
        ("revisit", False, True): 31,
    }


def test_index_is_sorted_by_url_key_and_timestamp(spark, archive):
    index_rows = read_index(spark, str(archive)).orderBy("part", "position").collect()
    sort_keys = [(row.url_key, row.timestamp) for row in index_rows]
    assert (
        len({row.filename for row in index_rows}) > 4
        and len(sort_keys) == len(PAGES)
        and sort_keys == sorted(sort_keys)
    )
    history_df = read_warc(
        spark, str(archive), col("url_key") == "com,example)/news"
    ).orderBy("part", "position")
    assert [row.page_id for row in history_df.collect()] == list(range(39, 9, -1))


def test_existing_archive_is_not_overwritten(spark, archive):
    with pytest.raises(FileExistsError):
        write_warc(documents(spark, PAGES, PAGE_SCHEMA), str(archive))


def test_ignores_orphan_files_and_detects_corruption(spark, tmp_path):
    write_warc(create_local_df(spark, PAGES[:1], PAGE_SCHEMA), str(tmp_path))
    (path,) = tmp_path.glob("*.warc.gz")
    # Simulate an orphan file left by a failed task, then a corrupt archive file.
    (tmp_path / "lost-task.warc.gz").write_bytes(path.read_bytes()[:50])
    assert read_warc(spark, str(tmp_path)).count() == 1
    path.write_bytes(path.read_bytes()[:-9] + bytes(9))
    with pytest.raises(PythonException, match="zlib"):
        read_warc(spark, str(tmp_path)).collect()


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://user@WWW.Example.com:443/A/b/?z=1&a=2#top": "com,example)/a/b?a=2&z=1",
        "http://blog.example.com.:8080": "com,example,blog:8080)/",
        "example.com/a b": "com,example)/a%20b",
        "http://[::1]/x": "[::1])/x",
        None: ")/",
    }
    urls_df = create_local_df(spark, [(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key(col("url"))).collect()) == expected_keys
