"""Tests that sketch estimates stay within their error bounds."""

from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from tests.awkward_data import md5
from tests.support import to_multiset
from vaultwright import Table
from vaultwright.sketches.key_filter import (
    build_key_filter,
    key_filter_table,
    probe_key_filter,
)


def test_key_filter_is_compact_and_probe_does_not_scan_hub(spark, vault):
    hub = Table("hub", {"key": "string"})
    vault.save(hub.name, spark.range(200_000).selectExpr("md5(string(id)) AS key"))
    build_key_filter(vault, hub)
    filter_files = vault.read(key_filter_table(hub)).inputFiles()
    assert (
        sum(Path(urlsplit(uri).path).stat().st_size for uri in filter_files)
        < 2.5 * 200_000
    )

    candidates_df = spark.range(150_000, 250_000).selectExpr(
        "id", "md5(string(id)) AS key"
    )
    probed_df = probe_key_filter(vault.snapshot(), hub, candidates_df)
    assert set(probed_df.inputFiles()) == set(filter_files)
    confusion_matrix = to_multiset(probed_df.selectExpr("id < 200000", "maybe_stored"))
    assert (
        confusion_matrix[True, True] == 50_000 and confusion_matrix[False, True] < 150
    )
