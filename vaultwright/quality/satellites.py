"""Check that each link satellite records exactly the versions in the history satellite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, struct, when

from vaultwright.model import CHANGE_TIME, ROW_HASH, Link, Satellite, VaultModel
from vaultwright.operators.skew import salted_join
from vaultwright.plans.inspection import union_tables
from vaultwright.sources.vault import Snapshot


def satellites_out_of_step(tables: Snapshot, model: VaultModel) -> DataFrame:
    """Return mismatches, with row counts, between the history satellite and the link satellites of its hub.

    A link satellite row matches a version if their source, change time, action and row hash are equal and
    the link connects their keys. Comparisons are null-safe. Unmatched rows are reported as 'no_link' or
    'no_version', and unmatched versions as 'not_recorded'. Duplicates neither cause nor mask a mismatch.
    """
    parents = {satellite: model.parent_of(satellite) for satellite in model.satellites}
    link_satellites = [
        s
        for s, link in parents.items()
        if isinstance(link, Link) and model.history.key in link.hub_keys
    ]
    if not link_satellites:
        raise ValueError(f"{model.name} has no link satellites")
    return union_tables(
        {
            satellite.name: _find_satellite_faults(tables, model, satellite)
            for satellite in link_satellites
        }
    )


def _find_satellite_faults(
    tables: Snapshot, model: VaultModel, satellite: Satellite
) -> DataFrame:
    hub_key = model.history.key
    satellite_df = tables.read(model.table(satellite))
    change = struct(
        *satellite_df.drop(satellite.key, *satellite.attributes).columns
    ).alias("change")
    link_key_struct = struct(col(satellite.key).alias("key"))
    hub_key_struct = struct(col(hub_key).alias("key"))
    keyed_df = satellite_df.select(link_key_struct.alias("link"), change)
    link_to_hub_df = (
        tables.read(model.table(model.parent_of(satellite)))
        .select(link_key_struct, hub_key_struct)
        .toDF("link", "owner")
        .distinct()
    )
    recorded_df = salted_join(
        keyed_df.groupBy("link", "change").count(),
        link_to_hub_df,
        ["link"],
        "left",
        spread_by=["change"],
        skewed_like=keyed_df,
    )
    versions_df = (
        tables.read(model.table(model.history))
        .groupBy(hub_key_struct.alias("owner"), change)
        .agg(count("*"))
    )
    joined_df = recorded_df.join(
        versions_df.toDF("owner", "change", "versions"), ["owner", "change"], "full"
    )

    # A version with no link satellite row has no link key, so it is grouped by its own hub key.
    is_satellite_row = isnotnull("link")
    match_counts_df = joined_df.groupBy(
        is_satellite_row.alias("is_row"),
        coalesce("link", "owner")["key"].alias("hash_key"),
        "change",
    ).agg(
        count("owner").alias("owners"),
        F.max("versions").alias("versions"),
        F.max("count").alias("rows"),
    )
    fault = (
        when(~col("is_row"), "not_recorded")
        .when(col("owners") == 0, "no_link")
        .when(isnull("versions"), "no_version")
    )
    faults_df = match_counts_df.select("*", "change.*", fault.alias("fault")).dropna(
        subset=["fault"]
    )
    row_count = F.sum(coalesce("rows", "versions")).alias("row_count")
    return faults_df.groupBy("fault", "hash_key", CHANGE_TIME, ROW_HASH).agg(row_count)
