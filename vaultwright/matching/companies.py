"""Entity resolution for merchant names: group spelling variants of the same company."""

from __future__ import annotations

import unicodedata
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    length,
    posexplode,
    regexp_replace,
    trim,
)

from vaultwright.functions.hashing import hash_key
from vaultwright.operators.graph import connected_components, build_star_edges
from vaultwright.operators.ordering import first_per_key
from vaultwright.operators.skew import lookup
from vaultwright.sources.tables import materialize

# Below this many code points, a one-character difference is more likely a different company than a typo.
MIN_FUZZY_MATCH_LENGTH = 12


def normalize_name(name: Column) -> Column:
    """Normalize a name to lowercase NFC, collapse whitespace and strip a trailing branch number like ' #12'."""

    # Spark has no built-in for Unicode normalization. The UDF runs once per distinct name.
    @arrow_udf("string")
    def to_lowercase_nfc(names: pa.Array) -> pa.Array:
        normalized = [
            name and unicodedata.normalize("NFC", name).lower()
            for name in names.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    single_spaced = trim(
        regexp_replace(to_lowercase_nfc(name), r"\p{IsWhite_Space}+", " ")
    )
    return regexp_replace(single_spaced, r" #[0-9]+\z", "")


def generate_deletion_variants(normalized_names: DataFrame) -> DataFrame:
    """Hash each ``form`` in full (``place`` 0) and with each code point deleted in turn (``place`` 1 onwards)."""

    # A polynomial rolling hash modulo a large prime derives every variant's hash from prefix hashes in linear time.
    @arrow_udf("array<binary>")
    def hash_variants_udf(names: pa.Array) -> pa.Array:
        prime, base = 2**127 - 1, 3**79

        def hash_variants(name: str) -> list[bytes]:
            prefixes = list(
                accumulate(
                    name, lambda acc, char: (acc * base + ord(char)) % prime, initial=1
                )
            )
            powers = list(
                accumulate(name[1:], lambda power, _: power * base % prime, initial=1)
            )
            deltas = (
                (before - after) * power
                for (before, after), power in zip(pairwise(prefixes), reversed(powers))
            )
            return [
                ((prefixes[-1] + delta) % prime).to_bytes(16) for delta in (0, *deltas)
            ]

        return pa.array(map(hash_variants, names.to_pylist()), pa.list_(pa.binary()))

    return normalized_names.select(
        "form_id", posexplode(hash_variants_udf("form")).alias("place", "remnant")
    )


def build_single_edit_edges(variants: DataFrame) -> DataFrame:
    """Build edges that connect the ``form_id`` values of all normalized names at edit distance 1.

    A name that equals another's deletion variant is one deletion away, and names with the same variant at the
    same position are one substitution apart. Both cases are equi-joins on hashes, so every match is found
    without pairwise comparison.
    """
    originals = variants.where("place = 0").selectExpr("remnant", "form_id AS shorter")
    deletions = variants.where("place > 0")
    deletion_edges = lookup(deletions, originals, ["remnant"], "inner").select(
        "form_id", "shorter"
    )
    return build_star_edges(deletions, ["remnant", "place"], "form_id").union(
        deletion_edges
    )


def build_same_as_links(feed: DataFrame) -> DataFrame:
    """Link each merchant name to its group's master name, which is the most frequent spelling.

    Names match if their normalized forms are equal, or are at edit distance 1 and both at least
    ``MIN_FUZZY_MATCH_LENGTH`` long. Grouping is transitive.
    """
    name_counts = (
        feed.groupBy(col("product_company").alias("company_name")).count().dropna()
    )
    normalized = name_counts.withColumn(
        "form", normalize_name(col("company_name"))
    ).withColumn("form_id", hash_key("form"))
    with materialize(normalized, "names") as names:
        fuzzy_candidates = (
            names.rows.where(length("form") >= MIN_FUZZY_MATCH_LENGTH)
            .select("form_id", "form")
            .distinct()
        )
        with (
            materialize(
                generate_deletion_variants(fuzzy_candidates), "remnants"
            ) as variants,
            connected_components(build_single_edit_edges(variants.rows)) as components,
        ):
            grouped = lookup(
                names.rows.drop("form"),
                components.rows.toDF("form_id", "component"),
                ["form_id"],
            ).select(
                "company_name",
                (-col("count")).alias("rarity"),
                coalesce("component", "form_id").alias("group"),
            )
            members = materialize(grouped, "members").rows
    masters = first_per_key(
        members, ["group"], ["rarity", "company_name"], group_size=count("*")
    )
    linked = lookup(
        members,
        masters.selectExpr("group", "company_name AS master_name", "group_size"),
        ["group"],
    )
    return linked.select(
        hash_key("company_name").alias("company_sk"),
        "company_name",
        hash_key("master_name").alias("master_sk"),
        "master_name",
        "group_size",
    )
