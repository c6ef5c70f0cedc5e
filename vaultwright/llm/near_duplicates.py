"""Near-duplicate detection with MinHash, LSH banding and connected components.

1. Compute every signature in one pass over the texts. Identical shingle sets are linked immediately and
   deduplicated to one representative.
2. Signatures that match in a band share a bucket. Each member is compared with the bucket's minimum id, the
   *pivot*, which connects a group of any size with a few comparisons per member.
3. Buckets that still span several components are searched exhaustively. Pairs within a component are never
   generated, and documents that share too few shingles with other components are pruned.

Documents are compared in *tiles* of bounded size, where a pair is checked on its signatures and then verified
on its full shingle sets. A tile emits only edges that merge two components, so candidate pairs are never
shuffled. Bucket size is not capped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from vaultwright.llm.batches import batched
from vaultwright.llm.components import find_connected_components
from vaultwright.llm.frames import Workspace, aggregate_by_key, staged, sanitize_text
from vaultwright.llm.shingles import EDGE_SCHEMA, SUMMARY_SCHEMA, MinHash
from vaultwright.operators.ordering import first_per_key
from vaultwright.operators.pruning import join_to_batch
from vaultwright.operators.skew import lookup
from vaultwright.runtime import get_shuffle_partitions
from vaultwright.sources.tables import WriteResult

# Approximate number of shingles per block. Each tile compares two blocks of documents.
BLOCK_SHINGLES = 1 << 17

# Cost of a document's signature when sizing blocks, measured in shingles.
SIGNATURE_WEIGHT = 64

# Identifies one text of a document. The variant is the text's hash, which distinguishes texts that share an id.
TEXT_KEY = ["doc_id", "variant"]


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each ``(doc_id, text)`` row.

    Words are split on ASCII whitespace and A to Z are lowercased. A text with too few words for a shingle
    becomes a single shingle; a null or blank text has no shingles and matches nothing. Long texts are not
    truncated. The component id is the minimum id in the connected component, and that document is the one
    kept. Rows that share an id are treated as one document with the edges of all its texts. Rows with a null
    id are not compared: they have no component and are kept. Other columns are ignored, and empty input
    returns an empty result.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), xxhash64("text"), sanitize_text("text")
    ).toDF(*TEXT_KEY, "text")
    summarized = texts.select(
        *TEXT_KEY, batched(minhash.summarize, SUMMARY_SCHEMA)("text").alias("summary")
    )
    with Workspace() as workspace:
        summaries = workspace.store(
            summarized.select(*TEXT_KEY, "summary.*"), "signatures"
        )
        labelled = summaries.rows.selectExpr(
            "doc_id", "n_shingles", "doc_id AS component"
        )
        for component_map in _SimilarPairSearch(
            workspace, minhash, block_shingles
        ).contractions(texts, summaries):
            labelled = _contract_components(labelled, component_map)
        groups = labelled.selectExpr(
            "doc_id", "n_shingles", "component AS component_id"
        )
        return staged(groups, "near_duplicate_groups").rows.selectExpr(
            "*", "doc_id <=> component_id AS kept"
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one full row per group from :func:`near_duplicate_groups`, plus all rows with a null id.

    If the kept id has several rows, the one whose text sorts first is retained. Only ids with a row to drop
    are joined to the texts, since there are usually far fewer of them than kept ids.
    """
    groups = near_duplicate_groups(docs, minhash).where("doc_id IS NOT NULL")
    ids = (
        groups.groupBy("doc_id", "kept")
        .count()
        .where("count > 1 OR NOT kept")
        .drop("count")
    )
    duplicate_ids = staged(ids, "losing_ids", repeated=count_if("kept"))
    rows = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), struct("*").alias("row")
    )
    deduplicated = join_to_batch(
        rows,
        duplicate_ids.rows.select("doc_id"),
        ["doc_id"],
        "left_anti",
        duplicate_ids.count,
    )
    if repeated_id_count := duplicate_ids.measures["repeated"]:
        repeated_rows = join_to_batch(
            rows,
            duplicate_ids.rows.where("kept").select("doc_id"),
            ["doc_id"],
            "left_semi",
            repeated_id_count,
        )
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy("row.text")
        )
        deduplicated = deduplicated.unionByName(
            repeated_rows.withColumn("turn", row_number).where("turn = 1").drop("turn")
        )
    return deduplicated.select("row.*")


def _contract_components(df: DataFrame, component_map: WriteResult) -> DataFrame:
    """Replace each row's ``component`` with its root in ``component_map``, leaving unmapped values unchanged."""
    joined = join_to_batch(
        df,
        component_map.rows.toDF("component", "least"),
        ["component"],
        "left",
        component_map.count,
    )
    return joined.withColumn("component", coalesce("least", "component")).drop("least")


@dataclass(frozen=True)
class _SimilarPairSearch:
    """A search for edges between similar documents.

    The ``_seats_*`` methods assign documents to tiles, on either the probe side (``asks``) or the candidate side.
    """

    work: Workspace
    minhash: MinHash
    block_shingles: int

    def contractions(
        self, texts: DataFrame, summaries: WriteResult
    ) -> list[WriteResult]:
        """Return mappings that, applied in order, map each document to the minimum id in its component."""
        non_empty = summaries.rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
        distinct_sets = self.work.store(
            first_per_key(
                non_empty, ["digest"], non_empty.drop("digest").columns, n=count("*")
            ),
            "sets",
        )
        representatives = distinct_sets.rows.where("n > 1").selectExpr(
            "digest", "doc_id AS original"
        )
        exact_edges = lookup(
            non_empty, representatives, ["digest"], "inner", summaries.count
        ).select("doc_id", "original")

        members = self.work.store(self._bucket_members(distinct_sets), "bucket_members")
        candidates = self.work.store(
            self._suspects(members, texts, distinct_sets.rows), "suspects"
        ).rows
        non_pivots = members.rows.where("doc_id != pivot").withColumn(
            "component", col("doc_id")
        )
        component_map = self._stars(
            exact_edges.union(
                self._links(self._seats_with_pivots(non_pivots), candidates)
            )
        )

        unresolved = self.work.store(
            self._in_mixed(
                _contract_components(non_pivots, component_map), "bucket", members.count
            ),
            "undecided",
        )
        if unresolved.count:
            unresolved = self._linkable(unresolved.rows, candidates)
        if not unresolved.count:
            return [component_map]
        return [
            component_map,
            self._stars(self._links(self._seats_with_all(unresolved), candidates)),
        ]

    def _bucket_members(self, distinct_sets: WriteResult) -> DataFrame:
        """Return ``doc_id``, ``weight``, ``band``, ``bucket`` and ``pivot`` for each set in a multi-member bucket."""
        band_bytes = self.minhash.band_bytes
        bands = self.minhash.bands
        members = distinct_sets.rows.selectExpr(
            "*", f"explode(sequence(0, {bands - 1})) AS band"
        ).selectExpr(
            "doc_id",
            f"least(n_shingles + {SIGNATURE_WEIGHT}, {self.block_shingles}) AS weight",
            "band",
            f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
        )
        buckets = aggregate_by_key(
            members, "bucket", pivot=F.min("doc_id"), n=count("*")
        )
        return lookup(
            members,
            buckets.where("n > 1").drop("n"),
            ["bucket"],
            "inner",
            distinct_sets.count * bands,
        )

    @staticmethod
    def _suspects(
        members: WriteResult, texts: DataFrame, distinct_sets: DataFrame
    ) -> DataFrame:
        """Return the ``text`` and ``signature`` of each candidate, meaning each document that shares a bucket."""
        candidate_ids = members.rows.select("doc_id").distinct()
        texts, distinct_sets = (
            join_to_batch(df, candidate_ids, ["doc_id"], "left_semi", members.count)
            for df in (texts, distinct_sets)
        )
        return (
            texts.dropDuplicates(TEXT_KEY)
            .join(distinct_sets, TEXT_KEY)
            .select("doc_id", "text", "signature")
        )

    @staticmethod
    def _in_mixed(df: DataFrame, key: str, row_count: int) -> DataFrame:
        """Return the rows whose key occurs in more than one component."""
        keys = aggregate_by_key(
            df, key, is_mixed=F.min("component") < F.max("component")
        )
        return lookup(df, keys.where("is_mixed").select(key), [key], "inner", row_count)

    def _linkable(self, members: DataFrame, candidates: DataFrame) -> WriteResult:
        """Keep members that share enough shingles with other components to possibly meet the similarity threshold."""
        texts = candidates.join(
            members.select("doc_id", "component").distinct(), "doc_id"
        )
        hashes = batched(self.minhash.shingle_hashes, "array<bigint>")("text").alias(
            "hashes"
        )
        with staged(
            texts.select("doc_id", "component", hashes),
            "shingle_sets",
            n=F.sum(size("hashes")),
        ) as shingle_sets:
            shingles = shingle_sets.rows.selectExpr(
                "doc_id",
                "component",
                "size(hashes) AS size",
                "explode(hashes) AS shingle",
            )
            shared_counts = (
                self._in_mixed(shingles, "shingle", shingle_sets.measures["n"])
                .groupBy("doc_id", "size")
                .count()
            )
            eligible = shared_counts.where(
                f"100 * count >= {self.minhash.percent}L * size"
            )
            return self.work.store(
                members.join(eligible, "doc_id", "left_semi"), "linkable"
            )

    def _seats_with_pivots(self, non_pivots: DataFrame) -> DataFrame:
        """Assign each document to one tile, grouped by its minimum pivot, and replicate all its pivots to that tile."""
        doc_pivots = non_pivots.groupBy("doc_id", "weight").agg(
            collect_set("pivot").alias("pivots")
        )
        doc_pivots = doc_pivots.withColumn("leader", array_min("pivots"))
        with_load = lookup(
            doc_pivots,
            aggregate_by_key(doc_pivots, "leader", load=F.sum("weight")),
            ["leader"],
            "inner",
        )
        doc_and_pivots = posexplode(array_prepend("pivots", col("doc_id"))).alias(
            "place", "doc_id"
        )
        assignments = with_load.select(
            xxhash64("leader", self._own_block("load")).alias("tile"), doc_and_pivots
        )
        return assignments.selectExpr(
            "tile",
            "place > 0 AS asks",
            "doc_id",
            "doc_id AS component",
            "int(NULL) AS band",
            "false AS stray",
        ).distinct()

    def _seats_with_all(self, members: WriteResult) -> DataFrame:
        """Assign tiles that compare members outside a bucket's largest component (``stray``) with all its members."""
        component_loads = members.rows.groupBy("bucket", "component").agg(
            F.sum("weight").alias("load")
        )
        buckets = aggregate_by_key(
            component_loads,
            "bucket",
            largest=F.max(struct("load", "component")),
            load=F.sum("load"),
        )
        buckets = buckets.withColumn("stray_load", expr("load - largest.load")).where(
            "stray_load > 0"
        )
        with_load = lookup(members.rows, buckets, ["bucket"], "inner", members.count)
        with_load = with_load.withColumn(
            "stray", expr("component != largest.component")
        )
        probe_side = with_load.where("stray").select(
            "*", self._own_block("stray_load"), self._all_blocks("load"), lit(True)
        )
        candidate_side = with_load.select(
            "*", self._all_blocks("stray_load"), self._own_block("load"), lit(False)
        )
        assignments = probe_side.union(candidate_side).toDF(
            *with_load.columns, "down", "across", "asks"
        )
        tile = xxhash64("bucket", "down", "across").alias("tile")
        return assignments.select(tile, "asks", "doc_id", "component", "band", "stray")

    def _own_block(self, load_col: str) -> Column:
        return pmod(xxhash64("doc_id"), ceil(col(load_col) / self.block_shingles))

    def _all_blocks(self, load_col: str) -> Column:
        return explode(sequence(lit(0), ceil(col(load_col) / self.block_shingles) - 1))

    def _links(self, assignments: DataFrame, candidates: DataFrame) -> DataFrame:
        tiles = assignments.join(candidates, "doc_id").repartition(
            get_shuffle_partitions(assignments.sparkSession), "tile"
        )
        # The choice of spanning edges depends on row order, so sort to make task retries emit the same edges.
        sorted_tiles = tiles.sortWithinPartitions("tile", "asks", "doc_id", "text")
        return sorted_tiles.mapInArrow(self.minhash.spanning_links, EDGE_SCHEMA)

    def _stars(self, edges: DataFrame) -> WriteResult:
        return self.work.enter_context(find_connected_components(edges))
