"""Exact Jaccard self-join of documents on word shingles, using T-occurrence search over a sharded inverted index.

1. A prefilter excludes documents with too many unique shingles to match any other document.
2. Identical shingle sets are deduplicated.
3. Each set's rarest shingles form its prefix. Two sets can match only if their prefixes overlap.
4. In a cluster of near duplicates too large for one shard, the sets close to its centre form a core. Their distance
   from the centre proves that they are linked, so pairs within a core are never searched.
5. Sets are partitioned into shards of bounded size, with similar sets co-located. Each set is routed as a query to
   the shards that overlap its prefix, except those of its own core.
6. Each task indexes one shard and runs a bounded share of its queries with DivideSkip.

Pairs are materialized only inside those tasks. Shingles are compared by 64-bit hash and whole sets by 128-bit hash.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from rillcast.llm.components import (
    FOREST_SCHEMA,
    NO_CORE,
    UnionFind,
    build_core_forest,
    deduplicate_by_fingerprint,
    assign_components,
    with_cores,
)
from rillcast.llm.divide_skip import InvertedIndex
from rillcast.llm.expressions import text_or_empty
from rillcast.llm.ragged import to_list_array, flatten_lists, lengths_to_offsets
from rillcast.llm.shingles import shingle_sets
from rillcast.llm.steps import frees_intermediates, stored
from rillcast.llm.workers import map_batches
from rillcast.operators.planning import broadcast_if_small

SHARD_SHINGLES = 200_000
# Shard ids are scoped to a core; sets outside any core share the NO_CORE scope.
_SHARD = ["core", "shard"]
# Maximum number of shards listed in one row of the routing table.
_PAGE_SHARDS = 4096


def _ceil_div(numerator: int | Column, denominator: int) -> int | Column:
    if isinstance(numerator, Column):
        return F.call_function("div", numerator + (denominator - 1), F.lit(denominator))
    return -(-numerator // denominator)


@dataclass(frozen=True)
class _JaccardBounds:
    """Bounds implied by a Jaccard similarity of at least ``percent`` for a set of ``n`` shingles."""

    shingle_size: int
    percent: int

    def overlap(self, n: int | Column) -> int | Column:
        """Return the minimum overlap with any matching set, which is also that set's minimum size."""
        return _ceil_div(n * self.percent, 100)

    def overlap_with_larger(self, n: Column) -> Column:
        """Return the minimum overlap with a matching set of equal or greater size."""
        return _ceil_div(n * (2 * self.percent), 100 + self.percent)

    def screened(self, n: int) -> int:
        """Return how many of the smallest hashes to prefilter on: the most a match may lack, plus a fifth of ``n``."""
        return min(n, n - self.overlap(n) + _ceil_div(n, 5))

    def passes_screen(self, n: int, n_unique: int) -> bool:
        """Check the prefilter bound: matching sets share at least a fifth of the smaller set in the checked hashes."""
        return n > 0 and self.screened(n) - n_unique >= _ceil_div(self.overlap(n), 5)

    def strain(self, shingles: Column, centre: Column) -> Column:
        """Return a set's weighted distance from ``centre``: 100 per missing shingle and ``percent`` per extra one."""
        n_shared = F.size(F.array_intersect(shingles, centre)).cast("long")
        n_shingles = F.size(shingles).cast("long")
        n_centre = F.size(centre).cast("long")
        return (
            100 * n_centre + self.percent * n_shingles - (100 + self.percent) * n_shared
        )

    def slack(self, centre: Column) -> Column:
        """Return the distance budget: two sets match if their distances from ``centre`` sum to at most this value.

        Distances come from :meth:`strain`. The centre's own distance is 0.
        """
        return (100 - self.percent) * F.size(centre).cast("long")


@frees_intermediates
def jaccard_classes(
    docs: DataFrame,
    shingle_size: int = 5,
    percent: int = 80,
    shard_shingles: int = SHARD_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, n_links) for each row of ``docs`` (doc_id, text).

    A text's shingles are its distinct n-grams of ``shingle_size`` words, with A-Z lower-cased; a shorter text is one
    shingle. Two rows are linked when 100 * intersection >= ``percent`` * union. ``n_links`` counts the other rows
    linked directly, and ``component_id`` is the smallest doc_id in the connected component, including the row's own.

    A null text or one without words has no shingles and no links. Duplicate rows are linked to each other. A row with
    a null doc_id is linked normally but never supplies the component_id. Other columns are ignored, and empty input
    produces empty output. ``shard_shingles`` controls task size and never changes the result. Disabling
    ``count_links`` omits n_links and finds the same components with less work on large groups of near duplicates.
    """
    if shingle_size < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_size must be positive, and percent between 1 and 100")
    similarity = _JaccardBounds(shingle_size, percent)
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    shingled = stored(_build_candidate_sets(texts, similarity), "shingles")
    candidates = shingled.filter("fingerprint IS NOT NULL")
    sets = deduplicate_by_fingerprint(candidates, "doc_id", "n_shingles", "shingles")

    prefixes = stored(_compute_prefixes(sets, similarity), "prefixes")
    cores = build_core_forest(
        _find_core_members(sets, prefixes, similarity, shard_shingles, count_links)
    )
    placed = stored(
        _assign_shards(with_cores(prefixes, cores), shard_shingles), "shards"
    )
    queries = stored(_route_queries(placed, similarity), "queries")
    components = assign_components(
        sets, _search(sets, placed, queries, similarity, shard_shingles).union(cores)
    )

    isolated = shingled.filter("fingerprint IS NULL").withColumns(
        {"component_id": F.col("doc_id"), "n_links": F.lit(0)}
    )
    columns = [
        "doc_id",
        "n_shingles",
        "component_id",
        *(["n_links"] if count_links else []),
    ]
    return (
        candidates.join(components, "fingerprint")
        .select(columns)
        .union(isolated.select(columns))
    )


@frees_intermediates
def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest doc_id in each :func:`jaccard_classes` component, preserving all columns.

    Rows with the same doc_id and text are deduplicated. Rows with a null doc_id are dropped only as exact duplicates.
    """
    components = jaccard_classes(docs, shingle_size, percent, count_links=False)
    is_canonical = F.expr("bool_or(doc_id IS NULL OR doc_id = component_id) AS leads")
    id_stats = components.groupBy(F.col("doc_id").alias("id")).agg(
        is_canonical, F.count("*").alias("n_rows")
    )
    duplicate_ids = stored(
        id_stats.filter("NOT leads OR n_rows > 1"), "duplicates"
    ).alias("exception")
    docs = docs.alias("doc")
    join_condition = F.expr("doc.doc_id <=> exception.id")
    unique_docs = docs.join(duplicate_ids, join_condition, "left_anti")
    repeated_ids = duplicate_ids.filter("leads")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.join(repeated_ids, join_condition, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(sets), lengths_to_offsets([len(shingles) for shingles in sets])
    )


def _build_candidate_sets(texts: DataFrame, similarity: _JaccardBounds) -> DataFrame:
    """Return (doc_id, n_shingles, fingerprint, shingles) for each text.

    Rows that fail the prefilter cannot match, and get a null fingerprint and an empty shingle array.
    """

    def get_smallest_hashes(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"], similarity.shingle_size)
        smallest_hashes = [
            shingles[: similarity.screened(len(shingles))] for shingles in sets
        ]
        return {"doc_id": batch["doc_id"], "shingles": _to_list_array(smallest_hashes)}

    def prefilter_sets(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"], similarity.shingle_size)
        filtered_sets = [
            (
                shingles
                if similarity.passes_screen(len(shingles), n_unique or 0)
                else shingles[:0]
            )
            for shingles, n_unique in zip(sets, batch["n_private"].to_pylist())
        ]
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingles) for shingles in sets],
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in filtered_sets
            ],
            "shingles": _to_list_array(filtered_sets),
        }

    # Unique shingles are counted per doc_id, so rows that share an id bypass the prefilter.
    duplicate_ids = texts.groupBy("doc_id").count().filter("count > 1")
    unique_counts = (
        map_batches(
            texts, get_smallest_hashes, "doc_id long, shingles array<long>", "text"
        )
        .select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_private"))
        .join(duplicate_ids, "doc_id", "left_anti")
    )
    texts_with_counts = texts.join(
        stored(unique_counts, "screen").hint("shuffle_hash"), "doc_id", "left"
    )
    schema = "doc_id long, n_shingles long, fingerprint binary, shingles array<long>"
    return map_batches(texts_with_counts, prefilter_sets, schema, "text")


def _compute_prefixes(sets: DataFrame, similarity: _JaccardBounds) -> DataFrame:
    """Return (node, n_shingles, anchor, query_prefix, index_prefix) for sets with enough shared shingles to match.

    Shingles are ranked by descending frequency, so an overlap of T must include one with rank >= T. Shingles unique to
    one set rank last and are omitted. The anchor is a MinHash of the frequent shingles, so similar sets usually have
    the same anchor.
    """
    postings = sets.select("node", "n_shingles", F.explode("shingles").alias("shingle"))
    shared_shingles = stored(
        postings.groupBy("shingle").count().filter("count > 1"), "frequencies"
    )
    rank = F.col("rank")
    size = F.col("n_shingles")
    shingle = F.col("shingle")
    by_frequency = Window.partitionBy("node").orderBy(
        F.desc("count"), F.xxhash64("shingle")
    )
    return (
        postings.join(shared_shingles, "shingle")
        .withColumn("rank", F.row_number().over(by_frequency))
        .withColumn(
            "anchor",
            F.min("shingle").over(
                by_frequency.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(rank >= similarity.overlap(size))
        .groupBy("node", "n_shingles")
        .agg(
            F.min_by("anchor", rank).alias("anchor"),
            F.collect_list(shingle).alias("query_prefix"),
            F.collect_list(
                F.when(rank >= similarity.overlap_with_larger(size), shingle)
            ).alias("index_prefix"),
        )
    )


def _find_core_members(
    sets: DataFrame,
    prefixes: DataFrame,
    similarity: _JaccardBounds,
    shard_shingles: int,
    require_clique: bool,
) -> DataFrame:
    """Return (node, copies, crowd) for sets near the centre of a ``crowd``, an anchor group too large for one shard.

    A group's consensus is the shingles found in a majority of its sets, so it is at most twice their mean size. With
    ``require_clique``, the core is the sets within half the distance budget of the consensus, which all match each
    other. Otherwise it only needs to be connected, and holds the set nearest the consensus and those matching it.
    """
    hot_anchors = prefixes.groupBy("anchor").agg(
        F.count("*").alias("n_sets"), F.sum("n_shingles").alias("load")
    )
    hot_anchors = broadcast_if_small(
        stored(hot_anchors.filter(F.col("load") > shard_shingles), "crowds")
    )

    def with_shingles(nodes: DataFrame) -> DataFrame:
        return sets.join(broadcast_if_small(stored(nodes, "chosen")), "node")

    consensus = (
        with_shingles(
            prefixes.join(hot_anchors, "anchor").select(
                "node", "n_sets", F.col("anchor").alias("crowd")
            )
        )
        .select("crowd", "n_sets", F.explode("shingles").alias("shingle"))
        .groupBy("crowd", "n_sets", "shingle")
        .count()
        .filter("2 * count > n_sets")
    )
    consensus = stored(consensus, "consensus")
    # A near duplicate that lacks the group's anchor is anchored on another consensus shingle instead.
    lookup = consensus.groupBy(F.col("shingle").alias("anchor")).agg(
        F.expr("max_by(crowd, (n_sets, crowd)) AS crowd")
    )
    lookup = broadcast_if_small(stored(lookup, "homes"))
    members = with_shingles(prefixes.join(lookup, "anchor").select("node", "crowd"))

    def join_centres(centres: DataFrame) -> DataFrame:
        return members.join(broadcast_if_small(stored(centres, "centres")), "crowd")

    distance = similarity.strain(F.col("shingles"), F.col("centre"))
    budget = similarity.slack(F.col("centre"))
    with_consensus = join_centres(
        consensus.groupBy("crowd").agg(F.collect_list("shingle").alias("centre"))
    )
    if require_clique:
        return with_consensus.filter(2 * distance <= budget)
    nearest = with_shingles(
        with_consensus.groupBy("crowd").agg(F.min_by("node", distance).alias("node"))
    )
    return join_centres(
        nearest.select("crowd", F.col("shingles").alias("centre"))
    ).filter(distance <= budget)


def _assign_shards(prefixes: DataFrame, shard_shingles: int) -> DataFrame:
    """Partition sets into shards by core, or by anchor if they have none, salting keys too large for one shard."""
    prefixes = prefixes.withColumn(
        "anchor", F.when(F.col("core") == NO_CORE, F.col("anchor")).otherwise(0)
    )
    shard_count = F.ceil(F.sum("n_shingles") / shard_shingles)
    n_shards = prefixes.select(shard_count).first()[0] or 1
    hot_keys = stored(
        prefixes.groupBy("core", "anchor")
        .agg(shard_count.alias("salts"))
        .filter("salts > 1"),
        "anchors",
    )
    salt = F.pmod(F.xxhash64("node"), F.coalesce("salts", F.lit(1)))
    shard = F.pmod(
        F.pmod(F.xxhash64("anchor"), F.lit(n_shards)) + salt, F.lit(n_shards)
    )
    return (
        prefixes.join(hot_keys, ["core", "anchor"], "left")
        .withColumn("shard", shard)
        .drop("anchor", "salts")
    )


def _route_queries(placed: DataFrame, similarity: _JaccardBounds) -> DataFrame:
    """Return (node, n_shingles, core, shard) for each shard that may hold a match of equal or smaller size.

    Shards belonging to the set's own core are skipped.
    """
    routing_table = (
        placed.select(*_SHARD, "n_shingles", F.explode("index_prefix").alias("shingle"))
        .groupBy("shingle", *_SHARD)
        .agg(
            F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest")
        )
        .groupBy("shingle", "core", F.expr(f"shard div {_PAGE_SHARDS} AS page"))
        .agg(F.collect_list(F.struct("shard", "smallest", "largest")).alias("holders"))
    )
    size = F.col("n_shingles")
    eligible = F.filter(
        "holders",
        lambda entry: (entry.smallest <= size)
        & (entry.largest >= similarity.overlap(size)),
    )
    return (
        placed.select(
            "node",
            "n_shingles",
            F.col("core").alias("own"),
            F.explode("query_prefix").alias("shingle"),
        )
        .join(stored(routing_table, "directory"), "shingle")
        .filter((F.col("own") == NO_CORE) | (F.col("own") != F.col("core")))
        .select(
            "node",
            "n_shingles",
            "core",
            "page",
            F.sort_array(eligible.shard).alias("shards"),
        )
        .groupBy("node", "n_shingles", "core", "page")
        .agg(F.array_distinct(F.flatten(F.collect_set("shards"))).alias("shards"))
        .select("node", "n_shingles", "core", F.explode("shards").alias("shard"))
    )


def _search(
    sets: DataFrame,
    placed: DataFrame,
    queries: DataFrame,
    similarity: _JaccardBounds,
    shard_shingles: int,
) -> DataFrame:
    """Run the queries, replicating heavily queried shards and splitting their queries across the replicas."""
    n_replicas = F.ceil(F.sum("n_shingles") / (2 * shard_shingles)).alias("replicas")
    shard_load = stored(queries.groupBy(*_SHARD).agg(n_replicas), "load")
    payload = sets.select("node", "copies", "n_shingles", "shingles")

    def search_replica(shard: pa.Table, shard_queries: pa.Table) -> pa.Table:
        return _search_shard(similarity, shard, shard_queries)

    def group_by_replica(df: DataFrame, replica: Column) -> GroupedData:
        assigned = (
            df.select("node", *_SHARD)
            .join(shard_load, _SHARD)
            .select("node", *_SHARD, replica.alias("replica"))
        )
        joined = assigned.join(payload, "node")
        # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
        return joined.toDF(*joined.columns).groupBy(*_SHARD, "replica")

    index_side = group_by_replica(
        placed.filter(F.size("index_prefix") > 0),
        F.explode(F.expr("sequence(0L, replicas - 1)")),
    )
    query_side = group_by_replica(queries, F.pmod(F.xxhash64("node"), "replicas"))
    return index_side.cogroup(query_side).applyInArrow(search_replica, FOREST_SCHEMA)


def _search_shard(
    similarity: _JaccardBounds, shard: pa.Table, queries: pa.Table
) -> pa.Table:
    """Link each query to matching sets that precede it in (size, node) order, so each pair is found only once."""
    shard = shard.sort_by([("n_shingles", "ascending"), ("node", "ascending")])
    index = InvertedIndex(*flatten_lists(shard["shingles"]))
    sizes = shard["n_shingles"].to_numpy()
    nodes = shard["node"].to_numpy()
    union_find = UnionFind(
        np.append(nodes, queries["node"]), np.append(shard["copies"], queries["copies"])
    )

    shingles, offsets = flatten_lists(queries["shingles"])
    for i, (node, size) in enumerate(
        zip(queries["node"].to_pylist(), queries["n_shingles"].to_pylist())
    ):
        first, equal_start, equal_end = np.searchsorted(
            sizes, [similarity.overlap(size), size, size + 1]
        ).tolist()
        stop = equal_start + int(np.searchsorted(nodes[equal_start:equal_end], node))
        if first < stop:
            min_overlap = _ceil_div(
                similarity.percent * (size + int(sizes[first])),
                100 + similarity.percent,
            )
            candidates, overlaps = index.search(
                shingles[offsets[i] : offsets[i + 1]], min_overlap, first, stop
            )
            matches = candidates[
                100 * overlaps
                >= similarity.percent * (size + sizes[candidates] - overlaps)
            ]
            union_find.link(matches, np.full(len(matches), len(nodes) + i))
    return union_find.table()
