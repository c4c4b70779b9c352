"""Connected components for similarity searches whose tasks may find far more edges than nodes.

Tasks never emit the edges they find. Each emits a spanning forest from ``UnionFind``: the root and link count of each
node. The forests from all tasks are then merged into connected components on the cluster.

A ``core`` is a set of nodes already known to be connected, so a search can skip the pairs within it.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillcast.llm.steps import stored
from rillcast.llm.workers import prepare_workers
from rillcast.operators.planning import broadcast_if_small

FOREST_SCHEMA = "node long, parent long, n_links long"
EDGES_PER_TASK = 1_000_000
NO_CORE = -1


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each (left, right) pair and compress paths so every index points to the smallest index in its tree."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


class UnionFind:
    """Track connectivity and link counts within one task, using memory proportional to nodes rather than edges."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self._nodes, first_indices, self._slots = np.unique(
            nodes, return_index=True, return_inverse=True
        )
        self._copies = copies[first_indices]
        self._roots = np.arange(len(self._nodes))
        self._links = np.zeros(len(self._nodes), np.int64)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add edges between pairs of indices into ``nodes``. Each endpoint gains one link per copy of the other."""
        left = self._slots[left]
        right = self._slots[right]
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        self._roots = _union_roots(self._roots, left, right)

    def table(self) -> pa.Table:
        """Return the nodes that have at least one link, as a table with ``FOREST_SCHEMA``."""
        columns = {
            "node": self._nodes,
            "parent": self._nodes[self._roots],
            "n_links": self._links,
        }
        return pa.table(columns).filter(self._links > 0)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with edges from each node to the smallest node in its local component."""
    edges = [
        np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        for batch in batches
    ]
    if edges:
        nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
        parents = nodes[_union_roots(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "parent": parents}).filter(
            nodes != parents
        )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one (node, parent) edge from each non-root node to its root, the smallest node in its component.

    Two steps alternate, as in the small-star and large-star algorithm of Kiveris et al. (2014): each partition
    contracts its edges, then each edge is redirected to its parent's smallest parent. Edges are partitioned by their
    larger endpoint, so the root of a huge component does not cause skew.
    """
    prepare_workers(edges.sparkSession)
    edges = edges.select(
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    )
    n_edges = edges.count()
    while True:
        partitioned = edges.repartition(
            max(1, math.ceil(n_edges / edges_per_task)), "node"
        )
        edges = stored(
            partitioned.mapInArrow(_contract_edges, "node long, parent long"), "edges"
        )
        parents = edges.groupBy("node").agg(
            F.min("parent").alias("above"), F.max("parent").alias("largest")
        )
        parents = stored(parents, "parents")
        with_grandparents = edges.join(
            parents.select(F.col("node").alias("parent"), "above"), "parent", "left"
        )
        n_edges, n_redirected = with_grandparents.select(
            F.count("*"), F.count("above")
        ).first()
        if not n_redirected and parents.filter("above != largest").isEmpty():
            return parents.select("node", F.col("above").alias("parent"))
        edges = with_grandparents.select(
            "node", F.coalesce("above", "parent").alias("parent")
        )


def deduplicate_by_fingerprint(
    df: DataFrame, id_column: str, *payload_columns: str
) -> DataFrame:
    """Return one row per ``fingerprint`` with a unique ``node``, row count (``copies``) and min id (``first_id``)."""
    deduplicated = df.groupBy("fingerprint").agg(
        F.count("*").alias("copies"),
        F.min(id_column).alias("first_id"),
        *(F.first(name).alias(name) for name in payload_columns),
    )
    return stored(
        deduplicated.withColumn("node", F.monotonically_increasing_id()), "items"
    )


def build_core_forest(members: DataFrame) -> DataFrame:
    """Build a forest from (node, copies, crowd), treating each ``crowd`` as a clique. ``parent`` is the core id."""
    members = stored(members.select("node", "copies", "crowd"), "cores")
    totals = stored(
        members.groupBy("crowd").agg(
            F.min("node").alias("parent"), F.sum("copies").alias("size")
        ),
        "sizes",
    )
    return members.join(broadcast_if_small(totals), "crowd").selectExpr(
        "node", "parent", "size - copies AS n_links"
    )


def with_cores(nodes: DataFrame, cores: DataFrame) -> DataFrame:
    """Add each node's ``core`` id from :func:`build_core_forest`, defaulting to ``NO_CORE``."""
    return nodes.join(
        cores.select("node", F.col("parent").alias("core")), "node", "left"
    ).fillna(NO_CORE, "core")


def assign_components(nodes: DataFrame, forests: DataFrame) -> DataFrame:
    """Return (fingerprint, component_id, n_links) for the output of :func:`deduplicate_by_fingerprint`.

    ``n_links`` includes the links between exact duplicates.
    """
    forests = stored(forests, "forests")
    link_counts = forests.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    members = (
        nodes.select("node", "fingerprint", "copies", "first_id")
        .join(connected_components(forests), "node", "left")
        .join(link_counts, "node", "left")
        .selectExpr(
            "fingerprint",
            "first_id",
            "nvl(parent, node) AS root",
            "nvl(n_links, 0) + copies - 1 AS n_links",
        )
    )
    members = stored(members, "members")
    component_ids = stored(
        members.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "components",
    )
    return members.join(component_ids, "root").select(
        "fingerprint", "component_id", "n_links"
    )
