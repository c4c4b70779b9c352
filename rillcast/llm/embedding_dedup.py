"""Near-duplicate detection for embeddings, using randomly rotated binary codes (RaBitQ; Gao and Long, 2024).

A vector's code holds the signs of its randomly rotated coordinates, and its correction factor is its cosine with that
code. The cosine of the code with another vector, divided by the factor, is an unbiased estimate of the cosine of the
two vectors, with a known error bound. Only the pairs that the bound cannot rule out are computed exactly.

To stay below quadratic time, large groups are bucketed by locality-sensitive hashing (LSH) on several bands of extra
sign bits, and only vectors in the same bucket (``cell``) are compared. An oversized cell is split into tiles. Its
vectors within half the threshold angle of its centroid form a core: they all match by the triangle inequality, so
pairs within a core are skipped.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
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
from rillcast.llm.expressions import index_range, let
from rillcast.llm.ragged import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    flatten_strings,
)
from rillcast.llm.steps import frees_intermediates, stored
from rillcast.llm.workers import map_batches
from rillcast.operators.planning import broadcast_if_small

_BATCH_COORDINATES = 2**19
_QUERY_ROWS = 256
_CELL = ["group_id", "band", "cell"]
# Added to the cosine cutoff for core membership, so that rounding cannot admit a pair below the threshold.
_CORE_MARGIN = 1e-9


@dataclass(frozen=True)
class Search:
    """Configuration for the near-duplicate search.

    A pair exactly at ``threshold`` shares a cell with probability ``recall``, and closer pairs more often. The error
    bound spans ``confidence`` standard deviations. A task holds at most about twice ``tile_size`` vectors.
    """

    threshold: float = 0.98
    recall: float = 0.999
    confidence: float = 5.0
    cell_size: int = 512
    tile_size: int = 2048
    seed: int = 0

    def banding(self, group_size: int) -> tuple[int, int]:
        """Return the bits per band for cells of about ``cell_size``, and the number of bands needed for ``recall``."""
        n_bits = max(0, math.ceil(math.log2(group_size / self.cell_size)))
        p_collision = (1 - math.acos(self.threshold) / math.pi) ** n_bits
        return n_bits, (
            1
            if p_collision == 1
            else math.ceil(math.log(1 - self.recall) / math.log(1 - p_collision))
        )


@lru_cache(maxsize=4)
def _random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a uniformly random isometry whose output dimension is rounded up to a multiple of 64."""
    padded_dimensions = -(-dimensions // 64) * 64
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((padded_dimensions, dimensions))
    )
    return (q * np.sign(np.diag(r))).T


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def quantize_vectors(
    unit_vectors: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed binary codes and correction factors of unit vectors."""
    rotated = unit_vectors @ _random_rotation(unit_vectors.shape[1], seed)
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / math.sqrt(
        rotated.shape[1]
    )


def estimate_cosines(
    codes: np.ndarray, factors: np.ndarray, unit_vectors: np.ndarray, seed: int
) -> np.ndarray:
    """Estimate the cosine similarity of each unit vector (rows) with each quantized vector (columns)."""
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    rotated = (unit_vectors @ _random_rotation(unit_vectors.shape[1], seed)).astype(
        np.float32
    )
    return rotated @ signs.T / (factors * math.sqrt(signs.shape[1])).astype(np.float32)


@frees_intermediates
def near_duplicate_vectors(
    embeddings: DataFrame, search: Search = Search()
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each row of ``embeddings`` (vec_id, embedding, label).

    Two rows with the same label and dimension are linked when their double-precision cosine similarity reaches the
    threshold; pairs below it are never linked. ``component_id`` is the smallest vec_id in the row's connected
    component, and ``kept`` is true when that is the row's own vec_id.

    A row has no links if its label or vector is null, or the vector is empty, zero, or has a null or non-finite
    element. Duplicate rows are linked to each other. A row with a null vec_id can be linked, but never supplies the
    component_id and is not kept. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < search.threshold <= 1 and 0 < search.recall < 1):
        raise ValueError("the threshold must lie in (0, 1], and the recall in (0, 1)")
    is_valid = F.expr(
        "label IS NOT NULL AND exists(embedding, x -> x != 0) "
        "AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    )
    group_key = F.struct("label", F.size("embedding").alias("dimensions"))
    fingerprint = F.concat_ws(
        ":", *(F.xxhash64(F.lit(salt), group_key, "embedding") for salt in range(2))
    )
    fingerprinted = embeddings.select(
        F.col("vec_id").cast("long"),
        "embedding",
        group_key.alias("group"),
        F.when(is_valid, fingerprint).alias("fingerprint"),
    )
    valid = fingerprinted.filter("fingerprint IS NOT NULL")
    nodes = deduplicate_by_fingerprint(valid, "vec_id", "group", "embedding")
    coded = stored(_encode_embeddings(nodes, search), "codes")
    cores = build_core_forest(_find_core_members(coded, search))
    components = assign_components(
        nodes, _compare_cells(with_cores(coded, cores), search).union(cores)
    )

    invalid = fingerprinted.filter("fingerprint IS NULL").withColumns(
        {"n_links": F.lit(0), "component_id": F.col("vec_id")}
    )
    columns = [
        "vec_id",
        "n_links",
        "component_id",
        F.expr("nvl(vec_id = component_id, false) AS kept"),
    ]
    return (
        valid.join(components, "fingerprint")
        .select(columns)
        .union(invalid.select(columns))
    )


def _encode_embeddings(nodes: DataFrame, search: Search) -> DataFrame:
    """Compute each embedding's binary code, correction factor, and LSH cell in each band."""

    def encode(batch: pa.RecordBatch) -> dict:
        coordinates, offsets = flatten_lists(batch["embedding"])
        codes, factors, cells = (np.empty(len(batch), object) for _ in range(3))
        shapes, shape_ids = np.unique(
            [np.diff(offsets), batch["count"].to_numpy()], axis=1, return_inverse=True
        )
        for shape_id, (dimensions, group_size) in enumerate(shapes.T.tolist()):
            rows = np.flatnonzero(shape_ids == shape_id)
            unit_vectors = _l2_normalize(
                coordinates[
                    concat_ranges(offsets[rows], np.full(len(rows), dimensions))
                ].reshape(-1, dimensions)
            )
            packed_codes, factors[rows] = quantize_vectors(unit_vectors, search.seed)
            n_bits, n_bands = search.banding(group_size)
            hyperplanes = np.random.default_rng(search.seed + 1).standard_normal(
                (dimensions, n_bands * n_bits)
            )
            keys = (unit_vectors @ hyperplanes > 0).reshape(
                len(rows), n_bands, n_bits
            ) @ (1 << np.arange(n_bits))
            for row, code, band_keys in zip(rows, packed_codes, keys):
                codes[row], cells[row] = code.tobytes(), band_keys
        passthrough = {
            name: batch[name] for name in ("node", "copies", "group_id", "embedding")
        }
        cell_lists = to_list_array(
            np.concatenate(cells),
            lengths_to_offsets([len(band_keys) for band_keys in cells]),
        )
        return passthrough | {"code": codes, "factor": factors, "cells": cell_lists}

    groups = stored(
        nodes.groupBy("group").agg(
            F.count("*").alias("count"), F.min("node").alias("group_id")
        ),
        "groups",
    )
    joined = nodes.join(broadcast_if_small(groups), "group").select(
        "node", "copies", "group_id", "embedding", "count"
    )
    vector_type = joined.schema["embedding"].dataType.simpleString()
    schema = (
        f"node long, copies long, group_id long, embedding {vector_type}, "
        "code binary, factor double, cells array<long>"
    )
    return map_batches(joined, encode, schema, "embedding", _BATCH_COORDINATES)


def _explode_buckets(coded: DataFrame) -> DataFrame:
    return coded.select("*", F.posexplode("cells").alias("band", "cell"))


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalize_column(vector: Column) -> Column:
    """Scale a vector to unit length without overflow. The coordinates of a zero vector become null."""

    def divide_elements(values: Column, divisor: Column) -> Column:
        return let(
            divisor,
            lambda divisor: F.transform(values, lambda x: F.try_divide(x, divisor)),
        )

    vector = vector.cast("array<double>")
    scaled = divide_elements(
        vector, F.greatest(F.array_max(vector), -F.array_min(vector))
    )
    return let(
        scaled, lambda scaled: divide_elements(scaled, F.sqrt(_dot(scaled, scaled)))
    )


def _find_core_members(coded: DataFrame, search: Search) -> DataFrame:
    """Return (node, copies, crowd) for vectors near the centroid of their largest oversized cell (``crowd``)."""
    oversized_cells = (
        _explode_buckets(coded)
        .groupBy(*_CELL)
        .count()
        .filter(F.col("count") > search.tile_size)
    )
    assignments = _explode_buckets(coded).join(
        broadcast_if_small(stored(oversized_cells, "crowds")), _CELL
    )
    assignments = stored(
        assignments.groupBy("node").agg(
            F.max(F.struct("count", *_CELL)).alias("crowd")
        ),
        "homes",
    )
    members = coded.join(broadcast_if_small(assignments), "node")
    unit_vector = _l2_normalize_column(F.col("embedding"))
    centroids = (
        members.select("crowd", F.posexplode(unit_vector))
        .groupBy("crowd", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("crowd")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "total"))).total.alias("totals")
        )
        .select("crowd", _l2_normalize_column(F.col("totals")).alias("centre"))
    )
    in_core = (
        _dot(unit_vector, F.col("centre"))
        >= math.cos(math.acos(search.threshold) / 2) + _CORE_MARGIN
    )
    return members.join(
        broadcast_if_small(stored(centroids, "centres")), "crowd"
    ).filter(in_core)


def _compare_cells(coded: DataFrame, search: Search) -> DataFrame:
    """Split each cell into tiles and compare every pair of its tiles, including each tile with itself.

    The largest core in an oversized cell gets dedicated tiles, which are compared only with the remaining tiles.
    """
    members = _explode_buckets(coded)
    core_size = F.when(F.col("core") != NO_CORE, F.col("count"))
    oversized_cells = (
        members.groupBy(*_CELL, "core")
        .count()
        .groupBy(*_CELL)
        .agg(
            F.sum("count").alias("size"),
            F.max(core_size).alias("n_main"),
            F.max_by("core", core_size).alias("main"),
        )
        .filter(F.col("size") > search.tile_size)
    )
    n_core_tiles = F.ceil(F.expr("nvl(n_main, 0)") / search.tile_size)
    n_other_tiles = F.ceil(F.expr("nvl(size, 1) - nvl(n_main, 0)") / search.tile_size)
    in_main = F.col("core") == F.col("main")
    node_hash = F.xxhash64("node")
    tile = F.when(in_main, n_other_tiles + F.pmod(node_hash, n_core_tiles)).otherwise(
        F.pmod(node_hash, n_other_tiles)
    )
    return (
        members.join(
            broadcast_if_small(stored(oversized_cells, "cells")), _CELL, "left"
        )
        .withColumn("tile", tile)
        .withColumn(
            "other",
            F.explode(
                index_range(n_other_tiles + F.when(in_main, 0).otherwise(n_core_tiles))
            ),
        )
        .drop("size", "n_main", "main")
        .withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
        .groupBy(*_CELL, "low", "high")
        .applyInArrow(lambda vectors: _compare_tiles(vectors, search), FOREST_SCHEMA)
    )


def _compare_tiles(vectors: pa.Table, search: Search) -> pa.Table:
    """Link matching vectors across two tiles, or within one. A pair counts only in the first band where it collides."""
    vectors = vectors.combine_chunks().to_batches()[0]
    nodes, cores, tiles, factors = (
        vectors[name].to_numpy() for name in ("node", "core", "tile", "factor")
    )
    band, low_tile, high_tile = (
        vectors[name][0].as_py() for name in ("band", "low", "high")
    )
    unit_vectors = _l2_normalize(
        flatten_lists(vectors["embedding"])[0].reshape(len(nodes), -1)
    )
    codes = flatten_strings(vectors["code"])[0].reshape(len(nodes), -1)
    earlier_cells = flatten_lists(vectors["cells"])[0].reshape(len(nodes), -1)[:, :band]
    union_find = UnionFind(nodes, vectors["copies"].to_numpy())

    targets = np.flatnonzero(tiles == low_tile)
    all_queries = np.flatnonzero(tiles == high_tile)
    # Estimation error comes only from the component of the query that is orthogonal to the target vector.
    variance = (
        (1 - search.threshold**2)
        * np.maximum(factors[targets] ** -2 - 1, 0)
        / (8 * codes.shape[1] - 1)
    )
    cutoff = search.threshold - search.confidence * np.sqrt(variance) - 1e-5
    for start in range(0, len(all_queries), _QUERY_ROWS):
        queries = all_queries[start : start + _QUERY_ROWS]
        is_candidate = (
            estimate_cosines(
                codes[targets], factors[targets], unit_vectors[queries], search.seed
            )
            >= cutoff
        )
        is_candidate &= (cores[queries, None] != cores[targets]) | (
            cores[targets] == NO_CORE
        )
        if low_tile == high_tile:
            is_candidate &= nodes[queries, None] < nodes[targets]
        row, column = np.nonzero(is_candidate)
        left, right = queries[row], targets[column]
        for cells in earlier_cells.T:
            is_new_pair = cells[left] != cells[right]
            left = left[is_new_pair]
            right = right[is_new_pair]
        n_blocks = 1 + len(left) * unit_vectors.shape[1] // _BATCH_COORDINATES
        for pairs in np.array_split(np.stack([left, right]), n_blocks, axis=1):
            union_find.link(
                *pairs[
                    :, np.einsum("ij,ij->i", *unit_vectors[pairs]) >= search.threshold
                ]
            )
    return union_find.table()
