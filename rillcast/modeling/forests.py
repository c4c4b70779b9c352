"""Derive a shallower random forest by truncating a deeper one with the same seed and otherwise identical parameters."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.ml import Model
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rillcast.modeling.candidates import FOREST, Candidate, ProblemType
from rillcast.modeling.frame import FIT, TrainingFrame
from rillcast.session import create_report_df, new_workspace_path

# Below this row count, fitting a new forest is faster than saving, truncating and reloading one.
FEWEST_ROWS_TO_CUT = 200_000

_NO_SPLIT = {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1}
_LEAF = {"gain": -1.0, "leftChild": -1, "rightChild": -1, "split": _NO_SPLIT}


def find_truncation_source(
    problem: ProblemType,
    candidate: Candidate,
    candidates: Sequence[Candidate],
    frame: TrainingFrame,
) -> Candidate:
    """Return the deepest of ``candidates`` that can be truncated to ``candidate``, or ``candidate`` if none can."""
    if candidate.family != FOREST or frame.sizes[FIT] < FEWEST_ROWS_TO_CUT:
        return candidate
    forest = problem.estimator(candidate)
    # If a level exceeds maxMemoryInMB, MLlib trains it in batches, and depth then affects per-node feature sampling.
    node_bytes = (
        8
        * len(frame.preparation.inputs)
        * forest.getMaxBins()
        * max(4, 1 + len(frame.classes or ()))
    )
    if (
        forest.getNumTrees() * 2 ** (forest.getMaxDepth() - 1) * node_bytes
        > forest.getMaxMemoryInMB() * 2**20
    ):
        return candidate
    shared_params = {**candidate.settings, "maxDepth": None}
    compatible = [
        other
        for other in candidates
        if other.family == FOREST
        and {**other.settings, "maxDepth": None} == shared_params
    ]
    return max(
        [candidate, *compatible],
        key=lambda other: problem.estimator(other).getMaxDepth(),
    )


def cut_forest(spark: SparkSession, forest: Model, depth: int) -> Model:
    """Return a truncated forest equivalent to one trained with a maximum depth of ``depth``."""
    # The Python API does not expose tree nodes, so read them from the saved model.
    source_path = new_workspace_path(spark, "whole-forest")
    truncated_path = new_workspace_path(spark, "cut-forest")
    forest.write().session(spark).save(source_path)
    nodes_df = spark.read.parquet(f"{source_path}/data")
    trees = defaultdict(dict)
    for row in nodes_df.toArrow().to_pylist():
        trees[row["treeID"]][row["nodeData"]["id"]] = row["nodeData"]
    retained_nodes = [
        (tree_id, node)
        for tree_id, nodes in trees.items()
        for node in _truncate_tree(nodes, 0, depth, 0)
    ]
    create_report_df(spark, retained_nodes, nodes_df.schema.toDDL()).coalesce(
        1
    ).write.parquet(f"{truncated_path}/data")

    def replace_max_depth(column: str) -> Column:
        return F.regexp_replace(
            column, r'("paramMap":\{[^}]*)"maxDepth":\d+', f'$1"maxDepth":{depth}'
        )

    spark.read.text(f"{source_path}/metadata").select(
        replace_max_depth("value")
    ).write.text(f"{truncated_path}/metadata")
    tree_metadata = spark.read.parquet(f"{source_path}/treesMetadata")
    metadata_col = tree_metadata.columns[1]
    tree_metadata.withColumn(
        metadata_col, replace_max_depth(metadata_col)
    ).write.parquet(f"{truncated_path}/treesMetadata")
    return type(forest).read().session(spark).load(truncated_path)


def _truncate_tree(
    nodes: Mapping[int, dict], root_id: int, depth: int, start_id: int
) -> list[dict]:
    """Return the nodes up to ``depth`` levels below ``root_id`` in preorder, renumbered from ``start_id``."""
    node = nodes[root_id] | {"id": start_id}
    if depth == 0 or node["leftChild"] < 0:
        return [node | _LEAF]
    left = _truncate_tree(nodes, node["leftChild"], depth - 1, start_id + 1)
    right = _truncate_tree(
        nodes, node["rightChild"], depth - 1, start_id + 1 + len(left)
    )
    # Merge sibling leaves with the same prediction to match MLlib's post-training pruning.
    if len(left) == len(right) == 1 and left[0]["prediction"] == right[0]["prediction"]:
        return [node | _LEAF | {"prediction": left[0]["prediction"]}]
    return [
        node | {"leftChild": left[0]["id"], "rightChild": right[0]["id"]},
        *left,
        *right,
    ]
