"""Trees and forests for large training sets, grown from counts of rows.

Spark ML caches every training row with a number per slot and per tree, and visits it once per tree and level. But a
tree cannot tell apart rows that fall into the same bins. They are grouped here once, and each level is one pass over
the groups. Every row counts and is drawn on its own in each bootstrap. The result is an ordinary Spark ML model.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import (
    ClassificationModel,
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from flowsieve.functions.common import hash_fraction
from flowsieve.models.split_counts import (
    Sampling,
    Tree,
    find_best_splits,
    cell_words,
    count_splits,
    allocate_bit_fields,
    gini,
    pack_cells,
)
from flowsieve.models.tree_scores import slot_sources
from flowsieve.session import MIN_TASKS, run_concurrently
from flowsieve.sources.local import create_small_dataframe
from flowsieve.sources.scratch import (
    checkpoint,
    checkpoint_preserving_layout,
    release_checkpoints,
    scratch_folder,
)

TreeEstimator = DecisionTreeClassifier | RandomForestClassifier

# The parameters of an estimator that ``CountedRows.fit`` follows.
TREE_PARAMETERS = {"maxDepth", "minInfoGain", "numTrees", "seed"}

# As in Spark ML, the edges of the bins are quantiles of about this many rows.
_BINNING_SAMPLE_ROWS = 10_000
_CELLS_PER_BLOCK = 100_000

# Where the cores stay busy, a task adds up the counts of this many blocks before they are shuffled.
_BLOCKS_PER_TASK = 8

# The histograms of one level may have this many bins in all. Beyond it, nodes are counted only for the slots they try.
_MAX_HISTOGRAM_BINS = 2_000_000

_SPLIT_COLUMNS = "tree long, node long, slot long, split long, gain double, classes array<long>, left array<long>, histogram binary"
_NODE_COLUMNS = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>,"
    " rawCount: long, gain: double, leftChild: int, rightChild: int,"
    " split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


def _quantile_thresholds(sample: np.ndarray, bins: int) -> list[float]:
    """Midpoints between values that divide the sample into at most ``bins`` parts of about equal size."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] / 2 + values[1:] / 2).tolist()
    if len(values) <= bins:
        return sorted(set(midpoints))
    chosen, up_to = [], counts.cumsum().tolist()
    for midpoint, below, above in zip(midpoints, up_to, up_to[1:]):
        target = (len(chosen) + 1) * len(sample) / bins
        if abs(below - target) < abs(above - target):
            chosen.append(midpoint)
    return sorted(set(chosen))


@dataclass(frozen=True)
class CountedRows:
    """Training rows as stored blocks of cells, with the ``thresholds`` of each number and each category's width."""

    blocks: DataFrame
    thresholds: list[list[float]]
    widths: list[int]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        size: int,
        numeric: tuple[str, ...],
        widths: dict[str, int],
        bins: int,
    ) -> CountedRows:
        """Counts ``size`` rows that have their category indexes. Their layout changes neither bins nor blocks."""
        sample = (
            rows.filter(
                hash_fraction("txn_id", "bins")
                < max(_BINNING_SAMPLE_ROWS, bins**2) / size
            )
            .select(*numeric)
            .toArrow()
        )
        thresholds = [
            _quantile_thresholds(column.to_numpy().astype(float), bins)
            for column in sample.columns
        ]
        numbers = (col(name).cast("double") for name in numeric)
        inputs = rows.select(*numbers, *(f"{name}_index" for name in widths), "label")
        fields = allocate_bit_fields([*map(len, thresholds), *widths.values(), 1])
        words = list(dict.fromkeys(field.word for field in fields))
        keyed = inputs.mapInArrow(
            partial(cell_words, thresholds=thresholds, fields=fields),
            ", ".join(f"{word} long" for word in words),
        )
        cells = checkpoint(keyed.groupBy(*words).agg(F.count("*").alias("copies")))
        count = max(MIN_TASKS, math.ceil(cells.count() / _CELLS_PER_BLOCK))
        columns = (
            shiftright(word, shift).bitwiseAND(mask).cast("int")
            for word, shift, mask in fields
        )
        blocks = checkpoint_preserving_layout(
            cells.withColumn("block", pmod(xxhash64(*columns), lit(count)).cast("int"))
            .repartitionById(count, "block")
            .groupBy("block")
            .applyInArrow(
                lambda block: pack_cells(block, fields),
                "block int, keys array<binary>, copies binary",
            )
        )
        release_checkpoints(cells)
        tasks = max(
            rows.sparkSession.sparkContext.defaultParallelism,
            math.ceil(count / _BLOCKS_PER_TASK),
        )
        return cls(blocks.coalesce(tasks), thresholds, list(widths.values()))

    def fit(
        self, estimator: TreeEstimator
    ) -> tuple[ClassificationModel, list[tuple[int, dict]]]:
        """Grows all trees a level at a time by Gini impurity. Only splits and histograms reach the calling process.

        Returns the model, and its nodes with the numbers of their trees.
        """
        is_forest = isinstance(estimator, RandomForestClassifier)
        numbers = range(estimator.getNumTrees() if is_forest else 1)
        thresholds = self.thresholds + [[0.5]] * sum(self.widths)
        places = slot_sources(len(self.thresholds), self.widths)
        sampling = Sampling(
            seed=estimator.getSeed() % 2**64,
            bootstrap=is_forest,
            slots_per_node=(
                math.ceil(math.sqrt(len(places))) if len(numbers) > 1 else len(places)
            ),
            column=[column for column, _ in places],
            value=[value for _, value in places],
            splits=list(map(len, thresholds)),
            bins=[size + 1 for size in (*map(len, self.thresholds), *self.widths)],
        )
        trees = {
            number: Tree({}, {1: sampling.slots_of(number, 1)}, [1])
            for number in numbers
        }
        classes = [{} for _ in numbers]
        rules = [{} for _ in numbers]
        deepest = 2 ** estimator.getMaxDepth()
        parents = {number: {} for number in numbers}
        by_histograms = True
        while trees := {number: tree for number, tree in trees.items() if tree.open}:
            by_histograms &= (
                sum(len(tree.open) for tree in trees.values()) * sum(sampling.bins)
                <= _MAX_HISTOGRAM_BINS
            )
            level = (
                trees
                if by_histograms
                else {
                    number: tree._replace(counted=[]) for number, tree in trees.items()
                }
            )
            best = self._best_splits(level, sampling, parents).collect()
            trees = {
                number: Tree(tree.divided, {}, []) for number, tree in trees.items()
            }
            parents = {number: {} for number in trees}
            for number, node, slot, split, gain, whole, left, histogram in best:
                tree = trees[number]
                classes[number][node] = np.array(whole)
                if node >= deepest or gain <= 0 or gain < estimator.getMinInfoGain():
                    continue
                tree.divided[node], rules[number][node] = (slot, split), (
                    slot,
                    thresholds[slot][split],
                    gain,
                )
                children = {
                    2 * node: np.array(left),
                    2 * node + 1: np.subtract(whole, left),
                }
                classes[number] |= children
                if mixed := [
                    child
                    for child, counts in children.items()
                    if child < deepest and counts.all()
                ]:
                    tree.open.update(
                        {child: sampling.slots_of(number, child) for child in mixed}
                    )
                    tree.counted.append(2 * node + (2 * sum(left) > sum(whole)))
                    parents[number][node] = histogram
        nodes = [
            (number, node)
            for number in numbers
            for node in _serialize_subtree(classes[number], rules[number])
        ]
        return (
            _to_spark_model(self.blocks.sparkSession, estimator, nodes, len(places)),
            nodes,
        )

    def _best_splits(
        self, trees: dict[int, Tree], sampling: Sampling, parents: dict[int, dict]
    ) -> DataFrame:
        count = partial(count_splits, trees=trees, sampling=sampling)
        return (
            self.blocks.mapInArrow(count, "tree long, counts binary")
            .groupBy("tree")
            .applyInArrow(
                lambda counted: find_best_splits(counted, trees, sampling, parents),
                _SPLIT_COLUMNS,
            )
        )


def _serialize_subtree(
    classes: dict[int, np.ndarray],
    rules: dict[int, tuple],
    node: int = 1,
    first: int = 0,
) -> list[dict]:
    """A subtree's nodes in preorder. As in Spark ML, two sibling leaves that predict the same class become one."""
    counts = classes[node]
    leaf = {
        "id": first,
        "prediction": float(counts.argmax()),
        "impurity": float(gini(counts)),
        "impurityStats": counts.astype(float).tolist(),
        "rawCount": int(counts.sum()),
        "gain": -1.0,
        "leftChild": -1,
        "rightChild": -1,
        "split": (-1, [], -1),
    }
    if node not in rules:
        return [leaf]
    left = _serialize_subtree(classes, rules, 2 * node, first + 1)
    right = _serialize_subtree(classes, rules, 2 * node + 1, first + 1 + len(left))
    if len(left) == len(right) == 1 and left[0]["prediction"] == right[0]["prediction"]:
        return [leaf]
    slot, threshold, gain = rules[node]
    rule = {
        "gain": gain,
        "leftChild": left[0]["id"],
        "rightChild": right[0]["id"],
        "split": (slot, [threshold], -1),
    }
    return [leaf | rule, *left, *right]


def _to_spark_model(
    spark: SparkSession, estimator: TreeEstimator, nodes: list[tuple], slots: int
) -> ClassificationModel:
    """Writes the nodes in the form in which Spark ML saves a model, and loads that."""

    def description(kind: type, parameters: dict, **more: int) -> str:
        about = {
            "class": f"org.apache.spark.ml.classification.{kind.__name__}",
            "uid": estimator.uid,
            "timestamp": 0,
        }
        about |= {
            "sparkVersion": spark.version,
            "paramMap": parameters,
            "defaultParamMap": {},
        }
        return json.dumps(about | {"numFeatures": slots, "numClasses": 2} | more)

    folder, data = scratch_folder(spark), create_small_dataframe(
        spark, nodes, _NODE_COLUMNS
    ).coalesce(1)
    if isinstance(estimator, RandomForestClassifier):
        kind, more = RandomForestClassificationModel, {
            "numTrees": estimator.getNumTrees()
        }
        trees = [
            (number, description(DecisionTreeClassificationModel, {}), 1.0)
            for number in range(more["numTrees"])
        ]
        listed = create_small_dataframe(
            spark, trees, "treeID int, metadata string, weights double"
        )
        listed.coalesce(1).write.parquet(f"{folder}/treesMetadata")
    else:
        kind, more, data = (
            DecisionTreeClassificationModel,
            {},
            data.select("nodeData.*"),
        )
    about = description(
        kind,
        {name.name: value for name, value in estimator.extractParamMap().items()},
        **more,
    )
    run_concurrently(
        spark,
        lambda: data.write.parquet(f"{folder}/data"),
        lambda: create_small_dataframe(spark, [(about,)], "value string")
        .coalesce(1)
        .write.text(f"{folder}/metadata"),
    )
    return kind.load(folder)
