"""Gradient boosting for large training sets, with features binned only once.

Spark ML re-bins its input on every fit, from vectors that use eight bytes per feature. This module instead caches
batches of examples encoded at one byte per feature. For each level of a block of trees, tasks aggregate their batches
into histograms, which Spark then sums. Sampling is determined by the example keys and the sums are exact, so the
fitted model does not depend on the partitioning or the cluster.
"""

import json
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from spotwatt.errors import DataError
from spotwatt.models import histograms
from spotwatt.models.histograms import (
    N_CODES,
    QuantileEncoder,
    Tree,
    compute_histograms,
)
from spotwatt.runtime import (
    checkpointed,
    drop_checkpoint,
    create_local_df,
    rows_per_task,
    create_scratch_folder,
)
from spotwatt.storage.files import HadoopFiles

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(histograms)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Minimum sample size for computing bin thresholds; the sample can be about twice as large. Spark ML uses 10,000.
SAMPLE_ROWS = 20_000

_BATCH_ROWS = 131_072
# Encoded examples are compact, so a task can hold this multiple of its usual row limit.
_EXAMPLES_PER_ROW = 8
# Task startup costs about as much as aggregating this many codes per row of the task's row limit.
_CODES_PER_ROW = 32
# Larger histograms fall back to Spark ML, which processes each level in groups of nodes.
_MAX_HISTOGRAM_CELLS = 2**21
# Above this many partitions, partial sums are combined on the executors before they reach the driver.
_MAX_SUMS = 32
# Labels are quantized so that their absolute sum fits in 44 bits, which keeps every total exact in a double.
_UNIT_BITS = 44

# A packed batch of examples: the ``is_train`` flag and the arrays ``codes``, ``keys``, ``residuals`` and ``errors``
# (the total absolute error before each tree).
ExampleBatch = dict


def supports_binned_training(
    params: GBTRegressor, n_features: int, block_trees: int
) -> bool:
    """Return whether bin indices fit in a byte and one level's histograms fit in a task."""
    n_cells = (
        block_trees * 2 ** (params.getMaxDepth() - 1) * n_features * params.getMaxBins()
    )
    return (
        params.getMaxBins() <= N_CODES
        and params.getMaxDepth() > 0
        and n_cells <= _MAX_HISTOGRAM_CELLS
    )


def compute_label_totals(examples: DataFrame) -> Row:
    """Return the training, validation and non-null label counts, and the sum of absolute labels."""
    count_exprs = ["count_if(is_train) as n_train", "count_if(not is_train) as n_val"]
    return examples.selectExpr(*count_exprs, "count(label)", "sum(abs(label))").first()


class BinnedTrees:
    """Boosting state for binned examples: the initial mean, the fitted trees and each example's residual.

    The input has ``label``, ``is_train``, a hashed ``key`` and one column per feature. It is scanned twice when
    ``totals`` from ``compute_label_totals`` is provided. The encoded batches are cached on the executors and backed
    by a single checkpoint. Only the residuals and errors change, so they are cached separately and checkpointed
    every ``checkpoint_interval`` trees.
    """

    def __init__(
        self,
        examples: DataFrame,
        params: GBTRegressor,
        checkpoint_interval: int,
        totals: Row | None = None,
    ):
        self._spark = examples.sparkSession
        self._params = params
        self._checkpoint_trees = checkpoint_interval
        self._draw = np.random.default_rng(params.getSeed() % 2**64)
        self._trees: list[Tree] = []
        self._n_unstored = 0
        self._superseded: list[Callable[[], object]] = []

        self._n_train, self._n_val, n_labels, abs_label_sum = (
            totals or compute_label_totals(examples)
        )
        if n_labels < self._n_train + self._n_val or not math.isfinite(abs_label_sum):
            raise DataError(
                "the target must be finite in every row that a model is fitted on"
            )
        self._unit = unit = 2.0 ** (math.frexp(abs_label_sum)[1] - _UNIT_BITS)
        sample_df = examples.filter(
            f"is_train and pmod(key, {max(self._n_train // SAMPLE_ROWS, 1)}) = 0"
        )
        sample = _extract_features(sample_df.toArrow())
        self._coding = QuantileEncoder(sample, params.getMaxBins())
        self._n_features = len(sample)

        schema = "is_train boolean, codes binary, keys binary, labels binary"
        encoded_df = examples.mapInArrow(partial(_encode_batches, self._coding), schema)
        checkpointed_df = checkpointed(encoded_df.repartition(self._task_count()))
        self._packs = self._first_packs = _cache_batches(
            checkpointed_df.rdd.mapPartitions(_iter_example_batches)
        )
        self._lasting = [
            self._first_packs.unpersist,
            partial(drop_checkpoint, checkpointed_df),
        ]
        self._free_changes = self._drop_checkpoint = lambda: None
        total = self._sum(
            lambda pack: pack["is_train"] * np.rint(pack["residuals"] / unit).sum()
        )
        self._mean = mean = float(total * unit / self._n_train)
        self._advance(lambda pack: {"residuals": pack["residuals"] - mean})

    def _task_count(self) -> int:
        """Return the fewest tasks that keep all cores busy for a whole pass, since passes are short and frequent.

        Data with few features gets even fewer tasks. Otherwise task startup would dominate each pass and starve
        concurrent fits.
        """
        cores = self._spark.sparkContext.defaultParallelism
        load = (self._n_train + self._n_val) / rows_per_task(self._spark)
        min_tasks = math.ceil(load / _EXAMPLES_PER_ROW)
        useful_tasks = math.ceil(load * self._n_features / _CODES_PER_ROW)
        return min(cores * math.ceil(min_tasks / cores), max(min_tasks, useful_tasks))

    def grow(self, n_trees: int) -> None:
        """Add a block of trees, fitted in parallel to the same residuals."""
        params, unit = self._params, self._unit
        block = [
            Tree(params.getMaxBins(), params.getSubsamplingRate(), self._draw)
            for _ in range(n_trees)
        ]
        sign_scale = (
            round(self.errors()[-1][0] / unit) * unit
            if params.getLossType() == "absolute"
            else None
        )
        parents = [None] * n_trees
        for _ in range(params.getMaxDepth()):
            if not any(tree.wanted for tree in block):
                break
            sums = self._sum(
                partial(_compute_block_histograms, block, unit, sign_scale)
            )
            sums_by_tree = np.split(
                sums,
                np.cumsum([len(tree.wanted) for tree in block[:-1]], dtype=int),
                axis=1,
            )
            parents = list(map(self._split, block, sums_by_tree, parents))
        self._trees += block
        self._n_unstored += n_trees
        self._advance(partial(_update_residuals, block, params.getStepSize(), unit))

    def _split(
        self, tree: Tree, node_histograms: np.ndarray, parents: np.ndarray | None
    ) -> np.ndarray:
        params = self._params
        level = (
            node_histograms
            if parents is None
            else tree.with_siblings(node_histograms, parents)
        )
        n_sampled = level[0, 0, 0].sum() if parents is None else tree.nodes["count"][0]
        min_instances = max(
            params.getMinInstancesPerNode(),
            params.getMinWeightFractionPerNode() * n_sampled,
        )
        subset_size = _get_feature_subset_size(
            params.getFeatureSubsetStrategy(), self._n_features
        )
        feature_mask = self._draw.random(level.shape[1:3]).argsort(axis=1) < subset_size
        return tree.split(level, feature_mask, min_instances, params.getMinInfoGain())

    def errors(self) -> list[tuple[float, float | None]]:
        """Return the training and validation MAE for the initial mean and after each tree."""
        unit = self._unit

        def sum_errors_by_split(pack: ExampleBatch) -> np.ndarray:
            error_history = [
                *pack["errors"],
                _sum_absolute_residuals(pack["residuals"], unit),
            ]
            return np.outer(error_history, [pack["is_train"], not pack["is_train"]])

        sums = self._sum(sum_errors_by_split).tolist()
        return [
            (train / self._n_train, val / self._n_val if self._n_val else None)
            for train, val in sums
        ]

    def _advance(self, update_fn: Callable[[ExampleBatch], ExampleBatch]) -> None:
        """Lazily update arrays in every batch. The next pass applies the update, then frees the previous arrays."""
        updates = _cache_batches(self._packs.map(update_fn))
        self._packs = self._first_packs.zip(updates).map(lambda pair: pair[0] | pair[1])
        self._superseded.append(self._free_changes)
        self._free_changes = updates.unpersist

        def remove_checkpoint_files() -> None:
            if folder := updates.getCheckpointFile():
                HadoopFiles(self._spark, folder).remove(folder)

        if self._n_unstored >= self._checkpoint_trees:
            updates.checkpoint()
            self._superseded.append(self._drop_checkpoint)
            self._drop_checkpoint, self._n_unstored = remove_checkpoint_files, 0

    def _sum(self, map_fn: Callable[[ExampleBatch], np.ndarray | float]) -> np.ndarray:
        partition_sums = self._packs.mapPartitions(
            lambda partition: [reduce(add, map(map_fn, partition), 0.0)]
        )
        total = partition_sums.treeReduce(
            add, depth=1 if partition_sums.getNumPartitions() <= _MAX_SUMS else 2
        )
        self._free_superseded()
        return total

    def _free_superseded(self) -> None:
        while self._superseded:
            self._superseded.pop()()

    def model(self, n_trees: int) -> GBTRegressionModel:
        """Build a Spark ML model from the mean and the first ``n_trees`` by writing and loading its on-disk format."""
        spark = self._spark
        folder = create_scratch_folder(self._spark, "trees")
        files = HadoopFiles(spark, folder)
        weights = [1.0, *[self._params.getStepSize()] * n_trees]

        def build_metadata(class_name: str, **extra: int) -> str:
            identity = {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "uid": self._params.uid,
                "timestamp": 0,
            }
            common = {
                "sparkVersion": spark.version,
                "paramMap": {"impurity": "variance"},
                "defaultParamMap": {},
            }
            return json.dumps(identity | common | extra)

        mean_tree = [
            (float(self._n_train), self._mean * self._n_train, -1.0, -1, -1, None)
        ]
        trees = [mean_tree, *map(self._saved_nodes, self._trees[:n_trees])]
        fields = "n: double, total: double, gain: double, child: int, feature: int, threshold: double"
        schema = f"treeID int, weights double, nodes array<struct<{fields}>>"
        trees_df = create_local_df(
            spark, schema, list(zip(range(n_trees + 1), weights, trees, strict=True))
        ).coalesce(1)
        # Gains and feature importances do not need sums of squares, so impurities are left as NaN.
        node_sql = """struct(
            id, total / greatest(n, 1) as prediction, double('nan') as impurity,
            array(n, total, double('nan')) as impurityStats, bigint(n) as rawCount, gain,
            child as leftChild, if(child < 0, -1, child + 1) as rightChild,
            struct(feature as featureIndex, array_compact(array(threshold)) as leftCategoriesOrThreshold,
                -1 as numCategories) as split)"""
        nodes_df = trees_df.selectExpr(
            "treeID", "posexplode(nodes) as (id, node)"
        ).select("treeID", "id", "node.*")
        metadata_df = trees_df.select(
            "treeID",
            F.lit(build_metadata("DecisionTreeRegressionModel")).alias("metadata"),
            "weights",
        )
        try:
            nodes_df.selectExpr("treeID", f"{node_sql} as nodeData").write.parquet(
                f"{folder}/data"
            )
            metadata_df.write.parquet(f"{folder}/treesMetadata")
            model_metadata = build_metadata(
                "GBTRegressionModel", numFeatures=self._n_features, numTrees=len(trees)
            )
            files.write_text(f"{folder}/metadata/part-00000", model_metadata)
            return GBTRegressionModel.load(folder)
        finally:
            files.remove(folder)

    def _saved_nodes(self, tree: Tree) -> list[tuple]:
        return [
            (
                (count, total, -1.0, -1, -1, None)
                if left == node_id
                else (
                    count,
                    total,
                    gain,
                    left,
                    feature,
                    self._coding.threshold(feature, cut),
                )
            )
            for node_id, (count, total, feature, cut, left, gain) in enumerate(
                tree.nodes.tolist()
            )
        ]

    def close(self) -> None:
        """Unpersist the cached data and delete the checkpoints."""
        self._superseded += [*self._lasting, self._free_changes, self._drop_checkpoint]
        self._free_superseded()


def _cache_batches(rdd: RDD) -> RDD:
    """Cache batches on the executors, pickled individually so that ``zip`` does not reserialize them on every pass."""
    return rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1)).persist(
        StorageLevel.MEMORY_AND_DISK
    )


def _get_feature_subset_size(strategy: str, n_features: int) -> int:
    """Return the number of candidate features per node for a Spark ML regression forest's subset strategy."""
    third = n_features / 3
    logarithm = max(math.log2(n_features), 1)
    sizes = {
        "all": n_features,
        "auto": third,
        "onethird": third,
        "sqrt": math.sqrt(n_features),
        "log2": logarithm,
    }
    if strategy.lower() in sizes:
        return math.ceil(sizes[strategy.lower()])
    return (
        int(strategy) if strategy.isdigit() else math.ceil(float(strategy) * n_features)
    )


def _extract_features(examples: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    columns = examples.drop_columns(["label", "is_train", "key"]).columns
    features = [values.to_numpy(zero_copy_only=False) for values in columns]
    if any(np.isnan(values).any() for values in features):
        raise ValueError("a row that a model is fitted on lacks a feature")
    return features


def _encode_batches(
    coding: QuantileEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each Arrow batch as one row per split (training or validation) present in it."""
    for batch in filter(len, batches):
        codes, train_mask = coding.encode(_extract_features(batch)), batch[
            "is_train"
        ].to_numpy(zero_copy_only=False)
        arrays = {
            "codes": codes,
            "keys": batch["key"].to_numpy(),
            "labels": batch["label"].to_numpy(),
        }
        for is_train in np.unique(train_mask).tolist():
            serialized = {
                name: [values[..., train_mask == is_train].tobytes()]
                for name, values in arrays.items()
            }
            yield pa.record_batch({"is_train": [is_train], **serialized})


def _iter_example_batches(rows: Iterable[Row]) -> Iterator[ExampleBatch]:
    buffers = {True: [], False: []}
    for row in rows:
        buffer = buffers[row.is_train]
        buffer.append(row)
        if sum(len(chunk.labels) for chunk in buffer) >= 8 * _BATCH_ROWS:
            yield _build_example_batch(buffer)
            buffer.clear()
    yield from map(_build_example_batch, filter(len, buffers.values()))


def _build_example_batch(rows: Sequence[Row]) -> ExampleBatch:
    return {
        "is_train": rows[0].is_train,
        "codes": np.hstack(
            [
                np.frombuffer(row.codes, np.uint8).reshape(-1, len(row.labels) // 8)
                for row in rows
            ]
        ),
        "keys": np.hstack([np.frombuffer(row["keys"], np.uint64) for row in rows]),
        "residuals": np.hstack([np.frombuffer(row.labels) for row in rows]),
        "errors": np.empty(0),
    }


def _compute_block_histograms(
    block: Sequence[Tree], unit: float, signed: float | None, pack: ExampleBatch
) -> np.ndarray | float:
    """Compute histograms for all trees in a block. For absolute loss, use each residual's sign scaled by ``signed``."""
    if not pack["is_train"]:
        return 0.0
    labels = (
        np.rint(pack["residuals"] / unit) * unit
        if signed is None
        else np.sign(pack["residuals"]) * signed
    )
    return compute_histograms(block, pack["codes"], pack["keys"], labels)


def _update_residuals(
    block: Sequence[Tree], step_size: float, unit: float, pack: ExampleBatch
) -> ExampleBatch:
    residuals = pack["residuals"]
    errors = pack["errors"]
    for tree in block:
        errors = np.append(errors, _sum_absolute_residuals(residuals, unit))
        residuals = residuals - step_size * tree.predict(pack["codes"])
    return {"residuals": residuals, "errors": errors}


def _sum_absolute_residuals(residuals: np.ndarray, unit: float) -> float:
    return np.rint(np.abs(residuals) / unit).sum() * unit
