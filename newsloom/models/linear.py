"""Multinomial logistic regression over high-dimensional sparse binary features.

Training uses iterative parameter mixing (McDonald et al., "Distributed
Training Strategies for the Structured Perceptron", 2010): each shard of the
examples updates the weights independently, and Spark averages the results per
feature. This scans the examples twice, whereas L-BFGS needs dozens of scans.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.workspace import MaterializedTable

# Each shard must fit in a single task's memory.
_EXAMPLES_PER_SHARD = 250_000
_MIN_SHARDS = 4

_AVERAGING_ROUNDS = 2
_EPOCHS_PER_ROUND = 2
_BATCH_SIZE = 256
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier whose ``weights`` have one row per feature and one column per class."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        examples: MaterializedTable,
        classes: list[str],
        num_features: int,
        path: str,
    ) -> Self:
        """Train the weights, save to a new ``path`` and return the reloaded model.

        Each example has a fixed-length ``features`` array, a class index as
        ``label``, and a hash as ``lot``. Only that hash determines sharding and
        training order, so the result is independent of the input partitioning.
        """
        num_shards = max(examples.rows // _EXAMPLES_PER_SHARD, _MIN_SHARDS)
        sharded = examples.frame.selectExpr("*", f"pmod(lot, {num_shards}) AS shard")
        avg_weights = cls(
            classes, np.zeros((num_features, len(classes)), np.float32)
        )._improved(sharded)
        for _ in range(_AVERAGING_ROUNDS - 1):
            avg_weights = cls._collected(avg_weights)._improved(sharded)
        avg_weights.write.parquet(path)
        return cls.load(sharded.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        return cls._collected(spark.read.parquet(path))

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the index of the most likely class for each row of ``features``."""
        return np.argmax(
            sum(self.weights.take(column, axis=0) for column in features.T), axis=1
        )

    @classmethod
    def _collected(cls, avg_weights: DataFrame) -> Self:
        table = avg_weights.toArrow()
        _, _, *classes = table.column_names
        weights = np.zeros((table["size"][0].as_py(), len(classes)), np.float32)
        weights[table["feature"].to_numpy()] = np.column_stack(
            [table[name] for name in classes]
        )
        return cls(classes, weights)

    def _improved(self, sharded: DataFrame) -> DataFrame:
        """Train each shard, then average per ``feature``, weighted by its count in each shard."""
        broadcast_weights = sharded.sparkSession.sparkContext.broadcast(self.weights)

        def fit_shard(shard: pa.Table) -> pa.Table:
            return _train_shard(shard, broadcast_weights.value)

        weighted_means = (
            F.expr(
                f"float(sum(double(weights[{class_idx}]) * seen) / sum(seen)) AS `{name}`"
            )
            for class_idx, name in enumerate(self.classes)
        )
        return (
            sharded.groupBy("shard")
            .applyInArrow(fit_shard, "feature int, seen bigint, weights array<float>")
            .groupBy("feature")
            .agg(F.expr(f"{len(self.weights)} AS size"), *weighted_means)
        )


def as_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _train_shard(shard: pa.Table, initial_weights: np.ndarray) -> pa.Table:
    """Run AdaGrad over one shard and return the weights of the features that occur in it.

    Examples are accessed by index in ``lot`` order rather than rearranged: sorting or
    reindexing their features would use many times the shard's own memory.
    """
    flat_features = np.concatenate(
        [chunk.flatten().to_numpy() for chunk in shard["features"].chunks]
    )
    features = flat_features.reshape(len(shard), -1)
    labels = shard["label"].to_numpy()
    counts = np.zeros(len(initial_weights), np.int64)
    np.add.at(counts, flat_features, 1)
    weights = initial_weights.copy()
    grad_sq_sum = np.ones_like(weights)
    order = shard["lot"].to_numpy().argsort(kind="stable")
    batches = np.array_split(order, len(shard) // _BATCH_SIZE + 1)
    for batch in batches * _EPOCHS_PER_ROUND:
        logits = weights[features[batch]].sum(axis=1)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        errors[np.arange(len(batch)), labels[batch]] -= 1
        feature_ids, inverse = np.unique(features[batch].ravel(), return_inverse=True)
        feature_errors = errors.repeat(features.shape[1], axis=0)
        gradient = np.column_stack(
            [np.bincount(inverse, column) for column in feature_errors.T]
        )
        grad_sq_sum[feature_ids] += gradient**2
        weights[feature_ids] -= (
            _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[feature_ids])
        )
    active = np.flatnonzero(counts).astype(np.int32)
    return pa.table(
        {
            "feature": active,
            "seen": counts[active],
            "weights": as_list_array(weights[active]),
        }
    )
