"""Shared classifier training utilities: bounded sampling of labelled documents and an optimiser."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from reconkit.llm.columns import text_or_empty
from reconkit.scratch import materialize


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    max_bytes: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample up to ``max_examples`` whole documents with at most ``max_bytes`` of text in total.

    Returns their ``text``, their ``label`` of 0 or 1, and their sampling hash (``draw``). Sampling
    is deterministic. Null ids, null labels and blank texts carry no training signal and are
    dropped. An id with several labels takes the highest, and rows are deduplicated.
    """
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    sampled_labels = (
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("int").alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg((F.max("label") > 0).cast("int").alias("label"))
        .join(texts.select("id"), "id", "left_semi")
        .orderBy(xxhash64("id"))
        .limit(max_examples)
    )
    sample = materialize(
        texts.join(broadcast(sampled_labels), "id")
        .filter(col("text").rlike(r"\S") & (octet_length("text") <= max_bytes))
        .select(xxhash64("id", "text").alias("draw"), "label", "text")
        .distinct()
        .withColumn("size", octet_length("text"))
    )
    sizes = sample.select("draw", "size").orderBy("draw").limit(max_examples).toArrow()
    selected_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_bytes
    ]
    within_budget = (
        col("draw") <= int(selected_hashes[-1]) if len(selected_hashes) else lit(False)
    )
    return sample.filter(within_budget).drop("size")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Gradient descent with per-weight learning rates (Kingma and Ba, 2015). Updates in place."""

    def __init__(self, weights: Mapping[str, np.ndarray]):
        self._weights = weights
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name][...] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
