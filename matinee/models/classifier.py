"""A multinomial naive Bayes classifier over lists of weighted tokens."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from matinee.operators.matrices import to_list_array, to_matrix
from matinee.sources.warehouse import Warehouse

# Feature hashing fixes the number of values per label, regardless of vocabulary size.
N_FEATURES = 1 << 13
MAX_BROADCAST_VALUES = 1 << 25


@dataclass(frozen=True, eq=False)
class TokenClassifier:
    """A naive Bayes model trained in a single aggregation. Predicts null if trained on no examples."""

    labels: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, smoothing: float, n_features: int = N_FEATURES
    ) -> TokenClassifier:
        """Fit a model that predicts `label` from `tokens` and the optional `weights` column.

        Raises ValueError if the model is too large to broadcast; reduce `n_features` in that case.
        """
        # An extra slot after the last feature counts the examples per label.
        entries = array_append(
            _hash_features(examples, n_features),
            _feature_struct(lit(n_features), lit(1.0)),
        )
        sums = (
            examples.select("label", inline(entries))
            .groupBy("label", "slot")
            .agg(F.sum("weight").alias("weight"))
        )
        sums_by_label = sums.groupBy("label").agg(
            collect_list(struct("slot", "weight")).alias("sums")
        )
        table = (
            sums_by_label.orderBy("label")
            .limit(MAX_BROADCAST_VALUES // n_features + 1)
            .toArrow()
        )
        if table.num_rows * n_features > MAX_BROADCAST_VALUES:
            raise ValueError(
                f"There are too many labels for {n_features} features each"
            )
        totals = np.zeros((table.num_rows, n_features + 1))
        for row, slot_sums in zip(totals, table["sums"]):
            slots, weights = slot_sums.values.flatten()
            row[slots.to_numpy()] = weights.to_numpy()
        n_examples = totals[:, -1]
        smoothed = totals[:, :-1] + smoothing
        likelihoods = smoothed / smoothed.sum(axis=1, keepdims=True)
        return cls(
            table["label"].to_pylist(),
            np.log(n_examples / n_examples.sum()),
            np.log(likelihoods),
        )

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> TokenClassifier:
        table = warehouse.read(name).toArrow().sort_by("label")
        log_likelihoods = to_matrix(
            table["log_likelihoods"], warehouse.marker(name).properties["n_features"]
        )
        return cls(
            table["label"].to_pylist(), table["log_prior"].to_numpy(), log_likelihoods
        )

    def save(self, warehouse: Warehouse, name: str) -> None:
        columns = [
            pa.array(self.labels, pa.string()),
            self.log_priors,
            to_list_array(self.log_likelihoods),
        ]
        model_df = warehouse.spark.createDataFrame(
            pa.table(columns, ["label", "log_prior", "log_likelihoods"])
        )
        warehouse.overwrite(
            name,
            model_df.coalesce(1),
            properties={"n_features": self.log_likelihoods.shape[1]},
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most likely `label` for each row's `tokens` and `weights`, and its probability as `confidence`."""
        if not self.labels:
            return df.withColumns(
                {
                    "label": lit(None).cast("string"),
                    "confidence": lit(None).cast("double"),
                }
            )
        labels = pa.array(self.labels)
        log_priors = self.log_priors
        model_bc = df.sparkSession.sparkContext.broadcast(self.log_likelihoods)

        @arrow_udf("label string, confidence double")
        def classify(features: pa.Array) -> pa.Array:
            row_idx = pc.list_parent_indices(features).to_numpy()
            slots, weights = (
                column.to_numpy() for column in pc.list_flatten(features).flatten()
            )
            scores = [
                np.bincount(row_idx, weights * log_probs[slots], len(features))
                for log_probs in model_bc.value
            ]
            log_joint = np.column_stack(scores) + log_priors
            confidence = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            return pa.StructArray.from_arrays(
                [labels.take(log_joint.argmax(axis=1)), confidence],
                ["label", "confidence"],
            )

        prediction = classify(_hash_features(df, self.log_likelihoods.shape[1]))
        return df.withColumn("_verdict", prediction).select(*df.columns, "_verdict.*")


def _feature_struct(slot: Column, weight: Column) -> Column:
    return struct(slot.cast("int").alias("slot"), weight.cast("double").alias("weight"))


def _hash_features(df: DataFrame, n_features: int) -> Column:
    weights = (
        col("weights")
        if "weights" in df.columns
        else transform("tokens", lambda _: lit(1.0))
    )
    slots = transform("tokens", lambda token: pmod(xxhash64(token), n_features))
    return coalesce(zip_with(slots, weights, _feature_struct), array())
