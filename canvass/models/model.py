"""The fitted response model and DataFrame scoring."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from canvass.models.forest import Forest, PackedMatrix, to_list_array, lists_to_matrix
from canvass.operators import statistics
from canvass.operators.cleaning import cap_outliers, impute_median, impute_mode
from canvass.operators.encoding import Encoder
from canvass.operators.evaluation import THRESHOLD, predicted
from canvass.sources import schemas
from canvass.workspace import materialize


class CleaningParams(NamedTuple):
    """Outlier bounds and imputation values applied before encoding. Each table has one row per feature."""

    fences: DataFrame
    medians: DataFrame
    modes: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, categorical: Sequence[str], numeric: Sequence[str]
    ) -> CleaningParams:
        bounds = materialize(statistics.iqr_bounds(df, numeric))
        medians = materialize(statistics.medians(cap_outliers(df, bounds), numeric))
        return cls(bounds, medians, materialize(statistics.modes(df, categorical)))

    def apply(self, df: DataFrame) -> DataFrame:
        median_imputed = impute_median(cap_outliers(df, self.fences), self.medians)
        return impute_mode(median_imputed, self.modes).drop("filled_count")


@dataclass(frozen=True)
class ResponseModel:
    """All fitted state required for scoring.

    ``encoder`` must contain every slot that the trees split on. The other slots, whose number grows
    with feature cardinality, may stay in the ``whole_layout`` DataFrame.
    """

    encoder: Encoder
    forest: Forest
    cleaning: CleaningParams | None = None
    whole_layout: DataFrame | None = None

    @classmethod
    def of(
        cls, layout: DataFrame, forest: Forest, cleaning: CleaningParams | None = None
    ) -> ResponseModel:
        layout = layout.select(*schemas.LAYOUT_SCHEMA.names)
        return cls(Encoder.of(layout, forest.tested_slots()), forest, cleaning, layout)

    def layout(self, spark: SparkSession) -> DataFrame:
        """Return the encoder layout as a DataFrame with one row per matrix column."""
        if self.whole_layout is not None:
            return self.whole_layout
        rows = [slot._asdict() for slot in self.encoder.slots]
        return spark.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(schemas.LAYOUT_SCHEMA))
        )

    def digest(self) -> str:
        """Return a hash of all model state that can affect a score."""
        cleaning_stats = [sorted(map(repr, df.collect())) for df in self.cleaning or ()]
        state = (
            self.forest.base_score,
            list(self.forest.node_lists()),
            self.tested(),
            cleaning_stats,
        )
        return hashlib.sha256(repr(state).encode()).hexdigest()

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return the trees as a DataFrame with one row per node."""
        return spark.createDataFrame(self.forest.to_table())

    def tested(self) -> Encoder:
        """Return the encoder pruned to the slots the trees split on; scoring computes only these."""
        return self.encoder.only(self.forest.tested_slots())

    def clean(self, df: DataFrame) -> DataFrame:
        return self.cleaning.apply(df) if self.cleaning else df

    def staged_log_odds(self, stages: Sequence[int]) -> Column:
        """Return an array column of each cleaned row's log-odds at each tree count in ``stages``.

        An expression with thousands of splits is too large for Catalyst, so the trees are evaluated
        with NumPy, vectorised over an Arrow batch at each node.
        """
        forest, encoder = self.forest, self.tested()
        packing = encoder.packing()

        @F.arrow_udf("array<double>")
        def evaluate_trees(packed: pa.Array) -> pa.Array:
            log_odds = forest.log_odds(
                PackedMatrix(lists_to_matrix(packed), packing), stages
            )
            return to_list_array(pa.array(log_odds.ravel()), len(packed))

        # Mark the UDF nondeterministic so that filtering on the score does not evaluate it twice.
        return evaluate_trees.asNondeterministic()(encoder.packed())


def probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def predict(
    model: ResponseModel, df: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``probability_response`` and ``predicted_response`` (1 above the threshold, else 0)."""
    log_odds = model.staged_log_odds([len(model.forest.trees)])[0]
    scored = model.clean(df).withColumn("probability_response", probability(log_odds))
    return scored.withColumn(
        "predicted_response", predicted(F.col("probability_response"), threshold)
    )
