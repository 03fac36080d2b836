"""Feature scaling and class weights, both fitted on the training set only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    lit,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from faretide.operators.features import FEATURES, LABEL


@dataclass(frozen=True)
class TrainingStats:
    """Training set statistics used for feature scaling and class weighting."""

    n_buy: int
    n_wait: int
    means: Mapping[str, float]
    scales: Mapping[str, float]

    @classmethod
    def of(cls, train: DataFrame, cols: Sequence[str] = FEATURES) -> TrainingStats:
        """Compute the statistics in one pass.

        Each scale is the population standard deviation, or 1 for a constant column.
        """
        scales = [when(F.min(c) < F.max(c), stddev_pop(c)).otherwise(1.0) for c in cols]
        row = train.agg(
            count_if(col(LABEL) == 0).alias("n_buy"),
            count_if(col(LABEL) == 1).alias("n_wait"),
            array(*[zeroifnull(avg(c)) for c in cols]).alias("means"),
            array(*scales).alias("scales"),
        ).first()
        return cls(
            row.n_buy,
            row.n_wait,
            dict(zip(cols, row.means)),
            dict(zip(cols, row.scales)),
        )

    @property
    def n(self) -> int:
        return self.n_buy + self.n_wait

    @property
    def has_both_labels(self) -> bool:
        return self.n_buy > 0 and self.n_wait > 0

    def z_scores(self) -> list[str]:
        """Return a `z_<column>` expression per column, as SQL so it can be saved with a model."""
        return [
            f"(`{c}` - double('{mean!r}')) / double('{self.scales[c]!r}') AS `z_{c}`"
            for c, mean in self.means.items()
        ]

    def class_weight(self) -> Column:
        """Return the row weight that balances the two classes."""
        class_count = when(col(LABEL) == 1, self.n_wait).otherwise(self.n_buy)
        return try_divide(lit(self.n / 2), class_count)


def standardize(
    train: DataFrame, test: DataFrame, cols: Sequence[str] = FEATURES
) -> tuple[DataFrame, DataFrame]:
    """Add the z-scores of `cols` to both DataFrames, using statistics from `train`."""
    z_scores = TrainingStats.of(train, cols).z_scores()
    return train.selectExpr("*", *z_scores), test.selectExpr("*", *z_scores)


def with_class_weights(train: DataFrame) -> DataFrame:
    """Add a `class_weight` column that balances the classes."""
    return train.withColumn(
        "class_weight", TrainingStats.of(train, cols=()).class_weight()
    )
