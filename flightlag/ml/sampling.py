"""Deterministic class rebalancing and train/test splitting, without a shuffle or persisted assignments."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlag.functions.draws import uniform_draw

DEFAULT_SEED = 42
DROPPED, TRAIN, TEST = "dropped", "train", "test"


@dataclass(frozen=True)
class Sampling:
    """Sample all delayed examples and ``keep_rate`` of the on-time ones, then train on ``train_rate`` of the sample.

    Sampling depends only on the seed and ``flight_id``, so it is independent of row order and partitioning.
    """

    seed: int = DEFAULT_SEED
    keep_rate: float = 0.85
    train_rate: float = 0.7

    def __post_init__(self) -> None:
        if not (0 <= self.keep_rate <= 1 and 0 <= self.train_rate <= 1):
            raise ValueError(f"rates must lie between 0 and 1: {self}")

    def is_kept(self) -> Column:
        """Return true for examples retained after downsampling."""
        return (F.col("label") != 0) | (
            uniform_draw("flight_id", self.seed, "keep") < self.keep_rate
        )

    def is_for_training(self) -> Column:
        """Return true for examples assigned to the training split, regardless of downsampling."""
        return uniform_draw("flight_id", self.seed, "split") < self.train_rate

    def side(self) -> Column:
        """Return each example's split assignment: 'dropped', 'train' or 'test'."""
        return (
            F.when(~self.is_kept(), DROPPED)
            .when(self.is_for_training(), TRAIN)
            .otherwise(TEST)
        )

    def rebalance(self, examples: DataFrame) -> DataFrame:
        """Downsample on-time examples in a single scan, retaining all delayed examples."""
        return examples.where(self.is_kept())

    def split(self, examples: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Rebalance the examples and split the result into disjoint training and test sets."""
        sampled = self.rebalance(examples)
        return sampled.where(self.is_for_training()), sampled.where(
            ~self.is_for_training()
        )


def assign_fold(num_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Return each example's zero-based cross-validation fold."""
    return F.floor(uniform_draw("flight_id", seed, "fold") * num_folds)
