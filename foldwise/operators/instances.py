"""Encode a labelled dataset into discrete training and validation sets for all splits."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.columns import column
from foldwise.functions.draws import portable_bernoulli
from foldwise.operators.counting import CodedTrainingSets, TrainingSets
from foldwise.operators.dataset import Dataset
from foldwise.operators.encoding import BinnedEncoder, PerSplitEncoder
from foldwise.operators.resampling import FOLDS_COLUMN, RepeatedKFold
from foldwise.sources.workspace import materialize


@dataclass(frozen=True)
class EncodedSplits:
    """Encoded inputs for cross-validating a discrete learner.

    ``validation`` has ``id, label, features`` and the ``splits`` in which the row is held out.
    ``cardinalities`` lists the feature cardinalities for each split. Instances whose encoded
    features differ between splits are in ``borderline`` instead, with one row per validation split.
    """

    splits: RepeatedKFold
    training: TrainingSets
    validation: DataFrame
    cardinalities: list[list[int]]
    n_classes: int
    borderline: DataFrame | None = None

    def trained_on(self, fraction: float, seed: int = 0) -> EncodedSplits:
        """Return a copy with the training instances randomly subsampled to ``fraction``."""
        sampled_df = self.training.instances.filter(
            portable_bernoulli(fraction, seed, "id")
        )
        return replace(self, training=replace(self.training, instances=sampled_df))


def encode_whole_table(
    data: Dataset, n_bins: int = 4
) -> tuple[BinnedEncoder, TrainingSets]:
    """Fit an encoder on rows with no missing features and encode the labelled ones for training."""
    data = data.complete().without_ignored()
    encoder = BinnedEncoder.fit(data, n_bins)
    encoded_df = encoder.transform(
        data.usable().spread().rows, [F.array(F.lit(0)).alias("splits")]
    )
    return encoder, CodedTrainingSets(encoded_df, data.roles.features)


def encode_once(data: Dataset, splits: RepeatedKFold, n_bins: int = 4) -> EncodedSplits:
    """Encode all splits with one encoder fitted on all usable rows, giving one row per instance."""
    data = data.usable().without_ignored().keyed()
    encoder = BinnedEncoder.fit(data, n_bins)
    passthrough_cols = [
        column(data.roles.key).alias("id"),
        splits.validating_splits().alias("splits"),
    ]
    encoded_df = materialize(
        encoder.transform(splits.with_folds(data).rows, passthrough_cols)
    )
    return EncodedSplits(
        splits,
        CodedTrainingSets(
            encoded_df, data.roles.features, splits.n_splits, held_out=True
        ),
        encoded_df,
        [encoder.cardinalities] * splits.n_splits,
        encoder.n_classes,
    )


def encode_per_split(
    data: Dataset, splits: RepeatedKFold, n_bins: int = 4
) -> EncodedSplits:
    """Encode each split with an encoding fitted on its own training set.

    Training sets overlap, so their cut points are similar and most instances fall into the same
    bins in all splits. These keep a single row; only the rest are exploded to one row per split.
    """
    fold_data = splits.with_stored_folds(data.usable())
    encoder = PerSplitEncoder.fit(fold_data, splits, n_bins).with_shared_codes()
    key = column(fold_data.roles.key).alias("id")
    is_borderline = encoder.is_borderline()
    invariant_df = encoder.transform(
        fold_data.rows.filter(~is_borderline), F.array(F.lit(0)), [key, FOLDS_COLUMN]
    )

    def select_invariant(split_ids: Column) -> DataFrame:
        return invariant_df.select("id", split_ids.alias("splits"), "label", "features")

    def encode_borderline(split_ids: Column) -> DataFrame:
        encoded_df = encoder.transform(
            fold_data.rows.filter(is_borderline), split_ids, [key]
        )
        return encoded_df.select(
            "id", F.array("split").alias("splits"), "label", "features"
        )

    validation_splits = splits.validating_splits()
    training_splits = F.array_except(
        F.sequence(F.lit(0), F.lit(splits.n_splits - 1)), validation_splits
    )
    training_df = select_invariant(training_splits).unionByName(
        encode_borderline(training_splits)
    )
    return EncodedSplits(
        splits,
        CodedTrainingSets(training_df, fold_data.roles.features, splits.n_splits),
        select_invariant(validation_splits),
        encoder.cardinalities,
        encoder.n_classes,
        borderline=encode_borderline(validation_splits),
    )
