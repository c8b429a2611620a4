"""Discrete Bayesian network classifiers.

The learners differ only in network structure. All are trained from frequency counts, which are
computed in a single pass for every ensemble member and cross-validation split.

Let n be a training row count, a the smoothing parameter and v a feature's cardinality. For a
network with root features R, the posterior of class y is proportional to::

    (n(y, R) + a) * product over the other features x of
                    (n(y, parents, x) + a) / (n(y, parents) + a * v)

The structures follow Sahami (1996) for kDB, Webb, Boughton and Wang (2005) for AODE, and Webb et
al. (2012) for A2DE.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from graphlib import TopologicalSorter
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.columns import array_from_sql
from foldwise.learners.base import aggregate_histories, require_classes
from foldwise.learners.bayes_model import BayesModel
from foldwise.learners.networks import (
    CountedNetworks,
    Network,
    required_feature_sets,
    build_network,
)
from foldwise.operators.counting import TrainingSets
from foldwise.operators.dataset import Dataset
from foldwise.operators.information import choose_parents, class_mutual_information
from foldwise.operators.instances import (
    EncodedSplits,
    encode_once,
    encode_per_split,
    encode_whole_table,
)
from foldwise.operators.resampling import RepeatedKFold
from foldwise.sources.workspace import measure

_COMBINE_RULES = ("posterior", "joint", "vote")


@dataclass(frozen=True, kw_only=True)
class BayesLearner(ABC):
    """Base class with the parameters shared by all Bayesian learners.

    Attributes:
        n_bins: Maximum number of equal-frequency bins per continuous feature.
        smoothing: Added to every count (Laplace smoothing) to avoid zero probabilities.
        combine: How to aggregate the ensemble members. ``posterior`` sums their posteriors,
            ``joint`` sums their joint probabilities, and ``vote`` counts their predicted classes.
        encode_per_split: In cross-validation, fit bins and dictionaries on each training set
            rather than once on all rows. This prevents data leakage, but a row whose bins differ
            between splits is counted once per split.
    """

    n_bins: int = 4
    smoothing: float = 1.0
    combine: str = "posterior"
    encode_per_split: bool = False

    is_ensemble: ClassVar[bool] = False
    min_features: ClassVar[int] = 1

    def __post_init__(self) -> None:
        _require(self.n_bins >= 2, "n_bins must be at least 2")
        _require(self.smoothing > 0, "smoothing must be positive")
        _require(
            self.combine in _COMBINE_RULES, f"combine must be one of {_COMBINE_RULES}"
        )

    @abstractmethod
    def choose_networks(self, training: TrainingSets) -> list[list[Network]]:
        """Return each member's network structure for each training set."""

    def fit(self, data: Dataset) -> BayesModel:
        """Train on rows with no missing features. Unlabelled rows only affect the encoder."""
        self._check_features(data)
        encoder, training = encode_whole_table(data, self.n_bins)
        counted = self._count(training, [encoder.cardinalities], encoder.n_classes)
        return BayesModel(encoder, encoder.classes(), counted, self.is_ensemble)

    def cross_validate(
        self,
        data: Dataset,
        splits: RepeatedKFold,
        parallelism: int = 1,
        work_folder: str | None = None,
    ) -> DataFrame:
        """See :class:`~foldwise.learners.base.Learner`. All splits are fitted together."""
        if self.encode_per_split:
            # The key is needed to regroup the per-split rows of each borderline instance.
            data.usable().require_sound_key()
        return self.predict_out_of_fold(self.encode(data, splits))

    def cross_validate_probabilities(
        self, data: Dataset, splits: RepeatedKFold
    ) -> DataFrame:
        """Return out-of-fold ``id, model, label, probabilities`` per instance, model and repeat."""
        scored_dfs = self._score_out_of_fold(self.encode(data, splits), "posteriors")
        scored_df = reduce(DataFrame.unionByName, scored_dfs)
        return scored_df.select(
            "id", "model", "label", F.explode("posteriors").alias("probabilities")
        )

    def encode(self, data: Dataset, splits: RepeatedKFold) -> EncodedSplits:
        """Encode data for :meth:`cross_validate`. Learners with the same encoding can reuse it."""
        self._check_features(data)
        encode_fn = encode_per_split if self.encode_per_split else encode_once
        return encode_fn(data, splits, self.n_bins)

    def predict_out_of_fold(self, encoded: EncodedSplits) -> DataFrame:
        """Run the training and prediction steps of :meth:`cross_validate` on encoded splits."""
        splits = encoded.splits
        scored_df, *borderline_dfs = self._score_out_of_fold(encoded, "predictions")
        folds = array_from_sql(
            f"splits[{i}] % {splits.n_folds}" for i in range(splits.n_repeats)
        )
        histories_df = scored_df.select(
            "id", "model", "label", folds.alias("folds"), "predictions"
        )
        scalar_cols = {
            "split": F.col("splits")[0],
            "prediction": F.col("predictions")[0],
        }
        aggregated_dfs = [
            aggregate_histories(df.withColumns(scalar_cols), splits)
            for df in borderline_dfs
        ]
        return reduce(DataFrame.unionByName, aggregated_dfs, histories_df)

    def _score_out_of_fold(
        self, encoded: EncodedSplits, output: str
    ) -> list[DataFrame]:
        """Return the scored validation rows, followed by the scored borderline rows, if any."""
        counted = self._count(
            encoded.training, encoded.cardinalities, encoded.n_classes
        )
        input_dfs = [
            df for df in (encoded.validation, encoded.borderline) if df is not None
        ]
        return [counted.score(df, output, self.is_ensemble) for df in input_dfs]

    def _count(
        self, training: TrainingSets, cardinalities: list[list[int]], n_classes: int
    ) -> CountedNetworks:
        require_classes(n_classes)
        networks = self.choose_networks(training)
        cells = measure(training.count_cells(required_feature_sets(networks)))
        return CountedNetworks(
            networks, cells, cardinalities, n_classes, self.smoothing, self.combine
        )

    def _check_features(self, data: Dataset) -> None:
        has_min_features = len(data.roles.features) >= self.min_features
        _require(
            has_min_features,
            f"{type(self).__name__} needs at least {self.min_features} features",
        )


@dataclass(frozen=True, kw_only=True)
class NaiveBayes(BayesLearner):
    """Categorical naive Bayes: every feature depends only on the class."""

    def choose_networks(self, training: TrainingSets) -> list[list[Network]]:
        return [[build_network(len(training.features))]] * training.n_splits


@dataclass(frozen=True, kw_only=True)
class BayesNetwork(BayesLearner):
    """A network with a fixed structure: ``parents`` maps each feature to its parent features."""

    parents: Mapping[str, Sequence[str]]

    def __post_init__(self) -> None:
        super().__post_init__()
        # Raises CycleError, a ValueError, unless the edges form a directed acyclic graph.
        TopologicalSorter(self.parents).prepare()

    def choose_networks(self, training: TrainingSets) -> list[list[Network]]:
        index_of = training.features.index
        edges = {
            index_of(child): map(index_of, parents)
            for child, parents in self.parents.items()
        }
        return [[build_network(len(training.features), edges)]] * training.n_splits

    def _check_features(self, data: Dataset) -> None:
        missing = set(self.parents).union(*self.parents.values()) - set(
            data.roles.features
        )
        _require(
            not missing, f"the data set has no feature {', '.join(sorted(missing))}"
        )


@dataclass(frozen=True, kw_only=True)
class Kdb(BayesLearner):
    """The k-dependence classifier: each feature has up to ``k`` more informative parents."""

    k: int = 2

    def __post_init__(self) -> None:
        super().__post_init__()
        _require(self.k >= 0, "k must not be negative")

    def choose_networks(self, training: TrainingSets) -> list[list[Network]]:
        parents = _collect_parents(choose_parents(training, self.k))
        n_features = len(training.features)
        return [
            [build_network(n_features, parents[split, 0])]
            for split in range(training.n_splits)
        ]


@dataclass(frozen=True, kw_only=True)
class KdbSweep(BayesLearner):
    """A sweep over k from 0 to ``max_k`` in shared passes. Member k is the k-dependence model."""

    max_k: int = 3

    is_ensemble = True

    def choose_networks(self, training: TrainingSets) -> list[list[Network]]:
        parents = _collect_parents(choose_parents(training, self.max_k))

        def build_top_k_network(split: int, k: int) -> Network:
            edges = {child: ranked[:k] for child, ranked in parents[split, 0].items()}
            return build_network(len(training.features), edges)

        k_values = range(self.max_k + 1)
        return [
            [build_top_k_network(split, k) for k in k_values]
            for split in range(training.n_splits)
        ]


@dataclass(frozen=True, kw_only=True)
class RandomKdb(Kdb):
    """A kDB ensemble whose members sample each candidate parent with probability ``rate``."""

    n_models: int = 10
    rate: float = 0.6
    seed: int = 0

    is_ensemble = True

    def __post_init__(self) -> None:
        super().__post_init__()
        _require(self.n_models >= 1, "n_models must be at least 1")
        _require(0 <= self.rate <= 1, "rate must lie between 0 and 1")

    def candidate_links(self, training: TrainingSets) -> DataFrame:
        """Return each member's random draws and selected parents; see :func:`choose_parents`."""
        return choose_parents(training, self.k, self.n_models, self.rate, self.seed)

    def choose_networks(self, training: TrainingSets) -> list[list[Network]]:
        parents = _collect_parents(self.candidate_links(training))
        return [
            [
                build_network(len(training.features), parents[split, i])
                for i in range(self.n_models)
            ]
            for split in range(training.n_splits)
        ]


@dataclass(frozen=True, kw_only=True)
class Aode(BayesLearner):
    """Averaged one-dependence estimators: in member p, all features depend on feature p.

    Every member contributes; there is no minimum frequency for the row's value of p.
    """

    is_ensemble = True

    def choose_networks(self, training: TrainingSets) -> list[list[Network]]:
        return [
            _build_rooted_networks(training.feature_sets(1), training)
        ] * training.n_splits


@dataclass(frozen=True, kw_only=True)
class A2de(BayesLearner):
    """Averaged two-dependence estimators: one member per feature pair, in lexicographic order."""

    is_ensemble = True
    min_features = 2

    def choose_networks(self, training: TrainingSets) -> list[list[Network]]:
        return [
            _build_rooted_networks(training.feature_sets(2), training)
        ] * training.n_splits


@dataclass(frozen=True, kw_only=True)
class SelectiveA2de(A2de):
    """A2DE restricted to the top ``n_models`` feature pairs by mutual information with the class.

    Members are numbered by rank. ``n_models`` defaults to the number of features.
    """

    n_models: int | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        _require(
            self.n_models is None or self.n_models >= 1, "n_models must be at least 1"
        )

    def choose_networks(self, training: TrainingSets) -> list[list[Network]]:
        n_models = self.n_models or len(training.features)
        top_pairs_df = class_mutual_information(training, 2).filter(
            F.col("mi_rank") <= n_models
        )
        pairs = defaultdict(list)
        for row in sorted(top_pairs_df.collect(), key=lambda row: row.mi_rank):
            pairs[row.split].append(tuple(row.members))
        return [
            _build_rooted_networks(pairs[split], training)
            for split in range(training.n_splits)
        ]


def _build_rooted_networks(
    root_sets: Sequence[tuple[int, ...]], training: TrainingSets
) -> list[Network]:
    return [build_network(len(training.features), roots=roots) for roots in root_sets]


def _collect_parents(
    edges_df: DataFrame,
) -> dict[tuple[int, int], dict[int, list[int]]]:
    """Collect up to k parent indices per feature in rank order, keyed by split and model."""
    selected_df = edges_df.select(
        "parent_rank", "split", "model", "feature", "candidate"
    ).dropna()
    parents = defaultdict(lambda: defaultdict(list))
    for _, split, model, feature, parent in sorted(selected_df.collect()):
        parents[split, model][feature].append(parent)
    return parents


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)
