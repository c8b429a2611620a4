"""Encode labelled tables as ``pyspark.ml`` feature vectors, for one training set or all splits."""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from math import ceil, sqrt

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import array_literal
from foldwise.functions.columns import array_from_sql, column
from foldwise.learners.base import require_classes
from foldwise.operators.dataset import Dataset
from foldwise.operators.dictionaries import Dictionary
from foldwise.operators.encoding import (
    BinnedEncoder,
    Encoder,
    RawEncoder,
    fit_codes_per_split,
)
from foldwise.operators.partitioning import (
    join_lookup_table,
    partition_for_grouping,
    run_concurrently,
)
from foldwise.operators.quantiles import fit_bins
from foldwise.operators.resampling import (
    FOLDS_COLUMN,
    RepeatedKFold,
    training_counts_agg,
)
from foldwise.sources.workspace import MeasuredTable, materialize, measure

# Temporary column with one entry per feature: the row's code in each split, or null.
_SPLIT_CODES = "_split_codes"

_MIN_VALUES_PER_PARTITION = 250_000
_MAX_VALUES_PER_PARTITION = 8_000_000


@dataclass(frozen=True, kw_only=True)
class VectorEncoding:
    """Settings for encoding columns as a vector. Each distinct string is a separate category.

    Attributes:
        n_bins: If set, discretize numeric columns into the same bins that Bayesian learners use.
        max_categories: Without binning, numeric columns with at most this many distinct values
            are categorical.
        n_ranks: If set, replace other numeric values with their rank among this many
            equal-frequency bins. Otherwise values are kept, except that infinities, which MLlib
            rejects, are clamped to the finite double range.
        per_split: Encode categories from each split's own training rows, so that cardinality never
            exceeds the training row count. Unseen values share the next unused code.
    """

    n_bins: int | None = None
    max_categories: int = 0
    n_ranks: int | None = None
    per_split: bool = False

    def fit(self, data: Dataset) -> tuple[Encoder, list[list[float] | None]]:
        """Return the fitted encoder and the upper bin boundaries of each rank-encoded feature."""
        if self.n_bins:
            return BinnedEncoder.fit(data, self.n_bins), [None] * len(
                data.roles.features
            )
        ranked_columns = data.roles.continuous if self.n_ranks else []
        encoder, (bins,) = run_concurrently(
            data.rows.sparkSession,
            [
                lambda: RawEncoder.fit(data, self.max_categories),
                lambda: fit_bins(data.rows, ranked_columns, self.n_ranks),
            ],
        )
        cuts = {
            name: bins[name].cuts
            for name in ranked_columns
            if name not in encoder.categories
        }
        return encoder, [cuts.get(name) for name in data.roles.features]


@dataclass(frozen=True)
class VectorInstances:
    """Materialized ``id, label, features`` rows in a deterministic order.

    MLlib samples by partition and row position. Here both depend only on the keys and table size,
    so a seeded fit is reproducible on any cluster and after executor loss.
    ``n_seen`` holds the number of codes in each split for the features that are encoded per split.
    ``code_tables`` holds those codes; if too large to broadcast, they are joined into ``stored``.
    """

    stored: DataFrame
    n_rows: int
    encoder: Encoder
    cuts: list[list[float] | None]
    training_sizes: list[int]
    n_seen: dict[int, list[int]] = field(default_factory=dict)
    code_tables: dict[int, MeasuredTable] = field(default_factory=dict)

    @classmethod
    def of(
        cls, data: Dataset, splits: RepeatedKFold | None, encoding: VectorEncoding
    ) -> VectorInstances:
        """Encode the usable rows for all ``splits``, or as one training set if none are given."""
        data = data.usable().without_ignored().keyed()
        encoder, cuts = encoding.fit(data)
        require_classes(encoder.n_classes)
        n_values = encoder.dictionary.count_rows(data.roles.label) * len(
            data.roles.features
        )
        passthrough = [column(data.roles.key).alias("id")]
        if splits:
            data = splits.with_folds(data)
            passthrough = [*passthrough, FOLDS_COLUMN]

        features = F.zip_with(
            "features", array_literal(cuts, "array<double>"), _rank_or_value
        )
        encoded = encoder.transform(data.rows, passthrough).withColumn(
            "features", features
        )
        stored = measure(
            _repartition_and_sort(encoded, n_values), sizes=training_counts_agg(splits)
        )
        if not min(stored.figures["sizes"]):
            raise ValueError("the data set is too small: a split has no training rows")
        instances = cls(
            stored.rows, stored.n_rows, encoder, cuts, stored.figures["sizes"]
        )
        return (
            instances._recoded(splits, n_values)
            if splits and encoding.per_split
            else instances
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The stored rows with the per-split codes that :meth:`features_in` requires."""
        return self._with_split_codes(self.stored)

    def rows_for_grouping(self, groups_per_row: int) -> DataFrame:
        """Return :attr:`rows` partitioned by ``id``, with a bounded number of groups per task.

        A shuffle to many tasks buffers every output partition. The per-split codes are several
        times larger than the row itself, so they are joined after the shuffle.
        """
        partitioned = partition_for_grouping(
            self.stored, ["id"], self.n_rows * groups_per_row
        )
        return self._with_split_codes(partitioned)

    def features_in(self, split: Column) -> Column:
        """Return the feature array as encoded for the given split's model."""
        if not self.n_seen:
            return F.col("features")
        return F.zip_with(
            "features", _SPLIT_CODES, lambda value, codes: F.nvl(codes[split], value)
        )

    def codes_by_split(self) -> dict[int, list[list[int]]]:
        """Return the per-split codes for every global code of each feature in ``n_seen``.

        Collects one row per category to the driver, so use it only for low-cardinality features.
        """
        if not self.n_seen:
            return {}
        structs_sql = ", ".join(
            f"({i}, features[{i}], {_SPLIT_CODES}[{i}])" for i in self.n_seen
        )
        entries = sorted(
            self.rows.selectExpr(f"inline(array({structs_sql}))").distinct().collect()
        )
        return {
            i: [codes for feature, _, codes in entries if feature == i]
            for i in self.n_seen
        }

    def vectors(self, split: int = 0) -> DataFrame:
        """Return all rows in MLlib format. Metadata covers all classes, even those a fold lacks."""
        attributes = {"numeric": [], "nominal": []}
        for i, n_codes in enumerate(self.cardinalities(split)):
            if n_codes and n_codes > 1:
                attributes["nominal"].append({"idx": i, "num_vals": n_codes})
            else:
                attributes["numeric"].append({"idx": i})
        attrs_by_type = {
            attr_type: attrs for attr_type, attrs in attributes.items() if attrs
        }
        feature_meta = {
            "ml_attr": {"attrs": attrs_by_type, "num_attrs": len(self.cuts)}
        }
        label_meta = {
            "ml_attr": {"type": "nominal", "num_vals": max(self.encoder.n_classes, 2)}
        }
        return self.rows.select(
            *[name for name in ("id", FOLDS_COLUMN) if name in self.rows.columns],
            F.col("label").cast("double").alias("label", metadata=label_meta),
            array_to_vector(self.features_in(F.lit(split))).alias(
                "features", metadata=feature_meta
            ),
        )

    def cardinalities(self, split: int = 0) -> list[int | None]:
        """Return each feature's cardinality in a split, or ``None`` for a continuous feature.

        The count includes the code for unseen values, unless that would exceed MLlib's limit.
        """
        sizes = self.encoder.cardinalities
        for i, n_seen in self.n_seen.items():
            sizes[i] = min(sizes[i], n_seen[split] + 1, self.training_sizes[split])
        return sizes

    def for_each_split(
        self,
        splits: RepeatedKFold,
        func: Callable[[int, DataFrame, DataFrame], None],
        parallelism: int,
    ) -> None:
        """Call ``func(split, train_df, validation_df)`` for each split, using one cached table."""

        def run_split(split: int) -> None:
            vectors = self.vectors(split)
            is_validation = splits.validates(split)
            func(split, vectors.filter(~is_validation), vectors.filter(is_validation))

        self.rows.persist()
        try:
            jobs = [partial(run_split, split) for split in range(splits.n_splits)]
            run_concurrently(self.rows.sparkSession, jobs, parallelism)
        finally:
            self.rows.unpersist()

    def _recoded(self, splits: RepeatedKFold, n_values: int) -> VectorInstances:
        """Add per-split codes for features with a category missing from some training set."""
        sizes = {
            str(i): size for i, size in enumerate(self.encoder.cardinalities) if size
        }
        rows = self.rows.withColumns(
            {i: F.col("features")[int(i)].cast("int") for i in sizes}
        )
        dictionary, n_seen = fit_codes_per_split(rows, list(sizes), splits)
        to_recode = {
            int(i): n_seen[i] for i, size in sizes.items() if min(n_seen[i]) < size
        }
        if not to_recode:
            return self
        tables = {
            i: _build_code_table(dictionary, str(i), seen)
            for i, seen in to_recode.items()
        }
        recoded = replace(self, n_seen=to_recode, code_tables=tables)
        if all(table.is_small for table in tables.values()):
            return recoded
        # Only a broadcast join preserves row order, so repartition and sort again.
        return replace(
            self,
            stored=materialize(_repartition_and_sort(recoded.rows, n_values)),
            n_seen=to_recode,
        )

    def _with_split_codes(self, rows: DataFrame) -> DataFrame:
        if not self.code_tables:
            return rows
        joined = rows
        for i, table in self.code_tables.items():
            global_code = F.col("features")[i].cast("int")
            joined = join_lookup_table(
                joined.withColumn("_shared", global_code), table, ["_shared"]
            )
        exprs = (
            f"_own_{i}" if i in self.code_tables else "null"
            for i in range(len(self.cuts))
        )
        return joined.select(*rows.columns, array_from_sql(exprs).alias(_SPLIT_CODES))


def _build_code_table(
    dictionary: Dictionary, feature: str, n_seen: list[int]
) -> MeasuredTable:
    """Build a lookup from global codes (``_shared``) to per-split codes (``_own_<feature>``)."""
    entries = dictionary.entries.filter(F.col("feature") == feature).select(
        F.col("value").cast("int").alias("_shared"),
        F.zip_with("code", array_literal(n_seen, "int"), F.nvl).alias(
            f"_own_{feature}"
        ),
    )
    return MeasuredTable(
        entries, dictionary.n_values[feature], dictionary.n_bytes[feature]
    )


def _rank_or_value(value: Column, cuts: Column) -> Column:
    clamped = F.least(
        F.greatest(value, F.lit(-sys.float_info.max)), F.lit(sys.float_info.max)
    )
    return F.when(cuts.isNull(), clamped).otherwise(
        F.size(F.filter(cuts, lambda cut: cut < value))
    )


def _repartition_and_sort(rows: DataFrame, n_values: int) -> DataFrame:
    """Repartition by ``id`` and sort within partitions.

    Partition count and size grow at the same rate, up to a size that is still cheap to cache.
    """
    sqrt_partitions = ceil(sqrt(n_values / _MIN_VALUES_PER_PARTITION))
    n_partitions = max(sqrt_partitions, ceil(n_values / _MAX_VALUES_PER_PARTITION))
    return rows.repartition(n_partitions, "id").sortWithinPartitions("id")
