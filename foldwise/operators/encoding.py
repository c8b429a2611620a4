"""Encoders that convert a labelled dataset to the ``label`` and ``features`` learners expect."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import zip_longest
from math import inf, nan

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.arrays import array_literal, collect_by_position
from foldwise.functions.columns import (
    CODE_TERMS,
    to_numeric_array,
    bin_sql,
    codegen_safe_array,
)
from foldwise.operators.dataset import Dataset, ColumnRoles
from foldwise.operators.dictionaries import (
    MAX_CATEGORIES,
    Dictionary,
    frequency_codes,
    numeric_categories,
)
from foldwise.operators.partitioning import run_concurrently
from foldwise.operators.quantiles import Bins, fit_bins
from foldwise.operators.resampling import RepeatedKFold
from foldwise.sources.files import creating, join_path, read_json, write_json


@dataclass(frozen=True)
class Encoder(ABC):
    """Indexes the label and categorical features by frequency; subclasses encode numeric ones."""

    roles: ColumnRoles
    dictionary: Dictionary

    @property
    def n_classes(self) -> int:
        return self.dictionary.n_values[self.roles.label]

    def classes(self) -> list[str]:
        """Return the class labels as strings in code order, most frequent first."""
        return self.dictionary.values_of(self.roles.label)

    @property
    def cardinalities(self) -> list[int | None]:
        """The number of codes per feature, or ``None`` for features that stay continuous."""
        return [self._n_codes(name) for name in self.roles.continuous] + [
            self.dictionary.n_values[name] for name in self.roles.categorical
        ]

    def transform(
        self,
        df: DataFrame,
        passthrough_cols: Sequence[Column | str] = (),
        with_label: bool = True,
    ) -> DataFrame:
        """Return ``passthrough_cols, label, features``. Missing or unseen values encode as null."""
        roles = self.roles
        label_cols = [roles.label] if with_label else []
        encoded_df, codes = self.dictionary.with_codes(
            df, roles.categorical + label_cols
        )
        category_codes = codegen_safe_array(
            [codes[name] for name in roles.categorical], CODE_TERMS
        )
        return encoded_df.select(
            *passthrough_cols,
            *[codes[name].alias("label") for name in label_cols],
            F.concat(self._encode_numbers(), category_codes).alias("features"),
        )

    @abstractmethod
    def _n_codes(self, name: str) -> int | None:
        """Return the number of codes for a continuous column."""

    @abstractmethod
    def _encode_numbers(self) -> Column:
        """Return the elements of ``features`` for the continuous columns."""

    def _save(self, path: str, **numeric_params: dict) -> None:
        spark = self.dictionary.entries.sparkSession
        cardinalities = dict(zip(self.roles.features, self.cardinalities))
        metadata = {
            "roles": asdict(self.roles),
            "cardinalities": cardinalities,
            **numeric_params,
        }
        with creating(spark, path):
            self.dictionary.save(join_path(path, "dictionary"))
            write_json(spark, join_path(path, "encoder.json"), metadata)

    @staticmethod
    def _load(spark: SparkSession, path: str) -> tuple[ColumnRoles, Dictionary, dict]:
        metadata = read_json(spark, join_path(path, "encoder.json"))
        dictionary = Dictionary.load(spark, join_path(path, "dictionary"))
        return ColumnRoles(**metadata["roles"]), dictionary, metadata


@dataclass(frozen=True)
class BinnedEncoder(Encoder):
    """Encoder for Bayesian learners, using consecutively numbered equal-frequency bins."""

    bins: dict[str, Bins]

    @classmethod
    def fit(cls, data: Dataset, n_bins: int = 4) -> BinnedEncoder:
        """Fit cut points and dictionaries on all rows of the dataset."""
        df, roles = data.rows, data.roles
        dictionary, (bins,) = run_concurrently(
            df.sparkSession,
            [
                lambda: _fit_dictionary(data),
                lambda: fit_bins(df, roles.continuous, n_bins),
            ],
        )
        return cls(roles, dictionary, bins)

    def save(self, path: str) -> None:
        """Write the cut points and dictionaries to a new directory."""
        self._save(
            path, bins={name: bins._asdict() for name, bins in self.bins.items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BinnedEncoder:
        """Read an encoder written by :meth:`save`."""
        roles, dictionary, metadata = cls._load(spark, path)
        bins = {name: Bins(**params) for name, params in metadata["bins"].items()}
        return cls(roles, dictionary, bins)

    def _n_codes(self, name: str) -> int:
        return self.bins[name].n_occupied

    def _encode_numbers(self) -> Column:
        codes = (
            (
                f"nullif({bin_sql(name, cuts)}, 0) - 1"
                if first_occupied
                else bin_sql(name, cuts)
            )
            for name, (cuts, first_occupied) in self.bins.items()
        )
        return codegen_safe_array(codes, CODE_TERMS)


@dataclass(frozen=True)
class RawEncoder(Encoder):
    """Encoder for trees: indexes low-cardinality numeric features and passes the others through."""

    categories: dict[str, list[float]]

    @classmethod
    def fit(cls, data: Dataset, max_categories: int = MAX_CATEGORIES) -> RawEncoder:
        """Fit dictionaries and detect low-cardinality numeric features on the full dataset."""

        def fit_categories() -> dict[str, list[float]]:
            categories_df = numeric_categories(
                data.rows, data.roles.continuous, max_categories
            )
            categories = {}
            for row in sorted(categories_df.collect(), key=lambda row: row.code):
                categories.setdefault(row.feature, []).append(row.value)
            return categories

        jobs = [lambda: _fit_dictionary(data), fit_categories]
        return cls(data.roles, *run_concurrently(data.rows.sparkSession, jobs))

    def save(self, path: str) -> None:
        """Write the numeric categories, cardinalities and dictionaries to a new directory."""
        self._save(path, categories=self.categories)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RawEncoder:
        """Read an encoder written by :meth:`save`."""
        roles, dictionary, metadata = cls._load(spark, path)
        return cls(roles, dictionary, metadata["categories"])

    def _n_codes(self, name: str) -> int | None:
        return len(self.categories[name]) if name in self.categories else None

    def _encode_numbers(self) -> Column:
        def encode(value: Column, categories: Column) -> Column:
            position = F.array_position(categories, value)
            return F.when(categories.isNull(), value).when(position > 0, position - 1)

        names = self.roles.continuous
        categories = array_literal(map(self.categories.get, names), "array<double>")
        return F.zip_with(to_numeric_array(names), categories, encode)


@dataclass(frozen=True)
class PerSplitEncoder:
    """Fits bins and codes on each training set separately to prevent validation data leakage.

    All splits are fitted in the same scans. Bins are not renumbered, categories unseen in a
    training set share its next unused code, and the label encoding is fitted on all rows.
    """

    roles: ColumnRoles
    labels: Dictionary
    texts: Dictionary
    bins: list[dict[str, Bins]]
    n_texts: dict[str, list[int]]

    @classmethod
    def fit(
        cls, data: Dataset, splits: RepeatedKFold, n_bins: int = 4
    ) -> PerSplitEncoder:
        """Fit on a dataset with folds assigned by :meth:`RepeatedKFold.with_folds`."""
        df, roles = data.rows, data.roles
        label_dictionary, (category_dictionary, n_categories), bins = run_concurrently(
            df.sparkSession,
            [
                lambda: Dictionary.fit(df, [roles.label]),
                lambda: fit_codes_per_split(df, roles.categorical, splits),
                lambda: fit_bins(df, roles.continuous, n_bins, splits),
            ],
        )
        return cls(roles, label_dictionary, category_dictionary, bins, n_categories)

    @property
    def n_classes(self) -> int:
        return self.labels.n_values[self.roles.label]

    @property
    def cardinalities(self) -> list[list[int]]:
        """For each split, the cardinality of each feature in its training set."""
        n_bins = [
            [bins[name].n_occupied for bins in self.bins]
            for name in self.roles.continuous
        ]
        n_categories = [self.n_texts[name] for name in self.roles.categorical]
        return [list(per_feature) for per_feature in zip(*n_bins, *n_categories)]

    def with_shared_codes(self) -> PerSplitEncoder:
        """Return a copy in which each fitted category has the same code in all splits.

        This causes no leakage for count-based learners: a training set has no count for an unseen
        category, and its :attr:`cardinalities` are unchanged. Codes stay below twice the largest
        cardinality.
        """
        names = array_literal(self.n_texts, "string")
        sizes = array_literal(
            (by_split[0] for by_split in self.n_texts.values()), "int"
        )
        code_offset = F.map_from_arrays(names, sizes)[F.col("feature")]
        # A category unseen by split 0 is in its validation fold, which split 1 trains on.
        code = F.coalesce(F.col("code")[0], code_offset + F.col("code")[1])
        entries_df = self.texts.entries.withColumn(
            "code", F.array_repeat(code, len(self.bins))
        )
        return replace(self, texts=replace(self.texts, entries=entries_df))

    def is_borderline(self) -> Column:
        """Return a predicate for rows where any continuous feature's bin differs across splits."""
        highest_bins, lowest_bins = [], []
        for name in self.roles.continuous:
            cuts = [bins[name].cuts for bins in self.bins]
            highest_bins.append(
                bin_sql(name, map(min, zip_longest(*cuts, fillvalue=inf)))
            )
            lowest_bins.append(bin_sql(name, map(max, zip(*cuts))))
        return codegen_safe_array(highest_bins, CODE_TERMS) != codegen_safe_array(
            lowest_bins, CODE_TERMS
        )

    def transform(
        self,
        df: DataFrame,
        split_ids: Column,
        passthrough_cols: Sequence[Column | str] = (),
    ) -> DataFrame:
        """Return ``passthrough_cols, split, label, features`` per row and ``split_ids`` element."""
        roles, split = self.roles, F.col("_split")
        df, label_codes = self.labels.with_codes(df, [roles.label])
        df, codes = self.texts.join_codes(df, roles.categorical)
        category_codes = [
            F.coalesce(
                codes[name][split], array_literal(self.n_texts[name], "int")[split]
            )
            for name in roles.categorical
        ]
        cuts, bins = self._cuts_and_bins()
        exploded_df = df.withColumn("_split", F.explode(split_ids)).withColumn(
            "_cuts", cuts[split]
        )
        return exploded_df.select(
            *passthrough_cols,
            split.alias("split"),
            label_codes[roles.label].alias("label"),
            F.concat(bins, F.array(*category_codes)).alias("features"),
        )

    def _cuts_and_bins(self) -> tuple[Column, Column]:
        """Return each split's flattened cut points, and the bins computed from column ``_cuts``.

        Each feature's cut points are padded to the same length with NaN, which Spark orders above
        every number.
        """
        cuts_by_split = [
            [bins.cuts for bins in split_bins.values()] for split_bins in self.bins
        ]
        width = max(
            (len(cuts) for split_cuts in cuts_by_split for cuts in split_cuts),
            default=0,
        )
        padded_cuts = [
            [cut for cuts in split_cuts for cut in cuts + [nan] * (width - len(cuts))]
            for split_cuts in cuts_by_split
        ]
        bins = (
            bin_sql(
                name,
                [f"_cuts[{feature_index * width + offset}]" for offset in range(width)],
            )
            for feature_index, name in enumerate(self.roles.continuous)
        )
        return array_literal(padded_cuts, "array<double>"), codegen_safe_array(
            bins, CODE_TERMS
        )


def _fit_dictionary(data: Dataset) -> Dictionary:
    return Dictionary.fit(data.rows, [*data.roles.categorical, data.roles.label])


def fit_codes_per_split(
    df: DataFrame, columns: Sequence[str], splits: RepeatedKFold
) -> tuple[Dictionary, dict[str, list[int]]]:
    """Return a dictionary with ``code`` arrays indexed by split, and per-split cardinalities."""
    dictionary = Dictionary.of(
        frequency_codes(df, columns, splits)
        .groupBy("feature", "value")
        .agg(
            collect_by_position("split", "code", range(splits.n_splits)).alias("code")
        ),
        columns,
    )
    code_counts = F.array(
        *[F.count(F.col("code")[split]) for split in range(splits.n_splits)]
    )
    n_categories = dict(
        dictionary.entries.groupBy("feature").agg(code_counts).collect()
    )
    return dictionary, {
        name: n_categories.get(name, [0] * splits.n_splits) for name in columns
    }
