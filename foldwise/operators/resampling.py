"""Repeated k-fold cross-validation using a fold column instead of a table copy per split.

A *split* is one fold of one repeat: it validates on that fold and trains on the remaining folds.
Splits are numbered ``repeat_no * n_folds + fold_no``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import array_literal, posexplode_non_empty
from foldwise.functions.columns import (
    CODE_TERMS,
    array_from_sql,
    column,
    codegen_safe_array,
)
from foldwise.functions.draws import portable_hash_sql
from foldwise.operators.dataset import Dataset
from foldwise.sources.files import write_table
from foldwise.sources.workspace import materialize

# The seeds of the ten standard repeats, in repeat order.
STANDARD_SEEDS = (3592, 9806, 4240, 8439, 1594, 3098, 1187, 5893, 5712, 7573)

# Internal column holding the row's fold number for each repeat.
FOLDS_COLUMN = "_folds"


@dataclass(frozen=True)
class RepeatedKFold:
    """Unstratified folds that depend only on the seed and the row's key.

    Fold assignments are deterministic across clusters, row orders and learners.
    """

    seeds: tuple[int, ...] = STANDARD_SEEDS
    n_folds: int = 3

    def __post_init__(self) -> None:
        if not self.seeds or self.n_folds < 2:
            raise ValueError("cross-validation needs at least one seed and two folds")

    @property
    def n_repeats(self) -> int:
        return len(self.seeds)

    @property
    def n_splits(self) -> int:
        return self.n_repeats * self.n_folds

    def with_folds(self, data: Dataset) -> Dataset:
        """Add :data:`FOLDS_COLUMN`. A null key fails the job at execution time."""
        data = data.keyed().spread()
        hashes = (portable_hash_sql(seed, data.roles.key) for seed in self.seeds)
        folds = codegen_safe_array(
            (f"int({hash_sql} % {self.n_folds})" for hash_sql in hashes), CODE_TERMS
        )
        return data.with_rows(data.rows.withColumn(FOLDS_COLUMN, folds))

    def with_stored_folds(self, data: Dataset) -> Dataset:
        """Like :meth:`with_folds`, but materialized so that repeated scans do not rehash keys."""
        fold_data = self.with_folds(data.without_ignored())
        return fold_data.with_rows(materialize(fold_data.rows))

    def validates(self, split: int) -> Column:
        """Return whether the row is in the split's validation set rather than its training set."""
        repeat, fold = divmod(split, self.n_folds)
        return F.col(FOLDS_COLUMN)[repeat] == fold

    def validating_splits(self) -> Column:
        """Return, for each repeat, the split whose validation set contains the row."""
        return array_from_sql(
            f"{FOLDS_COLUMN}[{i}] + {i * self.n_folds}" for i in range(self.n_repeats)
        )

    def repeat_of(self, split: Column) -> Column:
        """Return the repeat that a split belongs to."""
        return (split / self.n_folds).cast("int")

    def fold_of(self, split: Column) -> Column:
        """Return the validation fold of a split."""
        return split % self.n_folds


def training_counts_agg(splits: RepeatedKFold | None = None) -> Column:
    """Build an aggregate counting a group's rows per training set, or in total without ``splits``.

    This counts all splits in a single pass. A training count is the total minus one fold, or, for
    a repeat's last split, the sum of the other fold counts, which are already computed.
    """
    if splits is None:
        return F.array(F.count("*"))
    counts = []
    for repeat in range(splits.n_repeats):
        fold_counts = [
            f"count_if({FOLDS_COLUMN}[{repeat}] = {fold})"
            for fold in range(splits.n_folds - 1)
        ]
        counts += [f"count(*) - {count}" for count in fold_counts] + [
            " + ".join(fold_counts)
        ]
    return array_from_sql(counts)


def fold_assignments(data: Dataset, splits: RepeatedKFold) -> DataFrame:
    """Return one row per key and repeat, with ``repeat_no, seed, fold_no``."""
    fold_data = splits.with_folds(data)
    key = column(fold_data.roles.key)
    return fold_data.rows.select(
        key, posexplode_non_empty(FOLDS_COLUMN).alias("repeat_no", "fold_no")
    ).select(
        key,
        "repeat_no",
        array_literal(splits.seeds, "int")[F.col("repeat_no")].alias("seed"),
        "fold_no",
    )


def write_folds(
    data: Dataset, folder: str, seed: int = STANDARD_SEEDS[0], n_folds: int = 3
) -> list[tuple[DataFrame, DataFrame]]:
    """Write the rows partitioned by ``fold_no`` and return a (training, validation) pair per fold.

    Every row is written once, and each set reads only its own partitions.
    """
    df = RepeatedKFold((seed,), n_folds).with_folds(data).rows
    assigned = df.select("*", F.col(FOLDS_COLUMN)[0].alias("fold_no")).drop(
        FOLDS_COLUMN
    )
    stored = write_table(assigned, folder, partition_by="fold_no")
    fold = F.col("fold_no")
    return [
        (stored.filter(fold != i), stored.filter(fold == i)) for i in range(n_folds)
    ]


def class_counts_by_split(data: Dataset, splits: RepeatedKFold) -> DataFrame:
    """Return ``repeat_no, fold_no, label, n_training, n_validation`` for every split and class."""
    counts = (
        splits.with_folds(data)
        .rows.groupBy(column(data.roles.label).alias("label"))
        .agg(F.count("*").alias("n"), training_counts_agg(splits).alias("tally"))
        .select("label", "n", F.posexplode("tally").alias("split", "n_training"))
    )
    return counts.select(
        splits.repeat_of(F.col("split")).alias("repeat_no"),
        splits.fold_of(F.col("split")).alias("fold_no"),
        "label",
        "n_training",
        (F.col("n") - F.col("n_training")).alias("n_validation"),
    )
