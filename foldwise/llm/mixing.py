"""Mix sources to target weights using weighted fair queueing.

Each source queues its documents in shuffled order, once per epoch. A document's virtual finish
time is the cumulative size of its source's queue, including itself, divided by the source's target.
When sorted by finish time, every prefix of the merged queue matches the target proportions to
within one document per source. The mix is the longest prefix that fits the budget.

Only ids and sizes are queued. Both running totals are computed over range partitions, so no source
has to fit in a single task. The implementation uses only DataFrame expressions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.corpus import join_by_row_key, restore_columns, row_key, word_count
from foldwise.operators.partitioning import join_lookup_table
from foldwise.operators.ranking import with_preceding_total
from foldwise.sources.workspace import materialize, measure

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: the input documents, their sizes and targets, and the selected queue entries."""

    docs: DataFrame
    sized: DataFrame
    queue: DataFrame

    def report(self) -> DataFrame:
        """Return sampling statistics for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        """
        sampled_sizes = self.queue.groupBy("row_id").agg(F.sum("size").alias("taken"))
        return self.sized.join(sampled_sizes, "row_id", "left").select(
            F.col("key.key.id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            F.col("source.name").alias("source"),
        )

    def documents(self) -> DataFrame:
        """Return one row for each time a document is sampled, with ``epoch`` and ``mix_offset``.

        The offset is the number of preceding words in the mix; sort by it for the training order.
        """
        entries = measure(self.queue.select("key", "epoch", "mix_offset"))
        n_duplicate_keys = (
            self.sized.groupBy("key").count().filter(F.col("count") > 1).count()
        )
        output_columns = {name: F.col(name) for name in ("epoch", "mix_offset")}
        return restore_columns(
            join_by_row_key(
                self.docs,
                _row_source_key(),
                entries,
                "inner",
                distinct=n_duplicate_keys > 0,
            ),
            output_columns,
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the corpus word count, allocated by ``source``.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence is instead assigned
    cyclically to the sources in code point order, nulls last. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed by weight. If all
    sources are capped, the mix falls short of the budget. Sampling is deterministic and never
    splits a document.

    Null is treated as a separate source. Null and empty texts have size 0 and are never sampled.
    Ids may be null or duplicated: each row is queued independently. Ties in finish time are broken
    by a hash. Input columns with the same name as an output column are overwritten.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0 or budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "weights and budget_share must not be negative, nor max_epochs below 1"
        )
    doc_sizes = measure(
        docs.select(_row_source_key(), word_count(F.col("text")).alias("size")).select(
            "*", "key.source", F.monotonically_increasing_id().alias("row_id")
        ),
        total=F.sum("size"),
    )
    budget = budget_share * (doc_sizes.figures["total"] or 0)
    sources = doc_sizes.rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _with_targets(
        materialize(_with_weights(sources, weights)), budget, max_epochs
    )
    sized_docs = join_lookup_table(doc_sizes.rows, measure(targets), ["source"])
    queue = _build_fair_queue(sized_docs, max_epochs, seed)
    return MixPlan(
        docs, sized_docs, queue.filter(F.col("mix_offset") + F.col("size") <= budget)
    )


def _row_source_key() -> Column:
    return F.struct(
        row_key(), F.struct(F.col("source").alias("name")).alias("source")
    ).alias("key")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    name = F.col("source.name")
    if isinstance(weights, Mapping):
        cases = [
            F.when(name.eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ranked = with_preceding_total(
        sources, "rank", F.lit(1), by=[], order=[name.asc_nulls_last()]
    )
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", weight_array[(F.col("rank") % len(weights)).cast("int")]
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Compute each source's target by water-filling.

    The words per unit of weight increase until the uncapped sources absorb the remaining budget.
    """
    weight = F.col("weight")
    capacity = F.col("source_size") * max_epochs
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = capacity <= weight * words_per_weight
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            target = F.least(capacity.cast("double"), weight * words_per_weight)
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped


def _build_fair_queue(sized_docs: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """Queue each document once per epoch. ``mix_offset`` sums the sizes of earlier-finishing entries."""
    size = F.col("size")
    entries = (
        sized_docs.filter((size > 0) & (F.col("target") > 0))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("shuffled", F.xxhash64(F.lit(seed), "epoch", "key"))
        .drop("source_size")
    )
    shuffle_order = [F.col("epoch"), F.col("shuffled"), F.col("row_id")]
    source_queues = with_preceding_total(
        entries, "ahead", size, by=["source"], order=shuffle_order
    )
    finish_time = ((F.col("ahead") + size) / F.col("target")).alias("finish")
    scheduled = source_queues.select("key", "size", *shuffle_order, finish_time)
    order = [F.col("finish"), *shuffle_order]
    return with_preceding_total(scheduled, "mix_offset", size, by=[], order=order)
