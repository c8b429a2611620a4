"""Language-model scoring by logistic context mixing (after Mahoney, 2005).

Six predictors estimate each bit of a text from the previous 0 to 5 bytes. Their log-odds are
combined by gated weights and refined by an adaptive probability map.

Spark counts every n-gram in the training texts and aggregates the counts into a trie of bit counts
per context, so the model grows with the corpus. The most frequent contexts are broadcast and looked
up during the scan. Rare contexts stay in Spark and are joined to the distinct n-grams that need them.

The weights and the map are trained online on shards that cover all n-grams, then averaged. They are
frozen during scoring, so a score is independent of other rows and of partitioning.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.corpus import restore_columns
from foldwise.llm.kernels import context_mixing
from foldwise.llm.kernels.batches import encode_utf8
from foldwise.llm.kernels.context_mixing import N_ORDERS, CountTable, Mixer, TextCoder
from foldwise.operators.partitioning import join_lookup_table
from foldwise.sources.workspace import MeasuredTable, materialize, measure

_GRAMS_PER_SHARD = 250_000
_PARTIAL_SCORE_SCHEMA = (
    "struct<bits: double, n_bytes: long, pending: array<struct<gram: long, n: long>>>"
)


@dataclass(frozen=True)
class ContextMixingModel:
    """Mixer parameters and bit counts, split into a broadcast ``table`` and a ``rare`` DataFrame."""

    table: Broadcast
    parameters: np.ndarray
    rare: DataFrame | None = None

    @classmethod
    def fit(
        cls, docs: DataFrame, max_table_bytes: int = 64 << 20
    ) -> "ContextMixingModel":
        """Train on the full ``text`` of every row, including duplicates. Nulls count as empty.

        No context is pruned: ``max_table_bytes`` only limits the broadcast size and does not
        affect scores. With no training texts, every bit costs one bit.
        """
        texts = docs.select(encode_utf8(F.col("text")).alias("text"))
        partial_counts = texts.mapInArrow(
            context_mixing.count_grams, "gram long, n long"
        )
        grams = measure(partial_counts.groupBy("gram").agg(F.sum("n").alias("n")))
        frequent, rare = _by_frequency(_build_tries(grams.rows), max_table_bytes)
        table = CountTable.of(frequent.toArrow(), is_whole=rare is None)
        broadcast_table = docs.sparkSession.sparkContext.broadcast(table)
        return cls(broadcast_table, Mixer.initial_parameters(), rare)._learnt_from(
            grams
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every row, replacing ``text`` with ``code``. Supports models of any size.

        ``code`` is a struct of the text's total code length (``bits``) and the number of bytes
        encoded (``n_bytes``). A text is encoded as its words, with A-Z lowercased and joined by
        single spaces, plus an end marker. A null or empty text encodes only the end marker. An
        existing ``code`` column is overwritten.
        """
        partial_scores = docs.withColumn("code", self.partial_code(F.col("text")))
        return self.complete_codes(partial_scores.drop("text"))

    def code_length(self, text: Column) -> Column:
        """Return the ``code`` of :meth:`score` as a column. Requires a fully broadcast model."""
        if self.rare is not None:
            raise ValueError(
                "this model needs a join, which a column cannot do: use score()"
            )
        return self.partial_code(text).dropFields("pending")

    def partial_code(self, text: Column) -> Column:
        """Compute a partial score map-side. :meth:`complete_codes` finishes it without the text."""
        coder = TextCoder(self.table, self.parameters)

        # Avoid an iterator UDF, which would need a separate Python worker from other UDFs.
        def score_texts(texts: pa.Array) -> pa.Array:
            return coder.measure(texts)

        return F.arrow_udf(score_texts, _PARTIAL_SCORE_SCHEMA)(encode_utf8(text))

    def complete_codes(self, df: DataFrame) -> DataFrame:
        """Add the cost of the pending n-grams to each row's partial ``code``."""
        if self.rare is None:
            return df.withColumn("code", F.col("code").dropFields("pending"))

        def score_shard(mixer: Mixer, shard: pa.Table) -> pa.Table:
            costs = mixer.code_lengths(shard["gram"].to_numpy())
            return pa.table({"gram": shard["gram"], "cost": costs.astype(np.float64)})

        row_id = F.monotonically_increasing_id().alias("row_id")
        materialized = materialize(df.select(F.struct("*").alias("row"), row_id))
        pending = materialized.select("row_id", F.inline("row.code.pending"))
        grams = measure(pending.select("gram").distinct())
        costs = measure(self._map_shards(grams, score_shard, "gram long, cost double"))
        pending_costs = (
            join_lookup_table(pending, costs, ["gram"])
            .groupBy("row_id")
            .agg(F.sum(F.col("n") * F.col("cost")).alias("late_bits"))
        )
        partial_scores = materialized.withColumn(
            "row", F.col("row").dropFields("code.pending")
        )
        bits = F.col("row.code.bits") + F.coalesce("late_bits", F.lit(0.0))
        code = F.col("row.code").withField("bits", bits)
        return restore_columns(
            partial_scores.join(pending_costs, "row_id", "left"), {"code": code}
        )

    def _learnt_from(self, grams: MeasuredTable) -> "ContextMixingModel":
        def train_shard(mixer: Mixer, shard: pa.Table) -> pa.Table:
            mixer.learn(shard["gram"].to_numpy(), shard["n"].to_numpy())
            return pa.table(
                {"index": np.arange(len(mixer.parameters)), "value": mixer.parameters}
            )

        shard_parameters = self._map_shards(
            grams, train_shard, "index long, value float"
        )
        parameters = self.parameters.copy()
        for index, value in shard_parameters.groupBy("index").avg("value").collect():
            parameters[index] = value
        return replace(self, parameters=parameters)

    def _map_shards(
        self,
        grams: MeasuredTable,
        function: Callable[[Mixer, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply a function to each shard of distinct n-grams, with a mixer holding all its counts.

        Each shard fetches a rare context once, which caps rows per join key at the shard count.
        """
        table, parameters = self.table, self.parameters
        shard_id = F.pmod(
            F.xxhash64("gram"), F.lit(grams.n_rows // _GRAMS_PER_SHARD + 1)
        )
        shards = grams.rows.withColumn("shard", shard_id).groupBy("shard")

        def apply_broadcast_only(shard: pa.Table) -> pa.Table:
            return function(Mixer(table.value, parameters.copy()), shard)

        def apply_with_rare(shard: pa.Table, rare: pa.Table) -> pa.Table:
            return function(
                Mixer(table.value, parameters.copy(), CountTable.of(rare)), shard
            )

        if self.rare is None:
            return shards.applyInArrow(apply_broadcast_only, schema)
        shard_contexts = grams.rows.select(
            shard_id.alias("shard"), _explode_contexts()
        ).distinct()
        rare_counts = shard_contexts.join(self.rare.hint("merge"), "context")
        return shards.cogroup(rare_counts.groupBy("shard")).applyInArrow(
            apply_with_rare, schema
        )


def _explode_contexts() -> Column:
    history = F.shiftright("gram", 8)
    contexts = F.array(
        *(history % 256**order + 256**order for order in range(N_ORDERS))
    )
    return F.explode(contexts).alias("context")


def _build_tries(grams: DataFrame) -> DataFrame:
    """Return each ``context`` with its count ``n`` and a ``trie`` of at most 256 next bytes."""
    trie = F.arrow_udf(context_mixing.build_tries, "array<int>")("followers")
    return materialize(
        grams.select(_explode_contexts(), (F.col("gram") % 256).alias("byte"), "n")
        .groupBy("context", "byte")
        .agg(F.sum("n").alias("n"))
        .groupBy("context")
        .agg(
            F.collect_list(F.struct("byte", "n")).alias("followers"),
            F.sum("n").alias("n"),
        )
        .select("context", "n", trie.alias("trie"))
    )


def _by_frequency(
    tries: DataFrame, byte_budget: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split contexts into the most frequent that fit ``byte_budget`` and the rest (None if all fit).

    A context is never more frequent than its suffixes, so they are always selected with it.
    """
    bucket = F.floor(F.log2("n") * 8)
    n_bytes = 16 + 4 * F.size("trie")
    for level, size in sorted(
        tries.groupBy(bucket).agg(F.sum(n_bytes)).collect(), reverse=True
    ):
        if size > byte_budget:
            return tries.filter(bucket > level).drop("n"), tries.filter(
                bucket <= level
            ).drop("n")
        byte_budget -= size
    return tries.drop("n"), None
