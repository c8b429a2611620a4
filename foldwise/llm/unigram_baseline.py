"""Exact unigram model with add-one smoothing, used as a baseline for language model scores.

The vocabulary grows with the corpus, so only the most frequent tokens that fit the broadcast limit
are looked up map-side. The remaining rare tokens are joined, so frequent tokens are never shuffled.
Salting is applied only to tokens that are rare in training but are hot keys in the scored texts.
"""

import math
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.corpus import restore_columns
from foldwise.llm.kernels.batches import encode_utf8
from foldwise.llm.kernels.word_tallies import count_tokens, look_up_tokens
from foldwise.operators.partitioning import join_lookup_table
from foldwise.sources.workspace import (
    MeasuredTable,
    materialize,
    measure,
    row_bytes,
    get_small_table_threshold,
)

_TOKEN_STATS_SCHEMA = "n_tokens long, found long, gain double, sparse array<string>, crowded array<string>"


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model that stores the count ``n`` of each training ``token``."""

    counts: MeasuredTable

    @classmethod
    def fit(cls, docs: DataFrame) -> "UnigramModel":
        """Count the words in ``text``, with A-Z lowercased, plus one end-of-text token per row."""
        texts = docs.select(encode_utf8(F.col("text")).alias("text"))
        counts = texts.mapInArrow(count_tokens, "token string, n long")
        return cls(
            measure(
                counts.groupBy("token").agg(F.sum("n").alias("n")), total=F.sum("n")
            )
        )

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return self.counts.figures["total"] or 0

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row, replacing ``text`` with ``n_tokens``, ``n_known`` and ``base_score``.

        The score is the sum of log10((count + 1) / (N + V + 1)) over the tokens, where N is the
        number of training tokens and V is the vocabulary size. A null or empty text is a single
        end-of-text token. Output columns replace inputs of the same name.
        """
        frequent_vocab, rare_vocab = self._by_frequency()
        broadcast_vocab = docs.sparkSession.sparkContext.broadcast(frequent_vocab)

        def compute_token_stats(texts: pa.Array) -> pa.Array:
            return look_up_tokens(texts, broadcast_vocab.value)

        token_stats_udf = F.arrow_udf(compute_token_stats, _TOKEN_STATS_SCHEMA)
        token_stats = materialize(
            docs.select(
                F.struct("*").withField("text", F.lit("")).alias("row"),
                token_stats_udf(encode_utf8(F.col("text"))).alias("tally"),
            ).select("row", "tally.*", F.monotonically_increasing_id().alias("row_id"))
        )
        rare_gains = _sum_rare_token_gains(token_stats, rare_vocab)
        joined = token_stats.join(rare_gains, "row_id", "left").fillna(
            0, ["late_found", "late_gain"]
        )
        log_denominator = math.log10(self.n_tokens + self.counts.n_rows + 1)
        output_columns = {
            "n_tokens": F.col("n_tokens"),
            "n_known": F.col("found") + F.col("late_found"),
            "base_score": F.col("gain")
            + F.col("late_gain")
            - F.col("n_tokens") * log_denominator,
        }
        return restore_columns(joined, output_columns).drop("text")

    def _by_frequency(self) -> tuple[pa.Table, MeasuredTable]:
        """Split the vocabulary into frequent tokens that fit the broadcast limit and rare tokens.

        Both tables have a ``gain`` column equal to log10(count + 1).
        """
        gains = self.counts.rows.select("token", F.log10(F.col("n") + 1).alias("gain"))
        bucket = F.floor(F.col("gain") * 16)
        bucket_sizes = gains.groupBy(bucket).agg(F.sum(row_bytes(gains))).collect()
        # Reserve half of the limit for the hash table that each task builds over the tokens.
        max_bytes = get_small_table_threshold(gains.sparkSession) // 2
        used_bytes = 0
        max_rare_bucket = -1
        for bucket_id, n_bytes in sorted(bucket_sizes, reverse=True):
            if used_bytes + n_bytes > max_bytes:
                max_rare_bucket = bucket_id
                break
            used_bytes += n_bytes
        rare_vocab = replace(self.counts, rows=gains.filter(bucket <= max_rare_bucket))
        return gains.filter(bucket > max_rare_bucket).toArrow(), rare_vocab


def _sum_rare_token_gains(
    token_stats: DataFrame, rare_vocab: MeasuredTable
) -> DataFrame:
    """Count the tokens found in the rare vocabulary and sum their gains for each ``row_id``."""
    sparse_tokens, skewed_tokens = (
        token_stats.select(F.explode(column).alias("token"), "row_id")
        for column in ("sparse", "crowded")
    )
    hinted_vocab = (
        F.broadcast(rare_vocab.rows)
        if rare_vocab.is_small
        else rare_vocab.rows.hint("merge")
    )
    return (
        sparse_tokens.join(hinted_vocab, "token")
        .unionByName(
            join_lookup_table(skewed_tokens, rare_vocab, ["token"]).dropna(
                subset="gain"
            )
        )
        .groupBy("row_id")
        .agg(F.count("*").alias("late_found"), F.sum("gain").alias("late_gain"))
    )
