"""Exact byte-level BPE token counts, using a heap and a linked list to apply merges.

The count is the number of initial symbols minus the number of merges, so token ids are never
generated. The merge ranks are broadcast once, and counting requires no shuffle.
"""

import json
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.kernels.batches import encode_utf8
from foldwise.llm.kernels.byte_pairs import make_token_counter

_MAX_FILE_BYTES = 64 << 20

# Unsupported options that change tokenization. Tokenizer files that enable them are rejected.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def with_token_counts(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add ``n_tokens``, the number of tokens the ``tokenizers`` library would produce for ``text``.

    ``tokenizer_file`` must be that library's JSON for a plain byte-level BPE tokenizer; other types
    are rejected. The file is read only on the driver. No tokens are added, truncation and padding
    are not applied, and a special token that appears in the text counts as one token.

    Null and empty texts have zero tokens. Each row is counted independently of its other columns,
    and an existing ``n_tokens`` column is replaced. A word of n bytes takes O(n log n) time.
    """
    ranks, added_tokens = read_vocabulary(Path(tokenizer_file))
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = make_token_counter(broadcast_ranks.value, added_tokens)
        for texts in batches:
            counts = [count(text.as_py().decode(errors="replace")) for text in texts]
            yield pa.array(counts, pa.int64())

    return docs.withColumn(
        "n_tokens", F.arrow_udf(count_tokens, "long")(encode_utf8(F.col("text")))
    )


def read_vocabulary(path: Path) -> tuple[dict[str, int], list[str]]:
    """Read and validate a tokenizer file, returning its merge ranks and added tokens."""
    if path.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to broadcast")
    tokenizer = json.loads(path.read_bytes())
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    added_tokens = tokenizer.get("added_tokens", [])
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or tokenizer.get("normalizer")
        or any(model.get(option) for option in _MODEL_OPTIONS)
        or any(token.get(option) for token in added_tokens for option in _TOKEN_OPTIONS)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    pairs = (
        merge if isinstance(merge, str) else " ".join(merge)
        for merge in model["merges"]
    )
    return {pair: rank for rank, pair in enumerate(pairs)}, [
        token["content"] for token in added_tokens
    ]
