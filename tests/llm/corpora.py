"""Small synthetic corpora and shared test helpers."""

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string"

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "key row count words size shingle position lines dropped fingerprint stays cut repeats n_tokens"
    " n_words epoch row_id label point noise site id digest weight a.b"
).split()


def generate_text(seed, n_words, per_line=12):
    """Generate deterministic sentences of synthetic words mixed with a few stop words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa te vo zü ché".split()

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "in"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    words = [generate_word() for _ in range(n_words)]
    lines = (" ".join(words[i : i + per_line]) for i in range(0, n_words, per_line))
    return "\n".join(line.capitalize() + "." for line in lines)


def make_edge_case_rows():
    """Return rows covering nulls, empty, blank and very long texts, and duplicate rows and IDs."""
    duplicate_row = (9003, generate_text("twice", 70), "odd")
    return [
        (9000, None, "odd"),
        (9001, "", "odd"),
        (9002, " \t\r\n\x0b\x0c", None),
        duplicate_row,
        duplicate_row,
        (9003, generate_text("same id", 70), "odd"),
        (None, generate_text("no id", 70), None),
        (None, generate_text("no id", 70), "odd"),
        (None, None, None),
        (-5, "ÄB ab AB x\x00y \U0001f600\x1f文字 \x85", "Odd"),
        (9004, generate_text("long", 40_000), "odd"),
        (9005, "x" * 50_000, "odd"),
        (9006, "again " * 3000, "odd"),
        (2**62, "one", "é"),
    ]


def make_corpus_df(spark, rows, schema=SCHEMA):
    """Create a DataFrame with extra columns whose names collide with those the operators use."""
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(rows, schema).select("*", *extra_columns)


def has_shuffle_or_join(df):
    """Return whether the DataFrame's physical plan contains a shuffle or a join."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "Exchange" in plan or "Join" in plan


def count_shuffled_documents(df):
    """Execute the plan and return the record count of each shuffle that includes document text."""

    def iter_shuffle_counts(node):
        if "QueryStage" in node.nodeName():
            yield from iter_shuffle_counts(node.plan())
        if node.nodeName() == "Exchange" and "text" in node.schema().catalogString():
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for i in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(i))

    df.collect()
    return list(
        iter_shuffle_counts(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def assert_extra_columns_intact(df, replaced=()):
    """Assert that each extra column from :func:`make_corpus_df` appears once and is unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    preserved = [name for name in CONFLICTING_COLUMNS if name not in replaced]
    assert {tuple(row[name] for name in preserved) for row in df.collect()} == {
        tuple(preserved)
    }
