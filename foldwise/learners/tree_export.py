"""Load saved MLlib trees into a node table so that one job can score the trees of all splits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.functions.arrays import array_literal, name_at_index
from foldwise.operators.encoding import RawEncoder
from foldwise.sources.files import join_path, literal_path

# MLlib limits tree depth to 30, so node numbers within a tree stay below this value.
NODES_PER_TREE = 2**31


def get_model_path(folder: str, model_index: int) -> str:
    """Return the path where :func:`read_nodes` expects the given model to be saved."""
    return join_path(folder, f"model-{model_index}")


def read_nodes(
    spark: SparkSession,
    folder: str,
    n_models: int,
    n_trees: int,
    max_depth: int,
    n_classes: int,
) -> DataFrame:
    """Read the nodes of saved trees or forests, keeping feature indices and category codes.

    Tree t of model m gets ``tree_no = m * n_trees + t``. Within a tree the root is node 1 and the
    children of node k are 2k and 2k + 1; in tree 0 that number is the ``node_id``.
    """
    paths = [
        literal_path(join_path(get_model_path(folder, i), "data"))
        for i in range(n_models)
    ]
    raw_nodes = spark.read.parquet(*paths)
    model = F.regexp_extract("_metadata.file_path", r"model-(\d+)/data/[^/]+$", 1).cast(
        "int"
    )
    if "nodeData" in raw_nodes.columns:
        tree, node = F.col("treeID"), F.col("nodeData")
    else:
        tree = F.lit(0)
        node = F.struct(*raw_nodes.columns)

    # Collect each tree into one row; MLlib also held it in memory to save it. Node ids start at 0.
    positioned_nodes = (
        raw_nodes.groupBy((model * n_trees + tree).alias("tree_no"))
        .agg(F.sort_array(F.collect_list(node)).alias("nodes"))
        .select("tree_no", F.inline(_compute_node_positions(F.col("nodes"), max_depth)))
    )
    id_offset = F.col("tree_no").cast("long") * NODES_PER_TREE
    is_split = F.col("node.leftChild") >= 0
    is_continuous = F.col("node.split.numCategories") < 0
    rule = F.col("node.split.leftCategoriesOrThreshold")
    return positioned_nodes.select(
        (id_offset + F.col("number")).alias("node_id"),
        "tree_no",
        F.col("depth").alias("node_depth"),
        F.when(is_split, F.col("node.split.featureIndex").cast("string")).alias(
            "feature"
        ),
        F.when(is_split & is_continuous, rule[0]).alias("threshold"),
        F.when(is_split & ~is_continuous, rule).alias("left_values"),
        F.when(is_split, id_offset + 2 * F.col("number")).alias("left_id"),
        F.when(is_split, id_offset + 2 * F.col("number") + 1).alias("right_id"),
        F.slice("node.impurityStats", 1, n_classes).alias("class_counts"),
    )


def decode_nodes(
    nodes: DataFrame,
    encoder: RawEncoder,
    cuts: Sequence[list[float] | None],
    schema: StructType,
) -> DataFrame:
    """Decode split rules to column names and original values so that they can score raw tables.

    A value has rank <= r if and only if it is <= cut point r of its feature.
    """
    feature_index = F.col("feature").cast("int")
    rank = F.floor("threshold").cast("int")
    decoded = nodes.withColumns(
        {
            "feature": name_at_index(feature_index, encoder.roles.features),
            "threshold": array_literal(cuts, "array<double>")[feature_index][rank],
        }
    )
    code = F.col("code")
    categories = [
        F.when(
            F.col("feature") == name, _numbers_to_strings(values, schema, name)[code]
        )
        for name, values in encoder.categories.items()
    ]
    left_values = (
        decoded.select("node_id", "feature", F.explode("left_values").alias("code"))
        .withColumn("code", code.cast("int"))
        .join(encoder.dictionary.entries, ["feature", "code"], "left")
        .groupBy("node_id")
        .agg(
            F.sort_array(F.collect_list(F.coalesce("value", *categories))).alias(
                "left_values"
            )
        )
    )
    return (
        decoded.drop("left_values")
        .join(left_values, "node_id", "left")
        .select(*nodes.columns)
    )


def _numbers_to_strings(
    values: Sequence[float], schema: StructType, name: str
) -> Column:
    source_type = schema[name].dataType.simpleString()
    return (
        array_literal(values, "double")
        .cast(f"array<{source_type}>")
        .cast("array<string>")
    )


def _compute_node_positions(nodes: Column, max_depth: int) -> Column:
    """Return ``(node, number, depth)`` for every node of a tree, using breadth-first traversal."""

    def make_entry(index: Column | int, number: Column, depth: Column) -> Column:
        return F.struct(
            nodes[index].alias("node"), number.alias("number"), depth.alias("depth")
        )

    def get_children(parent: Column) -> Column:
        return F.array(
            make_entry(
                parent["node"]["leftChild"], 2 * parent["number"], parent["depth"] + 1
            ),
            make_entry(
                parent["node"]["rightChild"],
                2 * parent["number"] + 1,
                parent["depth"] + 1,
            ),
        )

    def add_level(visited: Column, depth: Column) -> Column:
        level = F.filter(visited, lambda entry: entry["depth"] == depth)
        parents = F.filter(level, lambda entry: entry["node"]["leftChild"] >= 0)
        return F.concat(visited, F.flatten(F.transform(parents, get_children)))

    root = make_entry(0, F.lit(1).cast("long"), F.lit(0))
    return F.aggregate(array_literal(range(max_depth), "int"), F.array(root), add_level)
