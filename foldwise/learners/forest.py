"""Decision trees and forests stored as a node table and scored with joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from foldwise.functions.arrays import (
    argmax,
    array_literal,
    name_at_index,
    posexplode_non_empty,
    sum_by_class,
)
from foldwise.functions.columns import (
    column,
    is_floating,
    number_sql,
    quote_identifier,
    codegen_safe_array,
)
from foldwise.operators.decomposition import ENSEMBLE
from foldwise.operators.partitioning import join_lookup_table
from foldwise.sources.files import (
    creating,
    join_path,
    read_json,
    read_table,
    write_json,
)
from foldwise.sources.workspace import MeasuredTable, measure

NODE_SCHEMA = (
    "node_id bigint, tree_no int, node_depth int, feature string, threshold double, "
    "left_values array<string>, left_id bigint, right_id bigint, class_counts array<double>"
)

# Select a row's next node from the joined split rule. Leaves match no rule, so _node is unchanged.
_NEXT_NODE_SQL = """
    coalesce(
        if(nvl2(_threshold, _numbers[_feature] <= _threshold,
                array_contains(_left_values, _categories[_feature])),
           _left_id, _right_id),
        _node) AS _node"""


@dataclass(frozen=True)
class Forest:
    """One or more binary decision trees.

    A row is routed to ``left_id`` if its ``feature`` value is at most ``threshold`` (numeric split)
    or its string value is in ``left_values`` (categorical split). All other values, including
    unseen and missing ones, go to ``right_id``. A node missing a feature, rule or child is a leaf.
    ``class_counts`` follow the order of ``classes``, and ties resolve to the lowest class index.

    Voting sums the *raw* class counts of the leaves a row reaches, so larger leaves have more
    weight. MLlib normalizes each leaf's counts first and may predict a different class.
    """

    nodes: DataFrame
    classes: Sequence[str]

    @property
    def tree_numbers(self) -> list[int]:
        """All ``tree_no`` values, in ascending order."""
        return sorted(self._roots)

    def only(self, tree_numbers: Sequence[int]) -> Forest:
        """Return a forest containing only the given trees."""
        return replace(
            self, nodes=self.nodes.filter(F.col("tree_no").isin(list(tree_numbers)))
        )

    def with_classes_first(self, classes: Sequence[str]) -> Forest:
        """Return a copy with class counts reordered: ``classes`` first, then any others."""
        count_by_class = {
            name: F.col("class_counts")[i] for i, name in enumerate(self.classes)
        }
        ordered_classes = list(dict.fromkeys([*classes, *count_by_class]))
        counts = F.array(
            *[count_by_class.get(name, F.lit(0.0)) for name in ordered_classes]
        )
        return Forest(self.nodes.withColumn("class_counts", counts), ordered_classes)

    def transform(
        self, df: DataFrame, key: str, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Predict for each unique ``key``. Returns ``key, keep_cols, model, votes, prediction``."""
        votes = sum_by_class(F.col("class_counts"), len(self.classes))
        return (
            self.leaves(df, [key, *keep_cols])
            .groupBy(column(key), *map(column, keep_cols))
            .agg(F.lit(ENSEMBLE).alias("model"), votes.alias("votes"))
            .withColumn("prediction", self.best_class(F.col("votes")))
        )

    def transform_by_members(
        self, df: DataFrame, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Predict per tree. Returns ``keep_cols, model, leaf_id, class_counts, prediction``."""
        leaves_df = self.leaves(df, keep_cols).withColumnRenamed("tree_no", "model")
        return leaves_df.withColumn(
            "prediction", self.best_class(F.col("class_counts"))
        )

    def transform_with_members(
        self, df: DataFrame, key: str, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return :meth:`transform` output for the ensemble and each tree in a single traversal."""
        total_counts = sum_by_class(F.col("class_counts"), len(self.classes))
        ensemble_vote = F.struct(
            F.lit(ENSEMBLE).alias("model"), total_counts.alias("votes")
        )
        member_vote = F.struct(
            F.col("tree_no").alias("model"), F.col("class_counts").alias("votes")
        )
        group_cols = [column(name) for name in (key, *keep_cols)]
        return (
            self.leaves(df, [key, *keep_cols])
            .groupBy(*group_cols)
            .agg(
                F.concat(F.array(ensemble_vote), F.collect_list(member_vote)).alias(
                    "_answers"
                )
            )
            .select(*group_cols, F.inline_outer("_answers"))
            .withColumn("prediction", self.best_class(F.col("votes")))
        )

    def best_class(self, counts: Column) -> Column:
        """Return the name of the first class with the highest count."""
        return name_at_index(argmax(counts), self.classes)

    def leaves(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        trees: Column | None = None,
        depths: Sequence[int] = (),
    ) -> DataFrame:
        """Return each row's leaf in each tree as ``keep_cols, tree_no, leaf_id, class_counts``.

        ``trees`` is an array of indices into :attr:`tree_numbers` that selects the trees a row
        traverses (default: all). Each level is one lookup join on the current node. Typical trees
        are small enough to broadcast once, so all levels run in one stage without a shuffle.

        If ``depths`` is given, return one row per ``depth``, with trees truncated at that depth.
        """
        features = sorted(self._stored.figures["features"])
        missing = set(features) - set(df.columns)
        if missing:
            raise ValueError(
                f"the rows lack the tested columns {', '.join(sorted(missing))}"
            )
        if not self._roots:
            raise ValueError("the forest has no tree")
        fields = [df.schema[name] for name in features]
        output_cols = [column(name) for name in keep_cols]
        roots = array_literal(
            [self._roots[tree_no] for tree_no in self.tree_numbers], "bigint"
        )
        trees = (
            array_literal(range(len(self._roots)), "int") if trees is None else trees
        )
        traversal_df = (
            df.select(*output_cols, *self._tested_values(fields), trees.alias("_trees"))
            .select("*", posexplode_non_empty("_trees").alias("_position", "_tree"))
            .select(
                *output_cols,
                "_numbers",
                "_categories",
                roots[F.col("_tree")].alias("_node"),
            )
        )

        base_cols = [*output_cols, *map(column, ["_numbers", "_categories"])]
        node_by_depth = {}
        for level, rules in enumerate(self._rules_by_level(fields)):
            if level in depths:
                traversal_df = traversal_df.withColumn(f"_node_{level}", F.col("_node"))
                node_by_depth[level] = F.col(f"_node_{level}")
            next_cols = [*base_cols, *node_by_depth.values(), F.expr(_NEXT_NODE_SQL)]
            traversal_df = join_lookup_table(traversal_df, rules, ["_node"]).select(
                *next_cols
            )
        if depths:
            nodes = F.array(
                *[node_by_depth.get(depth, F.col("_node")) for depth in depths]
            )
            depth_nodes = F.explode_outer(
                F.map_from_arrays(array_literal(depths, "int"), nodes)
            )
            traversal_df = traversal_df.select(
                *output_cols, depth_nodes.alias("depth", "_node")
            )
            output_cols.append(F.col("depth"))

        leaves_df = self._stored.rows.selectExpr(
            "node_id AS _node", "tree_no", "class_counts"
        )
        return join_lookup_table(
            traversal_df, replace(self._stored, rows=leaves_df), ["_node"]
        ).select(
            *output_cols, "tree_no", F.col("_node").alias("leaf_id"), "class_counts"
        )

    def save(self, path: str) -> None:
        """Save the node table and class names to a new directory."""
        spark = self.nodes.sparkSession
        with creating(spark, path):
            self.nodes.write.parquet(join_path(path, "nodes"))
            write_json(spark, join_path(path, "classes.json"), list(self.classes))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        """Load a forest written by :meth:`save`."""
        classes = read_json(spark, join_path(path, "classes.json"))
        return cls(read_table(spark, join_path(path, "nodes"), NODE_SCHEMA), classes)

    @cached_property
    def _stored(self) -> MeasuredTable:
        root = F.when(F.col("node_depth") == 0, F.array("tree_no", "node_id"))
        return measure(
            self.nodes,
            depth=F.max("node_depth"),
            features=F.collect_set("feature"),
            listed=F.collect_set(
                F.when(F.col("left_values").isNotNull(), F.col("feature"))
            ),
            roots=F.collect_list(root),
        )

    @cached_property
    def _roots(self) -> dict[int, int]:
        return dict(self._stored.figures["roots"])

    def _tested_values(self, fields: list[StructField]) -> tuple[Column, Column]:
        """Build the value arrays for numeric and categorical splits, both indexed by feature."""
        category_type = self.nodes.schema[
            "left_values"
        ].dataType.elementType.simpleString()

        def category_sql(field: StructField) -> str:
            if field.name not in self._stored.figures["listed"]:
                return "null"
            name = quote_identifier(field.name)
            value = (
                f"if({name} = 0, abs({name}), {name})" if is_floating(field) else name
            )
            return f"cast({value} AS {category_type})"

        numeric_exprs = [
            number_sql(field.name) if _is_numeric(field) else "null" for field in fields
        ]
        return (
            codegen_safe_array(numeric_exprs).cast("array<double>").alias("_numbers"),
            codegen_safe_array(map(category_sql, fields))
            .cast(f"array<{category_type}>")
            .alias("_categories"),
        )

    def _rules_by_level(self, fields: list[StructField]) -> list[MeasuredTable]:
        """Return a lookup table of internal nodes for each level, with features as indices.

        A small forest reuses one table for all levels. A large forest is filtered by level, so
        the tables for its upper levels stay small.
        """
        feature_names = array_literal([field.name for field in fields], "string")
        numeric_names = array_literal(
            [field.name for field in fields if _is_numeric(field)], "string"
        )
        feature = F.col("feature")
        rules_df = self._stored.rows.select(
            F.col("node_depth").alias("_level"),
            F.col("node_id").alias("_node"),
            (F.array_position(feature_names, feature) - 1)
            .cast("int")
            .alias("_feature"),
            F.when(F.array_contains(numeric_names, feature), F.col("threshold")).alias(
                "_threshold"
            ),
            *[
                F.expr(f"{name} AS _{name}")
                for name in ("left_values", "left_id", "right_id")
            ],
        )
        non_null_rules_df = rules_df.dropna(
            "all", subset=["_threshold", "_left_values"]
        )
        splits_df = non_null_rules_df.dropna(
            "any", subset=["_feature", "_left_id", "_right_id"]
        )
        levels = range(self._stored.figures["depth"])
        if self._stored.is_small:
            return [replace(self._stored, rows=splits_df) for _ in levels]
        return [measure(splits_df.filter(F.col("_level") == level)) for level in levels]


def _is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)
