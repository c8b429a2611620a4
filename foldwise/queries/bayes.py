"""Jobs that fit Bayesian classifiers on a table's labelled rows and score all rows."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.learners.bayes import (
    A2de,
    Aode,
    BayesLearner,
    BayesNetwork,
    Kdb,
    NaiveBayes,
    RandomKdb,
    SelectiveA2de,
)
from foldwise.learners.bayes_model import BayesModel
from foldwise.plans.incremental_counts import IncrementalCounts
from foldwise.queries import tables
from foldwise.sources.files import (
    claim_folder,
    describe_input,
    join_path,
    write_once,
    write_table,
)
from foldwise.sources.workspace import new_scratch_path

# Known parents of each shell feature, in addition to the class (species).
SHELL_NETWORK = {
    "habitat": ["locality"],
    "shell_shape": ["habitat"],
    "colour": ["shell_shape"],
    "texture": ["shell_shape", "colour"],
}


def naive_bayes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a categorical naive Bayes model, then classify the specimens."""
    return _classify_specimens(spark, data_dir, NaiveBayes(), output_dir)


def kdb(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit and save a KDB model with up to two parents per feature, then classify the specimens."""
    return _classify_specimens(spark, data_dir, Kdb(k=2), output_dir)


def aode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an AODE model, then classify the specimens by its members' mean posterior."""
    return _classify_specimens(spark, data_dir, Aode(), output_dir)


def aode_joint(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like :func:`aode`, but sum the members' joint probabilities (the standard formulation)."""
    return _classify_specimens(spark, data_dir, Aode(combine="joint"), output_dir)


def a2de(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save A2DE, then classify specimens. Model size grows with locality cardinality."""
    return _classify_specimens(spark, data_dir, A2de(), output_dir)


def selective_a2de(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like :func:`a2de`, but use the top six feature pairs by mutual information with species."""
    return _classify_specimens(spark, data_dir, SelectiveA2de(), output_dir)


def random_kdb(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a ten-member random KDB ensemble, then return actual and predicted species."""
    learner = RandomKdb(n_models=10, k=2)
    return _classify_specimens(spark, data_dir, learner, output_dir, "species")


def class_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posterior probability per specimen and species under :data:`SHELL_NETWORK`."""
    dataset = tables.specimens(spark, data_dir).complete()
    model = BayesNetwork(parents=SHELL_NETWORK).fit(dataset)
    posteriors = model.class_probabilities(dataset.spread().rows, ["specimen_id"])
    return posteriors.withColumnRenamed("label", "species")


def member_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each AODE member's posterior per specimen and species, plus the sum over members."""
    dataset = tables.specimens(spark, data_dir).complete()
    posteriors = (
        Aode().fit(dataset).transform_by_members(dataset.spread().rows, ["specimen_id"])
    )
    return posteriors.withColumnRenamed("label", "species")


def bayes_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the feed with the saved ``model`` of historical data and write the ``predictions``."""
    folder = output_dir or new_scratch_path(spark, "classified")
    model = load_or_fit_inspection_model(spark, data_dir, folder)
    predictions = model.transform(
        tables.new_inspections(spark, data_dir).rows, ["inspection_id"]
    )
    return write_table(predictions, join_path(folder, "predictions"))


def merge_model_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save naive Bayes counts for the historical data, then merge in the feed's labelled rows."""
    folder = output_dir or new_scratch_path(spark, "counts")
    model = IncrementalCounts.open_or_create(
        tables.inspections(spark, data_dir), folder
    )
    model.merge(tables.inspection_feed(spark, data_dir).rows)
    return model.read().withColumnRenamed("label", "outcome")


def load_or_fit_inspection_model(
    spark: SparkSession, data_dir: str, folder: str
) -> BayesModel:
    """Load naive Bayes from ``<folder>/model``, fitting it on the usable inspections if missing."""
    dataset = tables.inspections(spark, data_dir)
    model_path = join_path(folder, "model")
    claim_folder(spark, folder, describe_input(dataset.rows))
    write_once(
        spark, model_path, lambda path: NaiveBayes().fit(dataset.usable()).save(path)
    )
    return BayesModel.load(spark, model_path)


def _classify_specimens(
    spark: SparkSession,
    data_dir: str,
    learner: BayesLearner,
    output_dir: str | None,
    *extra_cols: str
) -> DataFrame:
    dataset = tables.specimens(spark, data_dir).complete()
    model = learner.fit(dataset)
    model.save(output_dir or new_scratch_path(spark, "model"))
    return model.transform(dataset.spread().rows, ["specimen_id", *extra_cols]).drop(
        "model", "n_used"
    )
