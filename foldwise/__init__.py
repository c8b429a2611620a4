"""Bias-variance decomposition of classifiers and individual ensemble members on Apache Spark."""

from foldwise.learners.bayes import (
    A2de,
    Aode,
    BayesNetwork,
    Kdb,
    KdbSweep,
    NaiveBayes,
    RandomKdb,
    SelectiveA2de,
)
from foldwise.learners.bayes_model import BayesModel
from foldwise.learners.forest import Forest
from foldwise.learners.mllib import SparkClassifier
from foldwise.learners.trees import DecisionTree, RandomForest, TreeDepthSweep
from foldwise.learners.vectors import VectorEncoding
from foldwise.operators.dataset import Dataset
from foldwise.operators.resampling import RepeatedKFold
from foldwise.plans.experiment import (
    bias_variance,
    learning_curve,
    run_batch,
    run_experiment,
)

__all__ = [
    "A2de",
    "Aode",
    "BayesModel",
    "BayesNetwork",
    "Dataset",
    "DecisionTree",
    "Forest",
    "Kdb",
    "KdbSweep",
    "NaiveBayes",
    "RandomForest",
    "RandomKdb",
    "RepeatedKFold",
    "SelectiveA2de",
    "SparkClassifier",
    "TreeDepthSweep",
    "VectorEncoding",
    "bias_variance",
    "learning_curve",
    "run_batch",
    "run_experiment",
]
