"""Train, save, apply and evaluate logistic regression models for binary outcomes."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulebatch.operators.keyed import union_all
from rulebatch.operators.ordered import OrderedGroups
from rulebatch.sources.scratch import create_literal_df, materialize
from rulebatch.sources.tables import Store, TableSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RiskModel:
    """A classifier for the boolean column ``outcome`` that writes scores to the table ``name``.

    The table's notes record the ``model_path`` used for scoring and the ``quality`` metrics. Null
    features contribute nothing to a row's score, and unseen categories do not raise an error.
    """

    name: str
    key: str
    outcome: str
    categories: Sequence[str]
    numbers: Sequence[str]

    @property
    def scores(self) -> TableSpec:
        return TableSpec(
            self.name, f"{self.key} bigint, {self.outcome} boolean, risk double"
        )

    def fit(self, train_df: DataFrame) -> PipelineModel:
        # Laplace smoothing: add one featureless row per class. With little history or only one
        # observed class, this lets the model fit and keeps probabilities away from 0 and 1.
        prior = create_literal_df(
            train_df.sparkSession, [[False], [True]], f"{self.outcome} boolean"
        )
        labelled = union_all([train_df, prior]).withColumn(
            "label", F.col(self.outcome).cast("int")
        )
        hasher = FeatureHasher(
            numFeatures=4096,
            inputCols=[*self.categories, *self.numbers],
            categoricalCols=list(self.categories),
            outputCol="features",
        )
        regression = LogisticRegression(regParam=0.005, maxIter=30, tol=1e-4)
        return Pipeline(stages=[hasher, regression]).fit(labelled)

    def score(self, model_path: str, rows: DataFrame) -> DataFrame:
        """Add a ``risk`` column with the saved model's predicted probability."""
        scored = PipelineModel.load(model_path).transform(rows)
        risk = F.round(vector_to_array(F.col("probability"))[1], 6)
        return scored.select(*rows.columns, risk.alias("risk"))

    def quality(self, scores: DataFrame) -> dict:
        """Compute ROC AUC, Brier score, mean predicted risk and observed positive rate.

        ``auc`` is the probability that a positive example ranks above a negative one.
        """
        positives = F.col("yes")
        negatives = F.col("no")
        risk = F.col("risk")
        outcome = F.col(self.outcome).cast("double")
        class_counts = F.sum(outcome).alias("yes"), F.sum(1 - outcome).alias("no")
        counts_by_risk = scores.groupBy(risk).agg(*class_counts)
        ranked = (
            OrderedGroups.of(counts_by_risk, [], ["risk"])
            .running_sums(no_so_far=negatives)
            .rows()
        )
        row_count = F.sum(positives + negatives)
        u_statistic = F.sum(positives * (F.col("no_so_far") - negatives / 2))
        metrics = ranked.agg(
            F.try_divide(u_statistic, F.sum(positives) * F.sum(negatives)).alias("auc"),
            (
                F.sum(positives * (1 - risk) ** 2 + negatives * risk**2) / row_count
            ).alias("brier_score"),
            (F.sum((positives + negatives) * risk) / row_count).alias("mean_risk"),
            (F.sum(positives) / row_count).alias("observed_rate"),
        )
        return metrics.first().asDict()

    def train_and_score(self, examples: DataFrame, store: Store) -> DataFrame:
        """Train on the ``is_training`` examples, save the model and score the held-out rows."""
        columns = [
            self.key,
            self.outcome,
            "is_training",
            *self.categories,
            *self.numbers,
        ]
        examples = materialize(examples.select(*columns))
        table = store[self.scores]
        model_path = f"{table.path}/models/{uuid4().hex}"
        self.fit(examples.where("is_training")).save(model_path)
        staged = table.stage(self.score(model_path, examples.where("NOT is_training")))
        metrics = {**staged.measures, **self.quality(staged.stored)}
        log.info("%s on held-out rows: %s", self.name, metrics)
        return table.replace(
            staged, notes={"model_path": model_path, "quality": metrics}
        ).stored
