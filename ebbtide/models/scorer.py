"""Train, save and load a churn model for batch scoring."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import Classifier
from pyspark.sql import DataFrame

from ebbtide.models.fitting import fit_model, predict, prepare_splits
from ebbtide.operators.encoding import CategoryIndex
from ebbtide.operators.features import features_and_genders, fill_undefined
from ebbtide.schema import PAGES, Pages
from ebbtide.sources.storage import Run


@dataclass(frozen=True)
class ChurnScorer:
    """A fitted classifier with its scaler and gender encoding, which stay fixed at scoring time."""

    model: PipelineModel
    genders: CategoryIndex

    @classmethod
    def train(
        cls, log: DataFrame, classifier: Classifier, pages: Pages = PAGES
    ) -> "ChurnScorer":
        """Fit a scorer on the training split of the users in a raw log."""
        users, genders = features_and_genders(log, pages)
        train, _ = prepare_splits(fill_undefined(users))
        return cls(fit_model(train, classifier), genders)

    @classmethod
    def load(cls, run: Run) -> "ChurnScorer":
        """Load a scorer written by ``save``."""
        model = PipelineModel.read().session(run.spark).load(run.path("model"))
        return cls(model, CategoryIndex.from_counts(run.read("genders")))

    def save(self, run: Run) -> None:
        """Write the model and the gender counts to the run directory."""
        self.model.write().session(run.spark).save(run.path("model"))
        run.write("genders", self.genders.counts)

    def score(self, log: DataFrame, pages: Pages = PAGES) -> DataFrame:
        """Build the user table from a raw log and add ``probability`` and ``prediction``."""
        users, _ = features_and_genders(log, pages, self.genders)
        return predict(self.model, fill_undefined(users))
