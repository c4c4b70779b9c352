"""Trained models and a file-based model store keyed by model id."""

from dataclasses import asdict, dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from rillcast.modeling.candidates import Candidate, infer_problem_type
from rillcast.modeling.preparation import Preparation
from rillcast.storage.commits import Commit, CommitFolder


@dataclass(frozen=True)
class ModelCard:
    """Metadata for a trained model. ``run`` is the 1-based number of the search attempt that produced it."""

    candidate: Candidate
    preparation: Preparation
    classes: list[str] | None
    metric: str
    validation_score: float | None
    fingerprint: str
    run: int

    @property
    def model_id(self) -> str:
        return self.candidate.model_id


@dataclass(frozen=True)
class TrainedModel:
    """A fitted MLlib model with the metadata needed to score raw rows."""

    card: ModelCard
    fitted: Model


class ModelStore:
    """Stores models under ``path/MODEL_ID``. Saving an existing id replaces its model atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def save(self, model: TrainedModel, details_df: DataFrame | None = None) -> None:
        def write_artifacts(folder: str) -> dict:
            model.fitted.write().session(self._spark).save(f"{folder}/model")
            if details_df is not None:
                details_df.write.parquet(f"{folder}/details")
            return asdict(model.card)

        self._versions(model.card.model_id).add(write_artifacts)

    def card(self, model_id: str) -> ModelCard | None:
        """Return a model's card without loading its weights, or None if it was never saved."""
        version = self._versions(model_id).latest()
        return self._card(version) if version else None

    def load(self, model_id: str) -> TrainedModel:
        version = self._current(model_id)
        card = self._card(version)
        _, model_class = infer_problem_type(card.classes).families.get(
            card.candidate.family, (None, PipelineModel)
        )
        return TrainedModel(
            card, model_class.read().session(self._spark).load(f"{version.path}/model")
        )

    def details(self, model_id: str) -> DataFrame:
        """Read the details table saved with a model."""
        return self._spark.read.parquet(f"{self._current(model_id).path}/details")

    def _current(self, model_id: str) -> Commit:
        version = self._versions(model_id).latest()
        if version is None:
            raise FileNotFoundError(f"{self._path} holds no model {model_id}")
        return version

    def _versions(self, model_id: str) -> CommitFolder:
        return CommitFolder(self._spark, f"{self._path}/{model_id}")

    @staticmethod
    def _card(version: Commit) -> ModelCard:
        meta = version.facts
        nested = {
            "candidate": Candidate(**meta["candidate"]),
            "preparation": Preparation(**meta["preparation"]),
        }
        return ModelCard(**(meta | nested))
