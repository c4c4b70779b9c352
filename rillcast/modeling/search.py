"""Model search and ranking within a time or model count budget."""

import math
import time
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from threading import Semaphore

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillcast.modeling import memory
from rillcast.modeling.candidates import (
    FOREST,
    LINEAR,
    Candidate,
    ProblemType,
    default_candidates,
    infer_problem_type,
)
from rillcast.modeling.forests import cut_forest, find_truncation_source
from rillcast.modeling.frame import FIT, VALIDATION, TrainingFrame
from rillcast.modeling.metrics import RMSE, Metric
from rillcast.modeling.parallel import map_concurrently
from rillcast.modeling.store import ModelCard, ModelStore, TrainedModel
from rillcast.operators.splitting import HOLDOUT
from rillcast.session import create_report_df


@dataclass(frozen=True)
class Search:
    """The result of a model search, with model cards sorted from best to worst."""

    frame: TrainingFrame
    metric: Metric
    cards: list[ModelCard]
    fitted: dict[str, Model]
    journal: ModelStore | None

    @property
    def leader(self) -> TrainedModel:
        return self.model(self.cards[0])

    def model(self, card: ModelCard) -> TrainedModel:
        """Return the model for ``card``, loading it from the journal if an earlier run fitted it."""
        if card.model_id not in self.fitted:
            self.fitted[card.model_id] = self.journal.load(card.model_id).fitted
        return TrainedModel(card, self.fitted[card.model_id])

    def including(self, family: str, settings: dict, model: Model) -> "Search":
        """Return a copy with ``model`` added to the ranking. It must not have been trained on the validation set."""
        candidate = Candidate(
            1 + max(card.candidate.number for card in self.cards), family, settings
        )
        score = self.metric.measure(model.transform(self.frame.gathered(VALIDATION)))
        cards = [
            *self.cards,
            replace(self.cards[0], candidate=candidate, validation_score=score),
        ]
        cards.sort(key=lambda card: _ranking_key(card, self.metric))
        return replace(
            self, cards=cards, fitted=self.fitted | {candidate.model_id: model}
        )


def search_models(
    frame: TrainingFrame,
    metric: str | None = None,
    max_runtime_secs: float = math.inf,
    max_models: int | None = None,
    candidates: Sequence[Candidate] | None = None,
    journal: ModelStore | None = None,
) -> Search:
    """Fit candidates and rank them on a shared validation set. The holdout set is not used.

    The label determines the problem type (regression or classification) and the default ``metric``. The first
    ``max_models`` candidates run with limited concurrency, interleaved by family. The first of each family always
    runs; the rest start as slots become free, unless ``max_runtime_secs`` has elapsed. Each fitted model is saved to
    ``journal``, so a later search on the same training data can load it instead of refitting.
    Without a time limit, large forests that differ only in depth are derived from a single fit. Concurrent tree fits
    are limited by executor memory, since they would otherwise evict each other's rows to disk at every tree level.
    """
    if frame.n_train == 0:
        raise ValueError("there are no labelled training rows")
    deadline = time.monotonic() + max_runtime_secs
    problem = infer_problem_type(frame.classes)
    eval_metric = problem.metric(metric)
    candidates = candidates or default_candidates(frame.seed)
    selected = [
        candidate for candidate in candidates if candidate.family in problem.families
    ][:max_models]
    cards = (
        _load_completed_cards(journal, selected, frame, eval_metric) if journal else []
    )
    pending = [
        candidate
        for candidate in selected
        if candidate not in [card.candidate for card in cards]
    ]
    run = 1 + max((card.run for card in cards), default=0)
    tree_df = frame.part(FIT)
    linear_df = frame.gathered(FIT)
    validation_df = frame.gathered(VALIDATION)
    first_by_family = {candidate.family: candidate for candidate in reversed(selected)}
    guaranteed = pending if math.isinf(max_runtime_secs) else []
    sources = [
        (candidate, find_truncation_source(problem, candidate, guaranteed, frame))
        for candidate in pending
    ]
    to_fit = [candidate for candidate, source in sources if source is candidate]
    tree_slots = Semaphore(
        memory.max_concurrent_fits(estimate_tree_row_bytes(frame, to_fit), frame.room())
    )

    def evaluate_and_save(candidate: Candidate, fitted_model: Model) -> TrainedModel:
        score = eval_metric.measure(fitted_model.transform(validation_df))
        card = ModelCard(
            candidate,
            frame.preparation,
            frame.classes,
            eval_metric.name,
            score,
            frame.fingerprint,
            run,
        )
        model = TrainedModel(card, fitted_model)
        if journal:
            journal.save(model)
        return model

    def train(candidate: Candidate) -> list[TrainedModel]:
        fit_df, slot = (
            (linear_df, nullcontext())
            if candidate.family == LINEAR
            else (tree_df, tree_slots)
        )
        with slot:
            if (
                candidate is not first_by_family[candidate.family]
                and time.monotonic() >= deadline
            ):
                return []
            model = problem.fit(
                candidate,
                fit_df,
                frame.seed,
                **_node_cache_params(problem, candidate, frame),
            )
        trained = [evaluate_and_save(candidate, model)]
        for other, source in sources:
            if source is candidate and other is not candidate:
                trained.append(
                    evaluate_and_save(
                        other,
                        cut_forest(
                            frame.spark, model, problem.estimator(other).getMaxDepth()
                        ),
                    )
                )
        return trained

    models = [
        model
        for trained in map_concurrently(frame.spark, train, to_fit)
        for model in trained
    ]
    cards += [model.card for model in models]
    fitted = {model.card.model_id: model.fitted for model in models}
    return Search(
        frame,
        eval_metric,
        sorted(cards, key=lambda card: _ranking_key(card, eval_metric)),
        fitted,
        journal,
    )


def estimate_tree_row_bytes(
    frame: TrainingFrame, candidates: Sequence[Candidate]
) -> list[int]:
    """Estimate the memory per training row for each forest and boosting candidate."""
    problem = infer_problem_type(frame.classes)
    n_features = len(frame.preparation.inputs)

    def estimate_row_bytes(candidate: Candidate) -> int:
        if candidate.family != FOREST:
            return memory.estimate_booster_row_bytes(n_features)
        cache_node_ids = "cacheNodeIds" in _node_cache_params(problem, candidate, frame)
        return memory.estimate_forest_row_bytes(
            n_features, problem.estimator(candidate).getNumTrees(), cache_node_ids
        )

    return [
        estimate_row_bytes(candidate)
        for candidate in candidates
        if candidate.family != LINEAR
    ]


def _node_cache_params(
    problem: ProblemType, candidate: Candidate, frame: TrainingFrame
) -> dict:
    if candidate.family != FOREST:
        return {}
    forest = problem.estimator(candidate)
    n_features = len(frame.preparation.inputs)
    if not memory.should_cache_node_ids(
        n_features, forest.getNumTrees(), forest.getMaxDepth(), frame.room()
    ):
        return {}
    # The lineage of the node id cache is bounded by the tree depth, so checkpointing is unnecessary.
    return {"cacheNodeIds": True, "checkpointInterval": -1}


def _load_completed_cards(
    journal: ModelStore,
    selected: Sequence[Candidate],
    frame: TrainingFrame,
    metric: Metric,
) -> list[ModelCard]:
    saved_cards = (journal.card(candidate.model_id) for candidate in selected)
    return [
        card
        for card in saved_cards
        if card
        and card.candidate in selected
        and (card.fingerprint, card.metric) == (frame.fingerprint, metric.name)
    ]


def _ranking_key(card: ModelCard, metric: Metric) -> tuple[float, str]:
    score = card.validation_score
    if score is None or math.isnan(score):
        return math.inf, card.model_id
    return -score if metric.higher_is_better else score, card.model_id


def leaderboard(search: Search) -> DataFrame:
    """List the models, best first, with their validation and holdout scores."""
    holdout_df = search.frame.gathered(HOLDOUT)

    def build_row(ranked_card: tuple[int, ModelCard]) -> tuple:
        rank, card = ranked_card
        holdout_score = search.metric.measure(
            search.model(card).fitted.transform(holdout_df)
        )
        return (
            rank,
            card.model_id,
            card.candidate.family,
            card.validation_score,
            holdout_score,
        )

    rows = map_concurrently(search.frame.spark, build_row, enumerate(search.cards, 1))
    return create_report_df(search.frame.spark, rows, leaderboard_schema(search.metric))


def leaderboard_schema(metric: Metric) -> str:
    """Return the leaderboard's DDL schema, with score columns named after ``metric``."""
    return f"rank int, model_id string, family string, validation_{metric.name} double, holdout_{metric.name} double"


def baseline_rmse(frame: TrainingFrame) -> float | None:
    """Return the holdout RMSE of always predicting the training mean, which a useful model must beat."""
    return RMSE.measure(
        frame.part(HOLDOUT).withColumn("prediction", F.lit(frame.label_mean))
    )


def save_leader(search: Search, path: str, details_df: DataFrame | None = None) -> str:
    """Save the best model, its preprocessing and optional ``details_df`` under ``path``, and return its model id."""
    ModelStore(search.frame.spark, path).save(search.leader, details_df)
    return search.leader.card.model_id
