"""Model searches on the weather history, and evaluation, export and scoring of the best models."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillcast.functions.numbers import parse_number
from rillcast.modeling import ensembles, explain
from rillcast.modeling.boosting import fit_with_early_stopping
from rillcast.modeling.candidates import CANDIDATES, FOREST
from rillcast.modeling.frame import TrainingFrame, cached_training_frame
from rillcast.modeling.metrics import AUC, RMSE
from rillcast.modeling.parallel import map_concurrently
from rillcast.modeling.scoring import evaluate_holdout, score, score_stream
from rillcast.modeling.search import (
    Search,
    baseline_rmse,
    leaderboard,
    leaderboard_schema,
    save_leader,
    search_models,
)
from rillcast.modeling.selection import select_model
from rillcast.modeling.store import ModelCard, ModelStore
from rillcast.modeling.structure import model_structure
from rillcast.modeling.weather import (
    DAY_KIND,
    DAY_KIND_FEATURES,
    SEARCH_SECONDS,
    SNOW_DAY,
    SNOW_FEATURES,
    SNOWFALL,
    search_weather_files,
    with_day_kinds,
)
from rillcast.operators.splitting import HOLDOUT, TRAIN, assign_split
from rillcast.session import materialize, create_report_df, new_workspace_path
from rillcast.sources.captures import load_table
from rillcast.sources.files import WEATHER_COLUMNS
from rillcast.streaming.jobs import Job, Trigger
from rillcast.streaming.replay import FileReplay, replay_in_order

# Model limit for searches without a time budget: two hyperparameter settings per model family.
MAX_MODELS = 6


def _load_training_frame(
    spark: SparkSession,
    data_dir: str,
    label: str = SNOWFALL,
    features: Sequence[str] = SNOW_FEATURES,
    **options,
) -> AbstractContextManager[TrainingFrame]:
    weather_df = with_day_kinds(load_table(spark, data_dir, "weather_days"))
    return cached_training_frame(weather_df, label, features, **options)


def _search(frame: TrainingFrame, max_models: int = MAX_MODELS) -> Search:
    """Search a fixed number of models so that the best model does not depend on cluster speed."""
    return search_models(frame, max_models=max_models)


def weather_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a snowfall model search on the weather files with a five-second budget and return the leaderboard."""
    with FileReplay(
        load_table(spark, data_dir, "weather_files"), header=True
    ) as replay:
        replay.deliver(0)
        return search_weather_files(
            spark, replay.path, new_workspace_path(spark, "models")
        ).leaderboard


def weather_csv_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a snowfall model search on the weather files and return the training rows and scored holdout rows."""
    work_dir = new_workspace_path(spark, "csv-predictions")
    with FileReplay(
        load_table(spark, data_dir, "weather_files"), header=True
    ) as replay:
        replay.deliver(0)
        output_options = {
            "predictions": f"{work_dir}/holdout",
            "origin": FileReplay.file_id(),
        }
        selection = search_weather_files(
            spark, replay.path, f"{work_dir}/models", **output_options
        )
        train_df = materialize(
            selection.rows.filter(F.col("split") == TRAIN), "training-rows"
        )
    combined_df = train_df.unionByName(
        spark.read.parquet(f"{work_dir}/holdout"), allowMissingColumns=True
    )
    return combined_df.select(
        "file_id",
        *WEATHER_COLUMNS,
        parse_number(SNOWFALL).alias("label"),
        "split",
        "prediction",
    )


def mixed_feature_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model snowfall from numeric, boolean and categorical features and report the best model's feature importance."""
    precipitation = parse_number("prcp_in")
    wetness = F.when(precipitation > 0.25, "heavy").when(precipitation > 0, "light")
    features = {
        "temp_range": parse_number("tmax_f") - parse_number("tmin_f"),
        "freezing": parse_number("tmean_f") <= 32,
        "wetness": wetness.when(precipitation <= 0, "dry"),
        "station": F.col("station_id").cast("string"),
    }
    weather_df = load_table(spark, data_dir, "weather_days").withColumns(features)
    selection = select_model(
        weather_df,
        SNOWFALL,
        list(features),
        new_workspace_path(spark, "models"),
        "row_id",
        max_models=MAX_MODELS,
    )

    level_counts = selection.frame.level_counts()
    rows = [
        (name, kind, level_counts.get(name))
        for name, kind in selection.frame.preparation.kinds.items()
    ]
    report_df = selection.leader.join(
        create_report_df(spark, rows, "feature string, kind string, n_levels bigint"),
        "feature",
    )
    return report_df.selectExpr(
        "feature",
        "kind",
        "n_imputed AS n_missing",
        "n_levels",
        "shuffled_rmse",
        "model_id",
        "family",
        "holdout_rmse",
    )


def snow_full_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank, save and reload all snowfall models, including a stacked ensemble and early-stopped boosted trees."""
    store = ModelStore(spark, new_workspace_path(spark, "models"))
    weather_df = load_table(spark, data_dir, "weather_days").withColumn(
        "label", parse_number(SNOWFALL)
    )
    labelled_holdout_df = weather_df.filter(
        (assign_split("row_id") == HOLDOUT) & F.col("label").isNotNull()
    )
    # Keep the features raw so that each reloaded model applies its own preprocessing.
    holdout_df = materialize(
        labelled_holdout_df.select("label", *SNOW_FEATURES), "holdout"
    )
    with _load_training_frame(spark, data_dir) as frame:
        search = ensembles.with_ensembles(_search(frame))
        leaderboard_df = leaderboard(search)
        baseline = baseline_rmse(frame)

    def evaluate_round_trip(card: ModelCard) -> tuple:
        store.save(search.model(card))
        return (
            card.model_id,
            RMSE.measure(score(store.load(card.model_id), holdout_df)),
            baseline,
            frame.n_train,
        )

    schema = (
        "model_id string, reloaded_rmse double, baseline_rmse double, n_train bigint"
    )
    metrics_df = create_report_df(
        spark, map_concurrently(spark, evaluate_round_trip, search.cards), schema
    )
    return (
        leaderboard_df.join(metrics_df, "model_id")
        .select(*leaderboard_df.columns, *metrics_df.columns[1:])
        .orderBy("rank")
    )


def snow_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank linear, random forest and gradient-boosted snowfall models on the weather history."""
    with _load_training_frame(spark, data_dir) as frame:
        return leaderboard(_search(frame))


def snow_day_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank snow-day classifiers. The leaderboard is empty unless the training set contains both classes."""
    with _load_training_frame(spark, data_dir, SNOW_DAY) as frame:
        if len(frame.classes) == 2:
            leaderboard_df = leaderboard(
                search_models(frame, max_runtime_secs=SEARCH_SECONDS)
            )
        else:
            leaderboard_df = create_report_df(spark, [], leaderboard_schema(AUC))
    return leaderboard_df.selectExpr(
        "*", f"{frame.n_train}L AS n_train", f"{int(frame.label_sum)}L AS n_snow"
    )


def day_kind_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank multiclass classifiers that predict whether a day was dry, rainy or snowy."""
    with _load_training_frame(
        spark, data_dir, DAY_KIND, DAY_KIND_FEATURES, categorical=True
    ) as frame:
        return leaderboard(_search(frame))


def model_search_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a search of six models after three, resume it from its journal, and save the best model overall."""
    work_dir = new_workspace_path(spark, "resumed-search")
    with _load_training_frame(spark, data_dir) as frame:
        search_models(
            frame, max_models=3, journal=ModelStore(spark, f"{work_dir}/journal")
        )
        search = search_models(
            frame, max_models=6, journal=ModelStore(spark, f"{work_dir}/journal")
        )
    save_leader(search, f"{work_dir}/models")
    rows = [
        (
            card.candidate.number,
            card.candidate.family,
            card.run,
            card.validation_score,
            rank,
            frame.n_train,
        )
        for rank, card in enumerate(search.cards, 1)
    ]
    schema = "candidate int, family string, trained_in_run int, validation_rmse double, rank int, n_train bigint"
    return create_report_df(spark, rows, schema)


def snow_leader_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the best snowfall model and its feature importance."""
    with _load_training_frame(spark, data_dir) as frame:
        return explain.describe_leader(_search(frame))


def snow_day_leader_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the best snow-day classifier and its feature importance."""
    with _load_training_frame(spark, data_dir, SNOW_DAY) as frame:
        return explain.describe_leader(_search(frame))


def snow_leader_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the nodes of the best snowfall model with the number of training rows that reach each."""
    with _load_training_frame(spark, data_dir) as frame:
        return model_structure(_search(frame).leader, frame)


def snow_leader_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the best snowfall model and read its input features and imputation values from the saved model card."""
    models_dir = new_workspace_path(spark, "models")
    with _load_training_frame(spark, data_dir) as frame:
        card = ModelStore(spark, models_dir).card(
            save_leader(_search(frame), models_dir)
        )
    rows = [
        (card.model_id, card.validation_score, *feature)
        for feature in card.preparation.means.items()
    ]
    return create_report_df(
        spark,
        rows,
        "model_id string, validation_rmse double, feature string, fill_value double",
    )


def snow_leader_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the best snowfall model, then score the incoming rows with both copies."""
    models_dir = new_workspace_path(spark, "models")
    with _load_training_frame(spark, data_dir) as frame:
        search = _search(frame)
    model_id = save_leader(search, models_dir)
    incoming_df = (
        load_table(spark, data_dir, "weather_incoming")
        .select("row_id", *SNOW_FEATURES)
        .distinct()
    )
    scored_df = score(
        ModelStore(spark, models_dir).load(model_id),
        score(search.leader, incoming_df),
        "reloaded_prediction",
    )
    return scored_df.select(
        "row_id",
        "n_imputed",
        F.lit(model_id).alias("model_id"),
        "prediction",
        "reloaded_prediction",
    )


def snow_holdout_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict snowfall for all holdout rows, labelled or not, and materialise the predictions."""
    with _load_training_frame(spark, data_dir) as frame:
        best_model = _search(frame).leader
    holdout_df = load_table(spark, data_dir, "weather_days").filter(
        assign_split("row_id") == HOLDOUT
    )
    predictions_df = score(best_model, holdout_df).select(
        "row_id", parse_number(SNOWFALL).alias(SNOWFALL), "prediction"
    )
    return materialize(predictions_df, "holdout-predictions")


def snow_holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the best model's holdout errors with a mean baseline, overall and per station."""
    with _load_training_frame(spark, data_dir, keep=["station_id"]) as frame:
        return evaluate_holdout(_search(frame).leader, frame, "station_id")


def snow_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each incoming day has snow, using the best classifier."""
    with _load_training_frame(spark, data_dir, SNOW_DAY) as frame:
        best_model = _search(frame).leader
    scored_df = score(
        best_model, load_table(spark, data_dir, "weather_incoming").distinct()
    )
    return scored_df.selectExpr(
        "row_id", "station_id", "n_imputed", f"boolean(prediction) AS {SNOW_DAY}"
    )


def snow_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a random forest and use it to score the incoming rows in a streaming query, across a restart."""
    work_dir = new_workspace_path(spark, "stream-scoring")
    forest_candidates = [
        candidate for candidate in CANDIDATES if candidate.family == FOREST
    ]
    with _load_training_frame(spark, data_dir) as frame:
        model_id = save_leader(
            search_models(frame, max_models=1, candidates=forest_candidates),
            f"{work_dir}/models",
        )

    def start_job(stream_df: DataFrame, checkpoint: str, trigger: Trigger) -> Job:
        return score_stream(
            stream_df,
            f"{work_dir}/models",
            model_id,
            f"{work_dir}/predictions",
            checkpoint,
            trigger,
        )

    replay_in_order(
        load_table(spark, data_dir, "weather_incoming"),
        start_job,
        runs=[2, 1],
        time="loaded_at",
    )
    schema = "row_id bigint, station_id bigint, n_imputed int, prediction double"
    return spark.read.schema(schema).parquet(f"{work_dir}/predictions")


def snow_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and holdout error for random forest snowfall models at three tree depths."""
    with _load_training_frame(spark, data_dir) as frame:
        return ensembles.evaluate_forest_depths(frame, depths=(2, 5, 8))


def snow_boosting_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees for snowfall with early stopping on validation error and return the learning curve."""
    with _load_training_frame(spark, data_dir) as frame:
        return fit_with_early_stopping(frame).learning_curve()


def snow_stacked_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack linear, forest and boosted snowfall models and return the base and ensemble holdout predictions."""
    with _load_training_frame(spark, data_dir) as frame:
        scored_df = ensembles.stack_models(_search(frame)).transform(
            frame.holdout_rows()
        )
    prediction_columns = [
        "linear_prediction",
        "forest_prediction",
        "boosted_prediction",
        "prediction",
    ]
    return scored_df.select(
        "row_id", F.col("label").alias(SNOWFALL), *prediction_columns
    )
