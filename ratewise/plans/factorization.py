"""Matrix-factorisation jobs: fit, save, predict, evaluate and compare.

The model is trained on the current ratings minus every requested pair
(rank 10, 10 iterations, regularisation 0.01, no non-negativity) and stored
as a factor table under the job-state folder, so later runs predict from the
saved factors without refitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ratewise.operators import evaluation as ev
from ratewise.operators import factorization as fz
from ratewise.plans.cleaning import current_ratings, holdout_training
from ratewise.plans.neighborhood import user_based_cf, user_mean_predictions
from ratewise.sources.csv_files import load_ratings, load_requests
from ratewise.sources.sinks import write_predictions as _write_predictions
from ratewise.sources.storage import latest_version, save_version, stored
from ratewise.sources.tables import read_requests, state_path


def model_path(spark: SparkSession, data_dir: str) -> str:
    return state_path(spark, "als_model", data_dir)


def fit_and_save(spark: SparkSession, data_dir: str, path: str | None = None, **als) -> DataFrame:
    """Fit ALS on the training ratings and save the factor table as a new version below ``path``."""
    factors = fz.als_fit(holdout_training(spark, data_dir), **{**fz.ALS_DEFAULTS, **als})
    return save_version(factors, path or model_path(spark, data_dir))


def read_model(spark: SparkSession, path: str) -> DataFrame:
    """The latest saved factor table below ``path``; fails when there is none."""
    return latest_version(spark, path).select("side", "id", "features")


def saved_or_fitted(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The saved factor table, fitting and saving it first when none exists yet."""
    path = path or model_path(spark, data_dir)
    try:
        return read_model(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return fit_and_save(spark, data_dir, path)


def als_model_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the rank-10 model, save it, and return its factor table."""
    return fit_and_save(spark, data_dir)


def als_predict_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requests with the saved factor table, without refitting."""
    return fz.als_predict(read_requests(spark, data_dir), saved_or_fitted(spark, data_dir))


def model_based_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training ratings and predict every request with a known user and title."""
    return fz.als_predict(read_requests(spark, data_dir), fit_and_save(spark, data_dir))


def user_top_predictions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` unrated titles that every user is predicted to rate highest, fitted on all current ratings."""
    ratings = current_ratings(spark, data_dir).select("user_id", "item_id", "rating")
    factors = stored(fz.als_fit(ratings, **fz.ALS_DEFAULTS), "als_factors")
    return fz.top_unseen(factors, ratings, k)


def _scored(spark: SparkSession, data_dir: str, predictions: DataFrame) -> DataFrame:
    return ev.join_actuals(predictions, current_ratings(spark, data_dir))


def model_based_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, MSE and RMSE of the matrix-factorisation predictions."""
    return ev.rating_metrics(_scored(spark, data_dir, model_based_cf(spark, data_dir)))


def model_based_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute-error buckets of the matrix-factorisation predictions, last bucket open-ended."""
    return ev.error_histogram(_scored(spark, data_dir, model_based_cf(spark, data_dir)), upper=None)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored count and RMSE of the user-mean, user-based and ALS predictions."""
    methods = [
        ("user_mean", user_mean_predictions(spark, data_dir)),
        ("user_based", user_based_cf(spark, data_dir)),
        ("als", model_based_cf(spark, data_dir)),
    ]
    tagged = None
    for name, preds in methods:
        part = preds.select("user_id", "item_id", "prediction").withColumn("method", F.lit(name))
        tagged = part if tagged is None else tagged.unionByName(part)
    scored = _scored(spark, data_dir, tagged)
    per = ev.rmse_by(scored, "method")
    names = spark.createDataFrame([(m,) for m, _ in methods], "method string")
    return names.join(per, "method", "left").select(
        "method", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "rmse"
    )


def als_regularisation_sweep(spark: SparkSession, data_dir: str, regs: tuple[float, ...] = (0.01, 0.1)) -> DataFrame:
    """Held-out RMSE at each regularisation (default 0.01 and 0.1)."""
    train = holdout_training(spark, data_dir)
    requests = read_requests(spark, data_dir)
    parts = None
    for reg in regs:
        params = {**fz.ALS_DEFAULTS, "reg": reg}
        preds = fz.als_predict(requests, fz.als_fit(train, **params)).withColumn("reg", F.lit(float(reg)))
        parts = preds if parts is None else parts.unionByName(preds)
    scored = _scored(spark, data_dir, parts)
    per = ev.rmse_by(scored, "reg")
    regs_df = spark.createDataFrame([(float(r),) for r in regs], "reg double")
    return regs_df.join(per, "reg", "left").select(
        "reg", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "rmse"
    )


def model_based_cf_job(spark: SparkSession, ratings_path: str, requests_path: str, output_path: str, model_out: str | None = None, *, csv: bool = False) -> dict[str, DataFrame]:
    """The matrix-factorisation run: hold out, fit, predict, write text sorted by (user, item), evaluate.

    With ``csv`` the inputs are CSV files or folders of them instead of Parquet tables.
    """
    from ratewise.operators import ratings as rops

    current = load_ratings(spark, ratings_path, csv)
    requests = load_requests(spark, requests_path, csv)
    train = rops.holdout(current, requests).select("user_id", "item_id", "rating")
    factors = fz.als_fit(train, **fz.ALS_DEFAULTS)
    factors = save_version(factors, model_out) if model_out else stored(factors, "als_factors")
    preds = stored(fz.als_predict(requests, factors), "als_predictions")
    _write_predictions(preds, output_path, ["user_id", "item_id"])
    scored = ev.join_actuals(preds, current)
    return {
        "predictions": preds,
        "evaluation": ev.rating_metrics(scored),
        "error_histogram": ev.error_histogram(scored, upper=None),
    }
