"""User-based prediction jobs over the rating log and the prediction requests.

Training is the current ratings minus every requested pair; predictions are
scored against the full current ratings. The ``*_SQL`` constants restate the
deterministic results in plain SQL over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ratewise.operators import evaluation as ev
from ratewise.operators import neighborhood as nb
from ratewise.operators import ratings as rops
from ratewise.plans.cleaning import CURRENT_RATINGS_SQL, HOLDOUT_TRAINING_SQL, current_ratings, holdout_training
from ratewise.sources.csv_files import load_ratings, load_requests
from ratewise.sources.sinks import prediction_lines, write_predictions as _write_predictions
from ratewise.sources.storage import latest_version, save_version, stored
from ratewise.sources.tables import read_requests, state_path

# ------------------------------------------------- results stated in SQL

USER_STATS_SQL = f"""SELECT user_id, count(*) AS n, sum(rating) AS total, sum(rating) / count(*) AS mean
FROM ({HOLDOUT_TRAINING_SQL}) GROUP BY user_id"""

USER_PROFILES_SQL = f"""SELECT user_id, map_from_entries(list(struct_pack(k := item_id, v := rating))) AS ratings
FROM ({HOLDOUT_TRAINING_SQL}) GROUP BY user_id"""

CO_RATINGS_SQL = f"""WITH t AS ({HOLDOUT_TRAINING_SQL})
SELECT a.user_id AS user_a, b.user_id AS user_b, a.item_id, a.rating AS rating_a, b.rating AS rating_b
FROM t a JOIN t b ON a.item_id = b.item_id AND a.user_id < b.user_id"""

PEARSON_SIMILARITY_SQL = f"""WITH c AS ({CO_RATINGS_SQL}),
s AS (SELECT user_a, user_b, count(*) AS n,
  sum(CAST(round(rating_a * 2) AS BIGINT)) AS sx, sum(CAST(round(rating_b * 2) AS BIGINT)) AS sy,
  sum(CAST(round(rating_a * 2) AS BIGINT) * CAST(round(rating_a * 2) AS BIGINT)) AS sxx,
  sum(CAST(round(rating_b * 2) AS BIGINT) * CAST(round(rating_b * 2) AS BIGINT)) AS syy,
  sum(CAST(round(rating_a * 2) AS BIGINT) * CAST(round(rating_b * 2) AS BIGINT)) AS sxy
  FROM c GROUP BY user_a, user_b)
SELECT user_a, user_b, n AS n_common,
  CASE WHEN n >= 2 AND n * sxx - sx * sx > 0 AND n * syy - sy * sy > 0 AND n * sxy - sx * sy <> 0
       THEN greatest(-1.0, least(1.0, (n * sxy - sx * sy) / (sqrt(n * sxx - sx * sx) * sqrt(n * syy - sy * sy))))
       ELSE 0.0 END AS weight
FROM s"""

USER_NEIGHBORS_SQL = f"""WITH w AS ({PEARSON_SIMILARITY_SQL})
SELECT user_a AS user_id, user_b AS neighbor_id, weight FROM w WHERE weight <> 0
UNION ALL SELECT user_b, user_a, weight FROM w WHERE weight <> 0"""

USER_SIMILARITY_TABLE_SQL = f"SELECT * FROM ({PEARSON_SIMILARITY_SQL}) WHERE weight <> 0"

LEAVE_ONE_OUT_DEVIATION_SQL = f"""WITH t AS ({HOLDOUT_TRAINING_SQL}),
s AS (SELECT user_id, count(*) AS n, sum(rating) AS total FROM t GROUP BY user_id)
SELECT t.user_id, t.item_id, t.rating,
  CASE WHEN n > 1 THEN (total - t.rating) / (n - 1) END AS loo_mean,
  CASE WHEN n > 1 THEN t.rating - (total - t.rating) / (n - 1) END AS deviation
FROM t JOIN s ON s.user_id = t.user_id"""

REQUEST_NEIGHBORS_SQL = f"""WITH d AS ({LEAVE_ONE_OUT_DEVIATION_SQL}), nb AS ({USER_NEIGHBORS_SQL}),
q AS (SELECT * FROM rating_requests WHERE user_id IN (SELECT user_id FROM ({HOLDOUT_TRAINING_SQL})))
SELECT q.request_id, q.user_id, q.item_id, d.user_id AS neighbor_id, nb.weight, d.rating, d.deviation
FROM q JOIN d ON d.item_id = q.item_id AND d.user_id <> q.user_id
JOIN nb ON nb.user_id = q.user_id AND nb.neighbor_id = d.user_id"""

WEIGHTED_OFFSETS_SQL = f"""WITH r AS (SELECT DISTINCT user_id, item_id, neighbor_id, weight, deviation FROM ({REQUEST_NEIGHBORS_SQL}))
SELECT user_id, item_id, sum(weight * deviation) / sum(abs(weight)) AS offset, count(*) AS n_neighbors
FROM r GROUP BY user_id, item_id"""

USER_BASED_CF_SQL = f"""WITH s AS ({USER_STATS_SQL}), o AS ({WEIGHTED_OFFSETS_SQL})
SELECT q.request_id, q.user_id, q.item_id, s.mean + coalesce(o.offset, 0) AS prediction
FROM rating_requests q JOIN s ON s.user_id = q.user_id
LEFT JOIN o ON o.user_id = q.user_id AND o.item_id = q.item_id"""

USER_BASED_CF_CLAMPED_SQL = f"""SELECT request_id, user_id, item_id,
  CASE WHEN prediction > 5 THEN 5.0 WHEN prediction < 0 THEN 0.0 ELSE prediction END AS prediction
FROM ({USER_BASED_CF_SQL})"""

USER_MEAN_PREDICTIONS_SQL = f"""WITH s AS ({USER_STATS_SQL})
SELECT q.request_id, q.user_id, q.item_id, s.mean AS prediction
FROM rating_requests q JOIN s ON s.user_id = q.user_id"""


def _scored_sql(predictions_sql: str) -> str:
    return f"""SELECT p.*, c.rating FROM ({predictions_sql}) p
JOIN ({CURRENT_RATINGS_SQL}) c ON c.user_id = p.user_id AND c.item_id = p.item_id"""


def _metrics_sql(predictions_sql: str) -> str:
    return f"""SELECT count(*) AS n, avg((rating - prediction) * (rating - prediction)) AS mse,
  sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse FROM ({_scored_sql(predictions_sql)})"""


def _histogram_sql(predictions_sql: str, upper: float | None) -> str:
    labels = ev.ERROR_BUCKET_LABELS
    e = "round(abs(rating - prediction), 9)"
    parts = []
    for k, label in enumerate(labels):
        cond = f"{e} >= {k} AND {e} < {k + 1}" if k < 4 else (f"{e} >= 4" if upper is None else f"{e} >= 4 AND {e} < {upper}")
        parts.append(
            f"SELECT {k} AS bucket, '{label}' AS label, (SELECT count(*) FROM ({_scored_sql(predictions_sql)}) WHERE {cond}) AS n"
        )
    return " UNION ALL ".join(parts)


USER_BASED_EVALUATION_SQL = _metrics_sql(USER_BASED_CF_SQL)
USER_MEAN_EVALUATION_SQL = _metrics_sql(USER_MEAN_PREDICTIONS_SQL)
USER_BASED_ERROR_HISTOGRAM_SQL = _histogram_sql(USER_BASED_CF_SQL, 5)

PREDICTION_RESIDUALS_SQL = f"""SELECT request_id, user_id, item_id, rating, prediction,
  abs(rating - prediction) AS abs_error, (rating - prediction) * (rating - prediction) AS sq_error
FROM ({_scored_sql(USER_BASED_CF_SQL)})"""

USER_BASED_FALLBACK_REPORT_SQL = f"""WITH p AS ({USER_BASED_CF_SQL}), o AS ({WEIGHTED_OFFSETS_SQL}),
c AS ({CURRENT_RATINGS_SQL}),
k AS (SELECT p.*, CASE WHEN o.user_id IS NOT NULL THEN 'neighbors' ELSE 'fallback' END AS kind, c.rating
  FROM p LEFT JOIN o ON o.user_id = p.user_id AND o.item_id = p.item_id
  LEFT JOIN c ON c.user_id = p.user_id AND c.item_id = p.item_id),
kinds AS (SELECT 'neighbors' AS kind UNION ALL SELECT 'fallback')
SELECT kinds.kind, count(k.kind) AS predictions, count(k.rating) AS scored,
  sqrt(avg((k.rating - k.prediction) * (k.rating - k.prediction))) AS rmse
FROM kinds LEFT JOIN k ON k.kind = kinds.kind GROUP BY kinds.kind"""

REQUEST_COVERAGE_SQL = f"""WITH t AS ({HOLDOUT_TRAINING_SQL}), c AS ({CURRENT_RATINGS_SQL})
SELECT q.request_id, q.user_id, q.item_id,
  q.user_id IN (SELECT user_id FROM t) AS user_known,
  q.item_id IN (SELECT item_id FROM t) AS item_known,
  EXISTS (SELECT 1 FROM c WHERE c.user_id = q.user_id AND c.item_id = q.item_id) AS has_actual
FROM rating_requests q"""


# ------------------------------------------------------------------- jobs

def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training user's map from title to rating."""
    return rops.user_profiles(holdout_training(spark, data_dir))


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user count, sum and mean of training ratings."""
    return rops.user_stats(holdout_training(spark, data_dir))


def co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two users' training ratings of every title both rated."""
    return nb.co_ratings(holdout_training(spark, data_dir))


def pearson_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson weight of every user pair sharing a training title."""
    return nb.user_weights(stored(holdout_training(spark, data_dir), "training"))


def user_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both orientations of every non-zero weight."""
    return nb.user_neighbors(pearson_similarity(spark, data_dir))


def user_similarity_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Save the non-zero weights as a new version of a table and return it as read back.

    :func:`user_based_predict_saved` predicts from it without correlating users again.
    """
    weights = nb.nonzero_weights(pearson_similarity(spark, data_dir))
    return save_version(weights, path or state_path(spark, "user_similarity", data_dir))


def read_user_similarity(spark: SparkSession, path: str) -> DataFrame:
    """The latest saved weights below ``path``; fails when there are none."""
    return latest_version(spark, path).select("user_a", "user_b", "n_common", "weight")


def user_based_predict_saved(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """User-based predictions from the saved weights.

    Without ``path``, the weights saved for these tables are read; the first run saves them.
    """
    if path is not None:
        weights = read_user_similarity(spark, path)
    else:
        try:
            weights = read_user_similarity(spark, state_path(spark, "user_similarity", data_dir))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            weights = user_similarity_table(spark, data_dir)
    return nb.user_based_cf(read_requests(spark, data_dir), holdout_training(spark, data_dir), weights)


def leave_one_out_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training rating minus the mean of the same user's other ratings."""
    train = holdout_training(spark, data_dir)
    return nb.leave_one_out_deviation(train, rops.user_stats(train))


def _parts(spark: SparkSession, data_dir: str):
    train = stored(holdout_training(spark, data_dir), "training")
    requests = read_requests(spark, data_dir)
    stats = rops.user_stats(train)
    return requests, stats, nb.leave_one_out_deviation(train, stats)


def request_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, every co-rater of the title with a non-zero weight."""
    requests, stats, deviations = _parts(spark, data_dir)
    return nb.request_neighbors(requests, stats, deviations)


def weighted_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct requested pair, the weighted mean of neighbours' deviations."""
    requests, stats, deviations = _parts(spark, data_dir)
    pairs = requests.join(stats.select("user_id"), "user_id", "left_semi").select("user_id", "item_id").distinct()
    return nb.weighted_offsets(nb.pair_neighbors(pairs, deviations)).select(
        "user_id", "item_id", "offset", "n_neighbors"
    )


def user_based_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-based predictions for every request of a user with training ratings."""
    return nb.user_based_cf(read_requests(spark, data_dir), stored(holdout_training(spark, data_dir), "training"))


def user_based_cf_clamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-based predictions bounded to [0, 5]."""
    return nb.clamp_predictions(user_based_cf(spark, data_dir), 0.0, 5.0)


def user_mean_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request of a known user answered with the user's training mean."""
    return rops.user_mean_predictions(read_requests(spark, data_dir), user_stats(spark, data_dir))


def _scored(spark: SparkSession, data_dir: str, predictions: DataFrame) -> DataFrame:
    return ev.join_actuals(predictions, current_ratings(spark, data_dir))


def user_based_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, MSE and RMSE of the user-based predictions against current ratings."""
    return ev.rating_metrics(_scored(spark, data_dir, user_based_cf(spark, data_dir)))


def user_based_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute-error buckets of the user-based predictions; errors of 5 or more are not counted."""
    return ev.error_histogram(_scored(spark, data_dir, user_based_cf(spark, data_dir)), upper=5.0)


def user_mean_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, MSE and RMSE of the user-mean baseline."""
    return ev.rating_metrics(_scored(spark, data_dir, user_mean_predictions(spark, data_dir)))


def prediction_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual rating, prediction and errors of every scored user-based prediction."""
    scored = ev.prediction_errors(_scored(spark, data_dir, user_based_cf(spark, data_dir)))
    return scored.select("request_id", "user_id", "item_id", "rating", "prediction", "abs_error", "sq_error")


def user_based_fallback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions, scored rows and RMSE for neighbour-based and fallback predictions."""
    offsets = stored(weighted_offsets(spark, data_dir), "weighted_offsets")
    preds = nb.predict(read_requests(spark, data_dir), user_stats(spark, data_dir), offsets)
    kinds = offsets.select("user_id", "item_id", F.lit("neighbors").alias("kind"))
    preds = preds.join(kinds, ["user_id", "item_id"], "left").withColumn("kind", F.coalesce("kind", F.lit("fallback")))
    actual = current_ratings(spark, data_dir).select("user_id", "item_id", "rating")
    rows = preds.join(actual, ["user_id", "item_id"], "left")
    diff = F.col("rating") - F.col("prediction")
    agg = rows.groupBy("kind").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count("rating").alias("scored"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
    )
    kinds = spark.createDataFrame([("neighbors",), ("fallback",)], "kind string")
    return kinds.join(agg, "kind", "left").select(
        "kind",
        F.coalesce("predictions", F.lit(0)).cast("long").alias("predictions"),
        F.coalesce("scored", F.lit(0)).cast("long").alias("scored"),
        "rmse",
    )


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: user in training, title in training, actual rating exists."""
    return rops.request_coverage(
        read_requests(spark, data_dir), holdout_training(spark, data_dir), current_ratings(spark, data_dir)
    )


def write_predictions(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write user-based predictions as text lines in request order; return (request_id, line)."""
    if path is None:
        path = state_path(spark, "user_based_predictions_text", data_dir)
    preds = stored(user_based_cf(spark, data_dir), "user_based_predictions")
    _write_predictions(preds, path, ["request_id"])
    return prediction_lines(preds).select("request_id", "line")


def user_based_cf_job(spark: SparkSession, ratings_path: str, requests_path: str, output_path: str, weights_path: str | None = None, *, csv: bool = False) -> dict[str, DataFrame]:
    """The user-based prediction run: hold out, predict, write the text output, evaluate.

    Returns the predictions (as written), their evaluation and their error
    histogram. ``weights_path`` names saved weights to predict from; with ``csv``
    the inputs are CSV files or folders of them instead of Parquet tables.
    """
    current = load_ratings(spark, ratings_path, csv)
    requests = load_requests(spark, requests_path, csv)
    train = rops.holdout(current, requests).select("user_id", "item_id", "rating")
    weights = read_user_similarity(spark, weights_path) if weights_path else None
    preds = stored(nb.user_based_cf(requests, train, weights), "user_based_predictions")
    _write_predictions(preds, output_path, ["request_id"])
    scored = ev.join_actuals(preds, current)
    return {
        "predictions": preds,
        "evaluation": ev.rating_metrics(scored),
        "error_histogram": ev.error_histogram(scored, upper=5.0),
    }
