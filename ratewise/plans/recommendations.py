"""Jobs that predict for everyone, unknown users included, and measure recommenders on later ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import biases as bi
from ratewise.operators import factorization as fz
from ratewise.operators import ranking as rk
from ratewise.operators import ratings as rops
from ratewise.operators import similarity as sim
from ratewise.plans.cleaning import current_ratings, holdout_training
from ratewise.plans.factorization import read_model
from ratewise.sources import rating_log as rl
from ratewise.sources.storage import save_version, stored
from ratewise.sources.tables import read_rating_log, read_requests, state_path

#: Ratings before this moment train the recommenders; users who start later are new.
SPLIT = "2025-07-01 00:00:00 UTC"
LIKED = 4.0


def _moment(time: str) -> F.Column:
    return F.lit(time).cast("timestamp")


def bias_predictions(spark: SparkSession, data_dir: str, penalty: float = bi.PENALTY) -> DataFrame:
    """Every request answered by the mean rating and the biases of its user and title."""
    mean, biases = bi.fit_biases(holdout_training(spark, data_dir), penalty)
    return bi.bias_predictions(read_requests(spark, data_dir), mean, biases)


def fit_earlier_users(spark: SparkSession, training: DataFrame, path: str, since: str = SPLIT) -> DataFrame:
    """Fit and save the factor model of users with a rating before ``since``; return the other users' ratings.

    ``training`` has user_id, item_id, rating and rated_at.
    """
    starts = training.groupBy("user_id").agg(F.min("rated_at").alias("start"))
    new = stored(starts.where(F.col("start") >= _moment(since)).select("user_id"), "new_users")
    save_version(fz.als_fit(training.join(new, "user_id", "left_anti"), **fz.ALS_DEFAULTS), path)
    return training.join(new, "user_id", "left_semi")


def predict_from_saved_titles(requests: DataFrame, ratings: DataFrame, model: DataFrame) -> DataFrame:
    """Predict requests of users whom ``model`` does not know, from their own ``ratings`` and its titles."""
    users = fz.fold_in(ratings, model)
    return fz.als_predict(requests, users.unionByName(model.where(F.col("side") == "item")))


def predict_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for users who joined after the factor model was fitted, without refitting it for them."""
    requests = read_requests(spark, data_dir)
    training = stored(rops.holdout(current_ratings(spark, data_dir), requests), "training")
    path = state_path(spark, "earlier_users_model", data_dir)
    newcomers = fit_earlier_users(spark, training, path)
    return predict_from_saved_titles(requests, newcomers, read_model(spark, path))


def backtest(log: DataFrame, split: str = SPLIT, k: int = 10) -> DataFrame:
    """Recall and NDCG at ``k`` of three recommenders that know only ratings given before ``split``.

    A user's relevant titles are those they like now, first rated after the
    split. Popular titles, titles similar to rated ones and factor predictions
    are compared over the users who have relevant titles and earlier ratings.
    """
    past = stored(rl.current_ratings(log.where(F.col("rated_at") < _moment(split))), "past")
    liked = rl.current_ratings(log).where((F.col("rating") >= LIKED) & (F.col("rated_at") >= _moment(split))).select("user_id", "item_id")
    known = stored(past.select("user_id").distinct(), "known_users")
    relevant = stored(liked.join(past, ["user_id", "item_id"], "left_anti").join(known, "user_id", "left_semi"), "relevant")
    users = stored(relevant.select("user_id").distinct(), "users")
    if users.isEmpty():
        nobody = users.select("user_id", F.lit(0).alias("item_id"), F.lit(1).alias("rank"))
        return rk.ranking_quality({name: nobody for name in ("popular", "similar", "als")}, relevant, k)
    ratings = past.select("user_id", "item_id", "rating")
    pairs = stored(sim.similar_items(ratings.select("user_id", "item_id")), "similar_pairs")
    factors = stored(fz.als_fit(ratings, **fz.ALS_DEFAULTS), "als_factors")
    asked = factors.join(users.withColumnRenamed("user_id", "id"), "id", "left_semi").where("side = 'user'")
    lists = {
        "popular": rk.popular_unseen(ratings, users, k),
        "similar": rk.similar_unseen(ratings, users, pairs, k),
        "als": fz.top_unseen(asked.unionByName(factors.where("side = 'item'")), ratings.join(users, "user_id", "left_semi"), k),
    }
    return rk.ranking_quality(lists, relevant, k)


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well three recommenders, given ratings up to mid-2025, rank what users went on to like."""
    return backtest(read_rating_log(spark, data_dir))
