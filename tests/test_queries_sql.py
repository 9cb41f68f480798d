"""Each table-level job equals its SQL statement over the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from ratewise.plans import cleaning as C
from ratewise.plans import curation as K
from ratewise.plans import legacy as L
from ratewise.plans import neighborhood as N
from ratewise.plans import similarity as S

from .conftest import data_root
from .helpers import assert_same_rows, duck

CASES = [
    (C.current_ratings, C.CURRENT_RATINGS_SQL),
    (C.rating_log_rejects, C.RATING_LOG_REJECTS_SQL),
    (C.rating_log_profile, C.RATING_LOG_PROFILE_SQL),
    (C.holdout_training, C.HOLDOUT_TRAINING_SQL),
    (C.to_interactions, C.TO_INTERACTIONS_SQL),
    (C.distinct_users, C.DISTINCT_USERS_SQL),
    (C.item_users, C.ITEM_USERS_SQL),
    (S.user_hashes, S.USER_HASHES_SQL),
    (S.minhash_signatures, S.MINHASH_SIGNATURES_SQL),
    (S.minhash_signatures_seeded, S.MINHASH_SIGNATURES_SEEDED_SQL),
    (S.lsh_bands, S.LSH_BANDS_SQL),
    (S.lsh_candidates, S.LSH_CANDIDATES_SQL),
    (S.lsh_scored_candidates, S.LSH_SCORED_CANDIDATES_SQL),
    (S.filter_similar, S.FILTER_SIMILAR_SQL),
    (S.similar_items, S.SIMILAR_ITEMS_SQL),
    (S.similar_items_seeded, S.SIMILAR_ITEMS_SEEDED_SQL),
    (S.similar_loved_items, S.SIMILAR_LOVED_ITEMS_SQL),
    (S.jaccard_exact, S.JACCARD_EXACT_SQL),
    (S.similar_titles_exact, S.JACCARD_EXACT_SQL),
    (S.lsh_bucket_sizes, S.LSH_BUCKET_SIZES_SQL),
    (S.lsh_recall_by_family, S.LSH_RECALL_BY_FAMILY_SQL),
    (S.lsh_band_sweep, S.LSH_BAND_SWEEP_SQL),
    (S.read_truth_pairs, S.READ_TRUTH_PAIRS_SQL),
    (S.canonical_pairs, S.CANONICAL_PAIRS_SQL),
    (S.pair_confusion, S.PAIR_CONFUSION_SQL),
    (S.similar_items_eval, S.SIMILAR_ITEMS_EVAL_SQL),
    (S.truth_pair_scores, S.TRUTH_PAIR_SCORES_SQL),
    (S.similar_titles_report, S.SIMILAR_TITLES_REPORT_SQL),
    (S.item_based_recommendations, S.ITEM_BASED_RECOMMENDATIONS_SQL),
    (N.user_profiles, N.USER_PROFILES_SQL),
    (N.user_stats, N.USER_STATS_SQL),
    (N.co_ratings, N.CO_RATINGS_SQL),
    (N.pearson_similarity, N.PEARSON_SIMILARITY_SQL),
    (N.user_neighbors, N.USER_NEIGHBORS_SQL),
    (N.leave_one_out_deviation, N.LEAVE_ONE_OUT_DEVIATION_SQL),
    (N.request_neighbors, N.REQUEST_NEIGHBORS_SQL),
    (N.weighted_offsets, N.WEIGHTED_OFFSETS_SQL),
    (N.user_based_cf, N.USER_BASED_CF_SQL),
    (N.user_based_predict_saved, N.USER_BASED_CF_SQL),
    (N.user_based_cf_clamped, N.USER_BASED_CF_CLAMPED_SQL),
    (N.user_mean_predictions, N.USER_MEAN_PREDICTIONS_SQL),
    (N.user_based_evaluation, N.USER_BASED_EVALUATION_SQL),
    (N.user_mean_evaluation, N.USER_MEAN_EVALUATION_SQL),
    (N.user_based_error_histogram, N.USER_BASED_ERROR_HISTOGRAM_SQL),
    (N.prediction_residuals, N.PREDICTION_RESIDUALS_SQL),
    (N.user_based_fallback_report, N.USER_BASED_FALLBACK_REPORT_SQL),
    (N.request_coverage, N.REQUEST_COVERAGE_SQL),
    (L.rating_file_rejects, L.RATING_FILE_REJECTS_SQL),
    (L.read_ratings, L.READ_RATINGS_SQL),
    (K.point_in_time_features, K.POINT_IN_TIME_FEATURES_SQL),
    (K.reconcile_rating_exports, K.RECONCILE_RATING_EXPORTS_SQL),
    (K.lockstep_rater_groups, K.LOCKSTEP_RATER_GROUPS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path, duck(path)


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_job_equals_sql(spark, tables, job, sql):
    path, con = tables
    assert_same_rows(job(spark, path), con, sql)


def test_user_similarity_table_round_trip(spark, tables, scratch_dir):
    path, con = tables
    df = N.user_similarity_table(spark, path, os.path.join(scratch_dir, "weights"))
    assert_same_rows(df, con, N.USER_SIMILARITY_TABLE_SQL)
