"""Each preparation and statistics job equals its reference SQL, on the small tables and on
the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from reelrank.plans import prepare, prepare_sql, train
from tests.compare import differences

CASES = {
    "resolve_links": (prepare.resolve_links, prepare_sql.RESOLVE_LINKS_SQL),
    "ingest_ratings": (prepare.ingest_ratings, prepare_sql.INGEST_RATINGS_SQL),
    "rating_quality_report": (prepare.rating_quality_report, prepare_sql.RATING_QUALITY_REPORT_SQL),
    "filter_sparse": (prepare.filter_sparse, prepare_sql.FILTER_SPARSE_SQL),
    "interaction_counts": (prepare.interaction_counts, prepare_sql.INTERACTION_COUNTS_SQL),
    "item_popularity": (prepare.item_popularity, prepare_sql.ITEM_POPULARITY_SQL),
    "index_ids": (prepare.index_ids, prepare_sql.INDEX_IDS_SQL),
    "first_n_users": (prepare.first_n_users, prepare_sql.FIRST_N_USERS_SQL),
    "split_users": (prepare.split_users, prepare_sql.SPLIT_USERS_SQL),
    "user_positive_lists": (prepare.user_positive_lists, prepare_sql.USER_POSITIVE_LISTS_SQL),
    "seed_items": (prepare.seed_items, prepare_sql.SEED_ITEMS_SQL),
    "route_users": (prepare.route_users, prepare_sql.ROUTE_USERS_SQL),
    "validate_requests": (prepare.validate_requests, prepare_sql.VALIDATE_REQUESTS_SQL),
    "user_rating_stats": (prepare.user_rating_stats, prepare_sql.USER_RATING_STATS_SQL),
    "item_rating_stats": (prepare.item_rating_stats, prepare_sql.ITEM_RATING_STATS_SQL),
    "weekly_top_items": (prepare.weekly_top_items, prepare_sql.WEEKLY_TOP_ITEMS_SQL),
    "rating_value_distribution": (prepare.rating_value_distribution, prepare_sql.RATING_VALUE_DISTRIBUTION_SQL),
    "late_arrival_report": (prepare.late_arrival_report, prepare_sql.LATE_ARRIVAL_REPORT_SQL),
    "bias_baseline": (train.bias_baseline, prepare_sql.BIAS_BASELINE_SQL),
    "approx_rating_quantiles": (prepare.approx_rating_quantiles, prepare_sql.RATING_QUANTILES_SQL),
}


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, request, tables, name):
    base = request.getfixturevalue(tables)
    job, sql = CASES[name]
    assert differences(job(spark, base), sql, base) == []
