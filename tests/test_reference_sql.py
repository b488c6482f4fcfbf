"""Each job against its reference SQL, on the sf0.01 tables and the odd copy
(nulls, repeated rows, repeated keys)."""

import os

import pytest

from postpulse.operators import merges, overlap, quality, reports, rollups, snapshots, tagging, terms
from postpulse.plans import jobs, refresh
from postpulse.sources import listings
from tests.oracle import assert_same

CASES = [
    ("failed_response_filter", jobs.failed_response_filter, listings.FAILED_RESPONSE_FILTER_SQL, False),
    ("latest_snapshot", jobs.latest_snapshot, snapshots.LATEST_SNAPSHOT_SQL, False),
    ("silver_project", jobs.silver_project, snapshots.SILVER_PROJECT_SQL, False),
    ("bronze_duplicate_keys", jobs.bronze_duplicate_keys, snapshots.BRONZE_DUPLICATE_KEYS_SQL, False),
    ("post_lifetime", jobs.post_lifetime, snapshots.POST_LIFETIME_SQL, False),
    ("title_edit_history", jobs.title_edit_history, snapshots.TITLE_EDIT_HISTORY_SQL, False),
    ("stale_titles", jobs.stale_titles, snapshots.STALE_TITLES_SQL, False),
    ("community_daily", jobs.community_daily, snapshots.COMMUNITY_DAILY_SQL, False),
    ("capture_delay", jobs.capture_delay, snapshots.CAPTURE_DELAY_SQL, False),
    ("community_trend", jobs.community_trend, snapshots.COMMUNITY_TREND_SQL, False),
    ("rising_posts", jobs.rising_posts, snapshots.RISING_POSTS_SQL, True),
    ("trending_terms", jobs.trending_terms, terms.TRENDING_TERMS_SQL, False),
    ("silver_upsert", jobs.silver_upsert, merges.SILVER_UPSERT_SQL, False),
    ("silver_changelog", jobs.silver_changelog, merges.SILVER_CHANGELOG_SQL, False),
    ("gold_upsert", jobs.gold_upsert, merges.GOLD_UPSERT_SQL, False),
    ("frozen_gold_buckets", jobs.frozen_gold_buckets, merges.FROZEN_GOLD_BUCKETS_SQL, False),
    ("hourly_rollup", jobs.hourly_rollup, rollups.HOURLY_ROLLUP_SQL, False),
    ("gold_silver_reconcile", jobs.gold_silver_reconcile, rollups.GOLD_SILVER_RECONCILE_SQL, False),
    ("refresh_cycle", jobs.refresh_cycle, refresh.REFRESH_CYCLE_SQL, False),
    ("recent_filter", jobs.recent_filter, reports.RECENT_FILTER_SQL, False),
    ("headline_metrics", jobs.headline_metrics, reports.HEADLINE_METRICS_SQL, False),
    ("headline_format", jobs.headline_format, reports.HEADLINE_FORMAT_SQL, False),
    ("sentiment_mix", jobs.sentiment_mix, reports.SENTIMENT_MIX_SQL, False),
    ("sentiment_pivot", jobs.sentiment_pivot, reports.SENTIMENT_PIVOT_SQL, False),
    ("sentiment_trend", jobs.sentiment_trend, reports.SENTIMENT_TREND_SQL, False),
    ("community_overlap", jobs.community_overlap, overlap.COMMUNITY_OVERLAP_SQL, False),
    ("community_list", jobs.community_list, reports.COMMUNITY_LIST_SQL, True),
    ("default_communities", jobs.default_communities, reports.DEFAULT_COMMUNITIES_SQL, True),
    ("hourly_series", jobs.hourly_series, reports.HOURLY_SERIES_SQL, True),
    ("top_posts", jobs.top_posts, reports.TOP_POSTS_SQL, True),
    ("top_per_community", jobs.top_per_community, reports.TOP_PER_COMMUNITY_SQL, False),
    ("rule_sentiment", jobs.rule_sentiment, tagging.RULE_SENTIMENT_SQL, False),
    ("rule_topic", jobs.rule_topic, tagging.RULE_TOPIC_SQL, False),
    ("rule_tags", jobs.rule_tags, tagging.RULE_TAGS_SQL, False),
    ("rule_coverage", jobs.rule_coverage, tagging.RULE_COVERAGE_SQL, False),
    ("off_list_labels", jobs.off_list_labels, tagging.OFF_LIST_LABELS_SQL, False),
    ("untagged_backlog", jobs.untagged_backlog, tagging.UNTAGGED_BACKLOG_SQL, True),
    ("tag_backlog", jobs.tag_backlog, tagging.TAG_BACKLOG_SQL, False),
    ("backlog_drain", jobs.backlog_drain, tagging.BACKLOG_DRAIN_SQL, False),
    ("constraint_check", jobs.constraint_check, quality.CONSTRAINT_CHECK_SQL, False),
    ("gold_bucket_check", jobs.gold_bucket_check, quality.GOLD_BUCKET_CHECK_SQL, False),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder_name, name, job, sql, ordered):
    folder = os.path.join(data_root, folder_name)
    assert_same(job(spark, folder), folder, sql, ordered=ordered)
