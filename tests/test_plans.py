"""Plan shapes: no window without a partition key, and no Python stage
except the model call."""

import json

import pytest

from postpulse.plans import jobs

LAZY_JOBS = [
    "listing_scan", "failed_response_filter", "post_normalize", "malformed_filter", "listing_rejects",
    "listing_union", "message_encode", "message_decode", "message_rejects", "new_snapshots",
    "constraint_check", "bronze_duplicate_keys", "gold_bucket_check", "late_messages", "replay_audit",
    "stage_counts", "latest_snapshot", "silver_project", "post_trajectory", "post_lifetime",
    "title_edit_history", "stale_titles", "community_daily", "community_trend", "capture_delay", "poll_health", "rising_posts", "hourly_rollup",
    "hourly_rollup_approx", "score_quantiles_approx", "distinct_posts_approx", "heavy_posts_approx",
    "frozen_gold_buckets", "gold_silver_reconcile", "gold_history_replay", "recent_filter",
    "headline_metrics", "headline_format", "sentiment_mix", "sentiment_pivot", "sentiment_trend", "community_list",
    "default_communities", "hourly_series", "hourly_volume_pivot", "top_posts", "top_per_community",
    "rule_sentiment", "rule_topic", "rule_tags", "rule_coverage", "off_list_labels", "untagged_backlog",
    "tag_requests", "tag_response_parse", "tag_with_fallback", "model_rule_agreement", "tag_call_health",
    "backlog_drain", "refresh_cycle", "silver_upsert", "silver_changelog", "gold_upsert", "tag_writeback", "tag_backlog",
]


def _nodes(plan_json):
    return json.loads(plan_json)


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_shape(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    nodes = _nodes(df._jdf.queryExecution().optimizedPlan().toJSON())
    for node in nodes:
        cls = node["class"].rsplit(".", 1)[-1]
        if cls == "Window":
            assert node["partitionSpec"], f"{name}: window without a partition key"
        assert "Python" not in cls and "Pandas" not in cls, f"{name}: Python stage {cls}"
