"""DDL schemas for the input and stored tables. Timestamps are UTC, stored without a time zone."""

_EVENT_FIELDS = (
    "event_id bigint, type string, actor struct<id: bigint, login: string>, "
    "repo struct<id: bigint, name: string>, org struct<id: bigint, login: string>, "
    "payload string, created_at timestamp_ntz"
)

ARCHIVE = f"{_EVENT_FIELDS}, shard string"
MERGED_ARCHIVE = f"{_EVENT_FIELDS}, delivery_id bigint, shard string"
SCORED_EVENT = (
    "username string, event_type string, repo_name string, created_at timestamp_ntz, "
    "event_score double"
)
SCORED_STORE = f"{SCORED_EVENT}, shard string"
REJECTED_LINE = "file_name string, line string, reason string"

INPUT_TABLES = {
    "archive_events": ARCHIVE,
    "archive_lines": "line_id bigint, file_name string, line string",
    "event_deliveries": (
        f"delivery_id bigint, delivered_at timestamp_ntz, withdrawn boolean, {ARCHIVE}"
    ),
    "event_weights": "event_type string, weight int",
    "topic_keywords": "keyword string, topic_id bigint, topic string",
    "tier_keywords": "keyword string, tier string, multiplier double",
    "draft_keywords": "rule_id bigint, keyword string, multiplier double",
    "user_profiles": (
        "fetch_id bigint, login string, fetched_at timestamp_ntz, is_open boolean, "
        "company string, location_text string, hireable boolean, followers int, bio string"
    ),
    "places": "spelling string, city string, country string, latitude double, longitude double",
    "account_labels": "login string, automated boolean, holdout boolean",
    "repo_labels": "repo_name string, about_ai boolean, holdout boolean",
}
