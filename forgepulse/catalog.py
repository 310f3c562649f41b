"""Registry of built-in reports. Each maps a SparkSession and a dataset directory to a DataFrame."""

from forgepulse.graph import (
    affinity,
    communities,
    components,
    distances,
    forks,
    influence,
)
from forgepulse.jobs import dashboard, export, ingest, talent_tables
from forgepulse.learning import (
    automation,
    embeddings,
    forecast,
    lapses,
    personas,
    recommendations,
    relevance,
)
from forgepulse.operators import (
    adopters,
    archive_health,
    drafts,
    events,
    keywords,
    lookalikes,
    mobility,
    monthly,
    profiles,
    pull_requests,
    related_repos,
    repos,
    similar_people,
    sketches,
    skill_levels,
    skill_sets,
    topics,
    users,
    working_hours,
)

REPORTS_BY_SUBJECT = {
    "Scored events": (
        events.scored_events,
        events.scored_events_builtin,
        events.chronological_order,
        events.event_type_mix,
        topics.topic_tags,
        events.event_projection,
        events.month_range_filter,
        events.keyword_filter,
        events.event_type_weight,
        events.repo_multiplier,
        events.event_score,
    ),
    "Hand-offs": (
        export.export_scored_events,
        talent_tables.talent_table_load,
        dashboard.dashboard_publish,
    ),
    "Users": (
        users.user_scores,
        users.user_tiers,
        skill_levels.user_skill_levels,
        users.account_scores,
        users.user_percentiles,
        monthly.user_monthly_scores,
        monthly.user_rolling_scores,
        monthly.user_streaks,
        monthly.user_leaderboard,
        topics.user_topic_profile,
        sketches.approx_score_cuts,
    ),
    "Sourcing": (
        profiles.candidate_shortlist,
        monthly.rising_talent,
        adopters.early_adopters,
        topics.topic_experts,
        lookalikes.lookalike_candidates,
        pull_requests.pull_request_record,
        pull_requests.code_review_record,
        working_hours.user_working_hours,
    ),
    "The talent pool": (
        profiles.talent_map,
        profiles.employer_talent,
        profiles.employer_moves,
        mobility.owner_scorecard,
        mobility.owner_talent_flows,
        mobility.tier_transitions,
        mobility.cohort_retention,
    ),
    "Technologies": (
        topics.topic_summary,
        sketches.approx_active_users,
        topics.score_concentration,
        skill_sets.topic_overlap,
        skill_sets.skill_bundles,
        keywords.keyword_adoption,
    ),
    "Repositories": (
        repos.repo_catalog,
        repos.repo_key_people,
        repos.repo_name_history,
        repos.engagement_funnel,
        repos.star_bursts,
        related_repos.related_repos,
    ),
    "Vocabulary upkeep": (
        keywords.keyword_hits,
        keywords.keyword_precision,
        keywords.keyword_false_positives,
        keywords.keyword_near_misses,
        keywords.keyword_discovery,
        drafts.draft_validation,
        drafts.draft_rescore_impact,
        repos.review_sample,
    ),
    "Archive health": (
        archive_health.archive_scan,
        archive_health.archive_gaps,
        sketches.heavy_hitters,
        ingest.ingest_rejects,
    ),
    "Networks": (
        influence.review_influence,
        communities.developer_communities,
        components.contributor_components,
        distances.elite_distance,
        forks.fork_lineage,
        forks.fork_family_scores,
        affinity.ai_affinity_spread,
        similar_people.approx_similar_users,
    ),
    "Models": (
        automation.automation_classifier,
        relevance.repo_relevance_classifier,
        lapses.lapse_prediction,
        personas.user_personas,
        recommendations.repo_recommendations,
        forecast.topic_forecast,
        embeddings.repo_embeddings,
    ),
}

REPORTS = {
    report.__name__: report for group in REPORTS_BY_SUBJECT.values() for report in group
}

# These reports can run on the scored store because it has every event column they need.
STORE_REPORTS = (
    "user_scores",
    "user_tiers",
    "user_skill_levels",
    "user_percentiles",
    "user_monthly_scores",
    "user_rolling_scores",
    "user_streaks",
    "user_leaderboard",
    "user_topic_profile",
    "user_working_hours",
    "candidate_shortlist",
    "rising_talent",
    "early_adopters",
    "topic_experts",
    "talent_map",
    "cohort_retention",
    "topic_summary",
    "topic_overlap",
    "score_concentration",
    "keyword_adoption",
)
