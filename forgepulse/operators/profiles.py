"""Join engagement with public profiles to report on hireability, location and employer.

Profiles are fetched repeatedly, so each login has a history of snapshots. These are deduplicated
to the latest snapshot before a join, or split by day when the history is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.activity import by_person, is_code_contribution
from forgepulse.functions.aggregates import score_totals, sum_columns
from forgepulse.functions.calendar import created_before, created_in_months
from forgepulse.functions.scoring import tier_name
from forgepulse.months import MonthRange
from forgepulse.plans.lineage import materialize
from forgepulse.plans.periods import build_validity_periods
from forgepulse.plans.timelines import totals_as_of
from forgepulse.rules import ELITE_TIER, TierLadder

UNKNOWN_PLACE = "unknown"
UNKNOWN_EMPLOYER = "(unknown)"


def get_latest_profiles(profiles: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``username`` and the latest ``fields`` per login; highest ``fetch_id`` breaks ties."""
    latest = F.max_by(F.struct(*fields), F.struct("fetched_at", "fetch_id"))
    return (
        profiles.groupBy(F.col("login").alias("username"))
        .agg(latest.alias("latest"))
        .select("username", "latest.*")
    )


def find_hireable_contributors(
    scored_events: DataFrame,
    profiles: DataFrame,
    period: MonthRange,
    half_life_days: int = 180,
) -> DataFrame:
    """Return people with open, hireable profiles who contributed code during ``period``.

    Scores are computed as of the end of ``period``. ``fresh_score`` applies exponential decay
    with a half-life of ``half_life_days``.
    """
    age_days = F.datediff(F.lit(period.end), F.to_date("created_at"))
    decayed_score = F.col("event_score") * F.pow(0.5, age_days / half_life_days)
    contributors = (
        scored_events.filter(by_person() & created_before(period.end))
        .groupBy("username")
        .agg(
            F.sum("event_score").alias("total_score"),
            F.sum(decayed_score).alias("fresh_score"),
            F.max("created_at").alias("last_seen"),
            F.bool_or(is_code_contribution() & created_in_months(period)).alias(
                "works_lately"
            ),
        )
        .filter("works_lately")
    )
    profile_cols = ("company", "location_text", "followers")
    latest_profiles = get_latest_profiles(
        profiles, ("is_open", "hireable", *profile_cols)
    )
    return contributors.join(
        latest_profiles.filter("is_open AND hireable"), "username"
    ).select("username", *profile_cols, "total_score", "fresh_score", "last_seen")


def candidate_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sourcing list of hireable recent contributors with recency-weighted scores."""
    data = Dataset(spark, data_dir)
    return find_hireable_contributors(
        data.scored(), data.table("user_profiles"), data.months.latest(12)
    )


def people_by_city(
    scored_events: DataFrame, profiles: DataFrame, places: DataFrame, tiers: TierLadder
) -> DataFrame:
    """Aggregate people and scores by city, using the latest location up to its first comma."""
    user_totals = (
        scored_events.filter(by_person())
        .groupBy("username")
        .agg(
            F.sum("event_score").alias("total_score"),
            F.bool_or(tier_name("tier_rank", tiers) == ELITE_TIER).alias("is_elite"),
        )
    )
    location_key = F.lower(F.trim(F.substring_index("location_text", ",", 1)))
    return (
        user_totals.join(
            get_latest_profiles(profiles, ["location_text"]), "username", "left"
        )
        # Pre-aggregate by location key so that large cities do not skew the join.
        .groupBy(location_key.alias("spelling"))
        .agg(
            F.count("*").alias("people_count"),
            F.count_if("is_elite").alias("elite_count"),
            F.sum("total_score").alias("total_score"),
        )
        .join(places, "spelling", "left")
        .fillna(UNKNOWN_PLACE, ["country", "city"])
        .groupBy("country", "city", "latitude", "longitude")
        .agg(*sum_columns("people_count", "elite_count", "total_score"))
    )


def talent_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and scores of AI-engaged people per city, with coordinates for mapping."""
    data = Dataset(spark, data_dir)
    profiles = data.table("user_profiles")
    places = data.table("places")
    return people_by_city(data.scored(), profiles, places, data.rules.ladder)


def engagement_by_employer(scored_events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate yearly engagement by the employer on each person's profile as of event time."""
    employer = F.coalesce(_normalised_employer(), F.lit(UNKNOWN_EMPLOYER))
    employer_history = profiles.groupBy(
        F.col("login").alias("username"), F.col("fetched_at").alias("at")
    ).agg(F.max_by(employer, "fetch_id").alias("employer"))
    events = scored_events.filter(
        by_person() & F.col("created_at").isNotNull()
    ).selectExpr(
        "username", "created_at AS at", "1 AS event_count", "event_score AS total_score"
    )
    measures = ("event_count", "total_score")
    return (
        totals_as_of(events, employer_history, "username", "employer", measures)
        .fillna(UNKNOWN_EMPLOYER, ["employer"])
        .groupBy("employer", F.year("day").alias("year"))
        .agg(
            F.count_distinct("username").alias("people_count"), *sum_columns(*measures)
        )
    )


def employer_talent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly AI engagement, attributed to each person's employer at event time."""
    data = Dataset(spark, data_dir)
    return engagement_by_employer(data.scored(), data.table("user_profiles"))


def find_job_changes(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count AI-engaged people whose profile changed from one employer to another.

    A change is assigned to the year of the first snapshot that shows it. Snapshots without a
    company are ignored. ``total_score`` is the lifetime score of the people who changed employer,
    summed from the scored ``events``.
    """
    df = profiles.withColumn("employer", _normalised_employer())
    jobs = materialize(
        build_validity_periods(df, "login", "employer", "fetched_at", "fetch_id")
    )
    previous_jobs = jobs.selectExpr(
        "login", "version + 1 AS version", "employer AS from_employer"
    )
    user_totals = materialize(
        events.filter(by_person())
        .groupBy(F.col("username").alias("login"))
        .agg(*score_totals())
    )
    return (
        jobs.join(previous_jobs, ["login", "version"])
        .selectExpr(
            "login",
            "year(valid_from) AS year",
            "from_employer",
            "employer AS to_employer",
        )
        .distinct()
        .join(user_totals, "login")
        .groupBy("year", "from_employer", "to_employer")
        .agg(F.count("*").alias("people_count"), *sum_columns("total_score"))
    )


def employer_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly flows of AI talent between employers."""
    data = Dataset(spark, data_dir)
    return find_job_changes(data.scored(), data.table("user_profiles"))


def _normalised_employer() -> Column:
    """Lowercase and trim ``company`` and strip a leading @, returning null if blank."""
    return F.nullif(F.regexp_replace(F.trim(F.lower("company")), "^@", ""), F.lit(""))
