"""Actor and event type predicates for flattened events.

A *user* is any non-null username. A *person* is a user whose username lacks the bot suffix.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BOT_SUFFIX = "[bot]"

PUSH = "PushEvent"
PULL_REQUEST = "PullRequestEvent"
REVIEW = "PullRequestReviewEvent"
RELEASE = "ReleaseEvent"
ISSUE = "IssuesEvent"
ISSUE_COMMENT = "IssueCommentEvent"
FORK = "ForkEvent"
STAR = "WatchEvent"

CODE_CONTRIBUTION_TYPES = (PUSH, PULL_REQUEST, REVIEW)
EVENT_TYPE_GROUPS = {
    "push": (PUSH,),
    "pull": (PULL_REQUEST, REVIEW),
    "talk": (ISSUE, ISSUE_COMMENT),
    "follow": (STAR, FORK),
}


def has_username() -> Column:
    """Return whether the username is non-null."""
    return F.col("username").isNotNull()


def is_bot() -> Column:
    """Return whether the username ends with the bot suffix."""
    return F.col("username").endswith(BOT_SUFFIX)


def by_person() -> Column:
    """Return whether the username is non-null and has no bot suffix."""
    return has_username() & ~is_bot()


def has_event_type(*event_types: str) -> Column:
    """Return whether the event type exactly matches one of ``event_types``."""
    return F.col("event_type").isin(*event_types)


def is_code_contribution() -> Column:
    """Return whether the event is a push, a pull request or a review."""
    return has_event_type(*CODE_CONTRIBUTION_TYPES)


def repo_owner(repo_col: str = "repo_name") -> Column:
    """Return the lowercased repository name before the first slash, or in full if it has none."""
    return F.substring_index(F.lower(repo_col), "/", 1)
