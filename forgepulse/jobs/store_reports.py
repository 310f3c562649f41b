"""Publish the recurring reports from the scored store, so that the archive is scored only once."""

from pyspark.sql import DataFrame

from forgepulse.operators.monthly import monthly_leaders, total_by_user_month
from forgepulse.operators.topics import total_by_topic_month
from forgepulse.operators.users import total_by_user
from forgepulse.rules import Vocabulary
from forgepulse.sources.tables import PartitionedTable


def publish_reports(
    store: PartitionedTable, vocabulary: Vocabulary, output: str
) -> dict[str, DataFrame]:
    """Write the tables ``user``, ``user_month``, ``leaderboard`` and ``topic_month`` to ``output``.

    Returns the tables read back from storage, keyed by name. A rerun overwrites them without
    retaining earlier versions, so accounts purged from the store are also removed from their files.
    """
    if not store.exists():
        raise FileNotFoundError(f"there is no store to report on at {store.path}")
    reports = {}

    def publish(name: str, df: DataFrame) -> None:
        df.write.parquet(f"{output}/{name}", mode="overwrite")
        reports[name] = store.spark.read.schema(df.schema).parquet(f"{output}/{name}")

    scored = store.read()
    publish("user", total_by_user(scored))
    publish("user_month", total_by_user_month(scored))
    publish("leaderboard", monthly_leaders(reports["user_month"], more=["event_count"]))
    publish("topic_month", total_by_topic_month(scored, vocabulary))
    return reports
