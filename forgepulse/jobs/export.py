"""Export scored events to files."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.dataset import Dataset
from forgepulse.months import STUDY_PERIOD, MonthRange
from forgepulse.operators.scoring import sort_by_time, score_archive
from forgepulse.plans.lineage import scratch_folder
from forgepulse.rules import ScoringRules
from forgepulse.sources.exports import Export


def export_archive(
    archive: DataFrame,
    rules: ScoringRules,
    output_dir: str,
    months: MonthRange = STUDY_PERIOD,
) -> Export:
    """Score and export ``months`` in time order, overwriting any export of the same range."""
    export = Export(archive.sparkSession, output_dir, months)
    export.write(sort_by_time(score_archive(archive, rules, months)))
    return export


def export_scored_events(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the scored events as CSV and Parquet and read back the CSV output.

    Files are written to ``output``, which defaults to a scratch directory.
    """
    dataset = Dataset(spark, data_dir)
    output_dir = output or scratch_folder(spark, "export")
    return export_archive(
        dataset.archive(), dataset.rules, output_dir, dataset.months
    ).read_csv()
