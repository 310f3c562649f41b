"""Export scored events as CSV and Parquet for loading into spreadsheets and databases."""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from forgepulse.months import MonthRange
from forgepulse.sources.files import Location
from forgepulse.sources.schemas import SCORED_EVENT

# Keep each file within the row limit of a spreadsheet.
_ROWS_PER_FILE = 1_000_000
_MANIFEST = "_manifest.json"
# RFC 4180 quoting, no trimming. Nulls are written as empty fields and empty strings as "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Manifest:
    """Export metadata, written after all data files to mark the export as complete."""

    export_id: str
    rows: int


class Export:
    """An export to both ``<folder>/csv/<prefix>_<first>_<last>`` and ``<folder>/parquet/...``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        months: MonthRange,
        prefix: str = "scored_events",
    ) -> None:
        self.spark = spark
        self.csv_path = f"{folder}/csv/{prefix}_{months.first}_{months.last}"
        self.parquet_path = f"{folder}/parquet/{prefix}_{months.first}_{months.last}"

    def write(self, sorted_df: DataFrame) -> Manifest:
        """Overwrite the export. Files read in name order preserve the order of ``sorted_df``.

        The rows are computed once and written to Parquet, which is then converted to CSV.
        """
        observation = Observation()
        observed_df = sorted_df.observe(observation, F.count("*").alias("rows"))
        writer = observed_df.write.option("maxRecordsPerFile", _ROWS_PER_FILE)
        writer.parquet(self.parquet_path, mode="overwrite")
        manifest = Manifest(uuid.uuid4().hex, observation.get["rows"])
        if manifest.rows:
            self._copy_to_csv()
        else:
            self.read_parquet().write.options(**_CSV_OPTIONS).csv(
                self.csv_path, mode="overwrite"
            )
        self._manifest_file().create_text(json.dumps(vars(manifest)))
        return manifest

    def manifest(self) -> Manifest:
        if not self._manifest_file().exists():
            raise FileNotFoundError(
                f"there is no finished export at {self.parquet_path}"
            )
        return Manifest(**json.loads(self._manifest_file().read_text()))

    def read_csv(self) -> DataFrame:
        # Spark reads an empty field as ``nullValue``, and any string equal to that as null. A
        # unique sentinel keeps "" distinct from null.
        reader = self.spark.read.options(
            **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
        )
        return reader.schema(SCORED_EVENT).csv(self.csv_path, mode="FAILFAST")

    def read_parquet(self) -> DataFrame:
        return self.spark.read.schema(SCORED_EVENT).parquet(self.parquet_path)

    def _copy_to_csv(self) -> None:
        """Convert to CSV, naming files by source block because tasks read blocks in any order."""
        stem = F.substring_index("_metadata.file_name", ".", 1)
        block_offset = F.lpad(
            F.col("_metadata.file_block_start").cast("string"), 15, "0"
        )
        block_id = F.concat_ws("-", stem, block_offset)
        df = self.read_parquet().select(
            "*", block_id.alias("block"), "_metadata.row_index"
        )
        writer = df.sortWithinPartitions("block", "row_index").drop("row_index").write
        writer = writer.options(
            **_CSV_OPTIONS, partitionOverwriteMode="static", maxRecordsPerFile=0
        )
        writer.partitionBy("block").csv(self.csv_path, mode="overwrite")
        csv_dir = Location(self.spark, self.csv_path)
        for name in csv_dir.names():
            if name.startswith("block="):
                partition_dir = csv_dir.child(name)
                [file_name] = partition_dir.data_files()
                partition_dir.child(file_name).move_to(
                    csv_dir.child(f"{name.removeprefix('block=')}.csv")
                )
                partition_dir.discard()

    def _manifest_file(self) -> Location:
        return Location(self.spark, f"{self.parquet_path}/{_MANIFEST}")
