"""Parquet-backed tables that batch and streaming jobs write to repeatedly.

Each class implements one strategy for making retried or interrupted writes safe using Spark's
built-in writer. A table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from itertools import accumulate, count
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.literals import constant_map, create_empty_df
from forgepulse.plans.ranking import top_per_group
from forgepulse.sources.files import Location
from forgepulse.sources.ledger import Ledger

_STAGING_PATH = "_redo/rows"
# Cleaned up with the staging directory; the underscore hides these files from reads of staged rows.
_RETAINED_PATH = f"{_STAGING_PATH}/_kept"
_MOST_LAYERS = 8


class _Table:
    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self._empty = create_empty_df(spark, schema)

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.select(self._empty.columns)

    def _read_folder(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{name}")

    def _overwrite_partitions(
        self, rows: DataFrame, partition_by: Sequence[str]
    ) -> None:
        writer = rows.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=list(partition_by))


class PartitionedTable(_Table):
    """A table partitioned by a string ``column``, such as a month.

    Non-idempotent changes are staged inside the table directory and tracked in a write-ahead log.
    Every write begins by recovering any interrupted change, regardless of which job started it.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, column: str = "shard"
    ) -> None:
        super().__init__(spark, path, schema)
        self.column = column
        self._changes = Ledger(spark, f"{path}/_rewrites")

    def partitions(self) -> list[str]:
        """Return the partition values that have a directory, in ascending order."""
        prefix = f"{self.column}="
        names = Location(self.spark, self.path).names()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def file_sizes(self) -> dict[str, list[int]]:
        """Return the size in bytes of each data file, grouped by partition."""
        folders = {
            value: self._location(f"{self.column}={value}")
            for value in self.partitions()
        }
        return {
            value: list(folder.data_files().values())
            for value, folder in folders.items()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions.

        A rewrite that was interrupted while overwriting partitions is read as if it had completed.
        """
        if not self.exists():
            return self._empty
        df = self._conformed(self.spark.read.schema(self.schema).parquet(self.path))
        if (change := self._changes.last()).get("step") == "swap":
            unaffected = df.filter(~F.col(self.column).isin(change["partitions"]))
            df = unaffected.unionByName(self._read_folder(_STAGING_PATH))
        if (
            change.get("step") in ("swap", "clear")
            and self._location(_RETAINED_PATH).exists()
        ):
            df = df.unionByName(self._read_folder(_RETAINED_PATH))
        return (
            df
            if partitions is None
            else df.filter(F.col(self.column).isin(*partitions))
        )

    def replace(self, rows: DataFrame, partitions: Collection[str] = ()) -> int:
        """Overwrite the partitions in ``rows`` and truncate any others listed in ``partitions``.

        All remaining partitions are untouched. ``rows`` must not be read from this table; use
        :meth:`rewrite` for that. Returns the number of rows written.
        """
        self.recover()
        return self._swap(rows, partitions)

    def rewrite(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        validate: Callable[[DataFrame], None] | None = None,
        file_counts: Mapping[str, int] | None = None,
        kept: DataFrame | None = None,
    ) -> None:
        """Overwrite partitions like :meth:`replace`, with ``rows`` derived from those partitions.

        An interrupted overwrite would lose the input, so the rows are staged first. If ``validate``
        raises on the staged copy, the table is unchanged. ``file_counts`` optionally sets the
        number of output files per partition. Call :meth:`recover` before reading the rows.

        ``kept`` holds additional rows to retain in the partitions that ``rows`` overwrites. They
        are staged as final files and moved in afterwards, so they are written only once.
        ``validate`` and ``file_counts`` do not apply to them.
        """
        if "step" in self._changes.last():
            raise RuntimeError(
                "a stopped change must be recovered before rows are read to rewrite"
            )
        self._stage(self._conformed(rows), validate)
        if kept is not None:
            rebalanced = self._conformed(kept).hint("rebalance", self.column)
            rebalanced.write.parquet(
                self._location(_RETAINED_PATH).path, partitionBy=self.column
            )
        self._changes.append(
            step="swap", partitions=sorted(partitions), files=file_counts
        )
        self._settle(own_copy=True)

    def append(self, rows: DataFrame, **details: Any) -> None:
        """Append ``rows`` as new files. If interrupted, recovery applies all or none of them."""
        self.recover()
        self._stage(
            self._conformed(rows).hint("rebalance", self.column),
            partition_by=self.column,
        )
        row_counts = dict(
            self._read_folder(_STAGING_PATH).groupBy(self.column).count().collect()
        )
        self._changes.append(step="add", rows=row_counts, details=details)
        self._settle(own_copy=True)

    def appends(self) -> list[dict[str, Any]]:
        """Return committed appends in order, with ``details`` and per-partition ``rows`` counts."""
        return [
            change for change in self._changes.records() if change.get("step") == "add"
        ]

    def recover(self) -> None:
        """Complete a change that was interrupted after staging, and clean up any staged data."""
        if "step" in self._changes.last():
            self._settle(own_copy=False)

    def _location(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def _stage(
        self,
        rows: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        partition_by: str | None = None,
    ) -> None:
        # Log before writing, so that recovery also detects partially staged data.
        self._changes.append(step="stage")
        writer = rows.write.option("partitionOverwriteMode", "static")
        writer.parquet(self._location(_STAGING_PATH).path, "overwrite", partition_by)
        if validate:
            try:
                validate(self._read_folder(_STAGING_PATH))
            except Exception:
                self._settle(own_copy=True)
                raise

    def _settle(self, own_copy: bool) -> None:
        change = self._changes.last()
        staging_dir = self._location(_STAGING_PATH)
        if change["step"] == "swap":
            self._swap(
                self._read_folder(_STAGING_PATH), change["partitions"], change["files"]
            )
            # Log before moving retained files, since a retried swap would overwrite them.
            self._changes.append(step="clear")
        if change["step"] in ("swap", "clear"):
            self._move_in(self._location(_RETAINED_PATH))
        elif change["step"] == "add":
            self._move_in(staging_dir)
        if own_copy:
            staging_dir.discard()
        else:
            self._make_empty(staging_dir)
        self._changes.append()

    def _move_in(self, staging_dir: Location) -> None:
        """Move the data files remaining in ``staging_dir`` into the matching table partitions."""
        for folder in (
            name for name in staging_dir.names() if name.startswith(f"{self.column}=")
        ):
            for file in (
                f"{folder}/{name}" for name in staging_dir.child(folder).data_files()
            ):
                staging_dir.child(file).move_to(self._location(file))

    def _swap(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        file_counts: Mapping[str, int] | None = None,
    ) -> int:
        rows = self._conformed(rows)
        # Rebalancing coalesces a small partition into one file and splits a large one into many.
        rebalanced = (
            self._dealt_to(file_counts, rows)
            if file_counts
            else rows.hint("rebalance", self.column)
        )
        observation = Observation()
        metric_exprs = F.count("*").alias("rows"), F.collect_set(self.column).alias(
            "partitions"
        )
        self._overwrite_partitions(
            rebalanced.observe(observation, *metric_exprs), [self.column]
        )
        metrics = observation.get
        if empty_partitions := set(partitions) - set(metrics["partitions"]):
            for value in empty_partitions.intersection(self.partitions()):
                self._make_empty(self._location(f"{self.column}={value}"))
        return metrics["rows"]

    def _dealt_to(self, file_counts: Mapping[str, int], staged: DataFrame) -> DataFrame:
        """Repartition to one task per file. Staged order is fixed, so retries are deterministic."""
        offsets = dict(zip(file_counts, accumulate(file_counts.values(), initial=0)))
        partition_col = F.col(self.column)
        offset, num_files = (
            constant_map(mapping, "string", "int")[partition_col]
            for mapping in (offsets, file_counts)
        )
        file_id = offset + F.pmod(F.hash(F.monotonically_increasing_id()), num_files)
        repartitioned = staged.withColumn("_file", file_id).repartitionById(
            sum(file_counts.values()), "_file"
        )
        return repartitioned.drop("_file")

    def _make_empty(self, folder: Location) -> None:
        self._empty.drop(self.column).write.parquet(folder.path, mode="overwrite")


class VersionedTable(_Table):
    """A table published as atomic snapshots: readers see the old version until a new one commits.

    Superseded versions are retained for in-flight readers; the owner must expire them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path, schema)
        self._versions = Ledger(spark, f"{path}/_versions")

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if none has been published."""
        current = self._versions.last()
        return self._read_folder(current["folder"]) if current else self._empty

    def details(self) -> dict[str, Any]:
        """Return the metadata committed with the current version."""
        return self._versions.last().get("details", {})

    def publish(
        self,
        rows: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        **details: Any,
    ) -> None:
        """Commit ``rows`` and ``details`` as a version, unless ``validate`` raises on the files."""
        folder = f"version-{uuid.uuid4().hex}"
        try:
            self._conformed(rows).write.parquet(f"{self.path}/{folder}")
            if validate:
                validate(self._read_folder(folder))
        except Exception:
            Location(self.spark, f"{self.path}/{folder}").discard()
            raise
        self._versions.append(folder=folder, details=details)


class BatchTable(_Table):
    """A table partitioned by batch ID, so that replaying a batch overwrites its earlier files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema)
        self._partition_by = partition_by

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        if not self.exists():
            return self._empty
        df = self.spark.read.schema(f"{self.schema}, batch bigint").parquet(self.path)
        return self._conformed(df)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as batch ``batch_id``. A replay must contain the same rows."""
        rebalanced = self._conformed(rows).hint("rebalance", *self._partition_by)
        batch_df = rebalanced.withColumn("batch", F.lit(batch_id))
        self._overwrite_partitions(batch_df, [*self._partition_by, "batch"])


class KeyedTable(_Table):
    """A merge-on-read table with one row per key; write cost scales with the size of the change.

    Each upsert writes a delta layer, and reads take the latest row for each key. When there are
    too many layers, the small ones are compacted; a larger layer is included only once they total
    half its size. Write amplification is therefore logarithmic. The directories of compacted
    layers are reused, so read the table again after every change.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema)
        self._keys = list(keys)
        self._states = Ledger(spark, f"{path}/_layers")

    def details(self) -> dict[str, Any]:
        """Return the metadata committed with the latest upsert."""
        return self._states.last().get("details", {})

    def read(self) -> DataFrame:
        return self._current(self._stacked(self._layers()))

    def matching(
        self, lookup_keys: DataFrame, predicate: Column | None = None
    ) -> DataFrame:
        """Return the rows matching ``lookup_keys``, whose columns are a subset of the key columns.

        Other rows are dropped before the layers are merged. ``predicate`` is pushed down to the
        scan, so if it holds for a row it must hold for all later versions of that row.
        """
        versions = self._stacked(self._layers()).filter(
            F.lit(True) if predicate is None else predicate
        )
        return self._current(
            versions.join(lookup_keys, lookup_keys.columns, "left_semi")
        )

    def upsert(
        self, rows: DataFrame, deleted: Column | None = None, **details: Any
    ) -> None:
        """Atomically upsert ``rows``, deleting the keys for which ``deleted`` is true."""
        changes = rows.withColumn(
            "_deleted", F.lit(False) if deleted is None else deleted
        )
        layers = self._layers()
        if (layer := self._write_layer(changes))["rows"]:
            layers.append(layer)
        self._states.append(layers=layers, details=details)
        if len(layers) > _MOST_LAYERS:
            self._states.append(layers=self._compacted(layers), details=details)

    def _layers(self) -> list[dict[str, Any]]:
        return self._states.last().get("layers", [])

    def _stacked(self, layers: list[dict[str, Any]]) -> DataFrame:
        schema = f"{self.schema}, _deleted boolean"
        reader = self.spark.read.schema(schema)
        layer_dfs = (
            reader.parquet(f"{self.path}/{layer['folder']}").withColumn(
                "_layer", F.lit(index)
            )
            for index, layer in enumerate(layers)
        )
        return reduce(
            DataFrame.union,
            layer_dfs,
            create_empty_df(self.spark, f"{schema}, _layer int"),
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        return top_per_group(versions, self._keys, [F.desc("_layer")], 1)

    def _current(self, versions: DataFrame) -> DataFrame:
        return self._conformed(self._newest(versions).filter("NOT _deleted"))

    def _compacted(self, layers: list[dict[str, Any]]) -> list[dict[str, Any]]:
        sizes = [layer["rows"] for layer in layers]
        start = len(layers) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        merged = self._newest(self._stacked(layers[start:]))
        # Tombstones are needed only while an older layer remains.
        compacted = merged if start else merged.filter("NOT _deleted")
        return [*layers[:start], self._write_layer(compacted)]

    def _write_layer(self, rows: DataFrame) -> dict[str, Any]:
        in_use = {layer["folder"] for layer in self._layers()}
        folder = next(
            name for name in map("layer-{}".format, count()) if name not in in_use
        )
        observation = Observation()
        rebalanced = rows.select(*self._empty.columns, "_deleted").hint("rebalance")
        observed = rebalanced.observe(observation, F.count("*").alias("rows"))
        observed.write.parquet(f"{self.path}/{folder}", mode="overwrite")
        return {"folder": folder, **observation.get}
