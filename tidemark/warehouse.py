"""Keyed tables in a database of the Spark catalogue.

Parquet tables have no keys and no MERGE, so a merge joins a batch with the stored rows and writes the outcome.
Partitioned tables overwrite only the partitions that a batch touches. Spark stages the new files and swaps the
partitions in when the job has succeeded, so a merge may read what it replaces.

Other tables are rewritten whole, by way of a staging table: a query over the table itself fills it, and
its rows then overwrite the table. If a job fails before that, the table is as it was. If the last copy fails, the
staging table stays and holds all rows. One job at a time may write a table.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.merge import insert_ignore, latest_per_key, upsert, upsert_if_newer
from tidemark.schemas import TABLES, TableSpec
from tidemark.session import new_folder

log = logging.getLogger(__name__)


def _partition_key(columns: Sequence[str]):
    """One text value per partition: the partition values joined by a separator that
    does not occur in them, with a marker for NULL."""
    return F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in columns])


class Warehouse:
    """The keyed tables of one database. The database is created if it does not exist, below ``folder`` if given."""

    def __init__(self, spark: SparkSession, database: str, folder: str | None = None):
        self.spark = spark
        self.database = database
        place = f" LOCATION '{folder}'" if folder else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{place}")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> Warehouse:
        """A new, empty database whose files lie below the cluster's shared folder."""
        folder = new_folder(spark, label)
        return cls(spark, folder.rsplit("/", 1)[-1].replace("-", "_"), folder)

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    # --- reading ---------------------------------------------------------------

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def scan(self, spec: TableSpec | str) -> DataFrame:
        """All stored columns, hidden ones included; an absent table reads as empty."""
        spec = TABLES[spec] if isinstance(spec, str) else spec
        if not self.exists(spec.name):
            return self.spark.createDataFrame([], spec.stored_schema)
        # Streams and other sessions write too; this session may remember files that are gone.
        self.spark.catalog.refreshTable(self.name(spec.name))
        return self.spark.table(self.name(spec.name)).select(*spec.stored_schema.fieldNames())

    def read(self, spec: TableSpec | str) -> DataFrame:
        """The table with its public columns."""
        spec = TABLES[spec] if isinstance(spec, str) else spec
        return self.scan(spec).select(*spec.columns)

    # --- writing ---------------------------------------------------------------

    def ensure(self, spec: TableSpec) -> None:
        """Create the table, empty, unless it exists."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.stored_schema)
        parts = f"PARTITIONED BY ({', '.join(spec.partition_by)})" if spec.partition_by else ""
        # zstd files are smaller than the default's at similar speed.
        options = "OPTIONS (compression 'zstd', partitionOverwriteMode 'dynamic')"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(spec.name)} ({columns}) USING parquet {options} {parts}")

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Store a report of a job as a table of its own, log its size and name, and return it."""
        table = self.name(f"{name}_{uuid.uuid4().hex[:12]}")
        rows.write.saveAsTable(table)
        stored = self.spark.table(table)
        log.info("%s: %d rows in %s", name, stored.count(), table)
        return stored

    def _laid_out(self, spec: TableSpec, rows: DataFrame, version: Sequence[str] = ()) -> DataFrame:
        """Rows grouped and sorted for writing; with ``version``, only the one of the greatest version per key.

        Ranges of (partition, sort or key) columns give each task a few neighbouring partitions, so few files each,
        split a hot partition over several tasks, and cluster each file by the sort key for row-group skipping.
        """
        layout = [*spec.partition_by, *(spec.sort_by or (spec.keys if spec.partition_by else ()))]
        layout = list(dict.fromkeys(layout))
        if not layout:
            return rows
        if spec.spread_partitions:
            # Many small partitions: the cost is that of opening files, so adaptive execution must not join the tasks.
            tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            rows = rows.repartitionByRange(tasks, *layout)
        else:
            rows = rows.repartitionByRange(*layout)
        if version:
            # The layout follows from the key, so the ranges hold all rows of a key: no other shuffle or sort is needed.
            rows = latest_per_key(rows, list(dict.fromkeys([*layout, *spec.keys])), version)
        return rows.sortWithinPartitions(*layout)

    def _insert(self, spec: TableSpec, rows: DataFrame, overwrite: bool) -> None:
        table = self.name(spec.name)
        rows.select(*self.spark.table(table).columns).write.insertInto(table, overwrite=overwrite)

    def replace(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Make an unpartitioned table hold exactly ``rows``, which may be a query over the table itself."""
        if spec.partition_by and self.exists(spec.name):
            raise ValueError(f"{spec.name} is partitioned: merge into it instead")
        rows = self._laid_out(spec, spec.conform(rows))
        if not self.exists(spec.name):
            self.ensure(spec)
            self._insert(spec, rows, overwrite=False)
            return self.read(spec)
        staging = self.name(f"{spec.name}_staging_{uuid.uuid4().hex[:12]}")
        rows.write.saveAsTable(staging)
        try:
            self._insert(spec, self.spark.table(staging), overwrite=True)
        except Exception as error:
            error.add_note(f"The new rows of {self.name(spec.name)} are complete in {staging}.")
            raise
        self.spark.sql(f"DROP TABLE {staging}")
        return self.read(spec)

    def _touched(self, spec: TableSpec, batch: DataFrame) -> DataFrame:
        """The stored rows in the partitions that ``batch`` touches.

        They are matched by one IN test on a key built from the partition columns only, so Spark prunes the
        partition listing with it and the filter stays a hash-set lookup however many partitions a batch touches.
        """
        key = _partition_key(spec.partition_by)
        values = [r[0] for r in batch.select(key.alias("_part")).distinct().collect()]
        return self.scan(spec).filter(key.isin(values) if values else F.lit(False))

    def merge(
        self,
        spec: TableSpec,
        batch: DataFrame,
        *,
        how: str = "upsert",
        version: str | Sequence[str] | None = None,
    ) -> DataFrame:
        """Merge a batch into the table by its key and return the table.

        ``how``: ``upsert`` (batch rows replace stored ones; with ``version``, only when
        newer) or ``insert_ignore`` (stored rows win). Only touched partitions are
        rewritten.
        """
        batch = spec.conform(batch)
        partitioned = self.exists(spec.name) and bool(spec.partition_by)
        versions = [version] if isinstance(version, str) else list(version or ())
        if how == "upsert" and versions and spec.partition_by:
            rows = self._touched(spec, batch).unionByName(batch) if partitioned else batch
            self.ensure(spec)
            self._insert(spec, self._laid_out(spec, rows, versions), overwrite=partitioned)
            return self.read(spec)
        stored = self._touched(spec, batch) if partitioned else self.scan(spec)
        keys: Sequence[str] = spec.keys
        if how == "upsert" and version is not None:
            merged = upsert_if_newer(stored, batch, keys, version)
        elif how == "upsert":
            merged = upsert(stored, batch, keys)
        elif how == "insert_ignore":
            merged = insert_ignore(stored, batch, keys)
        else:
            raise ValueError(f"unknown merge {how!r}")
        if not partitioned:
            return self.replace(spec, merged)
        self._insert(spec, self._laid_out(spec, merged), overwrite=True)
        return self.read(spec)

    def append(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Add rows without looking at keys (the caller has checked them)."""
        self.ensure(spec)
        self._insert(spec, self._laid_out(spec, spec.conform(rows)), overwrite=False)
        return self.read(spec)

    def empty(self, spec: TableSpec) -> DataFrame:
        """Leave the table without rows."""
        return self.replace(spec, self.spark.createDataFrame([], spec.stored_schema))
