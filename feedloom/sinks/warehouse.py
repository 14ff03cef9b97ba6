"""Date-partitioned Parquet tables in the Spark catalog, the targets of every load.

A ``Warehouse`` maps a dataset (``schema``) and table name to a catalog table
``<label>_<schema>.<table>`` stored below ``root``. The label keeps separate runs apart
in one session; listings report the dataset name without it.

Appending follows a safe sequence: ``CREATE TABLE IF NOT EXISTS ... LOCATION``, then
``insertInto`` with columns selected in the table's order. (``saveAsTable`` in append
mode on a table the catalog does not know would replace the files at its location.)
Each table records its grain in ``TBLPROPERTIES`` and refuses loads of the other grain.

A table's files can be replaced as a whole: a log below ``root`` names the folder that holds
its current version, and ``switch`` moves readers to a new one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.dates import DAY, MONTH
from feedloom.session import new_label
from feedloom.sources.tables import read_if_any

GRAIN_PROPERTY = "feedloom.grain"
CLUSTER_PROPERTY = "feedloom.cluster_by"
VERSION_PROPERTY = "feedloom.version"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class GrainConflict(ValueError):
    """A load's grain differs from the grain its target table was created with."""


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _db_part(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9_]", "_", name)


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    label: str
    catalog_name: str = "spark_catalog"
    _versions: dict[str, tuple[int, str]] = field(default_factory=dict, repr=False)
    #: folders whose first file was written through this object; no others are ever deleted
    _made: set[str] = field(default_factory=set, repr=False)

    def database(self, schema: str) -> str:
        return f"{self.label}_{_db_part(schema)}".lower()

    def qualified(self, schema: str, table: str) -> str:
        return f"{_ident(self.database(schema))}.{_ident(table)}"

    @staticmethod
    def folder(schema: str, table: str) -> str:
        return f"{_db_part(schema)}/{_db_part(table)}"

    def location(self, schema: str, table: str) -> str:
        """The folder of a table's current version."""
        return f"{self.root}/{self._version(schema, table)[1]}"

    def exists(self, schema: str, table: str) -> bool:
        """Whether the catalog knows the table in its current version."""
        return (self.spark.catalog.tableExists(self.qualified(schema, table))
                and int(self._properties(schema, table).get(VERSION_PROPERTY, 0)) == self._version(schema, table)[0])

    def _properties(self, schema: str, table: str) -> dict[str, str]:
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(schema, table)}").collect()}

    # ---- versions -----------------------------------------------------------------------
    def _version_log(self, schema: str, table: str) -> str:
        return f"{self.root}/_versions/{self.folder(schema, table)}"

    def _version(self, schema: str, table: str) -> tuple[int, str]:
        """The number of the table's current version, 0 until it is first switched, and its folder."""
        key = self.folder(schema, table)
        if key not in self._versions:
            log = read_if_any(self.spark, self._version_log(schema, table), "version int, folder string")
            last = log.agg(F.max(F.struct("version", "folder"))).first()[0]
            self._versions[key] = tuple(last) if last else (0, key)
        return self._versions[key]

    def replace(self, df: DataFrame, schema: str, table: str, grain: str, partition_col: str = "partition",
                cluster_by: tuple[str, ...] = ()) -> None:
        """Write ``df`` as it is dealt out and sorted to a new version of the table, then switch to it."""
        folder = f"{self.folder(schema, table)}.{new_label('v')}"
        df.write.partitionBy(partition_col).parquet(f"{self.root}/{folder}")
        self._made.add(f"{self.root}/{folder}")
        self.switch(schema, table, folder, grain, partition_col, cluster_by)

    def switch(self, schema: str, table: str, folder: str, grain: str, partition_col: str = "partition",
               cluster_by: tuple[str, ...] = ()) -> None:
        """Make a completely written folder the table's current version. The log's new file does it
        at once: before it readers see the old version, after it the new one. The old version's
        files are then deleted if this object made them; readers still at work on them fail."""
        old, version = self.location(schema, table), self._version(schema, table)[0] + 1
        entry = self.spark.range(1).select(F.lit(version).alias("version"), F.lit(folder).alias("folder"))
        entry.coalesce(1).write.mode("append").parquet(self._version_log(schema, table))
        self._versions[self.folder(schema, table)] = version, folder
        self.reopen(schema, table, grain, partition_col, cluster_by)
        if old in self._made:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._made.remove(old)

    # ---- creation and properties ------------------------------------------------------
    def create(self, schema: str, table: str, columns: list[tuple[str, str]], grain: str,
               partition_col: str = "partition", cluster_by: tuple[str, ...] = ()) -> None:
        """Create the table if missing: ``columns`` plus a DATE partition column."""
        if grain not in (DAY, MONTH):
            raise ValueError(f"unknown grain {grain!r}")
        db = self.database(schema)
        if self.spark.catalog.tableExists(self.qualified(schema, table)) and not self.exists(schema, table):
            self.spark.sql(f"DROP TABLE {self.qualified(schema, table)}")  # the entry of an old version; files stay
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(db)} LOCATION '{self.root}/_db/{db}'")
        cols = ", ".join(f"{_ident(n)} {t}" for n, t in columns)
        props = (f"'{GRAIN_PROPERTY}' = '{grain}', '{CLUSTER_PROPERTY}' = '{','.join(cluster_by)}', "
                 f"'{VERSION_PROPERTY}' = '{self._version(schema, table)[0]}'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(schema, table)} "
            f"({cols}, {_ident(partition_col)} DATE) USING parquet "
            f"PARTITIONED BY ({_ident(partition_col)}) "
            f"LOCATION '{self.location(schema, table)}' TBLPROPERTIES ({props})"
        )

    def reopen(self, schema: str, table: str, grain: str, partition_col: str = "partition",
               cluster_by: tuple[str, ...] = ()) -> bool:
        """Register a table whose files are known only to another session's catalog, with
        all their columns and partitions. False when its location holds no data."""
        try:
            stored = self.spark.read.option("mergeSchema", True).parquet(self.location(schema, table))
        except AnalysisException as exc:
            if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return False
            raise
        columns = [(f.name, f.dataType.simpleString()) for f in stored.schema.fields if f.name != partition_col]
        self.create(schema, table, columns, grain, partition_col, cluster_by)
        self.spark.sql(f"MSCK REPAIR TABLE {self.qualified(schema, table)}")
        return True

    def grain(self, schema: str, table: str) -> str | None:
        if not self.exists(schema, table):
            return None
        return self._properties(schema, table).get(GRAIN_PROPERTY)

    def columns(self, schema: str, table: str) -> list[str]:
        return self.spark.table(self.qualified(schema, table)).columns

    def add_columns(self, schema: str, table: str, columns: list[tuple[str, str]]) -> None:
        have = {c.lower() for c in self.columns(schema, table)}
        new = [(n, t) for n, t in columns if n.lower() not in have]
        if new:
            cols = ", ".join(f"{_ident(n)} {t}" for n, t in new)
            self.spark.sql(f"ALTER TABLE {self.qualified(schema, table)} ADD COLUMNS ({cols})")

    # ---- writing ------------------------------------------------------------------------
    def append(self, df: DataFrame, schema: str, table: str, grain: str,
               partition_col: str = "partition", cluster_by: tuple[str, ...] = ()) -> None:
        """Append ``df`` (which carries ``partition_col``) to the table.

        Creates the table on first use, taking over files already at its location; adds
        columns the table lacks; refuses a grain mismatch. Rows are rebalanced on the partition key (adaptive execution splits a
        large day instead of sending it to one task) and sorted within each task by the
        partition key and the cluster keys, so every written file is clustered.
        """
        columns = [(f.name, f.dataType.simpleString()) for f in df.schema.fields if f.name != partition_col]
        existing = self.grain(schema, table)
        if existing is not None and existing != grain:
            raise GrainConflict(f"{schema}.{table} is {existing}-partitioned, load is {grain}")
        if existing is None and not self.reopen(schema, table, grain, partition_col, cluster_by):
            self._made.add(self.location(schema, table))
        self.create(schema, table, columns, grain, partition_col, cluster_by)
        self.add_columns(schema, table, columns)
        target = self.columns(schema, table)
        # a later file may spell a column's name in other letter case
        have = {c.lower() for c in df.columns}
        out = df.select(*[
            (F.col(_ident(c)) if c.lower() in have else F.lit(None)).alias(c) for c in target
        ])
        out = out.hint("rebalance", partition_col)
        sort_keys = [partition_col] + [c for c in cluster_by if c.lower() in have]
        out = out.sortWithinPartitions(*sort_keys)
        out.write.insertInto(self.qualified(schema, table))

    # ---- metadata -------------------------------------------------------------------------
    def partitions(self, schema: str, table: str, partition_col: str = "partition") -> DataFrame:
        """The table's partitions, read from its catalog metadata (``SHOW PARTITIONS``):
        table_catalog, table_schema, table_name, partition_id (``yyyyMMdd`` for day grain,
        ``yyyyMM`` for month grain, ``__NULL__`` for the NULL key)."""
        grain = self.grain(schema, table)
        fmt = "yyyyMMdd" if grain == DAY else "yyyyMM"
        value = F.substring_index(F.col("partition"), "=", -1)
        return self.spark.sql(f"SHOW PARTITIONS {self.qualified(schema, table)}").select(
            F.lit(self.catalog_name).alias("table_catalog"),
            F.lit(schema).alias("table_schema"),
            F.lit(table).alias("table_name"),
            F.when(value == F.lit(NULL_PARTITION), F.lit("__NULL__"))
            .otherwise(F.date_format(F.to_date(value), fmt))
            .alias("partition_id"),
        )


def list_partitions(warehouse: Warehouse, schema: str) -> DataFrame:
    """Every partition of every table in a dataset, one row per table and partition."""
    spark = warehouse.spark
    db = warehouse.database(schema)
    if not spark.catalog.databaseExists(db):
        return spark.createDataFrame([], "table_catalog string, table_schema string, table_name string, partition_id string")
    out = None
    for t in spark.catalog.listTables(db):
        props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {warehouse.qualified(schema, t.name)}").collect()}
        if GRAIN_PROPERTY not in props:
            continue
        p = warehouse.partitions(schema, t.name)
        out = p if out is None else out.unionByName(p)
    return out if out is not None else spark.createDataFrame(
        [], "table_catalog string, table_schema string, table_name string, partition_id string")
