"""The warehouse layout: raw snapshots plus append-only load partitions.

A table ``name`` is the Parquet dataset ``<read_root>/<name>.parquet`` (an
earlier load's snapshot, possibly absent) together with every partition
under ``<write_root>/<name>.appends/load_run=<run id>/``.  A load run only
ever writes its own partition, with dynamic partition overwrite, so a retried
or restarted run replaces its own output and never touches stored rows.
Derived tables are written whole, each version into a new folder under
``<write_root>/<name>``, and may be published under a catalog name.

In production both roots are the same folder; tests read a read-only
snapshot and write into a fresh folder.

Daily loads leave many small partitions.  ``Warehouse.compact`` copies those that
no merge holds yet into a few large files under ``<name>.merged/merge=<id>/`` and
then adds one line to the log ``<name>.merges``, which names the load runs copied.
Readers take a run's rows from the merge that the log names, or else from the
run's own partition, so they see each row once before, during and after.  Each row
is copied once in its life.  Load partitions stay for readers still at work on
them; a retention job of your own may delete those that ``merged_runs`` lists, and
publish the table's name again.

A faulty ingestion run is withdrawn by name: ``withdrawn_batches`` lists the runs
whose rows readers of the raw tables leave out and whose responses loads pass over.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import schemas as S
from ledgerlake.operators.tables import conform_schema
from ledgerlake.session import shared_dir
from ledgerlake.sources.tables import read_stored, read_table

LOAD_RUN = "load_run"
MERGE = "merge"
_MERGE_LOG = T.StructType([T.StructField(MERGE, T.StringType()), T.StructField("runs", T.ArrayType(T.StringType()))])


_WITHDRAWN = T.StructType([T.StructField("batch_id", T.StringType())])


def not_from(batches: list[str]) -> Column:
    """Whether a row came from none of these ingestion runs; rows of unknown origin did not."""
    return F.coalesce(~F.col("batch_id").isin(batches), F.lit(True))


def _with(schema: T.StructType, *names: str) -> T.StructType:
    return T.StructType([*schema.fields, *[T.StructField(n, T.StringType()) for n in names]])


def _sql_list(values: list[str]) -> str:
    return ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values)


def path_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> bool:
    """Whether a Parquet dataset can be read at ``path``.

    With a known schema the probe only lists the folder; without one Spark
    would also read file footers to infer it.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        reader.parquet(path).limit(0).collect()
        return True
    except AnalysisException as error:
        # A folder without files has no schema to infer; anything else is a real error.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def catalog_name(spark: SparkSession, spec: S.TableSpec, kind: str) -> str:
    """The catalog name of a table, whose database exists and which is free for a table or view of ``kind``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {spec.layer}")
    name = f"{spec.layer}.{spec.name}"
    if spark.catalog.tableExists(name) and (found := spark.catalog.getTable(name).tableType) != kind:
        spark.sql(f"DROP {'VIEW' if found == 'VIEW' else 'TABLE'} {name}")  # external tables keep their files
    return name


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    read_root: str
    write_root: str

    @classmethod
    def fresh(cls, spark: SparkSession, read_root: str, label: str = "run") -> Warehouse:
        """Read ``read_root`` and write into a new folder under the shared work folder."""
        write_root = os.path.join(shared_dir(spark), "ledgerlake", f"{label}-{uuid.uuid4().hex}")
        return cls(spark, read_root, write_root)

    def appends_path(self, name: str) -> str:
        return os.path.join(self.write_root, f"{name}.appends")

    def derived_path(self, name: str) -> str:
        return os.path.join(self.write_root, name)

    def snapshot(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        path = os.path.join(self.read_root, f"{name}.parquet")
        if not path_exists(self.spark, path, schema):
            return None
        return read_table(self.spark, self.read_root, name, schema)

    def appended(self, name: str, schema: T.StructType, exclude_run: str | None = None) -> DataFrame | None:
        df = self._by_run(name, schema)
        if df is None:
            return None
        if exclude_run is not None:
            df = df.filter(F.col(LOAD_RUN) != exclude_run)
        return df.select(*schema.fieldNames())

    def _by_run(self, name: str, schema: T.StructType) -> DataFrame | None:
        """The rows of every load run with the run's id, but for withdrawn ones."""
        withdrawn = self.withdrawn_batches() if name in S.RAW_TABLES else []
        if not withdrawn:
            return self._all_by_run(name, schema)
        known = schema if "batch_id" in schema.fieldNames() else _with(schema, "batch_id")
        df = self._all_by_run(name, known)
        return None if df is None else df.filter(not_from(withdrawn)).select(*schema.fieldNames(), LOAD_RUN)

    def withdrawn_batches(self) -> list[str]:
        """The ingestion runs that were withdrawn from the raw tables."""
        path = self.derived_path("withdrawn_batches")
        if not path_exists(self.spark, path, _WITHDRAWN):
            return []
        return sorted({r[0] for r in self.spark.read.schema(_WITHDRAWN).parquet(path).collect()})

    def withdraw(self, batch_id: str) -> None:
        """Leave the rows of an ingestion run out of the raw tables from now on; loads pass over its responses."""
        if batch_id not in self.withdrawn_batches():
            line = self.spark.createDataFrame([(batch_id,)], _WITHDRAWN).coalesce(1)
            line.write.mode("append").parquet(self.derived_path("withdrawn_batches"))

    def companies_of(self, batch_id: str) -> DataFrame:
        """The companies (``symbol``) that loads appended rows of from an ingestion run, withdrawn or not."""
        found = self.spark.createDataFrame([], "symbol string")
        for spec in S.RAW_TABLES.values():
            rows = self._all_by_run(spec.name, spec.load_schema)
            if rows is not None:
                found = found.unionByName(rows.filter(F.col("batch_id") == batch_id).select("symbol"))
        return found.distinct().checkpoint()

    def _all_by_run(self, name: str, schema: T.StructType) -> DataFrame | None:
        """The rows of every load run with the run's id, from its merge if there is one."""
        merges = self._merges(name)
        loads = self._load_partitions(name, schema)
        if not merges:
            return loads
        merged = self.spark.read.schema(_with(schema, LOAD_RUN, MERGE)).parquet(self._merged_path(name))
        merged = merged.filter(F.col(MERGE).isin(list(merges))).drop(MERGE)
        if loads is None:
            return merged
        return merged.unionByName(loads.filter(~F.col(LOAD_RUN).isin(self.merged_runs(name))))

    def _load_partitions(self, name: str, schema: T.StructType) -> DataFrame | None:
        path, full = self.appends_path(name), _with(schema, LOAD_RUN)
        return self.spark.read.schema(full).parquet(path) if path_exists(self.spark, path, full) else None

    def _merged_path(self, name: str) -> str:
        return os.path.join(self.write_root, f"{name}.merged")

    def _merges(self, name: str) -> dict[str, list[str]]:
        """The merges in use with their load runs: a few words for each load, however large.

        Of merges that ran at the same time and share runs, only the first by id is used.
        """
        path = os.path.join(self.write_root, f"{name}.merges")
        if not path_exists(self.spark, path, _MERGE_LOG):
            return {}
        used: dict[str, list[str]] = {}
        seen: set[str] = set()
        for merge, runs in sorted(map(tuple, self.spark.read.schema(_MERGE_LOG).parquet(path).collect())):
            if seen.isdisjoint(runs):
                used[merge] = runs
                seen.update(runs)
        return used

    def merged_runs(self, name: str) -> list[str]:
        """The load runs whose rows readers take from a merge, not from the run's own partition."""
        return sorted(run for runs in self._merges(name).values() for run in runs)

    def compact(self, spec: S.TableSpec) -> list[str]:
        """Merge the load partitions of a raw table that no merge holds yet; returns their runs.

        Rows keep all their values. They are laid out by key, so that a reader of some keys
        can skip most files. A single new partition is left as it is. A merge that stops
        half-way isn't in the log, so readers never see it.
        """
        loads = self._load_partitions(spec.name, spec.load_schema)
        if loads is None:
            return []
        done = self.merged_runs(spec.name)
        runs = sorted(r[0] for r in loads.select(LOAD_RUN).distinct().collect() if r[0] not in done)
        if len(runs) < 2:
            return []
        merge = f"merge-{uuid.uuid4().hex}"
        rows = loads.filter(F.col(LOAD_RUN).isin(runs))
        rows.repartitionByRange(*spec.key).sortWithinPartitions(*spec.key).write.parquet(
            os.path.join(self._merged_path(spec.name), f"{MERGE}={merge}")
        )
        self.spark.createDataFrame([(merge, runs)], _MERGE_LOG).coalesce(1).write.mode("append").parquet(
            os.path.join(self.write_root, f"{spec.name}.merges")
        )
        return runs

    def run_rows(self, name: str, schema: T.StructType, run_id: str) -> DataFrame:
        """The rows one load run wrote to an append-only table (none when it wrote nothing)."""
        df = self._by_run(name, schema)
        if df is None:
            return self.spark.createDataFrame([], schema)
        return df.filter(F.col(LOAD_RUN) == run_id).select(*schema.fieldNames())

    def raw(self, name: str, schema: T.StructType, exclude_run: str | None = None) -> DataFrame:
        """The raw table as stored: snapshot rows plus rows of every load run."""
        parts = [p for p in (self.snapshot(name, schema), self.appended(name, schema, exclude_run)) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def as_stored(self, name: str, schema: T.StructType) -> DataFrame:
        """The raw table with the columns and types that the snapshot's files have, for checks of the stored schema."""
        if self.snapshot(name) is None:
            return self.raw(name, schema)
        stored, appended = read_stored(self.spark, self.read_root, name), self.appended(name, schema)
        if appended is None:
            return stored
        present = [c for c in appended.columns if c in stored.columns]
        return stored.unionByName(appended.select(*present), allowMissingColumns=True)

    def append_run(self, name: str, rows: DataFrame, run_id: str, partition_cols: tuple[str, ...] = ()) -> None:
        """Write ``rows`` as run ``run_id``'s partition, replacing only that partition."""
        (
            rows.withColumn(LOAD_RUN, F.lit(run_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(LOAD_RUN, *partition_cols)
            .parquet(self.appends_path(name))
        )

    def write_derived(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of a derived table in full and return it as written.

        Every version has a folder of its own, so a write that fails leaves the ones
        before it as they are, and so do readers that are still at work on them.
        """
        return self._write_version(name, df)[0]

    def _write_version(self, name: str, df: DataFrame) -> tuple[DataFrame, str]:
        path = os.path.join(self.derived_path(name), f"version-{uuid.uuid4().hex}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), path

    def publish(self, spec: S.TableSpec, df: DataFrame) -> DataFrame:
        """Write a new version of a derived table, then move its catalog name ``<layer>.<name>`` there in one step."""
        _, path = self._write_version(spec.name, conform_schema(df, spec.schema))
        name = catalog_name(self.spark, spec, "EXTERNAL")
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.catalog.createTable(name, path=path, source="parquet", schema=spec.schema)
        return self.spark.table(name)

    def publish_appended(self, spec: S.TableSpec) -> DataFrame:
        """Make the snapshot and all load partitions of an append-only table readable as ``<layer>.<name>``."""
        merges, runs = list(self._merges(spec.name)), self.merged_runs(spec.name)
        withdrawn = self.withdrawn_batches() if spec.name in S.RAW_TABLES else []
        kept = f"coalesce(batch_id NOT IN ({_sql_list(withdrawn)}), true)" if withdrawn else "true"
        parts = [
            (os.path.join(self.read_root, f"{spec.name}.parquet"), self.snapshot(spec.name, spec.schema), ""),
            (self._merged_path(spec.name), merges or None, f" WHERE {kept} AND {MERGE} IN ({_sql_list(merges)})"),
            (
                self.appends_path(spec.name), self._load_partitions(spec.name, spec.schema),
                f" WHERE {kept}" + (f" AND {LOAD_RUN} NOT IN ({_sql_list(runs)})" if runs else ""),
            ),
        ]
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in spec.schema.fields)
        selects = [f"SELECT {columns} FROM parquet.`{path}`{wanted}" for path, rows, wanted in parts if rows is not None]
        name = catalog_name(self.spark, spec, "VIEW")
        if selects:
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {' UNION ALL '.join(selects)}")
        return self.spark.table(name)
