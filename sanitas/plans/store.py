"""The stored tables as a SQL catalog: caller SQL with bound parameters."""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sanitas.session import saved


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Expose each table as a session temporary view under its stored name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def query_tables(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run ``sql`` over ``tables`` with named (``:name``) parameters bound as
    literals, never pasted into the text. Views are lazy, so tables the query
    does not mention are never computed, and Catalyst pushes the query's
    filters and projections into the plans behind the views."""
    register_views(tables)
    return spark.sql(sql, args=dict(args) if args else None)


# ------------------------------------------------------------ versioned store
#
# A store is a folder with one sub-folder per table. Every write of a table
# goes to a new version folder ``<store>/<table>/v-<time>-<id>``; Spark's
# committer writes ``_SUCCESS`` there only after every task has committed, and
# readers take the newest version carrying that marker. A reader therefore
# sees either the old table or the whole new one, never a half-written table,
# and a job that dies mid-write leaves only an unreferenced folder behind.
# Rows appended later lie beside their version in folders of their own,
# ``a-<time>-<id>``, so an append writes the new rows alone.
# Old versions are kept for readers still using them; expire them with the
# store's own retention policy.

# Stored tables in the order a refresh replaces them (references first).
REFRESH_ORDER = ("estados", "municipios", "cid10", "hospitais", "medicos")
LINKS_TABLE = "medico_hospital_associacao"
ALL_TABLES = (*REFRESH_ORDER, "pacientes", LINKS_TABLE)
# Tables whose replacement changes the doctor links.
LINK_INPUTS = ("municipios", "hospitais", "medicos")


def _fs(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def current_parts(spark: SparkSession, store: str, name: str) -> list[str]:
    """Paths of the newest committed version of ``name`` and of what was appended to it; none if it was never written."""
    fs, table = _fs(spark, f"{store.rstrip('/')}/{name}")
    if not fs.exists(table):
        return []
    jvm = spark.sparkContext._jvm
    parts = sorted((st.getPath().getName() for st in fs.listStatus(table) if st.isDirectory()), key=lambda part: part[2:], reverse=True)
    found = []
    for part in parts:
        if part[:2] in ("v-", "a-") and fs.exists(jvm.org.apache.hadoop.fs.Path(table, f"{part}/_SUCCESS")):
            found.append(f"{store.rstrip('/')}/{name}/{part}")
            if part.startswith("v-"):
                return found
    return []


def attach_store(spark: SparkSession, store: str, database: str) -> None:
    """Make the stored tables readable as ``database.table`` in every session of the catalog.

    Each is a view of the table's current version. Writes and appends to the store
    move its view once they have committed, so a query sees the old rows or all the
    new ones, and needs no listing of folders.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} COMMENT '{_note(store)}'")
    for name in ALL_TABLES:
        _move_view(spark, store, name, database)


def _note(store: str) -> str:
    """How a database says which store its views belong to."""
    return f"tables stored in {store.rstrip('/')}"


def _move_view(spark: SparkSession, store: str, name: str, database: str) -> None:
    if parts := current_parts(spark, store, name):
        rows = " UNION ALL ".join(f"SELECT * FROM parquet.`{part}`" for part in reversed(parts))
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {rows}")


def read_stored(spark: SparkSession, store: str, name: str) -> DataFrame:
    parts = current_parts(spark, store, name)
    if not parts:
        raise FileNotFoundError(f"no committed version of {name!r} in {store}")
    return spark.read.parquet(*parts)


def _no_null_arrays(df: DataFrame) -> DataFrame:
    """Array columns never hold null: null becomes the empty array."""
    return df.select(
        *[
            F.coalesce(F.col(f.name), F.array().cast(f.dataType)).alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def _write_part(df: DataFrame, store: str, name: str, kind: str) -> str:
    path = f"{store.rstrip('/')}/{name}/{kind}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    _no_null_arrays(df).write.mode("errorifexists").parquet(path)
    for database in df.sparkSession.catalog.listDatabases():
        if database.description == _note(store):
            _move_view(df.sparkSession, store, name, database.name)
    return path


def write_stored(df: DataFrame, store: str, name: str) -> str:
    """Stage ``df`` as a new version of ``name`` and return its path; readers
    switch to it once its write has committed."""
    return _write_part(df, store, name, "v")


def append_table(spark: SparkSession, store: str, name: str, rows: DataFrame, key: str = "codigo") -> DataFrame:
    """Add the rows whose ``key`` isn't stored yet to a stored table, and return the table.

    Columns match by name; a null array is stored as an empty one. Stored rows
    stay as they are, so appending the same batch again changes nothing. A row
    whose key is null ('chave_invalida') or stored already ('repetida') goes
    with this reason in ``motivo`` to the table ``<name>_recusados``; of several
    new rows with one key, the smallest row is stored.
    Readers see none of the batch or all of it. One writer at a time: two
    concurrent appends of the same new key would both store it.
    """
    stored = read_stored(spark, store, name)
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in stored.schema.fields]
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*[c for c in stored.columns if c != key]))
    known = stored.select(key).distinct().withColumn("_stored", F.lit(True))
    batch = saved(_no_null_arrays(rows.select(*columns)).withColumn("_rank", rank).join(known, key, "left"))
    new = F.col(key).isNotNull() & F.col("_stored").isNull() & (F.col("_rank") == 1)
    refused = batch.where(~new).withColumn("motivo", F.when(F.col(key).isNull(), "chave_invalida").otherwise("repetida"))
    if not refused.isEmpty():
        rejects = f"{name}_recusados"
        _write_part(refused.select(*stored.columns, "motivo"), store, rejects, "a" if current_parts(spark, store, rejects) else "v")
    added = batch.where(new)
    if not added.isEmpty():
        _write_part(added.select(*stored.columns), store, name, "a")
    return read_stored(spark, store, name)


def store_summary(spark: SparkSession, store: str, replaced: Mapping[str, bool] | None = None) -> DataFrame:
    """One row per stored table: tabela, linhas, substituida."""
    parts = []
    for name in ALL_TABLES:
        if not current_parts(spark, store, name):
            continue
        df = read_stored(spark, store, name).agg(F.count(F.lit(1)).alias("linhas"))
        parts.append(df.select(F.lit(name).alias("tabela"), "linhas", F.lit(bool((replaced or {}).get(name, False))).alias("substituida")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
