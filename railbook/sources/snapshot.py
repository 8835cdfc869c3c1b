"""Versioned reservation snapshots: publish a set of tables atomically.

A store is a folder of table parts and manifests. A manifest lists the folders that make
up each table of one version. Publishing writes new parts first, each under a name of its
own, and the manifest last. An appended table keeps its earlier parts, so an append writes
only the new rows. A job that dies half-way leaves parts that no manifest lists.

Frames with a column SLICE, such as the journey date of passengers and seats, are written in one
folder for each of its values. An update replaces only the slices that it covers.

A version's manifest is written under another name and then renamed, which fails if the version
exists. Of two jobs that start from the same version, the second to finish fails, changes nothing,
and can be run again. This holds for HDFS and local disks. In an object store without an atomic
rename, let one job at a time write.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbook.sources.schemas import SCHEMAS, SOURCE_TABLES, key_column
from railbook.sources.tables import Tables, normalise

MANIFEST = "_manifest"
SLICE = "slice"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


MANIFEST_SCHEMA = f"version long, table_name string, path string, {SLICE} string"


def _manifest_path(store: str, version: int) -> str:
    return _join(store, MANIFEST, f"v{version:08d}.json")


def latest_version(spark: SparkSession, store: str) -> int | None:
    try:
        return spark.read.json(_join(store, MANIFEST), schema=MANIFEST_SCHEMA).agg(F.max("version")).first()[0]
    except Exception as err:  # a missing store has no versions
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def manifest(spark: SparkSession, store: str, version: int) -> dict[str, list[str]]:
    """The folders that make up each table of a version."""
    return {name: [path for path, _ in folders] for name, folders in parts(spark, store, version).items()}


def open_snapshot(spark: SparkSession, store: str, version: int | None = None) -> Tables:
    """The tables of a published version (the latest by default)."""
    v = latest_version(spark, store) if version is None else version
    if v is None:
        raise FileNotFoundError(f"no published snapshot in {store}")
    frames = {name: spark.read.schema(SCHEMAS[name]).parquet(*paths) for name, paths in manifest(spark, store, v).items()}
    tables = Tables(spark, None, frames)
    tables.version = v
    return tables


def parts(spark: SparkSession, store: str, version: int) -> dict[str, list[tuple[str, str | None]]]:
    """Each table's folders in a version, with the slice that each holds (None: rows of any)."""
    found: dict[str, list[tuple[str, str | None]]] = {}
    for row in spark.read.json(_manifest_path(store, version), schema=MANIFEST_SCHEMA).collect():
        found.setdefault(row["table_name"], []).append((row["path"], row[SLICE]))
    return found


def only_slices(tables: Tables, store: str, slices: Iterable[str]) -> Tables:
    """``tables`` of a published version, with sliced tables cut down to some slices; the other files aren't read."""
    wanted = set(slices)
    cut = {}
    for name, folders in parts(tables.spark, store, tables.version).items():
        if any(slice_ is not None for _, slice_ in folders):
            paths = [path for path, slice_ in folders if slice_ is None or slice_ in wanted]
            schema = SCHEMAS[name]
            cut[name] = tables.spark.read.schema(schema).parquet(*paths) if paths else tables.spark.createDataFrame([], schema)
    out = tables.with_tables(**cut)
    out.version = tables.version
    return out


def _create_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole or not at all; an existing file is an error."""
    jvm = spark.sparkContext._jvm
    hadoop, conf = jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    target = hadoop.Path(path)
    draft = hadoop.Path(target.getParent(), f".{uuid.uuid4().hex}")
    out = target.getFileSystem(conf).create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    plain = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    place = target.getFileSystem(conf).makeQualified(target)
    hadoop.FileContext.getFileContext(place.toUri(), conf).rename(draft, target, plain)


def _write(spark: SparkSession, name: str, df: DataFrame, path: str) -> list[tuple[str, str | None]]:
    columns = [F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields]
    if SLICE not in df.columns:
        df.select(*columns).write.parquet(path)
        return [(path, None)]
    # Rebalancing gives each slice few files, and a large one several.
    df.select(*columns, F.coalesce(F.col(SLICE).cast("string"), F.lit("none")).alias(SLICE)).hint("rebalance", SLICE).write.partitionBy(
        SLICE).parquet(path)
    try:
        covered = spark.read.schema(f"{SLICE} string").parquet(path).distinct().collect()  # one row for each slice
    except AnalysisException:  # no rows, so no folders
        covered = []
    return [(_join(path, f"{SLICE}={row[0]}"), row[0]) for row in sorted(covered)]


def publish(spark: SparkSession, store: str, replaced: dict[str, DataFrame] | None = None,
            appended: dict[str, DataFrame] | None = None, base: int | None = None,
            updated: dict[str, DataFrame] | None = None) -> int:
    """Publish the version after ``base``: some tables replaced, some with rows appended, the others as they were.

    ``base`` is the version that the changes were computed from (None for a new store). Of an
    ``updated`` table, only the slices that have rows in the frame are replaced.
    """
    version = 0 if base is None else base + 1
    folders = {} if base is None else parts(spark, store, base)
    run = uuid.uuid4().hex[:12]
    for frames, keeps in ((replaced, lambda slice_, new: False), (appended, lambda slice_, new: True),
                          (updated, lambda slice_, new: slice_ is not None and slice_ not in new)):
        for name, df in (frames or {}).items():
            new = _write(spark, name, df, _join(store, name, f"v{version:08d}-{run}"))
            covered = {slice_ for _, slice_ in new}
            kept = [part for part in folders.get(name, []) if keeps(part[1], covered)]
            folders[name] = [*kept, *new] or [_empty(spark, name, store, run)]
    lines = [json.dumps({"version": version, "table_name": name, "path": path, SLICE: slice_})
             for name in sorted(folders) for path, slice_ in folders[name]]
    try:
        _create_file(spark, _manifest_path(store, version), "\n".join(lines) + "\n")
    except Py4JJavaError as err:
        if "FileAlreadyExists" in str(err) or "already exists" in str(err):
            raise FileExistsError(f"another job has published version {version} of {store}; run this one again") from err
        raise
    return version


def _empty(spark: SparkSession, name: str, store: str, run: str) -> tuple[str, None]:
    path = _join(store, name, f"empty-{run}")
    spark.createDataFrame([], SCHEMAS[name]).write.parquet(path)
    return path, None


def by_journey_date(passengers: DataFrame, tickets: DataFrame) -> DataFrame:
    """Passengers with their journey date as the slice to store them in."""
    return passengers.join(tickets.select("pnr_no", F.col("from_date").alias(SLICE)), "pnr_no", "left")


def snapshot_summary(tables: Tables, names=SOURCE_TABLES) -> DataFrame:
    """Rows read per table (repeats included) and distinct non-null values of its first column."""
    parts = []
    for n in names:
        k = key_column(n)
        parts.append(tables[n].agg(
            F.count("*").alias("row_count"), F.count_distinct(F.col(k)).alias("distinct_key_count")
        ).select(F.lit(n).alias("table_name"), "row_count", "distinct_key_count"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def load_snapshot_job(spark: SparkSession, input_root: str, store: str) -> tuple[int, DataFrame]:
    """Read the twelve tables with declared types, normalise them and publish them as one version."""
    raw = Tables(spark, input_root)
    norm = normalise(raw)
    frames = {n: norm[n] for n in SOURCE_TABLES}
    frames["passengers"] = by_journey_date(norm["passengers"], norm["tickets"])
    version = publish(spark, store, frames, base=latest_version(spark, store))
    return version, snapshot_summary(raw)
