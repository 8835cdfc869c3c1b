"""Typed reads of the reservation tables and the normalised snapshot.

``Tables`` is a lazy, read-only mapping from table name to DataFrame. Reads use
the declared schemas, so Parquet pushes filters and prunes columns for every
query built on top. Dimension tables (network and tariff) have a fixed size;
``Tables.small`` hands them out with a broadcast hint only after checking their
row count, so a join against them never shuffles the large fact tables.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbook.functions import columns as C
from railbook.functions import rules
from railbook.session import shared_dir
from railbook.sources.schemas import SCHEMAS, SOURCE_TABLES

# Largest dimension table, in rows, that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def table_path(root: str, name: str) -> str:
    """Tables are stored as ``<root>/<name>.parquet`` (a file or a directory of parts)."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables(Mapping):
    """Lazy mapping of table name to typed DataFrame, with overrides for derived versions."""

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict | None = None,
                 broadcast_row_limit: int = BROADCAST_ROW_LIMIT):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._counts: dict[str, int] = {}
        self._lookups: dict[str, DataFrame] = {}
        self.broadcast_row_limit = broadcast_row_limit
        self.version: int | None = None  # of the published snapshot that the tables come from

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None or name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __iter__(self):
        names = list(self._frames)
        return iter(names + [n for n in SOURCE_TABLES if n not in self._frames and self.root])

    def __len__(self) -> int:
        return len(list(iter(self)))

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A new view of the snapshot in which some tables are replaced."""
        merged = dict(self._frames)
        merged.update(frames)
        out = Tables(self.spark, self.root, merged, self.broadcast_row_limit)
        out._counts = {k: v for k, v in self._counts.items() if k not in frames}
        if not set(frames) & {"stops", "fares", "classes", "trains"}:
            out._lookups = self._lookups
        return out

    def row_count(self, name: str) -> int:
        if name not in self._counts:
            self._counts[name] = self[name].count()
        return self._counts[name]

    def lookup(self, key: str, build) -> DataFrame:
        """A lookup derived from dimension tables, built once per snapshot view.

        The lookup is checkpointed, not cached: Spark would find a cached one again
        by its plan after the files below it were replaced. It is hinted for broadcast
        only when its row count is within the broadcast limit.
        """
        if key not in self._lookups:
            shared_dir(self.spark)
            df = build().checkpoint()
            n = df.count()
            self._lookups[key] = F.broadcast(df) if n <= self.broadcast_row_limit else df
        return self._lookups[key]

    def small(self, name: str) -> DataFrame:
        """A dimension table, hinted for broadcast when its checked size allows it."""
        df = self[name]
        if self.row_count(name) <= self.broadcast_row_limit:
            return F.broadcast(df)
        return df


def load_tables(spark: SparkSession, root: str, broadcast_row_limit: int = BROADCAST_ROW_LIMIT) -> Tables:
    """Typed, untouched tables as stored under ``root``."""
    return Tables(spark, root, broadcast_row_limit=broadcast_row_limit)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a derived lookup only after counting it; larger lookups take the shuffle join."""
    return F.broadcast(df) if df.count() <= max_rows else df


def normalise_table(name: str, df: DataFrame) -> DataFrame:
    """Normalise codes, enums and categories and fill declared defaults; nothing is dropped."""
    cols = set(df.columns)
    fix = {}
    for c in ("station_code", "via_station_code", "from_station", "to_station", "class_code", "pnr_no"):
        if c in cols:
            fix[c] = C.code(c)
    if "category" in cols:
        fix["category"] = C.category("category")
    if "booking_status" in cols:
        fix["booking_status"] = C.enum_spelling("booking_status", rules.BOOKING_STATUS)
    if "seat_status" in cols:
        fix["seat_status"] = C.enum_spelling("seat_status", rules.SEAT_STATUS)
    if "pax_sex" in cols:
        fix["pax_sex"] = C.enum_spelling("pax_sex", rules.PAX_SEX)
    if name == "trains":
        fix["waitlist_limit"] = F.coalesce("waitlist_limit", F.lit(rules.DEFAULT_WAITLIST_LIMIT))
    if name == "classes":
        fix["rac_limit"] = F.coalesce("rac_limit", F.lit(rules.DEFAULT_RAC_LIMIT))
    out = df.withColumns(fix) if fix else df
    if name in ("booking_requests", "cancel_requests"):
        out = distinct_calls(out)
    return out


def distinct_calls(calls: DataFrame) -> DataFrame:
    """Replayed calls repeat a request_seq with identical content: keep one of each.

    Keying on request_seq alone hashes one long per row, which measured three
    times faster than ``distinct`` over all thirteen columns.
    """
    return calls.dropDuplicates(["request_seq"])


def normalise(tables: Tables, names: Iterable[str] = SOURCE_TABLES) -> Tables:
    """The published snapshot view: every named table normalised."""
    return tables.with_tables(**{n: normalise_table(n, tables[n]) for n in names})

