"""Readers for the mailbox export and the stored layers, and the layer store
the load jobs append to.

A layer is a list of Parquet locations published through numbered manifest
files: ``<root>/<layer>/_manifest/<version>.json``. Appending writes a new
folder and publishes a manifest with one more location; a rebuild writes a new
folder and publishes a manifest with only that location. A manifest is
created only after its data is fully written, and never overwritten, so a
reader sees either the old or the new table, and a failed job leaves the
layer as it was. Existing tables (for example a nightly export) can seed a
layer without being copied.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift import schemas
from mailsift.sources import files

QUARANTINE = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("internalDate", T.StringType()),
        T.StructField("envelope", T.StringType()),  # the whole row as JSON, to load it again
        T.StructField("quarantined_at", T.TimestampType()),
    ]
)

# Size at which Parquet writers usually begin a new row group.
ROW_GROUP_BYTES = 128 * 1024 * 1024

_TIME, _COUNT, _TEXT = T.TimestampNTZType(), T.LongType(), T.StringType()
RUN_SUMMARIES = T.StructType(
    [T.StructField(name, _TIME) for name in ("started_et", "ended_et")]
    + [T.StructField(name, _TEXT) for name in ("duration_text", "touched_text")]
    + [T.StructField(name, _COUNT) for name in ("duration_s", "loaded", "parsed", "touched", "view_rows", "parse_rows", "staging_rows")]
)

STORE_SCHEMAS = dict(schemas.LAYERS, quarantine=QUARANTINE, run_summaries=RUN_SUMMARIES)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of one Parquet file per table."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_envelopes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Exported envelopes with the declared nested schema (never inferred).

    ``fmt`` is ``parquet`` for exported tables or ``json`` for one JSON
    envelope per line as a mailbox export writes them.
    """
    reader = spark.read.schema(schemas.ENVELOPE)
    return reader.json(path) if fmt == "json" else reader.parquet(path)


def read_layer(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A stored layer read with its declared schema; absent means empty."""
    schema = STORE_SCHEMAS[name]
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def spread_rows(table: DataFrame, key: str = "message_id") -> DataFrame:
    """Rows of a stored table over all cores, for work that is slow per row.

    A task reads whole row groups, so a table with fewer of them than there are
    cores would leave cores idle. Such a table is shuffled by ``key``; moving a
    mail body costs a small part of reading its HTML. Whether the table is that
    small is told by its file sizes, without running a job.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    size = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return table.repartition(cores, key) if size < cores * ROW_GROUP_BYTES else table


def _level(location: str) -> int:
    """How many times the rows of a location have been written together with others."""
    name = location.rsplit("/", 1)[-1]
    return int(name.split("-")[1]) if name.startswith("merged-") else 0


class LayerStore:
    """The raw, staging, parse and quarantine layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def seeded(cls, spark: SparkSession, root: str, seeds: dict[str, str]) -> "LayerStore":
        """A new store whose layers start as the given existing tables."""
        store = cls(spark, root)
        for name, path in seeds.items():
            if store.version(name) is None and files.exists(spark, path):
                store._publish(name, [path])
        return store

    def _manifests(self, name: str) -> str:
        return f"{self.root}/{name}/_manifest"

    def version(self, name: str) -> int | None:
        names = [n for n in files.list_names(self.spark, self._manifests(name)) if n.endswith(".json")]
        return max(int(n[:-5]) for n in names) if names else None

    def locations(self, name: str) -> list[str]:
        v = self.version(name)
        if v is None:
            return []
        return json.loads(files.read_text(self.spark, f"{self._manifests(name)}/{v:010d}.json"))

    def _publish(self, name: str, locations: list[str]) -> None:
        v = self.version(name)
        nxt = 0 if v is None else v + 1
        files.write_new_text(self.spark, f"{self._manifests(name)}/{nxt:010d}.json", json.dumps(locations))

    def read(self, name: str) -> DataFrame:
        schema = STORE_SCHEMAS[name]
        locations = self.locations(name)
        if not locations:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*locations)

    def _write(self, name: str, df: DataFrame, tag: str | None) -> str:
        location = f"{self.root}/{name}/{tag or 'part-' + uuid.uuid4().hex[:16]}"
        columns = STORE_SCHEMAS[name].fieldNames()
        df.select(*columns).write.mode("overwrite").parquet(location)
        return location

    def append(self, name: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Write ``df`` as new files of layer ``name``, publish them and return their rows.

        With a ``tag`` (such as a stream batch id) the write is idempotent: a
        tag already published is not written again, and its stored rows are
        returned. Nothing is published when there are no rows.
        """
        if tag is not None:
            existing = [loc for loc in self.locations(name) if loc.endswith("/" + tag)]
            if existing:
                return self.read_location(name, existing[0])
        location = self._write(name, df, tag)
        written = self.read_location(name, location)
        if not written.isEmpty():
            self._publish(name, self.locations(name) + [location])
        return written

    def keep(self, label: str, df: DataFrame) -> DataFrame:
        """``df`` written beside the layers and read back, for results that several steps share."""
        location = f"{self.root}/_kept/{label}-{uuid.uuid4().hex[:16]}"
        df.write.parquet(location)
        return self.spark.read.schema(df.schema).parquet(location)

    def merge_appends(self, fan_in: int = 32) -> None:
        """Write appends together, so a layer's locations stay few however often it is appended to.

        When ``2 * fan_in`` locations of one size level are there, the oldest
        ``fan_in`` become one of the next level. A row is thus written again
        once per level, and levels grow with the logarithm of the number of
        appends. The newest appends stay as they are, since a stream may still
        repeat them.
        """
        for name in STORE_SCHEMAS:
            level, found = 0, self.locations(name)
            while True:
                mine = [loc for loc in found if loc.startswith(f"{self.root}/{name}/") and _level(loc) == level]
                if not any(_level(loc) >= level for loc in found if loc.startswith(f"{self.root}/{name}/")):
                    break
                if len(mine) >= 2 * fan_in:
                    oldest = mine[:fan_in]
                    rows = self.spark.read.schema(STORE_SCHEMAS[name]).parquet(*oldest)
                    merged = self._write(name, rows, f"merged-{level + 1}-{uuid.uuid4().hex[:16]}")
                    at = found.index(oldest[0])
                    found = [loc for loc in found if loc not in oldest]
                    found.insert(at, merged)
                    self._publish(name, found)
                level += 1

    def compact(self, name: str) -> None:
        """Write the whole layer anew to one location, in place of all its appends.

        Tags of earlier appends are forgotten, so no stream that may still
        repeat a batch should be running.
        """
        if len(self.locations(name)) > 1:
            self.replace(name, self.read(name))

    def replace(self, name: str, df: DataFrame) -> str:
        """Write ``df`` to a new location, then swap it in as the whole layer."""
        location = self._write(name, df, None)
        self._publish(name, [location])
        return location

    def merge(self, name: str, rows: DataFrame, keys: DataFrame, key: str = "message_id") -> None:
        """Upsert ``rows`` by ``key``: stored rows whose key is in ``keys``
        are replaced, every other stored row is kept as it is.

        Copy-on-write per file. The stored files holding any of ``keys`` are
        found on the key column alone; their other rows are written, together
        with ``rows``, to one new location. The published manifest lists the
        untouched locations and files as they are plus the new location, so
        merging recent mail into a large table rewrites only the files that
        hold those messages. ``keys`` holds every key of ``rows``; a key
        without a row deletes its stored row.
        """
        locations = self.locations(name)
        if not locations:
            self.append(name, rows)
            return
        key_col = keys.select(key)
        touched = {
            unquote(r["f"])  # reported with escapes, listed without
            for r in self.read(name)
            .select(key, F.col("_metadata.file_path").alias("f"))
            .join(key_col, key, "left_semi")
            .select("f")
            .distinct()
            .collect()
        }
        by_root = {files.qualified(self.spark, loc): loc for loc in locations}
        hit_roots = set()
        for f in touched:
            parts = f.split("/")
            for i in range(len(parts), 0, -1):
                prefix = "/".join(parts[:i])
                if prefix in by_root:
                    hit_roots.add(prefix)
        keep, rewrite = [], []
        for root, loc in by_root.items():
            if root not in hit_roots:
                keep.append(loc)
                continue
            for f in files.data_files(self.spark, loc):
                (rewrite if f in touched else keep).append(f)
        merged = rows
        if rewrite:
            others = self.spark.read.schema(STORE_SCHEMAS[name]).parquet(*rewrite).join(key_col, key, "left_anti")
            merged = rows.unionByName(others)
        location = self._write(name, merged, None)
        self._publish(name, keep + [location])

    def read_location(self, name: str, location: str) -> DataFrame:
        return self.spark.read.schema(STORE_SCHEMAS[name]).parquet(location)
