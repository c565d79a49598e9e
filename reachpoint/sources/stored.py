"""Parquet result tables with idempotent writes, so that a restarted job never double-counts.

Each write creates a segment directory under `_writes/` and is committed once a small manifest in
`_commits/` lists it. The latest manifest describes the whole table, so opening a table reads a
single file. Interrupted writes are never committed or read, and committed batches are skipped.

A writer deletes its own superseded segments so that they do not accumulate in a streaming job, but
leaves those from earlier runs. These would cause duplicates in a plain Parquet read, so segments
are stored in a directory that such reads ignore: use `load`, or pass `data_folders` to other tools.
Each table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank, xxhash64
from pyspark.sql.types import DateType, StructType, TimestampNTZType

from reachpoint.scale.bounded import bloom_filter_by_keys
from reachpoint.scale.lineage import materialize
from reachpoint.sources.files import Folder

# Table property that tells readers to keep only the latest version of each key.
_KEYED_BY = "keyed_by"


class NamedBatch(NamedTuple):
    """A named batch, with the `content_digest` of its rows."""

    name: str
    digest: str | None = None


# Numbered batches must arrive in ascending order; named batches may arrive in any order.
Batch = int | str | NamedBatch | None


def content_digest(df: DataFrame) -> str:
    """Return a digest made of the row count and an order-independent hash of the rows."""
    count, hash_sum = df.agg(
        F.count("*"), F.sum(xxhash64("*").cast("decimal(38)"))
    ).first()
    return f"{count} rows, hash {int(hash_sum or 0) % 2**64:016x}"


class _Segment(NamedTuple):
    """A data directory holding `merged` appended batches; `span` is the min and max of one key."""

    folder: str
    batch: str | None = None
    merged: int = 1
    span: Sequence[str] = ("", "")


@dataclass(frozen=True)
class _Manifest:
    """Table state as of one commit: the active segments and the batches applied so far."""

    number: int = -1
    writes: Sequence[_Segment] = ()
    last_batch: int = -1
    deliveries: dict[str, str | None] = field(default_factory=dict)
    schema: dict | None = None
    properties: dict = field(default_factory=dict)

    @property
    def name(self) -> str:
        return f"_commits/{self.number:010d}.json"


class StoredTable:
    """Base class for result tables that manages the manifest and reads the active segments."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        compact_after: int = 32,
    ):
        self.spark = spark
        self.path = path
        self._partition_by = list(partition_by)
        self._compact_after = compact_after
        self._folder = Folder(spark, path)
        manifest = _Manifest(
            **json.loads(self._folder.read_last("_commits/*.json") or "{}")
        )
        self._record = replace(
            manifest, writes=[_Segment(*segment) for segment in manifest.writes]
        )
        self._made_here: set[str] = set()

    @property
    def exists(self) -> bool:
        return bool(self._record.writes)

    @property
    def properties(self) -> dict:
        """Metadata stored with the latest commit, such as job parameters."""
        return self._record.properties

    def has(self, batch: Batch) -> bool:
        """Return whether `batch` is committed; raise if it was committed with a different digest."""
        if batch is None or isinstance(batch, int):
            return batch is not None and batch <= self._record.last_batch
        name, digest = _normalize_batch(batch)
        if (stored_digest := self._record.deliveries.get(name, digest)) != digest:
            raise ValueError(
                f"{self.path} took {name!r} with {stored_digest}, but it now has {digest};"
                " deliver late rows under a new name"
            )
        return name in self._record.deliveries

    def require_properties(self, expected: Mapping[str, object]) -> None:
        """Raise `ValueError` if the table exists and its properties differ from `expected`."""
        if self.exists and self.properties != expected:
            raise ValueError(
                f"{self.path} was built for {self.properties}, not for {expected}"
            )

    def data_folders(self) -> list[str]:
        """Return the Parquet directories of the active segments, oldest first."""
        return [f"{self.path}/{segment.folder}" for segment in self._record.writes]

    def read(self) -> DataFrame:
        return self._read(self._record.writes).drop("commit")

    def _read(self, segments: Sequence[_Segment]) -> DataFrame:
        if not segments:
            raise FileNotFoundError(f"no such finished write in {self.path}")
        schema = StructType.fromJson(self._record.schema).add("commit", "string")
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/_writes"
        )
        return reader.parquet(*(f"{self.path}/{s.folder}" for s in segments)).select(
            *schema.names
        )

    def _write(
        self,
        df: DataFrame,
        batch: Batch,
        retained_segments: Sequence[_Segment],
        properties: Mapping | None,
        **segment_fields: object,
    ) -> None:
        """Write `df` as a new segment and commit it together with `retained_segments`."""
        previous = self._record
        version = self._record.number + 1
        segment_dir = f"_writes/commit={version:010d}-{uuid.uuid4().hex[:12]}"
        segment = _Segment(segment_dir, str(batch), **segment_fields)
        named_batches = (
            [_normalize_batch(batch)] if isinstance(batch, str | NamedBatch) else []
        )
        updated = _Manifest(
            number=version,
            writes=[*retained_segments, segment],
            last_batch=batch if isinstance(batch, int) else previous.last_batch,
            deliveries=previous.deliveries | dict(named_batches),
            schema=df.schema.jsonValue(),
            properties=dict(properties or {}),
        )
        df.write.partitionBy(*self._partition_by).parquet(
            f"{self.path}/{segment.folder}"
        )
        self._folder.create(updated.name, json.dumps(asdict(updated)))
        self._record = updated

        # Retain the previous version, because a concurrent reader may still be using it.
        live_paths = {
            previous.name,
            updated.name,
            *(s.folder for s in (*previous.writes, *updated.writes)),
        }
        for stale_path in self._made_here - live_paths:
            self._folder.remove(stale_path)
        self._made_here = self._made_here & live_paths | {updated.name, segment.folder}


class SnapshotTable(StoredTable):
    """A table that is fully overwritten by each write."""

    def replace(
        self, df: DataFrame, batch: Batch = None, properties: Mapping | None = None
    ) -> DataFrame:
        """Overwrite the table with `df` unless `batch` is already committed, then read it back."""
        if not self.has(batch):
            self._write(df, batch, [], properties)
        return self.read()


class AppendTable(StoredTable):
    """An append-only table with tiered compaction.

    Once `compact_after` segments hold the same number of batches, they are merged into one. The
    number of directories to read therefore grows logarithmically with the number of batches.
    """

    def append(
        self,
        df: DataFrame,
        batch: Batch,
        properties: Mapping | None = None,
        span: Sequence[str] = ("", ""),
    ) -> None:
        """Append `df`, unless `batch` is already committed."""
        if not self.has(batch):
            self._write(df, batch, self._record.writes, properties, span=list(span))
            self._compact()

    def append_unseen(
        self,
        df: DataFrame,
        batch: Batch,
        keys: Sequence[str],
        span: Sequence[str] = ("", ""),
    ) -> DataFrame:
        """Append the rows whose `keys` are not yet in the table, and read them back from storage.

        `span` is the min and max of one key in `df`. Segments whose span does not overlap it are
        skipped, and the rest are prefiltered with a Bloom filter before the shuffle.
        """
        low, high = span
        overlapping = [
            s for s in self._record.writes if s.span[0] <= high and low <= s.span[1]
        ]
        if overlapping and not self.has(batch):
            df = materialize(df)
            # Force a sort-merge join: keys compress so well that Spark would broadcast millions.
            existing = bloom_filter_by_keys(self._read(overlapping), df, keys).hint(
                "merge"
            )
            df = df.join(existing, list(keys), "left_anti").select(*df.columns)
        self.append(df, batch, span=span)
        batch_segments = [
            segment for segment in self._record.writes if segment.batch == str(batch)
        ]
        return self._read(batch_segments).drop("commit")

    def _compact(self) -> None:
        """Merge full tiers, excluding the latest batch so that a restarted job can read it back."""
        while True:
            latest = max(
                segment for segment in self._record.writes if segment.merged == 1
            )
            tiers = {}
            for segment in self._record.writes:
                tiers.setdefault(segment.merged if segment != latest else 0, []).append(
                    segment
                )
            to_merge = max(tiers.values(), key=len)
            if len(to_merge) < max(2, self._compact_after):
                return
            self._write(
                self._read(to_merge).drop("commit"),
                None,
                [s for s in self._record.writes if s not in to_merge],
                self.properties,
                merged=sum(s.merged for s in to_merge),
                span=[
                    min(s.span[0] for s in to_merge),
                    max(s.span[1] for s in to_merge),
                ],
            )


class KeyedTable(StoredTable):
    """A merge-on-read table that supports upserts by key.

    Segments hold only the changed keys, and reads return the latest version of each key. The table
    is fully rewritten every `compact_after` writes, which bounds the number of directories to read.
    Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        compact_after: int = 32,
    ):
        super().__init__(spark, path, partition_by, compact_after)
        self._keys = list(keys)

    def read(self) -> DataFrame:
        return self._newest(self._read(self._record.writes))

    def lookup(self, df: DataFrame) -> DataFrame:
        """Return the latest stored rows for the keys in `df`.

        If the first key is a date or timestamp_ntz, the scan is also pruned to its range in `df`.
        """
        versions = self._read(self._record.writes)
        first_key = df.schema[self._keys[0]]
        if isinstance(first_key.dataType, (DateType, TimestampNTZType)):
            bounds = df.agg(
                *(agg(first_key.name).cast("string") for agg in (F.min, F.max))
            ).first()
            low, high = (lit(bound).cast(first_key.dataType) for bound in bounds)
            versions = versions.where(col(first_key.name).between(low, high))
        lookup_keys = df.select(*self._keys).hint("merge")
        candidates = bloom_filter_by_keys(versions, df, self._keys)
        return self._newest(candidates.join(lookup_keys, self._keys, "left_semi"))

    def upsert(self, df: DataFrame, batch: Batch = None) -> None:
        """Insert or replace the rows for every key in `df`, unless `batch` is already committed."""
        if self.has(batch):
            return
        retained_segments = self._record.writes
        if len(retained_segments) >= self._compact_after:
            unchanged = self.read().join(
                df.select(*self._keys), self._keys, "left_anti"
            )
            df = df.unionByName(unchanged)
            retained_segments = []
        self._write(df, batch, retained_segments, {_KEYED_BY: self._keys})

    def accumulate(self, df: DataFrame, batch: Batch, **aggregates: Column) -> None:
        """Merge `df` (one row per key) into the table, using one aggregate per non-key column."""
        if self.exists and not self.has(batch):
            df = materialize(df)
            grouped = df.unionByName(self.lookup(df)).groupBy(*self._keys)
            df = grouped.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        self.upsert(df, batch)

    def _newest(self, versions: DataFrame) -> DataFrame:
        if len(self._record.writes) > 1:
            version_rank = rank().over(
                Window.partitionBy(*self._keys).orderBy(desc("commit"))
            )
            versions = versions.withColumn("_age", version_rank).where(col("_age") == 1)
        return versions.drop("commit", "_age")


def store(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    properties: Mapping | None = None,
) -> DataFrame:
    """Overwrite the snapshot table at `path` with `df` and read it back from storage."""
    return SnapshotTable(df.sparkSession, path, partition_by).replace(
        df, properties=properties
    )


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read the current contents of a stored table of any type."""
    table = StoredTable(spark, path)
    keys = table.properties.get(_KEYED_BY)
    return KeyedTable(spark, path, keys).read() if keys else table.read()


def _normalize_batch(batch: str | NamedBatch) -> NamedBatch:
    return NamedBatch(batch) if isinstance(batch, str) else batch
