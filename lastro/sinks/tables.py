"""Parquet output tables that are safe to write to again when a failed job is retried.

Each write goes to a new subdirectory and is committed by Spark's success marker, so readers never
see a partial write and nothing is overwritten or deleted. A write may have a label, such as a
micro-batch ID; repeating a label is a no-op, which makes ``foreachBatch`` exactly-once.
Concurrent writers are not supported.
"""

import math
import uuid
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lastro import files
from lastro.operators.joins import join_lookup
from lastro.operators.latest import get_latest_per_key

WRITE_NO = "_write_no"

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class _Part(NamedTuple):
    """A table subdirectory that covers all writes numbered ``first`` through ``last``."""

    last: int
    first: int
    buckets: int
    attempt: str
    label: str

    @classmethod
    def parse(cls, name: str) -> "_Part":
        last, first, buckets, attempt, label = name.split("-", 4)
        return cls(int(last), int(first), int(buckets), attempt, label)

    @property
    def name(self) -> str:
        return f"{self.last:09d}-{self.first:09d}-{self.buckets}-{self.attempt}-{self.label}"


class Table:
    """A Parquet table that supports appends and full replacement.

    Writes return the written rows. ``empty_schema`` is the schema for reads before the first write.
    An instance sees a snapshot of the table from when it was opened, plus its own writes.
    """

    most_parts = 24

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        empty_schema: StructType | str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._empty_schema = empty_schema
        self._parts = sorted(map(_Part.parse, files.list_committed_dirs(spark, path)))
        for part, next_part in pairwise(self._parts):
            if part.last == next_part.last and (
                not part.label or part.label != next_part.label
            ):
                raise RuntimeError(
                    f"two writers used {path} at once: see {part.name} and {next_part.name}"
                )
        self._schema = (
            self._reader().parquet(self._folder(self._parts[-1])).schema
            if self._parts
            else None
        )

    @property
    def is_new(self) -> bool:
        return not self._parts

    @property
    def last_write(self) -> int:
        """The sequence number of the latest write; the seed is write 0."""
        return self._next_number() - 1

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(part.label == label for part in reversed(self._parts))

    def read(self) -> DataFrame:
        return self._resolve(self._live()).drop(WRITE_NO)

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append rows, compacting first if the table has at least ``most_parts`` active parts."""
        if label and self.has(label):
            return self._scan(
                [part for part in self._parts if part.label == label]
            ).drop(WRITE_NO)
        if len(self._live()) >= self.most_parts:
            self._compact()
        write_no = self._next_number()
        return self._write(
            rows.withColumn(WRITE_NO, F.lit(write_no)), write_no, write_no, label
        )

    def replace(self, rows: DataFrame, size: int = 0) -> DataFrame:
        """Replace the table's contents with ``rows``. ``size`` is their estimated size in bytes, if known."""
        write_no = self._next_number()
        return self._write(
            rows.withColumn(WRITE_NO, F.lit(write_no)),
            0,
            write_no,
            buckets=self._buckets_for(size),
        )

    def size(self) -> int:
        """Return the total size of the active parts in bytes."""
        return sum(files.size(self.spark, self._folder(part)) for part in self._live())

    def superseded(self) -> list[str]:
        """List superseded directories, which can be deleted once no reader is using them."""
        active_parts = set(self._live())
        return [self._folder(part) for part in self._parts if part not in active_parts]

    def _folder(self, part: _Part) -> str:
        return f"{self.path}/{part.name}"

    def _next_number(self) -> int:
        return self._parts[-1].last + 1 if self._parts else 1

    def _live(self) -> list[_Part]:
        """Return the active (not superseded) parts, newest first."""
        active_parts = []
        for part in reversed(self._parts):
            if not active_parts or part.last < active_parts[-1].first:
                active_parts.append(part)
        return active_parts

    def _reader(self) -> DataFrameReader:
        return self.spark.read.option("recursiveFileLookup", "true")

    def _load(self, paths: Sequence[str]) -> DataFrame:
        if self._schema is None and self._empty_schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        df = self._reader().schema(self._schema or self._empty_schema).parquet(*paths)
        return df if self._schema else df.withColumn(WRITE_NO, F.lit(0))

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        return self._load([self._folder(part) for part in parts])

    def _resolve(self, parts: Sequence[_Part]) -> DataFrame:
        return self._scan(parts)

    def _buckets_for(self, size: int) -> int:
        return 1

    def _save(self, rows: DataFrame, part: _Part) -> None:
        rows.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(self._folder(part))

    def _write(
        self, rows: DataFrame, first: int, last: int, label: str = "", buckets: int = 1
    ) -> DataFrame:
        if first > 0 and (self._schema or self._empty_schema):
            # The newest part defines the schema, so it must retain columns that only other writes populate.
            missing_fields = [
                field
                for field in self._schema or self._load([]).schema
                if field.name not in rows.columns
            ]
            rows = rows.select(
                "*",
                *[
                    F.lit(None).cast(field.dataType).alias(field.name)
                    for field in missing_fields
                ],
            )
        part = _Part(last, first, buckets, uuid.uuid4().hex[:8], label)
        self._save(rows, part)
        self._parts.append(part)
        self._schema = rows.schema
        return self._scan([part]).drop(WRITE_NO)

    def _compact(self) -> None:
        """Compact the newest parts. Past a minimum count, stop at a part larger than all newer ones combined."""
        parts, total_size = [], 0
        for part in self._live():
            part_size = files.size(self.spark, self._folder(part))
            if len(parts) >= max(2, self.most_parts // 2) and part_size > total_size:
                break
            parts.append(part)
            total_size += part_size
        compacted = self._resolve(parts)
        self._write(
            compacted,
            parts[-1].first,
            self._next_number(),
            buckets=self._buckets_for(total_size),
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Upserts append rows; reads deduplicate by key.

    By default the latest write wins, and keys must be unique within each write. A ``merge``
    function overrides both rules: it must reduce any subset of the table's rows to one per key.
    Large parts are bucketed by the first key column, which lets ``lookup`` prune buckets.
    """

    bucket_bytes = 512 << 20

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        empty_schema: StructType | str | None = None,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        least_buckets: int = 1,
    ):
        super().__init__(spark, path, empty_schema)
        self.keys = tuple(keys)
        self._merge = merge
        self._least_buckets = least_buckets

    def seed(self, rows: DataFrame, size: int = 0) -> None:
        """Write the initial rows (about ``size`` bytes) if the table is new; otherwise do nothing."""
        if self.is_new:
            self._write(
                rows.withColumn(WRITE_NO, F.lit(0)),
                0,
                0,
                buckets=self._buckets_for(size),
            )

    def upsert(self, rows: DataFrame, label: str = "") -> DataFrame:
        return self.append(rows, label)

    def changes(self) -> DataFrame:
        """Return the current row for each key written since the seed."""
        parts = [part for part in self._live() if part.last > 0]
        return self._winners(self._scan(parts).filter(F.col(WRITE_NO) > 0), parts).drop(
            WRITE_NO
        )

    def versions(self, after: int = 0) -> DataFrame:
        """Return the rows written after write number ``after`` (the seed by default), without deduplicating."""
        parts = [part for part in self._live() if part.last > after]
        return self._scan(parts).filter(F.col(WRITE_NO) > after).drop(WRITE_NO)

    def lookup(
        self,
        lookup_keys: DataFrame,
        crowded: bool = False,
        by: str | None = None,
        without: Sequence[str] = (),
    ) -> DataFrame:
        """Return the current rows that match ``lookup_keys`` on the first key column.

        Set ``crowded`` to use a salted join when the join key may be heavily skewed.
        ``by`` is an alternative join column, which must exist on both sides and be determined by
        the key. Columns listed in ``without`` are not read.
        """
        parts = self._live()
        if not parts:
            return self.read().drop(*without)
        join_key = by or self.keys[0]
        df = self._load(
            [
                folder
                for part in parts
                for folder in self._folders_with(lookup_keys, part)
            ]
        ).drop(*without)
        lookup_keys = lookup_keys.select(join_key).distinct()
        if crowded:
            matched = join_lookup(df, lookup_keys, join_key, self.keys, "left_semi")
        else:
            matched = df.join(lookup_keys, join_key, "left_semi")
        return self._winners(matched, parts).drop(WRITE_NO)

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(buckets)).alias("_bucket")

    def _folders_with(self, lookup_keys: DataFrame, part: _Part) -> list[str]:
        folder = self._folder(part)
        if part.buckets == 1:
            return [folder]
        bucket_ids = lookup_keys.agg(F.collect_set(self._bucket(part.buckets))).first()[
            0
        ]
        existing_names = set(files.list_dir(self.spark, folder))
        return [
            f"{folder}/{name}"
            for bucket in bucket_ids
            if (name := f"_bucket={bucket}") in existing_names
        ]

    def _winners(self, rows: DataFrame, parts: Sequence[_Part]) -> DataFrame:
        if self._merge:
            return self._merge(rows)
        return (
            get_latest_per_key(rows, self.keys, [WRITE_NO]) if len(parts) > 1 else rows
        )

    def _resolve(self, parts: Sequence[_Part]) -> DataFrame:
        if self._merge or len(parts) < 2:
            return self._winners(self._scan(parts), parts)
        # The oldest part is usually most of the table; it is not shuffled if the changed keys can be broadcast.
        *delta_parts, base_part = parts
        base = self._scan([base_part])
        changed = self._scan(delta_parts)
        unchanged = base.join(
            changed,
            [base[key].eqNullSafe(changed[key]) for key in self.keys],
            "left_anti",
        )
        return unchanged.unionByName(self._winners(changed, delta_parts))

    def _buckets_for(self, size: int) -> int:
        return max(self._least_buckets, math.ceil(size / self.bucket_bytes))

    def _save(self, rows: DataFrame, part: _Part) -> None:
        if part.buckets == 1:
            super()._save(rows, part)
            return
        # Unlike repartitioning, rebalancing splits a hot key's bucket across several tasks.
        bucketed = rows.select("*", self._bucket(part.buckets)).hint(
            "rebalance", "_bucket"
        )
        writer = bucketed.sortWithinPartitions("_bucket", *self.keys).write.options(
            **_SUCCESS_MARKER_OPTIONS
        )
        writer.partitionBy("_bucket").parquet(self._folder(part))
        if not any(
            name.startswith("_bucket=")
            for name in files.list_dir(self.spark, self._folder(part))
        ):
            # An empty partitioned write creates no data files, so write an empty file to preserve the schema.
            rows.limit(0).write.mode("append").parquet(self._folder(part))
