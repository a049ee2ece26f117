"""A table kept as Parquet files, streamed in the order of a column and in batches of bounded size.

Spark's file stream takes files as they come, which may be any order. This source plans each
micro-batch as the next stretch of the table by time or number, from the files' footers
alone, and every task reads one file's share of it. So a topic's records or a store's writes
come in the order in which they were made, however the files were written.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runnel.sources.store import epoch_micros

RECORDS_PER_BATCH = 5_000_000
_BEGINNING = -(1 << 63)


class Stretch(NamedTuple):
    """Part of a file whose records lie between two places of the order, with how many it holds."""

    path: str
    group: int
    first: int
    last: int
    records: int


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _place(value) -> int:
    """A timestamp in microseconds, or a number."""
    return value if isinstance(value, int) else pa.scalar(value, pa.timestamp("us", "UTC")).value


class Share(InputPartition):
    """What one task reads: some row groups of a file, and the bounds of the batch."""

    def __init__(self, path: str, groups: list[int], after: int, upto: int):
        self.path, self.groups, self.after, self.upto = path, groups, after, upto


class OrderedReader(DataSourceStreamReader):
    """Plans and reads batches. The end of the last planned batch is kept in a file of its own,
    because Spark doesn't tell a source where a resumed query stands when it asks for new data."""

    def __init__(self, options: dict[str, str], schema: StructType):
        self.path, self.order, self.progress = options["path"], options["order"], options["progress"]
        self.size, self.schema = int(options["recordsperbatch"]), to_arrow_schema(schema)
        self.last = int(options["before"]) - 1 if "before" in options else (1 << 63) - 1
        self.known: dict[str, list[Stretch]] = {}

    def _files(self) -> ds.Dataset:
        files, path = _located(self.path)
        return ds.dataset(path, filesystem=files, format="parquet", partitioning="hive")

    def _stretches(self) -> list[Stretch]:
        for fragment in self._files().get_fragments():
            if fragment.path not in self.known:
                self.known[fragment.path] = [self._stretch(fragment.path, number, fragment.metadata.row_group(number))
                                             for number in range(fragment.metadata.num_row_groups)]
        return [stretch for own in self.known.values() for stretch in own if stretch.records]

    def _stretch(self, path: str, number: int, group: pq.RowGroupMetaData) -> Stretch:
        if not group.num_rows:
            return Stretch(path, number, 0, 0, 0)
        column = next(c for c in map(group.column, range(group.num_columns)) if c.path_in_schema == self.order)
        if column.physical_type == "INT96" or not column.is_stats_set or not column.statistics.has_min_max:
            raise ValueError(f"{path} keeps no statistics of {self.order}; Spark writes them for numbers and, with "
                             "spark.sql.parquet.outputTimestampType set to TIMESTAMP_MICROS, for timestamps")
        return Stretch(path, number, _place(column.statistics.min), _place(column.statistics.max), group.num_rows)

    def _planned(self) -> int:
        files, path = _located(self.progress)
        if files.get_file_info(path).type == fs.FileType.NotFound:
            return _BEGINNING
        with files.open_input_stream(path) as f:
            return json.loads(f.read())["upto"]

    def initialOffset(self) -> dict:
        return {"upto": _BEGINNING}

    def latestOffset(self) -> dict:
        """The end of the next batch: as far as about the wanted number of records reach."""
        after = self._planned()
        ahead = [s for s in self._stretches() if s.last > after and s.first <= self.last]
        if not ahead or after >= self.last:
            return {"upto": after}

        def held(upto: int) -> float:  # records spread evenly over each stretch, as far as the footers tell
            return sum(s.records * min(1.0, (upto - max(s.first, after + 1) + 1) / (s.last - max(s.first, after + 1) + 1))
                       for s in ahead if s.first <= upto)
        low, high = max(after + 1, min(s.first for s in ahead)), min(self.last, max(s.last for s in ahead))
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if held(middle) <= self.size else (low, middle - 1)
        return {"upto": low}

    def partitions(self, start: dict, end: dict) -> list[Share]:
        after, upto = start["upto"], end["upto"]
        if upto > self._planned():
            files, path = _located(self.progress)
            files.create_dir(path.rsplit("/", 1)[0])
            with files.open_output_stream(path) as f:
                f.write(json.dumps({"upto": upto}).encode())
        shares: dict[str, list[int]] = {}
        for s in self._stretches():
            if s.first <= upto and s.last > after:
                shares.setdefault(s.path, []).append(s.group)
        return [Share(path, groups, after, upto) for path, groups in shares.items()]

    def read(self, partition: Share) -> Iterator[pa.RecordBatch]:
        fragment = next(f for f in self._files().get_fragments() if f.path == partition.path)
        of_path = ds.get_partition_keys(fragment.partition_expression)
        for batch in fragment.subset(row_group_ids=partition.groups).to_batches():
            place = batch.column(self.order)
            place = place.cast(pa.timestamp("us")).cast(pa.int64()) if pa.types.is_timestamp(place.type) else place
            batch = batch.filter(pc.and_(pc.greater(place, partition.after), pc.less_equal(place, partition.upto)))
            columns = [(batch.column(f.name) if f.name in batch.schema.names
                        else pa.array([of_path.get(f.name)] * len(batch))).cast(f.type) for f in self.schema]
            yield pa.RecordBatch.from_arrays(columns, schema=self.schema)


class OrderedFiles(DataSource):
    """``spark.readStream.format("ordered_files")``; see ``read_in_order`` for the options."""

    @classmethod
    def name(cls) -> str:
        return "ordered_files"

    def streamReader(self, schema: StructType) -> OrderedReader:
        return OrderedReader({k.lower(): v for k, v in self.options.items()}, schema)


def read_in_order(spark: SparkSession, path: str, progress: str, order: str, records_per_batch: int = RECORDS_PER_BATCH,
                  before: datetime | None = None) -> DataFrame:
    """A table's rows as a stream whose batches follow each other by ``order``.

    ``order`` names a column of timestamps or whole numbers without nulls, of which the files
    keep statistics; rows of equal value share a batch. Files may be added while the stream runs,
    if they hold later rows only. ``progress`` names a file that belongs to one query and must go
    with its checkpoint. Rows whose time is ``before`` or later are left for a later run. Stop the
    query with ``processAllAvailable`` and ``stop``: the ``availableNow`` trigger would end after one batch.
    """
    spark.dataSource.register(OrderedFiles)
    reader = spark.readStream.format("ordered_files").schema(spark.read.parquet(path).schema).options(
        order=order, progress=progress, recordsPerBatch=records_per_batch)
    if before is not None:
        reader = reader.option("before", epoch_micros(before))
    return reader.load(path)
