"""A user-written streaming source: a Parquet table served in order.

``OrderedTableSource`` (registered as ``ordered_table``) turns a table with
an increasing numeric column (``line_id``, ``seq``, ``step_id``) into a
replayable stream.  Offsets are values of that column: each micro-batch
covers the next range of it, ``(start, end]``, so micro-batches
arrive in order and a restart from the checkpoint resumes exactly after the
last committed value.  Files added while a stream runs are found at its next
micro-batch; their values must lie above those already there.  Each micro-batch is split into ``partitions`` value
ranges that executors read in parallel with Arrow, pushing the range filter
into the Parquet row groups.  The driver reads only footer statistics (the
column's minimum and maximum, and row counts), never table data.

Options:

* ``path`` - a Parquet file or folder (local path or any URI Arrow reads);
* ``order_column`` - the increasing column;
* ``step`` - the most that a micro-batch covers in order-column units;
* ``rows`` - about how many rows a micro-batch holds, however wide the gaps
  between values are (default without either: the whole table in one micro-batch);
* ``partitions`` - read tasks per micro-batch (default 8);
* ``stop_at`` - pretend no value above this has arrived yet (to stop a
  stream part way and resume it later).

Stopping is ``query.stop()``; the source holds no resources between calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType


def _dataset(path: str):
    import pyarrow.dataset as ds
    # Spark stores timestamps as INT96 by default, which Arrow would read as nanoseconds, a unit that Spark does not take.
    return ds.dataset(path, format=ds.ParquetFileFormat(coerce_int96_timestamp_unit="us"))


def row_groups(path: str, column: str, known: set[str] | None = None) -> list[tuple[int, int, int]]:
    """``(minimum, maximum, rows)`` of ``column`` in every Parquet row group, from footers only.

    Files in ``known`` are left out; the others are added to it.
    """
    found = []
    known = set() if known is None else known
    for fragment in _dataset(path).get_fragments():
        if fragment.path in known:
            continue
        known.add(fragment.path)
        metadata = fragment.metadata
        index = metadata.schema.to_arrow_schema().get_field_index(column)
        for rg in range(metadata.num_row_groups):
            group = metadata.row_group(rg)
            if not group.num_rows:
                continue
            stats = group.column(index).statistics
            if stats is None or not stats.has_min_max:
                raise ValueError(f"{path}: no statistics for {column}")
            found.append((int(stats.min), int(stats.max), group.num_rows))
    return found


def rows_upto(groups: list[tuple[int, int, int]], value: int) -> int:
    """About how many rows lie at or below ``value``, taking each row group as evenly filled."""
    return sum(rows if value >= high else rows * (value - low + 1) // (high - low + 1)
               for low, high, rows in groups if value >= low)


def value_at(groups: list[tuple[int, int, int]], rows: int, low: int, high: int) -> int:
    """The smallest value in ``low..high`` with about ``rows`` rows at or below it, else ``high``."""
    while low < high:
        middle = (low + high) // 2
        if rows_upto(groups, middle) >= rows:
            high = middle
        else:
            low = middle + 1
    return high


class RangePartition(InputPartition):
    def __init__(self, low: int, high: int):
        super().__init__((low, high))
        self.low = low
        self.high = high


class OrderedTableReader(DataSourceStreamReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self.path = options["path"]
        self.column = options["order_column"]
        self.columns = schema.fieldNames()
        self.known: set[str] = set()
        self.groups = row_groups(self.path, self.column, self.known)
        self.low = min((group[0] for group in self.groups), default=0)
        self.high = max((group[1] for group in self.groups), default=-1)
        self.step = int(options["step"]) if "step" in options else None
        self.rows = int(options["rows"]) if "rows" in options else None
        self.partitions_per_batch = int(options.get("partitions", 8))
        self.stop_at = int(options["stop_at"]) if "stop_at" in options else None
        self.planned = None

    def initialOffset(self) -> dict:
        return {"pos": self.low - 1}

    def latestOffset(self) -> dict:
        # Rate limit: each call plans one more step after the last planned
        # (or committed) position; the query replans a pending batch through
        # partitions() after a restart, which moves that position forward.
        added = row_groups(self.path, self.column, self.known)
        self.groups += added
        self.high = max([self.high, *(group[1] for group in added)])
        end = self.high if self.stop_at is None else min(self.high, self.stop_at)
        start = self.planned if self.planned is not None else self.low - 1
        if self.step is not None:
            end = min(end, start + self.step)
        if self.rows is not None and start < end:
            end = value_at(self.groups, rows_upto(self.groups, start) + self.rows, start + 1, end)
        self.planned = max(start, end)
        return {"pos": self.planned}

    def partitions(self, start: dict, end: dict):
        low, high = int(start["pos"]), int(end["pos"])
        if self.planned is None or self.planned < high:
            self.planned = high
        if high <= low:
            return []
        # Ranges of about equal numbers of rows, however unevenly the values lie.
        before, n = rows_upto(self.groups, low), self.partitions_per_batch
        rows = rows_upto(self.groups, high) - before
        cuts = sorted({low, high, *(value_at(self.groups, before + rows * i // n, low, high) for i in range(1, n))})
        return [RangePartition(first, last) for first, last in zip(cuts, cuts[1:], strict=False)]

    def read(self, partition: RangePartition):
        import pyarrow.dataset as ds
        field = ds.field(self.column)
        wanted = (field > partition.low) & (field <= partition.high)
        for batch in _dataset(self.path).to_batches(columns=self.columns, filter=wanted):
            if batch.num_rows:
                yield batch

    def commit(self, end: dict) -> None:
        # Never plan below what the query has committed.
        committed = int(end["pos"])
        if self.planned is None or self.planned < committed:
            self.planned = committed


class OrderedTableSource(DataSource):
    """A Parquet table as a stream in order of one increasing column."""

    @classmethod
    def name(cls) -> str:
        return "ordered_table"

    def schema(self) -> StructType:
        from pyspark.sql.pandas.types import from_arrow_schema
        return from_arrow_schema(_dataset(self.options["path"]).schema)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return OrderedTableReader(schema, self.options)


def ordered_stream(spark: SparkSession, path: str, order_column: str, step: int | None = None,
                   partitions: int = 8, stop_at: int | None = None, schema: str | None = None, rows: int | None = None) -> DataFrame:
    """Register the source (once per session) and open a stream over ``path``."""
    spark.dataSource.register(OrderedTableSource)
    reader = (spark.readStream.format("ordered_table").option("path", path)
              .option("order_column", order_column).option("partitions", str(partitions)))
    if schema is not None:
        reader = reader.schema(schema)
    if step is not None:
        reader = reader.option("step", str(step))
    if rows is not None:
        reader = reader.option("rows", str(rows))
    if stop_at is not None:
        reader = reader.option("stop_at", str(stop_at))
    return reader.load()
