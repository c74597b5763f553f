"""Text logs that grow in place, read as a stream.

Spark's own file stream takes a file once, as it is when first seen. This source remembers how many
bytes of every file have been delivered, up to the end of a complete line, and goes on from there. The
file positions are stored in the query's checkpoint with every batch.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tremolo.functions.names import file_name
from tremolo.session import local_path, ship_package

#: Bytes that a task reads, and those looked at together for the last line end of a file.
TASK_BYTES, BLOCK_BYTES = 32 << 20, 64 << 10
#: Lines in an Arrow batch.
LINES = 10_000

LINE_SCHEMA = "file string, position bigint, line string"
NUMBERED_SCHEMA = "file string, line_no bigint, line string"


def last_line_end(file: io.BufferedIOBase, size: int) -> int:
    """Bytes up to the end of the last complete line within the first ``size``; 0 if there is none."""
    end = size
    while end > 0:
        start = max(0, end - BLOCK_BYTES)
        file.seek(start)
        found = file.read(end - start).rfind(b"\n")
        if found >= 0:
            return start + found + 1
        end = start
    return 0


class GrowingLinesReader(DataSourceStreamReader):
    """Lines appended to the files of a folder; an offset is the number of bytes delivered of each file."""

    def __init__(self, folder: str):
        self.folder = folder
        self.seen: dict[str, tuple[int, int]] = {}

    def _files(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(local_path(self.folder))

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        files, root = self._files()
        for info in files.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True)):
            if info.type != fs.FileType.File or info.base_name.startswith((".", "_")):
                continue
            if self.seen.get(info.path, (-1, 0))[0] != info.size:
                with files.open_input_file(info.path) as file:
                    self.seen[info.path] = info.size, last_line_end(file, info.size)
        return {path: end for path, (_, end) in self.seen.items() if end}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        """Ranges of files, small ones together. One file's lines stay in one task."""
        groups, room = [], 0
        for path, stop in sorted(end.items()):
            size = stop - start.get(path, 0)
            if size <= 0:
                continue
            if size > room:
                groups.append([])
                room = TASK_BYTES
            groups[-1].append((path, start.get(path, 0), stop))
            room -= size
        return [InputPartition(group) for group in groups]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        files, _ = self._files()
        for path, position, stop in partition.value:
            with files.open_input_file(path) as file:
                file.seek(position)
                buffered, positions, lines = io.BufferedReader(file, BLOCK_BYTES), [], []
                while position < stop:
                    line = buffered.readline()
                    positions.append(position)
                    lines.append(line.rstrip(b"\r\n").decode("utf-8", "replace"))
                    position += len(line)
                    if len(lines) == LINES or position >= stop:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([path] * len(lines)), pa.array(positions, pa.int64()), pa.array(lines)],
                            ["file", "position", "line"],
                        )
                        positions, lines = [], []


class GrowingLines(DataSource):
    """Streaming source ``growing_lines``; the option ``path`` names the folder."""

    @classmethod
    def name(cls) -> str:
        return "growing_lines"

    def schema(self) -> str:
        return LINE_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return GrowingLinesReader(self.options["path"])


def growing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream of file, position (in bytes) and line, for all files under ``folder``, complete lines only.

    A file must only ever be appended to. Files can appear at any time.
    """
    ship_package(spark)
    spark.dataSource.register(GrowingLines)
    return spark.readStream.format("growing_lines").option("path", folder).load()


def number_lines(lines: DataFrame) -> DataFrame:
    """Replace the position by the line's number in its file, from 0.

    The state of a file is the number of lines delivered so far. A file's new lines of one batch are held
    together in memory.
    """

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first = state.get[0] if state.exists else 0
        rows = pd.concat(batches).sort_values("position")
        state.update((first + len(rows),))
        yield pd.DataFrame({"file": key[0], "line_no": range(first, first + len(rows)), "line": rows["line"].to_numpy()})

    return lines.groupBy("file").applyInPandasWithState(
        update, NUMBERED_SCHEMA, "lines bigint", "append", GroupStateTimeout.NoTimeout
    )


def growing_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Power log lines ``value,source`` of all devices as they are written, each exactly once.

    A device's log is named by its id. Returns device_id, line_no, source and value; a value of ``nan``, or one
    that is no number, is NULL.
    """
    lines = number_lines(growing_lines(spark, folder))
    value = F.substring_index("line", ",", 1).try_cast("double")
    return lines.select(
        F.substring_index(file_name("file"), ".", 1).cast("long").alias("device_id"), "line_no",
        F.expr("substr(line, instr(line, ',') + 1)").alias("source"),
        F.when(~F.isnan(value), value).alias("value"),
    )
