"""Session logs in users' home folders, read into the numbered lines that all log parsers take.

Spark's own file readers skip files and folders whose names begin with a dot or an underscore, and
every assistant keeps its logs in such a folder. So tasks list the assistants' folders and read the
files themselves, as streams, from any storage that Arrow opens.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenscope import PROVIDERS
from tokenscope.operators.logs import is_session_log
from tokenscope.session import checkpointed

LINES = "provider_id string, source_file string, line_no int, line string"
CHUNK_BYTES = 1 << 20


def assistant_folders(spark: SparkSession, storage: fs.FileSystem, top: str) -> DataFrame:
    """``provider_id`` and ``folder`` of every assistant's folder below ``top``; these folders are not entered.

    The tree is listed level by level, each by tasks that expand the folders of the level above.
    """
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["folder"].to_pylist():
                inside = [x for x in storage.get_file_info(fs.FileSelector(path)) if x.type == fs.FileType.Directory]
                names = [x.base_name.removeprefix(".") if x.base_name.startswith(".") else None for x in inside]
                yield pa.RecordBatch.from_pydict({"provider_id": pa.array([n if n in PROVIDERS else None for n in names], pa.string()),
                                                  "folder": pa.array([x.path for x in inside], pa.string())})

    level, found = spark.createDataFrame([(top,)], "folder string"), []
    while True:
        below = checkpointed(level.repartition("folder").mapInArrow(expand, "provider_id string, folder string"))
        found.append(below.where("provider_id is not null"))
        level = below.where("provider_id is null").select("folder")
        if level.isEmpty():
            return reduce(DataFrame.unionByName, found)


def text_lines(chunks: Iterator[bytes]) -> Iterator[str]:
    """The lines of a UTF-8 file, without their ends; what can't be decoded becomes U+FFFD."""
    decoder, rest = codecs.getincrementaldecoder("utf-8")("replace"), ""
    for chunk in chunks:
        # The last line may go on in the next chunk, and so may a line end of two characters.
        *lines, rest = (rest + decoder.decode(chunk)).splitlines(keepends=True) or [""]
        yield from (x.splitlines()[0] for x in lines)
    yield from (rest + decoder.decode(b"", True)).splitlines()


def _chunks(storage: fs.FileSystem, path: str) -> Iterator[bytes]:
    with storage.open_input_stream(path, compression=None) as file:
        while chunk := file.read(CHUNK_BYTES):
            yield chunk


def read_log_folder(spark: SparkSession, root: str) -> DataFrame:
    """One row per line of every session log below ``root``: ``provider_id, source_file, line_no, line``.

    ``source_file`` is the path below ``root``. Lines count from 0, blank ones too. A ``.json`` file is one
    line, with its line ends. Empty files give no rows.
    """
    storage, top = fs.FileSystem.from_uri(root)
    top = top.rstrip("/")

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for provider, folder in zip(*(c.to_pylist() for c in batch.columns)):
                paths = [x.path[len(top):] for x in storage.get_file_info(fs.FileSelector(folder, recursive=True)) if x.type == fs.FileType.File]
                paths = ["/" + x.lstrip("/") for x in paths]
                yield pa.RecordBatch.from_pydict({"provider_id": pa.array([provider] * len(paths), pa.string()), "source_file": pa.array(paths, pa.string())})

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for provider, path in zip(*(c.to_pylist() for c in batch.columns)):
                chunks = _chunks(storage, top + path)
                whole = b"".join(chunks).decode("utf-8", "replace") if path.endswith(".json") else None
                lines = text_lines(chunks) if whole is None else iter([whole] if whole else [])
                yield from _numbered(provider, path, lines)

    files = assistant_folders(spark, storage, top or "/").repartition("folder").mapInArrow(list_files, "provider_id string, source_file string")
    logs = files.where(is_session_log(F.col("provider_id"), F.col("source_file")))
    return logs.repartition("source_file").mapInArrow(read_files, LINES)


def _numbered(provider: str, path: str, lines: Iterator[str]) -> Iterator[pa.RecordBatch]:
    """Batches of about ``CHUNK_BYTES`` characters."""
    held, size, first = [], 0, 0
    for line in lines:
        held.append(line)
        size += len(line)
        if size >= CHUNK_BYTES or len(held) >= 10_000:
            yield _batch(provider, path, first, held)
            held, size, first = [], 0, first + len(held)
    if held:
        yield _batch(provider, path, first, held)


def _batch(provider: str, path: str, first: int, lines: list[str]) -> pa.RecordBatch:
    n = len(lines)
    columns = [pa.array([provider] * n), pa.array([path] * n), pa.array(range(first, first + n), pa.int32()), pa.array(lines, pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["provider_id", "source_file", "line_no", "line"])
