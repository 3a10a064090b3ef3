"""Helpers shared by the training-data operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sparkmart.sources.tables import source_scan

#: Environment variable naming the folder of public vocabulary files.
TOKENIZER_DIR = "TOKENIZER_DIR"


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table under ``root``."""
    return source_scan(spark, root, "documents")


def vocabulary_bytes(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, read once where the job is planned and sent
    along with the tasks (a few MB at most), so executors need no local copy."""
    with open(os.path.join(folder or os.environ[TOKENIZER_DIR], name), "rb") as file:
        return file.read()


def map_partitions(frame: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                   schema: str) -> DataFrame:
    """Turn each partition's stream of Arrow batches into another. Python workers
    look for this package where it lies on the submitting machine; where executors
    do not have it there, it has to be sent with the job (``--py-files``)."""
    frame.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return frame.mapInArrow(run, schema)


def map_batches(frame: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], dict]], schema: str) -> DataFrame:
    """Map Arrow batches. ``start`` runs once per task and returns the function
    that turns a batch into the columns of ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = start()
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(convert(batch))

    return map_partitions(frame, run, schema)


def free_name(frame: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``frame`` has it."""
    taken = {name.lower() for name in frame.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
