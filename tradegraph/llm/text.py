"""Arrow plumbing and word splitting shared by the text operators."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

# A tokenizer that keeps white space never joins a visible character to the blank after it.
PIECES = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
RARE_SPACE = re.compile("[\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]")
AFTER_VISIBLE = re.compile(r"(?<=\S)(?= )")


def ascii_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space (blank, tab to carriage return), as UTF-8."""
    return text.encode().split() if text else []


def pieces(text: str) -> list[str]:
    """Cut ``text`` where no byte-level token can cross, keeping blanks before each word."""
    return AFTER_VISIBLE.split(text) if RARE_SPACE.search(text) else PIECES.findall(text)


def release_memory() -> None:
    """Return freed memory to the system, since Spark keeps a Python worker and what it holds for later tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_columns(df: DataFrame, inputs: list[str], schema: StructType, start: Callable[[], Callable[..., dict]]) -> DataFrame:
    """Run Python over Arrow batches holding only the named columns.

    ``start`` is called once per task and returns the function that turns the columns of a
    batch into a dict of output columns.
    """
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for batch in batches:
            yield pa.RecordBatch.from_pydict(step(*batch.columns), schema=arrow)
            del batch
            release_memory()

    return df.select(*inputs).mapInArrow(run, schema)


def keep_rows(df: DataFrame, column: str, start: Callable[[], Callable[[pa.Array], list[bool]]]) -> DataFrame:
    """Rows of ``df`` whose ``column`` passes the Python test; every column stays as it is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = start()
        for batch in batches:
            yield batch.filter(pa.array(test(batch.column(batch.schema.get_field_index(column))), pa.bool_()))
            del batch
            release_memory()

    return df.mapInArrow(run, df.schema)


def key_field(df: DataFrame, name: str = "doc_id") -> StructField:
    """The key column's field, so results keep the type of the input's key."""
    return StructField(name, df.schema[name].dataType)


class SharedFile:
    """A small local file of the driver (a vocabulary), sent to every executor once."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as source:
            content = source.read()
        self.digest = hashlib.sha256(content).hexdigest()
        self.content = spark.sparkContext.broadcast(content)

    def build(self, kind: type):
        """``kind(content)``, kept by the Python worker for its later tasks."""
        key = (kind, self.digest)
        if key not in BUILT:
            BUILT[key] = kind(self.content.value.decode())
        return BUILT[key]

    def __getstate__(self):
        return {"digest": self.digest, "content": self.content}


BUILT: dict = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
