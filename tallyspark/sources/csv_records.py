"""CSV files read record by record, so that a broken line costs that line alone.

A record is a run of text that holds exactly the expected number of fields and ends with its line. Quoted
fields may hold separators, doubled quotes and line breaks. A line at which no record begins is
bad, and reading goes on with the next line. An open quote can therefore not swallow the rows after
it: a quoted text in which whole records stand is taken for such a quote.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import ship_package

#: A quoted text, other text that does not begin with a quote, or nothing.
_FIELD = r'("(?:[^"]++|"")*+"|[^",\r\n][^,\r\n]*+|)'
#: Rows handed on together.
_BATCH_ROWS = 10_000


def _value(field: str) -> str | None:
    """Text of a field: NULL where nothing stands, the text between the quotes of a quoted one."""
    if field.startswith('"'):
        return field[1:-1].replace('""', '"')
    return field or None


def records(text: str, columns: Sequence[str]) -> Iterator[tuple[list[str | None] | None, str]]:
    """(values, text) of each record but the header; values are None for a line that is no record."""
    record = re.compile(",".join([_FIELD] * len(columns)) + r"(?:\r?\n|\r?\Z)")
    found = record.match(text)
    at = found.end() if found and [_value(f) for f in found.groups()] == list(columns) else 0
    while at < len(text):
        found = record.match(text, at)
        if found and "\n" in found[0][:-1]:
            line = text.find("\n", at) + 1
            while 0 < line < found.end():
                if record.match(text, line):
                    found = None
                    break
                line = text.find("\n", line) + 1
        if found:
            yield [_value(f) for f in found.groups()], found[0].rstrip("\r\n")
            at = found.end()
        else:
            end = text.find("\n", at)
            end = len(text) if end < 0 else end
            if text[at:end].strip("\r"):
                yield None, text[at:end].rstrip("\r")
            at = end + 1


def read_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """All records of a CSV folder: ``columns`` as text, and ``line``, the whole record. Headers are left out.

    In rows that stand for a bad line all columns are NULL and ``bad`` is true. Each file is read by one task, as line
    breaks inside quotes leave no safe place to cut it; the jobs that write such folders bound the size of a file.
    """
    ship_package(spark)
    columns = list(columns)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["value"]:
                rows = []
                for values, line in records(text.as_py(), columns):
                    rows.append((values, line))
                    if len(rows) == _BATCH_ROWS:
                        yield packed(rows)
                        rows = []
                yield packed(rows)

    def packed(rows: list[tuple[list[str | None] | None, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v for v, _ in rows], pa.list_(pa.string())), pa.array([t for _, t in rows], pa.string())], names=["fields", "line"])

    parsed = spark.read.text(path, wholetext=True).mapInArrow(parse, "fields array<string>, line string")
    return parsed.select(*[F.get("fields", F.lit(k)).alias(c) for k, c in enumerate(columns)], "line", F.col("fields").isNull().alias("bad"))
