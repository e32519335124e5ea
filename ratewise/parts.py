"""A stored table in parts, of which an update rewrites only those it touches.

Rows are dealt to parts by a hash of their key columns.  A small file lists the folder of every part, so
the table changes in one step once all new parts are written, a broken-off update changes nothing, and
DataFrames read before it stay readable.
"""

from __future__ import annotations

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .store import CURRENT, Store

PART = "part"


class PartedTable:
    """Table `name` of a store, with one row per key or none."""

    def __init__(self, store: Store, name: str, schema: str, keys: list[str], n_parts: int = 64):
        self.store, self.schema, self.keys = store, schema, keys
        self.root = f"{store.root}/{name}"
        lines = store._read_lines(f"{self.root}/{CURRENT}")
        # The number of parts is fixed when the table is first written.
        self.n_parts = int(lines[0]) if lines else n_parts
        self.folders: dict[int, str] = dict((int(part), folder) for part, folder in (x.split(" ") for x in lines[1:])) if lines else {}

    def part(self) -> Column:
        """The part that a row belongs to."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.n_parts)).cast("int")

    def parts_of(self, rows: DataFrame) -> list[int]:
        """Parts that hold keys of `rows`; at most as many numbers as the table has parts."""
        return sorted(r[0] for r in rows.select(self.part()).distinct().collect())

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        """Rows of the given parts, or all."""
        wanted = self.folders if parts is None else set(parts) & self.folders.keys()
        paths = [f"{self.root}/{self.folders[p]}/{PART}={p}" for p in sorted(wanted)]
        spark = self.store.spark
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, parts: Iterable[int] | None = None) -> None:
        """Make `rows` the whole content of the given parts, or of the table; other parts stay untouched."""
        version = uuid4().hex
        parts = set(range(self.n_parts)) if parts is None else set(parts)
        if parts:
            columns = self.store.spark.createDataFrame([], self.schema).columns
            dealt = rows.select(*columns, self.part().alias(PART)).repartition(PART)
            dealt.write.partitionBy(PART).parquet(f"{self.root}/{version}")
        fs, base = self.store._fs(f"{self.root}/{version}")
        written = {int(f.getPath().getName().partition("=")[2]) for f in fs.listStatus(base) if f.isDirectory()} if parts else set()
        self.folders = {p: f for p, f in self.folders.items() if p not in parts} | dict.fromkeys(written, version)
        self.store._write_lines(f"{self.root}/{CURRENT}", [str(self.n_parts), *[f"{p} {f}" for p, f in sorted(self.folders.items())]])
