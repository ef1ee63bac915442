"""Tables that change by whole versions.

A version is a small file that lists the folders of the table's parts. A landing writes new folders
beside the old ones and then publishes the next version in one step, so readers see all of a landing or
nothing of it, and earlier versions stay readable. Only parts that a landing touches are written again.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from tickweave.sources.paths import names, publish

PART = "land_part"


@dataclass
class Staged:
    """Rows written aside, not yet part of the table: the folder of each part, and the column that deals rows to parts."""
    parts: dict[str, str]
    schema: T.StructType
    part: Column


class VersionedTable:
    """The table in the folder ``path``, which starts empty."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def version(self) -> int:
        """The number of the newest version; 0 before the first landing."""
        return max((int(n) for n in names(os.path.join(self.path, "versions")) if n.isdigit()), default=0)

    def _file(self, version: int) -> str:
        return os.path.join(self.path, "versions", f"{version:012d}")

    def contents(self, version: int) -> tuple[dict[str, str], T.StructType | None]:
        """The folder of each part in a version, and the table's columns."""
        if not version:
            return {}, None
        found = json.loads(self.spark.read.text(self._file(version), wholetext=True).first()[0])
        return found["parts"], T.StructType.fromJson(found["schema"])

    def _rows(self, parts: Collection[str], schema: T.StructType) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[os.path.join(self.path, p) for p in parts])

    def read(self, wanted: Callable[[str], bool] | None = None, version: int | None = None) -> DataFrame:
        """The rows of a version, by default the newest; of parts whose names are ``wanted`` only, if given."""
        parts, schema = self.contents(self.version() if version is None else version)
        if schema is None:
            raise FileNotFoundError(f"nothing has landed in {self.path}")
        return self._rows([folder for name, folder in parts.items() if wanted is None or wanted(name)], schema)

    def stage(self, rows: DataFrame, part: Column) -> Staged:
        """Write ``rows`` aside. ``part`` names the part of each row, from its columns.

        Rows are dealt out by part first, a large part to several tasks: a task that made the rows
        and sorted them by part as well would hold them twice, and write a file for every part.
        """
        folder = os.path.join("data", uuid.uuid4().hex)
        rows.withColumn(PART, part).hint("rebalance", PART).write.partitionBy(PART).parquet(os.path.join(self.path, folder))
        found = {n.split("=", 1)[1]: os.path.join(folder, n) for n in names(os.path.join(self.path, folder)) if n.startswith(PART)}
        return Staged(found, T.StructType([T.StructField(f.name, f.dataType, True) for f in rows.schema.fields]), part)

    def staged_rows(self, staged: Staged) -> DataFrame:
        return self._rows(staged.parts.values(), staged.schema)

    def commit(self, staged: Staged, resolve: Callable[[DataFrame], DataFrame], also: Collection[str] = ()) -> DataFrame:
        """Publish the next version with the staged rows and return its rows.

        Parts that hold rows already, and those named in ``also``, are merged: ``resolve`` gets their old and
        new rows together and returns what stays. Staged rows are taken as resolved among themselves. If
        another landing was published meanwhile, FileExistsError is raised and the table stays as it was.
        """
        version = self.version()
        parts, _ = self.contents(version)
        merged = [p for p in {*staged.parts, *also} if p in parts]
        new = dict(staged.parts)
        if merged:
            # A staged row may belong to a part without old rows and still replace a row in another one.
            mixed = set(staged.parts) if also else set(staged.parts) & set(merged)
            rows = self._rows([parts[p] for p in merged] + [new.pop(p) for p in mixed], staged.schema)
            new |= self.stage(resolve(rows), staged.part).parts
        kept = {p: folder for p, folder in parts.items() if p not in merged} | new
        publish(json.dumps({"schema": staged.schema.jsonValue(), "parts": kept}), self._file(version + 1))
        return self.read(version=version + 1)

    def land(self, rows: DataFrame, part: Column, resolve: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Merge ``rows`` into the table and return the new version's rows."""
        return self.commit(self.stage(rows, part), resolve)
