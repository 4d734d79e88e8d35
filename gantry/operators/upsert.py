"""Tables kept current by adding to them.

An update writes only the rows it brings, in a folder of its own number, and a reader takes
the latest version of each task. No stored file is ever replaced: an update that stops
halfway loses nothing, and one that is applied again adds rows that are already known.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gantry.operators.versions import latest_version
from gantry.sources.tables import complete_folders, path_exists

#: After so many updates the current rows are written out whole, so a read covers fewer than that.
COMPACT_EVERY = 32


class CurrentRows:
    """The latest version of every task over all updates merged into the folder ``path``."""

    def __init__(self, path: str, schema: StructType, compact_every: int = COMPACT_EVERY):
        self.changes, self.whole = f"{path}/changes", f"{path}/whole"
        self.schema = schema
        self.compact_every = compact_every

    def merge(self, update: DataFrame, number: int) -> None:
        """Add the rows of update ``number``; updates are numbered from 0 in the order they come."""
        latest_version(update.select(*self.schema.fieldNames())).write.mode("append").parquet(f"{self.changes}/number={number}")
        if (number + 1) % self.compact_every == 0:
            # A folder of its own for each attempt; one without its success mark is never read.
            self.read(update.sparkSession).write.parquet(f"{self.whole}/upto={number:012d}/{uuid.uuid4().hex}")

    def read(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, self.changes):
            return spark.createDataFrame([], self.schema)
        names = self.schema.fieldNames()
        changes = spark.read.parquet(self.changes)
        stored = complete_folders(spark, f"{self.whole}/upto=*/*")
        if not stored:
            return latest_version(changes.select(*names))
        newest = max(stored)
        upto = int(newest.split("/upto=")[-1].split("/")[0])
        later = changes.filter(F.col("number") > upto).select(*names)
        return latest_version(spark.read.parquet(newest).select(*names).unionByName(later))
