"""A keyed Parquet table that merges batches of rows, each exactly once.

Without a table format that supports MERGE, a batch is written as it is: ``<path>/data/version=N``
holds its rows and ``<path>/commits/version=N`` marks it complete. So a merge costs what the
batch costs. Readers fold the batches since the last whole version into it; every ``FOLDED``
versions, a merge writes the whole table instead, which bounds what a reader has to fold.

Only committed versions count: a job that stops halfway leaves the table as it was, and the
retry overwrites its own partial output. Versions are numbered by batch id. A batch whose id is
committed already is skipped, which makes each batch apply exactly once across restarts. Old
versions stay in place as history; retention is left to the folder's owner.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FOLDED = 8


class KeyedTable:
    """A table at ``path`` with the given ``schema``. ``combine`` merges a batch into the rows
    before it; merging batch after batch must give the table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        self.combine = combine

    def _commits(self) -> dict[int, bool]:
        """The committed versions in order, each with whether it holds the whole table."""
        try:
            commits = self.spark.read.schema("whole BOOLEAN, version BIGINT").json(f"{self.path}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {row["version"]: row["whole"] for row in commits.orderBy("version").collect()}

    def latest_version(self) -> int | None:
        """The highest committed version, or None for a new table."""
        return max(self._commits(), default=None)

    def _pending(self, commits: dict[int, bool]) -> list[int]:
        """The last whole version and the batches after it."""
        start = max((version for version, whole in commits.items() if whole), default=None)
        return [version for version in commits if start is None or version >= start]

    def _rows(self, commits: dict[int, bool]) -> DataFrame:
        data = [
            self.spark.read.schema(self.schema).parquet(f"{self.path}/data/version={version}")
            for version in self._pending(commits)
        ]
        return reduce(self.combine, data) if data else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """The rows after the latest committed version (none for a new table)."""
        return self._rows(self._commits())

    def merge(self, batch: DataFrame, version: int) -> bool:
        """Merge ``batch``, which has one row per key, as ``version``.

        Returns False, writing nothing, unless ``version`` is newer than all committed ones."""
        commits = self._commits()
        if version <= max(commits, default=version - 1):
            return False
        whole = not commits or len(self._pending(commits)) > FOLDED
        rows = self.combine(self._rows(commits), batch) if whole and commits else batch
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/data/version={version}")
        marker = self.spark.createDataFrame([(whole,)], "whole BOOLEAN")
        marker.write.mode("overwrite").json(f"{self.path}/commits/version={version}")
        return True


def replace_by_key(key: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge that keeps, per key, the batch row when the batch has one and
    the table's row otherwise (the batch holds the new values of its keys).
    Both sides are read once, in one aggregation keyed by ``key``."""

    def combine(current: DataFrame, batch: DataFrame) -> DataFrame:
        values = [c for c in current.columns if c not in key]
        tagged = current.withColumn("__new", F.lit(0)).unionByName(
            batch.select(*current.columns).withColumn("__new", F.lit(1))
        )
        latest = tagged.groupBy(*key).agg(
            F.max_by(F.struct(*values), F.col("__new")).alias("__row")
        )
        return latest.select(*key, *[F.col(f"__row.{c}").alias(c) for c in values])

    return combine
