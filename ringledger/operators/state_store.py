"""A keyed state table stored bucketed by its key.

Each version of the table is written with ``bucketBy(buckets, key)``, so a
merge joins the stored version to a batch of deliveries without shuffling
the stored rows: only the batch is hash-partitioned into the same buckets.
The merged rows come out of the join already partitioned by bucket, so the
new version is written one file per bucket with no further shuffle.  Every
version is a new external table under the store's folder; the previous one
is left in place, so a failed merge never damages the last good version.  A
later run, also in a new session, goes on from the last complete version.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringledger.operators.versions import latest_versions
from ringledger.sources.tables import complete_folders


class BucketedState:
    """Versions of a table keyed by ``key`` with a ``version`` column."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str = "contact_id",
                 version: str = "last_update_timestamp", buckets: int | None = None):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.key, self.version = key, version
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        self._prefix = "state_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]
        self._replaced: list[str] = []
        self._n, self.table = -1, ""  # number and table of the current version
        stored = [m for m in map(re.compile(rf"{self._prefix}_v(\d+)_b(\d+)_\w+").fullmatch, complete_folders(spark, self.root)) if m]
        if stored:
            self._open(max(stored, key=lambda m: int(m[1])))
        else:
            self._write(spark.createDataFrame([], schema))

    def _open(self, stored: re.Match) -> None:
        """Register a stored version, which keeps the number of buckets it was written with."""
        self.table, self._n, self.buckets = stored[0], int(stored[1]), int(stored[2])
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        location = f"{self.root}/{self.table}".replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({columns}) USING parquet "
                       f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.buckets} BUCKETS LOCATION '{location}'")

    @property
    def number(self) -> int:
        """How many merges the current version holds."""
        return self._n

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def _write(self, df: DataFrame) -> None:
        name = f"{self._prefix}_v{self._n + 1}_b{self.buckets}_{uuid.uuid4().hex[:8]}"
        (df.select(*self.schema.fieldNames()).write.mode("errorifexists")
         .bucketBy(self.buckets, self.key).sortBy(self.key)
         .option("path", f"{self.root}/{name}")
         .saveAsTable(name))
        self._replaced += [self.table] if self.table else []
        self._n, self.table = self._n + 1, name

    def merge(self, deliveries: DataFrame) -> DataFrame:
        """Merge deliveries into a new version and return the changes.

        Per key, a later version replaces the stored row; an equal or older
        one changes nothing, so merging the same deliveries again is a no-op.
        The returned rows are the versions that became current, with the
        rows they replaced in ``_old_`` columns (NULL for new keys); they are
        read against the previous version, which stays in place.
        """
        cols = self.schema.fieldNames()
        batch = latest_versions(deliveries.select(*cols), self.key, self.version)
        old = self.read().select(*[F.col(c).alias(f"_old_{c}") for c in cols])
        joined = old.join(batch, old[f"_old_{self.key}"] == batch[self.key], "full")
        take_new = (F.col(self.key).isNotNull()
                    & (F.col(f"_old_{self.key}").isNull()
                       | (F.col(self.version) > F.col(f"_old_{self.version}"))))
        self._write(joined.select(*[F.when(take_new, F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c)
                                    for c in cols]))
        return joined.where(take_new)

    def release_old_versions(self) -> None:
        """Drop the catalog entries of superseded versions.  The tables are
        external, so their files stay where they were written."""
        for name in self._replaced:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
