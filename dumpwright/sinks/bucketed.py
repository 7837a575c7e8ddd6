"""Parquet tables bucketed by their key, for keyed loads that neither shuffle nor rewrite what is stored.

Rows lie in one folder per bucket, ``part=0``, ``part=1``..., by Spark's hash
of the key.  The session's catalog is told how the files are bucketed, so a
join on the key shuffles the incoming rows only, to the buckets they belong
to.  A merge writes the next snapshot with the changed buckets alone: the
others stay where an earlier snapshot put them.

As with :class:`ParquetTable`, a snapshot counts once its marker file is
written, last.  An interrupted merge is thus never seen.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dumpwright.sinks import fs
from dumpwright.sinks.parquet import _COMMITTED, ParquetTable

_MERGED = "_merged"
_BUCKETS = "_buckets="


@dataclass
class BucketedTable(ParquetTable):
    """A table with one row per ``key``.

    The number of buckets is the session's number of shuffle partitions when
    the table is first written, or replaced as a whole.
    """

    key: str = "id"

    def _state(self) -> tuple[str | None, int, dict[int, str]]:
        """The latest snapshot's folder, the number of buckets and the folder of each bucket with rows."""
        latest, buckets, parts = None, 0, {}
        for number in sorted(self._numbers()):
            path = self._path(number)
            names = [name for name, _, _, _ in fs.list_dir(self.spark, path)]
            if _COMMITTED in names:
                parts = {}
                buckets = int(next(n for n in names if n.startswith(_BUCKETS)).removeprefix(_BUCKETS))
            elif _MERGED not in names:
                continue
            latest = path
            parts.update({int(n[5:]): f"{path}/{n}" for n in names if n.startswith("part=")})
        return latest, buckets, parts

    def current_path(self) -> str | None:
        return self._state()[0]

    def buckets(self) -> int:
        """Number of buckets; that of a table to be written, if there is none yet."""
        return self._state()[1] or int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _part(self, buckets: int) -> Column:
        """The bucket of a row, as Spark computes it."""
        return F.pmod(F.hash(self.key), F.lit(buckets)).alias("part")

    def _registered(self, path: str, buckets: int, parts: dict[int, str]) -> str:
        """Name of the catalog's table over these folders; equal folders share one."""
        state = repr((fs.qualified(self.spark, path), buckets, sorted(parts.items())))
        name = f"dumpwright_{hashlib.sha256(state.encode()).hexdigest()[:24]}"
        if not self.spark.catalog.tableExists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns}, part INT) USING parquet PARTITIONED BY (part) "
                f"CLUSTERED BY (`{self.key}`) INTO {buckets} BUCKETS LOCATION '{path}'")
            if parts:
                self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS " + " ".join(
                    f"PARTITION (part={k}) LOCATION '{folder}'" for k, folder in parts.items()))
        return name

    def read(self, parts: list[int] | None = None) -> DataFrame:
        """The rows of the table, or of some buckets only; no other bucket is read then."""
        path, buckets, folders = self._state()
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        name = self._registered(path, buckets, folders)
        # Another session, such as that of a stream, may have added files that this one has not listed.
        self.spark.catalog.refreshTable(name)
        rows = self.spark.table(name)
        return (rows if parts is None else rows.where(F.col("part").isin(parts))).select(*self.schema.fieldNames())

    def _insert(self, df: DataFrame, path: str, buckets: int, parts: dict[int, str]) -> None:
        rows = self._aligned(df).repartition(buckets, self.key)
        rows.select("*", self._part(buckets)).write.insertInto(self._registered(path, buckets, parts))

    def append(self, df: DataFrame) -> None:
        """Append rows of keys that the table does not hold."""
        path, buckets, parts = self._state()
        if path is None:
            path, buckets = self._next_path(), self.buckets()
            fs.touch(self.spark, f"{path}/{_BUCKETS}{buckets}")
            fs.touch(self.spark, f"{path}/{_COMMITTED}")
        self._insert(df, path, buckets, parts)

    def replace(self, df: DataFrame) -> None:
        path, buckets = self._next_path(), int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        fs.touch(self.spark, f"{path}/{_BUCKETS}{buckets}")
        self._insert(df, path, buckets, {})
        fs.touch(self.spark, f"{path}/{_COMMITTED}")

    def changed_parts(self, keys: DataFrame) -> list[int]:
        """The buckets that hold these keys (column ``key``): one number each, however many keys."""
        return [r[0] for r in keys.select(self._part(self.buckets())).distinct().collect()]

    def replace_parts(self, df: DataFrame) -> None:
        """Write the new rows of every bucket that ``df`` has rows for; the other buckets stay untouched."""
        _, buckets, _ = self._state()
        if not buckets:
            return self.replace(df)
        path = self._next_path()
        self._insert(df, path, buckets, {})
        fs.touch(self.spark, f"{path}/{_MERGED}")

    def storage_bytes(self) -> int:
        return sum(size for folder in self._state()[2].values() for name, _, size, _ in fs.list_dir(self.spark, folder)
                   if not name.startswith(("_", ".")))
