"""The progress ledger: per archive, lines consumed, bytes read and whether it is done.

The ledger is an append-only Parquet log; its current state is the latest
entry per archive.  Appending never rewrites what a reader may be reading, and
an interrupted run leaves the previous state intact.

An archive that is not done was either read in part, and goes on after its
saved line, or could not be decoded to its end: the log marks it as damaged.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dumpwright import schemas as S
from dumpwright.sinks import fs

_ENTRY = T.StructType([*S.LEDGER_SCHEMA.fields, T.StructField("damaged", T.BooleanType())])


@dataclass
class Ledger:
    spark: SparkSession
    location: str

    def _log(self) -> DataFrame:
        schema = T.StructType([*_ENTRY.fields, T.StructField("seq", T.LongType())])
        if not fs.exists(self.spark, self.location):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.location)

    def _latest(self) -> DataFrame:
        names = _ENTRY.fieldNames()[1:]
        latest = self._log().groupBy("fname").agg(F.max_by(F.struct(*names), F.col("seq")).alias("e"))
        return latest.select("fname", *[F.col(f"e.{c}") for c in names])

    def current(self) -> DataFrame:
        """``fname, total_lines, total_read, is_done``: the latest entry of every archive."""
        return self._latest().select(*S.LEDGER_SCHEMA.fieldNames())

    def damaged(self) -> DataFrame:
        """``path`` of the archives that could not be decoded to their end when last read."""
        return self._latest().where("damaged and not is_done").select(F.col("fname").alias("path"))

    def record(self, entries: DataFrame) -> None:
        """Append entries (``fname, total_lines, total_read, is_done`` and perhaps ``damaged``); they supersede earlier ones.

        Each call has the next number, so the order does not depend on any
        machine's clock.  Entries that say what the ledger holds add nothing.
        """
        damaged = F.col("damaged") if "damaged" in entries.columns else F.lit(False)
        told = entries.select(*S.LEDGER_SCHEMA.fieldNames(), damaged.alias("damaged"))
        known = self._latest().withColumn("damaged", F.coalesce("damaged", F.lit(False)))
        same = reduce(and_, [told[c].eqNullSafe(known[c]) for c in told.columns])
        fresh = told.join(known, same, "left_anti")
        seq = (self._log().agg(F.max("seq")).first()[0] or 0) + 1
        if not fresh.isEmpty():
            fresh.withColumn("seq", F.lit(seq).cast("long")).write.mode("append").parquet(self.location)
