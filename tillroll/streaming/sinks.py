"""A keyed table that streaming jobs upsert into, micro-batch by micro-batch.

Rows are dealt to a fixed number of parts by a hash. A micro-batch writes every part it
touches anew and whole, in the folder ``part=<p>/batch_id=<n>``, so a read needs only the
newest version of each part, however many batches came before. Replaying a batch after a
failure starts from the version before and rewrites the same rows. Nothing is removed here;
whoever owns the folder may delete all but the two newest versions of each part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


class KeyedTable:
    """Upsert table over versioned Parquet partitions.

    ``part_by`` names the key columns that place a row (all keys by default): rows that are
    recomputed together belong in one part.
    """

    def __init__(self, path: str, keys: Sequence[str], schema: T.StructType, parts: int = 1,
                 part_by: Sequence[str] | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.parts = parts
        self.part_by = list(part_by or keys)

    def upsert(self, changes: DataFrame, batch_id: int, deleted: DataFrame | None = None) -> DataFrame:
        """Merge full rows (one per key) and the keys in ``deleted`` into the table.

        Returns the live rows of every part written. A deleted key stays as a marker, so
        that a part whose rows are all gone still has a newest version.
        """
        spark = changes.sparkSession
        rows = changes.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).withColumn(
            "deleted", F.lit(False))
        if deleted is not None:
            rows = rows.unionByName(deleted.select(*[
                (F.col(f.name) if f.name in self.keys else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in self.schema.fields]).withColumn("deleted", F.lit(True)))
        rows = rows.withColumn("part", F.pmod(F.xxhash64(*self.part_by), F.lit(self.parts)).cast("int"))
        before = self._newest(spark, batch_id)
        if before is not None:
            rows = self._merged(before, rows)
        (
            rows.hint("rebalance", "part")
            .withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("part", "batch_id")
            .parquet(self.path)
        )
        return self._live(self._history(spark).filter(F.col("batch_id") == int(batch_id)))

    def _merged(self, before: DataFrame, rows: DataFrame) -> DataFrame:
        """The touched parts of ``before`` with ``rows`` put in place by key."""
        if self.parts > 1:
            before = before.filter(F.col("part").isin([r.part for r in rows.select("part").distinct().collect()]))
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        both = before.drop("batch_id").withColumn("newer", F.lit(False)).unionByName(rows.withColumn("newer", F.lit(True)))
        return both.groupBy("part", *self.keys).agg(
            F.max_by(F.struct(*values, "deleted"), "newer").alias("row")).select("part", *self.keys, "row.*")

    def _history(self, spark: SparkSession) -> DataFrame:
        more = [T.StructField("deleted", T.BooleanType()), T.StructField("part", T.IntegerType()),
                T.StructField("batch_id", T.LongType())]
        return spark.read.schema(T.StructType([*self.schema.fields, *more])).parquet(self.path)

    def _newest(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame | None:
        """The newest version of each part, or None where nothing was written yet.

        The versions are found from partition values alone and prune the files to read.
        """
        try:
            history = self._history(spark)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if before_batch is not None:
            history = history.filter(F.col("batch_id") < int(before_batch))
        newest = history.groupBy("part").agg(F.max("batch_id").alias("batch_id")).collect()
        return history.filter(F.concat_ws("/", F.col("part").cast("string"), F.col("batch_id").cast("string")).isin(
            [f"{r.part}/{r.batch_id}" for r in newest]))

    def _live(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~F.col("deleted")).select(*self.schema.fieldNames())

    def current(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """The live rows, optionally as they stood before ``before_batch``."""
        rows = self._newest(spark, before_batch)
        return spark.createDataFrame([], self.schema) if rows is None else self._live(rows)
