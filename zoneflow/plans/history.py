"""The position history, kept up to date by runs over newly arrived messages.

Loads may overlap and messages may arrive days after their reading, so each run
finds the messages that no earlier run has taken in and adds their readings as one
more batch of the day-partitioned table. No stored row is ever rewritten: a run that
stops midway leaves files that nobody reads, and its repetition starts afresh. A
reading that several runs brought is put together when the table is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow.functions.times import day_key
from zoneflow.session import create_marker, folder_names
from zoneflow.sinks.tables import POSITION_HISTORY, read_batches, write_table
from zoneflow.sources.messages import READING, distinct_readings, first_message

TAKEN_SCHEMA = "topic_partition int, record_offset long, sent string, batch string"


class PositionHistory:
    """A stored history below ``path``, for one writer at a time and any number of readers.

    ``readings`` holds the table, ``taken`` the coordinates of all messages that runs have
    taken in, and ``complete`` an empty file for each batch whose rows are all written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _batches(self) -> list[str]:
        return sorted(folder_names(self.spark, f"{self.path}/complete"))

    def runs(self) -> list[str]:
        """Names of the finished runs, in order."""
        return [b.rpartition("-")[0] for b in self._batches()]

    def _untaken(self, messages: DataFrame) -> DataFrame:
        """The messages that no finished run has taken in; only the days they were sent on are searched."""
        sent = messages.withColumn("sent", day_key(F.col("message_time")))
        days = [r.sent for r in sent.select("sent").distinct().collect()]
        if not self._batches():
            return sent
        taken = self.spark.read.schema(TAKEN_SCHEMA).parquet(f"{self.path}/taken")
        taken = taken.where(F.col("sent").isin(days) & F.col("batch").isin(self._batches()))
        return sent.join(taken, ["sent", "topic_partition", "record_offset"], "left_anti")

    def merge(self, messages: DataFrame, run: str) -> None:
        """Take in the messages of one load, each of them once, under the name of its run.

        A finished run isn't done again; messages that reach its load later belong to the
        next load that holds them. Names of runs must sort in the order of the runs.
        """
        if run in self.runs():
            return
        batch = f"{run}-{uuid.uuid4().hex}"
        new = self._untaken(messages)
        write_table(distinct_readings(new), f"{self.path}/readings", POSITION_HISTORY, batch)
        (new.select("topic_partition", "record_offset", "sent").withColumn("batch", F.lit(batch))
         .write.mode("append").partitionBy("sent", "batch").parquet(f"{self.path}/taken"))
        create_marker(self.spark, f"{self.path}/complete/{batch}")

    def _stored(self) -> DataFrame:
        return read_batches(self.spark, f"{self.path}/readings", POSITION_HISTORY, self._batches())

    def readings(self) -> DataFrame:
        """Every reading once with its first message's coordinates and the number of its messages."""
        merged = self._stored().groupBy("day", *READING).agg(first_message(), F.sum("messages").alias("messages"))
        return merged.select("first.*", *READING, "messages", "day").select(*POSITION_HISTORY.columns, "day")

    def changes(self) -> DataFrame:
        """What each run brought to each day: new messages, new readings and the readings stored after it."""
        stored = self._stored()
        brought = stored.groupBy("batch", "day").agg(F.sum("messages").alias("messages"), F.lit(0).alias("readings"))
        first = stored.groupBy("day", *READING).agg(F.min("batch").alias("batch"))
        added = first.groupBy("batch", "day").agg(F.lit(0).alias("messages"), F.count(F.lit(1)).alias("readings"))
        both = brought.unionByName(added).groupBy("batch", "day").agg(
            F.sum("messages").alias("new_messages"), F.sum("readings").alias("new_readings"))
        upto = Window.partitionBy("day").orderBy("batch")
        return both.select(F.regexp_extract("batch", "^(.*)-", 1).alias("run_day"), "day", "new_messages", "new_readings",
                           F.sum("new_readings").over(upto).alias("stored_readings"))
