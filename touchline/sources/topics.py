"""Message topics: Kafka through Spark's connector, or files holding its columns.

A topic is read through a :class:`Topic` so the same job runs against a real
broker (``format="kafka"``) or against Parquet files that carry the Kafka
source's columns (key, value, topic, partition, offset, timestamp,
timestampType), the form used for replays, tests and archives.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.schemas import MESSAGE


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.

    ``format`` is ``"kafka"`` (``location`` = bootstrap servers, ``name`` = topic)
    or a file format such as ``"parquet"`` (``location`` = path or glob).
    """

    location: str
    name: str | None = None
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.format == "kafka"

    def read(self, spark: SparkSession) -> DataFrame:
        """A bounded snapshot of the topic, from its earliest to its latest offset."""
        if self.is_kafka:
            return (
                spark.read.format("kafka")
                .option("kafka.bootstrap.servers", self.location)
                .option("subscribe", self.name)
                .option("startingOffsets", "earliest")
                .option("endingOffsets", "latest")
                .options(**self.options)
                .load()
            )
        return spark.read.format(self.format).schema(MESSAGE).options(**self.options).load(self.location)

    def stream(
        self,
        spark: SparkSession,
        starting: str = "earliest",
        max_per_trigger: int | None = None,
        fail_on_data_loss: bool = False,
    ) -> DataFrame:
        """The topic as an unbounded stream.

        With Kafka, ``starting`` chooses earliest or latest offsets and
        ``max_per_trigger`` caps the messages of one micro-batch.  A file
        topic has no offsets to skip: every file counts as newly arrived, and
        ``max_per_trigger`` caps files per micro-batch.
        """
        if self.is_kafka:
            reader = (
                spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", self.location)
                .option("subscribe", self.name)
                .option("startingOffsets", starting)
                .option("failOnDataLoss", str(fail_on_data_loss).lower())
            )
            if max_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
            return reader.options(**self.options).load()
        reader = spark.readStream.format(self.format).schema(MESSAGE)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
        return reader.options(**self.options).load(self.location)

    def write(self, messages: DataFrame) -> None:
        """Append messages (key and value bytes, plus topic columns for files)."""
        if self.is_kafka:
            (
                messages.select("key", "value")
                .write.format("kafka")
                .option("kafka.bootstrap.servers", self.location)
                .option("topic", self.name)
                .options(**self.options)
                .save()
            )
            return
        cols = [F.col(c) if c in messages.columns else F.lit(None).cast(MESSAGE[c].dataType).alias(c)
                for c in MESSAGE.fieldNames()]
        messages.select(*cols).write.mode("append").format(self.format).options(**self.options).save(self.location)


def file_topic(folder: str, table: str) -> Topic:
    """The message table ``<folder>/<table>.parquet`` as a topic."""
    from touchline.sources.tables import stream_glob

    return Topic(location=stream_glob(folder, table), name=table, format="parquet")
