"""The topic as a streaming source: a message log, or files holding its envelopes.

With a broker, messages come from Spark's Kafka source (subscribe, earliest
offsets, an optional cap per micro-batch); that path needs the
``spark-sql-kafka-0-10`` package on the classpath. Without one, the topic is a
folder of Parquet files in the same envelope schema, read by the file source
with an optional cap of files per micro-batch; ``glob`` picks the files of a
folder that belong to the topic.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillflow.schemas import ENVELOPE_SCHEMA, TOPIC


@dataclass(frozen=True)
class TopicSource:
    """Where the topic lives and how much to take per micro-batch."""

    path: str | None = None
    glob: str | None = None
    bootstrap_servers: str | None = None
    topic: str = TOPIC
    starting_offsets: str = "earliest"
    max_offsets_per_trigger: int | None = None
    min_partitions: int | None = None
    max_files_per_trigger: int | None = None
    options: dict[str, str] = field(default_factory=dict)


def read_topic_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """The topic as a streaming DataFrame in the message envelope schema."""
    if source.bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", source.starting_offsets)
        )
        if source.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(source.max_offsets_per_trigger))
        if source.min_partitions:
            # Split a busy topic partition's offset range over several tasks.
            reader = reader.option("minPartitions", str(source.min_partitions))
        for k, v in source.options.items():
            reader = reader.option(k, v)
        return reader.load().select(*[f.name for f in ENVELOPE_SCHEMA.fields])
    if not source.path:
        raise ValueError("a topic source needs a path or bootstrap servers")
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(source.max_files_per_trigger))
    for k, v in source.options.items():
        reader = reader.option(k, v)
    return reader.parquet(source.path)


def read_topic(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Everything the topic retains, as a batch."""
    if source.bootstrap_servers:
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
            .select(*[f.name for f in ENVELOPE_SCHEMA.fields])
        )
    reader = spark.read.schema(ENVELOPE_SCHEMA)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    return reader.parquet(source.path)
