"""Options and columns that the Kafka connector is given, recorded by stand-ins for reader and writer."""

from types import SimpleNamespace

from pyspark.sql.readwriter import DataFrameWriter

from streamtally.operators.records import RECORD_SCHEMA
from streamtally.sources.topics import read_kafka, write_kafka


class Reader:
    def __init__(self, rows):
        self.rows, self.options = rows, {}

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self.rows


def test_kafka_reader_options_and_columns(spark):
    # One made-up record, with the columns of Spark's Kafka source.
    rows = spark.sql(
        "SELECT cast('1' AS binary) AS key, cast('a,music,61' AS binary) AS value, 'ranks' AS topic, 2 AS partition, "
        "7L AS offset, timestamp'2026-03-01 00:00:00' AS timestamp, 0 AS timestampType"
    )
    reader = Reader(rows)
    records = read_kafka(SimpleNamespace(readStream=reader), "host:9092", ["ranks", "more"], max_offsets_per_trigger=10, groupIdPrefix="x")
    assert reader.options == {
        "format": "kafka", "kafka.bootstrap.servers": "host:9092", "subscribe": "ranks,more", "startingOffsets": "earliest",
        "failOnDataLoss": "true", "maxOffsetsPerTrigger": 10, "groupIdPrefix": "x",
    }
    assert records.columns == RECORD_SCHEMA.names
    assert records.first()[:3] == ("ranks", 2, 7)


def test_kafka_writer_waits_for_all_replicas(spark, monkeypatch):
    seen = {}

    def option(self, key, value):
        seen[key] = value
        return self

    monkeypatch.setattr(DataFrameWriter, "format", lambda self, name: option(self, "format", name))
    monkeypatch.setattr(DataFrameWriter, "option", option)
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: seen.update(columns=self._df.dtypes))
    write_kafka(spark.sql("SELECT 'ranks' AS topic, 1 AS key, 'a,music,61' AS value, 3 AS chunk_id"), "host:9092")
    assert seen == {
        "format": "kafka", "kafka.bootstrap.servers": "host:9092", "kafka.acks": "all", "kafka.enable.idempotence": "true",
        "columns": [("topic", "string"), ("key", "string"), ("value", "string")],
    }
