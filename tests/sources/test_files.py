from datetime import date

from pitlake.sources.files import export_json_shards, read_csv
from pitlake.sources.messages import MESSAGE_SCHEMA, KafkaTopics, from_kafka_records
from tests.support import assert_rows, at, create_df, rows_of


def test_csv_schema_is_inferred_from_all_files(spark, landing):
    (landing / "a.csv").write_text('id,gap,day,note\n1,+8.262,2024-02-29," a, ""b"""\n')
    (landing / "b.csv").write_text('id,gap,day,note\n3000000000,\\N,\\N,""\n')
    df = read_csv(spark, str(landing))
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "string", "date", "string"]
    assert_rows(
        df,
        [(1, "+8.262", date(2024, 2, 29), ' a, "b"'), (3_000_000_000, None, None, "")],
    )


def test_shards_are_balanced_for_identical_rows_and_overwrite_previous_export(
    spark, tmp_path
):
    export_json_shards(spark.range(5), str(tmp_path), 2)
    export = export_json_shards(
        spark.range(2_000).selectExpr("7 AS id"), str(tmp_path), 20
    )
    shard_sizes = [
        size
        for _, size in rows_of(export.read().groupBy("_metadata.file_path").count())
    ]
    assert (len(shard_sizes), sum(shard_sizes)) == (20, 2_000)
    assert max(shard_sizes) <= 110


def test_kafka_records_are_mapped_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages = from_kafka_records(
        create_df(spark, [(b"17", b"{}", "results", 2, 40, at(0))], schema)
    )
    assert messages.dtypes == create_df(spark, [], MESSAGE_SCHEMA).dtypes
    assert_rows(messages, [("results", 2, 40, at(0), "17", b"{}")])


def test_kafka_reads_from_earliest_offsets_in_bounded_batches():
    # The credentials are a dummy test value.
    source = KafkaTopics(
        "broker.example.org:9093",
        ["a", "b"],
        500,
        {"kafka.sasl.jaas.config": "made-up login"},
    )
    expected = {
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
        **source.options,
    }
    assert expected.items() <= source.reader_options().items()
    assert "login" not in repr(source)
