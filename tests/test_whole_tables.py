"""Streams and published topics over tables of several files."""

from envelope import log, record
from topiclake.session import job_dir
from topiclake.sources.topics import one_per_position
from topiclake.streaming.apps import relay_stream, stream_application_lines, word_count_stream
from topiclake.plans.words import word_count


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _add(spark, folder, topic, table, offsets):
    # texts made up for the test
    log(spark, [record(topic, o, None, f"word{o % 3} again {o}") for o in offsets]).coalesce(1).write.mode(
        "append").parquet(f"{folder}/{table}.parquet")


def test_consumers_print_only_new_lines_after_a_restart(spark, scratch):
    # texts and persons made up for the test
    def arrive(offset, text):
        for topic, table, key, value in (
                ("simple", "simple_records", None, text),
                ("text", "text_records", None, text),
                ("object", "message_records", None, f'{{"message": "{text}", "author": null}}'),
                ("person", "person_records", "7", f'{{"id": 7, "firstName": "Ann", "email": "{text}"}}'),
                ("command", "order_records", "5", f'{{"id": {offset}, "name": "pen", "personId": 7}}')):
            log(spark, [record(topic, offset, key, value)]).coalesce(1).write.mode("append").parquet(
                f"{scratch}/{table}.parquet")

    arrive(1, "a b")
    assert stream_application_lines(spark, scratch).count() == 5
    arrive(2, "b c")
    lines = {r[:3]: r.line for r in stream_application_lines(spark, scratch).collect()}
    assert lines == {
        ("simple-consumer", "simple", "0:1"): "Message reçu: a b",
        ("simple-consumer", "simple", "0:2"): "Message reçu: b c",
        ("text-consumer", "words", "a"): "a (1)",
        ("text-consumer", "words", "b"): "b (2)",
        ("text-consumer", "words", "c"): "c (1)",
        ("object-consumer", "infos", "0:1"): "MessageInfo{message='a b', author='null', size=3}",
        ("object-consumer", "infos", "0:2"): "MessageInfo{message='b c', author='null', size=3}",
        ("bill-consumer", "bill", "7"):
            '{"person":{"id":7,"firstName":"Ann","lastName":null,"email":"b c"},"commands":'
            '[{"id":1,"name":"pen","description":null},{"id":2,"name":"pen","description":null}]}'}
    root = job_dir(spark, "consumer-application", scratch)
    printed = [r.value for r in spark.read.option("recursiveFileLookup", "true").text(f"{root}/text-consumer/lines").collect()]
    assert sorted(printed) == ["a (1)", "b (1)", "b (2)", "c (1)"]
