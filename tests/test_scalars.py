import datetime as dt

from pyspark.sql import functions as F

from paddock.functions.scalars import event_timestamp, full_name, lap_time_ms, modern_points


def test_event_timestamp_rejects_malformed_times(spark):
    times = ["13:05:09", "25:00:00", "14:00", " 13:00:00", "", "TBC", "\\N", None, "12:60:00"]
    df = spark.createDataFrame([(dt.date(2020, 5, 1), t) for t in times], "d date, t string")
    got = [r.ts for r in df.select(event_timestamp(F.col("d"), F.col("t")).alias("ts")).collect()]
    assert got[0] is not None and all(g is None for g in got[1:])
    utc = df.limit(1).select(F.date_format(event_timestamp(F.col("d"), F.col("t")), "yyyy-MM-dd HH:mm:ss")).first()[0]
    assert utc == "2020-05-01 13:05:09"


def test_lap_time_ms(spark):
    texts = ["1:23.456", "12:00.001", "\\N", "", "DNF", "1:2.345", " 1:23.456", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.ms for r in df.select(lap_time_ms(F.col("t")).alias("ms")).collect()] == \
        [83456, 720001, None, None, None, None, None, None]


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ana ", "de la Cruz "), (None, "X"), ("Y", None)], "f string, s string")
    assert [r.n for r in df.select(full_name(F.col("f"), F.col("s")).alias("n")).collect()] == \
        ["Ana  de la Cruz ", None, None]


def test_modern_points(spark):
    df = spark.createDataFrame([(p,) for p in [1, 2, 10, 11, None]], "p int")
    assert [r.x for r in df.select(modern_points(F.col("p")).alias("x")).collect()] == [25, 18, 1, 0, 0]
