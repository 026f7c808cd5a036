import datetime as dt

from pyspark.sql import functions as F

from vitalflow.functions import (
    epoch_seconds_to_timestamp,
    epoch_text_to_timestamp,
    mask_mac,
    utc_date_of_seconds,
    week_part,
)
from vitalflow.functions.ages import age_group, age_years, parse_us_date
from vitalflow.functions.mac import is_privileged


def test_epoch_text_truncates_and_rejects(spark):
    df = spark.createDataFrame(
        [("1700000000",), ("1700000000.5",), (" 1700000000 ",), ("abc",), ("n/a",), ("",), (None,), ("NaN",),
         ("99999999999999999999",)],
        "s string",
    )
    got = [r[0] for r in df.select(epoch_text_to_timestamp("s")).collect()]
    t = dt.datetime(2023, 11, 14, 22, 13, 20)
    assert got == [t, t, t, None, None, None, None, None, None]


def test_epoch_double_keeps_milliseconds(spark):
    df = spark.createDataFrame([(1766515287.456,), (1678442400.5,), (float("nan"),), (None,)], "d double")
    got = [r[0] for r in df.select(epoch_seconds_to_timestamp("d")).collect()]
    assert got[0] == dt.datetime(2025, 12, 23, 18, 41, 27, 456000)
    assert got[1] == dt.datetime(2023, 3, 10, 10, 0, 0, 500000)
    assert got[2] is None and got[3] is None


def test_week_part_mixes_calendar_year_and_iso_week(spark):
    secs = [1678442400, int(dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc).timestamp()),
            int(dt.datetime(2024, 12, 30, tzinfo=dt.timezone.utc).timestamp()),
            int(dt.datetime(2025, 12, 29, tzinfo=dt.timezone.utc).timestamp()),
            int(dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc).timestamp())]
    df = spark.createDataFrame([(s,) for s in secs], "s long").select(utc_date_of_seconds("s").alias("d"))
    got = [(r.d, r.w) for r in df.select("d", week_part("d").alias("w")).collect()]
    assert got[0] == (dt.date(2023, 3, 10), "2023-10")
    assert [w for _, w in got[1:]] == ["2023-52", "2024-1", "2025-1", "2026-2"]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1678406400,)], "s long")  # 2023-03-10 00:00:00 UTC
        assert df.select(utc_date_of_seconds("s")).first()[0] == dt.date(2023, 3, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_mask_mac(spark):
    df = spark.createDataFrame(
        [("AA:BB:CC:DD:EE:FF",), ("00:1A:2B:3C:4D:5E",), ("12:34:56:78:9A:BC",), (None,), ("ab:cd",)], "m string"
    )
    got = [r[0] for r in df.select(mask_mac("m")).collect()]
    assert got == ["AA:BB:CC:XX:XX:XX", "00:1A:2B:XX:XX:XX", "12:34:56:XX:XX:XX", None, "ab:cd:XX:XX:XX"]
    assert is_privileged(["admins"]) and is_privileged({"data_engineers", "x"}) and not is_privileged(["analysts"])


def test_age_bands_and_edges(spark):
    df = spark.createDataFrame([(a,) for a in (17, 18, 34, 35, 49, 50, 64, 65)] + [(None,)], "a int")
    got = [r[0] for r in df.select(age_group(F.col("a"))).collect()]
    assert got == ["under 18", "18-34", "18-34", "35-49", "35-49", "50-64", "50-64", "65+", "65+"]
    got = [r[0] for r in df.select(age_group(F.col("a"), "unknown")).collect()]
    assert got[-1] == "unknown" and got[0] == "under 18"


def test_age_uses_365_25_day_years(spark):
    df = spark.createDataFrame([("03/01/2000",), ("2000-03-01",), ("3/1/2000",), (None,)], "dob string")
    out = df.select(age_years(parse_us_date(F.col("dob")), F.lit(dt.date(2018, 3, 1))).alias("a")).collect()
    assert [r.a for r in out] == [17, None, None, None]


def test_scale_settings():
    from vitalflow.session import SCALE_SETTINGS, shuffle_partitions_for

    assert shuffle_partitions_for(100 * 10**12) == -(-100 * 10**12 // (256 * 1024 * 1024))
    assert shuffle_partitions_for(10) == 8
    assert SCALE_SETTINGS["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert SCALE_SETTINGS["spark.sql.session.timeZone"] == "UTC"
