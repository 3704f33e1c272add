"""UTC days and hours do not depend on the session time zone."""

import datetime as dt

from pyspark.sql import functions as F

from tagstream.functions.timeparts import utc_date, utc_hour


def test_utc_parts_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.sql("SELECT TIMESTAMP '2026-03-15 23:40:00 UTC' AS ts")
        r = df.select(utc_date("ts").alias("d"), F.unix_micros(utc_hour("ts")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.d == dt.date(2026, 3, 15)
    assert r.h == int(dt.datetime(2026, 3, 15, 23, tzinfo=dt.timezone.utc).timestamp() * 1e6)
