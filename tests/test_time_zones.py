"""Zone-less timestamps stay exact under a session time zone with daylight-saving changes."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake import schemas as S
from ledgerlake.functions import hour_start, seconds_between, timestamp_ntz_literal
from ledgerlake.operators import reports


def test_delays_hours_and_literals_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [
            (1, "OVERVIEW", "A", "b", dt.datetime(2025, 3, 9, 1, 30), dt.datetime(2025, 3, 9, 3, 30), 200, None),
            (2, "OVERVIEW", "A", "b", dt.datetime(2025, 11, 2, 0, 30), dt.datetime(2025, 11, 2, 2, 30, 0, 999999), 200, None),
            (3, "OVERVIEW", "A", "c", dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 3, 9, 2, 29, 59, 500000), 200, None),
        ]
        df = spark.createDataFrame(rows, S.LANDED_RESPONSES)
        got = df.select(
            "response_id",
            seconds_between(F.col("fetched_at"), F.col("landed_at")).alias("delay"),
            hour_start(F.col("fetched_at")).alias("hour"),
            timestamp_ntz_literal(dt.datetime(2025, 3, 9, 2, 30, 0, 250000)).alias("lit"),
        ).collect()
        by_id = {r.response_id: r for r in got}
        assert [by_id[i].delay for i in (1, 2, 3)] == [7200, 7200, -1]
        assert by_id[3].hour == dt.datetime(2025, 3, 9, 2, 0)
        assert by_id[1].lit == dt.datetime(2025, 3, 9, 2, 30, 0, 250000)
        late = {r.batch_id: (r.n_late, r.max_delay_seconds) for r in reports.late_arrival_report(df).collect()}
        assert late == {"b": (2, 7200), "c": (0, -1)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
