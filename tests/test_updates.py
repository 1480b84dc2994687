"""Head-count changes and durations on small rows made up for the tests."""

from __future__ import annotations

from datetime import datetime

from matchframe.functions.dates import hours_between


def test_hours_do_not_depend_on_the_time_zone(spark):
    # Clocks change in this zone during the night of 2024-03-31.
    rows = spark.createDataFrame([(datetime(2024, 3, 30, 12), datetime(2024, 3, 31, 12, 30))], "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Helsinki")
        assert rows.select(hours_between("a", "b")).first()[0] == 24.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
