from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from daytally.functions import dates


@pytest.mark.parametrize(
    "text",
    [
        "2015-3-10",
        "20150310",
        "2015-02-30",
        "0000-01-01",
        " 2015-03-10",
        "2015-03-10\n",
        "",
    ],
)
def test_rejects_malformed_dates(text):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        dates.parse_date(text)


def test_summary_date_defaults_to_yesterday(spark, monkeypatch):
    monkeypatch.setattr(dates, "session_now", lambda _: datetime(2015, 3, 1, 0, 5))
    assert dates.summary_date(spark, None) == date(2015, 2, 28)
    assert dates.summary_date(spark, "2014-12-31") == date(2014, 12, 31)


def test_day_keys_round_trip(spark):
    day = date(2015, 3, 1)
    keys_df = spark.range(1).select(*dates.day_key_columns(dates.date_literal(day)))
    assert (
        keys_df.first().asDict()
        == dates.day_key_values(day)
        == {"year_month": 201503, "day": 1}
    )
    assert keys_df.select(dates.date_from_keys()).first()[0] == day


def test_offsets_handle_year_boundaries_and_short_months(spark):
    today = date(2015, 3, 31)
    offsets = [
        dates.day_offset(-90, today),
        *(dates.month_offset(n, today) for n in (-1, 10)),
    ]
    assert spark.range(1).select(*offsets).first() == (
        "2014-12-31",
        "2015-02",
        "2016-01",
    )


def test_time_arithmetic_ignores_daylight_saving(spark):
    dst_gap_ts = dates.timestamp_literal(datetime(2015, 3, 8, 2, 30))
    later_ts = dates.timestamp_literal(datetime(2015, 3, 8, 4, 0, 0, 900_000))
    df = spark.range(1).select(
        dates.hour_start(dst_gap_ts),
        dates.add_seconds(dst_gap_ts, lit(86_400)),
        dates.seconds_between(dst_gap_ts, later_ts),
        dates.seconds_between(later_ts, dst_gap_ts),
    )
    assert df.first() == (
        datetime(2015, 3, 8, 2),
        datetime(2015, 3, 9, 2, 30),
        5400,
        -5400,
    )
