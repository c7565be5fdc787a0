import random
from datetime import date, timedelta

from tallyhouse.operators.latest import get_latest_per_key
from tallyhouse.operators.series import fill_calendar, join_as_of
from tests.support import assert_same_rows


def date_at_offset(days):
    return date(2024, 1, 1) + timedelta(days)


def test_latest_per_key_preserves_nulls_in_latest_version(frame):
    df = frame(
        "key int, version int, x string", [(1, 2, None), (1, 1, "old"), (1, 2, None)]
    )
    assert_same_rows(
        get_latest_per_key(df, ["key"], "version").collect(), [(1, 2, None)]
    )


def test_as_of_join_matches_brute_force(frame):
    rng = random.Random(1)
    series = [
        (key, date_at_offset(n), rng.random())
        for key in (1, 2)
        for n in rng.sample(range(5, 40), 9)
    ]
    rows = [
        (rng.choice([None, 1, 1, 2, 3]), date_at_offset(rng.randrange(50)))
        for _ in range(300)
    ]
    rows.append((1, None))

    def lookup_as_of(key, day):
        candidates = [
            point[1:] for point in series if day and point[0] == key and point[1] <= day
        ]
        return max(candidates, default=(None, None))

    series_df = frame("key int, since date, x double", series)
    joined = join_as_of(
        frame("key int, day date", rows), series_df, ["key"], "day", "since"
    )
    assert_same_rows(joined.collect(), [(*row, *lookup_as_of(*row)) for row in rows])


def test_fill_calendar_forward_fills_from_before_and_within_date_range(frame):
    series = [
        (1, date_at_offset(-9), 1),
        (1, date_at_offset(2), 2),
        (1, date_at_offset(9), 3),
        (2, date_at_offset(3), 7),
    ]
    series_df = frame("key int, since date, x int", series)
    assert_same_rows(
        fill_calendar(
            series_df, ["key"], "since", "x", date_at_offset(1), date_at_offset(3)
        ).collect(),
        [
            (1, date_at_offset(1), date_at_offset(-9), 1, 1),
            (1, date_at_offset(2), date_at_offset(2), 2, 1),
            (1, date_at_offset(3), date_at_offset(2), 2, 2),
            (2, date_at_offset(3), date_at_offset(3), 7, None),
        ],
    )
