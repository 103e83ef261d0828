"""Tests that a micro-batch looks up only the keys it could duplicate. All data is synthetic."""

from __future__ import annotations

import pytest

from tests.support.comparing import assert_same_rows
from tests.support.frames import create_df
from tests.support.tables import at
from tests.test_growth import record_calls
from tests.test_streaming import CrashReplayFeed, line
from wordloom.plans import reuse
from wordloom.plans.joins import filter_by_keys
from wordloom.streaming.corpus import maintain_daily_top_words


@pytest.mark.parametrize("max_listed", [1, 10])
def test_filter_by_keys_matches_on_full_composite_key(spark, max_listed):
    key_schema = "book string, day int"
    df = create_df(spark, [(book, day) for book in "abc" for day in (1, 2)], key_schema)
    keys = [("a", 1), ("b", 2)]
    assert_same_rows(
        filter_by_keys(df, create_df(spark, keys * 2, key_schema), max_listed), keys
    )


def test_lookup_skips_other_days_of_multi_day_book(warehouse, monkeypatch):
    def collect_pair_days(df, _):
        return (
            {row.day for row in df.collect()} if "first_batch" in df.columns else set()
        )

    feed = CrashReplayFeed(
        warehouse, "corpus_lines", lambda s: maintain_daily_top_words(warehouse, s, "t")
    )
    feed.deliver(line(1, 1, "w w"))
    feed.deliver(line(1, 2, "w", 900))
    looked_up_days = record_calls(
        monkeypatch, reuse, "write_parquet", collect_pair_days
    )
    feed.deliver(line(1, 3, "w v", 900), line(2, 1, "w", 900))

    first_day = at(0).date()
    later_day = at(900).date()
    assert_same_rows(
        warehouse.read("t"),
        [
            (first_day, 1, "w", 2, 1, 2.0),
            (later_day, 1, "w", 3, 2, 1.5),
            (later_day, 2, "v", 1, 1, 1.0),
        ],
    )
    assert set().union(*looked_up_days) == {later_day}
