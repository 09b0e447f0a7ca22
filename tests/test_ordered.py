"""Sessions of events, of keys that stay whole and of keys that are split by hour."""

import datetime
import random

import pytest

from nutriseg.operators import ordered

SCHEMA = "who string, at timestamp, item string"
START = datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc)
GAP = datetime.timedelta(minutes=30)


def _events():
    """Made-up events: exact gaps, equal times, long sessions, copies, and rows without a key, time or item."""
    pick = random.Random(7)
    rows = [(None, START, "a"), ("bot", None, "a"), ("once", START, None), ("", START, "a"), ("", START + GAP, "b")]
    for who, count, step in (("bot", 400, 12), ("user", 60, 45), ("slow", 20, 600)):
        at = START
        for _ in range(count):
            at += datetime.timedelta(minutes=pick.choice([0, 1, step, 30]), microseconds=pick.choice([0, 0, 1]))
            rows += [(who, at, pick.choice(["a", "b", "c", None]))] * pick.choice([1, 1, 2])
    return rows


def _expected(rows):
    found = []
    for who in {r[0] for r in rows} - {None}:
        mine = sorted((r for r in rows if r[0] == who and r[1] is not None), key=lambda r: r[1])
        groups = []
        for r in mine:
            if not groups or r[1] > groups[-1][-1][1] + GAP:
                groups.append([])
            groups[-1].append(r)
        found += [(who, g[0][1], g[-1][1], len(g), len({r[2] for r in g} - {None})) for g in groups]
    return sorted(found)


@pytest.mark.parametrize("split_from, split_keys", [(10_000, 1_000), (100, 1_000), (1, 1), (1, 1_000)])
def test_sessions_are_the_same_whichever_keys_are_split(spark, monkeypatch, split_from, split_keys):
    monkeypatch.setattr(ordered, "SPLIT_FROM", split_from)
    monkeypatch.setattr(ordered, "SPLIT_KEYS", split_keys)
    rows = _events()
    got = ordered.sessions(spark.createDataFrame(rows, SCHEMA), "who", "at", "30 minutes", "item")
    assert got.columns == ["who", "first", "last", "events", "items"]
    utc = [(r.who, r.first.astimezone(datetime.timezone.utc), r.last.astimezone(datetime.timezone.utc), r.events, r.items) for r in got.collect()]
    assert sorted(utc) == _expected(rows)


def test_sessions_of_no_events(spark):
    assert ordered.sessions(spark.createDataFrame([], SCHEMA), "who", "at", "30 minutes", "item").count() == 0


def test_sessions_shuffle_events_once(spark):
    """Where no key has very many events, they are dealt out by key and stay there."""
    found = ordered.sessions(spark.createDataFrame(_events(), SCHEMA), "who", "at", "30 minutes", "item")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
