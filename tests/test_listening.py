"""Listening operators against plain Python over made-up events with ties, repeats and NULLs."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from decimal import Decimal

import pytest
from conftest import bag

from listenhouse import schemas
from listenhouse.operators import star

FIELDS = [f.name for f in schemas.LOG_DATA.fields]
START = 1_764_460_800_000
HOUR = 3_600_000


def made_up_events(seed, n=400):
    r = random.Random(seed)
    rows = []
    for _ in range(n):
        user = r.choice(["", "1", "2", "busy", "busy", "busy", None])
        rows.append(
            {
                "userid": user,
                "sessionid": r.choice([1, 2, 3, 3, None]),
                "iteminsession": r.choice([0, 1, 2, None]),
                "page": r.choice(["NextSong", "NextSong", "NextSong", "Home", None]),
                "status": r.choice([200, 200, 200, 404, None]),
                "level": r.choice(["free", "paid", "paid", None]),
                "song": r.choice(["a", "A", "b", "é", "Z", "s1", "s2", None]),
                "artist": r.choice(["x", "x", "y", None]),
                "ts": r.choice([None, START + r.randrange(40) * HOUR // 4, START + r.randrange(70) * 24 * HOUR, -1500]),
            }
        )
    return rows + rows[: n // 10]


@pytest.fixture(params=range(3))
def events(request):
    return made_up_events(request.param)


def frame(spark, rows):
    return spark.createDataFrame([tuple(r.get(f) for f in FIELDS) for r in rows], schemas.LOG_DATA)


def plays_of(rows):
    return [r for r in rows if r["userid"] is not None and r["page"] == "NextSong" and r["status"] == 200]


def nulls_first(value):
    return (value is not None, value or 0)


def loose(text):
    return unicodedata.normalize("NFC", text.lower().rstrip(" "))


SPELLINGS = ["Café", "café  ", "café", "cafe", " café", "CAFÉ", "b", "B ", "", None]


def made_up_catalog(seed, n=30, titles=("a", "A", "b", None), names=("x", "y", None)):
    r = random.Random(seed)
    fields = [f.name for f in schemas.SONG_DATA.fields]
    rows = [
        {"song_id": r.choice([None, "S1", "S2"]), "artist_id": r.choice([None, "A1", "A2", "A3"]), "title": r.choice(titles), "artist_name": r.choice(names)}
        for _ in range(n)
    ]
    rows += rows[:5]
    return rows, lambda spark: spark.createDataFrame([tuple(s.get(f) for f in fields) for s in rows], schemas.SONG_DATA)


@pytest.mark.parametrize("split_hot", [False, True])
def test_loose_matches(spark, events, split_hot):
    r = random.Random(4)
    events = [dict(e, song=r.choice(SPELLINGS), artist=r.choice(SPELLINGS)) for e in events]
    catalog, songs = made_up_catalog(3, titles=SPELLINGS, names=SPELLINGS)
    want = []
    for e in events:
        for s in catalog:
            if None in (e["song"], e["artist"], s["title"], s["artist_name"]):
                continue
            if (loose(e["song"]), loose(e["artist"])) == (loose(s["title"]), loose(s["artist_name"])):
                exact = (e["song"], e["artist"]) == (s["title"], s["artist_name"])
                pair = {**e, **{c: s[c] for c in ("song_id", "artist_id")}}
                want.append((*(pair.get(c) for c in star.MATCH_COLUMNS), not exact))
    got = star.match_events_loose(frame(spark, events), songs(spark), split_hot=split_hot, split_events=20)
    assert bag(got.collect()) == bag(want)
    exact = star.match_events(frame(spark, events), songs(spark))
    assert bag(got.where("NOT recovered").drop("recovered").collect()) == bag(exact.collect())
