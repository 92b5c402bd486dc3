"""Property tests on random small inputs.

The generated songs, events and JSON values are made up by the test; they cover
repeated rows, NULL texts and ids, and ids with several names.
"""

from __future__ import annotations

import json
from decimal import Decimal

import brute
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from listenhouse import schemas
from listenhouse.sources import typed_load

TEXT = st.sampled_from(["a", "b", "B", "b ", None])
IDS = st.sampled_from(["1", "2", "3", None])

SONG = st.tuples(IDS, TEXT, IDS, TEXT)
EVENT = st.tuples(TEXT, TEXT)

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _songs(spark, rows):
    full = [(s, 1, t, n, None, 2000, None, a, None, None) for s, t, a, n in rows]
    return spark.createDataFrame(full, schemas.SONG_DATA)


def _events(spark, rows):
    names = schemas.LOG_DATA.fieldNames()
    out = []
    for i, (song, artist) in enumerate(rows):
        r = dict.fromkeys(names)
        r.update(song=song, artist=artist, ts=1_764_550_000_000 + i, userid=str(i % 3), page="NextSong", status=200)
        out.append(tuple(r[c] for c in names))
    return spark.createDataFrame(out, schemas.LOG_DATA)


JSON_VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.decimals(allow_nan=False, allow_infinity=False, places=3, min_value=-10**7, max_value=10**7),
    st.text(max_size=3),
    st.text(min_size=250, max_size=260, alphabet="xé"),
    st.lists(st.integers(), max_size=2),
    st.dictionaries(st.text(max_size=2), st.integers(), max_size=2),
)


def _dump(v):
    if isinstance(v, Decimal):
        return format(v, "f")
    return json.dumps(v)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(records=st.lists(st.dictionaries(st.sampled_from([f.name for f in schemas.SONG_DATA.fields]), JSON_VALUES, max_size=4), min_size=1, max_size=40))
def test_typed_coercion_matches_the_rules(spark, records):
    texts = ["{" + ", ".join(f"{json.dumps(k)}: {_dump(v)}" for k, v in r.items()) + "}" for r in records]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, record string")
    typed = typed_load.typed_records(df, "record", typed_load.song_rules())
    got = {r["i"]: (tuple(r[c] for c in schemas.SONG_DATA.fieldNames()), r["_bad_column"]) for r in typed.collect()}
    for i, t in enumerate(texts):
        row, bad = brute.load(brute.strict_loads(t), brute.song_rules())
        assert got[i][1] == bad, (t, got[i])
        if bad is None:
            assert got[i][0] == row, (t, got[i])
