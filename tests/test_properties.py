"""Properties checked on generated input: expressions against plain Python, and upsert laws."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlake.functions import parse_int64, strip_text, trim_field
from postlake.operators import staging, upsert
from postlake.schemas import POSTINGS_COLUMNS, POSTINGS_SCHEMA

# Characters that trims, id parsing and splitting treat specially, mixed with ordinary ones.
ALPHABET = list("0123456789+-. ,aZ_\u00e9") + ["\t", "\n", "\r", "\x00", "\x1f", "\x85", "\u00a0", "\u2007", "\u3000", "\u200b", "\u0663"]
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=1, max_size=60)


def py_trim(v):
    return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", v or "")


def py_strip(v):
    return re.sub(r"^\s+|\s+$", "", v or "")


def py_int64(v):
    if not re.fullmatch(r"[+-]?[0-9]+", v, flags=re.ASCII):
        return None
    n = int(v)
    return n if -(2**63) <= n < 2**63 else None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_text_expressions_agree_with_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.orderBy("i").select(trim_field("v"), strip_text("v"), parse_int64(trim_field("v"))).collect()
    for v, (t, s, n) in zip(values, rows):
        assert t == py_trim(v)
        assert s == py_strip(v)
        assert n == py_int64(py_trim(v))


ids = st.integers(min_value=1, max_value=30)
batch_rows = st.lists(
    st.tuples(ids, st.sampled_from(["a", "b", ""]), st.one_of(st.none(), st.dates(dt.date(2025, 1, 1), dt.date(2025, 12, 31)))),
    max_size=25,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=st.lists(ids, max_size=15, unique=True), batch=batch_rows)
def test_upsert_laws(spark, stored, batch):
    table = spark.createDataFrame(
        [(i, "board_it", "old", "co", "Roma", "u", None, dt.datetime(2025, 1, 1)) for i in stored], POSTINGS_SCHEMA
    )
    rows = spark.createDataFrame(
        [(1, n + 1, 6, str(i), "t", c, "Roma", d.isoformat() + "T10:00:00Z" if d else "", "u") for n, (i, c, d) in enumerate(batch)],
        "load_id bigint, row_no bigint, n_fields int, id string, title string, company string, location string, "
        "created string, redirect_url string",
    )
    runs = spark.createDataFrame([(1, "f", dt.datetime(2026, 1, 1), "board_it", "committed")], "load_id bigint, file_name string, load_ts timestamp_ntz, source string, status string")
    collapsed = staging.collapse_batch_last(rows, runs)
    once = upsert.upsert_postings(table, collapsed).select(*POSTINGS_COLUMNS)
    twice = upsert.upsert_postings(once, collapsed).select(*POSTINGS_COLUMNS)
    got = {r["ad_id"]: r for r in once.collect()}
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, got.values()))
    assert set(got) == set(stored) | {i for i, _, _ in batch}
    last = {}
    for i, c, d in batch:
        last[i] = (c, d)
    for i, r in got.items():
        assert r["created_at"] == (dt.datetime(2025, 1, 1) if i in stored else dt.datetime(2026, 1, 1))
        if i in last:
            assert (r["company"], r["posted_at"]) == last[i]
        else:
            assert r["company"] == "co"
    assert once.filter(F.col("ad_id").isNull()).count() == 0
