"""Every query with a DuckDB statement of its answer gives exactly that answer.

The statements are written independently of the Spark plans (walks as
recursive queries, upserts as per-key windows over versions), over the
table sets sf0.01 and odd.
"""

from __future__ import annotations

import pytest

from postlake import jobs
from postlake.operators import answer_sql, answer_sql_names

from compare import diff, duck, duck_rows, spark_rows

NAMES = answer_sql_names()


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_answer_sql(spark, tables_dir, name, table_set):
    folder = tables_dir(table_set)
    job = getattr(jobs, name)
    got = spark_rows(job(spark, folder))
    want = duck_rows(duck(folder), answer_sql(name))
    assert got == want, diff(got, want)
