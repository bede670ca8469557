"""The feed's regular-expression CSV split agrees with Python's csv module on generated records."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillscope.sources import feed as feed_ops

field = st.text(alphabet=st.sampled_from(list('ab ,"é1.-')), max_size=12)


def csv_line(values):
    out = io.StringIO()
    csv.writer(out, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(values)
    return out.getvalue()


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.lists(field, min_size=1, max_size=10), min_size=1, max_size=12))
def test_split_matches_csv_module(spark, rows):
    records = [csv_line(r) for r in rows]
    df = spark.createDataFrame(
        [(1, i + 1, rec) for i, rec in enumerate(records)], "batch_id bigint, line_no bigint, record string"
    )
    got = {r["line_no"]: r for r in feed_ops.classify_records(df).collect()}
    for i, values in enumerate(rows):
        parsed = next(csv.reader([records[i]]))
        row = got[i + 1]
        if row["kind"] in ("blank", "header"):
            continue
        if len(parsed) == feed_ops.FEED_FIELDS:
            assert row["_f"] == parsed
        else:
            assert row["reason"] == "field_count"
