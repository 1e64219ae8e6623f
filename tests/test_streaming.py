"""The streaming import lands files one trigger at a time and ends with the batch import's tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from builders import feed
from pyspark.sql import functions as F
from test_clean_merge import NOW, _tables

from airtime.config import GuideParams
from airtime.plans import importing
from airtime.sources.store import GuideStore
from airtime.streaming.stream_import import import_micro_batch, run_stream_import


def _rows(spark):
    first = feed(spark,
                 {"broadcast_id": "p1", "channel_name": "Prem", "from_source": "HDVN", "start_date": "10/01/2024",
                  "end_date": "10/01/2024", "program_id": "KEEP"},
                 {"broadcast_id": "far", "start_date": "25/01/2024", "end_date": "25/01/2024"})
    second = feed(spark,
                  {"broadcast_id": "n1", "channel_name": "VTV1", "from_source": "VTV", "start_date": "11/01/2024",
                   "end_date": "11/01/2024", "program_id": "KEEP"},
                  {"broadcast_id": "t1", "start_date": "12/01/2024", "end_date": "12/01/2024", "program_id": "0"},
                  {"broadcast_id": "old", "start_date": "01/01/2024", "end_date": "01/01/2024"})
    return first, second


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stream_import_equals_batch_import(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    first, second = _rows(spark)
    landing = os.path.join(root, "landing")
    first.coalesce(1).write.mode("append").parquet(landing)
    second.coalesce(1).write.mode("append").parquet(landing)
    params = GuideParams(as_of=dt.date(2024, 1, 10), now=NOW)

    empty = first.filter(F.lit(False))
    base = _tables(spark, os.path.join(root, "base"), empty)
    state, checkpoint = os.path.join(root, "state"), os.path.join(root, "ckpt")
    store = run_stream_import(spark, landing, base, state, checkpoint, params, files_per_trigger=1)
    streamed = store.tables()

    batch_base = _tables(spark, os.path.join(root, "batch_in"), first.unionByName(second))
    batch = importing.run_import(spark, batch_base, os.path.join(root, "batch_out"), params)
    for name in ["broadcast", "program", "epg_export_data", "epg_record"]:
        assert _sorted(streamed.read(name)) == _sorted(batch.read(name)), name
    assert _sorted(streamed.import_log.drop("feed")) == _sorted(batch.import_summary.drop("feed"))
    pending = {r["broadcast_id"] for r in streamed.epg_record.filter(F.col("status") == "0").collect()}
    assert pending == {"far", "old"}

    # Restarting on the same checkpoint finds nothing new and commits nothing.
    before = store.record()
    assert before["version"] == 2
    run_stream_import(spark, landing, base, state, checkpoint, params, files_per_trigger=1)
    assert store.record() == before


def test_replayed_trigger_writes_nothing(spark):
    root = tempfile.mkdtemp(prefix="replay-test-")
    first, _ = _rows(spark)
    params = GuideParams(as_of=dt.date(2024, 1, 10), now=NOW)
    base = _tables(spark, os.path.join(root, "base"), first.filter(F.lit(False)))
    store = GuideStore(spark, os.path.join(root, "state"), base)
    handle = import_micro_batch(store, params)
    handle(first, 0)
    latest = store.record()
    handle(first, 0)
    assert store.record() == latest and latest["version"] == 1
