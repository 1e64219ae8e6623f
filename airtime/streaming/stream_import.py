"""Continuous feed import with Structured Streaming.

New feed files landing in a folder are read as a stream. Each micro-batch adds
its rows to the feed table and imports all three feeds over the current
tables, so pending rows -- including ones that were too far ahead on an earlier
trigger -- are looked at again every time.

A trigger is one run on a store (see ``airtime.sources.store``): it writes only
the days it changes, and takes effect with its commit or not at all. The commit
carries the trigger's number, so a trigger that is replayed after a restart
writes nothing. Superseded days and commits are deleted two triggers later, so
disk and start-up follow the tables and not the number of triggers. The state
folder and the checkpoint of the stream belong together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtime.config import GuideParams
from airtime.plans.importing import import_feeds
from airtime.sources.store import GuideStore
from airtime.sources.tables import FEED_COLUMNS, FEED_SCHEMA, TableSet

# What every trigger imported, in one table.
LOG = "import_log"


def import_micro_batch(store: GuideStore, params: GuideParams):
    """foreachBatch handler: add landed rows, import, commit."""

    def handle(batch: DataFrame, epoch: int) -> None:
        if store.record()["epoch"] >= epoch:
            return
        with store.run(epoch) as run:
            run.append("epg_record", batch.select(*FEED_COLUMNS))
            import_feeds(run, params)
            if LOG in run.entries:
                run.append(LOG, run.tables.import_summary)
            else:
                run.write(LOG, run.tables.import_summary)

    return handle


def run_stream_import(spark: SparkSession, landing_dir: str, base: TableSet, state_dir: str,
                      checkpoint_dir: str, params: GuideParams, files_per_trigger: int | None = None,
                      continuous: bool = False) -> GuideStore:
    """Import every file in ``landing_dir`` (``availableNow``), or keep running when ``continuous``.

    Returns the store; ``store.tables()`` is the final table set.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(landing_dir)
    store = GuideStore(spark, state_dir, base)
    writer = (stream.writeStream.foreachBatch(import_micro_batch(store, params))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(processingTime="1 minute") if continuous else writer.trigger(availableNow=True)
    query = writer.start()
    if not continuous:
        query.awaitTermination()
    return store
