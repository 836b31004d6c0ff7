"""Restartable incremental loads of arriving files into the star warehouse.

Each micro-batch is loaded by the batch loaders of ``playmart.plans.etl``, under
a load id made of the stream's name and the batch's number. A batch that stopped
half-way, or that Spark had not yet recorded, is replayed and replaces its own facts.
The stream's progress lies inside the warehouse, so any later process resumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.plans import etl
from playmart.plans.warehouse import Warehouse
from playmart.session import staging_path
from playmart.sources import raw_json
from playmart.streaming import landing

TAKEN_ORDER = ["arrived_at", "source_file"]


def start_log_load(
    wh: Warehouse, landing_dir: str, max_files_per_trigger: int | None = None, name: str = "log_load"
) -> StreamingQuery:
    """Load every arrived log file once into time, users and songplays.

    Files are taken in arrived_at, then source_file order: within a batch this
    order decides the users merge (names from the first file a user appears
    in, level from the last), and across batches the file source keeps it.
    Runs until the files present at start are loaded (``availableNow``).
    """
    wh.prepare()

    def load(batch: DataFrame, batch_id: int) -> None:
        events, bad = raw_json.scan_log_jsonl(batch, ["arrived_at"], staging_path(wh.spark, "log-events"))
        etl.load_listen_logs(wh, events, f"{name}-{batch_id}", TAKEN_ORDER, quarantined=bad)

    return (
        landing.log_lines(wh.spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", wh.checkpoint_location(name))
        .trigger(availableNow=True)
        .start()
    )


def start_song_load(
    wh: Warehouse, landing_dir: str, max_files_per_trigger: int | None = None, name: str = "song_load"
) -> StreamingQuery:
    """Load every arrived song file once into songs and artists; stored rows win.

    Among new keys the earliest-taken file (arrived_at, then source_file) wins.
    Files that do not parse as one song object are quarantined with a reason.
    """
    wh.prepare()

    def load(batch: DataFrame, batch_id: int) -> None:
        records, bad = raw_json.scan_song_json(batch, ["arrived_at"], staging_path(wh.spark, "song-records"))
        etl.load_song_catalogue(wh, records, f"{name}-{batch_id}", TAKEN_ORDER, quarantined=bad)

    return (
        landing.song_files(wh.spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", wh.checkpoint_location(name))
        .trigger(availableNow=True)
        .start()
    )
