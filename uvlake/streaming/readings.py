"""Streaming jobs over device readings: recent lists, status board, ingest.

The recent-readings state keeps at most ``n`` rows per device. Each input
partition first keeps only its ``n`` newest rows per device (a partial top-n
before the shuffle). Rows then reach the state function unordered and in Arrow
chunks; each chunk is merged with the state and trimmed to the ``n`` highest
ids before the next one, so memory per device stays bounded however many
readings a device sends in one batch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from uvlake.functions import risk as R
from uvlake.operators import devices as D
from uvlake.sources import schemas, sinks
from uvlake.streaming.changes import BATCHES_PER_SLOT, keep_changes, read_changes
from uvlake.streaming.runner import with_trigger

# The state function runs in Python workers. Pickling this module's functions by
# value lets workers run them without this package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pandas has one value for null and NaN and turns long keys with nulls into
# doubles, so devices and measures pass through Python as text.
RECENT_OUTPUT = "device_id string, position int, id long, sensor_value string, uv_index string"
RECENT_STATE = "ids array<long>, sensor_values array<string>, uv_indexes array<string>"
_COLS = ["id", "sensor_value", "uv_index"]
NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def newest(frames: list[pd.DataFrame], n: int) -> pd.DataFrame:
    """The ``n`` rows with the highest ids among ``frames`` (ids unique within a device)."""
    merged = pd.concat([f for f in frames if len(f)], ignore_index=True) if any(
        len(f) for f in frames) else pd.DataFrame({c: [] for c in _COLS})
    merged = merged.drop_duplicates("id")
    return merged.nlargest(n, "id") if len(merged) > n else merged.sort_values(
        "id", ascending=False)


def recent_state_function(n: int, idle_ms: int | None = None):
    """State function keeping each device's ``n`` newest readings.

    Emits the device's list (a snapshot) whenever it changes. A device that sends
    nothing for ``idle_ms`` leaves the state, and a row without a position says so.
    """
    def update(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
               ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            yield pd.DataFrame({"device_id": [key[0]], "position": [None], "id": [None],
                                "sensor_value": [None], "uv_index": [None]})
            return
        current = pd.DataFrame({c: [] for c in _COLS})
        if state.exists:
            current = pd.DataFrame(dict(zip(_COLS, map(list, state.get), strict=True)))
        before = current["id"].tolist()
        for chunk in chunks:
            current = newest([current, chunk[_COLS]], n)
        current = current.sort_values("id", ascending=False).reset_index(drop=True)
        state.update((current["id"].astype("int64").tolist(),
                      current["sensor_value"].tolist(), current["uv_index"].tolist()))
        if idle_ms:
            state.setTimeoutDuration(idle_ms)
        if len(current) and current["id"].tolist() != before:
            yield pd.DataFrame({
                "device_id": [key[0]] * len(current),
                "position": list(range(1, len(current) + 1)),
                "id": current["id"].astype("int64"),
                "sensor_value": current["sensor_value"],
                "uv_index": current["uv_index"],
            })
    return update


PARTIAL_SCHEMA = "device_id string, id long, sensor_value string, uv_index string"


def partial_newest_function(n: int):
    """Per input partition, keep only each device's ``n`` highest ids.

    Runs before the shuffle into the state function, so a device with a large
    share of a micro-batch sends at most ``n`` rows per input partition.
    """
    def reduce(frames: list[pd.DataFrame]) -> pd.DataFrame:
        return (pd.concat(frames, ignore_index=True).sort_values("id", ascending=False)
                .groupby("device_id", dropna=False, sort=False).head(n))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Each batch is reduced on its own; what is left is merged when it has doubled.
        kept, merged = [], 0
        for batch in batches:
            kept.append(reduce([batch]))
            if sum(map(len, kept)) > 2 * merged + 10_000:
                kept = [reduce(kept)]
                merged = len(kept[0])
        if kept:
            yield reduce(kept)
    return run


def recent_snapshots(readings: DataFrame, n: int = 10, idle_seconds: int | None = None) -> DataFrame:
    """Streaming snapshots of each device's ``n`` newest readings."""
    text = {name: F.col(name).cast("string") for name in ("device_id", "sensor_value", "uv_index")}
    reduced = readings.select("device_id", *_COLS).withColumns(text).mapInPandas(
        partial_newest_function(n), PARTIAL_SCHEMA)
    timeout = GroupStateTimeout.ProcessingTimeTimeout if idle_seconds else GroupStateTimeout.NoTimeout
    state_function = recent_state_function(n, 1000 * idle_seconds if idle_seconds else None)
    snapshots = (reduced.groupBy("device_id")
                 .applyInPandasWithState(state_function, RECENT_OUTPUT, RECENT_STATE, "append", timeout))
    return snapshots.withColumns({
        "device_id": F.col("device_id").cast("long"),
        "sensor_value": F.col("sensor_value").cast("double"),
        "uv_index": F.col("uv_index").cast("double")})


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """The rows of each device's latest snapshot; none of devices that went idle."""
    latest = snapshots.groupBy(F.col("device_id").alias("device")).agg(F.max("batch").alias("latest"))
    same = F.col("device_id").eqNullSafe(F.col("device")) & (F.col("batch") == F.col("latest"))
    return snapshots.join(latest, same).where("position is not null").select(*snapshots.columns)


def start_recent_readings(readings: DataFrame, path: str, checkpoint: str, n: int = 10,
                          available_now: bool = True, idle_seconds: int | None = None,
                          batches_per_slot: int = BATCHES_PER_SLOT) -> StreamingQuery:
    """Keep each device's ``n`` newest readings in a table of changes.

    With ``idle_seconds``, a device that has sent nothing for so long leaves the
    state and the table. If it reports again, its list starts anew.
    """
    writer = (recent_snapshots(readings, n, idle_seconds).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(keep_changes(path, latest_snapshots, batches_per_slot)))
    spark = readings.sparkSession
    before = spark.conf.get(NO_DATA_BATCHES)
    try:
        # Waiting devices ask for one more batch without end, so a run that is to stop makes none.
        spark.conf.set(NO_DATA_BATCHES, "false" if available_now else before)
        return with_trigger(writer, available_now).start()
    finally:
        spark.conf.set(NO_DATA_BATCHES, before)


def read_recent_readings(spark: SparkSession, path: str) -> DataFrame:
    """The newest readings of each device as the last batch left them."""
    return latest_snapshots(read_changes(spark, path, schemas.RECENT_SNAPSHOTS)).drop("batch")


STATUS_COLUMNS = ["device_id", "id", "sensor_value", "uv_index"]


def _latest() -> list[Column]:
    """The values of the highest id, as fixed-width aggregates that need no sorting."""
    return [F.max("id").alias("id"), F.max_by("sensor_value", "id").alias("sensor_value"),
            F.max_by("uv_index", "id").alias("uv_index")]


def latest_updates(readings: DataFrame) -> DataFrame:
    """Streaming latest reading per device; a lower id never replaces a higher one."""
    return readings.groupBy("device_id").agg(*_latest())


def latest_status(updates: DataFrame) -> DataFrame:
    """The reading with the highest id of each device, with the ``batch`` that brought it."""
    return (updates.groupBy("device_id").agg(*_latest(), F.max("batch").alias("batch"))
            .select(*STATUS_COLUMNS, "batch"))


def start_status_board(readings: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                       refresh: str = "1 second", batches_per_slot: int = BATCHES_PER_SLOT) -> StreamingQuery:
    """Emit each device's changed status per micro-batch into a table of changes."""
    writer = (latest_updates(readings).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(keep_changes(path, latest_status, batches_per_slot)))
    return with_trigger(writer, available_now, refresh).start()


def read_status_board(spark: SparkSession, path: str) -> DataFrame:
    """Each device's current graded status."""
    latest = latest_status(read_changes(spark, path, schemas.STATUS_UPDATES))
    risk, colour, advice = R.reading_grade(F.col("sensor_value"), F.col("uv_index"))
    return latest.select(*STATUS_COLUMNS, risk.alias("risk"), colour.alias("colour"), advice.alias("advice"))


def start_device_ingest(requests: DataFrame, reading_log_path: str, rejects_path: str,
                        checkpoint_root: str, available_now: bool = True
                        ) -> list[StreamingQuery]:
    """The device job on a request stream: accepted readings and rejects, each once."""
    validated = D.validate_requests(requests)
    root = checkpoint_root.rstrip("/")
    accepted = (D.accepted_readings(validated).writeStream.format("parquet")
                .partitionBy("date").option("checkpointLocation", f"{root}/accepted"))
    rejected = (D.rejected_requests(validated).withColumn("day", F.to_date("received_at"))
                .writeStream.format("parquet").partitionBy("day")
                .option("checkpointLocation", f"{root}/rejected"))
    return [with_trigger(accepted, available_now).start(reading_log_path),
            with_trigger(rejected, available_now).start(rejects_path)]


def live_readings(accepted: DataFrame, n: int = 10, idle: str = "24 hours") -> DataFrame:
    """Each device's ``n`` newest accepted requests, graded, without idle devices.

    A request is idle when it came in ``idle`` or longer before the newest of all.
    """
    newest_of_all = accepted.agg(F.max("received_at").alias("_newest"))
    rank = Window.partitionBy("device_id").orderBy(F.desc("received_at"), F.desc("seq"))
    risk, _, _ = R.reading_grade(F.col("sensor_value"), F.col("uv_index"))
    return (accepted.join(F.broadcast(newest_of_all),
                          F.col("received_at") > F.col("_newest") - F.expr(f"INTERVAL {idle}"))
            .withColumn("position", F.row_number().over(rank)).where(F.col("position") <= n)
            .select("device_id", "position", "seq", "received_at", "sensor_value", "uv_index",
                    risk.alias("risk")))


def read_live_table(spark: SparkSession, path: str) -> DataFrame:
    """The live table as the last finished batch left it."""
    slots = [f"{path}/slot={i}" for i in (0, 1) if sinks.table_exists(spark, f"{path}/slot={i}")]
    if not slots:
        return spark.createDataFrame([], schemas.LIVE_READINGS).drop("batch_id")
    rows = spark.read.schema(schemas.LIVE_READINGS).parquet(*slots)
    last = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id").eqNullSafe(F.lit(last))).drop("batch_id")


def start_live_table(requests: DataFrame, path: str, checkpoint: str, n: int = 10,
                     idle: str = "24 hours", available_now: bool = True) -> StreamingQuery:
    """Keep a table of current readings that never holds more than two batches' states.

    The table is the job's only state. Batches write two slots in turn: each one
    merges its requests with the other slot's rows and replaces its own slot, so
    readers keep a whole table meanwhile and a repeated batch gives the same rows.
    """
    accepted = D.validate_requests(requests).where(F.col("status") == F.lit(D.OK)).select(
        "device_id", "seq", "received_at", "sensor_value", "uv_index")

    def write(batch: DataFrame, batch_id: int) -> None:
        before = f"{path}/slot={(batch_id + 1) % 2}"
        if batch_id > 0 and sinks.table_exists(batch.sparkSession, before):
            kept = batch.sparkSession.read.schema(schemas.LIVE_READINGS).parquet(before)
            batch = batch.unionByName(kept.where(F.col("batch_id") == batch_id - 1).select(*batch.columns))
        sinks.replace(live_readings(batch, n, idle).withColumn("batch_id", F.lit(batch_id).cast("long")),
                      f"{path}/slot={batch_id % 2}")
    writer = accepted.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return with_trigger(writer, available_now).start()
