"""The geofence on a live message stream, with every vehicle's state carried between micro-batches.

A micro-batch is one run of the batch geofence (``operators.geofence``): it starts from
the state that the micro-batch before it stored, takes each vehicle's pings in arrival
order, ignores those older than the vehicle's latest, and stores its events, transitions
and end state. The result thus does not depend on how the stream is cut, and a busy
vehicle's pings spread over many tasks. All three are stored under the micro-batch's id,
so one that is replayed after a restart starts from the same state and replaces its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zoneflow.operators.geofence import Geofence, GeofenceParams, GeofenceState
from zoneflow.operators.spatial import ZoneCatalogue, tag_zones
from zoneflow.plans.incremental import load_state, save_state
from zoneflow.plans.pipeline import message_pings
from zoneflow.session import at_once, folder_names, remove_folder
from zoneflow.sinks.tables import write_geofence_tables


class GeofenceBatches:
    """A ``foreachBatch`` function that runs the geofence on one micro-batch after another.

    Events (stamped with processing_time) and transitions go to their tables in
    ``out_dir``, states to ``state_dir``. With ``console``, each micro-batch's rows are
    printed.
    """

    def __init__(self, spark: SparkSession, catalogue: ZoneCatalogue, out_dir: str, state_dir: str,
                 params: GeofenceParams = GeofenceParams(), console: bool = False):
        self.spark, self.catalogue, self.params, self.console = spark, catalogue, params, console
        self.out_dir, self.state_dir = out_dir, state_dir
        self._own_states: list[str] = []

    def state_before(self, batch: str) -> GeofenceState | None:
        """What the last micro-batch before this one stored, which was complete before this one began."""
        earlier = [name for name in folder_names(self.spark, self.state_dir) if name < batch]
        return load_state(self.spark, f"{self.state_dir}/{max(earlier)}") if earlier else None

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        batch = f"{batch_id:012d}"
        pings = tag_zones(message_pings(messages, arrival=True), self.catalogue)
        fence = Geofence(pings, self.catalogue, self.params, state=self.state_before(batch), drop_late=True)
        events, transitions, state = fence.events(), fence.transitions(), fence.end_state()
        at_once(lambda: write_geofence_tables(events, transitions, self.out_dir, batch),
                lambda: save_state(state, f"{self.state_dir}/{batch}"))
        if self.console:
            fence.combined().show(truncate=False)
        fence.release()
        self._own_states.append(f"{self.state_dir}/{batch}")
        # A replay of this micro-batch needs the state before it, and nothing older.
        while len(self._own_states) > 2:
            remove_folder(self.spark, self._own_states.pop(0))


def start_geofence_stream(messages: DataFrame, catalogue: ZoneCatalogue, out_dir: str,
                          checkpoint: str, params: GeofenceParams = GeofenceParams(),
                          trigger: dict | None = None, console: bool = False):
    """Start the streaming geofence job writing to ``out_dir``; returns the query.

    Progress and vehicle states are kept in ``checkpoint``.
    """
    run = GeofenceBatches(messages.sparkSession, catalogue, out_dir, f"{checkpoint}/vehicles", params, console)
    return (messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())
