"""Zone density on a live message stream.

The watermark (greatest event time seen minus the out-of-order allowance) is set
on the usable pings *before* they are matched to zones, so pings outside every
zone still move it forward and close windows. A closed window's vehicles arrive in
one micro-batch, which counts them; rows of already closed windows are dropped as
late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from zoneflow.operators.density import vehicles_in_windows, window_density
from zoneflow.operators.spatial import ZoneCatalogue, join_zones
from zoneflow.sinks.tables import ZONE_DENSITY, write_table
from zoneflow.sources.messages import normalize_positions, parse_messages


def closed_windows(messages: DataFrame, catalogue: ZoneCatalogue, window_seconds: int = 300,
                   allowance: str = "10 seconds") -> DataFrame:
    """The vehicles of every zone window, once it has closed (append mode)."""
    pings = normalize_positions(parse_messages(messages)).withWatermark("event_time", allowance)
    return vehicles_in_windows(join_zones(pings, catalogue), window_seconds)


def write_density_batch(table: str, console: bool = False):
    """A ``foreachBatch`` function appending the density of closed windows to the
    table, and printing it when ``console``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # The write reads it twice, and the stateful aggregation must run once.
        density = window_density(batch).persist()
        try:
            write_table(density, table, ZONE_DENSITY, f"{batch_id:012d}")
            if console:
                density.show(truncate=False)
        finally:
            density.unpersist()

    return write


def start_density_stream(messages: DataFrame, catalogue: ZoneCatalogue, table: str,
                         checkpoint: str, trigger: dict | None = None, console: bool = False):
    """Start the streaming density job; every micro-batch is written."""
    return (closed_windows(messages, catalogue).writeStream.outputMode("append")
            .foreachBatch(write_density_batch(table, console))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())
