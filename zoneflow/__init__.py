"""zoneflow: geofence and zone-density analytics for vehicle positions on Spark.

Vehicle position messages (or decoded realtime feed snapshots) become typed pings,
pings are matched to circular zones, and each vehicle's track yields zone entries,
exits, dwell reports, overstay alerts and zone-to-zone transitions. Zone density
counts distinct vehicles and routes per zone in five-minute event-time windows.
Results are stored as day-partitioned tables with retention, and a set of reports
answers the usual questions over them. Batch jobs use DataFrames only; the live
jobs use Structured Streaming.
"""

__version__ = "0.1.0"
