"""Geofence: zone entries, exits, dwell reports, overstay alerts and transitions.

Each vehicle's pings are taken in order. At every ping the set of zones it is in
is compared with the set at the vehicle's previous ping:

1. entered zones give ENTER; the smallest entered zone is compared with the
   pending exit of the vehicle and, when the zones differ, gives a TRANSITION;
   the pending exit is then cleared;
2. exited zones give EXIT with the visit's dwell, then ALERT if the dwell reached
   the alert threshold and the visit had none; each exit (ascending zone id)
   becomes the pending exit;
3. zones stayed in give ALERT once per visit at the alert threshold, then DWELL
   at the dwell threshold and again whenever the repeat interval has passed since
   the visit's last DWELL.

The batch form expresses this with DataFrame operations: the previous zone set
and the visit start are ordered scans (see ``operators.scan``), alerts are a
grouped minimum per visit, transitions a scan over the pings that change zones,
and the DWELL recurrence is resolved per time chunk (see ``_dwell_chunked``). The
scans run over segments of equal size, so that a busy vehicle uses many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.times import MICROS
from zoneflow.operators.scan import in_segments, previous_value, running_max
from zoneflow.operators.spatial import ZoneCatalogue, name_zones
from zoneflow.session import WorkTables, at_once

EVENT_COLUMNS = [
    "event_time", "vehicle_id", "route_id", "zone_id", "zone_name", "event_type",
    "latitude", "longitude", "dwell_seconds",
]
TRANSITION_COLUMNS = [
    "transition_time", "vehicle_id", "route_id", "from_zone_id", "from_zone_name",
    "to_zone_id", "to_zone_name", "travel_time_seconds",
]
COMBINED_COLUMNS = [
    "kind", "event_time", "vehicle_id", "route_id", "zone_id", "zone_name", "event_type",
    "latitude", "longitude", "dwell_seconds", "from_zone_id", "from_zone_name",
    "to_zone_id", "to_zone_name", "travel_time_seconds",
]

# Order of a vehicle's pings: order_time, then the two source coordinates.
ORDER = ["order_time", "seq_a", "seq_b"]


@dataclass(frozen=True)
class GeofenceParams:
    """Thresholds in seconds, and the time chunk that splits the dwell reports of long visits."""
    dwell_seconds: int = 120
    repeat_seconds: int = 60
    alert_seconds: int = 180
    chunk_seconds: int = 3600

    def __post_init__(self):
        if 86400 % self.chunk_seconds:
            raise ValueError("chunk_seconds must divide a day")
        if self.chunk_seconds < self.repeat_seconds:
            raise ValueError("chunk_seconds must be at least repeat_seconds")


def _seconds(later_us: Column, earlier_us: Column) -> Column:
    return F.floor((later_us - earlier_us) / F.lit(MICROS)).cast("bigint")


class Geofence:
    """The geofence over a frame of pings.

    ``pings`` needs: vehicle_id, route_id, latitude, longitude, event_time,
    order_time, seq_a, seq_b and ``zone_ids`` (sorted ids of containing zones).
    ``order_time`` is ``event_time`` for event-time processing (``ordered=True``)
    or the arrival time for arrival-order replays.

    ``state`` optionally carries a previous run's end state (see ``end_state``):
    the zone set of each vehicle's last ping, its open visits with their alert and
    last-DWELL marks, and its pending exit.

    With ``drop_late``, a ping older than one before it in the order is ignored, as
    live streams do, so that event times never go back.

    The per-ping and per-change frames, which every output reads, are stored once in
    the shared folder; ``release`` deletes them when no output is needed any more.
    """

    def __init__(self, pings: DataFrame, catalogue: ZoneCatalogue,
                 params: GeofenceParams = GeofenceParams(), ordered: bool = True,
                 state: "GeofenceState | None" = None, drop_late: bool = False):
        self.catalogue = catalogue
        self.tables = WorkTables(catalogue.zones.sparkSession, "geofence")
        self.params = params
        self.ordered = ordered
        self.state = state
        self.drop_late = drop_late
        self.pings = (pings
                      .withColumn("seq_a", F.col("seq_a").cast("bigint"))
                      .withColumn("seq_b", F.col("seq_b").cast("bigint"))
                      .withColumn("t_us", F.unix_micros("event_time")))
        self._stepped = None
        self._changes = None
        self._stored: dict[str, DataFrame] = {}

    # -- scans ----------------------------------------------------------------
    def stepped(self) -> DataFrame:
        """Pings with ``prev_zone_ids``, ``entered`` and ``exited`` (sorted arrays)."""
        if self._stepped is None:
            initial = self.state.zone_sets if self.state is not None else None
            d = previous_value(self._source(), ["vehicle_id"], ORDER, "chunk",
                               F.col("zone_ids"), "prev_zone_ids", initial)
            prev = F.coalesce(F.col("prev_zone_ids"), F.array().cast("array<string>"))
            self._stepped = self.tables.keep(
                d.withColumn("prev_zone_ids", prev)
                .withColumn("entered", F.array_except("zone_ids", "prev_zone_ids"))
                .withColumn("exited", F.array_except("prev_zone_ids", "zone_ids")))
        return self._stepped

    def changes(self) -> DataFrame:
        """One row per ping and zone it is in now or was in at the previous ping,
        labelled entered, exited or stayed, with the visit (its entering ping)."""
        if self._changes is None:
            d = self.stepped()
            rows = (d.withColumn("zone_id", F.explode(F.array_union("prev_zone_ids", "zone_ids")))
                    .withColumn("change",
                                F.when(~F.array_contains("prev_zone_ids", F.col("zone_id")), "entered")
                                .when(~F.array_contains("zone_ids", F.col("zone_id")), "exited")
                                .otherwise("stayed"))
                    .drop("zone_ids", "prev_zone_ids", "entered", "exited"))
            visit = F.when(F.col("change") == "entered", F.struct(
                F.col("order_time").alias("o"), F.col("seq_a").alias("a"), F.col("seq_b").alias("b"),
                F.col("t_us").alias("start_us")))
            initial = self.state.visits if self.state is not None else None
            rows = running_max(rows, ["vehicle_id", "zone_id"], ORDER, "chunk", visit, "visit", initial)
            self._changes = self.tables.keep(rows.withColumn("start_us", F.col("visit.start_us")))
        return self._changes

    def _source(self) -> DataFrame:
        """The tagged pings in segments, without late ones if these are dropped."""
        pings = in_segments(self.pings, self.tables, ["vehicle_id"], ORDER)
        if not self.drop_late:
            return pings
        last = self.state.zone_sets.select("vehicle_id", F.col("last_us").alias("v")) if self.state is not None else None
        latest = running_max(pings, ["vehicle_id"], ORDER, "chunk", F.col("t_us"), "latest_us", last, own=False)
        return self.tables.keep(latest.where("latest_us IS NULL OR t_us >= latest_us").drop("latest_us"))

    def store_results(self) -> None:
        """Store the alerts, dwell reports and zone changes, for runs that write both outputs and end state.

        Both read them several times, and each time they would be found anew.
        """
        self.changes()
        found = {"alerts": self._alert_rows(), "dwells": self._dwell_rows(), "moves": self._change_pings()}
        at_once(*[partial(self._store, name, rows) for name, rows in found.items()])

    def _store(self, name: str, rows: DataFrame) -> None:
        self._stored[name] = self.tables.keep(rows)

    def release(self) -> None:
        """Delete the stored frames; outputs not yet written are lost."""
        self.tables.clear()

    # -- events ---------------------------------------------------------------
    def _event_rows(self, df: DataFrame, event_type: str, dwell: Column | None) -> DataFrame:
        out = df.select(
            "event_time", "vehicle_id", "route_id", "zone_id",
            F.lit(event_type).alias("event_type"), "latitude", "longitude",
            (dwell if dwell is not None else F.lit(None)).cast("bigint").alias("dwell_seconds"))
        return name_zones(out, self.catalogue, "zone_id", "zone_name").select(*EVENT_COLUMNS)

    def enters(self) -> DataFrame:
        return self._event_rows(self.changes().where(F.col("change") == "entered"), "ENTER", None)

    def exits(self) -> DataFrame:
        c = self.changes().where(F.col("change") == "exited")
        return self._event_rows(c, "EXIT", _seconds(F.col("t_us"), F.col("start_us")))

    def _alert_rows(self) -> DataFrame:
        """The first stayed or exited row of each visit at or past the alert threshold."""
        if "alerts" in self._stored:
            return self._stored["alerts"]
        p = self.params
        c = (self.changes()
             .where(F.col("change").isin("stayed", "exited")
                    & (F.col("t_us") - F.col("start_us") >= p.alert_seconds * MICROS)))
        first = (c.groupBy("vehicle_id", "zone_id", "visit")
                 .agg(F.min(F.struct(*ORDER, "event_time", "t_us", "route_id", "latitude",
                                     "longitude", "start_us")).alias("r"))
                 .select("vehicle_id", "zone_id", "visit", "r.*"))
        if self.state is not None:
            first = first.join(self.state.alerted, ["vehicle_id", "zone_id", "visit"], "left_anti")
        return first

    def alerts(self) -> DataFrame:
        a = self._alert_rows()
        return self._event_rows(a, "ALERT", _seconds(F.col("t_us"), F.col("start_us")))

    def _dwell_rows(self) -> DataFrame:
        if "dwells" in self._stored:
            return self._stored["dwells"]
        p, visit = self.params, ["vehicle_id", "zone_id", "visit"]
        cand = self.changes().where(
            (F.col("change") == "stayed")
            & (F.col("t_us") - F.col("start_us") >= p.dwell_seconds * MICROS))
        if self.state is not None:
            due = F.col("last_dwell_us").isNull() | (F.col("t_us") >= F.col("last_dwell_us") + p.repeat_seconds * MICROS)
            cand = cand.join(self.state.last_dwell, visit, "left").where(due).drop("last_dwell_us")
        if not self.ordered:
            # A ping can only be reported if it is later than all candidates before it: each
            # of those was reported itself or came too soon after a report.
            cand = running_max(cand, visit, ORDER, "chunk", F.col("t_us"), "latest_us", own=False)
            cand = cand.where("latest_us IS NULL OR t_us > latest_us").drop("latest_us")
        return _dwell_chunked(cand, p)

    def dwells(self) -> DataFrame:
        d = self._dwell_rows()
        return self._event_rows(d, "DWELL", _seconds(F.col("t_us"), F.col("start_us")))

    def events(self) -> DataFrame:
        """All zone events (ENTER, EXIT, DWELL, ALERT)."""
        return (self.enters().unionByName(self.exits()).unionByName(self.alerts())
                .unionByName(self.dwells()))

    # -- transitions ----------------------------------------------------------
    def _change_pings(self) -> DataFrame:
        if "moves" in self._stored:
            return self._stored["moves"]
        d = self.stepped().where((F.size("entered") > 0) | (F.size("exited") > 0))
        pending = F.when(F.size("exited") > 0, F.struct(
            F.element_at("exited", -1).alias("zone_id"), F.col("t_us").alias("t_us")))
        initial = self.state.pending if self.state is not None else None
        return (d.withColumn("_pending", pending)
                .transform(lambda x: previous_value(x, ["vehicle_id"], ORDER, "chunk",
                                                    F.col("_pending"), "prev_pending", initial)))

    def transitions(self) -> DataFrame:
        """Zone-to-zone transitions: an entry after leaving a different zone."""
        d = self._change_pings()
        to_zone = F.element_at("entered", 1)
        t = (d.where((F.size("entered") > 0) & F.col("prev_pending").isNotNull()
                     & (F.col("prev_pending.zone_id") != to_zone))
             .select(F.col("event_time").alias("transition_time"), "vehicle_id", "route_id",
                     F.col("prev_pending.zone_id").alias("from_zone_id"),
                     to_zone.alias("to_zone_id"),
                     _seconds(F.col("t_us"), F.col("prev_pending.t_us")).alias("travel_time_seconds")))
        t = name_zones(t, self.catalogue, "from_zone_id", "from_zone_name")
        t = name_zones(t, self.catalogue, "to_zone_id", "to_zone_name")
        return t.select(*TRANSITION_COLUMNS)

    def combined(self) -> DataFrame:
        """Events and transitions in one frame, tagged by ``kind``."""
        return combine(self.events(), self.transitions())

    # -- visits ---------------------------------------------------------------
    def visits(self) -> DataFrame:
        """One row per visit that entered in this run."""
        c = self.changes()
        entered = c.where(F.col("change") == "entered").select(
            "vehicle_id", "zone_id", "visit", F.col("seq_a").cast("int").alias("enter_partition"),
            F.col("seq_b").alias("enter_offset"), F.col("event_time").alias("enter_time"))
        exits = (c.where(F.col("change") == "exited")
                 .select("vehicle_id", "zone_id", "visit", F.col("event_time").alias("exit_time"),
                         _seconds(F.col("t_us"), F.col("start_us")).alias("duration_seconds")))
        alerted = self._alert_rows().select("vehicle_id", "zone_id", "visit",
                                            F.lit(True).alias("alerted"))
        dwells = (self._dwell_rows().groupBy("vehicle_id", "zone_id", "visit")
                  .agg(F.count(F.lit(1)).cast("int").alias("dwell_count")))
        keys = ["vehicle_id", "zone_id", "visit"]
        v = (entered.join(exits, keys, "left").join(alerted, keys, "left")
             .join(dwells, keys, "left")
             .withColumn("alerted", F.coalesce("alerted", F.lit(False)))
             .withColumn("dwell_count", F.coalesce("dwell_count", F.lit(0))))
        v = name_zones(v, self.catalogue, "zone_id", "zone_name")
        return v.select("enter_partition", "enter_offset", "zone_id", "vehicle_id", "zone_name",
                        "enter_time", "exit_time", "duration_seconds", "alerted", "dwell_count")

    # -- state ----------------------------------------------------------------
    def end_state(self) -> "GeofenceState":
        """State after the last ping of this run, merged with the carried-in state."""
        return GeofenceState.after(self)


def combine(events: DataFrame, transitions: DataFrame) -> DataFrame:
    """Events and transitions as one frame with a ``kind`` column."""
    e = events.select(
        F.lit("zone_event").alias("kind"), *EVENT_COLUMNS,
        *[F.lit(None).cast("string").alias(c) for c in
          ("from_zone_id", "from_zone_name", "to_zone_id", "to_zone_name")],
        F.lit(None).cast("bigint").alias("travel_time_seconds"))
    t = transitions.select(
        F.lit("zone_transition").alias("kind"), F.col("transition_time").alias("event_time"),
        "vehicle_id", "route_id",
        *[F.lit(None).cast(ty).alias(c) for c, ty in
          (("zone_id", "string"), ("zone_name", "string"), ("event_type", "string"),
           ("latitude", "double"), ("longitude", "double"), ("dwell_seconds", "bigint"))],
        "from_zone_id", "from_zone_name", "to_zone_id", "to_zone_name", "travel_time_seconds")
    return e.unionByName(t).select(*COMBINED_COLUMNS)


# -- DWELL --------------------------------------------------------------------

_PING = ["order_time", "seq_a", "seq_b", "event_time", "route_id", "latitude", "longitude"]


def _dwell_chunked(cand: DataFrame, p: GeofenceParams) -> DataFrame:
    """DWELL rows of candidates whose times never go back within a visit.

    Within a visit, candidates are the stayed pings past the dwell threshold. The
    first is emitted, then each first candidate at least ``repeat`` after the last
    emitted one. Candidates at the same instant are reduced to the first (only it
    can be emitted). They are then grouped by time chunk. A chain entering a chunk
    whose first candidate is at ``S`` always starts at one of its candidates up to
    ``S+repeat`` or at the first one after it, since the previous emission is before
    ``S``; the chain from each such entry and its last emission are computed per chunk. A
    per-visit fold over the chunk summaries (a few numbers per chunk, not the
    pings) picks the actual entry of every chunk, and the chosen chains are
    expanded. No visit's pings are gathered in one task.
    """
    rep = p.repeat_seconds * MICROS
    size = p.chunk_seconds * MICROS
    visit = ["vehicle_id", "zone_id", "visit"]
    first = (cand.groupBy(*visit, "t_us")
             .agg(F.min(F.struct(*_PING, "start_us")).alias("p")))
    chunks = (first.withColumn("dchunk", F.floor(F.col("t_us") / F.lit(size)).cast("bigint"))
              .groupBy(*visit, "dchunk")
              .agg(F.sort_array(F.collect_list(F.struct("t_us", "p"))).alias("cs")))
    chain_out = (f"aggregate(ts, CAST(NULL AS BIGINT), (last, c) -> CASE WHEN c >= e AND "
                 f"(last IS NULL OR c >= last + {rep}) THEN c ELSE last END)")
    entries = (f"concat(filter(ts, c -> c <= ts[0] + {rep}), "
               f"slice(filter(ts, c -> c > ts[0] + {rep}), 1, 1))")
    chunks = (chunks.withColumn("ts", F.expr("transform(cs, c -> c.t_us)"))
              .withColumn("pairs", F.expr(
                  f"transform({entries}, e -> named_struct('e', e, 'out', {chain_out}))"))
              .drop("ts"))
    per_visit = (chunks.groupBy(*visit)
                 .agg(F.sort_array(F.collect_list(F.struct("dchunk", "pairs"))).alias("chs")))
    pick = "try_element_at(filter(ch.pairs, x -> x.e >= acc.last + {rep}), 1)".format(rep=rep)
    first_pair = "try_element_at(ch.pairs, 1)"
    empty = "filter(array(named_struct('dchunk', CAST(0 AS BIGINT), 'e', CAST(0 AS BIGINT))), x -> false)"
    fold = (f"aggregate(chs, named_struct('last', CAST(NULL AS BIGINT), 'picks', {empty}), (acc, ch) -> "
            f"CASE WHEN acc.last IS NULL THEN named_struct('last', {first_pair}.out, 'picks', "
            f"array_append(acc.picks, named_struct('dchunk', ch.dchunk, 'e', {first_pair}.e))) "
            f"WHEN {pick} IS NULL THEN acc "
            f"ELSE named_struct('last', {pick}.out, 'picks', "
            f"array_append(acc.picks, named_struct('dchunk', ch.dchunk, 'e', {pick}.e))) END).picks")
    picks = (per_visit.select(*visit, F.explode(F.expr(fold)).alias("pk"))
             .select(*visit, F.col("pk.dchunk").alias("dchunk"), F.col("pk.e").alias("e")))
    chain = (f"aggregate(cs, named_struct('last', CAST(NULL AS BIGINT), 'out', filter(cs, x -> false)), "
             f"(acc, c) -> CASE WHEN c.t_us >= e AND (acc.last IS NULL OR c.t_us >= acc.last + {rep}) "
             f"THEN named_struct('last', c.t_us, 'out', array_append(acc.out, c)) ELSE acc END).out")
    emitted = (chunks.join(picks, [*visit, "dchunk"])
               .select(*visit, F.explode(F.expr(chain)).alias("c")))
    return emitted.select(*visit, F.col("c.t_us").alias("t_us"), "c.p.*")


# -- state between runs -------------------------------------------------------

@dataclass
class GeofenceState:
    """Per-vehicle geofence state between runs, as five small frames.

    zone_sets:  vehicle_id, v (sorted zone ids of the last ping), last_us (latest event time)
    visits:     vehicle_id, zone_id, v (visit struct of the open visit)
    alerted:    vehicle_id, zone_id, visit (open visits that already alerted)
    last_dwell: vehicle_id, zone_id, visit, last_dwell_us (open visits with a DWELL)
    pending:    vehicle_id, v (struct zone_id, t_us of the pending exit)
    """
    zone_sets: DataFrame
    visits: DataFrame
    alerted: DataFrame
    last_dwell: DataFrame
    pending: DataFrame

    @staticmethod
    def after(g: Geofence) -> "GeofenceState":
        old = g.state
        last = (g.stepped().groupBy("vehicle_id")
                .agg(F.max_by(F.col("zone_ids"), F.struct(*ORDER)).alias("v"), F.max("t_us").alias("last_us")))
        zone_sets = last
        if old is not None:
            zone_sets = zone_sets.unionByName(
                old.zone_sets.join(last.select("vehicle_id"), "vehicle_id", "left_anti"))
        c = g.changes()
        vkeys = ["vehicle_id", "zone_id", "visit"]
        # open visits: the latest visit of each zone the vehicle is in at its last ping
        latest = c.groupBy("vehicle_id", "zone_id").agg(F.max("visit").alias("visit"))
        in_now = zone_sets.select("vehicle_id", F.explode("v").alias("zone_id"))
        open_new = latest.join(in_now, ["vehicle_id", "zone_id"])
        visits = open_new.select("vehicle_id", "zone_id", F.col("visit").alias("v"))
        if old is not None:
            visits = visits.unionByName(
                old.visits.join(last.select("vehicle_id"), "vehicle_id", "left_anti"))
        open_keys = visits.select("vehicle_id", "zone_id", F.col("v").alias("visit"))
        alerted = g._alert_rows().select(*vkeys)
        if old is not None:
            alerted = alerted.unionByName(old.alerted)
        alerted = alerted.join(open_keys, vkeys, "left_semi")
        new_dwell = (g._dwell_rows().groupBy(*vkeys)
                     .agg(F.max("t_us").alias("last_dwell_us")))
        last_dwell = new_dwell
        if old is not None:
            last_dwell = (old.last_dwell.join(new_dwell.select(*vkeys), vkeys, "left_anti")
                          .unionByName(new_dwell))
        last_dwell = last_dwell.join(open_keys, vkeys, "left_semi")
        cp = g._change_pings()
        last_cp = (cp.groupBy("vehicle_id")
                   .agg(F.max_by(F.col("_pending"), F.struct(*ORDER)).alias("v")))
        pending = last_cp
        if old is not None:
            pending = pending.unionByName(
                old.pending.join(last_cp.select("vehicle_id"), "vehicle_id", "left_anti"))
        pending = pending.where(F.col("v").isNotNull())
        return GeofenceState(zone_sets.select("vehicle_id", "v", "last_us"), visits, alerted,
                             last_dwell, pending)

    def frames(self) -> dict[str, DataFrame]:
        return {"zone_sets": self.zone_sets, "visits": self.visits, "alerted": self.alerted,
                "last_dwell": self.last_dwell, "pending": self.pending}
