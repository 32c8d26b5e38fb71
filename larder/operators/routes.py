"""Geography and routes: nearest locations, capacity sweep, greedy sequencing,
route legs and costs, route status and fleet KPIs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.geo import EARTH_RADIUS_KM, haversine_km, valid_coordinates
from larder.functions.text import norm_lower
from larder.operators.common import location_coordinates, unique_deliveries
from larder.session import shared_dir

# Vehicle capacity (units) used by the sweep, and the planning speed (km/h).
VEHICLE_CAPACITY = 1000
SPEED_KMH = 50.0
COST_PER_HOUR = 20.0


def _points(locations: DataFrame) -> DataFrame:
    """First valid row per location (smallest latitude), with its city."""
    return (locations.where(valid_coordinates("latitude", "longitude")
                            & F.col("location_id").isNotNull())
            .groupBy("location_id")
            .agg(F.min(F.struct("latitude", "longitude", "city")).alias("_c"))
            .select("location_id", F.col("_c.latitude").alias("lat"),
                    F.col("_c.longitude").alias("lon"), F.col("_c.city").alias("city")))


# Grids halve their cells level by level, from the whole globe to about 2 m.
GRID_LEVELS = 24


def _cell(axis: str, level) -> F.Column:
    """Number of the grid cell that holds a latitude or longitude."""
    shifted = F.col(axis) + (90.0 if axis == "lat" else 180.0)
    cells = F.pow(F.lit(2.0), level)
    # Longitude 180 is -180.
    return F.pmod(F.floor(shifted / (360.0 / cells)), cells).cast("long")


def distance_matrix_nearest(locations: DataFrame, k: int = 5) -> DataFrame:
    """k nearest other locations of the same city, with km and minutes at 50 km/h.

    The grid adapts to density.  Each origin starts from the smallest cell
    around it that holds more than ``k`` locations of its city; the k-th
    nearest of these bounds the distance of its answer.  It is then compared
    with the locations in all cells of about that size that the bound reaches,
    so crowded places use small cells, and one far-off location doesn't widen
    those of the others.  Of locations at the same point only the k + 1 smallest
    ids can be an answer; the others are origins only.
    """
    pts = _points(locations)
    at_point = Window.partitionBy("city", "lat", "lon").orderBy("location_id")
    dest = (pts.withColumn("_i", F.row_number().over(at_point)).where(F.col("_i") <= k + 1)
            .select("city", F.col("location_id").alias("dest_id"), F.col("lat").alias("dest_lat"), F.col("lon").alias("dest_lon"), "lat", "lon"))
    level = F.explode(F.sequence(F.lit(0), F.lit(GRID_LEVELS))).alias("level")
    cell = ["city", "level", "ci", "cj"]

    def in_cells(points: DataFrame) -> DataFrame:
        return points.select("*", level).withColumn("ci", _cell("lat", F.col("level"))).withColumn("cj", _cell("lon", F.col("level")))

    placed = in_cells(dest).drop("lat", "lon")
    crowded = placed.groupBy(*cell).agg(F.count("*").alias("_n")).where((F.col("_n") > k) | (F.col("level") == 0))
    km = haversine_km("lat", "lon", "dest_lat", "dest_lon")
    start = (in_cells(pts).join(crowded, cell).groupBy("city", "location_id", "lat", "lon").agg(F.max("level").alias("level"))
             .withColumn("ci", _cell("lat", F.col("level"))).withColumn("cj", _cell("lon", F.col("level"))))
    nearest = Window.partitionBy("location_id").orderBy("km", "dest_id")
    bound = (start.join(placed, cell).where(F.col("location_id") != F.col("dest_id")).withColumn("km", km)
             .withColumn("_i", F.row_number().over(nearest)).where(F.col("_i") <= k)
             .groupBy("city", "location_id", "lat", "lon").agg(F.when(F.count("*") == k, F.max("km")).alias("_km")))

    # Degrees that the bound reaches north and east; everywhere if there is none, or a pole lies inside.
    angle = F.coalesce(F.col("_km") / EARTH_RADIUS_KM, F.lit(math.pi)) * (1 + 1e-9) + 1e-12
    across = F.sin(F.least(angle, F.lit(math.pi / 2))) / F.greatest(F.cos(F.radians("lat")), F.lit(1e-12))
    reach = (bound.withColumn("_north", F.degrees(angle))
             .withColumn("_east", F.when((across < 1) & (angle < math.pi / 2), F.degrees(F.asin(F.least(across, F.lit(1.0))))).otherwise(180.0))
             .withColumn("level", F.least(F.lit(GRID_LEVELS), F.greatest(F.lit(0), F.floor(F.log2(360.0 / F.greatest("_north", "_east"))) + 1)).cast("int")))
    size = 360.0 / F.pow(F.lit(2.0), F.col("level"))

    def cells(low, high) -> F.Column:
        return F.sequence(F.floor(low / size).cast("long"), F.floor(high / size).cast("long"))

    # Longitudes wrap around.
    rows = cells(F.greatest(F.col("lat") - F.col("_north") + 90.0, F.lit(0.0)), F.least(F.col("lat") + F.col("_north") + 90.0, F.lit(180.0)))
    columns = F.array_distinct(F.transform(cells(F.col("lon") - F.col("_east") + 180.0, F.col("lon") + F.col("_east") + 180.0),
                                           lambda c: F.pmod(c, F.pow(F.lit(2.0), F.col("level")).cast("long"))))
    near = (reach.withColumn("ci", F.explode(rows)).withColumn("cj", F.explode(columns)).join(placed, cell)
            .where(F.col("location_id") != F.col("dest_id")).withColumn("km", km)
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k))
    return near.select(F.col("location_id").alias("origin_id"), "dest_id", "km", (F.col("km") / SPEED_KMH * 60.0).alias("minutes"), F.col("rank").cast("int").alias("rank"))


DISTANCE_MATRIX_NEAREST_SQL = """
WITH f AS (SELECT location_id, arg_min(latitude, (latitude, longitude, city)) AS lat,
             arg_min(longitude, (latitude, longitude, city)) AS lon, arg_min(city, (latitude, longitude, city)) AS city
           FROM locations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
             AND location_id IS NOT NULL GROUP BY 1),
p AS (SELECT a.location_id AS origin_id, b.location_id AS dest_id,
  2 * 6371 * atan2(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)),
                   sqrt(1 - (pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
  FROM f a JOIN f b ON a.city = b.city AND a.location_id <> b.location_id),
r AS (SELECT *, km / 50 * 60 AS minutes, CAST(ROW_NUMBER() OVER (PARTITION BY origin_id ORDER BY km, dest_id) AS INT) AS rank FROM p)
SELECT * FROM r WHERE rank <= 5
"""


def _stops(deliveries: DataFrame, locations: DataFrame) -> DataFrame:
    coords = location_coordinates(locations)
    depot = coords.select(F.col("location_id").alias("pickup_location_id"),
                          F.col("lat").alias("dlat"), F.col("lon").alias("dlon"))
    dest = coords.select(F.col("location_id").alias("delivery_location_id"), "lat", "lon")
    return (unique_deliveries(deliveries)
            .join(depot, "pickup_location_id").join(dest, "delivery_location_id")
            .withColumn("angle", F.atan2(F.col("lat") - F.col("dlat"), F.col("lon") - F.col("dlon"))))


def _effective_units(capacity: int) -> F.Column:
    """Demand as the sweep sees it: a missing, negative or oversized demand travels alone."""
    u = F.col("demand_units").cast("long")
    return F.when(u.isNull() | (u < 0) | (u > capacity), F.lit(capacity + 1)).otherwise(u)


_SEGMENT = ["_pid", "pickup_location_id", "date"]


def _segment_tables(capacity: int):
    """Per sorted partition segment: for every incoming open-load size, the outgoing size and
    the number of loads the segment starts (numpy, vectorised over the sizes).

    Rows arrive in sweep order; a segment may span several Arrow batches, so
    the running vectors are carried from batch to batch.
    """
    import numpy as np
    import pandas as pd

    states = np.arange(capacity + 2, dtype=np.int64)

    def run(batches):
        key, u, started = None, None, None
        for pdf in batches:
            out = []
            keys = list(zip(pdf["_pid"], pdf["pickup_location_id"], pdf["date"]))
            for k, x in zip(keys, pdf["_x"].to_numpy()):
                if k != key:
                    if key is not None:
                        out.append((*key, u.tolist(), started.tolist()))
                    key, u, started = k, states.copy(), np.zeros_like(states)
                new = u + x > capacity
                started += new
                u = np.where(new, x, u + x)
            if out:
                yield pd.DataFrame(out, columns=[*_SEGMENT, "_end", "_starts"])
        if key is not None:
            yield pd.DataFrame([(*key, u.tolist(), started.tolist())],
                               columns=[*_SEGMENT, "_end", "_starts"])
    return run


def _replay(capacity: int):
    """Walk each segment from its true entry state (open-load size, loads before) and
    number its loads; the state is carried across Arrow batches."""
    import numpy as np
    import pandas as pd

    def run(batches):
        key, u, load = None, 0, 0
        for pdf in batches:
            loads = np.empty(len(pdf), dtype=np.int64)
            keys = zip(pdf["_pid"], pdf["pickup_location_id"], pdf["date"])
            for i, (k, x, u0, l0) in enumerate(zip(keys, pdf["_x"].to_numpy(),
                                                   pdf["_u0"].to_numpy(), pdf["_l0"].to_numpy())):
                if k != key:
                    key, u, load = k, int(u0), int(l0)
                if u + x > capacity:
                    load, u = load + 1, int(x)
                else:
                    u += int(x)
                loads[i] = load
            yield pd.DataFrame({"delivery_id": pdf["delivery_id"],
                                "pickup_location_id": pdf["pickup_location_id"],
                                "date": pdf["date"], "angle": pdf["angle"],
                                "units": pdf["units"], "load_no": loads})
    return run


def assign_capacity_sweep(deliveries: DataFrame, locations: DataFrame,
                          capacity: int = VEHICLE_CAPACITY) -> DataFrame:
    """Split each depot-day's stops into vehicle loads, sweeping by polar angle.

    Walking stops in (angle, delivery_id) order, a new load starts when the
    next stop would push the load over ``capacity``; a stop larger than the
    capacity (or with a missing or negative demand) travels alone.

    Next-fit is sequential, yet one depot may hold a large share of all
    stops, so no depot-day is gathered in one task:

    1. stops are range-partitioned in sweep order and checkpointed, so a
       large depot-day spans many partitions (segments);
    2. depot-days within one partition start with a new load.  Of the others,
       at most one per partition boundary, each segment yields for every
       possible open-load size on entry (0..capacity, or full) its open-load
       size on exit and the loads it starts;
    3. the segment tables of a depot-day are chained in partition order
       (one row per segment, so bounded by the partition count) to give
       each segment its true entry size and the loads before it;
    4. each segment is replayed from that entry, numbering its loads; seq
       and load totals come from one window per load.
    """
    stops = (_stops(deliveries, locations)
             .select("delivery_id", "pickup_location_id", "date", "angle",
                     F.col("demand_units").cast("long").alias("units"),
                     _effective_units(capacity).alias("_x")))
    spark = stops.sparkSession
    shared_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["pickup_location_id", "date", "angle", "delivery_id"]
    sorted_stops = (stops.repartitionByRange(n, *order).sortWithinPartitions(*order)
                    .withColumn("_pid", F.spark_partition_id()).checkpoint())
    depot_day = ["pickup_location_id", "date"]
    split = (sorted_stops.groupBy(*depot_day).agg(F.min("_pid").alias("_first"), F.max("_pid").alias("_last"))
             .where("_first < _last").select(*depot_day))
    tables = sorted_stops.join(F.broadcast(split), depot_day, "left_semi").sortWithinPartitions(*order).mapInPandas(
        _segment_tables(capacity),
        "_pid int, pickup_location_id bigint, date date, _end array<bigint>, _starts array<bigint>")
    chain = F.expr(f"""
      aggregate(array_sort(segs),
        named_struct('u', {capacity + 1}L, 'l', 0L,
          'out', CAST(array() AS array<struct<_pid:int,_u0:bigint,_l0:bigint>>)),
        (acc, s) -> named_struct(
          'u', element_at(s._end, CAST(acc.u AS INT) + 1),
          'l', acc.l + element_at(s._starts, CAST(acc.u AS INT) + 1),
          'out', array_append(acc.out, named_struct('_pid', s._pid, '_u0', acc.u, '_l0', acc.l))),
        acc -> acc.out)""")
    entries = (tables.groupBy("pickup_location_id", "date")
               .agg(F.collect_list(F.struct("_pid", "_end", "_starts")).alias("segs"))
               .select("pickup_location_id", "date", F.explode(chain).alias("e"))
               .select("e._pid", "pickup_location_id", "date", "e._u0", "e._l0"))
    loads = (sorted_stops.join(F.broadcast(entries), _SEGMENT, "left")
             .fillna({"_u0": capacity + 1, "_l0": 0})
             .sortWithinPartitions(*_SEGMENT, "angle", "delivery_id")
             .mapInPandas(_replay(capacity),
                          "delivery_id bigint, pickup_location_id bigint, date date, "
                          "angle double, units bigint, load_no bigint"))
    per_load = Window.partitionBy("pickup_location_id", "date", "load_no")
    return (loads
            .select("delivery_id", "pickup_location_id", "date",
                    F.col("load_no").cast("int").alias("load_no"),
                    F.row_number().over(per_load.orderBy("angle", "delivery_id")).cast("int")
                    .alias("seq"),
                    F.sum("units").over(per_load).alias("load_units")))


def load_plan_summary(plan: DataFrame, capacity: int = VEHICLE_CAPACITY) -> DataFrame:
    """Loads, their fill against ``capacity`` and stops per load for each depot-day of a load plan."""
    depot_day = ["pickup_location_id", "date"]
    loads = plan.groupBy(*depot_day, "load_no").agg(F.count("*").alias("n"), F.coalesce(F.max("load_units"), F.lit(0)).cast("long").alias("u"))
    fill = F.col("u") / float(capacity)
    return (loads.groupBy(*depot_day)
            .agg(F.count("*").alias("loads"), F.sum("n").alias("stops"), F.sum("u").alias("units"),
                 F.avg(fill).alias("mean_fill"), F.min(fill).alias("min_fill"))
            .withColumn("stops_per_load", F.col("stops") / F.col("loads")))


def _hav_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """The haversine formula of ``haversine_km`` as SQL text, for use inside lambdas."""
    a = (f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * pow(sin(radians({lon2} - {lon1}) / 2), 2)")
    return f"({2 * 6371.0} * atan2(sqrt({a}), sqrt(1 - ({a}))))"


# One greedy step: scan the stops left for the nearest one (ties: smaller id),
# append it to the tour and continue from it.
_NEAREST_TOUR = f"""
aggregate(stops,
  named_struct('lat', dlat, 'lon', dlon, 'left', stops,
    'out', CAST(array() AS array<struct<delivery_id:bigint,seq:int,leg_km:double>>)),
  (acc, ignored) -> aggregate(acc.left,
    named_struct('d', CAST('Infinity' AS DOUBLE), 'id', 9223372036854775807L, 'lat', 0D, 'lon', 0D),
    (b, s) -> IF({_hav_sql('acc.lat', 'acc.lon', 's.lat', 's.lon')} < b.d
                 OR ({_hav_sql('acc.lat', 'acc.lon', 's.lat', 's.lon')} = b.d AND s.delivery_id < b.id),
               named_struct('d', {_hav_sql('acc.lat', 'acc.lon', 's.lat', 's.lon')},
                            'id', s.delivery_id, 'lat', s.lat, 'lon', s.lon), b),
    b -> named_struct('lat', b.lat, 'lon', b.lon,
                      'left', filter(acc.left, s -> s.delivery_id != b.id),
                      'out', array_append(acc.out, named_struct('delivery_id', b.id,
                                          'seq', size(acc.out) + 1, 'leg_km', b.d)))),
  acc -> named_struct('out', acc.out,
                      'back', {_hav_sql('acc.lat', 'acc.lon', 'dlat', 'dlon')}))
"""


def sequenced_loads(deliveries: DataFrame, locations: DataFrame,
                    capacity: int = VEHICLE_CAPACITY) -> DataFrame:
    """Nearest-neighbour driving order of each load from the capacity sweep.

    Each load (bounded by vehicle capacity) is folded JVM-side: an outer
    ``aggregate`` takes one step per stop and an inner one finds the
    nearest stop left, so the tour needs no Python and no shuffle beyond
    grouping the load's stops.
    """
    loads = assign_capacity_sweep(deliveries, locations, capacity)
    stops = _stops(deliveries, locations).select("delivery_id", "lat", "lon", "dlat", "dlon")
    x = (loads.join(stops, "delivery_id")
         .groupBy("pickup_location_id", "date", "load_no")
         .agg(F.first("dlat").alias("dlat"), F.first("dlon").alias("dlon"),
              F.collect_list(F.struct("delivery_id", "lat", "lon")).alias("stops")))
    tour = x.select("pickup_location_id", "date", F.col("load_no").cast("int"),
                    F.expr(_NEAREST_TOUR).alias("t"))
    return (tour.select("pickup_location_id", "date", "load_no", F.explode("t.out").alias("s"),
                        (F.aggregate("t.out", F.lit(0.0), lambda a, v: a + v["leg_km"])
                         + F.col("t.back")).alias("route_km"))
            .select("pickup_location_id", "date", "s.delivery_id", "load_no", "s.seq",
                    "s.leg_km", "route_km"))


def sequence_routes_greedy(deliveries: DataFrame, locations: DataFrame,
                           capacity: int = VEHICLE_CAPACITY) -> DataFrame:
    """Nearest-neighbour driving order of each load: seq, leg km and route km per stop."""
    return sequenced_loads(deliveries, locations, capacity).select(
        "delivery_id", "load_no", "seq", "leg_km", "route_km")


def route_legs_cost(routes: DataFrame, locations: DataFrame, vehicles: DataFrame,
                    deliveries: DataFrame) -> DataFrame:
    """Legs depot -> stops -> depot from the stored order, with km, demand, cost."""
    coords = location_coordinates(locations)
    r = (routes.withColumn("_ids", F.from_json("store_ids", "array<bigint>"))
         .where(F.try_parse_json("store_ids").isNotNull() & F.col("_ids").isNotNull()))
    path = F.concat(F.array("depot_location_id"), F.col("_ids"), F.array("depot_location_id"))
    pts = (r.select("route_id", F.posexplode(path).alias("pos", "location_id"))
           .join(coords, "location_id", "left"))
    w = Window.partitionBy("route_id").orderBy("pos")
    legs = (pts.withColumn("plat", F.lag("lat").over(w)).withColumn("plon", F.lag("lon").over(w))
            .where(F.col("pos") > 0)
            .groupBy("route_id").agg(F.coalesce(F.sum(haversine_km("plat", "plon", "lat", "lon")),
                                                F.lit(0.0)).alias("km")))
    demand = (unique_deliveries(deliveries).where(F.col("route_id").isNotNull())
              .groupBy("route_id").agg(F.sum("demand_units").cast("long").alias("demand")))
    cost = vehicles.groupBy("vehicle_id").agg(F.first("maintenance_cost_per_km").alias("cpk"))
    x = (r.select("route_id", "vehicle_id", F.size("_ids").alias("stops"))
         .join(legs, "route_id", "left").join(demand, "route_id", "left")
         .join(cost, "vehicle_id", "left"))
    hours = F.col("km") / SPEED_KMH
    return x.select("route_id", F.col("stops").cast("int"), "km", "demand", hours.alias("hours"),
                    (F.col("km") * F.col("cpk") + hours * COST_PER_HOUR).alias("cost"),
                    (F.col("km") / (F.col("stops") + 1)).alias("mean_leg_km"))


def _efficiency() -> F.Column:
    t = F.try_divide(100.0 * F.col("estimated_minutes"),
                     F.when(F.col("actual_minutes") != 0, F.col("actual_minutes")))
    d = F.try_divide(100.0 * F.col("planned_distance_km"),
                     F.when(F.col("actual_distance_km") != 0, F.col("actual_distance_km")))
    return (t + d) / 2.0


def _derived_status() -> F.Column:
    st = F.transform("stop_status", lambda s: F.lower(F.trim(s)))
    return (F.when((F.size(st) > 0) & F.forall(st, lambda s: s == "completed"), "Completed")
            .when(F.exists(st, lambda s: s.isin("skipped", "completed")), "In Progress")
            .otherwise("Planned"))


def route_status_efficiency(routes: DataFrame) -> DataFrame:
    """Status from stop statuses, efficiency and start/finish times per route."""
    x = routes.withColumn("derived_status", _derived_status())
    finished = F.coalesce(
        F.col("end_time"),
        F.when(F.col("derived_status") == "Completed",
               F.col("start_time") + F.make_dt_interval(mins=F.col("actual_minutes"))))
    return x.select("route_id", "derived_status", _efficiency().alias("efficiency"),
                    F.col("start_time").alias("started"), finished.alias("finished"))


def route_stats_by_status(routes: DataFrame) -> DataFrame:
    """Per normalised route status: routes, km, minutes, mean efficiency, stops."""
    return (routes.groupBy(norm_lower("status").alias("status"))
            .agg(F.count("*").alias("routes"), F.sum("planned_distance_km").alias("total_km"),
                 F.sum("estimated_minutes").cast("long").alias("total_minutes"),
                 F.avg(_efficiency()).alias("mean_efficiency"),
                 F.sum(F.coalesce(F.size("stop_status"), F.lit(0))).cast("long").alias("stops")))


ROUTE_STATS_BY_STATUS_SQL = """
SELECT lower(trim(status)) AS status, COUNT(*) AS routes, SUM(planned_distance_km) AS total_km,
  SUM(estimated_minutes)::BIGINT AS total_minutes,
  AVG((CASE WHEN actual_minutes <> 0 THEN 100.0 * estimated_minutes / actual_minutes END
     + CASE WHEN actual_distance_km <> 0 THEN 100.0 * planned_distance_km / actual_distance_km END) / 2) AS mean_efficiency,
  SUM(COALESCE(len(stop_status), 0))::BIGINT AS stops
FROM routes GROUP BY 1
"""


def delivery_window_check(deliveries: DataFrame, locations: DataFrame,
                          capacity: int = VEHICLE_CAPACITY, max_hours: float = 24.0) -> DataFrame:
    """Arrival time of each stop along its load's greedy sequence, checked against its window.

    The vehicle leaves the depot at hour 0 and drives at 50 km/h without
    waiting; a stop is on time when the arrival hour lies between the times
    of day of its window start and end.  A load fits the day when its route,
    return leg included, takes at most ``max_hours``.
    """
    seq = sequenced_loads(deliveries, locations, capacity)
    win = unique_deliveries(deliveries).select("delivery_id", "window_start", "window_end")
    w = (Window.partitionBy("pickup_location_id", "date", "load_no").orderBy("seq")
         .rowsBetween(Window.unboundedPreceding, 0))
    x = (seq.join(win, "delivery_id")
         .withColumn("arrival_hour", F.sum("leg_km").over(w) / SPEED_KMH))
    def clock(c: str) -> F.Column:
        return F.hour(c) + F.minute(c) / 60 + F.second(c) / 3600

    on_time = (F.col("arrival_hour") >= clock("window_start")) & (F.col("arrival_hour") <= clock("window_end"))
    return x.select("delivery_id", "pickup_location_id", "date", "load_no", "seq",
                    "arrival_hour", F.coalesce(on_time, F.lit(False)).alias("on_time"),
                    ((F.col("route_km") / SPEED_KMH) <= max_hours).alias("fits_day"))


def fleet_kpis(routes: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Active routes, total deliveries and mean driven minutes of completed routes."""
    st = norm_lower("status")
    r = routes.agg(F.count_if(st == "in_progress").alias("active_routes"),
                   F.count("*").alias("routes"),
                   F.avg(F.when(st == "completed", F.col("actual_minutes"))).alias("mean_route_minutes"))
    d = unique_deliveries(deliveries).agg(F.count("*").alias("deliveries"))
    spark = routes.sparkSession
    return spark.range(1).select(r.select("active_routes").scalar().alias("active_routes"),
                                 r.select("routes").scalar().alias("routes"),
                                 d.select("deliveries").scalar().alias("total_deliveries"),
                                 r.select("mean_route_minutes").scalar().alias("mean_route_minutes"))


FLEET_KPIS_SQL = """
SELECT COUNT(*) FILTER (WHERE lower(trim(status)) = 'in_progress') AS active_routes, COUNT(*) AS routes,
  (SELECT COUNT(DISTINCT delivery_id) FROM deliveries) AS total_deliveries,
  AVG(CASE WHEN lower(trim(status)) = 'completed' THEN actual_minutes END) AS mean_route_minutes
FROM routes
"""


def route_stops_map(routes: DataFrame, locations: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each route's path depot -> stops -> depot as map points, in visiting order.

    One row per point: position, kind (``depot_start``, ``stop``,
    ``depot_end``), location and coordinates, the leg from the previous
    point and the running distance, the stop's own status, and the
    deliveries of that route dropped at that location (count and units),
    given on the first visit only so that revisits do not count them twice.
    The window runs per route, so its size is bounded by the stops of one
    route; the delivery counts are aggregated per (route, location) before
    the join.
    """
    r = (routes.withColumn("_ids", F.from_json("store_ids", "array<bigint>"))
         .where(F.try_parse_json("store_ids").isNotNull() & F.col("_ids").isNotNull()))
    path = F.concat(F.array("depot_location_id"), F.col("_ids"), F.array("depot_location_id"))
    pts = r.select("route_id", "vehicle_id", "route_date", F.size("_ids").alias("_n"),
                   "stop_status", F.posexplode(path).alias("position", "location_id"))
    kind = (F.when(F.col("position") == 0, "depot_start")
            .when(F.col("position") == F.col("_n") + 1, "depot_end").otherwise("stop"))
    pts = (pts.withColumn("kind", kind)
           .withColumn("stop_status", F.when(F.col("kind") == "stop",
                                             F.try_element_at("stop_status", F.col("position"))))
           .join(location_coordinates(locations), "location_id", "left"))
    w = Window.partitionBy("route_id").orderBy("position")
    leg = F.when(F.col("position") > 0,
                 haversine_km(F.lag("lat").over(w), F.lag("lon").over(w), F.col("lat"), F.col("lon")))
    first_visit = F.min(F.when(F.col("kind") == "stop", F.col("position"))).over(
        Window.partitionBy("route_id", "location_id"))
    pts = (pts.withColumn("leg_km", leg)
           .withColumn("_first", first_visit))
    pts = pts.withColumn("route_km", F.sum(F.coalesce("leg_km", F.lit(0.0))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # Per route, a map location -> (deliveries, units): the join then keys on
    # route_id alone and shares the windows' partitioning.  A map holds the
    # distinct drop locations of one route, never its delivery rows.
    served = (unique_deliveries(deliveries)
              .where(F.col("route_id").isNotNull() & F.col("delivery_location_id").isNotNull())
              .groupBy("route_id", "delivery_location_id")
              .agg(F.count(F.lit(1)).alias("d"), F.sum("demand_units").alias("u"))
              .groupBy("route_id")
              .agg(F.map_from_entries(F.collect_list(F.struct(
                  "delivery_location_id", F.struct("d", "u")))).alias("_served")))
    hit = F.try_element_at("_served", F.col("location_id"))
    first = (F.col("kind") == "stop") & (F.col("position") == F.col("_first"))
    return (pts.join(served, "route_id", "left")
            .select("route_id", "vehicle_id", "route_date", F.col("position").cast("int"), "kind",
                    "location_id", "lat", "lon", "leg_km", "route_km", "stop_status",
                    F.when(first, F.coalesce(hit["d"], F.lit(0))).cast("long").alias("deliveries"),
                    F.when(first, F.coalesce(hit["u"], F.lit(0))).cast("long").alias("demand_units")))


ROUTE_STOPS_MAP_SQL = f"""
WITH r AS (
  SELECT route_id, vehicle_id, route_date, stop_status, depot_location_id,
         TRY_CAST(store_ids AS BIGINT[]) AS ids FROM routes),
pts AS (
  SELECT route_id, vehicle_id, route_date, stop_status, len(ids) AS n,
         generate_subscripts(list_concat([depot_location_id], ids, [depot_location_id]), 1) - 1 AS position,
         unnest(list_concat([depot_location_id], ids, [depot_location_id])) AS location_id
  FROM r WHERE ids IS NOT NULL),
coords AS (
  SELECT location_id, min({{'latitude': latitude, 'longitude': longitude}}) AS c FROM locations
  WHERE location_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  GROUP BY location_id),
served AS (
  SELECT route_id, delivery_location_id AS location_id, COUNT(*) AS d, SUM(demand_units) AS u
  FROM (SELECT DISTINCT ON (delivery_id) * FROM deliveries) WHERE route_id IS NOT NULL GROUP BY 1, 2),
p AS (
  SELECT pts.*, c.c.latitude AS lat, c.c.longitude AS lon,
    CASE WHEN position = 0 THEN 'depot_start' WHEN position = n + 1 THEN 'depot_end' ELSE 'stop' END AS kind
  FROM pts LEFT JOIN coords c USING (location_id)),
q AS (
  SELECT *, CASE WHEN position > 0 THEN
      {_hav_sql('LAG(lat) OVER w', 'LAG(lon) OVER w', 'lat', 'lon')} END AS leg_km,
    MIN(CASE WHEN kind = 'stop' THEN position END) OVER (PARTITION BY route_id, location_id) AS first_visit
  FROM p WINDOW w AS (PARTITION BY route_id ORDER BY position))
SELECT route_id, vehicle_id, route_date, CAST(position AS INT) AS position, kind, location_id, lat, lon,
  leg_km, SUM(COALESCE(leg_km, 0)) OVER (PARTITION BY route_id ORDER BY position
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS route_km,
  CASE WHEN kind = 'stop' THEN stop_status[position] END AS stop_status,
  CASE WHEN kind = 'stop' AND position = first_visit THEN COALESCE(s.d, 0) END AS deliveries,
  CASE WHEN kind = 'stop' AND position = first_visit THEN COALESCE(s.u, 0) END::BIGINT AS demand_units
FROM q LEFT JOIN served s USING (route_id, location_id)
"""
