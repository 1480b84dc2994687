"""When most helpers are needed at once, and how long requests take to fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions import at_midnight
from ..tables import Tables
from .ordered import dealt_anew, running_aggregates, top_n_per_group
from .reports import city_stats
from .scoring import PAIR


def city_peak_demand(db: Tables) -> DataFrame:
    """For each city, the earliest moment when most volunteers are needed there
    at once, how many requests run then, and how many volunteers serve the city.

    A request needs its whole head-count in each of its cities from its start to
    its end, both included.  Starts and ends are added up per moment first and
    then summed over time, so the work grows with their number, not with that of
    overlapping requests."""
    running = db.request.filter("number_of_volunteers >= 1 AND start_date <= end_date")
    located = db.request_location.select("request_id", "city_id").distinct().join(
        running.select(F.col("id").alias("request_id"), "start_date", "end_date", "number_of_volunteers"), "request_id")
    # At one moment, what starts counts before what has ended leaves.
    steps = F.array(*[
        F.struct(F.col(date).alias("moment"), F.lit(order).alias("leaves"), (F.col("number_of_volunteers") * sign).alias("needed"), F.lit(sign).alias("requests"))
        for date, order, sign in (("start_date", 0, 1), ("end_date", 1, -1))
    ])
    moments = located.select("city_id", F.inline(steps)).groupBy("city_id", "moment", "leaves").agg(
        F.sum("needed").alias("needed"), F.sum("requests").alias("requests"))
    at_once = running_aggregates(moments.withColumnsRenamed({"needed": "more", "requests": "begun"}), ["city_id"], [F.asc("moment"), F.asc("leaves")],
                                 {"needed": ("sum", F.col("more")), "requests": ("sum", F.col("begun"))}, inclusive=True)
    peak = at_once.groupBy("city_id").agg(F.min_by(F.struct("needed", "moment", "requests"), F.struct(-F.col("needed"), "moment")).alias("peak"))
    return city_stats(db).join(peak, "city_id").select(
        "city_id", "city_name", F.col("peak.needed").alias("peak_volunteers"), F.col("peak.moment").alias("peak_at"),
        F.col("peak.requests").alias("requests"), "num_volunteers",
    )


def time_to_fill(db: Tables, as_of=None) -> DataFrame:
    """For each priority and number of days, the share of requests still open then.

    A request opens with its first application and is filled when as many
    volunteers as it needs have applied.  Requests that are not filled by their
    deadline or by ``as_of`` (None: today) count as open for as long as they were
    watched, and not at all after that (the Kaplan-Meier estimate).

    Returns a row per ``priority_value`` and ``day`` on which some were filled:
    ``at_risk``, the requests open for that long; ``filled``; and ``still_open``."""
    watched = db.request.filter("number_of_volunteers >= 1 AND register_by_date IS NOT NULL").select(
        F.col("id").alias("request_id"), "priority_value", "number_of_volunteers",
        F.least("register_by_date", at_midnight(as_of)).alias("until"))
    apps = db.raw("volunteer_application").filter("modified IS NOT NULL")
    opened = apps.groupBy("request_id").agg(F.min("modified").alias("opened"))
    requests = watched.join(opened, "request_id").filter("opened <= until")
    joined = apps.filter("is_valid AND volunteer_id IS NOT NULL").groupBy(*PAIR).agg(F.min("modified").alias("moment"))
    in_time = joined.join(dealt_anew(requests, "request_id"), "request_id").filter("moment <= until")
    last = top_n_per_group(in_time, ["request_id"], [F.asc("moment"), F.asc("volunteer_id")], F.col("number_of_volunteers"),
                           spread=["volunteer_id"], rank_name="place").filter("place = number_of_volunteers")
    lasted = requests.join(last.select("request_id", F.col("moment").alias("filled_at")), "request_id", "left").select(
        "priority_value", F.expr("timestampdiff(DAY, opened, coalesce(filled_at, until))").cast("int").alias("day"),
        F.col("filled_at").isNotNull().alias("is_filled"))
    # A few hundred days for each priority, however many requests.
    days = lasted.groupBy("priority_value", "day").agg(F.count(F.lit(1)).alias("ended"), F.count_if("is_filled").alias("filled"))
    longer = Window.partitionBy("priority_value").orderBy(F.desc("day"))
    so_far = Window.partitionBy("priority_value").orderBy("day")
    return (
        days.withColumn("at_risk", F.sum("ended").over(longer)).filter("filled > 0")
        .withColumn("still_open", F.product(1 - F.col("filled") / F.col("at_risk")).over(so_far))
        .select("priority_value", "day", "at_risk", "filled", "still_open")
    )


# The same results stated in SQL (DuckDB) over the raw tables, with as_of = 2025-06-01.

CITY_PEAK_DEMAND_SQL = """
WITH runs AS (
  SELECT DISTINCT l.city_id, r.id, r.start_date, r.end_date, r.number_of_volunteers AS n
  FROM request r JOIN request_location l ON l.request_id = r.id
  WHERE r.number_of_volunteers >= 1 AND r.start_date <= r.end_date),
moments AS (
  SELECT a.city_id, a.start_date, sum(b.n) AS needed, count(*) AS requests
  FROM (SELECT DISTINCT city_id, start_date FROM runs) a
  JOIN runs b ON b.city_id = a.city_id AND a.start_date BETWEEN b.start_date AND b.end_date
  GROUP BY a.city_id, a.start_date)
SELECT c.id, c.name, m.needed, m.start_date, m.requests,
       (SELECT count(DISTINCT volunteer_id) FROM volunteer_range v WHERE v.city_id = c.id)
FROM city c JOIN moments m ON m.city_id = c.id
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY m.needed DESC, m.start_date) = 1
"""

TIME_TO_FILL_SQL = """
WITH watched AS (
  SELECT r.id, r.priority_value, r.number_of_volunteers AS n, least(r.register_by_date, TIMESTAMP '2025-06-01') AS until,
         (SELECT min(modified) FROM volunteer_application a WHERE a.request_id = r.id) AS opened
  FROM request r WHERE r.number_of_volunteers >= 1 AND r.register_by_date IS NOT NULL),
joins AS (
  SELECT request_id, min(modified) AS moment FROM volunteer_application
  WHERE is_valid AND volunteer_id IS NOT NULL GROUP BY request_id, volunteer_id HAVING min(modified) IS NOT NULL),
placed AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY moment) AS place FROM joins),
lasted AS (
  SELECT w.priority_value, date_sub('day', w.opened, coalesce(p.moment, w.until)) AS day, p.moment IS NOT NULL AS filled
  FROM watched w LEFT JOIN placed p ON p.request_id = w.id AND p.place = w.n AND p.moment <= w.until
  WHERE w.opened <= w.until),
counts AS (
  SELECT a.priority_value, a.day, count(*) AS at_risk, count(*) FILTER (b.filled AND b.day = a.day) AS filled
  FROM (SELECT DISTINCT priority_value, day FROM lasted WHERE filled) a
  JOIN lasted b ON b.priority_value IS NOT DISTINCT FROM a.priority_value AND b.day >= a.day GROUP BY ALL)
SELECT priority_value, day, at_risk, filled,
       product(1 - filled / at_risk) OVER (PARTITION BY priority_value ORDER BY day) FROM counts
"""
