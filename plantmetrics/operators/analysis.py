"""Analyses beyond the standing reports: slicer cube, before and after, control limits, changeovers, forecasts, repairs.

Facts are aggregated before anything is ordered or joined, and event histories are cut into slices of time, so
one busy machine or shift is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantmetrics.functions.exact import (
    RATIO,
    mean4,
    mean4_of,
    micros_to_seconds,
    minutes2,
    ratio4,
    rounded_units,
    units4,
    unscaled_to_decimal,
    wide,
)
from plantmetrics.operators import reports as R
from plantmetrics.operators.intervals import covered_micros

TOTAL = "decimal(18,2)"


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def dashboard_cube(oee: DataFrame, downtime: DataFrame, scrap: DataFrame, machines: DataFrame) -> DataFrame:
    """Averages, unplanned minutes and scrap for every setting of the plant, month and machine slicers.

    A slicer left open is null.  The facts are first reduced to one row per machine and month, so only those rows
    are repeated for the eight combinations.
    """
    keys = ["machine_code", (F.col("date_key") / 100).cast("int").alias("_month")]
    minutes = F.sum(F.when(~F.col("is_planned"), F.col("downtime_duration_min")))
    parts = (R.mean_parts(oee, keys, list(R.FACTORS))
             .unionByName(downtime.groupBy(*keys).agg(minutes.alias("_minutes")), allowMissingColumns=True)
             .unionByName(scrap.groupBy(*keys).agg(F.sum("scrap_pieces").alias("_pieces")), allowMissingColumns=True))
    tagged = parts.join(machines.select("machine_code", "plant_name"), "machine_code")
    cube = tagged.cube("plant_name", "_month", "machine_code").agg(
        *(R.parts_mean(n).alias(n) for n in R.FACTORS), _total("row_count").alias("oee_rows"),
        _total("_minutes").cast(TOTAL).alias("unplanned_minutes"), _total("_pieces").alias("scrap_pieces"))
    return cube.select("plant_name", (F.col("_month") / 100).cast("int").alias("year"), (F.col("_month") % 100).alias("month"),
                       "machine_code", *R.FACTORS, "oee_rows", "unplanned_minutes", "scrap_pieces")


def initiative_effect(oee: DataFrame, start: dt.date) -> DataFrame:
    """Per machine with OEE rows on both sides of ``start``: the two averages, their change, and Welch's t value.

    The t value is null when a side has one row or neither side varies.  Sums and sums of squares are whole
    numbers, so the variances carry no cancellation error.
    """
    after = F.col("date_key") >= int(start.strftime("%Y%m%d"))
    u = units4("oee_pct")
    aggs = []
    for name, side in (("before", ~after), ("after", after)):
        aggs += [F.count_if(side).alias(f"rows_{name}"), F.sum(F.when(side, u)).alias(f"_sum_{name}"),
                 F.sum(F.when(side, u * u)).alias(f"_squares_{name}")]
    both = oee.groupBy("machine_code").agg(*aggs).where((F.col("rows_before") > 0) & (F.col("rows_after") > 0))

    def mean(name: str) -> Column:
        return F.col(f"_sum_{name}").cast("double") / F.col(f"rows_{name}")

    def error(name: str) -> Column:
        """Sample variance over the number of rows."""
        n, total = wide(f"rows_{name}"), wide(f"_sum_{name}")
        return (n * wide(f"_squares_{name}") - total * total).cast("double") / (
            F.col(f"rows_{name}").cast("double") ** 2 * (F.col(f"rows_{name}") - 1))

    enough = (F.col("rows_before") > 1) & (F.col("rows_after") > 1)
    rows = both.withColumn("_error", F.when(enough, error("before") + error("after"))).withColumns(
        {f"avg_{n}": mean4_of(F.col(f"_sum_{n}"), F.col(f"rows_{n}")) for n in ("before", "after")})
    return rows.select(
        "machine_code", "rows_before", "rows_after", "avg_before", "avg_after",
        (F.col("avg_after") - F.col("avg_before")).cast(RATIO).alias("change"),
        F.when(F.col("_error") > 0, (mean("after") - mean("before")) / F.sqrt("_error")).alias("t_value"))


def scrap_control_chart(oee: DataFrame) -> DataFrame:
    """Daily scrap rate per machine and product against the limits of its usual day-to-day variation.

    Limits are the mean rate and 2.66 times the mean step between neighbouring days (an individuals chart).
    """
    daily = oee.groupBy("machine_code", "product_code", "date_key").agg(
        F.sum(F.col("good_pieces").cast("long") + F.col("scrap_pieces")).alias("counted_pieces"),
        F.sum(F.col("scrap_pieces").cast("long")).alias("scrap_pieces")).where("counted_pieces > 0")
    rates = daily.withColumn("scrap_rate", F.col("scrap_pieces") / F.col("counted_pieces"))
    # One row per day: a series is bounded by the days of the calendar.
    series = Window.partitionBy("machine_code", "product_code")
    steps = rates.withColumn("_step", F.abs(F.col("scrap_rate") - F.lag("scrap_rate").over(series.orderBy("date_key"))))
    limits = steps.withColumns({"center_rate": F.avg("scrap_rate").over(series), "_reach": 2.66 * F.avg("_step").over(series)})
    known = F.col("_reach").isNotNull()
    limits = limits.withColumns({
        "lower_limit": F.when(known, F.greatest(F.lit(0.0), F.col("center_rate") - F.col("_reach"))),
        "upper_limit": F.when(known, F.least(F.lit(1.0), F.col("center_rate") + F.col("_reach")))})
    outside = (F.col("scrap_rate") < F.col("lower_limit") - 1e-9) | (F.col("scrap_rate") > F.col("upper_limit") + 1e-9)
    return limits.select("machine_code", "product_code", "date_key", "counted_pieces", "scrap_pieces", "scrap_rate",
                         "center_rate", "lower_limit", "upper_limit", F.coalesce(outside, F.lit(False)).alias("out_of_control"))


def with_last(rows: DataFrame, group: str, at: str, order: list[str], value: str, into: str) -> DataFrame:
    """Add ``into``: the last non-null ``value`` among earlier rows of the group, by time ``at`` and then ``order``.

    Each day of a group is ordered alone; one carried row per day brings in what earlier days end with.
    """
    daily = rows.withColumn("_day", F.floor(F.unix_seconds(at) / 86_400))
    within = Window.partitionBy(group, "_day").orderBy(at, *order).rowsBetween(Window.unboundedPreceding, -1)
    key = F.when(F.col(value).isNotNull(), F.struct(at, *order))
    ends = daily.groupBy(group, "_day").agg(F.max_by(value, key).alias("_end"))
    earlier = Window.partitionBy(group).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(group, "_day", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    out = daily.withColumn("_last", F.last(value, ignorenulls=True).over(within)).join(carried, [group, "_day"])
    return out.withColumn(into, F.coalesce("_last", "_carried")).drop("_day", "_last", "_carried")


def changeover_matrix(runs: DataFrame, setups: DataFrame) -> DataFrame:
    """Set-up stops and minutes per change from one product to the next.

    ``runs`` has machine_code, start_time, production_log_id and product_code; ``setups`` has machine_code, start_time
    and downtime_duration_min.  A set-up stop belongs to the last run that started on its machine by then; those
    before a machine's first run are left out.
    """
    ordered = with_last(runs, "machine_code", "start_time", ["production_log_id"], "product_code", "from_product")
    change = F.struct("from_product", F.col("product_code").alias("to_product"))
    events = ordered.select("machine_code", "start_time", "production_log_id", change.alias("change")).unionByName(
        # After every run of the same instant.
        setups.select("machine_code", "start_time", F.lit((1 << 63) - 1).alias("production_log_id"),
                      F.col("downtime_duration_min").alias("minutes")), allowMissingColumns=True)
    placed = with_last(events, "machine_code", "start_time", ["production_log_id"], "change", "before")
    is_run = F.col("change").isNotNull()
    rows = placed.select(F.coalesce("change", "before").alias("change"), is_run.alias("is_run"), "minutes").where("change is not null")
    per = rows.groupBy("change.from_product", "change.to_product").agg(
        F.count_if("is_run").alias("run_count"), F.count_if(~F.col("is_run")).alias("setup_stops"),
        _total("minutes").cast(TOTAL).alias("setup_minutes"))
    cents = rounded_units(wide(F.col("setup_minutes") * 100), F.col("run_count"), 0)
    return per.withColumn("minutes_per_run", unscaled_to_decimal(cents, 2, TOTAL))


def downtime_forecast(budget: DataFrame, start: dt.date, prior_shifts: int = 10) -> DataFrame:
    """Expected and actual unplanned minutes of each shift from ``start`` on, learned from the shifts before.

    The forecast is the machine's mean, drawn towards the plant's mean as if the machine had ``prior_shifts`` more
    shifts of that kind, which steadies machines with a short history.  Without any history it is 0.
    """
    learning = F.col("date_key") < int(start.strftime("%Y%m%d"))
    per_machine = budget.groupBy("machine_code").agg(
        F.count_if(learning).alias("n"), F.coalesce(F.sum(F.when(learning, F.col("unplanned_us"))), F.lit(0)).alias("us"))
    # One row per machine.
    plant = Window.partitionBy()
    shifts = F.sum("n").over(plant)
    mean = F.when(shifts > 0, F.sum("us").over(plant) / shifts).otherwise(0.0)
    expected = per_machine.select("machine_code", ((F.col("us") + prior_shifts * mean) / (F.col("n") + prior_shifts) / 6e7).alias("predicted_min"))
    return budget.where(~learning).join(expected, "machine_code").select(
        "shift_log_id", "predicted_min", minutes2("unplanned_us", TOTAL).alias("actual_min"))


def overlap_free_availability(budget: DataFrame, shifts: DataFrame, stops: DataFrame) -> DataFrame:
    """Availability with overlapping stops counted once and cut to the shift, beside the reported figure.

    Time under both a planned and an unplanned stop counts as planned.
    """
    bounds = shifts.select("shift_log_id", "shift_start_time", "shift_end_time")
    cut = stops.join(bounds, "shift_log_id").select(
        "shift_log_id", "is_planned", F.greatest("start_time", "shift_start_time").alias("start"),
        F.least("end_time", "shift_end_time").alias("end")).where(F.col("end") > F.col("start"))
    covered = covered_micros(cut, "shift_log_id", "start", "end", "is_planned")
    rows = budget.join(covered, "shift_log_id", "left").withColumns({
        "planned": F.coalesce("marked_us", F.lit(0)), "any": F.coalesce("covered_us", F.lit(0))})
    free = ratio4(F.col("length_us") - F.col("any"), F.col("length_us") - F.col("planned"))
    out = rows.withColumns({"covered_availability": free, "reported_availability": ratio4(F.col("o_us"), F.col("t_us"))})
    return out.select(
        "shift_log_id", micros_to_seconds("planned").alias("planned_covered_sec"),
        micros_to_seconds(F.col("any") - F.col("planned")).alias("unplanned_covered_sec"),
        "covered_availability", "reported_availability",
        (F.col("covered_availability") - F.col("reported_availability")).cast(RATIO).alias("difference"))


def unknown_codes(rows: DataFrame, column: str, shifts: DataFrame, master: DataFrame, reference: str) -> DataFrame:
    """Codes in ``column`` that ``master`` (one column, ``code``) lacks, with the master code probably meant.

    A suggestion equals the code but for case and outer blanks, and is given only when a single master code does.
    """
    known = master.where("code is not null").distinct()
    unknown = rows.select(F.col(column).alias("code"), "shift_log_id").where("code is not null").join(known, "code", "left_anti")
    per_shift = unknown.groupBy("code", "shift_log_id").agg(F.count(F.lit(1)).alias("n")).join(shifts.select("shift_log_id"), "shift_log_id", "left_semi")
    found = per_shift.groupBy("code").agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("shift_count"))
    plain = F.lower(F.trim("code")).alias("plain")
    meant = known.groupBy(plain).agg(F.min("code").alias("suggested_code"), F.count(F.lit(1)).alias("n")).where("n = 1").drop("n")
    return found.withColumn("plain", plain).join(meant, "plain", "left").select(
        F.lit(reference).alias("reference"), "code", "row_count", "shift_count", "suggested_code")


def restatement(first: DataFrame, final: DataFrame) -> DataFrame:
    """Per month: average OEE as first published and as it stands, and how many shift and product rows changed."""
    then = first.select("shift_log_id", "product_code", F.col("oee_pct").alias("first_oee"))
    rows = R.with_year_month(final.select("date_key", "shift_log_id", "product_code", "oee_pct").join(then, ["shift_log_id", "product_code"], "left"))
    per = rows.groupBy("year", "month").agg(
        F.count("first_oee").alias("first_rows"), F.count(F.lit(1)).alias("final_rows"),
        mean4("first_oee").alias("first_avg_oee"), mean4("oee_pct").alias("final_avg_oee"),
        F.count_if(F.col("first_oee") != F.col("oee_pct")).alias("changed_rows"))
    return per.select("year", "month", "first_rows", "final_rows", "first_avg_oee", "final_avg_oee",
                      (F.col("final_avg_oee") - F.col("first_avg_oee")).cast(RATIO).alias("restatement"), "changed_rows")


def stop_chains(stops: DataFrame, within: dt.timedelta) -> DataFrame:
    """How often a stop reason is followed by another on the same machine, against what follows any stop.

    ``stops`` has ``machine_code``, ``reason_code``, ``start_time`` and ``end_time``.  A stop is followed by a reason
    when a stop with it starts at or after its end and at most ``within`` later; however many do, it counts once.

    Time is cut into slices as long as ``within``, so the starts in question lie in the slice of a stop's end or in the
    next one.  Of the former only the latest start of each reason matters, of the latter the earliest.  A stop thus
    meets one row per reason, not every stop near it.
    """
    length = within // dt.timedelta(microseconds=1)
    events = stops.select("machine_code", "reason_code", F.unix_micros("start_time").alias("start_us"), F.unix_micros("end_time").alias("end_us"))
    begun = F.floor(F.col("start_us") / length)
    seen_from = F.explode(F.array(F.struct(begun.alias("slice"), F.col("start_us").alias("same")),
                                  F.struct((begun - 1).alias("slice"), F.lit(None).cast("long").alias("same"))))
    starts = events.select("machine_code", F.col("reason_code").alias("next_reason"), "start_us", seen_from.alias("seen")).groupBy(
        "machine_code", "next_reason", "seen.slice").agg(
        F.max("seen.same").alias("latest_here"), F.min(F.when(F.col("seen.same").isNull(), F.col("start_us"))).alias("earliest_after"))
    ended = events.select("machine_code", F.col("reason_code").alias("first_reason"), "end_us", F.floor(F.col("end_us") / length).alias("slice"))
    followed = (F.col("latest_here") >= F.col("end_us")) | (F.col("earliest_after") <= F.col("end_us") + length)
    pairs = ended.join(starts, ["machine_code", "slice"]).where(followed).groupBy("first_reason", "next_reason").agg(
        F.count(F.lit(1)).alias("followed_stops"))

    # From here on there is at most one row per pair of reasons.
    counts = events.groupBy(F.col("reason_code").alias("first_reason")).agg(F.count(F.lit(1)).alias("first_stops")).withColumn(
        "all_stops", F.sum("first_stops").over(Window.partitionBy()))
    n, first, every = F.col("followed_stops"), F.col("first_stops"), F.col("all_stops")
    usual = F.col("usually_followed")
    return pairs.withColumn("usually_followed", F.sum("followed_stops").over(Window.partitionBy("next_reason"))).join(counts, "first_reason").select(
        "first_reason", "next_reason", "first_stops", "followed_stops", ratio4(n, first).alias("follow_share"), ratio4(usual, every).alias("usual_share"),
        unscaled_to_decimal(rounded_units(wide(n) * wide(every), wide(first) * wide(usual), 4), 4, "decimal(18,4)").alias("lift"))
