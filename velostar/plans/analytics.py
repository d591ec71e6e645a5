"""Analytics over the trips, the weather and the mart.

Each query is one or two aggregations with map-side partial aggregation;
where a query needs a dimension it aggregates the fact first and joins the
few resulting rows, so no trip row is shuffled to meet a dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostar.config import DEFAULT_CONFIG, UNKNOWN_TEXT, MartConfig
from velostar.functions.calendar import date_key, day_of_week_iso, fiscal_quarter, fiscal_year
from velostar.functions.geo import haversine_km
from velostar.functions.labels import corrected_user_type_form, weather_condition
from velostar.functions.timezones import to_local
from velostar.operators.lookups import bounded_broadcast
from velostar.operators.quality import eligible_trips, first_copies, require_key, unflagged_rows, valid_rows
from velostar.operators.rollups import WEATHER_MEANS, condition_means, trips_by_day, weather_by_day

def trip_km():
    """Great-circle distance between the trip's start and end coordinates."""
    return haversine_km("start_lat", "start_lng", "end_lat", "end_lng")


def trip_distance(trips: DataFrame) -> DataFrame:
    """Great-circle distance of every delivered trip row."""
    return trips.select("file_name", "row_num", "dup_rank", "start_station_id", "end_station_id", trip_km().alias("distance_km"))


def daily_trip_rollup(trips: DataFrame) -> DataFrame:
    """Per trip day, count, mean duration and mean and total distance of eligible trips."""
    rows = eligible_trips(trips).select("trip_date", "tripduration_seconds", trip_km().alias("distance_km"))
    return trips_by_day(rows, duration="tripduration_seconds").select(
        "trip_date", "date_key", "trip_count", "avg_duration_sec", "avg_distance_km", "total_distance_km"
    )


def _labelled_weather(weather: DataFrame, cfg: MartConfig) -> DataFrame:
    return weather.select(
        "*",
        weather_condition(cfg.condition_rules, cfg.default_condition).alias("weather_condition"),
        F.col("load_ts").alias("src_load_ts_utc"),
        to_local("load_ts", cfg.zone).alias("src_load_ts_nz"),
    )


def daily_weather_rollup(weather: DataFrame, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day and upper-cased condition of valid first-copy weather rows."""
    rows = _labelled_weather(valid_rows(first_copies(weather)), cfg)
    return weather_by_day(rows).select(
        "weather_date", "date_key", "weather_condition", "city_id", "weather_id", "row_count",
        *[out for _, out in WEATHER_MEANS], "src_load_ts_utc", "src_load_ts_nz",
    )


def condition_means_of(weather: DataFrame, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day and title-case condition, weather means over all first-copy rows."""
    rows = first_copies(weather).select(
        "weather_date", weather_condition(cfg.condition_rules, cfg.default_condition).alias("weather_condition"),
        *[src for src, _ in WEATHER_MEANS],
    )
    return condition_means(rows)


def weather_condition_labels(weather: DataFrame, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every distinct (main, description) pair with its condition and row count."""
    pairs = weather.groupBy("weather_main", "weather_desc").agg(F.count(F.lit(1)).alias("row_count"))
    return pairs.select(
        "weather_main", "weather_desc",
        weather_condition(cfg.condition_rules, cfg.default_condition).alias("weather_condition"), "row_count",
    )


def trip_calendar_attributes(trips: DataFrame, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Calendar and fiscal attributes of every distinct trip date."""
    days = trips.select("trip_date").where(F.col("trip_date").isNotNull()).distinct()
    d = F.col("trip_date")
    return days.select(
        "trip_date",
        date_key(d).alias("date_key"),
        day_of_week_iso(d).alias("day_of_week_iso"),
        day_of_week_iso(d).isin(6, 7).alias("is_weekend"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        fiscal_year(d, cfg.fiscal_start_month).alias("fiscal_year"),
        fiscal_quarter(d, cfg.fiscal_start_month).alias("fiscal_quarter"),
        d.between(F.lit(cfg.calendar_start), F.lit(cfg.calendar_end)).alias("in_calendar"),
    )


def local_load_times(trips: DataFrame, weather: DataFrame, zone: str = DEFAULT_CONFIG.zone) -> DataFrame:
    """Every distinct load time of each source with its local wall time."""

    def of(df: DataFrame, source: str) -> DataFrame:
        times = df.select(F.col("load_ts").alias("load_ts_utc")).where(F.col("load_ts_utc").isNotNull()).distinct()
        return times.select(F.lit(source).alias("source"), "load_ts_utc", to_local("load_ts_utc", zone).alias("load_ts_nz"))

    return of(trips, "bike_trips").unionByName(of(weather, "city_weather"))


def station_daily_activity(trips: DataFrame) -> DataFrame:
    """Per station and day: departures, arrivals and round trips of eligible trips.

    Both endpoints come from one scan; a round trip counts once as a
    departure, once as an arrival and once as a round trip.
    """
    rows = eligible_trips(trips).where(F.col("trip_date").isNotNull())
    is_round = (F.col("start_station_id") == F.col("end_station_id")).cast("int")
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.lit(1).alias("dep"), F.lit(0).alias("arr"),
                 F.coalesce(is_round, F.lit(0)).alias("rnd")),
        F.struct(F.col("end_station_id").alias("station_id"), F.lit(0).alias("dep"), F.lit(1).alias("arr"),
                 F.lit(0).alias("rnd")),
    )
    stacked = rows.select(F.col("trip_date").alias("activity_date"), F.inline(ends)).where(F.col("station_id").isNotNull())
    return stacked.groupBy("station_id", "activity_date").agg(
        F.sum("dep").cast("bigint").alias("departures"),
        F.sum("arr").cast("bigint").alias("arrivals"),
        F.sum("rnd").cast("bigint").alias("round_trips"),
    )


def top_start_stations(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with most departures, ranked 1..k, ties to the smaller id."""
    per_station = (
        eligible_trips(trips)
        .where(F.col("start_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("station_id"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    top = per_station.orderBy(F.col("departures").desc(), F.col("station_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("departures").desc(), F.col("station_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "station_id", "departures")


def station_pair_flows(trips: DataFrame) -> DataFrame:
    """Trips, mean duration and mean distance per ordered station pair."""
    rows = eligible_trips(trips).where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    return rows.groupBy("start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("tripduration_seconds").alias("avg_duration_sec"),
        F.avg(trip_km()).alias("avg_distance_km"),
    )


def weekly_hour_profile(trips: DataFrame) -> DataFrame:
    """Trips and mean duration by ISO weekday and start hour, wall clock as delivered."""
    rows = eligible_trips(trips).where(F.col("start_time").isNotNull())
    return rows.groupBy(
        day_of_week_iso("start_time").alias("day_of_week_iso"), F.hour("start_time").cast("int").alias("start_hour")
    ).agg(F.count(F.lit(1)).alias("trips"), F.avg("tripduration_seconds").alias("avg_duration_sec"))


def daily_distinct_bikes(trips: DataFrame) -> DataFrame:
    """Per trip day, the exact number of distinct bikes and of trips.

    Two grouping levels (day and bike, then day) give the exact count with
    partial aggregation at both levels.
    """
    per_bike = eligible_trips(trips).where(F.col("trip_date").isNotNull()).groupBy("trip_date", "bike_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_bike.groupBy("trip_date").agg(
        F.count("bike_id").alias("distinct_bikes"), F.sum("n").cast("bigint").alias("trips")
    )


def daily_distinct_bikes_approx(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per trip day, a HyperLogLog++ estimate of distinct bikes (relative std. error ``rsd``).

    The sketch is a fixed-size aggregation buffer and the hash is seeded, so
    the estimate is the same on every run.
    """
    rows = eligible_trips(trips).where(F.col("trip_date").isNotNull())
    return rows.groupBy("trip_date").agg(F.approx_count_distinct("bike_id", rsd).alias("approx_distinct_bikes"))


def daily_duration_quantiles_approx(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per trip day: exact trip count and approximate 50th, 90th and 99th percentile durations.

    ``percentile_approx`` keeps a bounded summary per day whose rank error is
    at most ``trips / accuracy``, and returns values that occur in the data.
    """
    rows = eligible_trips(trips).where(F.col("trip_date").isNotNull() & F.col("tripduration_seconds").isNotNull())
    q = F.percentile_approx("tripduration_seconds", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("trip_date").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")).select(
        "trip_date", "trips",
        F.col("_q")[0].cast("bigint").alias("p50_duration_sec"),
        F.col("_q")[1].cast("bigint").alias("p90_duration_sec"),
        F.col("_q")[2].cast("bigint").alias("p99_duration_sec"),
    )


def city_daily_weather(weather: DataFrame) -> DataFrame:
    """Per city and day, valid observations counted once across their language rows.

    An observation is a (city, observation time); its rows share the measures,
    so the observation takes their common non-NULL value.
    """
    rows = valid_rows(first_copies(weather)).where(F.col("city_id").isNotNull() & F.col("weather_date").isNotNull())
    obs = rows.groupBy("city_id", "weather_date", "time_num").agg(
        F.max("temp_k").alias("temp_k"),
        F.min("temp_min_k").alias("temp_min_k"),
        F.max("temp_max_k").alias("temp_max_k"),
        F.max("humidity_pct").alias("humidity_pct"),
        F.max("wind_speed").alias("wind_speed"),
    )
    return obs.groupBy("city_id", "weather_date").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("temp_k").alias("avg_temp_k"),
        F.min("temp_min_k").alias("min_temp_k"),
        F.max("temp_max_k").alias("max_temp_k"),
        F.avg("humidity_pct").alias("avg_humidity_pct"),
        F.avg("wind_speed").alias("avg_wind_speed"),
    )


def monthly_user_type_mix(trips: DataFrame, calendar: DataFrame, max_rows: int) -> DataFrame:
    """Monthly eligible trips per rider type in the corrected dimension's form, with monthly shares.

    Trips are reduced to (day, rider type) counts before they meet the calendar.
    """
    rider = F.coalesce(corrected_user_type_form("user_type"), F.lit(UNKNOWN_TEXT)).alias("user_type")
    per_day = eligible_trips(trips).groupBy(date_key("trip_date").alias("date_key"), rider).agg(F.count(F.lit(1)).alias("n"))
    cal = bounded_broadcast(calendar.select("date_key", "year_num", "month_num"), max_rows)
    monthly = (
        per_day.join(cal, "date_key", "inner")
        .groupBy("year_num", "month_num", "user_type").agg(F.sum("n").cast("bigint").alias("trips"))
    )
    month_total = F.sum("trips").over(Window.partitionBy("year_num", "month_num"))
    return monthly.select("year_num", "month_num", "user_type", "trips", (F.col("trips") / month_total).alias("share"))


def fiscal_quarter_trips(staged_trips: DataFrame, calendar: DataFrame, max_rows: int) -> DataFrame:
    """Eligible trips, total distance and mean duration per fiscal quarter of the calendar."""
    per_day = unflagged_rows(valid_rows(staged_trips)).groupBy(date_key("trip_date").alias("date_key")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("distance_km").alias("dist"),
        F.sum("tripduration_sec").alias("dur"),
        F.count("tripduration_sec").alias("n_dur"),
    )
    cal = bounded_broadcast(calendar.select("date_key", "fiscal_year", "fiscal_quarter"), max_rows)
    per_quarter = per_day.join(cal, "date_key", "inner").groupBy("fiscal_year", "fiscal_quarter").agg(
        F.sum("n").cast("bigint").alias("trips"),
        F.sum("dist").alias("total_distance_km"),
        F.sum("dur").alias("_dur"),
        F.sum("n_dur").alias("_n_dur"),
    )
    return per_quarter.select(
        "fiscal_year", "fiscal_quarter", "trips", "total_distance_km",
        F.when(F.col("_n_dur") > 0, F.col("_dur") / F.col("_n_dur")).alias("avg_duration_sec"),
    )


def trips_by_weather_condition(daily_corrected: DataFrame) -> DataFrame:
    """Days, trips and mean trips per day by each trip day's dominant condition."""
    return daily_corrected.groupBy("weather_condition").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("trip_count").cast("bigint").alias("trips"),
        (F.sum("trip_count") / F.count(F.lit(1))).alias("avg_trips_per_day"),
        F.avg("avg_temp_k").alias("avg_temp_k"),
    )


def temperature_demand_fit(daily_corrected: DataFrame) -> DataFrame:
    """Least-squares fit of daily trip count on daily mean temperature.

    Slope, intercept and R^2 are NULL when fewer than two days are usable or
    the temperature is constant.
    """
    rows = daily_corrected.where(F.col("trip_date").isNotNull() & F.col("avg_temp_k").isNotNull())
    y = F.col("trip_count").cast("double")
    x = F.col("avg_temp_k")
    return rows.agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope(y, x).alias("slope_trips_per_kelvin"),
        F.regr_intercept(y, x).alias("intercept_trips"),
        F.regr_r2(y, x).alias("r_squared"),
    )


def bike_daily_usage(trips: DataFrame) -> DataFrame:
    """Per bike and trip day: trips, ride seconds, distance and distinct start stations.

    Eligible trips with a bike and a day. Distinct start stations come from a
    first grouping by bike, day and station, so both levels aggregate
    partially and no per-group set is kept.
    """
    rows = eligible_trips(trips).where(F.col("bike_id").isNotNull() & F.col("trip_date").isNotNull())
    per_station = rows.groupBy("bike_id", "trip_date", "start_station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("tripduration_seconds").alias("secs"),
        F.sum(trip_km()).alias("km"),
    )
    return per_station.groupBy("bike_id", "trip_date").agg(
        F.sum("n").cast("bigint").alias("trips"),
        F.sum("secs").cast("bigint").alias("ride_seconds"),
        F.sum("km").alias("total_distance_km"),
        F.count("start_station_id").alias("distinct_start_stations"),
    )


def station_net_flow(trips: DataFrame) -> DataFrame:
    """Per station and day: arrivals minus departures and its running total per station.

    A station that keeps losing bikes needs them brought back; the running
    total is the window over that station's days, computed on one row per
    station and day, never on trip rows.
    """
    activity = station_daily_activity(trips)
    net = activity.select(
        "station_id", "activity_date", "departures", "arrivals",
        (F.col("arrivals") - F.col("departures")).alias("net_flow"),
    )
    running = Window.partitionBy("station_id").orderBy("activity_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return net.withColumn("cumulative_net_flow", F.sum("net_flow").over(running).cast("bigint"))


def hourly_station_occupancy(trips: DataFrame) -> DataFrame:
    """Per station and clock hour: departures, arrivals, their difference and its total since midnight.

    A departure counts in the hour of its start time and an arrival in the
    hour of its stop time. A side without a station or time is left out. The
    running total is taken over a station's hours of one day.
    """
    def side(station: str, time: str, departures: int) -> Column:
        hour = F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(time))
        return F.struct(
            F.col(station).alias("station_id"), hour.alias("hour_start"),
            F.lit(departures).alias("dep"), F.lit(1 - departures).alias("arr"),
        )

    sides = F.array(side("start_station_id", "start_time", 1), side("end_station_id", "stop_time", 0))
    hours = require_key(eligible_trips(trips).select(F.inline(sides)), ["station_id", "hour_start"]).groupBy("station_id", "hour_start").agg(
        F.sum("dep").alias("departures"), F.sum("arr").alias("arrivals")
    )
    changes = hours.withColumn("bikes_change", F.col("arrivals") - F.col("departures"))
    today = Window.partitionBy("station_id", F.to_date("hour_start")).orderBy("hour_start")
    return changes.withColumn("change_since_midnight", F.sum("bikes_change").over(today))


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Bikes found at another station than where their last ride ended: moved by truck or workshop.

    Flagged duplicates stay, so that no ride is missing from a bike's path,
    and equal rides count once. They are merged before the window, which then
    sorts the rides that one bike can make. A ride without a station stays in
    the path, so nothing is inferred across it.
    """
    ride = ["bike_id", "start_time", "stop_time", "start_station_id", "end_station_id"]
    rides = require_key(valid_rows(first_copies(trips)), ride[:3]).select(*ride).distinct()
    path = Window.partitionBy("bike_id").orderBy(*ride[1:])
    moves = rides.select(
        "bike_id", F.col("end_station_id").alias("from_station_id"), F.lead("start_station_id").over(path).alias("to_station_id"),
        F.col("stop_time").alias("left_at"), F.lead("start_time").over(path).alias("found_at"),
    )
    return moves.where("from_station_id != to_station_id and found_at >= left_at")


def trip_days_without_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Per month: trip days, those with no valid weather observation, and their trips.

    A trip day with no valid first-copy weather row keeps NULL weather
    columns in the daily staging and joins no weather key in the daily
    fact. Counting such days per month shows when a weather load missed
    days. Both sides are reduced to one row per day before they are joined,
    so the join sees days, never trip or weather rows.
    """
    days = (
        eligible_trips(trips)
        .where(F.col("trip_date").isNotNull())
        .groupBy("trip_date")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    covered = (
        valid_rows(first_copies(weather))
        .where(F.col("weather_date").isNotNull())
        .select(F.col("weather_date").alias("_day"))
        .distinct()
        .withColumn("_covered", F.lit(True))
    )
    gap = F.col("_covered").isNull()
    flagged = days.join(covered, days["trip_date"] == covered["_day"], "left")
    return flagged.groupBy(F.trunc("trip_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("trip_days"),
        F.sum(F.when(gap, 1).otherwise(0)).cast("bigint").alias("days_without_weather"),
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum(F.when(gap, F.col("trips")).otherwise(0)).cast("bigint").alias("trips_without_weather"),
    )


def rider_age_profile(trips: DataFrame) -> DataFrame:
    """Trips, mean duration and mean distance by rider age band and gender.

    Age is the trip year minus the birth year. Ages 10 to 99 fall in
    ten-year bands such as ``20-29``. A missing birth year or trip date, or
    an age outside that range (placeholder birth years such as 1885), goes
    to ``unknown``, so every eligible trip is counted exactly once. Gender
    is kept as delivered, NULL included.
    """
    age = F.year("trip_date") - F.col("birth_year")
    decade = (F.floor(age / 10) * 10).cast("int")
    band = F.when(
        age.between(10, 99), F.concat(decade.cast("string"), F.lit("-"), (decade + 9).cast("string"))
    ).otherwise(F.lit("unknown"))
    return eligible_trips(trips).groupBy(band.alias("age_band"), "gender").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("tripduration_seconds").alias("avg_duration_sec"),
        F.avg(trip_km()).alias("avg_distance_km"),
    )
