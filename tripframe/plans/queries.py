"""Ready-made jobs over a data folder.

Each function takes a ``SparkSession`` and the folder holding the
``raw_bookings``, ``booking_corrections`` and ``road_trips`` Parquet tables
and returns the job's result as a lazy DataFrame (jobs that write a table
return the table read back).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe import schema as S
from tripframe.functions import expressions as X
from tripframe.operators import approx as A
from tripframe.operators import cleaning as C
from tripframe.operators import daily_summaries as DS
from tripframe.operators import demand as DM
from tripframe.operators import distributions as D
from tripframe.operators import forecast as FO
from tripframe.operators import history as H
from tripframe.operators import models as M
from tripframe.operators import profiling as P
from tripframe.operators import quality as Q
from tripframe.operators import restatement as RE
from tripframe.operators import star as SR
from tripframe.operators import stats as ST
from tripframe.operators import trips as TR
from tripframe.plans import profile as PR
from tripframe.sources import catalog as K
from tripframe.sources import settled as SE
from tripframe.sources.storage import fresh_location, materialize, read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_bookings")


def _corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "booking_corrections").select(*S.RAW_COLUMNS)


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "road_trips")


def _raw_ok(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.successful_rides(_raw(spark, data_dir))


def _trips_ok(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.successful_rides(_trips(spark, data_dir))


# Raw-layer profile.


def raw_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the landed raw table with types and nullability."""
    return P.schema_report(_raw(spark, data_dir))


def raw_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the six raw measures over all lines."""
    return P.summary_stats(_raw(spark, data_dir), S.RAW_MEASURES, X.coerce_numeric)


def raw_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pairs of the two export-artefact columns."""
    return P.distinct_values(_raw(spark, data_dir), ["vehicle_images", "c20"])


def raw_unusable_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw columns that are all NULL or constant."""
    return P.unusable_columns(_raw(spark, data_dir))


def raw_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per raw column."""
    return P.missing_profile(_raw(spark, data_dir))


def raw_top_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten raw columns with most missing values."""
    return P.top_missing(_raw(spark, data_dir))


def raw_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per booking status with shares."""
    return D.status_distribution(_raw(spark, data_dir))


def raw_vehicle_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per vehicle type."""
    return D.vehicle_distribution(_raw(spark, data_dir))


def raw_weekday_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per weekday of the request date."""
    return D.weekday_distribution(_raw(spark, data_dir), X.parse_date("date"))


def raw_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of the raw measures over successful rides."""
    return ST.quartiles(_raw_ok(spark, data_dir), S.RAW_MEASURES, X.coerce_numeric)


def raw_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR outlier report of the raw measures over successful rides."""
    return ST.iqr_outliers(_raw_ok(spark, data_dir), S.RAW_MEASURES, X.coerce_numeric)


def raw_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of the raw measures over successful rides."""
    return ST.boxplot_stats(_raw_ok(spark, data_dir), S.RAW_MEASURES, X.coerce_numeric)


def raw_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among the raw measures over successful rides."""
    return ST.correlation_matrix(_raw_ok(spark, data_dir), S.RAW_MEASURES, X.coerce_numeric)


def raw_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and mean fare per payment method, successful raw rides."""
    return D.payment_summary(_raw_ok(spark, data_dir), X.coerce_numeric("booking_value"))


def raw_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful raw rides per directed route."""
    return D.route_counts(_raw_ok(spark, data_dir))


def raw_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent successful raw routes."""
    return D.top_routes(_raw_ok(spark, data_dir))


def raw_fare_outlier_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful raw rides whose fare is outside the IQR fences."""
    return ST.outlier_rows(_raw_ok(spark, data_dir), "booking_value", X.coerce_numeric)


def raw_missing_payment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines without a payment method."""
    return D.missing_payment_rows(_raw(spark, data_dir))


def raw_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole raw profile as one long table."""
    return PR.raw_profile_report(_raw(spark, data_dir))


# Cleaning and quality of landed lines.


def raw_to_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trip rows from the landed lines, bad values as NULL."""
    return C.raw_to_silver(_raw(spark, data_dir), strict=False)


def raw_to_silver_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trip rows, failing on the first value that breaks a rule."""
    return C.raw_to_silver(_raw(spark, data_dir), strict=True)


def cast_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept raw value the strict cleaning would reject, written to a
    quarantine table and read back."""
    return C.write_quarantine(_raw(spark, data_dir), fresh_location(spark, "quarantine"))


def cast_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked and rejected values per typed column."""
    return Q.cast_failure_profile(_raw(spark, data_dir))


def canonical_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful trips per route with place spellings mapped to one
    canonical name each."""
    return Q.canonical_route_counts(_trips(spark, data_dir))


def landing_delay_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours between request and arrival of landed lines, per source file."""
    return Q.landing_delay_by_file(_raw(spark, data_dir))


def rejection_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rejected values per request month and typed column."""
    return Q.rejection_drift_by_month(_raw(spark, data_dir))


def rejection_rate_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of landed lines with a rejected value, per source file."""
    return Q.rejection_rate_by_file(_raw(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw line counts against the lines the cleaning keeps."""
    return Q.layer_reconciliation(_raw(spark, data_dir))


def booking_id_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking ids on several lines, and whether the copies differ."""
    return Q.booking_id_repeats(_raw(spark, data_dir))


def location_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place names spelled several ways."""
    return Q.location_spelling_variants(_raw(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that landed more than two days after the booking."""
    return Q.late_arrivals(_raw(spark, data_dir))


# Typed-layer profile.


def silver_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the trips table with types and nullability."""
    return P.schema_report(_trips(spark, data_dir))


def silver_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the six typed measures over all trips."""
    return P.summary_stats(_trips(spark, data_dir), S.SILVER_MEASURES)


def silver_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per trips column."""
    return P.missing_profile(_trips(spark, data_dir))


def silver_top_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten trips columns with most missing values."""
    return P.top_missing(_trips(spark, data_dir))


def silver_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per booking status with shares."""
    return D.status_distribution(_trips(spark, data_dir))


def silver_vehicle_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per vehicle type."""
    return D.vehicle_distribution(_trips(spark, data_dir))


def silver_weekday_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per weekday of the request date."""
    return D.weekday_distribution(_trips(spark, data_dir), F.col("date"))


def silver_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of the typed measures over successful trips."""
    return ST.quartiles(_trips_ok(spark, data_dir), S.SILVER_MEASURES)


def silver_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR outlier report of the typed measures over successful trips."""
    return ST.iqr_outliers(_trips_ok(spark, data_dir), S.SILVER_MEASURES)


def silver_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of the typed measures over successful trips."""
    return ST.boxplot_stats(_trips_ok(spark, data_dir), S.SILVER_MEASURES)


def silver_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among the typed measures over successful trips."""
    return ST.correlation_matrix(_trips_ok(spark, data_dir), S.SILVER_MEASURES)


def silver_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and mean fare per payment method over successful trips."""
    return D.payment_summary(_trips_ok(spark, data_dir), F.col("booking_value"))


def silver_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful trips per directed route."""
    return D.route_counts(_trips_ok(spark, data_dir))


def silver_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent successful trip routes."""
    return D.top_routes(_trips_ok(spark, data_dir))


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty trips by id."""
    return TR.preview(_trips(spark, data_dir), 20, "id")


def silver_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole trips-table profile as one long table."""
    return PR.silver_profile_report(_trips(spark, data_dir))


def silver_duplicate_load_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips table without the rows a repeated load wrote twice."""
    return Q.remove_repeated_loads(_trips(spark, data_dir))


# Trip reports.


def trip_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful Sedan trips in September 2023."""
    return TR.trip_lookup(
        _trips(spark, data_dir),
        "2023-09-01",
        "2023-09-30",
        booking_status=S.STATUS_SUCCESS,
        vehicle_type="Sedan",
    )


def cancelled_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a cancellation reason."""
    return TR.cancelled_rides(_trips(spark, data_dir))


def customer_ride_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-rider bookings, outcomes, spend and dates."""
    return TR.customer_ride_history(_trips(spark, data_dir))


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty riders who spent most on successful trips."""
    return TR.top_customers_by_spend(_trips(spark, data_dir))


def rebooking_after_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled trips the same rider rebooked within thirty minutes."""
    return TR.rebooking_after_cancel(_trips(spark, data_dir))


def rider_churn_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders active in one month and absent in the next, by vehicle type."""
    return TR.rider_churn_by_month(_trips(spark, data_dir))


def daily_ride_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bookings, outcomes, revenue and mean distance."""
    return TR.daily_ride_kpis(_trips(spark, data_dir))


def hourly_ride_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and successful trips per hour of day."""
    return TR.hourly_ride_counts(_trips(spark, data_dir))


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per weekday and hour."""
    return TR.weekday_hour_matrix(_trips(spark, data_dir))


def monthly_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per month and status with shares within the month."""
    return TR.monthly_status_mix(_trips(spark, data_dir))


def revenue_rollup_month_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by month and vehicle with subtotals and a total."""
    return TR.revenue_rollup_month_vehicle(_trips(spark, data_dir))


def cancellation_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations per side and reason."""
    return TR.cancellation_reason_counts(_trips(spark, data_dir))


def incomplete_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incomplete rides per reason."""
    return TR.incomplete_reason_counts(_trips(spark, data_dir))


def vehicle_fare_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare distribution per vehicle type."""
    return TR.vehicle_fare_quartiles(_trips(spark, data_dir))


def wait_time_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wait means and medians per vehicle type."""
    return TR.wait_time_by_vehicle(_trips(spark, data_dir))


def route_fare_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides, revenue and means per successful route."""
    return TR.route_fare_stats(_trips(spark, data_dir))


# Approximate answers.


def approx_distinct_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct riders per day."""
    return A.approx_distinct_customers_daily(_trips(spark, data_dir))


def approx_fare_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare quartiles of successful trips."""
    return A.approx_fare_quartiles(_trips(spark, data_dir))


def approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter routes among successful trips."""
    return A.approx_top_routes(_trips(spark, data_dir))


# Learned models.


def cancellation_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each booking from October 2024 on goes unfulfilled,
    learned from the bookings before it."""
    return M.cancellation_classifier(_raw(spark, data_dir))


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare predicted from distance and vehicle for successful landed
    bookings, learned from the successful typed trips."""
    return M.fare_regression(_trips(spark, data_dir), _raw(spark, data_dir))


# Tables written by the jobs.


def silver_table_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the trips table with all landed lines, cleaned; read back."""
    return K.rebuild_trips_table(_raw(spark, data_dir), "silver.road_trips")


def silver_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips rows as a described table and list its descriptions
    from the table's own metadata."""
    name = "silver.road_trips_described"
    K.write_trips_table(_trips(spark, data_dir), name)
    return K.data_dictionary(spark, name)


def settled_trips_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type all landed lines as trips, carry the later corrections through to them,
    and return the settled trips."""
    folder = fresh_location(spark, "settled-trips")
    SE.refresh_settled_trips(spark, folder, _raw(spark, data_dir))
    SE.refresh_settled_trips(spark, folder, _corrections(spark, data_dir))
    return SE.read_settled_trips(spark, folder)


def booking_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each booking, landed or corrected, with the period it
    was valid; read back."""
    lines = _raw(spark, data_dir).select(*S.RAW_COLUMNS).union(_corrections(spark, data_dir))
    return materialize(H.version_history(lines), "booking-history")


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips as a fact table with four dimensions, and return the facts
    joined to the names of their members."""
    return SR.named_facts(SR.star_schema(_trips(spark, data_dir)))


def pickup_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected bookings per pickup place, weekday and hour in the last quarter of
    2024, learned from the bookings before it."""
    return FO.pickup_demand(_raw(spark, data_dir), until=dt.date(2024, 10, 1))


def rolling_active_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one summary per day, and return for each date the trips, estimated
    riders and fare quartiles of the four weeks that end with it."""
    summaries = materialize(DS.summarize_days(_trips(spark, data_dir)), "daily-summaries")
    return DS.rolling(summaries)


def revenue_restatement_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful rides and revenue per month as first landed and as corrected."""
    return RE.restatement_by_month(_raw(spark, data_dir), _corrections(spark, data_dir))


def unmet_ride_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wishes for a ride per place and hour, served at once, later or never."""
    return DM.unmet_ride_demand(_raw(spark, data_dir))


def pickup_zone_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most riders that waited at each place at once, and when."""
    return DM.pickup_zone_peaks(_trips(spark, data_dir))
