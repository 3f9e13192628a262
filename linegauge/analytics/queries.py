"""Named reports on the plant. ``data_dir`` holds the raw tables or a silver layer."""

from pyspark.sql import DataFrame, SparkSession

from linegauge.analytics import (
    associations,
    containment,
    estimates,
    flow,
    pace,
    rates,
    segments,
    throughput,
)
from linegauge.warehouse.plant import Plant


def shift_defect_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inspection defect rate per day and shift, with the overall daily rate."""
    return rates.shift_defect_rate(Plant.open(spark, data_dir).cleaned_log)


def production_day_shift_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct vehicles per shift, without splitting night shifts at midnight."""
    return rates.production_shift_kpis(Plant.open(spark, data_dir).cleaned_log)


def rolling_defect_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's rolling seven-day defect rate with that of the previous seven days."""
    return rates.rolling_defect_rate(Plant.open(spark, data_dir).cleaned_log)


def station_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a station's defect rate exceeds its three-sigma control limit."""
    return rates.control_chart(Plant.open(spark, data_dir).cleaned_log)


def severity_pivot_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot inspection outcomes by severity for every model and trim."""
    plant = Plant.open(spark, data_dir)
    return segments.severity_pivot(plant.cleaned_log, plant.vehicles, plant.defects)


def plant_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard KPIs for every combination of month, shift, zone and model filters."""
    plant = Plant.open(spark, data_dir)
    return segments.kpi_cube(plant.cleaned_log, plant.vehicles, plant.stations)


def defect_pareto_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent codes that together account for 80 percent of each model's defects."""
    plant = Plant.open(spark, data_dir)
    return segments.defect_pareto(plant.cleaned_log, plant.vehicles)


def color_defect_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return defect rates by zone and paint colour, relative to the zone's other colours."""
    plant = Plant.open(spark, data_dir)
    return segments.color_defect_rates(
        plant.cleaned_log, plant.vehicles, plant.stations
    )


def defect_hotspot_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairwise segments of station, model, colour and shift with at least twice the plant's defect rate."""
    plant = Plant.open(spark, data_dir)
    return segments.hotspot_segments(plant.cleaned_log, plant.vehicles)


def defect_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules for defect codes that tend to occur on the same vehicle."""
    return associations.association_rules(Plant.open(spark, data_dir).cleaned_log)


def zone_shift_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inspection duration statistics per zone and shift."""
    plant = Plant.open(spark, data_dir)
    return pace.zone_shift_bottlenecks(plant.timed_log, plant.stations)


def station_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact median and tail inspection durations per station and shift."""
    return pace.duration_percentiles(Plant.open(spark, data_dir).timed_log)


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inspections with unusually long durations for their station."""
    return pace.duration_outliers(Plant.open(spark, data_dir).timed_log)


def bottleneck_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three slowest stations per day and shift."""
    plant = Plant.open(spark, data_dir)
    return pace.slowest_stations(plant.timed_log, plant.stations)


def station_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return busy time, the longest idle gap and peak concurrency per station and day."""
    return pace.busy_time(Plant.open(spark, data_dir).timed_log)


def station_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and duration of vehicle transitions between stations."""
    return flow.station_transitions(Plant.open(spark, data_dir).timed_log)


def first_pass_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-pass and final yield per station."""
    return flow.first_pass_yield(Plant.open(spark, data_dir).cleaned_log)


def defect_rework_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each defect with the clean re-inspection that cleared it, if any."""
    return flow.rework_times(Plant.open(spark, data_dir).cleaned_log)


def repair_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-time fix and recurrence rates per defect code."""
    plant = Plant.open(spark, data_dir)
    return throughput.repair_effectiveness(plant.cleaned_log, plant.defects)


def direct_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of vehicles that never had a defect, per day, model and journey type."""
    plant = Plant.open(spark, data_dir)
    return throughput.direct_run_rate(plant.cleaned_log, plant.vehicles, plant.stations)


def vehicle_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead times from first to last inspection by model, journey type and whether a defect was found."""
    plant = Plant.open(spark, data_dir)
    return throughput.lead_times(plant.cleaned_log, plant.vehicles, plant.stations)


def vehicle_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one quality record per vehicle, including uninspected vehicles."""
    plant = Plant.open(spark, data_dir)
    return flow.vehicle_quality(plant.cleaned_log, plant.vehicles, plant.defects)


def zone_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles in the vehicle master that were never inspected in a zone, per model and zone."""
    plant = Plant.open(spark, data_dir)
    return flow.zone_coverage(plant.timed_log, plant.vehicles, plant.stations)


def containment_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles that passed a station shortly before it found a critical defect on another vehicle."""
    plant = Plant.open(spark, data_dir)
    return containment.containment_suspects(plant.cleaned_log, plant.defects)


def defect_outbreak_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vehicles linked by episodes of the same critical defect at the same station."""
    plant = Plant.open(spark, data_dir)
    return containment.outbreak_groups(plant.cleaned_log, plant.defects)


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail inspection durations per station, per zone and plant-wide."""
    plant = Plant.open(spark, data_dir)
    return estimates.duration_percentile_estimates(plant.timed_log, plant.stations)


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of clean and defective inspections from every station."""
    return estimates.audit_sample(Plant.open(spark, data_dir).cleaned_log)
