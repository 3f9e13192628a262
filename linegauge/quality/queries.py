"""Named profiling and audit queries. Each reads the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from linegauge.operators.rows import union_by_name
from linegauge.quality import (
    audits,
    csv_exports,
    devices,
    profiling,
    recommendations,
    repairs,
)
from linegauge.warehouse.plant import Plant


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count, length range and most frequent value of every raw column."""
    return profiling.profile_columns(spark, Plant.open(spark, data_dir).exports())


def profile_code_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the spellings of each logged defect code and flag codes missing from the master table."""
    plant = Plant.open(spark, data_dir)
    return profiling.code_spellings(plant.log, plant.defects)


def profile_timestamp_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the timestamp formats that stations send and the parse failures of each."""
    return profiling.timestamp_formats(Plant.open(spark, data_dir).log)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the VINs, stations and raw codes that account for at least one percent of log rows."""
    return profiling.find_heavy_hitters(
        Plant.open(spark, data_dir).log, ["vin", "station_id", "defect_id"]
    )


def bronze_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every CSV export and report drift from the log schema."""
    return csv_exports.infer_schemas(Plant.open(spark, data_dir).csv_lines)


def cleansing_impact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of each cleansing step per station."""
    plant = Plant.open(spark, data_dir)
    return audits.measure_cleansing_impact(plant.log, plant.defects)


def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan rows, unused keys and join fan-out per master table."""
    return audits.check_referential_integrity(Plant.open(spark, data_dir))


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate inspection IDs and master VINs, distinguishing exact duplicates from conflicts."""
    plant = Plant.open(spark, data_dir)
    keys = {"inspection_logs": "inspection_id", "vehicles": "vin"}
    return union_by_name(
        audits.find_duplicate_keys(plant.table(name), name, key)
        for name, key in keys.items()
    )


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of event-time order each station's records arrive."""
    return devices.measure_late_arrivals(Plant.open(spark, data_dir).timed_log)


def double_scan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scans that were logged under multiple inspection IDs."""
    return devices.find_double_scans(Plant.open(spark, data_dir).cleaned_log)


def station_silence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages in which a station sent no records while its zone was active."""
    plant = Plant.open(spark, data_dir)
    return devices.detect_station_outages(plant.timed_log, plant.stations)


def gauge_check_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's false positives and duration spread on the gauge (reference) bodies used to check it."""
    return devices.compute_gauge_metrics(Plant.open(spark, data_dir).cleaned_log)


def vin_repair_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List logged VINs missing from the master table, proposing a repair where exactly one vehicle matches."""
    plant = Plant.open(spark, data_dir)
    return repairs.propose_vin_repairs(plant.timed_log, plant.vehicles)


def undated_time_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing or unparseable inspection timestamps from arrival order."""
    return repairs.estimate_missing_timestamps(Plant.open(spark, data_dir).timed_log)


def quality_rule_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend cleansing steps and quality rules based on the contents of the raw tables."""
    return recommendations.recommend(Plant.open(spark, data_dir).exports())
