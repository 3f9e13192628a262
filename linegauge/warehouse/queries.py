"""Named queries for the tables of the data model. Each reads the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from linegauge.sources.catalog import run_sql
from linegauge.warehouse import corrections, marts, star, vehicles
from linegauge.warehouse.plant import Plant

DEFECTS_BY_ZONE_SQL = """
SELECT zone_name, inspection_type, coalesce(severity_level, 'UNKNOWN') AS severity_level,
       count(*) AS defect_count,
       count(DISTINCT vin) AS cars,
       count(*) / sum(count(*)) OVER (PARTITION BY zone_name) AS zone_share
FROM fact_inspections
LEFT JOIN dim_station USING (station_id)
LEFT JOIN dim_defect USING (defect_id)
WHERE is_defective_flag = 1
GROUP BY 1, 2, 3
"""


def silver_inspection_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned log: normalized codes, non-negative durations and parsed timestamps."""
    return Plant.open(spark, data_dir).cleaned_log


def fact_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inspection fact table: cleaned values, date key, shift and defect flag."""
    return Plant.open(spark, data_dir).fact


def fact_inspections_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table deduplicated by inspection id."""
    return star.deduplicate_inspections(Plant.open(spark, data_dir).fact)


def dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle dimension before any revisions."""
    return star.dim_vehicle(Plant.open(spark, data_dir).vehicles)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension: one row per date and shift with inspections."""
    return star.dim_date(star.fact_inspections(Plant.open(spark, data_dir).timed_log))


def star_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the fact table and all four dimensions into one wide table."""
    plant = Plant.open(spark, data_dir)
    return star.join_dimensions(
        plant.fact, plant.vehicles, plant.stations, plant.defects
    )


def agg_daily_defects_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count critical, minor, unknown and total defects per day and model."""
    plant = Plant.open(spark, data_dir)
    return marts.daily_defects_by_model(
        marts.defect_tally(plant.fact, plant.vehicles, ["model"]), plant.defects
    )


def agg_station_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, min and max inspection time per day, station and shift."""
    plant = Plant.open(spark, data_dir)
    measures = marts.work_tally(star.fact_inspections(plant.timed_log), plant.vehicles)
    return marts.station_bottlenecks(measures, plant.stations)


def agg_quality_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defects per day, paint colour and severity."""
    plant = Plant.open(spark, data_dir)
    return marts.quality_by_color(
        marts.defect_tally(plant.fact, plant.vehicles, ["color"]), plant.defects
    )


def agg_shift_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and defective inspection counts and mean processing time per day and shift."""
    plant = Plant.open(spark, data_dir)
    return marts.shift_performance(marts.work_tally(plant.fact, plant.vehicles))


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inspections that the corrections insert or update, with the changed columns."""
    plant = Plant.open(spark, data_dir)
    latest_corrections = corrections.get_latest_corrections(
        plant.corrections, plant.defects
    )
    return corrections.build_change_feed(plant.cleaned_log, latest_corrections)


def defects_by_color_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defects by the vehicle's colour as of the inspection time."""
    plant = Plant.open(spark, data_dir)
    return vehicles.defects_by_color_as_of(
        plant.cleaned_log, plant.vehicles, plant.revisions, plant.defects
    )


def adhoc_sql_defects_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defects by zone, inspection type and severity with a SQL query over the star schema."""
    plant = Plant.open(spark, data_dir)
    tables = {
        "fact_inspections": plant.fact,
        "dim_station": star.dim_station(plant.stations),
        "dim_defect": star.dim_defect(plant.defects),
    }
    return run_sql(spark, DEFECTS_BY_ZONE_SQL, tables)
