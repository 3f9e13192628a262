"""Schemas of the raw tables and the reserved values used in them."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DURATION = "inspection_duration_seconds"

# The code for a defect-free inspection, and the label for a code or severity missing from the defect master.
NO_DEFECT = "NONE"
UNKNOWN = "UNKNOWN"

# Severity levels that are reported separately.
CRITICAL = "CRITICAL"
MINOR = "MINOR"

VIN_LENGTH = 17
VALID_VIN_PATTERN = f"[A-Z0-9]{{{VIN_LENGTH}}}"
VEHICLE_ATTRIBUTES = ("model", "trim", "color")


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


def _text_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


INSPECTION_LOGS = StructType(
    _fields(inspection_id=LongType())
    + _text_fields("vin", "station_id", "defect_id", "timestamp")
    + _fields(inspection_duration_seconds=IntegerType())
)
VEHICLES = StructType(_text_fields("vin", *VEHICLE_ATTRIBUTES))
STATIONS = StructType(_text_fields("station_id", "zone_name", "inspection_type"))
DEFECTS = StructType(_text_fields("defect_id", "defect_description", "severity_level"))
INSPECTION_CORRECTIONS = StructType(
    _fields(correction_id=LongType(), received_at=TimestampNTZType())
    + INSPECTION_LOGS.fields
)
VEHICLE_REVISIONS = StructType(
    _fields(revision_id=LongType(), changed_at=TimestampNTZType()) + VEHICLES.fields
)
LOG_CSV_LINES = StructType(
    _fields(line_id=LongType(), file_id=LongType(), line_text=StringType())
)

LOG = "inspection_logs"
RAW_SCHEMAS = {
    LOG: INSPECTION_LOGS,
    "vehicles": VEHICLES,
    "stations": STATIONS,
    "defects": DEFECTS,
    "inspection_corrections": INSPECTION_CORRECTIONS,
    "vehicle_revisions": VEHICLE_REVISIONS,
    "log_csv_lines": LOG_CSV_LINES,
}
# For plants with non-numeric inspection IDs. Corrections, streams and arrival audits require numeric IDs.
SCHEMAS_WITH_TEXT_IDS = {
    **RAW_SCHEMAS,
    LOG: StructType(_text_fields("inspection_id") + INSPECTION_LOGS.fields[1:]),
}
MASTERS = ("vehicles", "stations", "defects")
EXPORTS = (LOG, *MASTERS)
