"""Line-level validation of CSV log exports, where columns may vary by file and any line may be malformed.

The input has one row per line: ``line_id`` (increasing within a file), ``file_id`` and ``line_text``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from linegauge.functions.csv_text import (
    field_value,
    fits_integer,
    is_decimal_text,
    split_record,
    parse_strict_integer,
)
from linegauge.functions.timestamps import ISO_LAYOUT, parse_time
from linegauge.operators.lookup import lookup, materialize_for_broadcast
from linegauge.schemas import INSPECTION_LOGS

OK = "ok"
MALFORMED = "malformed"
BAD_NUMBER = "bad_number"

# Candidate types for schema inference. Numeric types are ordered from narrowest to widest.
_CANDIDATE_TYPES = ["int", "bigint", "double", "timestamp", "string"]


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first line into its ``header_id`` and column ``names`` (null if the line is malformed)."""
    headers = lines.groupBy("file_id").agg(
        F.min(F.struct("line_id", "line_text")).alias("first")
    )
    column_names = F.transform(split_record(F.col("first.line_text")), field_value)
    return headers.select(
        "file_id",
        F.col("first.line_id").alias("header_id"),
        column_names.alias("names"),
    )


def _extract_fields_by_header(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Extract ``columns`` as strings from each data line, flagging well-formed lines in ``is_sound``.

    Column positions come from a per-file lookup, so the lines of a large file stay distributed across tasks.
    """
    positions = F.array(
        *[F.array_position("names", name).cast("int") - 1 for name in columns]
    )
    file_layouts = _parse_headers(lines).select(
        "file_id",
        "header_id",
        F.array_size("names").alias("width"),
        positions.alias("positions"),
    )
    raw_values = {
        name: field_value(F.get("fields", F.col("positions")[index]))
        for index, name in enumerate(columns)
    }
    return (
        lookup(lines, materialize_for_broadcast(file_layouts), "file_id", "inner")
        .filter(F.col("line_id") != F.col("header_id"))
        .withColumn("fields", split_record(F.col("line_text")))
        .withColumns(
            {**raw_values, "is_sound": F.array_size("fields") == F.col("width")}
        )
    )


def classify_lines(lines: DataFrame, schema: StructType = INSPECTION_LOGS) -> DataFrame:
    """Return each data line with its ``status`` and, for ``ok`` lines, its values cast to ``schema``.

    Columns are matched by header name. Columns missing from a file are null.
    """
    records = _extract_fields_by_header(lines, schema.names)
    typed_columns, has_bad_number = {}, F.lit(False)
    for field in schema:
        raw_value = F.col(field.name)
        if isinstance(field.dataType, IntegralType):
            records = records.withColumn(
                f"_number_{field.name}", parse_strict_integer(raw_value)
            )
            number = F.col(f"_number_{field.name}")
            typed_columns[field.name] = number.try_cast(field.dataType)
            has_bad_number |= raw_value.isNotNull() & ~fits_integer(
                number, field.dataType.simpleString()
            ).eqNullSafe(True)
        else:
            typed_columns[field.name] = raw_value.try_cast(field.dataType)
    status = F.when(
        F.col("is_sound"), F.when(has_bad_number, BAD_NUMBER).otherwise(OK)
    ).otherwise(MALFORMED)
    return records.withColumn("status", status).select(
        "line_id",
        "file_id",
        "status",
        *[
            F.when(F.col("status") == OK, value).alias(name)
            for name, value in typed_columns.items()
        ],
        "line_text",
    )


def _with_type_rank(cells: DataFrame) -> DataFrame:
    """Add ``rank``: the index of the first type in :data:`_CANDIDATE_TYPES` that fits ``value``, or null for nulls."""
    value = F.col("value")
    number = F.col("number")
    get_rank = _CANDIDATE_TYPES.index
    rank = (
        F.when(fits_integer(number, "int"), get_rank("int"))
        .when(number.isNotNull(), get_rank("bigint"))
        .when(is_decimal_text(value), get_rank("double"))
        .when(parse_time(value, [ISO_LAYOUT]).isNotNull(), get_rank("timestamp"))
        .when(value.isNotNull(), get_rank("string"))
    )
    return cells.withColumn("number", parse_strict_integer(value)).withColumn(
        "rank", rank
    )


def infer_schemas(
    lines: DataFrame, expected_schema: StructType = INSPECTION_LOGS
) -> DataFrame:
    """Infer the narrowest type per file and column from well-formed lines and compare it with ``expected_schema``."""
    header_widths = _parse_headers(lines).select(
        "file_id", "header_id", F.array_size("names").alias("width")
    )
    is_header = F.col("line_id") == F.col("header_id")
    cell_value = field_value(F.col("field"))
    cells = (
        lookup(lines, materialize_for_broadcast(header_widths), "file_id", "inner")
        .withColumn("fields", split_record(F.col("line_text")))
        .withColumn(
            "fields", F.when(F.array_size("fields") == F.col("width"), F.col("fields"))
        )
        .select(
            "file_id",
            "line_id",
            "header_id",
            F.posexplode_outer("fields").alias("index", "field"),
        )
        .filter(F.col("index").isNotNull())
        .withColumns(
            {
                "name": F.when(is_header, cell_value),
                "value": F.when(~is_header, cell_value),
            }
        )
    )
    # Aggregate the column name only after reducing the cells, because a string aggregate would force a sort.
    rank_stats = (
        _with_type_rank(cells)
        .groupBy("file_id", (F.col("index") + 1).alias("position"), "name")
        .agg(
            F.count("rank").alias("values"),
            F.min("rank").alias("narrowest"),
            F.max("rank").alias("widest"),
        )
    )
    min_rank = F.min("narrowest")
    max_rank = F.max("widest")
    has_common_type = (max_rank <= _CANDIDATE_TYPES.index("double")) | (
        max_rank == min_rank
    )
    inferred_df = rank_stats.groupBy("file_id", "position").agg(
        F.max("name").alias("column_name"),
        F.sum("values").alias("value_count"),
        F.when(has_common_type, F.lit(_CANDIDATE_TYPES)[max_rank])
        .otherwise("string")
        .alias("inferred_type"),
    )
    expected_name = F.try_element_at(F.lit(expected_schema.names), "position")
    expected_type = F.try_element_at(
        F.lit([field.dataType.simpleString() for field in expected_schema]), "position"
    )
    matches_schema = (F.col("column_name") == expected_name) & (
        F.col("inferred_type") == expected_type
    )
    return inferred_df.withColumn("as_expected", matches_schema.eqNullSafe(True))
