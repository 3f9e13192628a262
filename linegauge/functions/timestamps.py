"""Strict parsing of plant timestamps.

Plant timestamps are timezone-naive. Spark's error-tolerant pattern parser only returns timezone-aware values,
which would shift times that fall in a daylight-saving gap of the session time zone. Instead, the raw bytes are
validated against a fixed-width layout, reordered to ISO format and cast to ``timestamp_ntz``. Nearly every job
runs this once per row, and comparing bytes takes less than half the time of a regular expression.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The layouts that stations normally send, in order of preference, and the extra layouts used for backfills.
ISO_LAYOUT = "yyyy-MM-dd'T'HH:mm:ss"
DAY_FIRST_LAYOUT = "dd/MM/yyyy HH:mm:ss"
STANDARD_LAYOUTS = (ISO_LAYOUT, DAY_FIRST_LAYOUT)
RECOVERY_LAYOUTS = ("yyyy-MM-dd HH:mm:ss", "dd.MM.yyyy HH:mm:ss")

_SEPARATOR_BEFORE = {"yyyy": "", "MM": "-", "dd": "-", "HH": "T", "mm": ":", "ss": ":"}
_LAYOUT_TOKEN_PATTERN = re.compile(r"'[^']*'|yyyy|MM|dd|HH|mm|ss|.")


def _parse_layout(layout: str) -> tuple[int, dict[str, int], dict[int, bytes]]:
    """Return a layout's length in bytes, the 1-based position of each field, and the separators by position."""
    field_starts, separators, position = {}, {}, 1
    for token in _LAYOUT_TOKEN_PATTERN.findall(layout):
        token_bytes = token.strip("'").encode()
        if token in _SEPARATOR_BEFORE:
            field_starts[token] = position
        elif token.isalpha():
            raise ValueError(
                f"layout {layout!r} may only use the fields {', '.join(_SEPARATOR_BEFORE)}"
            )
        else:
            separators[position] = token_bytes
        position += len(token_bytes)
    if not {"yyyy", "MM", "dd"} <= field_starts.keys():
        raise ValueError(f"layout {layout!r} needs a year, a month and a day")
    return position - 1, field_starts, separators


def _as_iso_text(text: Column, layout: str) -> Column:
    """Reorder ``text`` to ISO format, or return null if its length or separators don't match the layout.

    With valid separators, the cast accepts only digits in every field except the last, where it also allows a
    trailing decimal point, space or time zone. The final digit is therefore validated here.
    """
    length, field_starts, separators = _parse_layout(layout)
    text_bytes = text.cast("binary")
    matches_layout = F.octet_length(text) == length
    for position, separator in separators.items():
        matches_layout &= text_bytes.substr(position, len(separator)) == separator
    if "ss" in field_starts:
        matches_layout &= text_bytes.substr(field_starts["ss"] + 1, 1).between(
            b"0", b"9"
        )
    if layout == ISO_LAYOUT:
        return F.when(matches_layout, text)
    parts = []
    for field, separator in _SEPARATOR_BEFORE.items():
        digits = (
            text_bytes.substr(field_starts[field], len(field))
            if field in field_starts
            else F.lit(b"00")
        )
        parts += [F.lit(separator.encode()), digits]
    return F.when(matches_layout, F.concat(*parts).cast("string"))


def parse_time(text: Column, layouts: Sequence[str] = STANDARD_LAYOUTS) -> Column:
    """Parse ``text`` with the first layout that matches exactly and yields a valid timestamp, or return null."""
    return F.coalesce(
        *[_as_iso_text(text, layout).try_cast("timestamp_ntz") for layout in layouts]
    )


def recover_time(
    text: Column, extra_layouts: Sequence[str] = RECOVERY_LAYOUTS
) -> Column:
    """Parse leniently: strip surrounding spaces, a trailing ``Z`` and fractional seconds, and try extra layouts."""
    stripped = F.regexp_replace(F.trim(text), r"(\.[0-9]+)?Z?\z", "")
    return parse_time(stripped, (*STANDARD_LAYOUTS, *extra_layouts))


def digit_shape(text: Column) -> Column:
    """Replace every digit in ``text`` with 9 to get its format pattern."""
    return F.translate(text, "012345678", "999999999")


def layout_shape(layout: str) -> str:
    """Return the :func:`digit_shape` shared by all strings that match ``layout``."""
    tokens = _LAYOUT_TOKEN_PATTERN.findall(layout)
    return "".join(
        "9" * len(token) if token in _SEPARATOR_BEFORE else token.strip("'")
        for token in tokens
    )
