"""Column-expression helpers shared by operators and jobs."""

from streamlytics.functions.lookup import PROVINCES, index_document_id, province_name
from streamlytics.functions.time import floor_time, format_utc, hour_start, parse_utc, shift_seconds

__all__ = [
    "PROVINCES",
    "floor_time",
    "format_utc",
    "hour_start",
    "index_document_id",
    "parse_utc",
    "province_name",
    "shift_seconds",
]
