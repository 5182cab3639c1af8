"""Column expressions shared by the operators. All run inside the JVM; none is a UDF."""

from scarcity.functions.text import (
    alert_message,
    clean_name,
    clean_status,
    file_date_from_name,
    is_blank,
    iso_date,
    parse_iso_date,
    relabel_status,
    remove_ws,
    status_class,
    strip_ws,
    title_case,
)

__all__ = [
    "alert_message",
    "clean_name",
    "clean_status",
    "file_date_from_name",
    "is_blank",
    "iso_date",
    "parse_iso_date",
    "relabel_status",
    "remove_ws",
    "status_class",
    "strip_ws",
    "title_case",
]
