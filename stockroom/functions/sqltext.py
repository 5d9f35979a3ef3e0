"""Pieces of DuckDB SQL shared by the reference queries kept beside the plans."""

from __future__ import annotations

_ISO = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?"
_LEGACY = r"\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}:\d{2}(\.\d{1,6})?"


def duck_time(col: str) -> str:
    """DuckDB expression reading a store date text (either form, UTC) as a timestamp."""
    return (f"(case when regexp_full_match({col}, '{_ISO}') "
            f"then try_strptime({col}, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) "
            f"when regexp_full_match({col}, '{_LEGACY}') "
            f"then try_strptime({col}, ['%d.%m.%Y %H:%M:%S.%f', '%d.%m.%Y %H:%M:%S']) end)")


def duck_full_name(alias: str) -> str:
    """DuckDB expression joining a user's name parts, skipping null or empty ones."""
    parts = f"[{alias}.surname, {alias}.name, {alias}.patronymic]"
    return (f"(case when {alias}.id is not null then "
            f"array_to_string(list_filter({parts}, lambda x: x is not null and x <> ''), ' ') end)")
