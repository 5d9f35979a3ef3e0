"""Reading the store's date texts.

The store keeps times as text in two forms, both UTC:

* ``YYYY-MM-DD HH:MM:SS`` with an optional fraction of 1 to 6 digits, and
* the legacy ``DD.MM.YYYY HH:MM:SS`` with the same optional fraction.

Anything else (a bare date, an empty text, stray spaces) is unreadable and
gives null. A text must also name a real calendar date and time. Parsing uses
``try_to_timestamp`` behind a regex guard, so it stays inside generated code.
The session time zone must be UTC (``stockroom.session.build_session`` pins it).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIME_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
LEGACY_TIME_RE = r"^\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
ISO_DATE_RE = r"^\d{4}-\d{2}-\d{2}$"
LEGACY_DATE_RE = r"^\d{2}\.\d{2}\.\d{4}$"

_ISO_TIME_FMT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
_LEGACY_TIME_FMT = "dd.MM.yyyy HH:mm:ss[.SSSSSS]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time_text(c: Column | str) -> Column:
    """Timestamp of a date-and-time text in either form, else null."""
    c = _col(c)
    return (F.when(c.rlike(ISO_TIME_RE), F.try_to_timestamp(c, F.lit(_ISO_TIME_FMT)))
            .when(c.rlike(LEGACY_TIME_RE), F.try_to_timestamp(c, F.lit(_LEGACY_TIME_FMT))))


def parse_date_only_text(c: Column | str) -> Column:
    """Date of a bare date text (``YYYY-MM-DD`` or ``DD.MM.YYYY``), else null."""
    c = _col(c)
    return (F.when(c.rlike(ISO_DATE_RE), F.try_to_date(c, "yyyy-MM-dd"))
            .when(c.rlike(LEGACY_DATE_RE), F.try_to_date(c, "dd.MM.yyyy")))


def time_text_form(c: Column | str, with_time: bool = True) -> Column:
    """Classify a date text as 'iso', 'legacy', 'empty', 'null' or 'other'."""
    c = _col(c)
    if with_time:
        iso = c.rlike(ISO_TIME_RE) & F.try_to_timestamp(c, F.lit(_ISO_TIME_FMT)).isNotNull()
        legacy = c.rlike(LEGACY_TIME_RE) & F.try_to_timestamp(c, F.lit(_LEGACY_TIME_FMT)).isNotNull()
    else:
        iso = c.rlike(ISO_DATE_RE) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()
        legacy = c.rlike(LEGACY_DATE_RE) & F.try_to_date(c, "dd.MM.yyyy").isNotNull()
    return (F.when(c.isNull(), F.lit("null"))
            .when(F.regexp_replace(c, r"\s", "") == "", F.lit("empty"))
            .when(iso, F.lit("iso"))
            .when(legacy, F.lit("legacy"))
            .otherwise(F.lit("other")))


def day_key(ts: Column | str) -> Column:
    """The day of a timestamp as the integer yyyymmdd (partition key of the marts)."""
    return F.date_format(_col(ts), "yyyyMMdd").cast("int")
