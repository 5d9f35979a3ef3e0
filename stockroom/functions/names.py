"""Name helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(surname: Column, name: Column, patronymic: Column, present: Column | None = None) -> Column:
    """Surname, name and patronymic joined by single spaces, skipping null or empty parts.

    ``present`` marks whether a user matched; without a match the result is null
    (``concat_ws`` alone would give an empty text).
    """
    parts = F.filter(F.array(surname, name, patronymic), lambda x: x.isNotNull() & (x != ""))
    joined = F.array_join(parts, " ")
    return joined if present is None else F.when(present, joined)
