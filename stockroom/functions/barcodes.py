"""Barcode canonical form, used to explain near-miss barcodes in documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space (ASCII and Unicode separators, vertical tab, next line) and
# Unicode format characters (Cf: zero-width space and joiners, byte order mark).
STRAY_CHARACTERS_RE = r"[\s\p{Z}\p{Cf}\x0B\x{85}]"
# The same class in RE2 syntax, for DuckDB reference queries.
STRAY_CHARACTERS_DUCK_RE = r"[\s\p{Z}\p{Cf}\x0B\x{85}]"


def canonical_barcode(c: Column) -> Column:
    """Barcode with all white space and invisible format characters removed, lower-cased."""
    return F.lower(F.regexp_replace(c, STRAY_CHARACTERS_RE, ""))
