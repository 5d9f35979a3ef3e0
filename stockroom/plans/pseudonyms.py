"""A copy of the state without personal data, in which joins over users still work.

A user id is replaced by its HMAC-SHA-256 under a secret: the same in every table and run, and not to be worked
out without the secret. The HMAC is made of built-in hash functions, so ids never leave the JVM. The secret is part
of the running plan; it is not written to any table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.sources.tables import State

USER_IDS = ("employee_id", "supplier_id", "customer_id")
_BLOCK = 64


def pseudonym(user_id: Column, secret: str) -> Column:
    """HMAC-SHA-256 of the id's decimal digits, as 64 hexadecimal digits; null for null."""
    key = secret.encode()
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    inner, outer = (F.lit(bytearray(b ^ pad for b in key.ljust(_BLOCK, b"\0"))) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, user_id.cast("string").cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def pseudonymise_state(state: State, secret: str) -> State:
    """The state with pseudonyms for all user ids, and of users only their key, role and deletion flag."""
    def copied(table: DataFrame) -> DataFrame:
        return table.select([pseudonym(F.col(c), secret).alias(c) if c in USER_IDS else F.col(c) for c in table.columns])

    tables = {name: copied(table) for name, table in state.tables().items()}
    tables["users"] = state.users.select(pseudonym(F.col("id"), secret).alias("user_key"), "access", "is_delete")
    return State(**tables)
