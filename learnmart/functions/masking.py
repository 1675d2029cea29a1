"""Contact masking as Column expressions (JVM-side, no Python UDF).

All lengths and positions count characters, not bytes, because Spark string
functions work on code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from learnmart.functions.columns import as_col


def mask_phone(phone) -> Column:
    """First 3 characters, ``****``, last 4 characters; no length guard.

    ``12345`` becomes ``123****2345`` (nothing is hidden); NULL stays NULL.
    """
    c = as_col(phone)
    return F.concat(F.left(c, F.lit(3)), F.lit("****"), F.right(c, F.lit(4)))


def mask_email(email) -> Column:
    """Mask the local part of an e-mail address.

    With an ``@``: the first and last character of the text before the first
    ``@``, ``***`` between them, then ``@`` and the text after the last ``@``.
    Without one the value passes unchanged; NULL stays NULL.
    """
    c = as_col(email)
    local = F.substring_index(c, "@", 1)
    domain = F.substring_index(c, "@", -1)
    masked = F.concat(F.left(local, F.lit(1)), F.lit("***"), F.right(local, F.lit(1)),
                      F.lit("@"), domain)
    return F.when(F.instr(c, "@") > 0, masked).otherwise(c)


def mask_phone_strict(phone) -> Column:
    """Mask only 11-character phones (first 3, ``****``, last 4); others pass."""
    c = as_col(phone)
    return F.when(F.length(c) == 11,
                  F.concat(F.left(c, F.lit(3)), F.lit("****"), F.right(c, F.lit(4)))
                  ).otherwise(c)


def mask_email_keep_length(email) -> Column:
    """Star the local part character for character, keeping its length.

    A local part of 1 or 2 characters becomes its first character plus one
    ``*``; a longer one keeps its first and last character with every inner
    character starred. The domain follows unchanged. No ``@``: unchanged.
    Several ``@`` or an empty local part: NULL.
    """
    c = as_col(email)
    at_count = F.length(c) - F.length(F.regexp_replace(c, "@", ""))
    local = F.substring_index(c, "@", 1)
    domain = F.substring_index(c, "@", -1)
    n = F.length(local)
    short = F.concat(F.left(local, F.lit(1)), F.lit("*"))
    long = F.concat(F.left(local, F.lit(1)), F.repeat(F.lit("*"), n - 2), F.right(local, F.lit(1)))
    masked_local = F.when(n <= 2, short).otherwise(long)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(at_count == 0, c)
            .when((at_count > 1) | (n == 0), F.lit(None).cast("string"))
            .otherwise(F.concat(masked_local, F.lit("@"), domain)))
