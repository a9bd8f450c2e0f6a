"""Left joins on keys that are often NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "__null_key_salt"


def left_join_nullable_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left outer equi-join on a key that is NULL on many left rows.

    NULL keys never match, but a hash-partitioned join would still send all
    of them to one task.  Each left row gets a salt: 0 when its key is set,
    a hash of the row otherwise; right rows all have salt 0.  Joining on
    (key, salt) leaves every match unchanged, spreads the NULL-key rows over
    as many groups as there are such rows and reads the left side once.  The result equals
    ``left.join(right, key, 'left')``.
    """
    salt = (F.when(F.col(key).isNull(),
                   F.xxhash64(*left.columns)).otherwise(F.lit(0)))
    salted = left.withColumn(_SALT, salt)
    # A zero the optimizer cannot fold: a literal would be propagated into the
    # join condition and the salt would stop being a partitioning key.
    zero = F.pmod(F.xxhash64(F.col(key)), F.lit(1))
    return (salted.join(right.withColumn(_SALT, zero), [key, _SALT], "left")
            .drop(_SALT))
