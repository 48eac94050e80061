"""Row hashes for fingerprints, sketches and samples."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, StructField, StructType

from tieout.functions.names import quoted


def row_hash(fields: Iterable[StructField], seed: int = 0) -> Column:
    """Return a 64-bit hash of the given columns; different seeds give independent hashes.

    Spark's hash functions skip nulls, so ``('a', null)`` and ``(null, 'a')`` would collide. Each
    value is therefore preceded by a null flag, and arrays and structs are also hashed as JSON strings.
    """
    hash_args = [f"{int(seed)}L"]
    for field in fields:
        name = quoted(field.name)
        hash_args += [f"isnull({name})", name]
        if isinstance(field.dataType, (ArrayType, StructType)):
            hash_args.append(f"to_json({name})")
    return expr(f"xxhash64({', '.join(hash_args)})")
