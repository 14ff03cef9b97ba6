"""Session-level helpers: shared work folders and size-checked broadcasts.

The library never creates, stops or reconfigures a session. Jobs that must write (tables,
checkpoints, stream state) write below the shared folder the cluster names in
``spark.checkpoint.dir``; a caller that runs without one (a test, a laptop) sets it first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType

# default ceiling for a broadcast side, in bytes of estimated row payload
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def use_shared_checkpoints(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the session's shared folder when the
    SparkContext has no checkpoint folder of its own yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/feedloom/{purpose}/{uuid.uuid4().hex}"


def new_label(prefix: str = "fl") -> str:
    """A fresh identifier usable as a database name for one run."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long")
    if isinstance(kind, StructType):
        return sum((_value_bytes(value.getField(f.name), f.dataType) for f in kind.fields), F.lit(16).cast("long"))
    if isinstance(kind, MapType):
        return (_value_bytes(F.map_keys(value), ArrayType(kind.keyType))
                + _value_bytes(F.map_values(value), ArrayType(kind.valueType)))
    if isinstance(kind, ArrayType):
        if not isinstance(kind.elementType, (StringType, BinaryType, StructType, MapType, ArrayType)):
            return F.lit(8).cast("long") + 8 * F.coalesce(F.array_size(value), F.lit(0))
        each = F.aggregate(value, F.lit(0).cast("long"), lambda total, x: total + 8 + _value_bytes(x, kind.elementType))
        return F.lit(8).cast("long") + F.coalesce(each, F.lit(0))
    return F.lit(8).cast("long")


def payload_bytes(df: DataFrame) -> Column:
    """Estimated bytes per row: strings and binaries by length, arrays, maps and structs by
    all they hold, other values by 8."""
    return sum((_value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields), F.lit(16).cast("long"))


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its measured size is within ``limit_bytes``.

    The size is measured with one aggregation over ``df`` (partial sums per task, one
    row to the driver), so the decision rests on the data, not on a statistics guess.
    Above the limit the plain DataFrame is returned and the join shuffles both sides,
    where adaptive execution can still split a skewed key.
    """
    size = df.select(F.sum(payload_bytes(df)).alias("b")).first()["b"] or 0
    return F.broadcast(df) if size <= limit_bytes else df


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written below the shared folder and read back: a small table that several
    steps reuse, which holds no session memory and does not depend on its executors."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
