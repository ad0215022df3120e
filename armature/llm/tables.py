"""Reading a folder's tables, and stored intermediate results that survive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Groups of rows that may be sent to every task.
MOST_LARGE = 200
#: Bits of the table that tells which keys are surely not listed; a task holds it whole.
KEY_BITS = 1 << 23


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """A folder that every executor reaches: the checkpoint folder, else one under the warehouse."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return str(folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/_stored").rstrip("/")


def joined_to_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, total: int) -> DataFrame:
    """``rows`` joined to the one row of ``groups`` that has their ``keys``; ``size`` is the number of rows of a group.

    No task gets a large group whole: groups that hold more than one in
    MOST_LARGE of the ``total`` rows are sent to every task, and there are fewer
    than MOST_LARGE of them whatever the table.  The others meet by a shuffle.
    """
    large = F.broadcast(groups.where(F.col(size) * MOST_LARGE > total))
    by_shuffle = rows.join(large.select(*keys), keys, "left_anti").join(groups, keys)
    return rows.join(large, keys).unionByName(by_shuffle).drop(size)


def marked(rows: DataFrame, key: Column, listed: DataFrame, name: str) -> DataFrame:
    """``rows`` with a boolean column ``name``, which is false only if ``key`` is surely not in ``listed`` (one column).

    Each listed key sets one of KEY_BITS bits, so what every task gets doesn't
    grow with the table.  An exact join of the rows that remain can then leave
    the others, with all their columns, where they are.
    """
    bit = lambda c: F.pmod(F.xxhash64(c), F.lit(KEY_BITS))
    bits = listed.select(bit(F.col(listed.columns[0])).alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))).alias("_bits"))
    found = rows.withColumn("_bit", bit(key)).join(F.broadcast(bits), F.floor(F.col("_bit") / 64) == F.col("_word"), "left")
    return found.withColumn(name, F.coalesce(F.getbit("_bits", F.col("_bit") % 64) == 1, F.lit(False))).drop("_bit", "_word", "_bits")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs a reread and never a recomputation of what came before.
    The files stay, as results are read from them lazily; whoever runs the job
    empties the folder once the results are stored elsewhere.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
