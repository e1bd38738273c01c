"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.session import scratch_path


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later steps read the files, so a lost executor costs only its own tasks
    and no step is computed twice.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Size of the table that ``marked_ids`` sends to every task, in entries of one byte.
MARKS = 1 << 20


def marked_ids(ids: DataFrame) -> np.ndarray:
    """A table of fixed size that is true at ``id % MARKS`` for all given ids.

    A task can leave out most rows that a later join would drop before it sends
    them anywhere. False hits only cost time, so the table never has to grow.
    """
    marks = np.zeros(MARKS, bool)
    places = ids.select(F.pmod(F.col(ids.columns[0]), F.lit(MARKS)).cast("int").alias("place")).distinct()
    marks[places.toArrow().column(0).to_numpy()] = True
    return marks


def _checksum(links: DataFrame) -> tuple:
    row = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("s")).first()
    return row["n"], row["s"]


def _toward_least(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Point the neighbours of each node (and the node) at its least neighbour.

    ``links`` holds u > v. With ``only_smaller`` a node moves its smaller
    neighbours, otherwise its larger ones; alternating the two turns every
    component into a star around its least node in a logarithmic number of rounds.
    """
    sides = links if only_smaller else links.union(links.select(F.col("v"), F.col("u")).toDF("u", "v"))
    least = sides.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = sides.join(least, "u")
    if only_smaller:
        pairs = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m")))
    else:
        pairs = moved.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = pairs.union(least.filter("m < u").select("u", "m"))
    return pairs.filter("u > v").distinct()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Every linked node with the least node it can reach: columns ``node``, ``component``.

    ``links`` has two integer columns, in any order and with repeats; nodes
    without links are not returned. Each round is stored, so neither plans nor
    recomputation grow with the number of rounds.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    now = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v").distinct()
    now = stored(spark, now, "links")
    before = _checksum(now)
    while before[0]:
        now = stored(spark, _toward_least(_toward_least(now, False), True), "links")
        after = _checksum(now)
        if after == before:
            break
        before = after
    nodes = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(now.select(F.col("v"), F.col("v")).distinct())
