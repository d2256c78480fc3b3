"""Steps that several corpus jobs share: intermediate tables, text matches with positions, connected components."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderweave.session import checkpoint_dir, ship_package

MATCH_BLOCK = 128


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder, by any path that Spark can read."""
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared checkpoint folder that nothing else uses."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``new_folder`` named and this run filled, together with shuffle files no plan needs."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    spark._jvm.System.gc()  # shuffle files go when the driver collects the plans that made them


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the written table.

    Cuts the lineage: whatever reads the result again costs a scan, also after
    an executor is lost, and never runs the steps before it a second time.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def using(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def matches_with_positions(text: Column, pattern: str, value_group: int = 0) -> Column:
    """Leftmost non-overlapping matches of a regular expression in one text.

    Returns an array of (start, end, match, value): code points with the end
    exclusive, the whole match, and the text of ``value_group``.  Empty for
    null texts and texts without a match.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    between = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start:int,end:int,match:string,value:string>>")

    def step(done: Column, item: Column) -> Column:
        start = done["at"] + F.length(item["before"])
        end = start + F.length(item["match"])
        row = F.struct(start.alias("start"), end.alias("end"), item["match"].alias("match"), item["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["rows"], F.array(row)).alias("rows"))

    def placed(block: Column, at: Column) -> Column:
        return F.aggregate(block, F.struct(at.alias("at"), none.alias("rows")), step, lambda done: done["rows"])

    def sizes_before(blocks: Column) -> Column:
        """Where each block starts, and the end of the last."""

        def size(block: Column) -> Column:
            return F.aggregate(block, F.lit(0), lambda n, item: n + F.length(item["before"]) + F.length(item["match"]))

        return F.aggregate(blocks, F.array(F.lit(0)), lambda ends, block: F.concat(ends, F.array(F.element_at(ends, -1) + size(block))))

    def in_blocks(items: Column) -> Column:
        # growing an array copies it, so positions are counted within blocks
        firsts = F.sequence(F.lit(1), F.size(items), F.lit(MATCH_BLOCK))
        return F.transform(firsts, lambda first: F.slice(items, first, MATCH_BLOCK))

    def rows(blocks: Column) -> Column:
        starts = sizes_before(blocks)
        return using(starts, lambda at: F.flatten(F.transform(blocks, lambda block, i: placed(block, F.get(at, i)))))

    items = F.filter(
        F.arrays_zip(between.alias("before"), found.alias("match"), values.alias("value")),
        lambda x: x["match"].isNotNull(),
    )
    return F.when(text.rlike(pattern), using(using(items, in_blocks), rows)).otherwise(none)


def _links(df: DataFrame) -> DataFrame:
    return df.filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph with one row (a, b) per edge.

    Returns (node, root) for every node that has an edge to another node; root
    is the smallest node of its component.  Alternates the large-star and
    small-star steps, which replace each node's edges by edges to its smallest
    neighbour, until nothing changes.  The number of edges never grows, and a
    node with very many neighbours is only ever aggregated partially or joined
    to one row.  Every round is written to the checkpoint folder.
    """
    links = materialize(_links(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        seen = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "least")
        large = materialize(
            _links(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))), "large"
        )
        least = materialize(large.groupBy("a").agg(F.min("b").alias("m")), "least")
        hooked = large.join(least, "a").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
        links = materialize(_links(hooked.union(least.select("a", F.col("m").alias("b")))), "links")
