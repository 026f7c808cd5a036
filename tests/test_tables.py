"""Stored tables: replaced as a whole or by key, and never left half-written."""

import pytest
from pyspark.sql import functions as F

from vitalflow.sources.keyed import PART, insert_new, merge_by_key, write_keyed
from vitalflow.sources.tables import read_table, refresh_table, replace_partitions


def test_a_failed_refresh_leaves_the_old_table(spark, database):
    name = f"{database}.t"
    refresh_table(spark.range(10).withColumn("p", F.col("id") % 2), name, partition_by=["p"])
    broken = spark.range(1000).select(F.when(F.col("id") == 999, F.raise_error(F.lit("made-up failure"))).otherwise("x").alias("other"))
    with pytest.raises(Exception, match="made-up failure"):
        refresh_table(broken, name)
    assert read_table(spark, name).where("p = 1").count() == 5
    # A run that stopped after it had put the old table aside: the next one finds it.
    spark.sql(f"ALTER TABLE {name} RENAME TO {name}__previous")
    with pytest.raises(Exception, match="made-up failure"):
        refresh_table(broken, name)
    assert read_table(spark, name).count() == 10


def test_a_refresh_may_read_the_table_it_replaces(spark, database):
    name = f"{database}.t"
    refresh_table(spark.range(10), name)
    assert refresh_table(spark.table(name).where("id > 3"), name).count() == 6
    assert refresh_table(spark.table(name).selectExpr("id", "id + 1 AS next"), name).columns == ["id", "next"]


def test_new_keys_are_looked_up_in_their_own_parts(spark, database):
    name = f"{database}.users"
    write_keyed(spark.range(0, 1000).select("id", F.lit("old").alias("v")), name, "id", parts=16)
    batch = spark.createDataFrame([(5, "new"), (2000, "new"), (None, "new")], "id long, v string")
    for _ in range(2):  # a repeated batch adds nothing
        insert_new(spark, batch, name, "id")
    table = read_table(spark, name)
    assert table.count() == 1001 and {r.v for r in table.where("id in (5, 2000)").collect()} == {"old", "new"}
    files = {r[0] for r in table.where(F.col(PART) == table.where("id = 5").first()[PART]).select(F.input_file_name()).distinct().collect()}
    assert 0 < len(files) < 16
    refresh_table(spark.range(3), f"{database}.plain")
    with pytest.raises(ValueError, match="not stored by key"):
        insert_new(spark, batch, f"{database}.plain", "id")


def test_merging_rewrites_the_touched_parts_only(spark, database):
    name = f"{database}.state"
    write_keyed(spark.range(0, 1000).select("id", F.lit(1).alias("v")), name, "id", parts=16)

    def files():
        return {r.f for r in read_table(spark, name).select(F.input_file_name().alias("f")).distinct().collect()}

    before, batch = files(), spark.createDataFrame([(5, 7), (5, 3), (2000, 2)], "id long, v int")
    for _ in range(2):
        touched = merge_by_key(spark, batch, name, lambda rows: rows.groupBy("id").agg(F.max("v").alias("v")))
        assert 1 <= len(touched) <= 2
    assert len(before - files()) == len(touched)
    found = {r.id: r.v for r in read_table(spark, name).collect()}
    assert len(found) == read_table(spark, name).count() == 1001 and (found[5], found[6], found[2000]) == (7, 1, 2)
    write_keyed(spark.range(0), f"{database}.empty", "id")
    merge_by_key(spark, spark.range(3), f"{database}.empty", lambda rows: rows.distinct())
    assert read_table(spark, f"{database}.empty").count() == 3


def test_partitions_are_replaced_without_reading_the_new_rows_back(spark, database):
    name, context = f"{database}.t", spark.sparkContext
    refresh_table(spark.range(12).select("id", (F.col("id") % 6).alias("p")), name, partition_by=["p"])

    def jobs(group, write):
        context.setJobGroup(group, group)
        write()
        context.setLocalProperty("spark.jobGroup.id", None)
        return len(context.statusTracker().getJobIdsForGroup(group))

    new = spark.range(100, 104).select("id", (F.col("id") % 4 + 3).alias("p"))  # parts 3 to 6, of which 6 is new
    alone = jobs(f"{name} alone", lambda: new.hint("rebalance", F.col("p")).write.format("noop").mode("overwrite").save())
    assert jobs(f"{name} replaced", lambda: replace_partitions(new, name, "p", [2, 3, 4, 5, 6])) == alone
    assert sorted((r.p, r.id) for r in read_table(spark, name).collect()) == [
        (0, 0), (0, 6), (1, 1), (1, 7), (3, 100), (4, 101), (5, 102), (6, 103)]
