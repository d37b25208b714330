"""A passenger holding a third of all tickets is spread across tasks, however many tickets there are."""

import re

from pyspark.sql import functions as F

from aerostar.plans import facts
from aerostar.plans.marts import Marts
from aerostar.plans.warehouse import plan_text

# Sizes as on a cluster, scaled down to small rows.
SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8KB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.shuffle.partitions": "160",
}


def _with_settings(spark, settings, body):
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        return body()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _tickets(spark, n):
    # Made-up tickets: passenger 0 (a group booking) holds a third of them.
    # More tickets come in more files, as they do in a stored table.
    return (spark.range(n, numPartitions=n // 3000)
            .select(F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("passid"),
                    (F.col("id") % 500).alias("flightid"),
                    (F.xxhash64("id") % 1_000_000_000).cast("decimal(12,2)").alias("totalpaid")))


def _largest_task(df):
    # The amounts are summed so that the join carries them.
    tasks = df.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n"), F.sum("totalpaid").alias("paid"))
    return tasks.agg(F.max("n"), F.sum("n"), F.sum("paid")).first()[:2]


def test_no_task_gets_far_more_than_an_even_share_at_either_size(spark):
    def staged(n):
        legs = spark.range(500).select(
            F.col("id").alias("flightid"), F.lit(None).cast("date").alias("flightdate"),
            F.lit(80).cast("decimal(12,2)").alias("fare"), F.lit(1).cast("long").alias("sourceairportid"),
            F.lit(2).cast("long").alias("destairportid"), F.lit(3).cast("long").alias("airlineid"),
            F.lit("A").alias("sourcecountry"), F.lit("B").alias("destcountry"))
        passengers = spark.range(n).select(F.col("id").alias("passid"), F.lit(30).cast("long").alias("age"))
        return _largest_task(facts.stage_transactions_from_legs(_tickets(spark, n), legs, passengers))

    def body():
        small, rows = staged(60_000)
        large, more_rows = staged(600_000)
        assert (rows, more_rows) == (60_000, 600_000)
        # An unsplit passenger would be 53 times an even share.
        assert small < 4 * rows / 160 and large < 4 * more_rows / 160, (small, large)

    _with_settings(spark, SMALL_PARTITIONS, body)


def test_tables_that_grow_are_never_sent_whole_through_the_driver(spark, tiny_dir):
    # These small tables would be, if their size decided.
    marts = Marts.from_dir(spark, tiny_dir)
    for staged, keys in ((marts.staged_transactions, ("passid", "flightid", "routeid")), (marts.staged_memberships, ("passid",))):
        plan = plan_text(staged, "simple")
        for key in keys:
            assert re.search(rf"ShuffledHashJoin \[{key}#", plan), (key, plan)
