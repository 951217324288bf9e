"""Results do not depend on the time zone of the machine that plans them."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from quoteline.operators.ewma import ewma

PROGRAM = """
import sys
from pyspark.sql import SparkSession, functions as F
from quoteline.operators.sequence import with_previous
from quoteline.plans import bar_jobs

spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
    .config("spark.sql.shuffle.partitions", "4").config("spark.sql.session.timeZone", "UTC")
    .config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())
bars = bar_jobs.bar_scan(spark, sys.argv[1], as_of="2026-03-20 05:00:00")
times = spark.range(200).select(F.lit("a").alias("k"), F.timestamp_seconds(F.col("id") * 60).alias("t"))
previous = with_previous(times, ["k"], ["t"], ["t"], partitions=8)
steps = previous.select((F.unix_seconds("t") - F.unix_seconds("prev_t")).alias("s")).groupBy("s").count()
print("RESULT", bars.count(), bars.agg(F.sum("bar_seq")).first()[0], sorted(map(str, map(tuple, steps.collect()))))
"""


def test_same_results_in_tokyo(tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    results = set()
    for zone in ("UTC", "Asia/Tokyo"):
        done = subprocess.run(
            [sys.executable, "-c", PROGRAM, data, str(tmp_path / zone.replace("/", "-"))],
            env=os.environ | {"TZ": zone, "PYTHONPATH": root}, capture_output=True, text=True, timeout=240,
        )
        results.add(next((x for x in done.stdout.splitlines() if x.startswith("RESULT")), done.stderr[-2000:]))
    assert len(results) == 1, results
    assert "(60, 199)" in results.pop()


def test_ewma_keeps_far_dates(spark):
    times = ["0001-01-01 00:00:00", "2026-03-02 00:00:00", "9999-12-31 00:00:00"]
    ticks = spark.createDataFrame([(0, i, "A", t, 10.0) for i, t in enumerate(times)], "partition int, offset long, symbol string, t string, price double")
    rows = ewma(ticks.select("partition", "offset", "symbol", F.to_timestamp("t").alias("timestamp"), "price"))
    got = rows.select("offset", F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("t"), F.round("ewma", 9).alias("ewma")).orderBy("offset").collect()
    assert [(r["t"], r["ewma"]) for r in got] == [(t, 10.0) for t in times]
