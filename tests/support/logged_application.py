"""A small Spark application that writes a real event log to the directory given as its first argument."""

import contextlib
import sys

from pyspark.errors import ArithmeticException
from pyspark.sql import SparkSession

if __name__ == "__main__":
    log_folder, output_folder = sys.argv[1:]
    settings = {
        "spark.app.name": "shop",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": log_folder,
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.enabled": "false",
        # Fake credential, under a key that Spark's built-in redaction does not match.
        "spark.shop.credential": "opensesame",
    }
    spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
    spark.range(1000).selectExpr("id % 10 AS key").groupBy("key").count().write.csv(
        output_folder
    )
    spark.sparkContext.setJobDescription("SELECT 1 / id FROM range(5)")
    with contextlib.suppress(ArithmeticException):
        spark.sql("SELECT 1 / id FROM range(5)").collect()
    spark.stop()
