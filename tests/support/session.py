"""Local SparkSession setup for the tests."""

from pyspark.sql import SparkSession

from tickwire.session import build_session


def local_session() -> SparkSession:
    conf = {
        "spark.driver.memory": "6g",
        # The tests run many plans on small inputs, where the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "3",
        # Use a large, half-hour UTC offset with daylight saving time to expose time zone dependencies.
        "spark.sql.session.timeZone": "Australia/Adelaide",
        # Small enough for groups to span multiple Arrow batches.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks once to mimic cluster behaviour.
    spark = build_session("local[*, 2]", conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark
