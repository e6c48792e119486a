"""Spark session configurations for the test suite."""

from spokehouse import settings

# Tuned for thousands of tiny queries that finish too quickly to benefit from the C2 JIT compiler.
SMALL_SESSION_CONF = {
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn384m -XX:MetaspaceSize=512m"
        " -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
}

# Exercise large-table code paths on small inputs by disabling broadcasts and forcing key salting.
SIMULATED_LARGE_DATA_CONF = {
    settings.BROADCAST_BYTES_KEY: -1,
    settings.ROWS_PER_TASK_KEY: 20,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

# A session time zone with daylight saving time, which must not affect any result.
NON_UTC_TIMEZONE_CONF = {"spark.sql.session.timeZone": "America/New_York"}
