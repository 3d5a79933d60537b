"""SparkSession setup for running the jobs locally. On a cluster, use the provided session instead."""

from pyspark.sql import SparkSession


def create_local_session(
    cores: int | str = "*", memory: str = "8g", **extra_conf: str
) -> SparkSession:
    """Create a local SparkSession with the web UI disabled. ``extra_conf`` adds or overrides Spark options."""
    default_conf = {
        "spark.driver.memory": memory,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("staymatch")
    return builder.config(map=default_conf | extra_conf).getOrCreate()
