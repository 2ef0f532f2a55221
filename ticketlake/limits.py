"""Cluster-dependent size limits. Each is a Spark session setting that doesn't affect results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Number of rows a single task is always allowed to process. Smaller groups are never split.
MIN_TASK_ROWS = Limit("spark.ticketlake.minTaskRows", 200_000)
# Maximum size of a broadcast lookup table.
MAX_BROADCAST_BYTES = Limit("spark.ticketlake.maxBroadcastBytes", 32 * 2**20)
# Maximum size of the JSON-serialized routing rules sent to every task.
MAX_RULE_BYTES = Limit("spark.ticketlake.maxRuleBytes", 32 * 2**20)
# Maximum number of entries the publisher sends between audit saves.
MAX_PUBLISH_ROWS = Limit("spark.ticketlake.maxPublishRows", 100_000)
# Maximum bytes read from files per micro-batch, which bounds reprocessing after a failure.
MAX_BATCH_BYTES = Limit("spark.ticketlake.maxBatchBytes", 512 * 2**30)
