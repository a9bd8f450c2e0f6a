"""Counts the shuffle files that a session keeps on disk."""

import time


def count_shuffle_files(spark) -> int:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(i).getName().startswith("shuffle_") for i in range(files.size()))


def leaves_no_more_than(spark, before: int, seconds: int = 10) -> bool:
    """Files are deleted in the background, so this waits for them a little."""
    for _ in range(seconds * 5):
        if count_shuffle_files(spark) <= before:
            return True
        time.sleep(0.2)
    return False
