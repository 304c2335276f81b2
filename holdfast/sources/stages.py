"""Stage checkpoints that persist across runs to avoid recomputation."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.files import is_write_complete
from holdfast.sources.tables import write_table

logger = logging.getLogger(__name__)


class StageCheckpoints:
    """Persist the output of a job's stages so that reruns skip completed stages.

    The directory name must uniquely identify the inputs, for example by including their ``fingerprint``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def result(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the stage's checkpoint, computing and writing it first if it is missing or incomplete."""
        path = f"{self._folder}/{name}"
        if is_write_complete(self._spark, path):
            logger.info("Reusing the finished stage %s", name)
            return self._spark.read.parquet(path)
        return write_table(compute(), path)
