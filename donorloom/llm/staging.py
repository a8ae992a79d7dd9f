"""Tables that a job writes between its steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir


class Stage:
    """Written copies of intermediate tables in the cluster's shared checkpoint folder.

    A written table cuts the lineage, so losing an executor repeats one step
    and not the whole job.  :meth:`clear` removes the folder that this object
    made, once nothing reads it any more; tables behind a lazily returned
    result stay.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{checkpoint_dir(spark).rstrip('/')}/stage-{uuid.uuid4().hex}"
        self.count = 0

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{self.count}-{name}"
        self.count += 1
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
