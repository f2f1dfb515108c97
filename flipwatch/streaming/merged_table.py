"""Tables that streams keep up to date by adding changes.

Every micro-batch adds a folder of changed rows, and readers merge the changes of each
key.  Nothing is overwritten or deleted: a crash leaves an incomplete folder that readers
skip, and a repeated micro-batch adds changes that make no difference.  From time to time
the merged rows are written as a whole, and readers start from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class MergedTable:
    """A table of changes under ``path`` and the function that merges them.

    ``merge`` turns changes into one row for each key, with the same columns.  The order
    and repetition of changes must not matter to it, nor whether some are merged already.
    """

    def __init__(self, path: str, schema: str, merge: Callable[[DataFrame], DataFrame], whole_every: int = 50):
        self.path, self.schema, self.merge, self.whole_every = path, schema, merge, whole_every

    def _complete(self, spark: SparkSession) -> list[str]:
        """Names of the folders that were written to their end, in order of their micro-batches."""
        marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/*/_SUCCESS")
        found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
        return sorted(f.getPath().getParent().getName() for f in found or [])

    def changes(self, spark: SparkSession) -> DataFrame:
        """The newest whole table and all changes since."""
        names = self._complete(spark)
        start = max((i for i, n in enumerate(names) if n.endswith("-whole")), default=0)
        if not names:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[f"{self.path}/{n}" for n in names[start:]])

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as it is now."""
        return self.merge(self.changes(spark))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add the changes of a micro-batch, merged."""
        self.append(self.merge(rows), batch_id)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add the changes of a micro-batch as they are, for readers that want each of them."""
        name = f"{self.path}/{batch_id:012d}"
        rows.write.parquet(f"{name}-a-{uuid.uuid4().hex}")
        if (batch_id + 1) % self.whole_every == 0:
            self.read(rows.sparkSession).write.parquet(f"{name}-b-{uuid.uuid4().hex}-whole")
