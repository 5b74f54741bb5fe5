"""Set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tagged(dfs: Sequence[DataFrame], tag: str = "source") -> DataFrame:
    """Bag union of differently shaped tables, each row tagged with its input's position.

    Columns are matched by name; a column missing from an input is null there.
    """
    tagged = [df.withColumn(tag, F.lit(i).cast("int")) for i, df in enumerate(dfs)]
    result = tagged[0]
    for other in tagged[1:]:
        result = result.unionByName(other, allowMissingColumns=True)
    columns = [c for c in result.columns if c != tag] + [tag]
    return result.select(*columns)
