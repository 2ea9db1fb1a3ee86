"""Small DataFrames built from in-memory rows."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Create a DataFrame from literal rows, filling missing values with null.

    The rows are embedded in the query plan, so their size is known and no Python worker is needed.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )
