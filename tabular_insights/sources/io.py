"""CSV exports under declared types, and tables laid out in named partitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..workspace import store_table

# Cells that stand for a missing value.
MISSING_MARKS = ("", "NA", "N/A", "#N/A", "NULL", "null", "NaN", "nan", "n/a")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             missing: Sequence[str] = MISSING_MARKS, blank_header: str = "_c0") -> DataFrame:
    """Read CSV files with a header; cells that equal a missing-value mark become NULL.

    Quoted cells may hold commas, doubled quotes and line breaks, and other text
    comes back as it is.  Cells are read as text first, so that a mark never
    meets a number column, and then take the types that ``schema`` declares by
    column name; other columns stay text.  A cell that doesn't fit its type, or a
    declared column that the files lack, fails the job.  A blank first header is
    named ``blank_header``.  As quotes may span lines, each file is read by one
    task: large exports should come in several files.
    """
    text = spark.read.options(header=True, multiLine=True, escape='"', mode="FAILFAST").csv(path)
    if text.columns and text.columns[0] == "_c0":
        text = text.withColumnRenamed("_c0", blank_header)
    declared = {f.name: f.dataType for f in schema or []}
    absent = [c for c in declared if c not in text.columns]
    if absent:
        raise ValueError(f"{path} lacks the columns {absent}")
    known = text.replace(list(missing), None)
    return known.withColumns({c: _typed(c, t) for c, t in declared.items() if not isinstance(t, T.StringType)})


def _typed(column: str, data_type: T.DataType) -> Column:
    value = F.col(f"`{column}`")
    typed = value.try_cast(data_type)
    wrong = F.raise_error(F.concat(F.lit(f"{column} is not {data_type.simpleString()}: "), value))
    return F.when(value.isNotNull() & typed.isNull(), wrong.cast(data_type)).otherwise(typed)


def write_list_partitioned(df: DataFrame, col: str, lists: Mapping[str, Sequence], table_dir: str,
                           label: str = "partition_name") -> DataFrame:
    """Lay a table out in named partitions, each defined by a list of values of ``col``.

    A value in no list fails the job instead of being dropped.
    """
    lookup = F.create_map(*[x for name, values in lists.items() for v in values for x in (F.lit(v), F.lit(name))])
    named = df.withColumn(label, F.when(F.map_contains_key(lookup, F.col(col)), F.element_at(lookup, F.col(col)))
                          .otherwise(F.raise_error(F.concat(F.lit(f"{col} value without a partition: "),
                                                            F.col(col).cast("string")))))
    return store_table(named, table_dir, [label])
