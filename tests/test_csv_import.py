"""CSV cells with missing-value marks, awkward text and wrong numbers; all rows are made up for the test."""

import pytest

from tabular_insights.operators.profile import column_ranges
from tabular_insights.sources.io import MISSING_MARKS, read_csv


def test_marks_and_text_under_declared_types(spark, tmp_path):
    texts = ["plain", "  outer blanks ", 'a "quoted", word', "two\nlines", "dos\r\nlines", "back\\slash", "na", "Nan", "None", " NA"]
    lines = [",amount,note"] + [f'{i},{i}.50,"{t.replace(chr(34), chr(34) * 2)}"' for i, t in enumerate(texts)]
    lines += [f"{100 + i},{mark},{mark}" for i, mark in enumerate(MISSING_MARKS)] + ['200,"",""']
    (tmp_path / "x.csv").write_bytes("\n".join(lines).encode())
    df = read_csv(spark, str(tmp_path / "x.csv"), _types("id bigint, amount decimal(9,2)"), blank_header="id")
    assert df.dtypes == [("id", "bigint"), ("amount", "decimal(9,2)"), ("note", "string")]
    rows = {r["id"]: r for r in df.collect()}
    assert [rows[i]["note"] for i in range(len(texts))] == texts
    assert all(r["amount"] is None and r["note"] is None for i, r in rows.items() if i >= 100) and len(rows) == len(texts) + len(MISSING_MARKS) + 1


def _types(ddl):
    from pyspark.sql.types import StructType
    return StructType.fromDDL(ddl)


def test_wrong_cells_and_absent_columns_fail(spark, tmp_path):
    (tmp_path / "x.csv").write_text("a,b\n1,2\nthree,4\n")
    with pytest.raises(Exception, match="a is not int: three"):
        read_csv(spark, str(tmp_path / "x.csv"), _types("a int")).collect()
    with pytest.raises(ValueError, match="lacks the columns"):
        read_csv(spark, str(tmp_path / "x.csv"), _types("c int"))


def test_column_ranges(spark):
    df = spark.createDataFrame([(9, 0.5, "b", None), (10, 100.0, "B", None), (10, None, "é", None)], "i int, d double, `s.t` string, n string")
    found = {r["column_name"]: tuple(r)[1:] for r in column_ranges(df).collect()}
    assert found == {"i": (3, 0, 2, "9", "10"), "d": (3, 1, 2, "0.5", "100"), "s.t": (3, 0, 3, "B", "é"), "n": (3, 3, 0, None, None)}
    assert {tuple(r)[1:] for r in column_ranges(df.limit(0)).collect()} == {(0, 0, 0, None, None)}
