import re

from tests.comparison import assert_same_rows
from txrisk.plans.inspection import run_table_description


def test_distinct_counts_use_single_column_scans(spark, tmp_path, capsys):
    columns = "id", "string(id % 3) AS text", "int(NULL) AS absent", "id / 2 AS half"
    spark.range(10).selectExpr(*columns).write.parquet(f"{tmp_path}/table")
    column_stats = run_table_description(spark, f"{tmp_path}/table")
    column_stats.explain("formatted")
    read_schemas = set(re.findall(r"ReadSchema: struct<(.*)>", capsys.readouterr().out))
    assert {"id:bigint", "text:string", "absent:int"} <= read_schemas
    expected = [("id", 10), ("text", 3), ("absent", 0), ("half", None)]
    assert_same_rows(column_stats.select("column_name", "distinct_count"), expected)


def test_table_with_only_double_columns_has_no_distinct_counts(spark, tmp_path):
    spark.range(4).selectExpr("id / 2 AS half").write.parquet(f"{tmp_path}/table")
    (row,) = run_table_description(spark, f"{tmp_path}/table").collect()
    assert (row["row_count"], row["distinct_count"], row["max_value"]) == (4, None, 1.5)
