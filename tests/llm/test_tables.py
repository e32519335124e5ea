"""The tables between stages keep rows and columns, also when there are none."""

from ratewise.llm.tables import write_and_reread


def test_write_and_reread(spark):
    df = spark.createDataFrame([(1, None), (1, None), (None, "x")], "a long, b string")
    for rows in (df, df.limit(0)):
        stored = write_and_reread(rows, "t")
        assert stored.columns == ["a", "b"] and stored.count() == rows.count()
