from rillet.streaming.state import VersionedTable


def test_rows_of_a_batch_are_not_gathered_to_read_them(spark, tmp_path, capsys):
    table = VersionedTable(spark, f"{tmp_path}/table", "n bigint")
    for batch in (0, 1):
        table.write(spark.range(batch, batch + 2).toDF("n"), batch)
    found = table.read_all()
    found.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert sorted(map(tuple, found.select("n", "batch").collect())) == [(0, 0), (1, 0), (1, 1), (2, 1)]
