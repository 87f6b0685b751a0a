from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import ODD, documents, prose


def test_each_stage_takes_out_its_own_documents(spark, tmp_path):
    clean = {i: prose(i, 200) for i in range(30)} | {3: prose(3, 4_000, vocabulary=4_000)}
    near = clean[3].split()
    near[-1] = "changed"
    item = prose(5000, 25)
    # Made-up junk, which no trusted document looks like.
    junk = {60 + i: " ".join(f"{w}***%%%" for w in prose(i, 90).split()) for i in range(6)}
    rows = clean | {40: clean[1], 41: clean[2] + " ", 42: " ".join(near), 50: f"{prose(51, 90)} {item} {prose(52, 90)}"} | junk
    documents(spark, [*rows.items(), *ODD]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in clean], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        columns, docs = docs.columns, spark.read.parquet(f"{tmp_path}/{number}")
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert number == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
    assert not left[0] & set(junk) and set(rows) - set(junk) <= left[0]
    assert left[0] - left[1] >= {40, 2} and 41 in left[1]
    assert left[1] - left[2] >= {42}
    assert left[2] - left[3] == {50}
    assert left[4] == left[3] >= set(clean) - {2}


def test_rows_without_an_id_or_with_a_shared_one_are_judged_by_themselves(spark, tmp_path):
    item, long = prose(5000, 25), prose(3, 4_000, vocabulary=4_000)
    near = f"{long.rsplit(' ', 1)[0]} changed"
    leak = f"{prose(51, 90)} {item} {prose(52, 90)}"
    clean = [(None, prose(1, 200)), (None, prose(2, 200)), (7, prose(4, 200)), (8, prose(5, 200)), (9, prose(6, 200))]
    copies = [(None, clean[3][1]), (7, clean[3][1]), (None, clean[0][1]), (None, clean[0][1])]
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [*clean, *copies, (1, long), (None, near), (7, near + " again"), (None, leak), (9, leak + " more")]
    docs = documents(spark, rows)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[1:4]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
    left = sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)
    assert left == sorted([*clean[:3], (7, clean[3][1]), clean[4], (1, long)], key=str)


def test_of_near_copies_without_ids_one_stays(spark, tmp_path):
    long = prose(3, 4_000, vocabulary=4_000)
    docs = documents(spark, [(None, long), (None, f"{long} changed"), (None, prose(1, 200))])
    assert corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path)).count() == 2


def test_members_of_groups_are_never_broadcast(spark, tmp_path, monkeypatch, capsys):
    steps = []
    monkeypatch.setattr("corpus_pipeline.stored", lambda df, name: steps.append(df) or df)
    corpus_pipeline.one_of_each_group(spark, documents(spark, [prose(1, 200)] * 2 + [prose(2, 200)]), str(tmp_path))
    assert len(steps[0].collect()) == 2
    steps[0].explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_columns_of_any_name_survive_every_stage(spark, tmp_path):
    names = ["row_key", "gone_key", "key", "row", "digest", "kept", "component_id", "order", "fingerprint"]
    docs = documents(spark, [(1, prose(1, 200)), (1, prose(1, 200)), (2, prose(1, 200)), (3, prose(2, 200)), *ODD])
    docs = docs.drop(*names).select("*", *[F.lit(i).alias(name) for i, name in enumerate(names)])
    spark.createDataFrame([(1, prose(3, 25))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[1:4]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        columns, docs = docs.columns, spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.columns == columns
        assert docs.where("doc_id in (1, 2, 3)").count() == 2
        assert docs.select(*names).distinct().collect() == [tuple(range(len(names)))]


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
