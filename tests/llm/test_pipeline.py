"""The corpus pipeline on a few documents made up for the test."""

import corpus_pipeline
from trailkit.llm.common import new_folder

GOOD = "Some plain words of a text that nobody repeats, number {} of them all, with an end and a stop."


def test_each_stage_drops_its_own_and_keeps_the_rest(spark):
    rows = [(i, GOOD.format(" ".join(f"{w}{i}" for w in "abcdefgh"))) for i in range(8)]
    rows += [(8, rows[0][1].upper()), (9, rows[1][1] * 6), (10, rows[1][1] * 6 + " more")]
    rows += [(11, "one two three four five six seven eight nine ten eleven"), (12, None), (12, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as lang", "'y' as _n_chars")
    folder = new_folder(spark, "tables")
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, rows[11][1])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "_n_chars"]
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left[0] == [*range(13), 12]
    assert left[1] == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12]
    # A text repeated within one document has few shingles besides its own.
    assert left[2] == [1, 2, 3, 4, 5, 6, 7, 8, 11, 12]
    assert left[3] == [1, 2, 3, 4, 5, 6, 7, 8, 12]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert sorted({r.doc_id for r in packed.collect()}) == left[3]
