"""Stages judge each row by itself, also where doc_ids are null or repeated."""

import corpus_pipeline

ONE = "the quick brown fox jumps over the lazy dog while seven wizards brew a strong potion near the old mill"
TWO = "a train of twelve wagons left the harbour before dawn and reached the border when the fog had lifted"


def kept(stage, spark, rows, folder=""):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted(map(tuple, stage(spark, docs, folder).collect()), key=str)


def test_one_row_of_each_group_stays(spark):
    assert kept(corpus_pipeline.near_duplicates, spark, [(7, ONE), (3, ONE), (3, ONE), (None, ONE), (3, TWO)]) == [
        (3, TWO), (3, ONE)]
    assert kept(corpus_pipeline.near_duplicates, spark, [(None, ONE), (None, ONE), (None, TWO)]) == [
        (None, TWO), (None, ONE)]


def test_only_contaminated_rows_go(spark, tmp_path):
    spark.createDataFrame([(1, ONE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert kept(corpus_pipeline.decontamination, spark, [(1, ONE), (1, TWO), (None, ONE), (None, TWO)], str(tmp_path)) == [
        (1, TWO), (None, TWO)]


def test_columns_of_any_name_survive(spark, tmp_path):
    spark.createDataFrame([(1, ONE[::-1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    names = ["_row", "row", "document", "kept", "ledger", "spans", "redacted", "component_id", "n_words", "a.b"]
    # Made-up text with a made-up address; long enough for the quality rules.
    text = (f"{ONE.capitalize()}. {TWO.capitalize()}. Nobody on board had slept, but the guard knew every "
            "station by its lamps. Questions about lost luggage go to ann@example.org until the end of May.")
    row = (5, text, len(text), *range(len(names)))
    docs = spark.createDataFrame([row], "doc_id long, text string, n_chars int, " + ", ".join(f"`{n}` int" for n in names))
    for stage in (corpus_pipeline.quality, corpus_pipeline.near_duplicates, corpus_pipeline.decontamination):
        result = stage(spark, docs, str(tmp_path))
        assert result.columns == docs.columns and list(map(tuple, result.collect())) == [row]
    clean = corpus_pipeline.personal_data(spark, docs, str(tmp_path))
    (found,) = clean.collect()
    assert clean.columns == docs.columns and tuple(found)[3:] == row[3:]
    assert "ann@example.org" not in found.text and found.n_chars == len(found.text)
