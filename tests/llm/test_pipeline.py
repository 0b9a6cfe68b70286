"""All stages of the corpus pipeline on small rows made up for the test."""

import random

import corpus_pipeline


def write_tables(spark, folder, docs):
    # Names of columns that the stages use themselves must not disturb them.
    schema = "doc_id bigint, text string, overlap string, verdict string, quality string, id int"
    rows = [(i, text, "o", "v", "q", 1) for i, text in docs]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2) for i, _ in docs if i is not None and i < 200]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")


def test_stages_keep_clean_texts_once(spark, scratch):
    draw = random.Random(1)
    words = ["the", "of", "and", "to"] * 40 + [f"{a}{b}{c}er" for a in "bcdfgl" for b in "aeiou" for c in "nrst"]

    def sentence():
        return " ".join(draw.choices(words, k=9)).capitalize() + "."

    def text():
        return "\n".join(sentence() for _ in range(12))

    docs = [(i, text() if i % 2 else "&&& ### $$$ " * 40) for i in range(200)]
    question = text()
    long = "\n".join(sentence() for _ in range(20_000))
    docs += [(301, docs[1][1]), (303, question), (305, long), (307, None), (309, ""), (311, "\n" * 1_000_000), (None, text())]
    write_tables(spark, scratch, docs)
    items = [(1, question), (2, None)]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert kept >= set(range(1, 200, 2)) | {305, None} and not kept & {*range(0, 200, 2), 301, 303, 307, 309, 311}


def test_an_empty_table_gives_no_sequences(spark, scratch):
    write_tables(spark, scratch, [])
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
