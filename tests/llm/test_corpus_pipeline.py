"""All corpus stages in a row on small made-up tables."""

import numpy as np
import sentencepiece

import corpus_pipeline
from flipwatch.llm.jobs import default_piece_model

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, n_lines string"


def test_documents_become_the_ids_of_what_each_stage_keeps(spark, tmp_path):
    rng = np.random.default_rng(8)
    words = lambda n: ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n)]
    own = {i: " ".join(words(60)) for i in range(12)}
    question = " ".join(words(30))
    copy = own[3].split()
    copy[20] = "other"
    texts = {i: f"Menu\n{t}" for i, t in own.items()} | {20: " ".join(copy), 21: f"So: {question}?", 22: None, 23: ""}
    rows = [(i, t, None, "site", len(t or ""), "kept") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    tables = {"documents": docs, "benchmark": spark.createDataFrame([(1, question), (2, None)], "item_id long, text string"),
              "labels": spark.createDataFrame([(1, None, 0)], "doc_id long, quality int, toxic int")}
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")

    lines = {r.doc_id: r for r in corpus_pipeline.own_lines(spark, docs, str(tmp_path)).collect()}
    assert {i: (r.text, r.n_chars, r.n_lines) for i, r in lines.items() if i in own} == {i: (t, len(t), "kept") for i, t in own.items()}

    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=default_piece_model())
    assert {i: r.ids for i, r in got.items()} == {i: library.encode(t, add_eos=True) for i, t in (own | {22: "", 23: ""}).items()}
    assert all(r.checked and r.n_tokens == len(r.ids) for r in got.values())
