"""End-to-end corpus pipeline tests. The injected duplicates, passages and insults are synthetic test data."""

import corpus_pipeline
from tests.builders import read_rows
from tests.llm.corpora import INSULTS, SCHEMAS, generate_text, write_corpus


def test_each_stage_removes_only_its_target_documents(spark, tmp_path, out_dir):
    texts = {seed: generate_text(seed, 150) for seed in range(1, 101)}
    toxic = {
        seed: f"{generate_text(seed, 80)} {INSULTS[seed % 3]}"
        for seed in range(200, 230)
    }
    duplicates = {300: texts[1], 301: f"{texts[2]} with a new end"}
    repeated_passages = {
        400: f"{generate_text(400, 90)}\n{generate_text(3, 60)}",
        401: generate_text(4, 60),
    }
    contaminated = {500: f"{generate_text(500, 70)} {generate_text(999, 12)}"}
    texts |= toxic | duplicates | repeated_passages | contaminated
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "xx", "web", len(text)) for doc_id, text in texts.items()
        ],
        labels=[(doc_id, 1, int(doc_id in toxic)) for doc_id in range(222)],
        benchmark=[(1, generate_text(999, 30))],
    )
    packed_df = corpus_pipeline.run(spark, data_dir, out_dir)

    remaining_ids = set(texts)
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, (toxic, duplicates, [401], contaminated)
    ):
        rows, remaining_ids = read_rows(out_dir, stage_name), remaining_ids - set(
            dropped_ids
        )
        assert sorted(row["doc_id"] for row in rows) == sorted(remaining_ids)
        assert list(rows[0]) == SCHEMAS["documents"].names
    texts[400] = generate_text(400, 90)
    assert all(
        (row["text"], row["n_chars"]) == (texts[row["doc_id"]], len(row["text"]))
        for row in rows
    )
    assert {row.doc_id for row in packed_df.collect()} == remaining_ids


def test_handles_edge_case_and_empty_tables(spark, odd_corpus, empty_corpus):
    assert {row.doc_id for row in corpus_pipeline.run(spark, odd_corpus).collect()} >= {
        1,
        10,
        11,
        *range(22, 50),
    }
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
