import corpus_pipeline
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_prose


def write_tables(spark, output_dir, rows):
    documents(spark, rows, "lang", "kept", "score").write.parquet(
        f"{output_dir}/documents.parquet"
    )
    spark.createDataFrame([], "doc_id LONG, toxic INT").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_each_stage_filters_previous_stage_output(spark, tmp_path, monkeypatch):
    clean = [(n, generate_prose(n)) for n in range(100, 130)] + [
        (130, generate_prose(130, 5_000))
    ]
    low_quality = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "### ".join(generate_prose(50).split())),
    ]
    # Synthetic insult. It has the lowest ID in its duplicate group but is dropped before dedup.
    toxic = [(60, f"{generate_prose(100)} You idiot.")]
    duplicates = [
        (200, generate_prose(100)),
        (201, f"{generate_prose(101)} The end."),
        (102, generate_prose(102)),
    ]
    input_dir = write_tables(spark, tmp_path, clean + low_quality + toxic + duplicates)
    stage_input_ids = []

    def spy_on_stage(stage):
        def run(session, docs, sf_dir):
            assert docs.columns == ["doc_id", "text", "lang", "kept", "score"]
            stage_input_ids.append(sorted(row.doc_id for row in docs.collect()))
            return stage(session, docs, sf_dir)

        return run

    stages = [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    chunks = corpus_pipeline.run(spark, input_dir).collect()
    expected_inputs = [
        clean + low_quality + toxic + duplicates,
        clean + toxic + duplicates,
        clean + duplicates,
        clean,
    ]
    assert stage_input_ids == [
        sorted(doc_id for doc_id, _ in rows) for rows in expected_inputs
    ]
    assert (
        sorted(chunk.doc_id for chunk in chunks if chunk.piece == 0)
        == stage_input_ids[-1]
    )


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
