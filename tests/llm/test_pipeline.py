"""End-to-end corpus pipeline tests. All injected documents, including the abusive one, are synthetic."""

import corpus_pipeline
from quartermill.llm.queries import read_corpus
from quartermill.sources.scratch import create_small_dataframe, stage
from tests.compare import rows_of
from tests.llm.corpus import generate_text, read_parquet_rows, with_conflicting_columns

ABUSIVE, ORIGINAL, COPY, NEAR_COPY, LEAK, LONG, NULL, EMPTY = range(1_000, 1_008)


def collect_doc_ids(docs_df):
    return [doc_id for (doc_id,) in rows_of(docs_df.select("doc_id"))]


def test_each_stage_removes_expected_injected_documents(spark, data_dir):
    text = generate_text(1, 2_000)
    benchmark_text = read_parquet_rows(data_dir, "benchmark")[0]["text"]
    texts = [
        f"{generate_text(0, 99)}. You idiot!",
        text,
        text.upper(),
        f"{text} end",
        f"{generate_text(2, 99)} {benchmark_text}",
    ]
    rows = [
        *enumerate([*texts, generate_text(3, 100_000), None, ""], start=ABUSIVE),
        (ORIGINAL, text),
        (None, "nameless"),
    ]
    injected_df = create_small_dataframe(spark, rows, "doc_id long, text string")
    docs_df = read_corpus(spark, data_dir, "documents").unionByName(
        injected_df, allowMissingColumns=True
    )
    docs_df = with_conflicting_columns(
        docs_df, "score", "fingerprint", "term", "probability", "key"
    )
    input_dtypes, removed_ids = docs_df.dtypes, {}

    for stage_name, transform in corpus_pipeline.STAGES:
        ids_before = set(collect_doc_ids(docs_df))
        docs_df = stage(transform(spark, docs_df, data_dir), "test")
        removed_ids[stage_name] = ids_before - set(collect_doc_ids(docs_df))
        assert docs_df.dtypes == input_dtypes + [
            ("shard", "int"),
            ("slot", "bigint"),
        ] * (stage_name == "sharding")

    injected_ids = {doc_id for doc_id, _ in rows}
    assert removed_ids["toxicity"] & injected_ids == {ABUSIVE}
    assert removed_ids["simhash_near_dedup"] & injected_ids == {
        COPY,
        NEAR_COPY,
        EMPTY,
        None,
    }
    assert removed_ids["decontamination"] & injected_ids == {LEAK}
    assert len(removed_ids["mixing"]) > 20 and not removed_ids["sharding"]
    assert len(set(collect_doc_ids(docs_df))) == docs_df.count() > 40


def test_empty_corpus_produces_no_shards(spark, data_dir, tmp_path):
    for table_name in ("documents", "labels", "benchmark"):
        read_corpus(spark, data_dir, table_name).limit(0).write.parquet(
            str(tmp_path / f"{table_name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
