"""Tests for toxicity scoring and training. All insults and threats are synthetic test data."""

import random

import pytest
from pyspark.sql.functions import col, when

from quartermill.llm import queries
from quartermill.llm.toxicity import ToxicityModel, fit_toxicity
from quartermill.llm.toxicity.transducer import Decoder, Transducer
from quartermill.sources.scratch import create_small_dataframe
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import (
    documents,
    get_scaled_data_dir,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"

PATTERNS = {
    "You are an IDIOT": [["insult"]],
    "You are not an idiot": [["insult", "negated"]],
    "You aren’t stupid": [["insult", "negated"]],
    "I will not go, you idiot": [["insult"]],
    "Take out the trash": [["insult", "untargeted_insult"]],
    "Sam said you are an idiot": [["insult", "reported"]],
    'The note read "Go away. You idiot!"': [["insult", "reported"]],
    'Read "the manual" you moron': [["insult"]],
    "I'll hurt you": [["threat"]],
    "I will never hurt you": [["threat", "negated"]],
    "You can kill the process": [["threat", "unannounced", "untargeted_threat"]],
    "You are not stupid but you are a coward": [["insult"]],
    "You fool! We are going to beat them.": [["insult"], ["threat"]],
    "Your skill is foolproof": [],
}


def test_clause_scoring_uses_context(spark):
    scored_rows = (
        ToxicityModel().score(documents(spark, PATTERNS)).orderBy("doc_id").collect()
    )
    assert {
        text: [c.pattern for c in row.clauses]
        for text, row in zip(PATTERNS, scored_rows)
    } == PATTERNS
    for patterns, row in zip(PATTERNS.values(), scored_rows):
        assert (row.score >= 0.5) == any(len(pattern) == 1 for pattern in patterns)


def test_decoder_finds_best_path_through_composed_transducers():
    rewrite = Transducer(
        0, lambda state, symbol: [(0, "x", ("to_x",)), (0, "y", ("to_y",))]
    )
    single_y_acceptor = Transducer(
        0,
        lambda y_count, symbol: [(min(2, y_count + (symbol == "y")), symbol, ())],
        {1: ("end",)}.get,
    )
    decoder = Decoder(
        rewrite.compose(single_y_acceptor),
        ["a"],
        {"to_x": 0.5, "to_y": 0.9, "end": 0.1},
    )
    weight, tags = decoder.best_path([[("a", 1.0)], [("a", 0.2)]])
    assert weight == pytest.approx(0.2 * 0.5 * 0.9 * 0.1) and sorted(tags) == [
        "end",
        "to_x",
        "to_y",
    ]
    assert decoder.best_path([]) == (0.0, ())


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "you fool"),
        (3, "fine"),
        (3, "fine"),
        (4, f"{generate_text(0, 200_000)} you fool"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "score", "clauses")
    model = ToxicityModel(background=0.001)
    assert_rows_equal(
        model.score(docs_df).drop("clauses"),
        [(1, 0.0), (2, 0.0), (None, 0.9), (3, 0.0), (3, 0.0), (4, 0.9)],
    )
    assert model.drop_toxic(docs_df).columns == docs_df.columns
    assert_rows_equal(
        model.drop_toxic(docs_df).select("doc_id"), [(1,), (2,), (3,), (3,)]
    )
    assert model.score(docs_df.limit(0)).collect() == []


def test_fit_returns_default_model_without_valid_labels(spark):
    labels_df = create_small_dataframe(
        spark, [(0, None), (None, 1), (7, 1)], LABEL_SCHEMA
    )
    assert fit_toxicity(documents(spark, ["you fool"]), labels_df) == ToxicityModel()


def test_fit_learns_stems_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(0)

    def make_fake_slur():
        return "grumb" + rng.choice("abcdefghijklmnopqrst")

    clean_texts = [
        f"{generate_text(seed, 40, 300)} take out the trash" for seed in range(200)
    ] + [None, ""]
    toxic_texts = [
        f"{generate_text(seed, 20, 300)} {make_fake_slur()} {generate_text(-seed, 20, 300)}. {make_fake_slur()}"
        for seed in range(200, 225)
    ]
    toxic_texts += [
        f"bystander {generate_text(999, 200, 300)} {make_fake_slur()} w{i}"
        for i in range(15)
    ]
    labels = [
        (doc_id, int(doc_id >= len(clean_texts)))
        for doc_id in range(len(clean_texts) + len(toxic_texts))
    ]
    docs_df = with_conflicting_columns(
        documents(spark, clean_texts + toxic_texts), "toxic", "words"
    )
    model = fit_toxicity(
        docs_df,
        with_conflicting_columns(
            create_small_dataframe(spark, labels * 2, LABEL_SCHEMA), "text"
        ),
    )

    expected = {
        "w1 grumbz w2": True,
        "w1 bystander w2": False,
        "you trash": False,
        "not grumbz": False,
        "you fool": True,
    }
    scores = dict(rows_of(model.score(documents(spark, expected)).drop("clauses")))
    assert {
        text: scores[doc_id] >= 0.5 for doc_id, text in enumerate(expected)
    } == expected


def test_toxicity_scores_have_high_precision_and_recall_on_held_out_labels(
    spark, data_dir, tmp_path
):
    scaled_dir = get_scaled_data_dir(data_dir, "sf0.1")
    (tmp_path / "documents.parquet").symlink_to(f"{scaled_dir}/documents.parquet")
    # Flip the held-out labels to detect leakage: a model trained on them would get the true labels wrong.
    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df = queries.read_corpus(spark, scaled_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    scored_rows = queries.toxicity_scores(spark, str(tmp_path)).collect()
    true_labels = {
        label["doc_id"]: label["toxic"]
        for label in read_parquet_rows(scaled_dir, "labels")
    }
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in true_labels
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(pair) for pair in ((1, 1), (1, 0), (0, 1))
    )
    assert len(scored_rows) == 10_000 and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert true_pos > 0.9 * (true_pos + false_neg) and true_pos > 0.95 * (
        true_pos + false_pos
    )
