import math

import pytest

from stopclock.llm.quality import (
    fit_quality_model,
    filter_by_quality_score,
    with_quality_scores,
)
from stopclock.llm.rule_ensemble import RuleEnsemble
from stopclock.llm.text_statistics import text_statistics
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    get_physical_plan,
    generate_text,
    collect_records,
)
from tests.support import create_dataframe

LABEL_SCHEMA = "doc_id bigint, quality int"


def example(doc_id):
    """Return a (doc_id, text) row, deliberately corrupting the text of every third document."""
    text = generate_text(doc_id, 40 + doc_id % 150)
    corrupted_text = [text.upper(), text.replace(" ", "$$$ "), text[:30] * 20][
        doc_id // 3 % 3
    ]
    return doc_id, text if doc_id % 3 else corrupted_text


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *map(example, range(300)),
        example(1),
        (300, None),
        (303, ""),
        (None, "no id"),
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(310)] + [
        (1, 1),
        (2, None),
        (4, 7),
        (None, 1),
    ]
    return fit_quality_model(
        documents(spark, rows),
        create_dataframe(spark, LABEL_SCHEMA, labels),
        max_training_rows=250,
    )


def test_small_rule_ensemble_classifies_unseen_documents(spark, model):
    docs = documents(spark, map(example, range(1000, 1200)))
    expected_ids = {doc_id for doc_id in range(1000, 1200) if doc_id % 3}
    predicted_ids = {
        doc_id
        for doc_id, label in collect_by_doc_id(
            with_quality_scores(docs, model), "predicted"
        ).items()
        if label
    }
    filtered_df = filter_by_quality_score(docs, model)
    assert len(predicted_ids ^ expected_ids) <= 4 and 0 < len(model.weights) < 40
    assert (
        filtered_df.columns == docs.columns
        and set(collect_by_doc_id(filtered_df, "text")) == predicted_ids
    )


def test_compiled_score_matches_described_rules(spark, model):
    scored_df = with_quality_scores(documents(spark, map(example, range(30))), model)
    margin_sql = " + ".join(
        f"if({rule}, {weight}D, 0)" for rule, weight in model.describe()
    )
    margins_df = (
        scored_df.select("score", text_statistics().alias("s"))
        .select("score", "s.*")
        .selectExpr("score", margin_sql)
    )
    assert all(
        score == pytest.approx(1 / (1 + math.exp(-model.intercept - margin)))
        for score, margin in margins_df.collect()
    )
    assert get_physical_plan(scored_df).count("ArrowEvalPython") == 1


def test_text_statistics_match_known_values(spark):
    actual = (
        create_dataframe(spark, "text string", [("Ab 1$\nAb 1$\n\nä.",)])
        .select(text_statistics())
        .first()[0]
    )
    expected = [
        5,
        16 / 5,
        5 / 3,
        6 / 16,
        2 / 16,
        2 / 16,
        2 / 16,
        1 / 5,
        2 / 5,
        3 / 5,
        2 / 5,
        1 / 5,
        1 / 3,
    ]
    assert list(actual) == pytest.approx(expected)


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    assert RuleEnsemble.load(spark, str(tmp_path / "model.json")) == model


def test_scores_edge_case_documents(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, generate_text(1, 300_000)),
        (4, "x"),
        (4, "x"),
    ]
    scored_rows = collect_records(
        with_quality_scores(
            documents(spark, rows).selectExpr("*", "'stale' AS score"), model
        )
    )
    assert len(scored_rows) == 6 and all(0 < row["score"] < 1 for row in scored_rows)
    assert [row["predicted"] for row in scored_rows if row["doc_id"] is None] == [1]
    assert len({row["score"] for row in scored_rows if row["doc_id"] in (1, 2, 3)}) == 1
    assert collect_records(with_quality_scores(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 0.75), ([(1, 1), (1, 0)], 0.5)]
)
def test_uninformative_labels_produce_constant_score(spark, labels, score):
    docs = documents(spark, [(1, "some text")])
    constant_model = fit_quality_model(
        docs, create_dataframe(spark, LABEL_SCHEMA, labels)
    )
    assert collect_by_doc_id(with_quality_scores(docs, constant_model), "score") == {
        1: pytest.approx(score)
    }
