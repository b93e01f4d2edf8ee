import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from claimlake.llm.ordinal import fit_ordinal
from claimlake.llm.queries import read
from claimlake.llm.toxicity import (
    SeverityModel,
    TrainingSettings,
    drop_toxic,
    fit_severity,
    fit_severity_to_flags,
    score_severity,
)
from tests.compare import assert_same_rows, physical_plan
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)

# Synthetic nonsense words that stand in for toxic terms.
MILD, HARSH = "blorpish", "gnärlface"


def make_grades_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((30_000, 8)) < 0.25
    weights = [2, 1, 0.5, 3, 0, 0, 0, 0]
    thresholds = [1, 2.5, 4.5]
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_ordinal(*np.nonzero(features), grades, 8, lasso=0.5, ridge=0.3)
    assert fitted[0] == pytest.approx(weights, abs=0.1) and fitted[1] == pytest.approx(
        thresholds, abs=0.1
    )


def test_severity_increases_with_grade(spark):
    rng = random.Random(0)
    grades = [(doc_id, rng.choice([0, 0, 1, 3])) for doc_id in range(300)]
    word_by_grade = {0: "", 1: MILD, 3: HARSH}
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, f"{generate_text(doc_id, 30)} {word_by_grade[grade]}")
            for doc_id, grade in grades
        ],
    )
    model = fit_severity(
        docs_df,
        make_grades_df(spark, [*grades, (None, 3), (5, None), (999, 3), (1, 0)]),
        TrainingSettings(200),
    )
    assert model.grades == [0, 1, 3] and model.thresholds == sorted(model.thresholds)

    unseen_df = make_documents_df(
        spark,
        [
            (0, generate_text(900, 30)),
            (1, f"so {MILD}!"),
            (3, f"you “{HARSH.upper()}”"),
        ],
    )
    for row in score_severity(unseen_df, model).collect():
        assert row.grade == row.doc_id and row.expected_severity == pytest.approx(
            row.doc_id, abs=0.2
        )
        assert row.toxic == (row.doc_id > 0)


def test_detects_inflection_missing_from_training_data(spark):
    suffixes = ["a", "en", "ix", "ot", "ul"]
    rows = [
        (
            doc_id,
            generate_text(doc_id, 20)
            + f" {MILD}{suffixes[doc_id % 5]}" * (doc_id % 4 == 0),
        )
        for doc_id in range(200)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, MILD in text) for doc_id, text in rows], "doc_id long, toxic boolean"
    )
    model = fit_severity_to_flags(make_documents_df(spark, rows), labels_df)
    filtered_df = drop_toxic(
        make_documents_df(
            spark,
            [(1, f"{generate_text(300, 20)} {MILD}ez"), (2, generate_text(300, 20))],
        ),
        model,
    )
    assert [row.doc_id for row in filtered_df.collect()] == [2]


def test_scores_match_model_on_edge_cases(spark):
    model = SeverityModel({(f"{MILD} ".encode(), 1): 4.0}, [2.0, 5.0], [0.0, 1.0, 2.0])
    clean_rows = make_edge_case_documents()
    toxic_rows = [(40, f"{generate_text(1, 30_000)} {MILD}"), (None, f"{MILD} {MILD}")]
    scored_df = score_severity(make_documents_df(spark, clean_rows + toxic_rows), model)
    expected_severity = {
        is_toxic: sum(1 / (1 + np.exp(threshold - score)) for threshold in (2, 5))
        for is_toxic, score in ((False, 0), (True, 4))
    }
    expected_rows = [
        (*row, float(expected_severity[row in toxic_rows]), row in toxic_rows)
        for row in clean_rows + toxic_rows
    ]
    assert_same_rows(
        scored_df.select("doc_id", "text", "expected_severity", "toxic"), expected_rows
    )
    assert_columns_preserved(scored_df, "toxic")

    filtered_df = drop_toxic(make_documents_df(spark, clean_rows + toxic_rows), model)
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)
    assert_columns_preserved(filtered_df)
    assert "Exchange" not in physical_plan(filtered_df)


@pytest.mark.parametrize(
    ("grades", "severity"), [([], 0), ([(20, 0), (32, 0)], 0), ([(20, 2), (30, 0)], 2)]
)
def test_severity_is_constant_with_fewer_than_two_grades(spark, grades, severity):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    scored_df = score_severity(
        docs_df, fit_severity(docs_df, make_grades_df(spark, grades))
    )
    assert scored_df.select("expected_severity", "toxic").distinct().collect() == [
        (severity, severity > 0)
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        score_severity(
            docs_df, fit_severity(docs_df, make_grades_df(spark, [(1, 1), (2, 0)]))
        ).collect()
        == []
    )


def test_high_recall_and_low_false_positive_rate_on_holdout_set(spark, large_tables):
    """Allow some errors: some generated toxic texts have no abusive word, and abusive stems prefix harmless words."""
    docs_df, labels_df = (
        read(spark, large_tables, table) for table in ("documents", "labels")
    )
    is_holdout = col("doc_id") % 4 == 0
    scored_df = score_severity(
        docs_df, fit_severity_to_flags(docs_df, labels_df.filter(~is_holdout))
    )
    holdout_df = (
        labels_df.filter(is_holdout)
        .select("doc_id", col("toxic").alias("truth"))
        .join(scored_df, "doc_id")
    )
    positive_rate_by_label = dict(
        holdout_df.groupBy("truth").agg(avg(col("toxic").cast("int"))).collect()
    )
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.01
