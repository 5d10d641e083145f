import random
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from afterdeal.domain import DEAL_ATTRIBUTES
from afterdeal.plans import learning
from afterdeal.plans.deals import deal_dimension
from tests.portfolios import make_deal, write_portfolio, make_workbook_tables
from tests.support import assert_same_rows, run_reference_sql, to_pandas


def test_classifier_ranks_held_out_deals_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    scored = to_pandas(learning.shortfall_classifier(spark, sample_dir, str(tmp_path)))
    variance_rows = run_reference_sql("deal_variance", sample_dir).to_pylist()
    labels = {
        row["deal_id"]: row["delta"] > 0 for row in variance_rows if row["year_no"] == 1
    }
    assert len(scored) == len(run_reference_sql("deal_dimension", sample_dir))
    assert scored["miss_probability"].between(0, 1).all()
    for deal_id, subset, missed, _ in scored.itertuples(index=False):
        assert missed == labels.get(deal_id)
        assert subset == (
            "unlabeled" if missed is None else "train" if deal_id % 5 else "test"
        )

    test_set = scored[scored["subset"] == "test"]
    met, missed = (
        scores.to_numpy()
        for _, scores in test_set.groupby("missed")["miss_probability"]
    )
    auc = (np.sign(missed[:, None] - met).mean() + 1) / 2
    metrics = spark.read.csv(str(tmp_path / "shortfall_quality"), header=True).first()
    assert auc >= 0.65
    assert float(metrics["area_under_roc"]) == pytest.approx(auc)

    model = PipelineModel.load(str(tmp_path / "shortfall_model"))
    rescored = learning.score_deals(model, deal_dimension(spark, sample_dir))
    assert_same_rows(
        rescored.select("deal_id", "miss_probability"),
        scored[["deal_id", "miss_probability"]],
    )


def test_classifier_does_not_leak_test_labels(spark, tmp_path):
    def train_and_score(name: str, test_actual: float):
        actuals = {"1": 5.0, "2": 5.0, "5": test_actual}
        data_dir = write_portfolio(
            tmp_path / name,
            deals=[
                make_deal(int(sheet), date(2015, 1, 1), chairs=float(sheet))
                for sheet in actuals
            ],
            sheet_map=[("book", sheet, int(sheet)) for sheet in actuals],
            **make_workbook_tables(
                "book", {sheet: [(1.0, x, 10.0)] for sheet, x in actuals.items()}
            ),
        )
        return learning.shortfall_classifier(spark, data_dir).select(
            "deal_id", "miss_probability"
        )

    assert_same_rows(train_and_score("missed", 5.0), train_and_score("met", 20.0))


def test_random_forest_detects_nonlinear_effect(spark, tmp_path):
    # Synthetic deals that grow only when the chair count is between 3 and 6.
    rng = random.Random(0)
    deals = [
        make_deal(
            i, date(2015, 1, 1), **{name: rng.uniform(0, 9) for name in DEAL_ATTRIBUTES}
        )
        for i in range(1, 301)
    ]
    for row in deals[::6]:
        row["sites"] = None

    def make_annual_figures(chairs: float) -> list[tuple]:
        return [(500.0, 100.0)] * 2 + [
            (500.0, rng.gauss(200 if 3 < chairs < 6 else 100, 5))
        ]

    data_dir = write_portfolio(
        tmp_path,
        deals=deals,
        name_map=[("Elm", row["deal_id"]) for row in deals],
        revenue_wide=[("Elm", "book")],
        sheet_map=[("book", str(row["deal_id"]), row["deal_id"]) for row in deals],
        **make_workbook_tables(
            "book",
            {str(row["deal_id"]): make_annual_figures(row["chairs"]) for row in deals},
        ),
    )
    ranking = to_pandas(learning.nonlinear_driver_importance(spark, data_dir))
    top_features = ranking[ranking["place"] == 1]
    other_features = ranking[ranking["place"] > 1]
    assert list(top_features["feature"]) == ["chairs", "chairs"]
    assert top_features["importance"].min() > 10 * other_features["importance"].max()
    assert ranking["test_r_squared"].min() > 0.7
    assert set(zip(ranking["n_rows"], ranking["n_filled"])) == {(300, 50)}
