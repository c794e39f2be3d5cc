"""A saved model produces exactly the same forecasts in later runs as a freshly trained one."""

import pytest
from pyspark.sql.functions import col

from stockwright.cli import main
from stockwright.jobs.saved_model import SavedModel
from stockwright.models.selection import EVALUATION_OUTPUTS, select_model
from stockwright.models.trees import GradientBoosting, RandomForest
from stockwright.operators.demand import weekly_demand
from stockwright.operators.features import apply_category_codes, forecast_features
from stockwright.sources.results import Results
from tests.comparison import assert_tables_equal
from tests.tables import table

BATCHED_FOREST_MODELS = (RandomForest(trees=3, depth=6, grove_trees=2),)


@pytest.fixture(scope="module")
def saved(spark, retailer, tmp_path_factory):
    model = SavedModel(spark, str(tmp_path_factory.mktemp("model")))
    model.train(retailer, BATCHED_FOREST_MODELS)
    return model


def test_saved_model_reproduces_forecast_without_retraining(
    saved, retailer, tmp_path, monkeypatch
):
    fresh_model = select_model(
        forecast_features(weekly_demand(retailer.sales), retailer.catalog),
        BATCHED_FOREST_MODELS,
    )
    for model_class in (RandomForest, GradientBoosting):
        monkeypatch.delattr(model_class, "fit")
    main(
        [
            "run",
            "--stage=forecasting",
            "--model",
            saved.path,
            "--input",
            retailer.folder,
            "--output",
            f"{tmp_path}",
        ]
    )
    results = Results(saved.spark, f"{tmp_path}/results")
    assert_tables_equal(
        results.read("next_week_forecast"), fresh_model.forecast_next_week()
    )
    assert_tables_equal(
        results.read("model_comparison"), fresh_model.model_comparison()
    )
    assert all(map(results.is_complete, EVALUATION_OUTPUTS))
    assert saved.describe()["settings"] == repr(BATCHED_FOREST_MODELS[0])


def test_category_codes_are_stable_when_categories_are_added_or_removed(spark):
    def make_catalog(*categories):
        return table(
            spark,
            "sku_master",
            [{"sku_id": str(n), "category": name} for n, name in enumerate(categories)],
        )

    codes = make_catalog("Books", "Toys", None).select(
        "category", col("sku_id").cast("int").alias("category_enc")
    )
    encoded = apply_category_codes(make_catalog("", "Art", "Toys", None), codes)
    assert dict(encoded.select("category", "category_enc").collect()) == {
        "": 3,
        "Art": 3,
        "Toys": 1,
        None: 2,
    }


def test_overwriting_model_or_loading_incomplete_model_raises(
    saved, retailer, tmp_path
):
    with pytest.raises(FileExistsError, match="not empty"):
        saved.train(retailer, BATCHED_FOREST_MODELS)
    (tmp_path / "half" / "ensemble").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="no finished model"):
        main(
            [
                "run",
                "--model",
                f"{tmp_path}/half",
                "--input",
                retailer.folder,
                "--output",
                f"{tmp_path}/out",
            ]
        )
    assert not (tmp_path / "out").exists()


def test_training_without_history_raises_and_saves_nothing(
    spark, empty_folder, tmp_path
):
    with pytest.raises(ValueError, match="too short a history"):
        main(["train", "--input", empty_folder, "--output", f"{tmp_path}"])
    assert not list(tmp_path.iterdir())
