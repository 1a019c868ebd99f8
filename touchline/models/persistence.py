"""Save and load a model together with the imputation values used to train it."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from touchline.errors import MissingInputError
from touchline.frames.columns import create_local_df
from touchline.models.table import fill_features
from touchline.sources.storage import exists
from touchline.sources.tables import read_table, write_table


@dataclass(frozen=True)
class Forecaster:
    """Everything needed to score new matches: a fitted model and the values used to impute missing odds."""

    model: PipelineModel | None
    typical_odds: Mapping[str, float]

    def filled(self, features_df: DataFrame) -> DataFrame:
        """Impute missing features with the same values used in training."""
        return fill_features(features_df, self.typical_odds)

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the forecaster at ``path``. Raise if an untrained forecaster would replace a trained one."""
        if self.model is not None:
            self.model.write().overwrite().save(f"{path}/model")
        elif exists(spark, f"{path}/model"):
            raise MissingInputError(
                f"There were no matches to train on, so the model at {path} is not replaced"
            )
        odds_df = create_local_df(
            spark, list(self.typical_odds.items()), "column_name string, value double"
        )
        write_table(odds_df, f"{path}/typical_odds")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forecaster":
        """Load a saved forecaster, which produces exactly the same scores as the original."""
        odds_df = read_table(spark, f"{path}/typical_odds", "saved model")
        model = (
            PipelineModel.load(f"{path}/model")
            if exists(spark, f"{path}/model")
            else None
        )
        if model is None and not odds_df.isEmpty():
            raise MissingInputError(f"The saved model at {path} is only half written")
        return cls(model, dict(map(tuple, odds_df.collect())))
