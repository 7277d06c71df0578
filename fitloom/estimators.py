"""Feature recipes and estimators as ``pyspark.ml`` stages, for use in ``Pipeline`` and ``CrossValidator``.

Supervised estimators accept the library's feature layouts: a dense ``features`` array, or sparse
``indexes`` and ``values``, plus ``fields`` for the factorization machine. A fitted model replaces
those columns with ``prediction`` and, for classifiers, a ``probability`` vector. Tune a supervised
estimator through its ``settings`` param. Every fitted stage exposes its learned state as ``fitted``
and can be saved and loaded on its own or as part of a ``PipelineModel``.
"""

import logging
from abc import abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasLabelCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numeric import above_threshold, argmax, sigmoid, softmax
from fitloom.functions.sql_text import quoted
from fitloom.models.boosting import BoostingSettings, fit_trees
from fitloom.models.catalog import FFM, NUMERIC_NET, TREES, load_networks, save_network
from fitloom.models.factorization import (
    ENTRY_COLUMNS,
    FFMSettings,
    fit_ffm,
    load_ffm,
    save_ffm,
    with_prediction,
)
from fitloom.models.minibatch import fit_network
from fitloom.models.network import Architecture
from fitloom.models.network_scoring import with_outputs, with_expanded_outputs
from fitloom.models.runs import create_run
from fitloom.models.settings import TrainingSettings
from fitloom.models.trees import load_trees, save_trees, with_margin
from fitloom.operators.columns import (
    NON_FEATURE_COLUMNS,
    feature_columns,
    layout_columns,
    to_array_column,
)
from fitloom.operators.recipes import IndicatorRecipe, ScaledRecipe
from fitloom.sources.model_store import ModelStore

logger = logging.getLogger(__name__)


class FittedStage(Model, MLWritable, MLReadable):
    """Base model that holds an estimator's fitted state and the JSON-serializable ``options`` needed to apply it."""

    def __init__(self, fitted: Any, **options: Any):
        super().__init__()
        self.fitted = fitted
        self.options = options

    @abstractmethod
    def save_fitted(self, spark: SparkSession, path: str) -> None:
        """Save the fitted state to ``path``."""

    @staticmethod
    @abstractmethod
    def load_fitted(spark: SparkSession, path: str, options: dict) -> Any:
        """Load the fitted state written by ``save_fitted``."""

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: FittedStage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        # Write the metadata last so that an interrupted save cannot be loaded.
        self.stage.save_fitted(self.sparkSession, f"{path}/fitted")
        DefaultParamsWriter.saveMetadata(
            self.stage, path, self.sparkSession, {"options": self.stage.options}
        )


class _StageReader(MLReader):
    def __init__(self, stage_type: type[FittedStage]):
        super().__init__()
        self.stage_type = stage_type

    def load(self, path: str) -> FittedStage:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        fitted = self.stage_type.load_fitted(
            self.sparkSession, f"{path}/fitted", metadata["options"]
        )
        return self.stage_type(fitted, **metadata["options"])._resetUid(metadata["uid"])


class RecipeModel(FittedStage):
    """A fitted feature recipe. Features are matched by name; missing columns are logged and filled with nulls."""

    def missing_features(self, dataset: DataFrame) -> list[str]:
        """Return the recipe's feature columns that are missing from ``dataset``."""
        return [name for name in self.fitted.features if name not in dataset.columns]

    def _others(self, dataset: DataFrame) -> list[str]:
        return [
            quoted(name) for name in dataset.columns if name not in self.fitted.features
        ]

    def _completed(self, dataset: DataFrame) -> DataFrame:
        if missing_cols := self.missing_features(dataset):
            logger.warning("the table lacks the features %s", ", ".join(missing_cols))
            dataset = dataset.withColumns(
                dict.fromkeys(missing_cols, F.lit(None).cast("double"))
            )
        return dataset

    def _transform(self, dataset: DataFrame) -> DataFrame:
        expanded_df = self.fitted.transform(self._completed(dataset))
        return expanded_df.select(
            *self._others(dataset),
            to_array_column(self.fitted.columns).alias("features"),
        )

    def pack_raw(self, dataset: DataFrame) -> DataFrame:
        """Assemble the untransformed feature columns into a ``features`` array for the recipe's ``widener``."""
        return self._completed(dataset).select(
            *self._others(dataset),
            to_array_column(self.fitted.features).alias("features"),
        )

    def save_fitted(self, spark: SparkSession, path: str) -> None:
        self.fitted.save(spark, path)

    @staticmethod
    def load_fitted(spark: SparkSession, path: str, options: dict) -> Any:
        return (ScaledRecipe if options["scaled"] else IndicatorRecipe).load(
            spark, path
        )


def _prediction_columns(logit: Column) -> dict[str, Column]:
    class_probabilities = array_to_vector(F.array(sigmoid(-logit), sigmoid(logit)))
    return {
        "probability": class_probabilities,
        "prediction": above_threshold(sigmoid(logit)).cast("double"),
    }


class NetworkModel(FittedStage):
    """A trained dense network."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._decide(with_outputs(dataset, {"outputs": self.fitted}))

    def transform_after(self, recipe: RecipeModel, dataset: DataFrame) -> DataFrame:
        """Apply a recipe and then this network in one step, adding ``input_abs_sum``, each row's input L1 norm."""
        return self._decide(
            with_expanded_outputs(
                recipe.pack_raw(dataset), recipe.fitted.widener(), self.fitted
            )
        )

    def _decide(self, scored_df: DataFrame) -> DataFrame:
        outputs = F.col("outputs")
        output_cols = {
            "softmax": {
                "probability": array_to_vector(softmax(outputs)),
                "prediction": argmax(outputs).cast("double"),
            },
            "sigmoid": _prediction_columns(outputs[0]),
            "linear": {"prediction": outputs[0]},
        }[self.fitted.architecture.output]
        return scored_df.withColumns(output_cols).drop("outputs")

    def save_fitted(self, spark: SparkSession, path: str) -> None:
        save_network(ModelStore(spark, path), NUMERIC_NET, 0, self.fitted)

    @staticmethod
    def load_fitted(spark: SparkSession, path: str, options: dict) -> Any:
        store = ModelStore(spark, path)
        return load_networks(store, [store.require(NUMERIC_NET)])[0]


class BoostedTreesModel(FittedStage):
    """A trained tree ensemble."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin = F.col("margin")
        output_cols = (
            _prediction_columns(margin)
            if self.options["objective"] == "logistic"
            else {"prediction": margin}
        )
        return (
            with_margin(dataset, self.fitted)
            .withColumns(output_cols)
            .drop("margin", *layout_columns(dataset))
        )

    def save_fitted(self, spark: SparkSession, path: str) -> None:
        save_trees(ModelStore(spark, path), self.fitted)

    @staticmethod
    def load_fitted(spark: SparkSession, path: str, options: dict) -> Any:
        store = ModelStore(spark, path)
        return load_trees(store, store.require(TREES))


class FactorizationModel(FittedStage):
    """A trained field-aware factorization machine."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_prediction(dataset, self.fitted, self.options["key"])

    def save_fitted(self, spark: SparkSession, path: str) -> None:
        save_ffm(ModelStore(spark, path), self.fitted)

    @staticmethod
    def load_fitted(spark: SparkSession, path: str, options: dict) -> Any:
        store = ModelStore(spark, path)
        return load_ffm(store, store.require(FFM), options["n_factors"])


class RecipeEstimator(Estimator):
    """Fit an ``IndicatorRecipe`` (recipe A), or a ``ScaledRecipe`` (recipe B) if an interaction ``pair`` is given.

    The fitted model assembles the recipe's output columns into ``features``.
    """

    def __init__(
        self,
        roles: Sequence[str] = NON_FEATURE_COLUMNS,
        pair: tuple[str, str] | None = None,
    ):
        super().__init__()
        self.roles = roles
        self.pair = pair

    def _fit(self, dataset: DataFrame) -> FittedStage:
        features = feature_columns(dataset, self.roles)
        recipe = (
            ScaledRecipe.fit(dataset, features, self.pair)
            if self.pair
            else IndicatorRecipe.fit(dataset, features)
        )
        return RecipeModel(recipe, scaled=bool(self.pair))


class _SupervisedEstimator(Estimator, HasLabelCol):
    settings = Param(Params._dummy(), "settings", "how the model is trained")

    def __init__(self, settings: Any, label: str, key: str | None = None):
        super().__init__()
        self._set(settings=settings, labelCol=label)
        self.key = key

    def _examples(self, dataset: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
        key_cols = [F.col(self.key).alias("key")] if self.key else []
        return dataset.select(
            *key_cols, F.col(self.getLabelCol()).alias("label"), *feature_cols
        )


class NetworkEstimator(_SupervisedEstimator):
    """A dense network of any shape, trained in mini-batches. An input width of None is inferred from the data."""

    def __init__(
        self,
        widths: Sequence[int | None],
        activation: str = "relu",
        output: str = "sigmoid",
        settings: TrainingSettings = TrainingSettings(),
        label: str = "label",
        key: str = "id",
    ):
        super().__init__(settings, label, key)
        self.widths = widths
        self.activation = activation
        self.output = output

    def _fit(self, dataset: DataFrame) -> FittedStage:
        n_inputs = self.widths[0] or dataset.select(F.size("features")).first()[0]
        architecture = Architecture(
            (n_inputs, *self.widths[1:]), self.activation, self.output
        )
        run = create_run(architecture, self.getOrDefault(self.settings))
        return NetworkModel(
            fit_network(self._examples(dataset, layout_columns(dataset)), run).network()
        )


class BoostedTreesEstimator(_SupervisedEstimator):
    """Boosted trees with exact splits, for binary classification or regression."""

    def __init__(
        self, settings: BoostingSettings = BoostingSettings(), label: str = "label"
    ):
        super().__init__(settings, label)

    def _fit(self, dataset: DataFrame) -> FittedStage:
        settings = self.getOrDefault(self.settings)
        trees = fit_trees(self._examples(dataset, layout_columns(dataset)), settings)
        return BoostedTreesModel(trees, objective=settings.objective)


class FactorizationEstimator(_SupervisedEstimator):
    """A field-aware factorization machine for regression."""

    def __init__(
        self,
        settings: FFMSettings = FFMSettings(),
        label: str = "label",
        key: str = "id",
    ):
        super().__init__(settings, label, key)

    def _fit(self, dataset: DataFrame) -> FittedStage:
        model = fit_ffm(
            self._examples(dataset, ENTRY_COLUMNS), self.getOrDefault(self.settings)
        )
        return FactorizationModel(model, key=self.key, n_factors=model.n_factors)
