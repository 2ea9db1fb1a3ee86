"""MLlib random forest wrappers that create their Python tree objects lazily.

PySpark 4.1 eagerly builds a Python object for every tree when a forest is fitted or loaded. This
requires thousands of JVM calls and takes longer than the fit itself. These classes defer that
work until ``trees`` is accessed. Models are saved in the standard MLlib format.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.ml.wrapper import JavaParams
from pyspark.sql import SparkSession


class Forest(RandomForestRegressionModel):
    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        return super().trees


class ForestRegressor(RandomForestRegressor):
    def _create_model(self, java_model) -> Forest:
        return Forest(java_model)


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved pipeline whose last stage is a forest."""
    *preprocessing_stages, java_forest = (
        spark._jvm.org.apache.spark.ml.PipelineModel.load(path).stages()
    )
    forest = Forest(java_forest)
    forest._transfer_params_from_java()
    return PipelineModel([*map(JavaParams._from_java, preprocessing_stages), forest])
