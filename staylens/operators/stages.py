"""``pyspark.ml`` pipeline stages for preprocessing and the random forest.

:class:`staylens.operators.model.Model` runs the steps in a fixed order. Use these stages to
reorder them, or combine them with MLlib stages, in a persistable ``Pipeline``. Stages with
``excludeCols`` operate on ``inputCols`` minus those columns and pass all others through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasOutputCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.arithmetic import safe_ratio
from staylens.functions.cells import cast_to_double, is_string_field, quoted
from staylens.operators.cleaning import (
    FillValues,
    fill_missing,
    find_categorical_columns,
    learn_fill_values,
    nullify_placeholders,
    parse_inputs,
)
from staylens.operators.encoding import CategoryEncoder
from staylens.operators.forest import Forest
from staylens.operators.ordering import number_rows
from staylens.operators.preparation import FEATURE_VALUES
from staylens.operators.records import filter_labelled
from staylens.operators.training import ForestSettings, TrainingSet
from staylens.schema import PLACEHOLDERS, FeatureSpec, require_columns

_TEXT = TypeConverters.toString
_TEXTS = TypeConverters.toListString
_INT = TypeConverters.toInt


def _param(name: str, doc: str, converter=None) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, **params):
        super().__init__()
        self._set(**params)


class _ColumnStage(_Stage, HasInputCols):
    excludeCols = _param("excludeCols", "columns to leave as they are", _TEXTS)

    def __init__(
        self, inputCols: Sequence[str] = (), excludeCols: Sequence[str] = (), **params
    ):
        super().__init__(inputCols=inputCols, excludeCols=excludeCols, **params)

    def _columns(self, df: DataFrame) -> tuple[str, ...]:
        excluded = self.getOrDefault(self.excludeCols)
        columns = tuple(name for name in self.getInputCols() if name not in excluded)
        require_columns(df, columns)
        return columns


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table().write.parquet(f"{path}/data")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> _TableStage:
        stage = super().load(path)
        stage.use_table(self.sparkSession.read.parquet(f"{path}/data"))
        return stage


class _TableStage(Model, _ColumnStage):
    """A fitted stage whose state is a DataFrame, saved as Parquet alongside its parameters."""

    def table(self) -> DataFrame:
        raise NotImplementedError

    def use_table(self, state_df: DataFrame) -> None:
        raise NotImplementedError

    def write(self) -> _TableWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> _TableReader:
        return _TableReader(cls)


class RowNumberer(Transformer, _Stage, HasInputCols, HasOutputCol):
    """Adds zero-based row numbers, ordered by ``inputCols``."""

    def __init__(self, inputCols: Sequence[str] = (), outputCol: str = "row_no"):
        super().__init__(inputCols=inputCols, outputCol=outputCol)

    def _transform(self, df: DataFrame) -> DataFrame:
        return number_rows(
            df, [*map(quoted, self.getInputCols())], self.getOutputCol()
        ).rows


class PlaceholderCleaner(Transformer, _ColumnStage):
    """Replaces values that exactly match one of ``tokens`` with null."""

    tokens = _param("tokens", "texts that stand for a missing value", _TEXTS)

    def __init__(
        self,
        inputCols: Sequence[str] = (),
        excludeCols: Sequence[str] = (),
        tokens: Sequence[str] = PLACEHOLDERS,
    ):
        super().__init__(inputCols, excludeCols, tokens=tokens)

    def _transform(self, df: DataFrame) -> DataFrame:
        return nullify_placeholders(
            df, self._columns(df), self.getOrDefault(self.tokens)
        )


class TypeCoercer(Estimator, _ColumnStage):
    """Infers which columns contain only numeric values."""

    def _fit(self, df: DataFrame) -> TypeCoercerModel:
        columns = self._columns(df)
        return TypeCoercerModel(
            FeatureSpec(columns, find_categorical_columns(df, columns)).numeric_inputs
        )


class TypeCoercerModel(Model, _ColumnStage):
    """Casts the columns inferred as numeric to double. Non-numeric values become null."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return parse_inputs(df, FeatureSpec(self._columns(df), categories=()))


class MeanModeImputer(Estimator, _ColumnStage):
    """Computes fill values: the mode for string columns and the rounded mean for all others."""

    def _fit(self, df: DataFrame) -> MeanModeImputerModel:
        return MeanModeImputerModel(learn_fill_values(df, self._columns(df)))


class MeanModeImputerModel(Model, _Stage):
    """Replaces nulls and NaNs with the fitted fill values."""

    fills = _param("fills", "the fill of each column")

    def __init__(self, fills: FillValues | None = None):
        super().__init__(fills=dict(fills or {}))

    def _transform(self, df: DataFrame) -> DataFrame:
        return fill_missing(df, self.getOrDefault(self.fills))


class FrequencyEncoder(Estimator, _ColumnStage):
    """Indexes string columns from 0 by descending frequency, breaking ties by ascending value."""

    def _fit(self, df: DataFrame) -> FrequencyEncoderModel:
        string_cols = [
            name for name in self._columns(df) if is_string_field(df.schema[name])
        ]
        return FrequencyEncoderModel(
            string_cols, CategoryEncoder.learn(df, string_cols)
        )


class FrequencyEncoderModel(_TableStage):
    """Replaces strings with their category codes. Unseen categories become null."""

    def __init__(
        self, inputCols: Sequence[str] = (), encoder: CategoryEncoder | None = None
    ):
        super().__init__(inputCols)
        self.dictionary = encoder

    def table(self) -> DataFrame:
        return self.dictionary.codes

    def use_table(self, state_df: DataFrame) -> None:
        self.dictionary = CategoryEncoder.of(state_df)

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.dictionary.encode(df, self._columns(df))


class SafeRatio(Transformer, _Stage, HasOutputCol):
    """Adds the ratio of two numeric columns, or 0 when the divisor is 0."""

    dividendCol = _param("dividendCol", "the column above the line", _TEXT)
    divisorCol = _param("divisorCol", "the column below the line", _TEXT)

    def __init__(
        self, dividendCol: str = "", divisorCol: str = "", outputCol: str = "ratio"
    ):
        super().__init__(
            dividendCol=dividendCol, divisorCol=divisorCol, outputCol=outputCol
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        ratio = safe_ratio(
            self.getOrDefault(self.dividendCol), self.getOrDefault(self.divisorCol)
        )
        return df.withColumn(self.getOutputCol(), ratio)


class ColumnSelector(Transformer, _ColumnStage):
    """Selects the listed columns in order, first sorting the rows by ``orderCol`` if set."""

    orderCol = _param("orderCol", "the column that gives the rows' order", _TEXT)

    def __init__(
        self,
        inputCols: Sequence[str] = (),
        excludeCols: Sequence[str] = (),
        orderCol: str = "",
    ):
        super().__init__(inputCols, excludeCols, orderCol=orderCol)

    def _transform(self, df: DataFrame) -> DataFrame:
        order_col = self.getOrDefault(self.orderCol)
        return (df.orderBy(quoted(order_col)) if order_col else df).select(
            *map(quoted, self._columns(df))
        )


class _HasNumReasons(Params):
    numReasons = _param("numReasons", "how many reasons come with each score", _INT)


class ForestClassifier(Estimator, _ColumnStage, HasLabelCol, HasSeed, _HasNumReasons):
    """Trains a random forest on the labelled rows, using the numeric ``inputCols`` as features."""

    keyCol = _param("keyCol", "the column that identifies a row", _TEXT)
    numTrees = _param("numTrees", "the number of trees", _INT)
    maxDepth = _param("maxDepth", "the most splits from a root to a leaf", _INT)

    def __init__(
        self,
        inputCols: Sequence[str] = (),
        keyCol: str = "id",
        labelCol: str = "label",
        numTrees: int = ForestSettings.n_trees,
        maxDepth: int = ForestSettings.max_depth,
        seed: int = ForestSettings.seed,
        numReasons: int = 0,
    ):
        super().__init__(
            inputCols, keyCol=keyCol, labelCol=labelCol, numReasons=numReasons
        )
        self._set(numTrees=numTrees, maxDepth=maxDepth, seed=seed)

    def _fit(self, df: DataFrame) -> ForestClassifierModel:
        spec = FeatureSpec(self._columns(df), categories=())
        label_col = self.getLabelCol()
        training_set = TrainingSet(
            filter_labelled(df, label_col),
            self.getOrDefault(self.keyCol),
            label_col,
            spec,
        )
        settings = ForestSettings(
            self.getOrDefault(self.numTrees),
            self.getOrDefault(self.maxDepth),
            seed=self.getSeed(),
        )
        n_reasons = self.getOrDefault(self.numReasons)
        return ForestClassifierModel(
            spec.inputs, training_set.grow(settings).forest, n_reasons
        )


class ForestClassifierModel(_TableStage, _HasNumReasons):
    """Adds ``prediction`` and ``probability``, plus reason columns when ``numReasons`` is set."""

    def __init__(
        self,
        inputCols: Sequence[str] = (),
        forest: Forest | None = None,
        numReasons: int = 0,
    ):
        super().__init__(inputCols, numReasons=numReasons)
        self.forest = forest

    def table(self) -> DataFrame:
        return self.forest.nodes

    def use_table(self, state_df: DataFrame) -> None:
        self.forest = Forest(state_df, self.getInputCols())

    def _transform(self, df: DataFrame) -> DataFrame:
        feature_values = F.array(
            *(cast_to_double(df.schema[name]) for name in self._columns(df))
        )
        features_df = df.withColumn(FEATURE_VALUES, feature_values)
        return self.forest.score(features_df, self.getOrDefault(self.numReasons)).drop(
            FEATURE_VALUES
        )


def build_preparation_stages(spec: FeatureSpec) -> list[Estimator | Transformer]:
    """Build the default preprocessing stages. Categorical columns are inferred from the data."""
    return [
        PlaceholderCleaner(spec.inputs, tokens=spec.placeholders),
        TypeCoercer(spec.inputs),
        MeanModeImputer(spec.inputs),
        FrequencyEncoder(spec.inputs),
        *(
            SafeRatio(ratio.dividend, ratio.divisor, ratio.name)
            for ratio in spec.ratios
        ),
    ]
