"""Feature encoding: assemble numeric columns and one-hot encoded categorical columns into a vector."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.models.features import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    split_train_test,
    materialize_split,
)

FEATURES_COLUMN = "features"

# Limit the vocabulary size because it is part of the model, which every executor holds in memory.
MAX_SLOTS = 100_000

_CATEGORIES = "_categories"
_SLOTS = "_slots"


def fit_encoder(
    train_df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> PipelineModel:
    """Fit a one-hot encoding pipeline. Null and unseen categories are encoded as all zeros.

    Numeric features come first, then the one-hot features, ordered by column and string value. No category is dropped.
    """
    category_exprs = ", ".join(
        f"concat('{column}_', {column})" for column in categorical_cols
    )
    prefixer = SQLTransformer(
        statement=f"SELECT *, array({category_exprs}) AS {_CATEGORIES} FROM __THIS__"
    )
    categories = (
        prefixer.transform(train_df)
        .select(F.posexplode(_CATEGORIES).alias("column", "slot"))
        .filter("slot is not null")
        .distinct()
        .take(MAX_SLOTS + 1)
    )
    if len(categories) > MAX_SLOTS:
        raise ValueError(
            f"The columns {', '.join(categorical_cols)} hold more than {MAX_SLOTS} categories."
        )
    if not categories:
        return PipelineModel(
            [VectorAssembler(inputCols=list(numeric_cols), outputCol=FEATURES_COLUMN)]
        )

    vocabulary = [row.slot for row in sorted(categories)]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol=_CATEGORIES, outputCol=_SLOTS, binary=True
    )
    return PipelineModel(
        [
            prefixer,
            vectorizer,
            VectorAssembler(
                inputCols=[*numeric_cols, _SLOTS], outputCol=FEATURES_COLUMN
            ),
        ]
    )


def get_feature_names(pipeline: PipelineModel) -> list[str]:
    """Return feature names in vector order, e.g. ``stars`` and ``country_IT``, for a pipeline with an encoder."""
    stages = {type(stage): stage for stage in pipeline.stages}
    numeric_cols = [
        name for name in stages[VectorAssembler].getInputCols() if name != _SLOTS
    ]
    return numeric_cols + (
        stages[CountVectorizerModel].vocabulary
        if CountVectorizerModel in stages
        else []
    )


def encode_features(rows: DataFrame) -> DataFrame:
    """Encode the training and test rows with an encoder fitted on the training set."""
    encoder = fit_encoder(
        split_train_test(rows)[0], NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )
    return encoder.transform(rows).select(
        "booking_id",
        "split",
        LABEL,
        vector_to_array(F.col(FEATURES_COLUMN)).alias(FEATURES_COLUMN),
    )


def price_feature_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded feature vectors for the random forest price model."""
    return encode_features(materialize_split(spark, data_dir))
