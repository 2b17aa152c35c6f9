"""Predict wholesale prices using ridge regression of log price on vehicle model, age, mileage and damage."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vehicle model effects are additive to make effects, so an unseen model falls back to its make's pricing.
_CATEGORICAL_FEATURES = {
    "make_name": "concat_ws('/', 'make', make)",
    "model_name": "concat_ws('/', 'model', make, model)",
}

# Missing age and mileage are imputed as 0 with an indicator column. Both use asinh, which is nearly linear in the
# usual range and logarithmic far beyond it, so outliers keep their order without dominating the fit.
_NUMERIC_FEATURES = {
    "age": "IF(model_year IS NULL, 0, 15 * asinh((year(sale_date) - bigint(model_year)) / 15))",
    "age_unknown": "int(model_year IS NULL)",
    "mileage": "IF(reading IS NULL, 0, 20 * asinh(reading / 200000))",
    "mileage_unknown": "int(reading IS NULL)",
    "frame_damaged": "int(frame_damage IS NOT NULL)",
    "salvaged": "int(salvage_title IS NOT NULL)",
    "repainted": "int(prior_paint <=> true)",
}


def with_features(offers: DataFrame) -> DataFrame:
    """Return each offer's key, price and features. Requires the vehicle columns and latest odometer ``reading``."""
    features = [
        f"{expression} AS {name}"
        for name, expression in (_CATEGORICAL_FEATURES | _NUMERIC_FEATURES).items()
    ]
    return offers.selectExpr("vin", "sale_date", "price", *features)


def fit_price_model(train_df: DataFrame) -> PipelineModel:
    """Fit the model on priced rows from :func:`with_features`, with one coefficient per catalog entry."""
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in _CATEGORICAL_FEATURES]
        for suffix in ("index", "flags")
    )
    stages = [
        StringIndexer(
            inputCols=list(_CATEGORICAL_FEATURES),
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*one_hot_cols, *_NUMERIC_FEATURES], outputCol="features"
        ),
        LinearRegression(labelCol="log_price", regParam=1e-5, standardization=False),
    ]
    return Pipeline(stages=stages).fit(train_df.withColumn("log_price", F.log("price")))


def predict_prices(model: PipelineModel, offers: DataFrame) -> DataFrame:
    """Add ``predicted_price`` to rows from :func:`with_features`."""
    return model.transform(offers).select(
        *offers.columns, F.exp("prediction").alias("predicted_price")
    )
