"""Models that impute missing values in the product master.

Products without the target value have the role ``missing``. Of the others, every fifth master row is held
out as ``test``, so that a model can be evaluated from its own output; the rest are ``train``.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_union,
    coalesce,
    col,
    concat,
    exp,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    when,
    zeroifnull,
)

from toteflow.functions.text import upper_case
from toteflow.operators.masters import build_product_master
from toteflow.session import materialize

_HOLDOUT_MODULUS = 5


def predict_category(products: DataFrame, hashed_features: int = 1 << 16) -> DataFrame:
    """Predict each product's packing category and its probability using naive Bayes.

    Features are the product name tokens, the product code prefix, and log-scale weight and volume bins.
    No tokens are dropped; they are hashed into ``hashed_features`` features, which bounds the model size.
    """
    attribute_tokens = array(
        lit("#product"),
        expr("concat('#code', left(product_code, 2))"),
        expr("concat('#weight', floor(log2(weight_g)))"),
        concat(lit("#volume"), floor(_log_volume()).cast("string")),
    )
    name_tokens = F.split(coalesce(upper_case("product_name"), lit("")), r"\s+")
    examples = materialize(
        build_product_master(products).select(
            "product_code",
            _assign_split(isnotnull("category")),
            "category",
            array_compact(array_union(name_tokens, attribute_tokens)).alias("tokens"),
        )
    )
    output_cols = ["product_code", "role", "category"]
    train_df = examples.where("role = 'train'")
    if train_df.isEmpty():
        return examples.selectExpr(
            *output_cols, "string(NULL) AS predicted_category", "0D AS confidence"
        )

    stages = [
        StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=hashed_features),
    ]
    encoder = Pipeline(stages=stages).fit(train_df)
    # Clear the indexer's metadata so the model has one class per observed category and none for "unknown".
    encoded_train_df = encoder.transform(train_df).withMetadata("label", {})
    model = NaiveBayes(smoothing=0.02).fit(encoded_train_df)
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_category",
        labels=encoder.stages[0].labels,
    )
    predictions = label_decoder.transform(model.transform(encoder.transform(examples)))
    confidence = array_max(vector_to_array("probability"))
    return predictions.select(
        *output_cols, "predicted_category", confidence.alias("confidence")
    )


def predict_units_per_tote(products: DataFrame) -> DataFrame:
    """Predict each product's units per small tote using linear regression on log volume and log weight.

    Indicator and interaction terms handle products that are missing a dimension, all dimensions or their weight.
    """
    log_volume = _log_volume()
    log_weight = log("weight_g")
    has_missing_dimension = expr("ln(width_cm) + ln(length_cm) + ln(height_cm) IS NULL")
    features = [
        log_volume,
        log_weight,
        *[when(has_missing_dimension, feature) for feature in (log_volume, log_weight)],
        when(log_volume.isNull(), log_weight),
        when(log_weight.isNull(), log_volume),
        *[
            flag.cast("double")
            for flag in (
                has_missing_dimension,
                log_volume.isNull(),
                log_weight.isNull(),
            )
        ],
    ]
    examples = materialize(
        build_product_master(products).select(
            "product_code",
            _assign_split(col("units_per_small") > 0),
            "units_per_small",
            array(*[zeroifnull(feature) for feature in features]).alias("features"),
        )
    ).withColumn("features", array_to_vector("features"))
    train_df = examples.where("role = 'train'").withColumn(
        "label", log("units_per_small")
    )
    max_units = train_df.agg(F.max("units_per_small")).first()[0]
    if max_units is None:
        predictions = examples.withColumn("prediction", lit(0.0))
    else:
        predictions = (
            LinearRegression(solver="normal", regParam=1e-4)
            .fit(train_df)
            .transform(examples)
        )
    clipped_units = greatest(lit(1.0), least(exp("prediction"), lit(max_units)))
    return predictions.select(
        "product_code",
        "role",
        "units_per_small",
        clipped_units.alias("predicted_units"),
    )


def _assign_split(has_label: Column) -> Column:
    split = when(col("product_row") % _HOLDOUT_MODULUS == 0, "test").otherwise("train")
    return when(has_label, split).otherwise("missing").alias("role")


def _log_volume() -> Column:
    """Return a unit's log volume, imputing missing dimensions with the geometric mean of the known ones."""
    log_dims = "array_compact(array(ln(width_cm), ln(length_cm), ln(height_cm)))"
    return expr(
        f"3 * try_divide(aggregate({log_dims}, 0D, (sum, side) -> sum + side), size({log_dims}))"
    )
