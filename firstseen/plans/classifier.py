"""Recognising test devices from check-in fields.

Test units announce themselves in their fields: debug firmware builds, serial
numbers with a lab prefix, particular products. A logistic regression is
trained on hashed categorical features of the cleaned check-ins of the
training days (label: the row's `istest_device` flag) and scores every IMEI
device key of the later days by its most test-like check-in. Training runs
as Spark ML's distributed optimisation; features are hashed, so their size
does not grow with the number of distinct values.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstseen import spec
from firstseen.session import shared_work_dir

FEATURE_COLUMNS = [
    "build_type",
    "serial_prefix",
    "product",
    "oem",
    "devicetype",
    "platform",
    "release",
    "appversion",
    "sdkversion",
    "data_version",
]


def with_features(cleaned: DataFrame) -> DataFrame:
    """Derived categorical fields: the firmware build type (last `_` part of
    the version, e.g. `user` or `userdebug`) and the letters a serial number
    starts with."""
    return cleaned.withColumns(
        {
            "build_type": F.regexp_extract(F.coalesce("origin_version", F.lit("")), "_([A-Za-z]+)$", 1),
            "serial_prefix": F.regexp_extract(F.coalesce("sn", F.lit("")), "^([A-Za-z]+)", 1),
        }
    )


def train(cleaned: DataFrame, num_features: int = 1 << 12, reg: float = 0.01) -> PipelineModel:
    """Fit the model on cleaned check-ins with a known test flag."""
    rows = with_features(cleaned.where(F.col("istest_device").isNotNull())).withColumn(
        "label", (F.col("istest_device") == 1).cast("double")
    )
    hasher = FeatureHasher(inputCols=FEATURE_COLUMNS, outputCol="features", numFeatures=num_features)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50)
    fitted = Pipeline(stages=[hasher, model]).fit(rows)
    # A fitted model keeps its training summary, and with it the session, which
    # can't be sent to tasks. A stored one is its coefficients alone.
    path = f"{shared_work_dir(cleaned.sparkSession)}/test-device-model-{uuid.uuid4().hex[:12]}"
    fitted.save(path)
    return PipelineModel.load(path)


def score_devices(model: PipelineModel, cleaned: DataFrame) -> DataFrame:
    """Per IMEI device key (ordered pair), the highest test probability among
    its check-ins."""
    scored = model.transform(with_features(cleaned))
    p = vector_to_array("probability")[1]
    return scored.groupBy(*spec.IMEI_KEY).agg(F.max(p).alias("score"))
