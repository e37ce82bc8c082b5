"""The test-device model ranks held-out devices well (area under ROC)."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from firstseen import spec
from firstseen.jobs import analytics as analytics_jobs
from firstseen.operators.dedup import order_id_pair
from firstseen.plans.unify import cleaned_checkins
from firstseen.sources.tables import overwrite_partitions


def test_auc_on_later_days(spark, data_dir, tmp_path):
    # A day's write leaves an observation in the session, which must not keep
    # the model from reaching the tasks.
    overwrite_partitions(spark.createDataFrame([(1, "2024-03-01")], "id long, pt string"), str(tmp_path), ["2024-03-01"])
    tables = f"{data_dir}/sf0.01"
    scores = analytics_jobs.test_device_classifier(spark, tables)
    later = order_id_pair(cleaned_checkins(spark, tables, "2024-03-21", "2024-03-30"))
    labels = later.groupBy(*spec.IMEI_KEY).agg(
        F.max((F.col("istest_device") == 1).cast("double")).alias("label")
    ).fillna(0.0, ["label"])
    joined = scores.join(labels, spec.IMEI_KEY)
    assert scores.count() == labels.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    assert auc >= 0.85
    assert joined.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
