"""Learned and forecast figures over arrivals: overstay risk and next month's volume."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.functions.dates import parse_mmddyyyy, sas_days_to_date
from portolan.plans.arrivals import END_OF_DATA, age_band
from portolan.session import shared_dir
from portolan.sources.raw import read_arrivals

TRAIN_BEFORE = date(2016, 7, 1)
SCORE_FROM = date(2016, 7, 1)
SCORE_TO = date(2016, 9, 30)
CATEGORICAL = ["visatype", "gender", "age_band", "cit_code", "mode_code"]
NUMERIC = ["allowed_days", "limit_before_end", "limit_after_end", "age", "visa"]


def overstay_records(arrivals: DataFrame, end_of_data: date = END_OF_DATA) -> DataFrame:
    """One row per record with a readable admitted-until date: its features and label.

    The label is 1 when the record left after its limit, or had not left
    although the limit passed before the end of the data.  Features use only
    what is known on arrival: no departure, match or update fields, and not the
    number of deliveries of a record, since re-deliveries follow departures.
    """
    per = arrivals.groupBy("cic_id").agg(
        F.max(parse_mmddyyyy("dtaddto")).alias("limit"),
        F.max("depdate").alias("_dep"),
        F.min("arrdate").alias("_arr"),
        F.max("visatype").alias("visatype"),
        F.max("gender").alias("gender"),
        F.max("i94age").alias("age"),
        F.max("i94mode").alias("mode"),
        F.max("i94visa").alias("visa"),
        F.max("i94cit").alias("cit"),
        F.max("i94res").alias("res"),
    ).where(F.col("limit").isNotNull())
    departure = sas_days_to_date("_dep")
    arrival = sas_days_to_date("_arr")
    label = (departure > F.col("limit")) | (departure.isNull() & (F.col("limit") < F.lit(end_of_data)))
    return per.select(
        "cic_id",
        arrival.alias("arrival_date"),
        F.coalesce(label, F.lit(False)).cast("double").alias("label"),
        F.datediff("limit", arrival).cast("double").alias("allowed_days"),
        F.datediff(F.lit(end_of_data), "limit").cast("double").alias("limit_before_end"),
        (F.col("limit") >= F.lit(end_of_data)).cast("double").alias("limit_after_end"),
        "visatype", "gender",
        age_band(F.col("age")).alias("age_band"),
        F.col("cit").cast("bigint").cast("string").alias("cit_code"),
        F.col("mode").cast("bigint").cast("string").alias("mode_code"),
        *[F.col(c).cast("double").alias(c) for c in ["age", "visa"]],
    )


def risk_pipeline(reg: float = 0.01) -> Pipeline:
    filled = [f"{c}_f" for c in NUMERIC]
    missing = [f"{c}_missing" for c in NUMERIC]
    stages = [
        StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"),
        VectorAssembler(inputCols=filled + missing + [f"{c}_vec" for c in CATEGORICAL], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=reg),
    ]
    return Pipeline(stages=stages)


def _prepared(df: DataFrame) -> DataFrame:
    out = df
    for c in NUMERIC:
        out = out.withColumn(f"{c}_missing", F.col(c).isNull().cast("double"))
        out = out.withColumn(f"{c}_f", F.coalesce(F.col(c), F.lit(0.0)))
    for c in CATEGORICAL:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("<none>")))
    return out


def overstay_risk_model(arrivals: DataFrame, reg: float = 0.01) -> DataFrame:
    """Fit a logistic model on records arriving before July 2016 and score those
    arriving July to September 2016: (cic_id, risk in [0, 1])."""
    # Every fitting step reads the records again, so they are written out once.
    records = _prepared(overstay_records(arrivals)).checkpoint()
    train = records.where(F.col("arrival_date") < F.lit(TRAIN_BEFORE))
    score = records.where(F.col("arrival_date").between(F.lit(SCORE_FROM), F.lit(SCORE_TO)))
    model = risk_pipeline(reg).fit(train)
    scored = model.transform(score)
    return scored.select("cic_id", vector_to_array("probability")[1].alias("risk"))


def arrival_volume_forecast(arrivals: DataFrame) -> DataFrame:
    """Next month's distinct records per port, from the three latest monthly files.

    The forecast weighs the latest file 3, the one before 2 and the one before
    that 1 (a month with no records for the port counts as 0), and is made for
    the month after the latest file in the data.  One grouped pass per port.
    """
    monthly = arrivals.where(F.col("i94port").isNotNull()).groupBy(
        F.col("i94port").alias("port"),
        (F.col("i94yr").cast("int") * 12 + F.col("i94mon").cast("int") - 1).alias("m"),
    ).agg(F.count_distinct("cic_id").alias("arrivals"))
    # The latest file month is one number; it comes back to the driver as a literal.
    file_month = F.col("i94yr").cast("int") * 12 + F.col("i94mon").cast("int") - 1
    last = arrivals.where(F.col("i94port").isNotNull()).agg(F.max(file_month)).first()[0]
    if last is None:
        return monthly.select(
            "port", F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"),
            F.lit(None).cast("double").alias("forecast_arrivals"), F.lit(None).cast("bigint").alias("last_month_arrivals"),
        )
    with_last = monthly.withColumn("_last", F.lit(last))
    age = F.col("_last") - F.col("m")
    weight = F.when(age == 0, 3).when(age == 1, 2).when(age == 2, 1).otherwise(0)
    per_port = with_last.groupBy("port", "_last").agg(
        (F.sum(weight * F.col("arrivals")) / 6.0).alias("forecast_arrivals"),
        F.sum(F.when(age == 0, F.col("arrivals")).otherwise(0)).cast("bigint").alias("last_month_arrivals"),
    )
    target = F.col("_last") + 1
    return per_port.select(
        "port",
        F.floor(target / 12).cast("int").alias("year"),
        (target % 12 + 1).cast("int").alias("month"),
        "forecast_arrivals",
        "last_month_arrivals",
    )


def run_overstay_risk_model(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return overstay_risk_model(read_arrivals(spark, root))


def run_arrival_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    return arrival_volume_forecast(read_arrivals(spark, root))
