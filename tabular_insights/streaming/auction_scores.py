"""Probabilities that auctions will be competitive, as their listings stream in.

The logistic model and the category levels it was fitted with are stored first.
The stream loads them, encodes each listing with the same expressions as the
training rows and appends its scores to a Parquet table.  Closing price and
label are never read.  The table's own log names the files of every finished
batch, so a job that is stopped and started again neither loses nor repeats an
auction.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.models import SparkClassifier
from ..operators.relational import clean_column_names
from ..plans.auctions import CATEGORICAL, ID, NUMERIC, auction_clean_names, fitted, levels_of, predictor_columns
from ..sources.tables import SCHEMAS, stream_path
from ..workspace import latest_version, new_version_name, path_exists, work_path, write_text

LEVEL_SCHEMA = "column_name string, position int, text string, number double"
SCORE_SCHEMA = f"{ID} bigint, p_0 double, p_1 double, predicted int"


def store_model(model: SparkClassifier, levels: dict[str, list], model_dir: str, spark: SparkSession) -> None:
    """Store a fitted logistic model and its category levels as a new version under ``model_dir``."""
    path = f"{model_dir.rstrip('/')}/{new_version_name()}"
    rows = [(c, i, None, v) if isinstance(v, float) else (c, i, v, None)
            for c, found in levels.items() for i, v in enumerate(found)]
    spark.createDataFrame(rows, LEVEL_SCHEMA).coalesce(1).write.parquet(f"{path}/levels")
    model.model.write().save(f"{path}/model")
    write_text(spark, f"{path}/_SUCCESS", "")


def load_model(spark: SparkSession, model_dir: str) -> tuple[LogisticRegressionModel, dict[str, list]]:
    """The newest model that was stored completely, with its category levels."""
    path = latest_version(spark, model_dir)
    if path is None:
        raise FileNotFoundError(f"no stored model under {model_dir}")
    levels: dict[str, list] = {c: [] for c in CATEGORICAL}
    for r in spark.read.schema(LEVEL_SCHEMA).parquet(f"{path}/levels").orderBy("column_name", "position").collect():
        levels[r["column_name"]].append(r["text"] if r["number"] is None else r["number"])
    return LogisticRegressionModel.load(f"{path}/model"), levels


def score_listings(listings: DataFrame, model: LogisticRegressionModel, levels: dict[str, list]) -> DataFrame:
    """Scores of listings with tidy column names, batch or stream.

    A level that the model doesn't know, or NULL, counts as the first level.  A
    listing without seller rating or opening price gets NULL scores.
    """
    columns = predictor_columns(levels)
    unknown = reduce(or_, [F.col(c).isNull() for c in NUMERIC])
    rows = listings.select(ID, unknown.alias("unknown"), *[F.coalesce(x, F.lit(0.0)).alias(c) for c, x in columns.items()])
    p_1 = F.when(~F.col("unknown"), F.col("_p1"))
    return SparkClassifier(model, list(columns)).probability(rows) \
        .select(ID, (1 - p_1).alias("p_0"), p_1.alias("p_1"), (p_1 > 0.5).cast("int").alias("predicted"))


def run_score_stream(spark: SparkSession, source: str, model_dir: str, state_dir: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Score every auction file not yet seen under ``source`` and stop."""
    reader = spark.readStream.schema(SCHEMAS["auctions"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    scores = score_listings(clean_column_names(reader.parquet(source)), *load_model(spark, model_dir))
    (scores.writeStream.format("parquet").option("checkpointLocation", f"{state_dir}/checkpoint")
           .trigger(availableNow=True).start(f"{state_dir}/scores").awaitTermination())


def read_scores(spark: SparkSession, state_dir: str) -> DataFrame:
    """All scores of finished batches."""
    if not path_exists(spark, f"{state_dir}/scores/_spark_metadata"):
        return spark.createDataFrame([], SCORE_SCHEMA)
    return spark.read.schema(SCORE_SCHEMA).parquet(f"{state_dir}/scores")


def auction_score_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the auctions of a data folder past a stored model and return every score.

    The first run fits the model on the train auctions and stores it; later
    runs go on with that model and the auctions that came since.
    """
    source = stream_path(spark, data_dir, "auctions")
    state_dir = work_path(spark, "streams", f"auction_scores_{hashlib.md5(source.encode('utf-8')).hexdigest()[:12]}",
                          work_dir=work_dir)
    model_dir = f"{state_dir}/model"
    if latest_version(spark, model_dir) is None:
        store_model(fitted(spark, data_dir, "logistic")[0], levels_of(auction_clean_names(spark, data_dir)), model_dir, spark)
    run_score_stream(spark, source, model_dir, state_dir, max_files_per_trigger)
    return read_scores(spark, state_dir)
