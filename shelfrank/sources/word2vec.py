"""Word2Vec models in Spark ML's persistence format, which other programs can open with `Word2VecModel.load`.

The format is one line of JSON under `metadata`, and (word, vector) rows as Parquet under `data`. Spark ML passes the
vectors through the driver. This module reads and writes them as a DataFrame, so driver memory does not limit their size.
"""

import json
import time
import uuid

from pyspark.ml.feature import Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from shelfrank.params import WordModelParams
from shelfrank.sources.files import create_file, exists, list_folder, rename_file

_MODEL_CLASS = "org.apache.spark.ml.feature.Word2VecModel"


def word2vec_table(model: Word2VecModel) -> DataFrame:
    """Return the vectors of a Spark ML model as (word, vector) rows."""
    return model.getVectors().select(
        "word", vector_to_array("vector", "float32").alias("vector")
    )


def read_word2vec(spark: SparkSession, folder: str) -> DataFrame:
    """Read a saved model as (word, vector) rows, falling back to Spark ML for the single-row format before Spark 2.2."""
    df = spark.read.parquet(f"{folder}/data")
    return df if "vector" in df.columns else word2vec_table(Word2VecModel.load(folder))


def _build_metadata_json(spark: SparkSession, params: WordModelParams) -> str:
    param_map = {
        "inputCol": "words",
        "outputCol": "vector",
        "vectorSize": params.dimensions,
        "windowSize": params.window,
        "maxIter": params.passes,
        "stepSize": params.step,
        "maxSentenceLength": params.max_sentence,
        "minCount": 0,
        "seed": params.seed,
    }
    metadata = {
        "class": _MODEL_CLASS,
        "uid": f"w2v_{uuid.uuid4().hex[:12]}",
        "timestamp": time.time_ns() // 10**6,
    }
    return json.dumps(
        metadata
        | {"sparkVersion": spark.version, "paramMap": param_map, "defaultParamMap": {}}
    )


def write_word2vec(vectors_df: DataFrame, params: WordModelParams, folder: str) -> None:
    """Save (word, vector) rows as a model in `folder`, failing if it contains anything other than a saved model.

    The model is staged under `<folder>-versions` and moved into place only when complete. Any previous model is
    archived there rather than deleted.
    """
    spark = vectors_df.sparkSession
    folder = str(folder).rstrip("/")
    if (entries := sorted(list_folder(spark, folder))) not in (
        [],
        ["data", "metadata"],
    ):
        raise FileExistsError(
            f"{folder} is not a saved word model; it holds {entries[:3]}"
        )
    version_prefix = f"{folder}-versions/{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    size_error_expr = f"raise_error('the vector of ' || word || ' does not have {params.dimensions} values')"
    vector_expr = f"IF(size(vector) = {params.dimensions}, CAST(vector AS array<float>), {size_error_expr}) AS vector"
    vectors_df.selectExpr("word", vector_expr).write.parquet(
        f"{version_prefix}-new/data"
    )
    create_file(
        spark,
        f"{version_prefix}-new/metadata/part-00000",
        _build_metadata_json(spark, params) + "\n",
    )
    if exists(spark, folder):
        rename_file(spark, folder, f"{version_prefix}-replaced")
    rename_file(spark, f"{version_prefix}-new", folder)
