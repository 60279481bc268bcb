"""Reader for corpus tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following tables, including any additional columns.

    - ``documents``: doc_id, text, lang, source, n_chars
    - ``labels``: doc_id, quality, toxic
    - ``embeddings``: vec_id, embedding, label
    - ``conversations``: conv_id, turn, role, text
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
