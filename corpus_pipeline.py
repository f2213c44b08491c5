"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns a DataFrame; all but the last
return documents with the columns of the table (doc_id, text, lang, source, n_chars).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.languages import fit_languages, predict_languages
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.private_data import fit_private_data, mask_private_data
from ledgerline.llm.simhash import drop_near_duplicates
from ledgerline.sources.tables import new_run_dir, table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text; documents without a letter have none and go.

    If no document with text has a ``lang`` to learn from, all keep theirs as it is.
    """
    model, lettered = fit_languages(docs), docs.filter(F.col("text").rlike(r"\p{L}"))
    if model is None:
        return lettered
    return predict_languages(lettered, model).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def hide_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` is the length of the new text."""
    masked = mask_private_data(docs, fit_private_data(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("PII", hide_private_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is written and read again."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
