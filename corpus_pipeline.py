"""Turn a table of raw documents into token sequences for training, stage by stage.

Each stage takes the documents that the stage before it kept and returns a
table; the table is written as Parquet in the shared working folder and read
again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.bpe import encode_texts, read_definition
from lendwatch.llm.language import UNKNOWN, learn_languages, predict_language
from lendwatch.llm.mixing import mix_documents
from lendwatch.llm.near_duplicates import drop_near_duplicates
from lendwatch.llm.personal_data import mask_personal_data
from lendwatch.session import checkpoint_dir


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any recognisable language, and fill in missing languages.

    If no document names its language, none can be recognised; then only texts
    without letters are dropped, and languages stay missing.
    """
    languages = learn_languages(docs)
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predict_language(docs, languages, docs.columns).where(F.col("lang_pred") != UNKNOWN)
    return found.select(*[F.coalesce("row.lang", "lang_pred").alias(c) if c == "lang" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def mask_identifiers(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; all documents stay, with their new lengths."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that clean, rough and toxic text reach their target shares."""
    mixed = mix_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), docs.columns)
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document: id, source, number of tokens and the ids, four bytes each."""
    encoded = encode_texts(docs, read_definition(), ["doc_id", "source"])
    return encoded.select("row.*", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("identify_language", identify_language),
    ("remove_near_duplicates", remove_near_duplicates),
    ("mask_identifiers", mask_identifiers),
    ("mix_domains", mix_domains),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir`` and return what the last one wrote."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
