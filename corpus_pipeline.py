"""From raw documents to token ids: language, near duplicates, mix of sources, encoding.

``STAGES`` lists (name, function); each function takes (spark, docs, folder) and returns a DataFrame,
which is stored before the next stage reads it. All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensiolake.llm.jobs import PIECES_FILE
from tensiolake.llm.languages import keep_identified
from tensiolake.llm.mixing import mix_sources
from tensiolake.llm.near_text import drop_near_duplicates
from tensiolake.llm.pieces import encode_texts, load_pieces
from tensiolake.session import work_root


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their language, if it can be told; those without any letter go."""
    return keep_identified(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix of sources: one document for each run of a document's words that a slot of the mix takes.

    A document taken whole once comes back in as many rows as blocks it lies in; one taken twice, twice.
    A part that a slot takes only in front is cut there.
    """
    parts = mix_sources(docs).where("n_words > 0")
    words = F.regexp_extract_all("part", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    text = F.when(F.col("n_words") == F.col("held"), F.col("part")).otherwise(F.array_join(F.slice(words, F.lit(1), F.col("n_words").cast("int")), ""))
    parts = parts.select("row", text.alias("text"))
    columns = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return parts.select(*(columns[c].alias(c) if c in columns else F.col("row")[c].alias(c) for c in docs.columns))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with its next best segmentation."""
    return encode_texts(docs, load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)))


STAGES = [("language", known_language), ("near duplicates", one_of_each), ("mix", mixed), ("pieces", encoded)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, storing each result in the shared folder."""
    docs, out = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"), work_root(spark)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
