"""The operators applied to a folder of tables, each over the whole of its table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tensiolake.llm.centroids import cluster_vectors
from tensiolake.llm.languages import identify_languages
from tensiolake.llm.licenses import scan_licenses
from tensiolake.llm.main_text import extract_main_text
from tensiolake.llm.mixing import words_taken
from tensiolake.llm.near_text import near_duplicate_classes
from tensiolake.llm.near_vectors import near_duplicate_vectors
from tensiolake.llm.nearest import nearest_vectors
from tensiolake.llm.pieces import encode_texts, load_pieces
from tensiolake.llm.url_filter import judge_urls
from tensiolake.llm.warc import read_archives, write_archives
from tensiolake.session import work_root

#: Host and path of allowed and blocked parts of the web.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
#: Words in host names of sites that sell or advertise and hold no prose.
UNWANTED_HOSTS = ["casino", "bet", "bets", "betting", "poker", "slots", "pills", "pharmacy", "viagra", "loans", "porn", "xxx", "ads", "adserver", "track", "tracker", "doubleclick"]
PIECES_FILE = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicate documents for each document: doc_id, class_id, class_size and kept."""
    return near_duplicate_classes(_table(spark, folder, "documents")).selectExpr(
        "doc_id", "class_id", "class_size", "coalesce(doc_id = class_id, class_id is null) as kept")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near-equal embeddings within each label."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names."""
    return scan_licenses(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from two thirds of them."""
    return identify_languages(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives in the shared folder and read back: one row per record."""
    archives = work_root(spark)
    write_archives(_table(spark, folder, "pages"), archives)
    return read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to a mix of all sources at target weights."""
    return words_taken(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page."""
    return extract_main_text(_table(spark, folder, "pages"))


def document_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of each document, its next best segmentation, and whether decoding restores it."""
    model = load_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES_FILE))
    return encode_texts(_table(spark, folder, "documents"), model)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that decides."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES, UNWANTED_HOSTS).drop("url")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of the embeddings, with the distance of each to its centroid."""
    return cluster_vectors(_table(spark, folder, "embeddings"))
