"""The corpus jobs over the tables of a data folder; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import collocations, decontamination, embedding_dedup, html, language_id, language_model, mixing, ngram_join, quality, secrets, substring_dedup
from tessera.llm.groups import stored
from tessera.session import load_table

#: Wanted shares of the languages in a training mixture.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
#: Documents that score less are rejected.
LEAST_QUALITY = 0.3


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and other surroundings."""
    pages = load_table(spark, data_dir, "pages")
    return html.extract_text(pages, html.fit(pages))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    return secrets.secret_report(load_table(spark, data_dir, "documents"))


def language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to read each document so that the languages reach their wanted shares of tokens."""
    documents = stored(mixing.measured(load_table(spark, data_dir, "documents")).drop("text"), "measures")
    mixture = mixing.fit(documents, F.col("lang"), LANGUAGE_WEIGHTS)
    return mixing.with_rates(documents, mixture).select("doc_id", "source", "lang", "n_tokens", "domains", "rate", "copies")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages that occur earlier in the corpus are removed."""
    left = substring_dedup.remove_repeats(load_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark items."""
    found = decontamination.contamination(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
    return found.drop("matches")


def fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under an n-gram model of the whole corpus."""
    return language_model.backoff_scores(load_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return ngram_join.ngram_join(load_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is, as the quality labels mark it; a fifth of the ids is kept from training."""
    documents = load_table(spark, data_dir, "documents")
    model = quality.fit(quality.labelled_documents(documents, load_table(spark, data_dir, "labels")))
    return quality.with_quality(documents.select("doc_id", "text"), model).select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with the same label that point in almost the same direction."""
    return embedding_dedup.near_duplicates(load_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, told from its text; a quarter of the ids is kept from training."""
    documents = load_table(spark, data_dir, "documents")
    model = language_id.fit(language_id.labelled_documents(documents))
    found = language_id.with_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def telling_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    return collocations.collocations(load_table(spark, data_dir, "documents"))
