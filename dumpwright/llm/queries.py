"""The text and vector operators applied to a folder of tables, with production settings.

Each function takes ``(spark, tables_dir)`` and returns one row for each row of
its table, or for each query and neighbour.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpwright.llm import (bpe, language_id, lexical_search, mixing, pii, quality_model, quality_rules, simhash, toxicity,
                            url_rules, vector_search)
from dumpwright.llm.common import fold, table


def encode_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all texts; digests of the token ids and of the decoded text stand for both.

    The vocabulary is read from the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = bpe.encode(table(spark, tables_dir, "documents"), vocabulary, keep=["doc_id"], decoded=True)
    return coded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document, beside its source's size and target."""
    rows = mixing.sized(table(spark, tables_dir, "documents"))
    return mixing.with_repeats(rows, mixing.plan_mixture(rows)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source")


def predict_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    trees = language_id.train(docs.where(~held_out))
    return language_id.predict(docs, trees, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of three of four folds."""
    docs, held_out = table(spark, tables_dir, "documents"), fold(F.col("doc_id"), 4) == 2
    model = quality_model.train(docs, table(spark, tables_dir, "labels").where(~held_out))
    return quality_model.score(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is blocked, by a host rule or by mined rules."""
    return url_rules.judge(table(spark, tables_dir, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict")


def judge_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document, and whether the rules' votes keep it."""
    judged = quality_rules.judge(table(spark, tables_dir, "documents"), keep=["doc_id"])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "good")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id of its group of near-duplicates."""
    docs = table(spark, tables_dir, "documents")
    return simhash.group(simhash.fingerprints(docs, keep=["doc_id"])).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    def places(kinds: list[str]):
        return F.concat_ws(",", *[F.expr(
            f"transform({kind}, s -> concat_ws(':', '{kind}', s.start, s.end))") for kind in kinds])

    base = list(pii.PATTERNS)
    return pii.find(table(spark, tables_dir, "documents")).select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(places(base), 256).alias("base_sha256"), places([*base, "other"]).alias("spans"))


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vector_search.search(table(spark, tables_dir, "embeddings"), F.col("id") % 20 == 0)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four of five folds."""
    docs, held_out = table(spark, tables_dir, "documents"), fold(F.col("doc_id"), 5) == 0
    model = toxicity.train(docs, table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return lexical_search.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
