"""Runnable jobs over a folder of tables, each ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm import (
    ball_tree,
    byte_bpe,
    language_codes,
    neighbour_partitions,
    packing,
    phrases,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
    url_filter,
    vector_codes,
)
from tradewind.llm.pretokens import tokenizer_file
from tradewind.llm.sampling import sample_per_class
from tradewind.llm.storage import stored

#: Sites that are always left out or let in, by host and start of the path.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _held_out(id_col: str = "doc_id") -> Column:
    """A fixed fifth of the documents, which no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages to take into a corpus, by their address."""
    return url_filter.judge_urls(_table(spark, source_dir, "pages"), SITE_RULES)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long every document is in bytes and tokens, and whether it exceeds 512 tokens."""
    path = tokenizer_file("byte_bpe_50k.json")
    return token_counts.token_counts(_table(spark, source_dir, "documents"), path, max_tokens=512)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where documents hold passwords, keys and other secrets."""
    found = secret_scan.find_secrets(_table(spark, source_dir, "documents"))
    base = [rule.kind for rule in secret_scan.BASE_RULES]

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(of(*base)), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as sequences of at most 1024 tokens."""
    return packing.pack_documents(_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are copies of each other, up to small changes."""
    return simhash.near_duplicates(_table(spark, source_dir, "documents"))


def document_round_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_bpe.round_trip_digests(
        _table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken")
    )


def embedding_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 highest inner products of every 20th embedding, exactly."""
    return ball_tree.top_products(_table(spark, source_dir, "embeddings"), F.col("id") % 20 == 0)


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """About the 20 nearest embeddings of every 20th one."""
    return neighbour_partitions.nearest_neighbours(_table(spark, source_dir, "embeddings"), F.col("id") % 20 == 0)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from documents outside the held-out fifth."""
    docs = _table(spark, source_dir, "documents")
    model = language_codes.learn_languages(docs.where(~_held_out()))
    return language_codes.identify_languages(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learn from the labelled documents outside the held-out fifth.

    The sample is drawn from the labels alone, so it is small enough to broadcast and no
    text is shuffled to find those it needs.
    """
    marked = labels.where(~_held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where("toxic IS NOT NULL")
    sample = sample_per_class(marked, "toxic", "doc_id", toxicity.MOST_TEXTS)
    return toxicity.learn_toxicity(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is toxic."""
    docs = _table(spark, source_dir, "documents")
    model = toxicity_model(docs, _table(spark, source_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together best."""
    return phrases.collocations(_table(spark, source_dir, "documents"), top=2000)


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding as eight hexadecimal codes, with what that loses per vector and label."""
    coded, codebooks = vector_codes.compress_vectors(_table(spark, source_dir, "embeddings"))
    coded = stored(coded)
    lost = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(lost, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256")
    )
