"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, source_dir)``; what it
returns is written and becomes the next step's ``docs``.  All but the last keep the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm import language_codes, packing, queries, secret_scan, simhash, toxicity
from tradewind.llm.pretokens import tokenizer_file
from tradewind.llm.storage import release, stored
from tradewind.llm.text_filter import keep_texts


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out every document whose own text scores as toxic.  A NULL text counts as empty."""
    model = queries.toxicity_model(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return keep_texts(docs, lambda text: model.score(text) < 0.5)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents in no language that the labelled ones are in.

    If none is labelled, only those without any letter are left out.  NULL texts have none.
    """
    learned = language_codes.learn_languages(docs)
    model = learned if learned.languages else language_codes.any_language()

    def is_known(text: str | None) -> bool:
        language, _, ambiguous = model.decode(text)
        return language != language_codes.UNDETERMINED and not ambiguous

    return keep_texts(docs, is_known)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Documents are told apart by id and text, so different texts under one id, or without
    any, are each judged alone.  Of repeated rows one stays.  NULL and empty texts are
    copies of each other.
    """
    document = F.struct("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("content"))
    keyed = docs.withColumn("document", document)
    groups = simhash.near_duplicates(keyed, id_col="document")
    kept = groups.where("document = component_id").select("document").distinct()
    repeated = stored(groups.groupBy("document").count().where("count > 1").select("document"))
    first = keyed.join(kept, "document", "left_semi")
    once = first.join(repeated, "document", "left_semi").dropDuplicates(["document"])
    return first.join(repeated, "document", "left_anti").unionByName(once).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace passwords, keys and other secrets in the texts.  NULL texts and repeated rows stay."""
    clean = secret_scan.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Lay the documents out in sequences of at most 1024 tokens.  A NULL text counts as empty."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    used = None
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir))
        if used is not None:
            release(used)
        used = docs
    return docs
