"""From raw documents to training tokens, stage by stage.

Each stage works on everything that the one before it kept, written as Parquet between
them, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteline.llm.byte_bpe import RANKS_FILE, encode_texts
from quoteline.llm.mixing import mix_sources, text_hash
from quoteline.llm.quality_rules import apply_quality_rules, fit_quality
from quoteline.llm.simhash_dedup import near_duplicates
from quoteline.llm.surrogates import replace_entities, surrogate_key
from quoteline.session import new_work_dir
from quoteline.sources.folder import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return apply_quality_rules(docs, model, into="_rules").where("_rules.kept").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates. Documents without an id all stay."""
    groups = near_duplicates(docs, shingle=3, max_bits=3)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    chosen = docs.join(kept, "doc_id").dropDuplicates(["doc_id"]).select(docs.columns)
    return chosen.unionAll(docs.where("doc_id is null"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates in the place of personal data and secrets."""
    replaced = replace_entities(docs, surrogate_key(spark))
    return replaced.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix takes it."""
    plan = mix_sources(docs).where("copies > 0").select(
        F.struct("doc_id", "source", "text_hash").alias("_key"), F.sequence(F.lit(1), "copies").alias("_copies")
    )
    keyed = docs.withColumn("_key", F.struct("doc_id", "source", text_hash("text")))
    return keyed.join(plan, keyed["_key"].eqNullSafe(plan["_key"])).withColumn("_copy", F.explode("_copies")).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, checked by decoding them."""
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    same = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return encoded.select(
        "doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), same.alias("decodes")
    )


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", one_of_each_group),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir`` and return the last one's result."""
    docs, out = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{place}")
        docs = spark.read.parquet(f"{out}/{place}")
    return docs
