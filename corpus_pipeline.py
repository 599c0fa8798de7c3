"""Prepare a text corpus for language-model training, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and works on all documents that the stage
before it kept. All but the last return the columns of ``documents``; columns that no stage
knows pass through unchanged, whatever their names. Null and empty texts have no language, so
the first stage drops them; the others keep them. Empty tables stay empty. ``run`` writes each
result to the session's shared folder and reads it back for the next stage, so a lost
executor costs one stage at most; only the last result stays there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.language import UNKNOWN, fit_languages, identify_languages, learnable
from marquee.llm.mixing import mix_sources
from marquee.llm.near_dup import near_duplicate_members
from marquee.llm.packing import pack_documents
from marquee.llm.pseudonyms import pseudonymize, session_key
from marquee.session import new_run_dir, shared_root
from marquee.sources.files import scratch_folder

# A document stays if its words give some language at least this probability on average.
LEAST_LANGUAGE_SCORE = 0.3
# Documents are near copies if they share at least this percentage of their word shingles.
NEAR_COPY_PERCENT = 80
KNOWN = ("doc_id", "text", "lang", "source", "n_chars")


def _set_aside(docs: DataFrame) -> DataFrame:
    """The known columns, and all others in one, so that their names clash with none of a stage."""
    others = [docs[f"`{name}`"] for name in docs.columns if name not in KNOWN]
    return docs.select(*[name for name in KNOWN if name in docs.columns], *([F.struct(*others).alias("others")] if others else []))


def _put_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[F.col(name) if name in KNOWN else F.col("others").getField(name).alias(name)
                         for name in columns])


def identify(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Label documents with their language; those without a recognisable one go."""
    known = _set_aside(docs)
    told = identify_languages(known.drop("lang"), fit_languages(learnable(known)))
    kept = told.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return _put_back(kept.withColumnRenamed("lang_pred", "lang"), docs.columns)


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the least id.

    Documents with different texts stay, also if they share an id or have none.
    """
    members = near_duplicate_members(docs, NEAR_COPY_PERCENT)
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("kept_id"), "text_key")).alias("first")
    kept = members.groupBy(F.coalesce("group_key", F.xxhash64("doc_id", "text_key"))).agg(first) \
        .select("first.kept_id", "first.text_key")
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("text") == F.col("text_key"))
    return _put_back(_set_aside(docs).join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"]), docs.columns)


def protect(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal values."""
    changed = pseudonymize(_set_aside(docs), session_key(spark))
    return _put_back(changed.withColumn("n_chars", F.length("text").cast("long")), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    mixed = mix_sources(docs).where("copies > 0").select(
        F.col("doc_id").alias("mixed_id"), "text_key", "copies").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("mixed_id")) & (F.xxhash64("text") == F.col("text_key"))
    repeated = _set_aside(docs).join(mixed, same).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return _put_back(repeated, docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise and place all documents in training sequences."""
    return pack_documents(docs.select("doc_id", "text"))


STAGES = [
    ("language identification", identify),
    ("near-duplicate removal", deduplicate),
    ("pseudonyms", protect),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    packed = f"{new_run_dir(spark, 'corpus')}/{len(STAGES)}"
    with scratch_folder(spark, shared_root(spark)) as folder:
        for place, (_, stage) in enumerate(STAGES, 1):
            path = packed if place == len(STAGES) else f"{folder}/{place}"
            stage(spark, docs, tables_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
