"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that its
predecessor kept and returns a DataFrame.  ``run`` writes each result as Parquet
to the shared folder and hands the written table on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm import decontamination, language_id, packing, similar_lines, simhash
from roadstar.llm.queries import END_OF_DOCUMENT, word_tokenizer
from roadstar.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language: those without text or without a letter."""
    judged = language_id.identify(docs.select("doc_id", "text", "lang", F.struct(*docs.columns).alias("row")))
    return judged.where(F.col("lang_pred") != language_id.UNDETERMINED).select("row.*")


def drop_similar_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that resemble an earlier line out of the texts; documents of which no word is left go."""
    kept = similar_lines.remove_similar_lines(docs.select("doc_id", "text", F.struct(*(x for x in docs.columns if x != "text")).alias("row")))
    kept = kept.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") == 0, F.col("row.n_chars")).otherwise(F.length("text")).cast("long")}
    return kept.select(*((changed[x] if x in changed else F.col("row")[x]).alias(x) for x in docs.columns))


def _keyed(docs: DataFrame) -> DataFrame:
    """(doc_id, text, row): ids that tell texts apart even if their own ids are null or shared; those with an id sort first."""
    key = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    return docs.select(key.alias("doc_id"), "text", F.struct(*docs.columns).alias("row"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest doc_id; one without an id only if none has any."""
    keyed = _keyed(docs)
    groups = stored(simhash.near_duplicates(keyed), "near-copies")
    kept = keyed.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti")
    repeated = stored(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-rows")
    # whole texts are grouped only where a row comes several times
    single = kept.join(repeated, "doc_id", "left_anti")
    return single.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter item."""
    keyed = _keyed(docs)
    hits = decontamination.find_contamination(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return keyed.join(stored(hits.where("contaminated").select("doc_id"), "contaminated"), "doc_id", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return packing.pack(docs, word_tokenizer(), END_OF_DOCUMENT)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_similar_lines),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; the packed sequences of the last."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
