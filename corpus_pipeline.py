"""Prepare a text corpus for training: language, duplicates, mix, tokens.

Each stage takes (spark, docs, sf_dir) and returns a table that is written as
Parquet and read again as the next stage's ``docs``.  All but the last return
the columns of ``docs``, whatever their names and types.  An empty table stays
empty in every stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.corpus import table
from farebox.llm.exact_dedup import exact_copies
from farebox.llm.jobs import tokenizer_model
from farebox.llm.language import fit_languages, identify_languages
from farebox.llm.membership import possibly_among, surely_not_among
from farebox.llm.mixing import mix_sources
from farebox.llm.near_dedup import near_duplicates
from farebox.llm.sentence_pieces import encode_documents
from farebox.sources.scratch import Scratch

# Bits of a row's number that hold its place in a file.
ROW_BITS = 40


def _numbered(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """The rows of ``docs``, each whole in ``row``, with a number of its own.

    doc_id may be missing or repeat, and any column name may occur.  Rows of
    stored files are numbered by their file and place in it, which never
    change.  Other rows are written down with their numbers first.
    """
    whole = F.struct("*").alias("row")
    try:
        place = docs.metadataColumn("_metadata")
        rows = docs.select(place["file_path"].alias("file"), place["row_index"].alias("place"), whole)
    except AnalysisException:
        return scratch.store(docs.select(F.monotonically_increasing_id().alias("number"), whole))
    files = scratch.store(rows.select("file").distinct()
                          .withColumn("n", F.row_number().over(Window.orderBy("file")).cast("long")))
    return rows.join(files, "file").select((F.shiftleft("n", ROW_BITS) + F.col("place")).alias("number"), "row")


def _texts(rows: DataFrame) -> DataFrame:
    """``rows`` for operators that decide by doc_id: the number takes its place."""
    return rows.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text"))


def _without(rows: DataFrame, dropped: DataFrame, scratch: Scratch) -> DataFrame:
    """``rows`` as they came, but for those whose number is among ``dropped``."""
    dropped = scratch.store(dropped)
    return (surely_not_among(rows, dropped, "number")
            .unionByName(possibly_among(rows, dropped, "number").join(dropped, "number", "left_anti"))
            .select("row.*"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or far from every labelled language.

    Null texts have no letters; rows that repeat are judged alike.
    """
    scratch = Scratch(spark, "languages")
    rows = _numbered(docs, scratch)
    judged = identify_languages(_texts(rows), fit_languages(docs, scratch))
    return _without(rows, judged.where("rejected").select(F.col("doc_id").alias("number")), scratch)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with the same text; a null text counts as empty.

    The largest doc_id stays, and one row of those that repeat it.
    """
    scratch = Scratch(spark, "exact-copies")
    rows = _numbered(docs, scratch)
    named = rows.select(F.struct("row.doc_id", "number").alias("doc_id"), F.col("row.text").alias("text"))
    return _without(rows, exact_copies(named, scratch).where("NOT kept").select("doc_id.number"), scratch)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with nearly the same text; null and empty texts stay.

    The smallest doc_id stays, and a document without one only if no other has one.
    """
    scratch = Scratch(spark, "near-duplicates")
    rows = _numbered(docs, scratch)
    groups = near_duplicates(_texts(rows), scratch).select(F.col("doc_id").alias("number"), "component_id")
    named = groups.join(rows.select("number", "row.doc_id"), "number")
    first = named.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "number"))["number"].alias("first"))
    return _without(rows, named.join(first, "component_id").where("number != first").select("number"), scratch)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its target.

    Null texts have no words and change no target.  Equal rows are drawn one by
    one; together they enter as often as all of them were drawn.
    """
    # Known by what they hold, so that the same documents always give the same mix.
    content = F.sha2(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}), 256)
    rows = docs.select(content.alias("content"), F.struct("*").alias("row"))
    copies = (mix_sources(rows.select(F.col("content").alias("doc_id"), "row.text", "row.source"))
              .groupBy(F.col("doc_id").alias("content")).agg(F.sum("copies").alias("copies")).where("copies > 0"))
    return (rows.dropDuplicates(["content"]).join(copies, "content")
            .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix, one row for each; a null text has none."""
    return encode_documents(docs, tokenizer_model()).select("doc_id", "ids")


STAGES = [("language", known_language), ("exact duplicates", without_copies),
          ("near duplicates", without_near_copies), ("mix", mixed), ("tokens", encoded)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    scratch = Scratch(spark, "pipeline")
    docs = table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        after = scratch.store(stage(spark, docs, sf_dir))
        if i:
            scratch.drop(docs)
        docs = after
    return docs
