"""Corpus jobs: each applies one operator, with production settings, to its whole table.

Every job takes a session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.corpus import table
from farebox.llm.exact_dedup import exact_copies
from farebox.llm.language import fit_languages, identify_languages
from farebox.llm.lexical_search import search_documents
from farebox.llm.licences import scan_licences
from farebox.llm.line_dedup import drop_repeated_lines
from farebox.llm.mixing import mix_sources
from farebox.llm.near_dedup import near_duplicates
from farebox.llm.quality import score_quality
from farebox.llm.repeated_passages import remove_repeats
from farebox.llm.sentence_pieces import encode_documents
from farebox.llm.url_rules import judge_urls
from farebox.llm.vector_dedup import near_vectors
from farebox.sources.scratch import Scratch


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_copies(table(spark, data_dir, "documents"), Scratch(spark, "exact-copies"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document enter a mix with target weights by source."""
    return mix_sources(table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return (encode_documents(table(spark, data_dir, "documents"), tokenizer_model())
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(ids, 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def tokenizer_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out() -> Column:
    """A quarter of all documents, by a checksum of their id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the others' labels."""
    docs = table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out()), Scratch(spark, "languages"))
    return identify_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licences(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from disagreeing rules of thumb."""
    return score_quality(table(spark, data_dir, "documents"), Scratch(spark, "quality"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages' addresses are allowed."""
    return judge_urls(table(spark, data_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 percent of their runs of four words."""
    return near_duplicates(table(spark, data_dir, "documents"), Scratch(spark, "near-duplicates"),
                           words=4)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return near_vectors(table(spark, data_dir, "embeddings"), Scratch(spark, "near-vectors"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    return remove_repeats(table(spark, data_dir, "documents"), Scratch(spark, "passages")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without lines that an earlier one has."""
    return drop_repeated_lines(table(spark, data_dir, "documents"), Scratch(spark, "lines")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


LETTERS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

REPEATED_LINES_SQL = rf"""
WITH docs AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
split AS (SELECT doc_id, unnest(range(len(lines))) AS place, unnest(lines) AS line FROM docs),
keyed AS (SELECT *, translate(trim(line, E' \t\n\x0b\f\r'), {LETTERS}) AS line_key FROM split),
repeated AS (SELECT line_key, min(doc_id) AS first_doc FROM keyed WHERE length(line_key) >= 10
             GROUP BY line_key HAVING count(DISTINCT doc_id) > 1)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (first_doc < doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place)
                       FILTER (first_doc IS NULL OR first_doc = doc_id), '')) AS kept_sha256
FROM keyed LEFT JOIN repeated USING (line_key) GROUP BY doc_id"""


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return search_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"),
                            Scratch(spark, "search"))


BEST_DOCUMENTS_SQL = rf"""
WITH words AS (
  SELECT 'doc' AS kind, doc_id AS id, unnest(regexp_extract_all(translate(text, {LETTERS}),
         '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents
  UNION ALL
  SELECT 'item', item_id, unnest(regexp_extract_all(translate(text, {LETTERS}),
         '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) FROM benchmark),
sizes AS (SELECT id AS doc_id, count(*) AS n FROM words WHERE kind = 'doc' GROUP BY id),
corpus AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM sizes),
found AS (SELECT id AS doc_id, term, count(*) AS tf FROM words WHERE kind = 'doc' GROUP BY id, term),
rarity AS (SELECT term, CAST(floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
           FROM found, corpus GROUP BY term),
asked AS (SELECT id AS item_id, term, count(*) AS times FROM words WHERE kind = 'item' GROUP BY id, term),
scored AS (
  SELECT item_id, doc_id, CAST(sum(times * w * ((1000000000 * tf) //
         (1000 * tf + 8 * (25 + (75 * n * docs) // terms)))) AS BIGINT) AS score
  FROM asked JOIN found USING (term) JOIN rarity USING (term) JOIN sizes USING (doc_id), corpus
  GROUP BY item_id, doc_id),
ranked AS (SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
                  doc_id, score FROM scored WHERE score > 0)
SELECT * FROM ranked WHERE rank <= 10"""
