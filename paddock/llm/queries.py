"""Corpus queries over a folder of tables: each reads its tables and applies one operator to all rows."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import decontaminate, embedding_links, html_text, labelled_contacts, labelled_pages, mixing, ngram_join, personal_data, phrases, quality, repeated_text, token_alignment, token_files, url_filter, vector_search
from paddock.llm.tables import stored
from paddock.session import work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> F.Column:
    """One document in five, by its id, is kept from training to measure the classifier."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; those scored 0.3 or more are predicted to be good."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    weights = quality.train(docs, table(spark, folder, "labels").where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), quality.quality_score(docs, weights).alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0)))


def link_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of near copies of every document, by five-word shingles at a similarity of 0.8."""
    return ngram_join.link_similar_texts(table(spark, folder, "documents"))


def link_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding, at a cosine of 0.93 within its label."""
    return embedding_links.link_similar_vectors(table(spark, folder, "embeddings"))


def find_best_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five other embeddings with the highest integer inner product, for every fiftieth embedding."""
    embeddings = table(spark, folder, "embeddings")
    return vector_search.search_vectors(embeddings, embeddings.where(F.col("vec_id") % 50 == 0))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source takes of every document, at weights of 5, 2 and 1 in turn."""
    sizes = stored(table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    plan = mixing.mixing_plan(sizes)
    return mixing.copies_of_each(sizes, plan).select(
        "d.doc_id", "d.size", "p.source_size", "p.target", (F.col("d.size") * mixing.copies()).alias("taken"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block the URL of every page, by rule or else by how it reads."""
    judged = url_filter.judge_urls(table(spark, folder, "pages").select("page_id", "url"),
                                   allow=["example.net/en/", "org/fr/"], block=["net/", "example.com/de/"])
    return judged.select("page_id", "host", "path", "rule", "verdict")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten consecutive words of a benchmark item, and the items."""
    found = decontaminate.find_passages(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "passages.n_words", decontaminate.words_hit().alias("n_hit"),
                        F.size("passages.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
                        (F.size("passages.spans") > 0).alias("contaminated"))


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token ids to files in the cluster's shared folder and describe them from there."""
    path = work_dir(docs.sparkSession, "token-files")
    tokenizer = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    token_files.write_token_files(docs, path, tokenizer)
    return token_files.describe_documents(docs.sparkSession, path)


def write_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document in order of its id; return each one's place, length and checksum in the files."""
    return encode_documents(table(spark, folder, "documents"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    labeller = html_text.train_labeller(labelled_pages.labelled_pages())
    return (table(spark, folder, "pages").select("page_id", "url", html_text.extract_main_text(F.col("html"), labeller).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def find_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how much of each kind the patterns find, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    tagger = personal_data.train_tagger(labelled_contacts.labelled_texts())
    found = docs.select("doc_id", personal_data.find_personal_data(docs, tagger).alias("found"))
    strict = F.filter("found", lambda s: s["strict"])

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier in the corpus."""
    kept = repeated_text.remove_repeats(table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def describe_groups(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Numbers of tokens and groups, a checksum of the groups and the different links of aligned documents."""
    text, stops = token_alignment.spell_groups(batch)
    digests = [hashlib.sha256(text[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(np.append(0, stops), stops)]
    counts = (pa.array(np.diff(token_alignment.list_ends(batch[c]), prepend=0)) for c in ("a_ids", "b_ids", "a_sizes"))
    return pa.RecordBatch.from_arrays([batch["doc_id"], *counts, pa.array(digests, pa.string()), *token_alignment.distinct_links(batch)],
                                      ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links", "times"])


def align_token_ids(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers group in every document, and how usual its links between them are."""
    files = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    found = stored(token_alignment.align_tokens(
        table(spark, folder, "documents"), (files / "byte_bpe_50k.json").read_text(encoding="utf-8"), (files / "piece_bpe_32k.model").read_bytes(),
        describe_groups, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>, times array<int>"), "aligned")
    # Linked tokens end alike, so the two vocabularies bound this table: under a million links at 50,000 and 32,000 ids.
    counts = token_alignment.count_links(found).orderBy("link").toArrow()
    links, total = counts["link"].to_numpy(), counts["total"].to_numpy()
    best = np.zeros((links & 0xFFFFFFFF).max(initial=0) + 1, np.int64)
    np.maximum.at(best, links & 0xFFFFFFFF, total)
    shared = spark.sparkContext.broadcast((links, total, total == best[links & 0xFFFFFFFF]))

    @F.arrow_udf("struct<n_best: long, count_sum: long>")
    def usual(of_document: pa.Array, times: pa.Array) -> pa.Array:
        links, total, is_best = shared.value
        place = np.searchsorted(links, token_alignment.flat(of_document)[0])
        times, ends = token_alignment.flat(times)
        sums = [np.diff(np.append(0, np.cumsum(x[place] * times))[ends], prepend=0) for x in (is_best, total)]
        return pa.StructArray.from_arrays([pa.array(s) for s in sums], ["n_best", "count_sum"])

    return (found.withColumn("usual", usual("links", "times"))
            .select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "usual.n_best", "usual.count_sum", "groups_sha256"))


def find_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most, of those that occur 100 times."""
    return phrases.mine_phrases(table(spark, folder, "documents"))
