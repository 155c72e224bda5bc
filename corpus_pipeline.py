"""A training corpus from raw documents: good, different, uncontaminated texts, mixed by source, as token ids.

Each stage takes the documents that the one before kept, as a table in the cluster's shared folder, so a lost
executor costs at most the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.llm.decontaminate import remove_passages
from paddock.llm.mixing import mix
from paddock.llm.ngram_join import link_similar_texts
from paddock.llm.quality import quality_score, train
from paddock.llm.queries import encode_documents, table
from paddock.llm.tables import stored

#: Documents with a lower score are rejected.
LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, doesn't reject."""
    weights = train(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return docs.where(quality_score(docs, weights) >= LEAST_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by near copies, the one with the smallest id, once.  Others stay."""
    copies = link_similar_texts(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the benchmark passages in them; what is mostly such passages goes."""
    return remove_passages(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources come near their weights."""
    return mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place, length and checksum of each document in the files of token ids."""
    return encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram join", keep_one_of_each),
    ("decontamination", remove_benchmarks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the documents in ``folder`` to the description of the token files."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
