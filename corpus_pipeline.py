"""From raw documents to training sequences: the corpus operators as one pipeline.

Each stage takes (spark, docs, folder) and works on all that the stage before it kept; its
result is written and read again before the next stage starts.
"""

from pyspark.sql import DataFrame, SparkSession

from skyrank.llm import mixing, packing, secrets, simhash, toxicity
from skyrank.llm.labelled import in_fold
from skyrank.llm.queries import tokenizer_file
from skyrank.llm.staging import staged
from skyrank.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents with a toxicity of 0.7 or more; a third of the labels is not learned from."""
    labels = read_table(spark, folder, "labels").where(~in_fold("doc_id", 3, 1))
    return toxicity.accepted(docs, toxicity.fitted(docs, labels), threshold=0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs, shingle=3, max_bits=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials by a mask; all documents stay."""
    return secrets.masked(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents' tokens into sequences of 2048; one row per piece of a document."""
    return packing.pack(docs, tokenizer_file(), capacity=2048, end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` in ``folder``; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
