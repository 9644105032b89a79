"""The operators applied to a folder of tables, with the parameters used in production."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.llm import (
    alignment, embeddings, language, mixing, neighbours, packing, phrases, quality, repeats, rules, secrets, simhash, toxicity,
)
from skyrank.llm.labelled import in_fold
from skyrank.sources.tables import read_table


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: fingerprints of 3-word shingles that differ in 3 bits or fewer."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3, ... takes from each of the ``documents``."""
    return mixing.taken_words(read_table(spark, folder, "documents")).drop("source")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_file(), capacity=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in ``documents``: where each one is, and its SHA-256 in place of the value."""
    found = secrets.find(read_table(spark, folder, "documents"))
    return found.select("doc_id", "start", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``; every third label, by a hash of the id, is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    network = toxicity.fitted(docs, labels.where(~in_fold("doc_id", 3, 1)))
    return (toxicity.score(docs, network)
            .select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate ``embeddings`` of equal label: cosine 0.93 and more."""
    return embeddings.links(read_table(spark, folder, "embeddings"), least=0.93)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and quality verdicts of all ``documents``."""
    docs = read_table(spark, folder, "documents")
    verdicts = rules.judge(docs, rules.fitted(docs, read_table(spark, folder, "labels")))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents``; every fourth label, by a hash of the id, is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return (quality.classify(docs, labels.where(~in_fold("doc_id", 4, 2)))
            .select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all ``documents``; every fourth document, by a hash of the id, is held out."""
    found = language.identify(read_table(spark, folder, "documents"), learn=~in_fold("doc_id", 4, 2))
    return found.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each of the ``documents`` when all repeated strings of 400 bytes are removed."""
    clean = repeats.without_repeats(read_table(spark, folder, "documents"), least=400)
    return clean.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language in ``documents`` whose words belong together most."""
    return phrases.collocations(read_table(spark, folder, "documents"), least=10, covered=50, top=2000)


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in all ``documents``, with a checksum of the groups."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = alignment.align(read_table(spark, folder, "documents"), tokenizer_file(), pieces)
    checksum = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return (alignment.with_link_counts(aligned.withColumn("groups_sha256", checksum).drop("groups"))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest ``embeddings`` of every hundredth one, by its id."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)
