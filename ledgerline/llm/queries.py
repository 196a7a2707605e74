"""The operators applied to the tables of a data folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_columns
from ledgerline.llm.chat import format_conversations, read_back, unescape
from ledgerline.llm.clustering import cluster_vectors
from ledgerline.llm.decontamination import find_leaks
from ledgerline.llm.html_text import extract_text
from ledgerline.llm.language import identify_language, learn_samples
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.quality import judge_quality, learn_lines
from ledgerline.llm.secret_scan import scan_secrets
from ledgerline.llm.sharding import document_size, into_shards
from ledgerline.llm.token_counts import count_tokens
from ledgerline.llm.token_file import read_token_file, write_token_file
from ledgerline.llm.whitening import whiten
from ledgerline.session import new_table_path

MODEL_LENGTH = 4096
END_ID = 1


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: str = "doc_id"):
    """A fixed quarter of the documents, kept from learning so that accuracy can be measured."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(4)) == 2


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are mostly content, judged line by line."""
    docs = table(spark, data_dir, "documents")
    return judge_quality(docs, learn_lines(docs, table(spark, data_dir, "labels")))


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' token ids as one run and returns where each document lies in it."""
    return token_index(table(spark, data_dir, "documents"))


def token_index(docs: DataFrame) -> DataFrame:
    """Writes ``docs`` as a token file in the shared work folder; from the file, each
    document's start, length and checksum."""
    spark = docs.sparkSession
    path = new_table_path(spark, "token-ids")
    write_token_file(docs, path, tokenizer("word_bpe_49k.json"), END_ID)
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind and all spans."""
    base = ["assign", "access", "hex"]
    found = scan_secrets(table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
    plain = F.filter("spans", lambda span: span["kind"].isin(base))
    return found.select("doc_id", *map(count, base), F.sha2(written(plain), 256).alias("base_sha256"), written("spans").alias("spans"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it is too long for the model."""
    counted = count_tokens(table(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MODEL_LENGTH)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents repeated so that small sources get more weight than their size."""
    return mix_sources(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, with few words changed or none."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    judged = identify_language(docs, learn_samples(docs, ~held_out()))
    return judged.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word runs."""
    return near_duplicates(table(spark, data_dir, "documents"))


def conversation_digests(log: DataFrame) -> DataFrame:
    """Formats the conversations of an event log and sums up what the output holds."""

    def digest(formatted: str, spans: list[dict]) -> tuple:
        turns = read_back(formatted)
        learned = "".join(unescape(formatted[span["start"] : span["end"]]) for span in spans)
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        return len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)), len(learned), sha(learned), len(formatted)

    def make():
        return lambda keys, texts, spans: (keys, *zip(*map(digest, texts, spans))) if keys else [[]] * 6

    kind = log.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return map_columns(format_conversations(log), ["conv_id", "formatted", "loss_spans"], make, schema)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies when the corpus is cut into 24 shards of equal size."""
    return into_shards(table(spark, data_dir, "documents")).select(
        "doc_id", document_size().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's cluster, with how tight the clusters are and a digest of their centroids."""
    found, centroids = cluster_vectors(table(spark, data_dir, "embeddings"))
    digests = [(i, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()) for i, centroid in enumerate(centroids.tolist())]
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))  # one row per cluster
    per_cluster = inertia.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return found.join(F.broadcast(per_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading components of every embedding, each with variance 1."""
    found = whiten(table(spark, data_dir, "embeddings"))
    # An exact sum of squares outgrows 64 bits with hundreds of millions of vectors; it is NULL here then.
    return found.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
