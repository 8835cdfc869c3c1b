"""The text operators applied to the tables of a folder, with the settings of a production run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbook.llm import (
    embeddings, language, manifest, merkle, packing, pieces, quality, runs, sharding, simhash, substrings, token_files,
    url_rules)
from railbook.llm.common import read, texts, tokenizer_file
from railbook.llm.order import with_next
from railbook.session import run_dir


def token_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a token store and read each one's ids back."""
    path = run_dir(spark, "token-store")
    token_files.write_tokens(read(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    pieces = packing.pack_documents(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in 16 shards, and say where each would go if there were one more."""
    docs = texts(read(spark, folder, "documents")).select(
        "doc_id", (F.octet_length("text") + 1).cast("long").alias("size"), F.crc32("text").alias("text_crc32"),
        F.lit("key").alias("law"))
    tree = sharding.even_tree(16)
    placed = sharding.numbered(sharding.shard_of(docs, tree, "shard"))
    return sharding.shard_of(placed, sharding.grown(tree), "grown_shard")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all documents, and each with its last quarter replaced by the start of the next one."""
    docs = texts(read(spark, folder, "documents")).withColumn("fingerprint", merkle.fingerprint(F.col("text")))
    pairs = with_next(docs, "doc_id", {"text": "next_text", "fingerprint": "next_fingerprint"})
    length = F.length("text")
    cut = F.floor(length / 4).cast("int")
    pairs = pairs.withColumn("n_chars", length.cast("long")).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), length - cut), F.substring("next_text", F.lit(1), cut)))
    pairs = pairs.withColumn("edited_fingerprint", merkle.fingerprint(F.col("edited")))
    return pairs.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint",
        "edited_fingerprint", merkle.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        merkle.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with a SentencePiece model and decode the ids again."""
    model = tokenizer_file("piece_bpe_32k.model")
    coded = read(spark, folder, "documents").select("doc_id", pieces.encode("text", model).alias("ids"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(pieces.decode("ids", model).cast("binary"), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints differ in at most two bits."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), words=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Take passages of 13 words and more that an earlier document has out of all documents."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    blanks = "[ \\t-\\r]+"
    words = F.regexp_replace(F.regexp_replace("text", f"\\A{blanks}|{blanks}\\z", ""), blanks, " ")
    return substrings.without_repeats(docs, width=13).select(
        "doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group all vectors of a label that have a cosine of 0.93 or more."""
    found = embeddings.near_duplicates(read(spark, folder, "embeddings"), threshold=0.93)
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a classifier that learned from four fifths of the labels."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block the URL of every page."""
    return url_rules.filter_urls(read(spark, folder, "pages"), SITE_RULES)


def verified_rows(docs: DataFrame, received: str) -> DataFrame:
    """Check documents as they were received against the manifest of the documents as they were published.

    The column ``received`` has each document's text as it arrived; the other columns arrived unchanged.
    """
    before, after = ("doc_id", "source", "lang", "n_chars"), (F.col("text"), F.col(received))
    leaves = docs.select("doc_id", "lang", *[manifest.digest(*before, text).alias(name)
                                             for name, text in zip(("leaf", "received_leaf"), after, strict=True)])
    built = manifest.build(leaves, "lang", ["doc_id"])
    return built.select(
        "doc_id", "leaf", "subroot", "root", manifest.witness_digest("witness").alias("proof_sha256"),
        manifest.fold("received_leaf", "witness").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def periodic_passages(docs: DataFrame) -> DataFrame:
    """Find the stretches of 12 words and more that repeat with a fixed period, and take their repetitions out."""
    found = runs.periodic_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"], r["period"])))
    return found.withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", (-F.col("top.less")).alias("length"), "top.period",
        F.floor(-1000 * F.col("top.less") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def document_log_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a language model that learned from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    docs = read(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("learn"))
    return language.log_scores(docs, "learn").withColumn("held_out", held_out)
