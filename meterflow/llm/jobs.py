"""Corpus jobs: each applies one operator to a whole table below the given folder."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.fingerprints import learn_lexicon, likeness, text_fingerprints
from meterflow.llm.language import identify_languages, learn_languages
from meterflow.llm.minhash import near_duplicates
from meterflow.llm.neighbours import map_with_next
from meterflow.llm.packing import pack, token_pieces
from meterflow.llm.passages import remove_repeats
from meterflow.llm.pieces import decode_pieces, encode_pieces
from meterflow.llm.quality import judge_quality
from meterflow.llm.sharding import assign_shards
from meterflow.llm.similarity import link_similar
from meterflow.llm.tokens import count_tokens
from meterflow.llm.urls import Rule, judge_urls
from meterflow.llm.vectors import codebook_digest, compress_vectors

SEQUENCE_TOKENS = 2048
CONTEXT_TOKENS = 1024
TRAINING_SHARDS = 8
URL_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def byte_bpe_path() -> str:
    """The byte-level BPE file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of at most 2048 tokens."""
    pieces = token_pieces(_documents(spark, tables), byte_bpe_path(), SEQUENCE_TOKENS)
    return pack(pieces, "length", SEQUENCE_TOKENS)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, marking those above 1024 tokens."""
    return count_tokens(_documents(spark, tables), byte_bpe_path(), CONTEXT_TOKENS)


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"), URL_RULES)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in eight shards of nearly equal size, equal texts together."""
    sharded = assign_shards(_documents(spark, tables), TRAINING_SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document, and whether it is worth keeping.

    Short and repetitive documents fail at once; learned rules judge the rest.
    """
    judged = judge_quality(_documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("bad_by_rule").isNull()).alias("kept"), "bad_by_rule",
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by a model that learns from three quarters of them."""
    docs = _documents(spark, tables)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def edited(text: str, other: str) -> str:
    """``text`` with its last half replaced by as many characters from the start of ``other``."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document, and how they respond to an edit.

    Each document is also fingerprinted with its last half replaced by text of the next one.
    """
    docs = _documents(spark, tables)
    lexicon = learn_lexicon(docs)

    def convert(ids: pa.Array, texts: pa.Array, following: pa.Array) -> pa.RecordBatch:
        changed = [edited(a, b) for a, b in zip(texts.to_pylist(), following.to_pylist())]
        own = text_fingerprints(texts, lexicon)
        other = text_fingerprints(pa.array(changed, pa.string()), lexicon)
        after = own[1:] + text_fingerprints(following.slice(len(following) - 1), lexicon)
        for i in pc.indices_nonzero(pc.not_equal(texts.slice(1), following.slice(0, len(texts) - 1))).to_pylist():
            after[i] = text_fingerprints(following.slice(i, 1), lexicon)[0]
        return pa.RecordBatch.from_arrays(
            [
                ids,
                pc.utf8_length(texts).cast(pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
                pa.array(own, pa.string()),
                pa.array(other, pa.string()),
                pa.array([likeness(a, b) for a, b in zip(own, other)], pa.float64()),
                pa.array([likeness(a, b) for a, b in zip(own, after)], pa.float64()),
            ],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return map_with_next(docs, convert, schema)


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents connected by links of 90 % similarity of their 3-word shingles."""
    return link_similar(_documents(spark, tables), shingle_words=3, percent=90)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of every document without passages of 100 bytes that occur earlier."""
    cut = remove_repeats(_documents(spark, tables).select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them restores the text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _documents(spark, tables).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    decoded = decode_pieces(encode_pieces(docs, model), model)
    return decoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_pieces"), (F.col("decoded") == F.col("text")).alias("restored")
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents connected by links of 80 % similarity of their 2-word shingles; one of each group is kept."""
    groups = near_duplicates(_documents(spark, tables), shingle_words=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of four bytes for all embeddings, with their errors and a digest of the codebooks."""
    coded, codebooks = compress_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return coded.withColumn("codebooks_sha256", F.lit(codebook_digest(codebooks)))
