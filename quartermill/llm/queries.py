"""Queries that run each operator with its production settings on a directory of ``<name>.parquet`` corpus tables.

The tables are ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text), ``labels`` (doc_id,
toxic), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from quartermill.functions.files import MB
from quartermill.llm import chat, mixing, warc
from quartermill.llm.chat_audit import compute_conversation_digests
from quartermill.llm.columns import ascii_lower, null_to_empty
from quartermill.llm.decontamination import find_contamination
from quartermill.llm.exact_dedup import find_exact_duplicates
from quartermill.llm.extraction import extract_main_text
from quartermill.llm.sharding import assign_shards
from quartermill.llm.simhash import find_near_duplicates
from quartermill.llm.token_counts import UnigramVocabulary, count_tokens, read_pieces
from quartermill.llm.tokenizer_files import resolve_tokenizer_path
from quartermill.llm.toxicity import ToxicityModel, fit_toxicity
from quartermill.operators.skew import estimate_size_bytes
from quartermill.sources.scratch import new_scratch_path, stage

TOXICITY_THRESHOLD = 0.5
NUM_SHARDS = 40
_RECORD_OVERHEAD = 16
_NUM_FOLDS = 5
_MIN_SPLIT_BYTES = 4 * MB

# Documents have no topic column, so the topic is inferred from these keywords.
_TOPIC_KEYWORDS = {
    "legal": ("License", "license", "Copyright", "copyright"),
    "technical": ("://", "=", "{"),
    "contact": ("@",),
}
# Pages have no capture timestamp, so use a fixed placeholder.
_CAPTURED_AT = datetime(1970, 1, 1)


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a table that has too few input splits to use all cores. Larger tables are never shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if MB < estimate_size_bytes(df) < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set reserved for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS == 0


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    train_labels = read_corpus(spark, data_dir, "labels").where(~is_held_out())
    return fit_toxicity(read_corpus(spark, data_dir, "documents"), train_labels)


def document_topic() -> Column:
    return mixing.keyword_topic("text", _TOPIC_KEYWORDS)


def build_balanced_mixture(
    docs: DataFrame, topic: Column | str, tokens: Column | str
) -> mixing.Mixture:
    """Calibrate a mixture that samples half of all tokens and downweights large sources, languages and topics."""
    targets = {
        "source": mixing.TemperedShares("source", exponent=0.5, max_boost=4.0),
        "lang": mixing.TemperedShares("lang", exponent=0.7, max_boost=2.0),
        "topic": mixing.TemperedShares(topic, exponent=0.7, max_boost=1.5),
    }
    return mixing.calibrate(docs, targets, tokens, keep_share=0.5)


def shard_documents(docs: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``docs``. Sorting by text hash randomizes order and keeps duplicates adjacent."""
    return assign_shards(docs, NUM_SHARDS, _stored_size(), _text_hash(), col("doc_id"))


def audit_chats(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode conversations with loss on assistant text only, then decode them and compute their digests."""
    encoding = chat.load_encoding(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return compute_conversation_digests(
        chat.decode_conversations(
            chat.format_conversations(turns, encoding, learn_end=False), encoding
        )
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    docs = spread(read_corpus(spark, data_dir, "documents"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(
        docs, read_corpus(spark, data_dir, "benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it was held out from training."""
    scored = build_toxicity_model(spark, data_dir).score(
        spread(read_corpus(spark, data_dir, "documents"))
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, and identify the retained document."""
    return find_exact_duplicates(
        spread(read_corpus(spark, data_dir, "documents")), ascii_lower("text")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability under the balanced mixture and whether it was sampled."""
    docs = spread(read_corpus(spark, data_dir, "documents"))
    topic = document_topic().alias("topic")
    word_count = mixing.word_count("text").alias("n_tokens")
    profiles = stage(
        docs.select("doc_id", "source", "lang", topic, word_count), "profiles"
    )
    return build_balanced_mixture(profiles, "topic", "n_tokens").draw(profiles)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards of roughly equal byte size."""
    summaries = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        _stored_size().alias("size"),
        crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        _text_hash().alias("hash"),
    )
    sharded = assign_shards(
        summaries, NUM_SHARDS, col("size"), col("hash"), col("doc_id")
    )
    return sharded.drop("hash").withColumn("grown_shard", lit(None).cast("int"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in a scratch directory, then read it back and return record metadata."""
    archive_dir = new_scratch_path(spark, "archive")
    warc.write_archive(read_corpus(spark, data_dir, "pages"), archive_dir, _CAPTURED_AT)
    records = warc.read_archive(spark, archive_dir).withColumn(
        "payload_bytes", length("payload").cast("long")
    )
    records = warc.resolve_revisits(
        stage(records.drop("payload", "uri"), "records"), ["payload_bytes"]
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(spread(read_corpus(spark, data_dir, "pages")))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute digests for each conversation after decoding it from its token ids and loss mask."""
    return audit_chats(read_corpus(spark, data_dir, "conversations"))


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model with a public 32,000-piece vocabulary."""
    vocabulary = UnigramVocabulary.of(
        read_pieces(resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    )
    return count_tokens(spread(read_corpus(spark, data_dir, "documents")), vocabulary)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and connected component (Hamming distance at most 4)."""
    components = find_near_duplicates(
        spread(read_corpus(spark, data_dir, "documents")), shingle=4, radius=4
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def _stored_size() -> Column:
    return octet_length(null_to_empty("text")).cast("long") + _RECORD_OVERHEAD


def _text_hash() -> Column:
    return xxhash64(null_to_empty("text"))
