"""Predefined corpus reports. Each takes a SparkSession and the input table folder, and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.chat import format_chats
from lotline.llm.classifier import score_profiles, train_quality_model
from lotline.llm.clustering import KMeansConfig, cluster_vectors
from lotline.llm.frames import as_id, as_text, materialize, read_corpus_table
from lotline.llm.html_text import extract_text
from lotline.llm.language import identify_languages, train_language_model
from lotline.llm.minhash import SimilarityConfig
from lotline.llm.mixing import MixConfig, plan_mix, round_robin_weights
from lotline.llm.near_duplicates import find_near_duplicates
from lotline.llm.negatives import mine_hard_negatives
from lotline.llm.packing import pack_documents
from lotline.llm.quality import evaluate_quality
from lotline.llm.sharding import assign_shards, shard_for_key
from lotline.llm.text_profile import profile_documents
from lotline.llm.warc import find_captures, read_captures, write_archive
from lotline.runtime import scratch_folder

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)
TRAINING_MIX = MixConfig(round_robin_weights(3, 1, 2), volume=1.5, max_copies=2)
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
TOPIC_KMEANS = KMeansConfig(
    clusters=8, dimensions=64, iterations=10, scale=1024, seed=3
)
GOOD_SCORE_THRESHOLD = 0.7
ANCHOR_STRIDE = 100


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    groups = find_near_duplicates(
        read_corpus_table(spark, folder, "documents"), NEAR_DUPLICATE_SIMILARITY
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, with its source's size and target."""
    plan = plan_mix(read_corpus_table(spark, folder, "documents"), TRAINING_MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics, outlier distance within its language and source, and filter result."""
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = evaluate_quality(read_corpus_table(spark, folder, "documents"))
    return results.select("doc_id", *stat_cols, "base_failed", "kept", "distance")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return a manifest of each document's size, checksum, shard and slot, and its shard after one more is added."""
    text_bytes = as_text("text").cast("binary")
    size = (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size")
    checksum = F.crc32(text_bytes).alias("text_crc32")
    entries = read_corpus_table(spark, folder, "documents").select(
        as_id("doc_id"), size, checksum
    )
    new_shard = shard_for_key("row.doc_id", SHARDS + 1).alias("grown_shard")
    return assign_shards(entries, SHARDS).select(
        "row.*", F.lit("key").alias("law"), "shard", "slot", new_shard
    )


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Format logged conversations as ChatML, dropping duplicates and partial snapshots of longer conversations."""
    chats = format_chats(read_corpus_table(spark, folder, "conversations"))
    spans = F.array_join(
        F.transform(
            "trained_spans", lambda span: F.concat_ws("-", span["start"], span["end"])
        ),
        ",",
    )
    return chats.withColumn("trained_spans", spans)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the 2048-token sequences, with a checksum of its token ids."""
    pieces = pack_documents(read_corpus_table(spark, folder, "documents")).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "padded_length",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, with a third of the documents ``held_out`` from training."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(
        1
    )
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the visible text of every page."""
    return extract_text(read_corpus_table(spark, folder, "pages"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive, read them back through its index, and return the record metadata."""
    pages = read_corpus_table(spark, folder, "pages")
    archive_path = scratch_folder(spark, "archive")
    write_archive(pages, archive_path)
    return read_captures(find_captures(pages, archive_path), archive_path).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's cluster, with the cluster inertia, total inertia and a hash of the centroid."""
    assignments, clusters = cluster_vectors(
        read_corpus_table(spark, folder, "embeddings"), TOPIC_KMEANS
    )
    clusters = materialize(clusters)
    cluster_stats = clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(clusters.agg(F.sum("inertia")).first()[0]).cast("long").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    return assignments.join(F.broadcast(cluster_stats), "cluster").select(
        *assignments.columns, *cluster_stats.columns[1:]
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, with a quarter of the documents ``held_out`` from training."""
    profiles = materialize(
        profile_documents(read_corpus_table(spark, folder, "documents"))
    )
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    model = train_quality_model(
        profiles, read_corpus_table(spark, folder, "labels").filter(~held_out)
    )
    scores = score_profiles(profiles, model, GOOD_SCORE_THRESHOLD)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``mine_training_triples`` on the embeddings table."""
    return mine_training_triples(read_corpus_table(spark, folder, "embeddings"))


def mine_training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine positives and hard negatives from all embeddings, using every hundredth ``vec_id`` as an anchor."""
    return mine_hard_negatives(embeddings, F.col("vec_id") % ANCHOR_STRIDE == 0)
