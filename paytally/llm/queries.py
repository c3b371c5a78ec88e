"""Per-document reports that run each operator with production settings on a folder of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from paytally.llm.corpus import (
    collapse_whitespace,
    deduplicate_by_id,
    read_table,
    select_texts,
)
from paytally.llm.credentials import SECRET_PATTERNS, STRONG_PATTERNS, find_secrets
from paytally.llm.decontamination import find_contamination
from paytally.llm.exact_dedup import find_copies
from paytally.llm.license_templates import PHRASES
from paytally.llm.licenses import concat_labels, scan_licenses
from paytally.llm.minhash import MinHash
from paytally.llm.near_dedup import find_near_copies
from paytally.llm.packing import tokenize_and_split, pack, get_tokenizer_path
from paytally.llm.quality import QualityModel
from paytally.llm.sharding import assign_shards
from paytally.llm.substring_dedup import remove_duplicate_substrings
from paytally.llm.toxicity import ToxicityModel

NUM_SHARDS = 8
NUM_FOLDS = 5


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each segment's position and checksum."""
    segments = tokenize_and_split(
        read_table(spark, folder, "documents"), get_tokenizer_path()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack(segments.select("doc_id", "start", "length", checksum, "doc_tokens"))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the SHA-256 of its normalised text."""
    docs = read_table(spark, folder, "documents")
    digests = _compute_document_columns(
        docs, text_sha256=sha2(collapse_whitespace(col("text")), 256)
    )
    return find_copies(docs).join(digests, "doc_id")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence labels and the positions of its base licence phrases."""
    matches = col("matches")
    base_matches = F.filter(matches, lambda match: match["template"] < len(PHRASES))
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        concat_labels(base_matches).alias("base_labels"),
        concat_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group (four-word shingles, similarity >= 0.8)."""
    docs = read_table(spark, folder, "documents")
    return find_near_copies(docs, percent=80, minhash=MinHash(shingle_words=4))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and spans, holding out one of five label folds."""
    docs = read_table(spark, folder, "documents")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0
    model = ToxicityModel.fit(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    spans = transform("spans", lambda span: concat_ws(":", span["start"], span["end"]))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        _predicted_label(),
        array_join(spans, ",").alias("spans"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 20-word windows and return word counts and a hash of the remaining text."""
    remaining_text = trim(collapse_whitespace(col("text")))
    return remove_duplicate_substrings(
        read_table(spark, folder, "documents"), window=20
    ).select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and keep flag from a model fit on the corpus alone."""
    docs = read_table(spark, folder, "documents")
    scored = (
        QualityModel.fit(docs).score(docs).select("doc_id", "score", _predicted_label())
    )
    return scored.withColumn("kept", col("predicted") == 1)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's findings as ``kind:start:end``, with counts and a hash of strong ones.

    A strong finding spans its whole match, so the span of an assignment starts at its keyword.
    """
    docs = read_table(spark, folder, "documents")
    strong_kinds = [pattern.kind for pattern in STRONG_PATTERNS]
    kind = col("kind")
    start = when(kind.isin(strong_kinds), col("match_start")).otherwise(col("start"))
    span = struct(
        start,
        array_position(lit([pattern.kind for pattern in SECRET_PATTERNS]), kind),
        concat_ws(":", kind, start, "end").alias("text"),
    )

    def concat_spans(spans: Column) -> Column:
        return array_join(sort_array(collect_list(spans))["text"], ",")

    counts = [count_if(kind == name).alias(f"n_{name}") for name in strong_kinds]
    strong_spans = concat_spans(when(kind.isin(strong_kinds), span)).alias("base")
    findings = (
        find_secrets(docs)
        .groupBy("doc_id")
        .agg(*counts, strong_spans, concat_spans(span).alias("spans"))
    )
    doc_ids = docs.select("doc_id").dropna().distinct()
    return doc_ids.join(findings, "doc_id", "left").select(
        "doc_id",
        *[coalesce(f"n_{name}", lit(0)).alias(f"n_{name}") for name in strong_kinds],
        sha2(coalesce("base", lit("")), 256).alias("base_sha256"),
        coalesce("spans", lit("")).alias("spans"),
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document's overlap with ten-word benchmark windows and the items matched."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids = array_join(sort_array(col("items").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
        size("near_items").cast("long").alias("n_near_items"),
    )


def sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    docs = read_table(spark, folder, "documents")
    checksums = _compute_document_columns(
        docs, text_crc32=crc32(col("text").cast("binary"))
    )
    assignments = assign_shards(docs, NUM_SHARDS).join(checksums, "doc_id")
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _predicted_label() -> Column:
    return (col("score") >= 0.5).cast("int").alias("predicted")


def _compute_document_columns(docs: DataFrame, **columns: Column) -> DataFrame:
    return select_texts(deduplicate_by_id(docs)).withColumns(columns).drop("text")
