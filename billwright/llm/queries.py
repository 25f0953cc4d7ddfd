"""Predefined corpus jobs with the signature ``query(spark, data_dir)``, and their settings.

Jobs read ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` from ``data_dir``.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from billwright.errors import ConfigurationError
from billwright.llm import (
    alignment,
    block_search,
    decontamination,
    line_dedup,
    manifest,
    mixing,
    quality,
    sharding,
    simhash,
    token_files,
    toxicity,
    url_filter,
    warc,
)
from billwright.llm.frames import checkpoint
from billwright.queries.settings import RUN_TIME
from billwright.sources.inputs import Inputs
from billwright.sources.scratch import new_scratch_path

# Directory containing the equivalent DuckDB SQL for some of these queries.
SQL_FOLDER = Path(__file__).parent

SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
BENCHMARK_WINDOW = 10
SHARDS = 40
ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")
MANIFEST_ARITY = 3
END_OF_DOCUMENT = 0
# Tokenizer file names, and the environment variable that points to their directory.
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

# Selects the 20% holdout set, whose labels are excluded from training for all classifiers.
_HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 5 = 0, false)"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the same size as the corpus."""
    return mix_documents(_read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repeats AS taken",
        "source",
        "repeats",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for each vector with an id divisible by 50."""
    vectors = checkpoint(
        block_search.quantize(_read(spark, data_dir, "embeddings"), scale=256)
    )
    index = block_search.build_index(vectors)
    return block_search.top_k(index, vectors.filter("vec_id % 50 = 0"), k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out of training."""
    model = toxicity_model(spark, data_dir)
    scored = toxicity.score_toxicity(_read(spark, data_dir, "documents"), model)
    return scored.selectExpr(
        "doc_id",
        f"{_HELD_OUT} AS held_out",
        "score",
        "IF(score >= 0.5, 1, 0) AS predicted",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line. Short lines use a lower threshold."""
    return line_dedup.dedupe_lines(
        _read(spark, data_dir, "documents").select("doc_id", "text")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        _read(spark, data_dir, "documents"),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_BIT_DISTANCE,
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to deduplicated WARC archives in scratch space and return the record metadata."""
    output_dir = new_scratch_path(spark)
    records = warc.build_response_records(_read(spark, data_dir, "pages"), RUN_TIME)
    warc.write_archives(warc.mark_revisits(records, min_payload_bytes=100), output_dir)
    return warc.resolve_revisits(
        warc.read_archives(spark, output_dir, payloads=False)
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using URL rules and the link graph."""
    pages = _read(spark, data_dir, "pages")
    return classify_pages(pages, url_filter.extract_page_links(pages))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot by text hash. Shard row counts differ by at most one."""
    digests = _read(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 16L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "xxhash64(text) AS text_hash",
    )
    return sharding.assign_shards(checkpoint(digests), SHARDS, "text_hash").selectExpr(
        *("doc_id", "size", "text_crc32", "'rows' AS law", "shard", "slot"),
        "CAST(NULL AS INT) AS grown_shard",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality scores and whether its label was held out of training."""
    featurized = quality.featurize_documents(_read(spark, data_dir, "documents"))
    features_df = checkpoint(featurized.select("doc_id", "content", "metadata"))
    model = quality.train_quality_model(
        features_df, _load_training_labels(spark, data_dir, "quality")
    )
    return quality.score_quality(features_df, model).selectExpr(
        *(
            "doc_id",
            f"{_HELD_OUT} AS held_out",
            "score",
            "IF(score >= 0.5, 1, 0) AS predicted",
        ),
        *("content_score", "metadata_score"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word counts and matched items."""
    matches = decontamination.find_benchmark_passages(
        _read(spark, data_dir, "documents").select("doc_id", "text"),
        _read(spark, data_dir, "benchmark"),
        window=BENCHMARK_WINDOW,
    )
    return matches.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "longest_match",
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers on each document and report alignment and link frequency metrics."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    tokenizers = alignment.TokenizerPair(
        tokenizer_file(BYTE_LEVEL_TOKENIZER), tokenizer_file(PIECE_TOKENIZER)
    )
    aligned = alignment.align_documents(
        docs, tokenizers, alignment.count_links(docs, tokenizers)
    )
    return aligned.selectExpr(
        "doc_id",
        *alignment.ALIGNMENT_METRICS,
        "IF(groups = '', '', sha2(groups, 256)) AS groups_sha256",
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to scratch space, read them back and return a summary for each document."""
    docs = _read(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark)
    token_files.write_texts(
        docs, output_dir, tokenizer_file(BYTE_LEVEL_TOKENIZER), END_OF_DOCUMENT
    )
    return token_files.read_tokens(spark, output_dir, dtype="<u4").selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each document's Merkle proof in the corpus manifest, with simulated tampering.

    For half of the ids, the proof is checked against the text with line feeds removed. Verification
    must fail whenever that changes the text.
    """
    tampered_text = (
        r"IF(crc32(CAST(doc_id AS STRING)) % 2 = 0, replace(text, '\n', ''), text)"
    )
    docs = _read(spark, data_dir, "documents").selectExpr(
        *manifest.LEAF_COLUMNS,
        f"{manifest.leaf_digest(text=tampered_text)} AS presented",
    )
    entries = manifest.build_manifest(docs, arity=MANIFEST_ARITY, keep=["presented"])
    siblings = "array_join(transform(witness, step -> step.left || step.right), '')"
    return entries.selectExpr(
        *(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            f"sha2({siblings}, 256) AS proof_sha256",
        ),
        f"{manifest.folded_root('presented')} AS folded_root",
        "folded_root = root AS verified",
    )


def tokenizer_file(name: str) -> str:
    """Return the path of a tokenizer file under ``$TOKENIZER_DIR``."""
    tokenizer_dir = os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not tokenizer_dir:
        raise ConfigurationError(
            f"set {TOKENIZER_FOLDER_VARIABLE} to the folder that holds {name}"
        )
    return str(Path(tokenizer_dir, name))


def mix_documents(docs: DataFrame) -> DataFrame:
    """Mix documents with weights that cycle through ``SOURCE_WEIGHTS``."""
    weights = mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, max_epochs=MAX_EPOCHS)


def classify_pages(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Classify pages using ``ALLOWED_URLS`` and ``BLOCKED_URLS``."""
    rules = url_filter.build_url_rules(
        pages.sparkSession, allow=ALLOWED_URLS, block=BLOCKED_URLS
    )
    return url_filter.classify_urls(pages.select("page_id", "url"), rules, links).drop(
        "url"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents in ``data_dir``, excluding held-out labels."""
    labels = _load_training_labels(spark, data_dir, "toxic")
    return toxicity.train_toxicity_model(_read(spark, data_dir, "documents"), labels)


def _load_training_labels(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    labels = _read(spark, data_dir, "labels").filter(f"NOT {_HELD_OUT}")
    return labels.selectExpr("doc_id", f"{kind} AS label")


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return Inputs(spark, data_dir).read_as_stored(table)
