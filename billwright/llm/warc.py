"""Read and write WARC archives, deduplicating payloads with revisit records.

Each step exchanges DataFrames that follow ``RECORD_SCHEMA``::

    write_archives(mark_revisits(build_response_records(pages, fetched_at)), directory)
    resolve_revisits(read_archives(spark, directory))
"""

import gzip
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from billwright.errors import MissingInputError
from billwright.functions.columns import aliased_columns
from billwright.functions.dates import to_utc
from billwright.llm.batches import limit_arrow_batch_size
from billwright.llm.frames import checkpoint
from billwright.llm.places import drop_marked_rows, keep_marked_rows, store_with_row_ids
from billwright.llm.warc_format import decode_archive, encode_record
from billwright.operators.joins import lookup_join
from billwright.operators.relational import update_where
from billwright.sources import files
from billwright.sources.schemas import as_struct, conform_to_schema

RECORD_SCHEMA = """
    record_id STRING, record_type STRING, date STRING, url STRING, page_id BIGINT,
    http_head BINARY, payload_digest STRING, payload_bytes BIGINT, payload BINARY,
    original_id STRING, original_url STRING, original_date STRING
"""

_HTTP_HEADER_TEMPLATE = r"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CHUNK_BYTES = 2 * 2**20
# Sort key for responses that share a payload. The smallest is treated as the original.
_PRECEDENCE = "struct(page_id IS NULL, page_id, date, url, record_id)"
# Matches Spark's output part files before they are renamed to *.warc.gz.
_PART_FILE_GLOB = "part-*.txt"
_MAX_CONCURRENT_RENAMES = 32


def build_response_records(pages: DataFrame, fetched_at: datetime) -> DataFrame:
    """Build one response record per row of ``pages`` (``page_id``, ``url``, ``html``).

    The payload is the UTF-8 encoded HTML, or empty if ``html`` is null. A null URL is recorded as
    ``about:blank``, and a null page ID stays null. Every row gets a unique record ID, including
    duplicates. Other columns are ignored, and empty input produces no records.
    """
    fetch_key = "to_json(struct(page_id, url, date, payload_digest, monotonically_increasing_id()))"
    uuid_expr = f"regexp_replace(md5({fetch_key}), '(.{{8}})(....).(...).(...)(.*)', '$1-$2-3$3-8$4-$5')"
    records = pages.selectExpr(
        "page_id",
        "coalesce(url, 'about:blank') AS url",
        f"'{to_utc(fetched_at):%Y-%m-%dT%H:%M:%SZ}' AS date",
        "CAST(coalesce(html, '') AS BINARY) AS payload",
    ).selectExpr(
        "*", "sha2(payload, 256) AS payload_digest", "length(payload) AS payload_bytes"
    )
    responses = records.selectExpr(
        "*",
        "'response' AS record_type",
        f"concat('<urn:uuid:', {uuid_expr}, '>') AS record_id",
        f"format_string('{_HTTP_HEADER_TEMPLATE}', payload_bytes) AS http_head",
    )
    return conform_to_schema(responses, RECORD_SCHEMA)


def mark_revisits(records: DataFrame, min_payload_bytes: int = 100) -> DataFrame:
    """Deduplicate payloads, keeping one response per digest and converting the rest to revisits.

    The response with the smallest ``page_id`` (nulls last) is kept, with ties broken by earliest
    date. Responses under ``min_payload_bytes`` are unchanged, since a revisit would save no space.
    Existing revisits are updated to reference the retained response, so archives can be merged.

    Only headers are shuffled, and skewed digests are salted. Revisits are built from headers alone,
    and the records they replace are dropped without a shuffle.
    """
    indexed_records = store_with_row_ids(conform_to_schema(records, RECORD_SCHEMA))
    is_eligible = f"record_type = 'revisit' OR payload_bytes >= {min_payload_bytes:d}"
    headers = indexed_records.where(is_eligible).drop("payload")
    originals = checkpoint(
        headers.groupBy("payload_digest")
        .agg(
            *aliased_columns(
                first=f"min(IF(record_type = 'response', {_PRECEDENCE}, NULL))",
                n="count(*)",
            )
        )
        .where("n > 1")
        .drop("n")
    )
    revisit_columns = {
        "record_type": F.lit("revisit"),
        "original_id": F.col("first.record_id"),
        "original_url": F.col("first.url"),
        "original_date": F.col("first.date"),
    }
    joined = lookup_join(headers, originals, ["payload_digest"])
    duplicates = joined.where("record_id <> first.record_id")
    revisits = checkpoint(duplicates.withColumns(revisit_columns).drop("first"))
    unchanged = drop_marked_rows(indexed_records, revisits)
    return unchanged.unionByName(revisits, allowMissingColumns=True).drop("place")


def write_archives(
    records: DataFrame, directory: str, target_file_bytes: int = 32 * 2**20
) -> None:
    """Write ``*.warc.gz`` files of up to roughly ``target_file_bytes`` to a new directory.

    Content lengths and block digests are recomputed. Writes use Spark's commit protocol, so any
    Hadoop file system is supported and a failed task leaves no partial archive.
    """
    spark = records.sparkSession
    limit_arrow_batch_size(spark)
    chunks = conform_to_schema(records, RECORD_SCHEMA).mapInArrow(
        _encode_batches, "chunk BINARY"
    )
    chunks.select(F.col("chunk").cast("string")).write.options(
        lineSep="\0",
        compression="none",
        maxRecordsPerFile=max(1, target_file_bytes // _CHUNK_BYTES),
    ).text(directory)

    def rename_part_file(name: str) -> None:
        files.rename(
            spark,
            f"{directory}/{name}",
            f"{directory}/{name.removesuffix('txt')}warc.gz",
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                rename_part_file, files.list_names(spark, directory, _PART_FILE_GLOB)
            )
        )


def read_archives(
    spark: SparkSession, directory: str, *, payloads: bool = True
) -> DataFrame:
    """Read responses and revisits from the ``*.warc`` and ``*.warc.gz`` files in a directory.

    Each file is loaded into a single task's memory. If ``payloads`` is false, payloads are still
    read and hashed but returned as null. A corrupt archive fails the job, as does incomplete output
    from :func:`write_archives`. A directory with no archives produces no records.
    """
    if files.count(spark, directory, _PART_FILE_GLOB):
        raise MissingInputError(
            f"the writing of the archives in {directory} was not finished"
        )
    schema = to_arrow_schema(as_struct(RECORD_SCHEMA))

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record if payloads else record | {"payload": None}
            for batch in batches
            for archive in batch["content"]
            for record in decode_archive(archive.as_py())
        )
        for chunk in _iter_chunks(
            records, lambda record: 500 + len(record.get("payload") or b"")
        ):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    archives = spark.read.load(
        directory, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    return archives.select("content").mapInArrow(decode_batches, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit with the payload, size and digest of its original response.

    A revisit without an ``original_id`` resolves to the first response with the same payload
    digest, using the same ordering as :func:`mark_revisits`.

    Adds ``refers_to``, the original response's ``page_id``. It is null for responses and for
    revisits whose original is missing from ``records``, which also get a null payload and size.

    Revisits are matched to responses using headers only. Only referenced payloads are transferred,
    and none are if the caller does not select ``payload``.
    """
    indexed_records = store_with_row_ids(conform_to_schema(records, RECORD_SCHEMA))
    responses = indexed_records.where("record_type = 'response'")
    revisit_headers = indexed_records.where("record_type = 'revisit'").drop(
        "payload", "payload_bytes"
    )
    revisits = _with_original_ids(revisit_headers, responses)
    referenced_ids = checkpoint(
        revisits.selectExpr("original_id AS record_id").distinct()
    )
    original_row_ids = (
        lookup_join(
            responses.drop("payload"), referenced_ids, ["record_id"], "left_semi"
        )
        .groupBy("record_id")
        .agg(
            *aliased_columns(place="min(struct(page_id, payload_digest, place)).place")
        )
    )
    originals = checkpoint(
        keep_marked_rows(responses, original_row_ids).selectExpr(
            *("record_id AS original_id", "payload_digest AS original_digest"),
            *("payload_bytes", "payload", "page_id AS refers_to"),
        )
    )
    resolved = lookup_join(revisits, originals, ["original_id"], "left").withColumn(
        "payload_digest", F.coalesce("original_digest", "payload_digest")
    )
    combined = responses.unionByName(resolved, allowMissingColumns=True)
    return combined.drop("place", "original_digest")


def _with_original_ids(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Fill in missing ``original_id`` values by joining to response headers on payload digest."""
    digests = checkpoint(
        revisits.where("original_id IS NULL").select("payload_digest").distinct()
    )
    if digests.isEmpty():
        return revisits
    original_ids = checkpoint(
        lookup_join(responses.drop("payload"), digests, ["payload_digest"], "left_semi")
        .groupBy("payload_digest")
        .agg(*aliased_columns(first_id=f"min({_PRECEDENCE}).record_id"))
    )
    joined = lookup_join(revisits, original_ids, ["payload_digest"], "left")
    filled = update_where(joined, "original_id IS NULL", original_id="first_id")
    return checkpoint(filled.select(*revisits.columns))


def _encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode records as chunks of gzip members, stripping each chunk's trailing zero byte.

    The text writer restores that byte as the line separator. A gzip member ends with the most
    significant byte of its uncompressed size, which is zero for records under 16 MiB. If a chunk
    does not end in zero, an empty member is appended.
    """
    members = (
        encode_record(record.as_py())
        for batch in batches
        for record in batch.to_struct_array()
    )
    for chunk in map(b"".join, _iter_chunks(members, len)):
        null_terminated = (
            chunk if chunk.endswith(b"\0") else chunk + gzip.compress(b"", mtime=0)
        )
        yield pa.record_batch({"chunk": [null_terminated[:-1]]})


def _iter_chunks(items: Iterable, size_fn: Callable[..., int]) -> Iterator[list]:
    chunk, buffered_bytes = [], 0
    for item in items:
        chunk.append(item)
        buffered_bytes += size_fn(item)
        if buffered_bytes >= _CHUNK_BYTES:
            yield chunk
            chunk, buffered_bytes = [], 0
    if chunk:
        yield chunk
