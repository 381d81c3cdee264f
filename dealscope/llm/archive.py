"""A content-addressed web archive: payloads are deduplicated by SHA-256 and record headers are stored verbatim.

Payloads and headers are append-only Parquet tables. Each crawl appends only the payloads that are not already stored.
Joining the two tables reconstructs the WARC records byte for byte.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    struct,
    to_json,
    when,
)

from dealscope.llm.exact_dedup import DigestCollision
from dealscope.llm.tables import materialize, write_table
from dealscope.llm.warc import base32, header_block, header_field
from dealscope.operators.frames import summarise
from dealscope.operators.joins import lookup_join
from dealscope.sources.files import Location
from dealscope.sources.scratch import working_space
from dealscope.sources.store import Log, NotPublished, read_commits

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "X-Page-ID"
UNDATED = "1970-01-01T00:00:00Z"
ADDRESS = "unhex(sha2(payload, 256))"


@dataclass(frozen=True)
class Archive:
    """A web archive stored in ``folder``. Concurrent writers are not supported.

    A crawl becomes visible only once it is fully written. Storing a crawl under an existing name is a no-op, so an
    interrupted job is safe to rerun. Unnamed crawls are always appended.
    """

    spark: SparkSession
    folder: str

    @property
    def headers(self) -> Log:
        """One row per record: ``header``, the payload's ``address``, and ``holds_payload`` (false for revisits)."""
        return Log(Location(self.spark, self.folder) / "headers")

    @property
    def payloads(self) -> Log:
        """One row per distinct payload: ``address``, ``witness`` (a second hash to detect collisions), ``payload``."""
        return Log(Location(self.spark, self.folder) / "payloads")

    def store_records(self, records: DataFrame, crawl: str | None = None) -> None:
        """Store existing WARC records (``header``, ``payload``), such as the output of ``warc.read_warc``.

        Duplicate records are preserved, and null payloads are treated as empty.
        """
        if self.headers.find(crawl):
            return
        records = records.selectExpr("header", "coalesce(payload, X'') AS payload")
        self._store(
            records.selectExpr(
                "header", f"{ADDRESS} AS address", "true AS holds_payload"
            ),
            records,
            crawl,
        )

    def store_pages(
        self,
        pages: DataFrame,
        crawl: str | None = None,
        captured_at: str = UNDATED,
        min_revisit_bytes: int = 0,
    ) -> None:
        """Store one record per row of ``pages`` (``page_id``, ``url``, ``html``); other columns are ignored.

        When pages share a payload of at least ``min_revisit_bytes``, the page with the largest id becomes the response
        and the rest become revisits of it. Revisits never cross crawls, so each crawl can be exported independently.

        Null html is treated as empty, a missing URL becomes ``about:blank``, and null ids sort lowest. A duplicate row
        adds another revisit. Empty input creates an empty crawl.
        """
        if self.headers.find(crawl):
            return
        pages = pages.selectExpr(
            "CAST(page_id AS BIGINT) AS page_id",
            "url",
            "CAST(coalesce(html, '') AS BINARY) AS payload",
        )
        latest_sequence = next(
            (commit.sequence for commit in self.headers.commits()), 0
        )
        with working_space(self.spark):
            self._store(
                _build_page_headers(
                    pages, latest_sequence, captured_at, min_revisit_bytes
                ),
                pages,
                crawl,
            )

    def records(self, crawl: str | None = None) -> DataFrame:
        """Reconstruct the original records (``header``, ``payload``) of one crawl, or of all crawls by default.

        Evaluating the result fails if a payload is missing or corrupt.
        """
        if crawl and not self.headers.find(crawl):
            raise NotPublished(f"{self.folder} holds no crawl named {crawl}")
        headers = (
            read_commits([self.headers.find(crawl)]) if crawl else self.headers.read()
        )
        payloads = self.payloads.read().drop("witness")
        error_expr = "raise_error(concat('the payload ', hex(address), ' is missing or damaged'))"
        full_records = lookup_join(
            headers.filter("holds_payload"), payloads, "address"
        ).selectExpr(
            "header", f"if({ADDRESS} = address, payload, {error_expr}) AS payload"
        )
        return full_records.unionByName(
            headers.filter("NOT holds_payload").selectExpr("header", "X'' AS payload")
        )

    def _store(
        self, headers: DataFrame, payloads: DataFrame, crawl: str | None
    ) -> None:
        """Commit payloads before headers, so a failed run leaves no visible records."""
        self._add_payloads(payloads)
        self.headers.commit(
            lambda folder: write_table(headers, folder.uri),
            headers.schema.jsonValue(),
            crawl,
        )

    def _add_payloads(self, payloads: DataFrame) -> None:
        """Append the payloads that are not already stored.

        Incoming payloads are deduplicated by content. Stored payloads are matched on both hashes to avoid rereading them.
        """
        deduplicated = payloads.selectExpr(
            f"{ADDRESS} AS address", "payload"
        ).distinct()
        hashed_payloads = deduplicated.selectExpr(
            "address", "xxhash64(payload) AS witness", "payload"
        )
        stored_hashes = (
            self.payloads.read() if self.payloads.exists() else hashed_payloads.limit(0)
        ).drop("payload")
        new_payloads = hashed_payloads.join(
            stored_hashes, stored_hashes.columns, "left_anti"
        )

        def write_and_validate(folder: Location) -> None:
            addresses = (
                write_table(new_payloads, folder.uri)
                .drop("payload")
                .unionByName(stored_hashes)
            )
            if (
                collision := addresses.groupBy("address")
                .count()
                .filter("count > 1")
                .first()
            ):
                raise DigestCollision(
                    f"different payloads have the address {collision.address.hex()}"
                )

        self.payloads.commit(write_and_validate, new_payloads.schema.jsonValue())


def page_index(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` (the page that a revisit duplicates) and ``url``.

    Size and digest are computed from the actual payload. A revisit inherits them from its response, or gets nulls
    if that response is not in ``records``.
    """
    metadata = records.select(
        header_field("WARC-Record-ID").alias("record_id"),
        header_field("WARC-Refers-To").alias("response_id"),
        header_field("WARC-Type").alias("record_type"),
        header_field("WARC-Target-URI").alias("url"),
        struct(
            header_field(PAGE_ID_FIELD).try_cast("bigint").alias("page_id"),
            octet_length("payload").cast("bigint").alias("size"),
            sha1("payload").alias("sha1"),
        ).alias("own"),
    )
    metadata = materialize(metadata, "records").filter(
        "record_type IN ('response', 'revisit')"
    )
    responses = summarise(
        metadata.filter("record_type = 'response'"),
        "record_id AS response_id",
        full="max(own)",
    )
    resolved = metadata.withColumn(
        "response_id", expr("if(record_type = 'revisit', response_id, record_id)")
    )
    return lookup_join(resolved, responses, "response_id").select(
        "own.page_id",
        col("full.size").alias("payload_bytes"),
        base32(col("full.sha1")).alias("payload_digest"),
        "record_type",
        expr("if(record_type = 'revisit', full.page_id, NULL)").alias("refers_to"),
        "url",
    )


def _build_page_headers(
    pages: DataFrame, crawl_number: int, captured_at: str, min_revisit_bytes: int
) -> DataFrame:
    """Build the record header for each page. Responses are selected by digest to avoid shuffling payloads."""
    page_digests = pages.selectExpr(
        "page_id",
        "url",
        f"{ADDRESS} AS address",
        "sha1(payload) AS sha1",
        "octet_length(payload) AS size",
    )
    salt_columns = lit(crawl_number), lit(captured_at), monotonically_increasing_id()
    record_hash = md5(to_json(struct("page_id", "url", "sha1", *salt_columns)))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    captures = materialize(page_digests.withColumn("record_id", record_id), "captures")

    responses = summarise(
        captures,
        "address",
        response_id="max(struct(page_id, url, record_id)).record_id",
    )
    is_revisit = (col("record_id") != col("response_id")) & (
        col("size") >= min_revisit_bytes
    )
    http_header = header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _target_uri(),
        "WARC-Payload-Digest": concat(lit("sha1:"), base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("response_id")),
        PAGE_ID_FIELD: col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    header = concat(header_block("WARC/1.1", warc_fields), http_header).cast("binary")
    return lookup_join(captures, responses, "address").select(
        header.alias("header"), "address", (~is_revisit).alias("holds_payload")
    )


def _target_uri() -> Column:
    """Return the URL, percent-encoding any characters that would break a header line."""
    uri = coalesce(nullif("url", lit("")), lit("about:blank"))
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri
