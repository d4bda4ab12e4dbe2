"""Read WARC records and write pages to WARC archives with payload deduplication."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    inline,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    struct,
    when,
)

from cartlake.llm.columns import quoted_col
from cartlake.llm.warc_source import WarcDataSource
from cartlake.sources.scratch import materialize

MIN_REVISIT_BYTES = 100

_PAGE_ID_HEADER = "Page-ID"
# Standard WARC profile for a revisit whose payload is identical to that of the referenced record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def register(spark: SparkSession) -> None:
    """Register the `warc` format and enable the Python data source filter pushdown it requires."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_records(
    spark: SparkSession, path: str, where: Column | str = "true", **options: object
) -> DataFrame:
    """Read the records at `path` that match `where`. See `cartlake.llm.warc_source` for columns and options.

    Predicates on header columns in `where` are pushed down. Filters applied to the result are not: Spark 4.1
    shares pushed filters across all uses of a loaded DataFrame, so they would leak between queries.

    Missing headers are null, and a directory without archives yields no rows. A corrupt file fails the job unless
    `on_damage="report"` is set, which emits an error row. That row has null headers and is also filtered by `where`.
    """
    register(spark)
    records = spark.read.format("warc").options(**options).load(str(path))
    return records.filter(where).select(inline(array(struct("*"))))


def write_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Append one record per row of `pages` to the archives at `path`, with the UTF-8 encoded HTML as the payload.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is written as a
    `response`, and the rest as `revisit` records that reference it and have no payload. Rows tied for the smallest
    id are all responses, and null ids sort last. Null HTML becomes an empty payload, a null URL becomes
    `about:blank`, and other columns are ignored. Empty input creates the directory but no archives.
    """
    payload = coalesce(quoted_col(html_column).cast("string"), lit("")).cast("binary")
    url = coalesce(quoted_col(url_column).cast("string"), lit("about:blank"))
    rows = pages.select(
        quoted_col(id_column).cast("long").alias("page_id"),
        url.alias("url"),
        payload.alias("payload"),
    )
    rows = rows.withColumn("digest", sha2("payload", 256)).withColumn(
        "record_id", _record_id()
    )

    first_page = F.min(when(col("page_id").isNotNull(), struct("page_id", "record_id")))
    by_digest = rows.filter(length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = (
        by_digest.agg(first_page.alias("original"), count("*").alias("pages"))
        .filter("pages > 1")
        .drop("pages")
    )
    is_revisit = col("original").isNotNull() & ~col("original.page_id").eqNullSafe(
        col("page_id")
    )
    records = rows.join(materialize(originals), "digest", "left").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("date"),
        col("url").alias("target_uri"),
        concat(lit("sha256:"), "digest").alias("payload_digest"),
        when(is_revisit, col("original.record_id")).alias("refers_to"),
        when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
        lit("application/http; msgtype=response").alias("content_type"),
        col("page_id").cast("string"),
        concat(lit(_HTTP_HEAD), length("payload").cast("string")).alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    register(pages.sparkSession)
    records.write.format("warc").option("extra_headers", _PAGE_ID_HEADER).mode(
        "append"
    ).save(str(path))


def read_page_index(spark: SparkSession, path: str) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url` per archived page.

    Size and SHA-256 are computed from the stored payload. Revisits use the payload of the page whose id is in
    `refers_to`; all three columns are null if that page is missing from the archives.
    """

    def read_by_type(record_type: str, *columns: Column | str) -> DataFrame:
        records = read_records(
            spark,
            path,
            col("record_type") == record_type,
            extra_headers=_PAGE_ID_HEADER,
        )
        return records.select(
            col("page_id").try_cast("long"),
            "record_type",
            col("target_uri").alias("url"),
            *columns,
        )

    size = length("payload").cast("long")
    digest = sha2("payload", 256)
    responses = materialize(
        read_by_type(
            "response",
            "record_id",
            size.alias("payload_bytes"),
            digest.alias("payload_digest"),
        )
    )
    originals = responses.selectExpr(
        "record_id", "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    revisits = read_by_type("revisit", col("refers_to").alias("record_id"))
    revisits = revisits.join(originals.distinct(), "record_id", "left")
    pages = revisits.unionByName(responses, allowMissingColumns=True)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _record_id() -> Column:
    """Derive a deterministic UUID from the page, so that a retried task writes the same record id."""
    hex_digest = md5(concat_ws(" ", "page_id", "digest", "url"))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
