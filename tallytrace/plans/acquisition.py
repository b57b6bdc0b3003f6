"""Reports on requested archives, landed downloads, portal listings and archive contents.

``archives`` always maps a job name to its downloads table. This module does not download anything.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    max_by,
    sha2,
    struct,
    substring,
    when,
)

from tallytrace.functions.names import fill_template, linked_file_name
from tallytrace.operators.ordering import Ordering, previous_non_null
from tallytrace.operators.relational import label_join_side, union_all
from tallytrace.operators.snapshots import diff_snapshots
from tallytrace.sources.archives import (
    detect_container_format,
    get_unpack_failures,
    is_kind,
    no_file,
    unpack_logs,
    unpack_members,
)
from tallytrace.sources.portal import extract_list_items, extract_complete_lists
from tallytrace.sources.registry_csv import unpack_extracts
from tallytrace.storage import materialize_as_parquet
from tallytrace.vocabulary import (
    ARCHIVE_NAME_TEMPLATES,
    JOB_NAMES,
    MEMBER_SUFFIX_BY_JOB,
    TURN_DATE_PATTERN,
)

BASE_URL = "https://files.example.org/"
INPUT_FOLDER = "in"


def request_validation_error() -> Column:
    """Return the reason a run request is invalid, or null if it is valid."""
    return when(~col("job").isin(*JOB_NAMES).eqNullSafe(True), "unknown_job").when(
        ~col("turn_date").rlike(rf"\A{TURN_DATE_PATTERN}\z").eqNullSafe(True),
        "bad_turn_date",
    )


def get_invalid_requests(requests: DataFrame) -> DataFrame:
    return requests.withColumn("reason", request_validation_error()).filter(
        col("reason").isNotNull()
    )


def get_valid_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(request_validation_error().isNull())


def get_requested_archives(requests: DataFrame) -> DataFrame:
    """Explode valid requests into one row per distinct state (``sg_uf``), with its archive ``file_name``."""
    template_fields = {
        "turn": substring("turn_date", 1, 1),
        "stamp": substring("turn_date", 3, 12),
        "year": substring("turn_date", 7, 4),
        "state": col("sg_uf"),
    }
    file_name_exprs = (
        when(col("job") == job, fill_template(template, **template_fields))
        for job, template in ARCHIVE_NAME_TEMPLATES.items()
    )
    return (
        get_valid_requests(requests)
        .withColumn("sg_uf", explode(array_distinct(array_compact("states"))))
        .drop("states")
        .withColumns(
            {
                "turn": template_fields["turn"].cast("int"),
                "election_year": template_fields["year"].cast("int"),
                "file_name": coalesce(*file_name_exprs),
            }
        )
    )


def build_download_manifest(
    requests: DataFrame, base_url: str = BASE_URL, input_folder: str = INPUT_FOLDER
) -> DataFrame:
    """Build a manifest with the URL and local destination path of each requested archive."""
    return get_requested_archives(requests).select(
        "run_id",
        "sg_uf",
        "job",
        "turn",
        "election_year",
        "file_name",
        concat_ws("/", lit(base_url.rstrip("/")), "job", "file_name").alias("url"),
        concat_ws("/", lit(input_folder.rstrip("/")), "file_name").alias("local_path"),
    )


def get_download_metadata(archives: Mapping[str, DataFrame]) -> DataFrame:
    """Return the job, file name and landing time of every download, without reading its content."""
    return union_all(
        df.select(lit(job).alias("job"), "file_name", "landed_at")
        for job, df in archives.items()
    )


def find_pending_downloads(
    requests: DataFrame, archives: Mapping[str, DataFrame]
) -> DataFrame:
    """Find archives that had not landed when they were requested, with their first landing time, if any."""
    first_landed_at = col("landed_later_at")
    first_landings = (
        get_download_metadata(archives)
        .groupBy("job", "file_name")
        .agg(F.min("landed_at").alias("landed_later_at"))
    )
    return (
        get_requested_archives(requests)
        .join(first_landings, ["job", "file_name"], "left")
        .filter(first_landed_at.isNull() | (first_landed_at > col("requested_at")))
        .select("run_id", "file_name", "job", "landed_later_at")
    )


def extract_listed_archives(pages: DataFrame, key_col: str) -> DataFrame:
    """Extract the ``file_name`` of each zip linked from a page's download list, with the page's ``key_col``."""
    return _extract_archive_names(extract_list_items(pages, keep=[key_col]), key_col)


def diff_portal_listings(pages: DataFrame) -> DataFrame:
    """Return archives ``added`` to or ``removed`` from a page's listing between consecutive complete fetches.

    Added archives need downloading; removed ones should be checked for withdrawal. A fetch is complete if it
    contains the whole list, even an empty one. A page's first complete fetch produces no rows.
    """
    listings = materialize_as_parquet(
        extract_complete_lists(pages, ["url", "fetched_at", "page_id"])
    )
    fetches = listings.drop("hrefs")
    fetch_order = Ordering.sampled(fetches, ["url"], ["fetched_at", "page_id"])
    fetch_pairs = fetch_order.with_columns(
        fetches, previous_page_id=previous_non_null("page_id")
    ).dropna()
    listed_archives = _extract_archive_names(
        listings.withColumn("href", explode("hrefs")), "page_id"
    )
    return diff_snapshots(
        listed_archives.distinct(), fetch_pairs, [], "page_id", "previous_page_id"
    )


def reconcile_portal_downloads(
    pages: DataFrame, archives: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile archive names in each page's latest successful fetch against landed downloads, in both directions."""
    latest_pages = (
        pages.filter(col("html").isNotNull())
        .groupBy("url")
        .agg(max_by("html", struct("fetched_at", "page_id")).alias("html"))
    )
    return (
        union_all(
            [
                extract_listed_archives(latest_pages, "url"),
                get_download_metadata(archives),
            ]
        )
        .groupBy("file_name")
        .agg(count_distinct("url").alias("pages"), count("job").alias("deliveries"))
        .withColumn(
            "status",
            label_join_side(
                col("pages") > 0, col("deliveries") > 0, "listed_only", "landed_only"
            ),
        )
    )


def list_archive_members(archives: Mapping[str, DataFrame]) -> DataFrame:
    """List the size, SHA-256 and detected format of each member a job needs from its readable archives."""
    return union_all(
        unpack_members(df, MEMBER_SUFFIX_BY_JOB[job])
        .filter(is_kind("member"))
        .select(
            lit(job).alias("job"),
            "archive_id",
            "member",
            "size_bytes",
            sha2("content", 256).alias("sha256"),
            detect_container_format(col("content")).alias("format"),
        )
        for job, df in archives.items()
    )


def find_unreadable_archives(archives: Mapping[str, DataFrame]) -> DataFrame:
    """Find downloads, and machine archives nested in log downloads, that are not valid zip files."""
    unpackers = {
        "logs": partial(unpack_logs, wanted=no_file, share_bytes=None),
        "registry": unpack_extracts,
    }
    return union_all(
        get_unpack_failures(unpackers[job](df)).select(lit(job).alias("job"), "*")
        for job, df in archives.items()
    )


def _extract_archive_names(items: DataFrame, key_col: str) -> DataFrame:
    return items.select(key_col, linked_file_name("href").alias("file_name")).filter(
        col("file_name").endswith(".zip")
    )
