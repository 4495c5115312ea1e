"""Responses of the live feed: from JSON bodies to station records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline_outer, struct

from spokecast.functions import clock, text
from spokecast.functions.columns import aliased_exprs
from spokecast.sources.schemas import FEED_RECORD_FIELDS, READING_COLUMNS

LISTING_FIELDS = ("number", "name", "address", "position", "bike_stands", "status")


def parse_pages(pages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add each page's ``total_count`` and its ``results``, with only the given fields per record.

    ``results`` is null for an unreadable page: one whose body is not a JSON object with such an
    array. Only unreadable pages keep their ``body``.
    """
    record = ", ".join(f"{field}: {FEED_RECORD_FIELDS[field]}" for field in fields)
    page = text.parse_json(
        "body", f"STRUCT<total_count: BIGINT, results: ARRAY<STRUCT<{record}>>>"
    )
    # As a generator's output, the parse is not repeated for each filter on its result.
    parsed = pages.select("*", inline_outer(array(page)))
    return parsed.withColumn("body", expr("if(results IS NULL, body, NULL)"))


def unreadable_pages(parsed: DataFrame) -> DataFrame:
    """The parsed pages that gave no results, as they arrived."""
    return parsed.where("results IS NULL").drop("total_count", "results")


def explode_poll_records(parsed: DataFrame) -> DataFrame:
    """One row per record of the parsed poll pages, with a ``verdict`` on its time.

    A station that stops reporting stays in the feed with its last reading. So only "same_day"
    records, whose date as written is the UTC date of the poll, are readings of that poll. The others
    are "other_day" or, if ``written_time`` is no real time, "bad_time".
    """
    records = parsed.selectExpr("page_id", "fetched_at", "inline(results)")
    records = records.withColumnRenamed("last_update", "written_time").withColumns(
        {
            "last_update": clock.parse_timestamp("written_time"),
            "poll_date": clock.utc_date("fetched_at"),
        }
    )
    return records.selectExpr(
        "*",
        "CASE WHEN last_update IS NULL THEN 'bad_time' "
        "WHEN try_cast(left(written_time, 10) AS date) = poll_date THEN 'same_day' ELSE 'other_day' END AS verdict",
    )


def get_same_day_readings(records: DataFrame) -> DataFrame:
    """The polled records that the same-day rule keeps, as readings tagged with their poll."""
    return records.where("verdict = 'same_day'").select(
        "page_id", "fetched_at", *READING_COLUMNS
    )


def get_latest_daily_listings(parsed: DataFrame) -> DataFrame:
    """One row per UTC date and station from parsed crawl pages; the record fetched last wins."""
    records = parsed.selectExpr(
        "fetched_at", "page_id", "posexplode(results) AS (place, record)"
    )
    listing = struct(
        "fetched_at",
        "page_id",
        "place",
        text.strip_name_prefix("record.name").alias("station_names"),
        *aliased_exprs(
            station_addresses="nullif(record.address, '')",
            lon="record.position.lon",
            lat="record.position.lat",
            station_capacities="record.bike_stands",
            status="record.status",
        ),
    )
    return (
        records.where("record.number IS NOT NULL")
        .groupBy(
            clock.utc_date("fetched_at").alias("snapshot_date"),
            *aliased_exprs(station_numbers="record.number"),
        )
        .agg(F.max(listing).alias("listing"))
        .select("snapshot_date", "station_numbers", "listing.*")
        .drop("fetched_at", "page_id", "place")
    )


def build_crawl_report(parsed: DataFrame) -> DataFrame:
    """Per crawl, the records delivered against those announced, using each offset's last readable page."""
    attempt = "struct(fetched_at, page_id, total_count, results.number AS numbers)"
    offsets = parsed.groupBy("crawl_id", "page_offset").agg(
        *aliased_exprs(
            started_at="min(fetched_at)",
            pages="count(*)",
            unreadable_pages="count_if(results IS NULL)",
            used=f"max({attempt}) FILTER (WHERE results IS NOT NULL)",
        )
    )
    once_per_offset = "FILTER (WHERE coalesce(place, 0) = 0)"
    return (
        offsets.selectExpr(
            "*", "used.total_count", "posexplode_outer(used.numbers) AS (place, number)"
        )
        .groupBy("crawl_id")
        .agg(
            *aliased_exprs(
                started_at="min(started_at)",
                pages=f"sum(pages) {once_per_offset}",
                unreadable_pages=f"sum(unreadable_pages) {once_per_offset}",
                expected="max(total_count)",
                records="count(place)",
                stations="count(DISTINCT number)",
            )
        )
        .selectExpr("*", "records <=> expected AS complete")
    )
