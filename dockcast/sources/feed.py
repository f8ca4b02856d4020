"""Landed feed responses: parse bike pages and weather responses.

Responses land as rows of ``(fetched_at, [first_row,] body)`` with the raw
JSON text.  Each body is parsed once into a VARIANT, which both validates the
whole document (a truncated body is rejected, not half-read) and keeps each
value's JSON type, so quoted and bare numbers can be told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.functions.codes import INTEGER_TEXT, parse_double_text, parse_int_text

# Feed field -> stored column, for the three integer measures.
COUNT_FIELDS = {
    "rackTotCnt": "rack_tot_cnt",
    "parkingBikeTotCnt": "parking_bike_tot_cnt",
    "shared": "shared",
}
PAGE_KEY = ["fetched_at", "first_row"]


def distinct_pages(pages: DataFrame) -> DataFrame:
    """A page that landed twice is taken once (same fetched_at and first_row)."""
    return pages.dropDuplicates(PAGE_KEY)


def distinct_responses(responses: DataFrame) -> DataFrame:
    return responses.dropDuplicates(["fetched_at"])


def _parsed(body: str = "body") -> Column:
    """The body as a VARIANT, NULL unless it is one whole JSON document.

    The parser stops after the first value and would accept text behind it.  Nothing
    can follow a value both in a list and in an object, so the body must fit in either.
    """
    in_list = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"d":'), body, F.lit("}")))
    return F.when(in_list.isNotNull(), F.try_variant_get(in_object, "$.d", "variant"))


def _rows(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.rentBikeStatus.row", "array<variant>")


def with_page_rows(pages: DataFrame) -> DataFrame:
    """Add ``rows``: the page's ``rentBikeStatus.row`` array, NULL when the body
    is not valid JSON or has no such array."""
    return pages.withColumn("rows", _rows(_parsed()))


def page_elements(pages: DataFrame) -> DataFrame:
    """One row per element of each parseable page: fetched_at, first_row,
    ``pos`` (1-based) and the element as a VARIANT ``elem``."""
    return with_page_rows(distinct_pages(pages)).select(
        *PAGE_KEY, F.posexplode("rows").alias("p", "elem")
    ).select(*PAGE_KEY, (F.col("p") + 1).cast("int").alias("pos"), "elem")


def _text(elem: Column, field: str) -> Column:
    return F.try_variant_get(elem, f"$.{field}", "string")


def parse_bike_pages(pages: DataFrame) -> DataFrame:
    """Flatten landed bike pages to typed rows, one per station element.

    Counts come as quoted strings on most polls and bare integers on some: both
    become INT; empty strings, other text and absent fields become NULL.
    Nothing is filtered and no time is converted.
    """
    elems = page_elements(pages)
    return elems.select(
        *PAGE_KEY,
        "pos",
        _text(F.col("elem"), "stationId").alias("station_id"),
        *[parse_int_text(_text(F.col("elem"), field)).alias(col) for field, col in COUNT_FIELDS.items()],
    )


def has_position(lat: Column, lon: Column) -> Column:
    """Whether both coordinates are there and not the 0/0 placeholder."""
    return F.coalesce((lat != 0) | (lon != 0), F.lit(False)) & lat.isNotNull() & lon.isNotNull()


def station_positions(pages: DataFrame) -> DataFrame:
    """Each station's (station_id, lat, lon, name) from the last landed element that has a position."""
    elem = F.col("elem")
    placed = page_elements(pages).select(
        *PAGE_KEY,
        "pos",
        _text(elem, "stationId").alias("station_id"),
        parse_double_text(_text(elem, "stationLatitude")).alias("lat"),
        parse_double_text(_text(elem, "stationLongitude")).alias("lon"),
        _text(elem, "stationName").alias("name"),
    ).where(F.col("station_id").isNotNull() & has_position(F.col("lat"), F.col("lon")))
    last = F.max_by(F.struct("lat", "lon", "name"), F.struct(*PAGE_KEY, "pos"))
    return placed.groupBy("station_id").agg(last.alias("last")).select("station_id", "last.*")


def unparsed_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is not valid JSON or lacks the row array."""
    return with_page_rows(distinct_pages(pages)).where(F.col("rows").isNull()).select(
        *PAGE_KEY, "body"
    )


def poll_sizes(pages: DataFrame) -> DataFrame:
    """Per poll: pages landed, pages that parse, their elements in total, and
    distinct non-null station ids among them (exact text).

    Each body is parsed once: pages are exploded with ``posexplode_outer`` (an
    unparsed or empty page keeps one row with no position) and a single
    aggregation per poll counts pages, elements and stations.
    """
    per_page = with_page_rows(distinct_pages(pages))
    elems = per_page.select(
        "fetched_at",
        "first_row",
        F.col("rows").isNotNull().alias("parsed"),
        F.posexplode_outer("rows").alias("p", "elem"),
    ).select("fetched_at", "first_row", "parsed", "p", _text(F.col("elem"), "stationId").alias("station_id"))
    return elems.groupBy("fetched_at").agg(
        F.count_distinct("first_row").cast("int").alias("pages"),
        F.count_distinct(F.when(F.col("parsed"), F.col("first_row"))).cast("int").alias("parsed_pages"),
        F.count("p").cast("bigint").alias("elements"),
        F.count_distinct("station_id").cast("bigint").alias("stations"),
    )


def field_conformance(pages: DataFrame) -> DataFrame:
    """Per poll and count field: how its values conform to an integer type.

    ``absent`` (missing or JSON null), ``empty`` (empty or all-space text),
    ``failed`` (other text that is not an optionally signed integer) and
    ``bare`` (a JSON number instead of text), out of ``elements``.
    """
    elems = page_elements(pages)
    stacked = elems.select(
        "fetched_at",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(field).alias("field"),
                        F.schema_of_variant(F.try_variant_get(F.col("elem"), f"$.{field}", "variant")).alias("kind"),
                        _text(F.col("elem"), field).alias("text"),
                    )
                    for field in COUNT_FIELDS
                ]
            )
        ).alias("v"),
    ).select("fetched_at", "v.*")
    is_string = F.col("kind") == "STRING"
    blank = F.trim(F.col("text")) == ""
    return stacked.groupBy("fetched_at", "field").agg(
        F.count(F.lit(1)).cast("bigint").alias("elements"),
        F.count_if(F.col("kind").isNull() | (F.col("kind") == "VOID")).cast("bigint").alias("absent"),
        F.count_if(is_string & blank).cast("bigint").alias("empty"),
        F.count_if(is_string & ~blank & ~F.col("text").rlike(INTEGER_TEXT)).cast("bigint").alias("failed"),
        F.count_if(F.col("kind").rlike("^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)")).cast("bigint").alias("bare"),
    )


def _weather_fields(doc: Column) -> list[Column]:
    return [
        F.try_variant_get(doc, "$.name", "string").alias("name"),
        F.try_variant_get(doc, "$.weather[0].main", "string").alias("main"),
        F.try_variant_get(doc, "$.main.temp", "double").alias("temp"),
        F.try_variant_get(doc, "$.main.feels_like", "double").alias("feels_like"),
        F.try_variant_get(doc, "$.wind.speed", "double").alias("wind_speed"),
        F.try_variant_get(doc, "$.cod", "int").alias("cod"),
    ]


def parse_weather(responses: DataFrame) -> DataFrame:
    """One row per valid JSON response: place name, first condition,
    temperature, feels-like, wind speed and status code.  Absent fields give
    NULL, so an error response gives a row of NULLs and its code; an empty
    condition list gives a NULL condition instead of failing."""
    docs = distinct_responses(responses).select("fetched_at", _parsed().alias("doc"))
    return docs.where(F.col("doc").isNotNull()).select("fetched_at", *_weather_fields(F.col("doc")))


def with_observation_flag(responses: DataFrame) -> DataFrame:
    """Parsed responses with ``has_main``: the body is valid JSON holding an
    object ``main`` (an observation rather than an error)."""
    docs = distinct_responses(responses).select("fetched_at", "body", _parsed().alias("doc"))
    main_kind = F.schema_of_variant(F.try_variant_get(F.col("doc"), "$.main", "variant"))
    return docs.select(
        "fetched_at",
        "body",
        (F.col("doc").isNotNull() & F.coalesce(main_kind.startswith("OBJECT"), F.lit(False))).alias("has_main"),
        *_weather_fields(F.col("doc")),
    )
