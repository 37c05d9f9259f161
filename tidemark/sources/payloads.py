"""Decoders for the bodies of landed responses.

Each feed response is landed as text (or, for bars, as a nested list). The decoders
parse them with native expressions (``from_json`` against a declared schema,
``inline``, ``explode``), so decoding is columnar, scales with the number of
responses and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import is_json_object, round_to_long, strict_date
from tidemark.schemas import DETAIL_FIELDS, SYMBOL_PAGE

DETAIL_COLUMNS = [f.strip().split(" ")[0] for f in DETAIL_FIELDS.split(",")]

# Requested types the details endpoint serves (compared ignoring case).
DETAIL_TYPES = ("stocks", "indices")


def check_detail_type(requested_type: str) -> str:
    """The requested type in lower case; anything but stocks or indices is refused."""
    t = (requested_type or "").lower()
    if t not in DETAIL_TYPES:
        raise ValueError(f"unsupported details type {requested_type!r}: use 'stocks' or 'indices'")
    return t


def successful_details(responses: DataFrame) -> Column:
    """A details response that succeeded and carries a JSON object."""
    return (F.col("status") == "ok") & is_json_object("body")


def decode_details(
    responses: DataFrame, fields: list[str] | None = None, also: tuple[str, ...] = ()
) -> DataFrame:
    """``response_id``, ``request_ticker`` plus the details fields by name; absent
    fields are NULL.

    Values stay as landed: market_cap a double, sic_code and list_date text. Passing
    ``fields`` parses only those, which keeps wide bodies cheap to decode. ``also`` names
    columns of the responses to keep.
    """
    wanted = fields or DETAIL_COLUMNS
    ddl = ", ".join(f for f in DETAIL_FIELDS.split(", ") if f.split(" ")[0] in wanted)
    parsed = responses.select("response_id", "request_ticker", *also, F.from_json("body", ddl).alias("_d"))
    return parsed.select(
        "response_id", "request_ticker", *also, *[F.col(f"_d.{c}").alias(c) for c in wanted]
    )


# Details fields the company table is built from.
COMPANY_SOURCE_FIELDS = [
    "name", "market_cap", "active", "composite_figi", "currency_name", "list_date",
    "primary_exchange", "share_class_shares_outstanding", "total_employees", "sic_code",
]


def company_columns(details: DataFrame) -> list[Column]:
    """The 11 company columns from decoded details, keyed by the requested symbol."""
    return [
        F.col("request_ticker").alias("ticker"),
        F.col("name"),
        round_to_long("market_cap").alias("market_cap"),
        F.col("active"),
        F.col("composite_figi"),
        F.col("currency_name").alias("base_currency"),
        strict_date("list_date").alias("list_date"),
        F.col("primary_exchange"),
        F.col("share_class_shares_outstanding").alias("shares_outstanding"),
        F.col("total_employees"),
        F.col("sic_code").cast("int").alias("sic_code"),
    ]


def decode_symbol_pages(pages: DataFrame) -> DataFrame:
    """One row per symbol record of each page: the page's ids plus the record fields."""
    parsed = pages.select(
        "page_id", "run_id", F.col("market").alias("page_market"),
        F.from_json("body", SYMBOL_PAGE).alias("_p"),
    )
    return parsed.select("page_id", "run_id", "page_market", F.inline(F.col("_p.results")))


def bar_rows(batches: DataFrame, *extra: str) -> DataFrame:
    """One row per element of each batch's ``bars`` list: batch id, symbol and the bar.

    Failed batches (NULL list) and empty lists give no rows.
    """
    return batches.select("batch_id", "ticker", *extra, F.inline("bars"))
