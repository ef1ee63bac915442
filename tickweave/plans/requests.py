"""Request building and checking: the field catalog, field search and validation,
request overrides, bond yield-analysis inputs, and reconciliation of paged results.

The field catalog is derived from the history table itself, so it always
describes the fields that are actually loaded.  Requests (field lists,
override sets, analysis inputs) are small and given by the caller; they are
spread over the data with ``explode`` of literal arrays or with size-bounded
broadcast joins, never with a cross join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.plans.history import FIELD_TYPES
from tickweave.plans.ingest import master_table, resolve_history, typed_history
from tickweave.plans.payloads import parse_payloads, result_fields
from tickweave.session import prepare
from tickweave.sources import read_table

# Short descriptions of the fields the history feed carries.
FIELD_DESCRIPTIONS = {
    "PX_LAST": "Last price",
    "PX_VOLUME": "Volume traded",
    "EQY_WEIGHTED_AVG_PX": "Volume weighted average price",
    "TURNOVER": "Traded value",
    "CUR_MKT_CAP": "Current market capitalization",
    "FUND_NET_ASSET_VAL": "Fund net asset value",
    "PX_BID": "Bid price",
    "PX_ASK": "Ask price",
    "FUT_CUR_GEN_TICKER": "Current contract of a generic future",
}

# Yield calculation types of bond yield analysis and their flag values.
YIELD_TYPES = {
    "YTM": 1,   # yield to maturity
    "YTC": 2,   # yield to call
    "YTR": 3,   # yield to refunding
    "YTP": 4,   # yield to next put
    "YTW": 5,   # yield to worst
    "YTWR": 6,  # yield to worst refunding
    "EYTW": 7,  # euro yield to worst
    "EYTWR": 8,  # euro yield to worst refunding
    "YTAL": 9,  # yield to average life
}

# Long names of the yield types, accepted in place of the short ones.
YIELD_TYPE_NAMES = {
    "YIELD TO MATURITY": "YTM",
    "YIELD TO CALL": "YTC",
    "YIELD TO REFUNDING": "YTR",
    "YIELD TO PUT": "YTP",
    "YIELD TO NEXT PUT": "YTP",
    "YIELD TO WORST": "YTW",
    "YIELD TO WORST REFUNDING": "YTWR",
    "EURO YIELD TO WORST": "EYTW",
    "EURO YIELD TO WORST REFUNDING": "EYTWR",
    "YIELD TO AVERAGE LIFE": "YTAL",
}

# Override fields of bond yield analysis, in the order they are emitted.
YIELD_OVERRIDE_FIELDS = [
    ("settle_dt", "YAS_SETTLE_DT"),
    ("yield_type", "YAS_YLD_FLAG"),
    ("spread", "YAS_YLD_SPREAD"),
    ("yield_", "YAS_BOND_YLD"),
    ("price", "YAS_BOND_PX"),
    ("benchmark", "YAS_BNCHMRK_BOND"),
]


class UnknownFieldError(ValueError):
    """A request names fields the catalog does not hold."""


def _lit_rows(rows: Sequence[Sequence], names: Sequence[str]) -> Column:
    """An array of structs of literal rows, for ``explode``/``inline`` over each data row."""
    return F.array(*[F.struct(*[F.lit(v).cast("string").alias(n) for v, n in zip(r, names)]) for r in rows])


# --------------------------------------------------------------------------- field catalog

def field_catalog(raw_history: DataFrame) -> DataFrame:
    """One row per field loaded in the history: id, description, data type, coverage.

    The data type is the declared one where known; otherwise ``double`` when
    every parsed value of the field is numeric, else ``string``.
    """
    typed = typed_history(resolve_history(raw_history))
    per = typed.groupBy("field").agg(
        F.countDistinct("ticker").alias("n_tickers"), F.count(F.lit(1)).alias("n_values"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.when(F.col("value").isNotNull() & F.col("value_num").isNull(), 1)).alias("_text"))
    declared = F.lit(None).cast("string")
    for name, kind in FIELD_TYPES.items():
        declared = F.when(F.col("field") == name, F.lit(kind)).otherwise(declared)
    desc = F.lit(None).cast("string")
    for name, text in FIELD_DESCRIPTIONS.items():
        desc = F.when(F.col("field") == name, F.lit(text)).otherwise(desc)
    kind = F.coalesce(declared, F.when(F.col("_text") > 0, F.lit("string")).otherwise(F.lit("double")))
    return per.select(F.col("field").alias("field_id"), desc.alias("description"), kind.alias("data_type"),
                      "n_tickers", "n_values", "first_date", "last_date")


def field_info(catalog: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Catalog rows of the requested field ids (trimmed, any case), in request order; unknown ids give no row."""
    spark = catalog.sparkSession
    req = spark.createDataFrame([(i, f.strip().upper()) for i, f in enumerate(fields)], "request_order int, field_id string")
    return req.join(catalog, "field_id").orderBy("request_order").drop("request_order")


def search_fields(catalog: DataFrame, keyword: str) -> DataFrame:
    """Catalog fields whose id or description contains ``keyword``, case-blind, by id."""
    k = keyword.strip().lower()
    hit = (F.lower("field_id").contains(k)) | F.coalesce(F.lower("description").contains(k), F.lit(False))
    return catalog.filter(hit).select("field_id", "description", "data_type").orderBy("field_id")


def field_search(spark: SparkSession, base: str, keyword: str = "px") -> DataFrame:
    prepare(spark)
    return search_fields(field_catalog(read_table(spark, base, "field_history")), keyword)


def validate_fields(catalog: DataFrame, fields: Sequence[str], strict: bool = False) -> DataFrame:
    """One row per requested field, in request order: accepted when the catalog holds it, else rejected.

    Field names are matched trimmed and upper-cased.  With ``strict`` the
    request is refused as a whole when any field is unknown.
    """
    spark = catalog.sparkSession
    req = spark.createDataFrame([(i, f) for i, f in enumerate(fields)], "request_order int, requested string")
    req = req.withColumn("field_id", F.upper(F.trim("requested")))
    out = (req.join(catalog.select("field_id", "data_type"), "field_id", "left")
           .select("request_order", "requested", "field_id", "data_type",
                   F.col("data_type").isNotNull().alias("known"))
           .withColumn("status", F.when(F.col("known"), F.lit("accepted")).otherwise(F.lit("rejected")))
           .withColumn("reason", F.when(~F.col("known"), F.concat(F.lit("unknown field "), F.col("field_id")))))
    if strict:
        bad = [r.field_id for r in out.filter(~F.col("known")).select("field_id").collect()]
        if bad:
            raise UnknownFieldError(f"unknown fields: {', '.join(sorted(bad))}")
    return out.orderBy("request_order")


DEFAULT_VALIDATION_REQUEST = ("PX_LAST", "px_volume", " TURNOVER ", "FUND_NET_ASSET_VAL", "PX_OPEN", "NOT_A_FIELD")


def field_validation(spark: SparkSession, base: str, fields: Sequence[str] = DEFAULT_VALIDATION_REQUEST,
                     strict: bool = False) -> DataFrame:
    prepare(spark)
    return validate_fields(field_catalog(read_table(spark, base, "field_history")), fields, strict)


# --------------------------------------------------------------------------- overrides

def merge_overrides(securities: DataFrame, global_overrides: Mapping[str, object],
                    per_security: DataFrame) -> DataFrame:
    """Overrides per security and key: per-security values replace global ones of the same key.

    ``per_security`` has (ticker, override, value).  Every security of
    ``securities`` gets the global set; override names are upper-cased and
    trimmed.  Values are text, as requests carry them.
    """
    g = securities.select("ticker", F.inline(_lit_rows(list(global_overrides.items()), ["override", "value"])))
    g = g.withColumn("_prio", F.lit(0))
    s = per_security.select("ticker", "override", F.col("value").cast("string"), F.lit(1).alias("_prio"))
    both = g.unionByName(s).withColumn("override", F.upper(F.trim("override")))
    win = both.groupBy("ticker", "override").agg(F.max(F.struct("_prio", "value")).alias("_w"))
    src = F.when(F.col("_w._prio") == 1, F.lit("security")).otherwise(F.lit("global"))
    return win.select("ticker", "override", F.col("_w.value").alias("value"), src.alias("source"))


DEFAULT_GLOBAL_OVERRIDES = {"EQY_FUND_CRNCY": "USD", "BEST_FPERIOD_OVERRIDE": "1BF"}


def scenario_overrides(spark: SparkSession, base: str, global_overrides: Mapping[str, object] = DEFAULT_GLOBAL_OVERRIDES,
                       per_security: DataFrame | None = None) -> DataFrame:
    """Request overrides of every equity in the master.

    Without explicit per-security overrides, each equity quoted in another
    currency than the global fund currency asks for its own currency instead.
    """
    prepare(spark)
    master = master_table(spark, base)
    equities = master.filter(F.col("asset_class") == "Equity").select("ticker", "currency")
    if per_security is None:
        target = str(global_overrides.get("EQY_FUND_CRNCY", "USD"))
        per_security = (equities.filter(F.upper("currency") != target)
                        .select("ticker", F.lit("EQY_FUND_CRNCY").alias("override"),
                                F.upper("currency").alias("value")))
    return merge_overrides(equities.select("ticker"), global_overrides, per_security)


# --------------------------------------------------------------------------- yield analysis inputs

def yield_type_code(yield_type) -> int | None:
    """Flag value of a yield type given by short or long name (any case, any spacing) or by number."""
    if yield_type is None:
        return None
    if isinstance(yield_type, int):
        if yield_type not in YIELD_TYPES.values():
            raise ValueError(f"unknown yield type {yield_type}")
        return yield_type
    name = " ".join(str(yield_type).replace("_", " ").split()).upper()
    name = YIELD_TYPE_NAMES.get(name, name)
    if name.isdigit():
        return yield_type_code(int(name))
    if name not in YIELD_TYPES:
        raise ValueError(f"unknown yield type {yield_type!r}")
    return YIELD_TYPES[name]


def yield_overrides(settle_dt=None, yield_type=None, spread=None, yield_=None, price=None,
                    benchmark=None) -> list[tuple[str, str]]:
    """(override field, text value) pairs for the inputs that are given, in a fixed order."""
    given = {"settle_dt": settle_dt, "yield_type": yield_type_code(yield_type), "spread": spread,
             "yield_": yield_, "price": price, "benchmark": benchmark}
    if isinstance(settle_dt, (dt.date, dt.datetime)):
        given["settle_dt"] = settle_dt.strftime("%Y%m%d")
    elif settle_dt is not None:
        given["settle_dt"] = str(settle_dt).replace("-", "")
    return [(field, str(given[name])) for name, field in YIELD_OVERRIDE_FIELDS if given[name] is not None]


def yield_analysis_rows(bonds: DataFrame, **inputs) -> DataFrame:
    """One row per bond and given input: (ticker, override_order, override_field, override_value)."""
    pairs = [(i, f, v) for i, (f, v) in enumerate(yield_overrides(**inputs), start=1)]
    if not pairs:
        return bonds.select("ticker", F.lit(None).cast("int").alias("override_order"),
                            F.lit(None).cast("string").alias("override_field"),
                            F.lit(None).cast("string").alias("override_value")).limit(0)
    rows = bonds.select("ticker", F.inline(_lit_rows(pairs, ["override_order", "override_field", "override_value"])))
    return rows.withColumn("override_order", F.col("override_order").cast("int"))


def yield_analysis_inputs(spark: SparkSession, base: str, settle_dt="2025-06-30", yield_type="YTW", spread=None,
                          yield_=None, price=None, benchmark=None) -> DataFrame:
    """Yield-analysis override rows for every corporate bond of the master, only for inputs given."""
    prepare(spark)
    bonds = master_table(spark, base).filter(F.col("security_type") == "Corporate Bond").select("ticker")
    return yield_analysis_rows(bonds, settle_dt=settle_dt, yield_type=yield_type, spread=spread, yield_=yield_,
                               price=price, benchmark=benchmark)


# --------------------------------------------------------------------------- paged results

REQUESTED_FIELDS = r"^\s*get\s*\(([^)]*)\)"


def requested_fields(query_text: Column) -> Column:
    """Distinct fields named in ``get(a, b, ...)`` of a query text, lower-cased; empty when none."""
    inner = F.regexp_extract(query_text, REQUESTED_FIELDS, 1)
    parts = F.filter(F.transform(F.split(inner, ","), lambda x: F.lower(F.trim(x))), lambda x: x != "")
    return F.array_distinct(parts)


def reconcile_pages(raw: DataFrame) -> DataFrame:
    """Merge the pages of each request (responses with the same query text) and check their counts.

    Per request: the pages, rows reported (length of each page's id list,
    summed) and rows parsed (positions that carry a value in every returned
    field), requested and returned fields.  ``rows_match`` and
    ``fields_match`` flag disagreement; ``status`` is ok, empty or mismatch.
    """
    fields = result_fields(parse_payloads(raw))
    per_field = fields.select("result_id", F.lower(F.trim("field")).alias("field"),
                              F.coalesce(F.size("ids"), F.lit(0)).alias("n_ids"),
                              F.coalesce(F.size("vals"), F.lit(0)).alias("n_vals"))
    per_page = per_field.groupBy("result_id").agg(
        F.max("n_ids").alias("reported_rows"), F.min(F.least("n_ids", "n_vals")).alias("parsed_rows"))
    pages = raw.select("result_id", "requested_at", F.trim("query_text").alias("query_text"))
    agg = pages.join(per_page, "result_id", "left").groupBy("query_text").agg(
        F.count(F.lit(1)).alias("pages"), F.min("requested_at").alias("first_requested_at"),
        F.sum(F.coalesce("reported_rows", F.lit(0))).cast("long").alias("reported_rows"),
        F.sum(F.coalesce("parsed_rows", F.lit(0))).cast("long").alias("parsed_rows"))
    # Returned fields: distinct (query, field) pairs first, so a query repeated over many pages
    # gathers only its few distinct field names, never one entry per page.
    returned = (per_field.join(pages, "result_id").select("query_text", "field").distinct()
                .groupBy("query_text").agg(F.array_sort(F.collect_list("field")).alias("returned_fields")))
    agg = (agg.join(returned, "query_text", "left")
           .withColumn("returned_fields", F.coalesce("returned_fields", F.array().cast("array<string>"))))
    req = F.array_sort(requested_fields(F.col("query_text")))
    out = agg.withColumn("requested_fields", req)
    rows_ok = F.col("reported_rows") == F.col("parsed_rows")
    fields_ok = F.col("requested_fields") == F.col("returned_fields")
    status = (F.when(F.size("returned_fields") == 0, F.lit("empty"))
              .when(rows_ok & fields_ok, F.lit("ok")).otherwise(F.lit("mismatch")))
    return out.select("query_text", "pages", "first_requested_at", "requested_fields", "returned_fields",
                      F.size("requested_fields").alias("n_requested"), F.size("returned_fields").alias("n_returned"),
                      "reported_rows", "parsed_rows", rows_ok.alias("rows_match"), fields_ok.alias("fields_match"),
                      status.alias("status"))


def grid_reconcile(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return reconcile_pages(read_table(spark, base, "query_results"))


def check_pages(pages: DataFrame) -> DataFrame:
    """One row per screening request: its pages put together and held against what they report.

    A page delivered twice counts once.  ``full_rows`` are records with as many
    cells as the first page has titles.  ``status`` is error when a page failed,
    incomplete when a page is missing or more were to follow, mismatch when rows
    or fields differ from the reported counts, else ok.
    """
    once = pages.dropDuplicates(["request_id", "sequence_number"])
    titles = once.filter("sequence_number = 1").select("request_id", F.size("column_titles").alias("n_titles"))
    records = F.coalesce(F.filter("data_records", lambda r: r.isNotNull()), F.array().cast("array<array<string>>"))
    rows = (once.join(titles, "request_id", "left").withColumn("n_titles", F.greatest("n_titles", F.lit(0))).withColumn("records", records)
            .withColumn("full", F.size(F.filter("records", lambda r: F.size(r) == F.col("n_titles")))))
    checked = rows.groupBy("request_id").agg(
        F.min_by("search_name", "sequence_number").alias("search_name"), F.count(F.lit(1)).alias("pages"), F.max("n_titles").alias("n_titles"),
        F.sum("num_of_records").alias("reported_rows"), F.sum(F.size("records")).alias("parsed_rows"), F.sum("full").alias("full_rows"),
        F.count(F.when((F.col("num_of_fields") > 0) & (F.col("num_of_fields") != F.col("n_titles")), 1)).alias("odd_pages"),
        F.count("error").alias("errors"), F.max("sequence_number").alias("_last"), F.max_by("reach_max", "sequence_number").alias("_more"))
    missing = (F.col("pages") < F.col("_last")) | F.coalesce("_more", F.lit(False))
    differs = ~F.col("reported_rows").eqNullSafe(F.col("full_rows")) | (F.col("odd_pages") > 0)
    status = F.when(F.col("errors") > 0, "error").when(missing, "incomplete").when(differs, "mismatch").otherwise("ok")
    return checked.withColumn("status", status).drop("_last", "_more")


def screening_page_check(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return check_pages(read_table(spark, base, "grid_pages"))
