"""Explicit schemas of the landing tables and readers for them.

Schemas are always given on read, never inferred: inference costs a pass over
the data and lets one bad file change a column's type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickweave.sources.paths import is_file

S, L, I, D, TS, DT, B = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                         T.TimestampType(), T.DateType(), T.BooleanType())


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "securities": _schema(
        ("security_id", L), ("ticker", S), ("name", S), ("asset_class", S), ("security_type", S),
        ("isin", S), ("parsekyable_des", S), ("exchange_code", S), ("country", S), ("currency", S),
        ("sector", S), ("parent_ticker", S), ("nav_ticker", S), ("inav_ticker", S),
        ("entitlement_id", L), ("listed_date", DT), ("updated_at", TS)),
    "ticks": _schema(
        ("tick_id", L), ("ticker", S), ("event_time", TS), ("receive_time", TS), ("type", S),
        ("sub_type", S), ("value", D), ("size", L), ("condition_codes", S), ("broker_code", S)),
    "field_history": _schema(
        ("ticker", S), ("date", DT), ("field", S), ("value", S), ("loaded_at", TS)),
    "option_contracts": _schema(
        ("option_id", L), ("option_ticker", S), ("underlying_ticker", S), ("put_call", S), ("strike", D), ("expiry_date", DT),
        ("exercise_type", S), ("periodicity", S), ("underlying_price", D), ("px_last", D), ("px_bid", D), ("px_ask", D),
        ("ivol_mid", D), ("delta_mid", D), ("gamma_mid", D), ("vega_mid", D), ("theta_mid", D), ("open_int", L), ("volume", L),
        ("exchange_code", S)),
    "vol_history": _schema(
        ("ticker", S), ("date", DT), ("field", S), ("value", S), ("loaded_at", TS)),
    "corp_actions": _schema(
        ("ticker", S), ("field", S), ("declared_date", DT), ("ex_date", DT), ("record_date", DT),
        ("payable_date", DT), ("amount", D), ("frequency", S), ("dividend_type", S)),
    "futures_chain": _schema(
        ("generic_ticker", S), ("chain_position", I), ("contract_ticker", S),
        ("last_tradeable_dt", DT), ("cycle", S), ("contract_size", D), ("snapshot_date", DT)),
    "statements": _schema(
        ("ticker", S), ("field", S), ("row_num", I), ("level", I), ("label", S),
        ("period_1_header", S), ("period_1_value", D), ("period_2_header", S), ("period_2_value", D),
        ("period_3_header", S), ("period_3_value", D), ("period_4_header", S), ("period_4_value", D)),
    "constituents": _schema(
        ("holder_ticker", S), ("as_of_date", DT), ("member_ticker_and_exchange_code", S),
        ("percent_weight", D), ("shares", L)),
    "query_results": _schema(
        ("result_id", L), ("requested_at", TS), ("query_text", S), ("payload", S)),
    "fx_rates": _schema(("ticker", S), ("date", DT), ("px_last", D)),
    "exchange_rules": _schema(
        ("exchange_code", S), ("mic", S), ("timezone", S), ("country", S), ("regular_open", S),
        ("regular_close", S), ("lunch_start", S), ("lunch_end", S), ("pre_minutes", I),
        ("post_minutes", I), ("futures_open", S), ("futures_close", S), ("continuous", B)),
    "cds_series": T.StructType(
        list(_schema(("ticker", S), ("index_family", S), ("series", I), ("version", I),
                     ("accrual_start_date", DT)).fields)
        + [T.StructField("tenors", T.ArrayType(S, True), True)]),
    "grid_pages": _schema(
        ("request_id", L), ("sequence_number", I), ("received_at", TS), ("search_name", S), ("num_of_records", I), ("num_of_fields", I),
        ("reach_max", B), ("column_titles", T.ArrayType(S)), ("data_records", T.ArrayType(T.ArrayType(S))), ("error", S)),
    "subscription_messages": _schema(
        ("message_id", L), ("received_at", TS), ("topic", S), ("message_type", S), ("reason", S),
        ("fields", T.ArrayType(_schema(("name", S), ("type", S), ("value", S))))),
    "reference_responses": _schema(
        ("response_id", L), ("received_at", TS), ("requested_fields", T.ArrayType(S)), ("payload", S)),
}


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    """Location of landing table ``name`` under folder ``base``."""
    return os.path.join(base, f"{name}.{fmt}")


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read landing table ``name`` from ``base`` with its explicit schema.

    ``fmt`` may be parquet, orc, json or csv; the same schema applies, so a
    landing zone can switch format without any change downstream.
    """
    return read_landing(spark, table_path(base, name, fmt), name, fmt)


def read_landing(spark: SparkSession, path: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read any file or folder of landing files of table ``name``."""
    reader = spark.read.schema(SCHEMAS[name]).options(**options)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.format(fmt).load(path)


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landing table ``name`` as a stream of newly arriving parquet files.

    ``base/name.parquet`` may be one file or a folder of files; new files that
    land there are picked up by later triggers.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).load(os.path.dirname(path))
    return reader.load(path)
