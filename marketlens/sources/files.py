"""Readers of landed files and external sources, and flattening of nested vendor records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.joins import join_small
from marketlens.schemas import PRICE_BARS

BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "adj_close", "volume"]
BAR_TYPES = {f.name: f.dataType for f in PRICE_BARS.fields}


def read_price_bars(current: DataFrame, symbols: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Bars of the listed symbols with ``start <= date < end``; symbols without bars add nothing.

    The date range is a plain filter, pushed into the Parquet scan of the bar table.
    """
    in_range = current.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    return join_small(in_range, symbols.select("symbol").distinct(), "symbol", "left_semi").select(*BAR_COLUMNS)


# ---- JSON ------------------------------------------------------------------------------------------

PROFILE_RECORD = T.StructType(
    [
        T.StructField("longName", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("marketCap", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType = PROFILE_RECORD) -> DataFrame:
    """Newline-delimited JSON objects with a declared schema.

    A line that is anything but one whole object (malformed, blank, or with text after the object) fails the
    load.
    """
    text = F.col("value")
    wrong = F.raise_error(F.concat(F.lit("not a JSON object: "), F.substring(text, 1, 80)))
    checked = F.when(is_one_object(text), text).otherwise(wrong)
    return spark.read.text(path).select(F.from_json(checked, schema, {"mode": "FAILFAST"}).alias("_record")).select("_record.*")


def read_profile_json(spark: SparkSession, path: str) -> DataFrame:
    """Vendor profile records from JSON lines, with snake_case columns."""
    df = read_json_records(spark, path)
    return df.select(
        F.col("longName").alias("long_name"), "sector", "industry",
        F.col("marketCap").alias("market_cap"), "country",
    )


def read_paged_json(spark: SparkSession, path: str, predicate: Column | None = None) -> DataFrame:
    """Concatenate JSON pages and keep the records matching ``predicate``.

    Each line of the files is one page, an array of records. A page spread over lines fails the load.
    """
    df = spark.read.option("mode", "FAILFAST").json(path)
    return df.where(predicate) if predicate is not None else df


def read_paged_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Open watchlist entries from a paged JSON feed: ``symbol, added_on`` (repeats kept)."""
    pages = read_paged_json(spark, path, F.col("state") == "open")
    return pages.select(F.col("symbol").cast("string"), F.to_date(F.col("added_on").cast("string")).alias("added_on"))


def replace_load(df: DataFrame, target: str) -> DataFrame:
    """Replace the table at ``target`` with ``df`` and return a scan of the new table."""
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)


# ---- CSV and JDBC ----------------------------------------------------------------------------------

def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header row, column types inferred from the data."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("escape", '"')
        .option("nanValue", "NaN")
        .csv(path)
    )


def read_bars_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landed bars from CSV with inferred types, aligned to the bar types (e.g. int volume to bigint)."""
    df = read_csv(spark, path)
    return df.select(*[F.col(c).cast(BAR_TYPES[c]).alias(c) for c in BAR_COLUMNS])


def read_sql_query(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    fetch_size: int = 100,
    properties: dict | None = None,
) -> DataFrame:
    """A SQL query result over JDBC, fetched ``fetch_size`` rows at a time.

    With a numeric ``partition_column`` and bounds, ``num_partitions`` tasks read disjoint ranges
    in parallel; the bounds only split the range and never filter rows.
    """
    reader = (
        spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size).options(**(properties or {}))
    )
    if partition_column is None:
        return reader.option("query", query).load()
    return (
        reader.option("dbtable", f"({query}) q")
        .option("partitionColumn", partition_column)
        .option("lowerBound", lower_bound)
        .option("upperBound", upper_bound)
        .option("numPartitions", num_partitions)
        .load()
    )


def limit_rows(df: DataFrame, n: int = 1000) -> DataFrame:
    """At most ``n`` rows, in no particular order: a quick look at an extract."""
    return df.limit(n)


# ---- schema evolution ------------------------------------------------------------------------------

def read_evolving(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Files written over time with a growing schema; missing columns read as NULL.

    Parquet footers are merged, so a column that only newer files carry is admitted.
    """
    df = spark.read.option("mergeSchema", True).parquet(path)
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in columns])


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, admitting columns that only some batches have."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


# ---- nested vendor records -------------------------------------------------------------------------

def parse_object(text: Column) -> tuple[Column, Column]:
    """Parse JSON text to a VARIANT; returns the value and whether it is a JSON object."""
    v = F.try_parse_json(text)
    return v, F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_one_object(text: Column) -> Column:
    """Whether the text is one whole JSON object.

    The parser stops at the end of the first value. Text after it makes the value invalid as the only
    element of a list, or as the only field of an object.
    """
    in_list = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit("}")))
    return F.coalesce(F.schema_of_variant(in_list).startswith("ARRAY<OBJECT") & in_object.isNotNull(), F.lit(False))


def json_integer(v: Column, path: str) -> Column:
    """An integral JSON number at ``path`` as ``BIGINT``; NULL when absent, null, fractional or text."""
    x = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(x).isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(x, "$", "bigint"))


def json_string(v: Column, path: str) -> Column:
    """A JSON string at ``path``; NULL when absent or JSON null."""
    return F.try_variant_get(v, path, "string")


def flatten_struct(df: DataFrame, separator: str = "__") -> DataFrame:
    """Flatten nested struct columns to ``parent__child`` columns, schema-driven and recursive."""

    def walk(field: T.StructField, prefix: str, path: Column) -> list[Column]:
        if isinstance(field.dataType, T.StructType):
            out: list[Column] = []
            for child in field.dataType.fields:
                out += walk(child, f"{prefix}{separator}{child.name}", path.getField(child.name))
            return out
        return [path.alias(prefix)]

    cols: list[Column] = []
    for f in df.schema.fields:
        cols += walk(f, f.name, F.col(f"`{f.name}`"))
    return df.select(*cols)


def child_table(df: DataFrame, parent_keys: list[str], array_column: str) -> DataFrame:
    """Move an array column into a child table: parent keys, 0-based ``position`` and the element."""
    return df.select(*parent_keys, F.posexplode(array_column).alias("position", "element"))


PROFILE_FIELDS = [
    ("longName", "long_name", "string"), ("shortName", "short_name", "string"),
    ("sector", "sector", "string"), ("industry", "industry", "string"),
    ("marketCap", "market_cap", "integer"), ("country", "country", "string"),
    ("currency", "currency", "string"), ("fullTimeEmployees", "full_time_employees", "integer"),
    ("website", "website", "string"), ("longBusinessSummary", "long_business_summary", "string"),
]
ADDRESS_FIELDS = ["city", "zip", "country"]


def flatten_profile_payloads(payloads: DataFrame) -> DataFrame:
    """One wide row per payload that is a JSON object; the address object becomes ``address__*``."""
    v, ok = parse_object(F.col("payload"))
    parsed = payloads.select("symbol", "fetched_at", v.alias("_v"), ok.alias("_ok")).where("_ok")
    cols = []
    for key, name, kind in PROFILE_FIELDS:
        path = f"$.{key}"
        cols.append((json_integer(F.col("_v"), path) if kind == "integer" else json_string(F.col("_v"), path)).alias(name))
    address = F.struct(*[json_string(F.col("_v"), f"$.address.{k}").alias(k) for k in ADDRESS_FIELDS]).alias("address")
    return flatten_struct(parsed.select("symbol", "fetched_at", *cols, address))


def profile_officers(payloads: DataFrame) -> DataFrame:
    """Officer list elements of each payload as a child table keyed by symbol, fetch time, position."""
    v, ok = parse_object(F.col("payload"))
    parsed = payloads.select("symbol", "fetched_at", v.alias("_v"), ok.alias("_ok")).where("_ok")
    officers = parsed.select(
        "symbol", "fetched_at", F.try_variant_get("_v", "$.companyOfficers", "array<variant>").alias("_list")
    )
    items = child_table(officers, ["symbol", "fetched_at"], "_list")
    is_obj = F.coalesce(F.schema_of_variant("element").startswith("OBJECT"), F.lit(False))
    return items.where(is_obj).select(
        "symbol", "fetched_at", F.col("position").cast("bigint"),
        json_string(F.col("element"), "$.name").alias("name"),
        json_string(F.col("element"), "$.title").alias("title"),
        json_integer(F.col("element"), "$.age").alias("age"),
    )


# ---- vendor frames ---------------------------------------------------------------------------------

VENDOR_FIELDS = {"open": "open", "high": "high", "low": "low", "close": "close", "adj close": "adj_close", "volume": "volume"}


def normalize_vendor_frame(frame: DataFrame, separator: str = "|", symbols: str | None = None) -> DataFrame:
    """Reshape a wide vendor frame with two-level headers into landed bars.

    The first level names the fields: it is lower-cased, with ``adj close`` renamed ``adj_close``. The second
    level is the symbol. It follows the field in the column names (``Field|SYMBOL``), or, for frames of so many
    symbols that a column for each would be too many, the array column ``symbols`` lists it; every field is then
    an array with one value per symbol, in that order, and each row may have symbols of its own.

    The timestamp is cut to a date. Rows where a symbol has no values at all (the vendor's padding for days it did
    not trade) are dropped. The reshaping is one pass over the frame, without a shuffle.
    """
    names = [c for c in BAR_COLUMNS if c not in ("symbol", "date")]
    columns: dict[str, dict[str, str]] = {}  # by field, then by symbol
    time_col = next(c for c in frame.columns if c != symbols and separator not in c)
    for c in frame.columns:
        if c not in (time_col, symbols):
            field, _, symbol = c.partition(separator)
            columns.setdefault(VENDOR_FIELDS.get(field.strip().lower(), field.strip().lower()), {})[symbol] = c
    listed = sorted({symbol for by_symbol in columns.values() for symbol in by_symbol})

    def values(name: str) -> Column:
        kind, by_symbol = BAR_TYPES[name], columns.get(name, {})
        if symbols is None:
            return F.array(*[(F.col(f"`{by_symbol[s]}`") if s in by_symbol else F.lit(None)).cast(kind) for s in listed])
        none = F.array().cast(T.ArrayType(kind))  # filled up with NULL
        return F.coalesce(F.col(f"`{by_symbol['']}`").cast(T.ArrayType(kind)), none) if by_symbol else none

    second_level = F.col(f"`{symbols}`") if symbols else F.array(*map(F.lit, listed))
    bars = F.inline(F.arrays_zip(second_level, *map(values, names)))
    any_value = F.coalesce(*[F.col(n).cast("string") for n in names]).isNotNull()
    rows = frame.select(F.to_date(F.col(f"`{time_col}`")), bars).toDF("date", "symbol", *names)
    return rows.where(any_value).select(*BAR_COLUMNS)


# ---- live vendor feed ------------------------------------------------------------------------------

FETCH_RESULT = T.StructType(
    [T.StructField(f.name, f.dataType) for f in PRICE_BARS.fields if f.name not in ("row_id", "load_id")]
    + [T.StructField("error_message", T.StringType())]
)


class VendorError(Exception):
    """A failure that the vendor itself reports; its message is passed on as it is."""


def vendor_answer(fetcher, symbol: str, start: dt.date, end: dt.date):
    """What ``fetcher(symbol, start, end)`` returns, as a pandas frame of fetch results.

    No bars give no rows; an exception becomes one row with NULL values and its ``error_message``.
    """
    import pandas as pd

    names = FETCH_RESULT.fieldNames()
    try:
        got = fetcher(symbol, start, end)
        if got is None or not len(got):
            return pd.DataFrame(columns=names)
        return got.assign(symbol=symbol, error_message=None).reindex(columns=names).astype({"volume": "Int64"})
    except Exception as exc:  # a vendor failure is data, reported per symbol
        message = str(exc) if isinstance(exc, VendorError) else f"{type(exc).__name__}: {exc}"
        return pd.DataFrame([dict.fromkeys(names) | {"symbol": symbol, "error_message": message}])


def fetch_bars(symbols: DataFrame, fetcher, start: dt.date, end: dt.date) -> DataFrame:
    """Fetch daily bars for each symbol on the executors with a caller-supplied ``fetcher``.

    ``fetcher(symbol, start, end)`` returns a pandas frame with the bar columns (``symbol, date, open,
    high, low, close, adj_close, volume``) and may raise. A failing or empty symbol never stops the
    others (see :func:`vendor_answer`). Land the result once and derive both the bars and the load audit
    from it.
    """

    def run(batches):
        for batch in batches:
            for symbol in batch["symbol"]:
                yield vendor_answer(fetcher, symbol, start, end)

    return symbols.select("symbol").distinct().mapInPandas(run, schema=FETCH_RESULT)


def missing_keys(keys: DataFrame, records: DataFrame, key: str) -> DataFrame:
    """Requested keys with no record: the check behind a load that must cover every key."""
    return join_small(keys.select(key).distinct(), records.select(key).distinct(), key, "left_anti")
