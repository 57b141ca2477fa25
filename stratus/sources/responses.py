"""Decoding and classifying stored weather-API responses.

A response body is plain text; it may be a good JSON object, an error
object, an HTML page or truncated. Everything here is built-in
``from_json`` work that runs inside whole-stage code generation, so it
scales with the number of executors. Classification, in order:

* ``bad_json``: no body, not a JSON object (a NaN literal counts as a
  number), or ``current`` has dt, sunrise, sunset or temp that is neither
  a number nor null;
* ``no_current``: no ``current`` object;
* ``no_dt``: ``current.dt`` absent or null;
* ``ok``: otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from stratus import schemas as S

_JSON_OPTIONS = {"columnNameOfCorruptRecord": S.CORRUPT_FIELD, "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
# Members that must not be text; from_json would take "NaN" for a number and a quoted object for an object.
_QUOTED_MEMBER = r'"(current|dt|sunrise|sunset|temp)"\s*:\s*"'
_MEMBERS = [field for field in S.BODY_DECODE if field.name != S.CORRUPT_FIELD]
_LISTED = StructType(
    [
        StructField("list", ArrayType(StructType([*_MEMBERS, StructField("size", LongType())]))),
        StructField(S.CORRUPT_FIELD, StringType()),
    ]
)

# Typed columns produced for the members of ``current``, in output order.
CURRENT_COLUMNS = [n for n, _ in S.CURRENT_MEMBERS]
NESTED_COLUMNS = ["weather", "rain", "snow"]


def no_nan(c: Column) -> Column:
    """NaN as null; JSON bodies may carry NaN literals where the store keeps NULL."""
    return F.nanvl(c, F.lit(None).cast("double"))


def typed_text(text: Column, dtype) -> Column:
    """Convert a member captured as JSON text to ``dtype``; odd values become null."""
    as_double = no_nan(text.try_cast("double"))
    if isinstance(dtype, DoubleType):
        return as_double
    return F.coalesce(text.try_cast(dtype.simpleString()), as_double.try_cast(dtype.simpleString()))


def _precipitation(text: Column) -> Column:
    parsed = F.from_json(text, S.PRECIPITATION)
    return F.when(parsed.isNotNull(), F.struct(no_nan(parsed.getField("1h")).alias("1h")))


def _listed(body: Column) -> Column:
    """The top level of a body, parsed as a list of the body and an object with its size."""
    marked = F.regexp_replace(body, _QUOTED_MEMBER, '"$1":"text ')
    text = F.concat(F.lit('{"list":['), marked, F.lit(',{"size":'), F.octet_length(body), F.lit("}]}"))
    return F.from_json(text, _LISTED, _JSON_OPTIONS)


def _only_object(listed: Column, body: Column) -> Column:
    """The body from ``_listed``; null unless it is one JSON object with nothing after it.

    Text after the object is malformed inside the list or moves the second element.
    """
    items = listed.getField("list")
    whole = listed.getField(S.CORRUPT_FIELD).isNull() & (F.size(items) == 2) & (F.get(items, F.lit(1))["size"] == F.octet_length(body))
    return F.when(whole, F.get(items, F.lit(0)))


def decode(responses: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Add ``status`` and the typed members of ``current`` to a response table.

    The typed members are filled for every body whose ``current`` could be
    read. Unused members cost nothing: column pruning removes them. Filter
    on ``status`` only above an aggregation or a stored copy: Catalyst
    pushes a filter below this projection by inlining each parse into it.
    ``keep_raw`` keeps the raw ``hourly`` text as ``hourly_json``.
    """
    df = responses.withColumn("_listed", _listed(F.col("body"))).withColumn("_top", _only_object(F.col("_listed"), F.col("body")))
    current_text = F.col("_top.current")
    current_is_object = F.coalesce(F.ltrim(current_text).startswith("{"), F.lit(False))
    df = df.withColumn("_cur", F.when(current_is_object, F.from_json(current_text, S.CURRENT_DECODE, _JSON_OPTIONS)))
    status = (
        F.when(F.col("_top").isNull(), S.STATUS_BAD_JSON)
        .when(~current_is_object, S.STATUS_NO_CURRENT)
        .when(F.col(f"_cur.{S.CORRUPT_FIELD}").isNotNull(), S.STATUS_BAD_JSON)
        .when(F.col("_cur.dt").isNull(), S.STATUS_NO_DT)
        .otherwise(S.STATUS_OK)
    )
    members = []
    for name, dtype in S.CURRENT_MEMBERS:
        raw = F.col(f"_cur.{name}")
        if name in S.CRITICAL_MEMBERS:
            value = no_nan(raw) if isinstance(dtype, DoubleType) else no_nan(raw).try_cast("bigint")
        else:
            value = typed_text(raw, dtype)
        members.append(value.alias(name))
    nested = [
        F.from_json(F.col("_cur.weather"), S.WEATHER_LIST).alias("weather"),
        _precipitation(F.col("_cur.rain")).alias("rain"),
        _precipitation(F.col("_cur.snow")).alias("snow"),
    ]
    extra = [F.col("_top.hourly").alias("hourly_json")] if keep_raw else []
    return df.select(*responses.columns, status.alias("status"), *members, *nested, *extra)


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id; re-deliveries are exact copies of one fetch.

    Callers decode and project first and drop copies last, so the shuffle
    this needs carries the few columns they keep, not the raw bodies.
    """
    return responses.dropDuplicates(["response_id"])


def current_text(body: Column) -> Column:
    """The raw text of a body's ``current`` member; null when the body is not a JSON object."""
    return F.from_json(body, S.BODY_DECODE, _JSON_OPTIONS).getField("current")


def hourly_text(body: Column) -> Column:
    """The raw text of a body's top-level ``hourly`` member; null when the body is not one JSON object."""
    return _only_object(_listed(body), body).getField("hourly")


def hourly_count(hourly_json: Column) -> Column:
    """Number of elements of a JSON list given as text, null when it is not a list."""
    items = F.from_json(hourly_json, ArrayType(StringType()))
    return F.when(items.isNotNull(), F.size(items)).cast("int")


def scan(responses: DataFrame) -> DataFrame:
    """Classify every distinct response and expose the epochs of good ones.

    ``rejected_body`` keeps the raw text of every unusable body (null for
    good ones), so rejects can be quarantined from the same pass.
    """
    df = decode(responses, keep_raw=True)
    ok = F.col("status") == S.STATUS_OK

    def only_ok(c: str) -> Column:
        return F.when(ok, F.col(c)).alias(c)

    return distinct_responses(df.select(
        "response_id",
        "fetched_at",
        "status",
        only_ok("dt"),
        only_ok("sunrise"),
        only_ok("sunset"),
        only_ok("temp"),
        F.when(F.col("status") != S.STATUS_BAD_JSON, hourly_count(F.col("hourly_json"))).alias("hourly_count"),
        F.when(~ok, F.col("body")).alias("rejected_body"),
    ))


def ok_current(responses: DataFrame) -> DataFrame:
    """The members of ``current`` of every distinct good response, one row each."""
    df = distinct_responses(decode(responses).select("response_id", "status", *CURRENT_COLUMNS, *NESTED_COLUMNS))
    return df.where(F.col("status") == S.STATUS_OK).drop("status")
