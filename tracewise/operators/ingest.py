"""Trace ingest from the raw gateway feed.

Each feed row carries a JSON body. A body becomes a trace when it is a JSON
object with the required fields of the right types, its department names an
existing department exactly and its use case exists within that department.
Everything else is quarantined with the first reason that applies:
``malformed`` (not a JSON object), ``invalid`` (missing or mistyped field,
null where not allowed, unknown status, non-object meta, a number that its
column cannot hold, the token total included), ``unknown_department``, ``unknown_use_case``.

The body is parsed once into a VARIANT; every check reads typed paths of it,
so validation stays inside Spark's generated code.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewise.functions.json_text import with_json_object
from tracewise.sources.schemas import TRACE_STATUSES, TRACES
from tracewise.sources.tables import one_per_id

REQUIRED_TEXT = ("department", "use_case", "user_email", "model", "prompt", "response")
REQUIRED_INT = ("prompt_tokens", "completion_tokens", "latency_ms")
DEFAULT_PROVIDER = "openrouter"
DEFAULT_STATUS = "ok"
COST_LIMIT = Decimal("10000")
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
INTEGER_TEXT = r"^[+-]?0*[0-9]{1,10}$"  # an int has at most ten digits after leading zeros
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _kind(node: Column) -> Column:
    """JSON type of a variant node: BIGINT, DECIMAL(..), DOUBLE, STRING, VOID, OBJECT<..>, ...

    Null when the member is absent.
    """
    return F.schema_of_variant(node)


def _integer(node: Column) -> tuple[Column, Column]:
    """(is a valid int, value): a JSON integer or integer text within int range.

    Whole numbers written with a fraction part of zero count as integers;
    other fractions, booleans, null and other text do not.
    """
    kind = _kind(node)
    as_text = F.try_variant_get(node, "$", "string")
    numeric = kind.startswith("DECIMAL") | (kind == "DOUBLE") | (kind == "BIGINT")
    as_dec = F.try_variant_get(node, "$", "decimal(38,6)")
    whole_number = numeric & as_dec.isNotNull() & (as_dec == F.floor(as_dec))
    whole_text = (kind == "STRING") & as_text.rlike(INTEGER_TEXT)
    value = F.when(whole_number, as_dec).when(whole_text, as_text.try_cast("decimal(38,0)"))
    in_range = value.between(INT_MIN, INT_MAX)
    ok = (whole_number | whole_text) & F.coalesce(in_range, F.lit(False))
    return ok, F.when(ok, value.cast("int"))


def _money(node: Column) -> tuple[Column, Column]:
    """(is a valid cost, value rounded half up to 6 places): a number or numeric text.

    A cost that reaches 10000 once rounded is invalid.
    """
    kind = _kind(node)
    numeric = kind.startswith("DECIMAL") | (kind == "DOUBLE") | (kind == "BIGINT")
    as_text = F.try_variant_get(node, "$", "string")
    text_ok = (kind == "STRING") & as_text.rlike(NUMBER_TEXT)
    exact = F.when(numeric, F.try_variant_get(node, "$", "decimal(38,12)")) \
        .when(text_ok, F.trim(as_text).try_cast("decimal(38,12)"))
    # The stored value must fit decimal(10,6), so the limit applies after rounding.
    rounded = F.round(exact, 6)
    ok = rounded.isNotNull() & (F.abs(rounded) < F.lit(COST_LIMIT))
    return ok, F.when(ok, rounded.cast("decimal(10,6)"))


def parse_feed(feed: DataFrame) -> DataFrame:
    """One row per distinct ``seq`` with typed fields and a validation reason.

    ``reason`` is ``malformed`` or ``invalid`` for rejected bodies and null
    for bodies that pass validation (name resolution comes later).
    """
    rows = with_json_object(one_per_id(feed.select("seq", "received_at", "body"), "seq"), "__v", F.col("body"))
    v = F.col("__v")
    node = {name: F.variant_get(v, f"$.{name}", "variant")
            for name in (*REQUIRED_TEXT, *REQUIRED_INT, "cost_usd", "provider", "status",
                         "error_msg", "meta")}
    kinds = {name: _kind(n) for name, n in node.items()}
    checks = [F.coalesce(kinds[name] == "STRING", F.lit(False)) for name in REQUIRED_TEXT]
    ints = {name: _integer(node[name]) for name in REQUIRED_INT}
    checks += [ok for ok, _ in ints.values()]
    total = ints["prompt_tokens"][1].cast("bigint") + ints["completion_tokens"][1].cast("bigint")
    checks.append(total.between(INT_MIN, INT_MAX))
    cost_ok, cost = _money(node["cost_usd"])
    checks.append(cost_ok)
    provider_ok = kinds["provider"].isNull() | (kinds["provider"] == "STRING")
    status_text = F.try_variant_get(node["status"], "$", "string")
    status_ok = kinds["status"].isNull() | (
        (kinds["status"] == "STRING") & status_text.isin(*TRACE_STATUSES))
    error_ok = kinds["error_msg"].isNull() | kinds["error_msg"].isin("STRING", "VOID")
    meta_ok = kinds["meta"].isNull() | kinds["meta"].startswith("OBJECT")
    checks += [provider_ok, status_ok, error_ok, meta_ok]
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & F.coalesce(c, F.lit(False))

    def text(name):
        return F.try_variant_get(node[name], "$", "string")

    reason = F.when(v.isNull(), F.lit("malformed")) \
        .when(~valid, F.lit("invalid"))
    return rows.select(
        "seq", "received_at", "body", reason.alias("reason"),
        *[text(name).alias(name) for name in REQUIRED_TEXT],
        *[val.alias(name) for name, (_, val) in ints.items()],
        cost.alias("cost_usd"),
        F.coalesce(text("provider"), F.lit(DEFAULT_PROVIDER)).alias("provider"),
        F.coalesce(status_text, F.lit(DEFAULT_STATUS)).alias("status"),
        text("error_msg").alias("error_msg"),
        F.when(kinds["meta"].isNull(), F.lit("{}"))
        .otherwise(F.to_json(node["meta"])).alias("meta"),
    )


def resolve_names(parsed: DataFrame, departments: DataFrame, use_cases: DataFrame) -> DataFrame:
    """Department name to id, then use-case name to id within that department.

    Names match exactly (case and spaces count). The dimension sides are a
    few hundred rows and plan as broadcast hash joins. Unknown names set the
    ``reason`` of rows that passed validation.
    """
    depts = departments.select(F.col("name").alias("department"),
                               F.col("id").alias("department_id"))
    ucs = use_cases.select(F.col("department_id"), F.col("name").alias("use_case"),
                           F.col("id").alias("use_case_id"))
    joined = (parsed.join(depts, "department", "left")
              .join(ucs, ["department_id", "use_case"], "left"))
    reason = F.coalesce(
        F.col("reason"),
        F.when(F.col("department_id").isNull(), F.lit("unknown_department")),
        F.when(F.col("use_case_id").isNull(), F.lit("unknown_use_case")))
    return joined.withColumn("reason", reason)


def feed_records(feed: DataFrame, departments: DataFrame, use_cases: DataFrame) -> DataFrame:
    """Every distinct feed delivery, parsed, resolved and with its rejection reason."""
    return resolve_names(parse_feed(feed), departments, use_cases)


INGESTED_COLUMNS = ("seq", *[f.name for f in TRACES.fields])


def accepted_traces(records: DataFrame, id_base: int | Column) -> DataFrame:
    """Accepted records as trace rows (plus ``seq``).

    ``id = id_base + seq``: with ``id_base`` at or above every stored trace id
    when the job starts, ids never collide, and a delivery always maps to the
    same id, so reruns and restarts are idempotent.
    """
    base = id_base if isinstance(id_base, Column) else F.lit(id_base)
    return records.where(F.col("reason").isNull()).select(
        "seq", (base + F.col("seq")).cast("bigint").alias("id"),
        F.col("received_at").alias("ts"), "department_id", "use_case_id", "user_email",
        "model", "provider", "prompt", "response", "prompt_tokens", "completion_tokens",
        (F.col("prompt_tokens") + F.col("completion_tokens")).alias("total_tokens"),
        "cost_usd", "latency_ms", "status", "error_msg",
        F.lit(None).cast("decimal(4,3)").alias("hallucination_score"),
        F.lit(None).cast("decimal(4,3)").alias("toxicity_score"),
        F.lit(False).alias("refusal"), "meta")


def quarantined(records: DataFrame) -> DataFrame:
    """Rejected records with their body unchanged and the first reason that applies."""
    return records.where(F.col("reason").isNotNull()).select("seq", "received_at", "body",
                                                             "reason")

