"""Feed requests and responses checked against the feed's interface description.

The population feed documents its interface: an HTTPS endpoint, the query
parameters that select the population cube by year and nation, and a JSON
response whose ``data`` array holds typed records.  ``FEED_INTERFACE``
states it; ``validate_against_interface`` checks every archived request and
response before its payload may be landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.functions.json import payload_elements
from serieslake.plans.population import validate_population_payload

# The feed's published interface.
FEED_INTERFACE = {
    "scheme": "https",
    "path": "/api/v2/data.jsonrecords",
    # Query parameters: required ones with the values that select the cube.
    "required_params": {"cube": ["pop_total_1"], "drilldowns": ["Year", "Nation"], "measures": ["Population"]},
    "optional_params": ["locale"],
    "status": 200,
    # Record fields and their JSON types; the first four are required.
    "record_fields": {
        "Nation ID": "string",
        "Nation": "string",
        "Year": "integer",
        "Population": "number",
        "Slug Nation": "string",
    },
}


def _param(url: Column, name: str) -> Column:
    return F.url_decode(F.try_parse_url(url, F.lit("QUERY"), F.lit(name)))


def request_violations(endpoint: Column) -> Column:
    """Array of the ways a request URL departs from the interface (empty if none)."""
    spec = FEED_INTERFACE
    checks = [
        (F.coalesce(F.try_parse_url(endpoint, F.lit("PROTOCOL")) != spec["scheme"], F.lit(True)), "scheme"),
        (F.coalesce(F.try_parse_url(endpoint, F.lit("PATH")) != spec["path"], F.lit(True)), "path"),
    ]
    for name, values in spec["required_params"].items():
        given = F.split(F.coalesce(_param(endpoint, name), F.lit("")), ",")
        missing = F.size(F.array_except(F.array(*[F.lit(v) for v in values]), given)) > 0
        checks.append((missing, f"param:{name}"))
    known = list(spec["required_params"]) + spec["optional_params"]
    query = F.coalesce(F.try_parse_url(endpoint, F.lit("QUERY")), F.lit(""))
    names = F.transform(F.filter(F.split(query, "&"), lambda p: p != ""), lambda p: F.split(p, "=").getItem(0))
    unknown = F.size(F.array_except(names, F.array(*[F.lit(k) for k in known]))) > 0
    checks.append((unknown, "param:unknown"))
    return F.filter(F.array(*[F.when(c, F.lit(label)) for c, label in checks]), lambda x: x.isNotNull())


def response_violations(fetches: DataFrame) -> DataFrame:
    """``fetch_id`` with the first failed response check and undocumented fields."""
    checked = validate_population_payload(fetches).select("fetch_id", "reason")
    elems = payload_elements(F.col("body"))
    documented = F.array(*[F.lit(f) for f in FEED_INTERFACE["record_fields"]])
    keys = F.flatten(
        F.transform(elems, lambda e: F.coalesce(F.json_object_keys(e), F.array().cast("array<string>")))
    )
    extra = F.array_sort(F.array_distinct(F.array_except(keys, documented)))
    fields = fetches.select("fetch_id", F.coalesce(extra, F.array().cast("array<string>")).alias("extra_fields"))
    return checked.join(fields, on="fetch_id")


def validate_against_interface(fetches: DataFrame) -> DataFrame:
    """Per request: ``fetch_id, fetched_at, request_violations, response_violation,
    unexpected_fields, conforms, landable``.

    ``response_violation`` is the first failed response check (no_response,
    http_error, not_json, no_data, empty_data, missing_field, null_field,
    bad_type).  A response conforms when the request and the response pass and
    its records hold no undocumented field; it may be landed when the response
    itself is valid, even if the request used an undocumented parameter.
    """
    req = fetches.select("fetch_id", "fetched_at", request_violations(F.col("endpoint")).alias("request_violations"))
    resp = response_violations(fetches)
    out = req.join(resp, on="fetch_id")
    response_ok = F.col("reason").isNull()
    return out.select(
        "fetch_id",
        "fetched_at",
        "request_violations",
        F.col("reason").alias("response_violation"),
        F.col("extra_fields").alias("unexpected_fields"),
        (response_ok & (F.size("request_violations") == 0) & (F.size("extra_fields") == 0)).alias("conforms"),
        response_ok.alias("landable"),
    )
