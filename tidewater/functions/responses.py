"""Parsing of stored lookup responses (site-location service and reverse geocoder).

Responses are kept as raw text so that parsing rules can change without refetching.
Every rule here is a JSON expression evaluated by Spark, never a Python callback.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first two elements of a compact JSON array, when both are numbers.
TWO_NUMBERS = r"^\[(-?[0-9][0-9.eE+-]*),(-?[0-9][0-9.eE+-]*)[,\]]"

# Path the site service is asked on, followed by the site id.
SITE_REQUEST_PREFIX = "linked-data/wqp/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json(body: Column | str) -> Column:
    """True when the whole text is one JSON value (NULL text gives NULL).

    JSON functions stop reading after the first value; as the only element of an array,
    a value followed by other text is found out.
    """
    elements = F.json_array_length(F.concat(F.lit("["), _col(body), F.lit("]")))
    return F.when(_col(body).isNotNull(), F.coalesce(elements == 1, F.lit(False)))


def site_point(status: Column | str, body: Column | str) -> Column:
    """struct(lon, lat) of a usable site answer, else NULL.

    Usable: status 200 and a first feature whose coordinates begin with two numbers;
    longitude comes first, and what follows the latitude is ignored.
    """
    coords = F.get_json_object(_col(body), "$.features[0].geometry.coordinates")
    lon, lat = (F.regexp_extract(coords, TWO_NUMBERS, i).try_cast("double") for i in (1, 2))
    usable = (_col(status) == 200) & is_json(body) & lon.isNotNull() & lat.isNotNull()
    return F.when(usable, F.struct(lon.alias("lon"), lat.alias("lat")))


def site_outcome(status: Column | str, body: Column | str) -> Column:
    """'ok', 'http_error', 'no_body', 'bad_json' or 'no_features' for a site answer."""
    point = site_point(status, body)
    return (
        F.when(point.isNotNull(), F.lit("ok"))
        .when(_col(status) != 200, F.lit("http_error"))
        .when(_col(body).isNull(), F.lit("no_body"))
        .when(~is_json(body), F.lit("bad_json"))
        .otherwise(F.lit("no_features"))
    )


def geocode_state(status: Column | str, body: Column | str) -> Column:
    """``address.state`` of a status-200 geocoder answer, as written; NULL unless it is a string."""
    state = F.get_json_object(_col(body), "$.address.state")
    typed = F.from_json(_col(body), "address struct<state: variant>")["address"]["state"]
    return F.when((_col(status) == 200) & (F.schema_of_variant(typed) == "STRING"), state)


def geocode_outcome(status: Column | str, body: Column | str) -> Column:
    """'ok', 'http_error', 'error' (top-level error field) or 'no_state'."""
    has_error = F.array_contains(F.json_object_keys(_col(body)), "error")
    return (
        F.when(geocode_state(status, body).isNotNull(), F.lit("ok"))
        .when(_col(status) != 200, F.lit("http_error"))
        .when(F.coalesce(has_error, F.lit(False)), F.lit("error"))
        .otherwise(F.lit("no_state"))
    )


def site_request_key(site: Column | str) -> Column:
    """The request path of the site service for one site id."""
    return F.concat(F.lit(SITE_REQUEST_PREFIX), _col(site))
