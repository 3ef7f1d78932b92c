"""JSON access on message bodies, kept inside Spark's native expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_text(body: Column | str, path: str) -> Column:
    """Text at a JSON path such as ``$.a.b``.

    Strings come back without quotes and with escapes resolved, objects and
    arrays as compact JSON.  Null when the body is null, empty or malformed, or
    the path is missing or JSON null.  With a repeated key the first one counts, also
    where it is null and the path names a field of the body itself.
    """
    found = F.get_json_object(_object(body), path)
    if not re.fullmatch(r"\$\.\w+", path):
        return found
    # The reader skips a first null.  A map keeps all fields and finds the first.
    fields = F.from_json(_object(body), "map<string,string>", {"allowUnquotedControlChars": "true"})
    return F.when(fields[path[2:]].isNotNull(), found)


def _object(body: Column | str) -> Column:
    """The body where it is one complete JSON object, else null."""
    return F.when(is_json_object(body), F.col(body) if isinstance(body, str) else body)


def json_fields(body: Column | str, keys: list[str], names: list[str]) -> Column:
    """Several top-level fields as text from a single parse of each body.

    Used inside ``select``; yields one column per key, named by ``names``.
    Keys match exactly; a body that is not a complete JSON object gives nulls.
    """
    return F.json_tuple(_object(body), *keys).alias(*names)


def is_json_object(body: Column | str) -> Column:
    """True when the body is one complete, valid JSON object.

    ``json_object_keys`` is null for broken text, arrays and scalars.  Readers
    stop behind the first value, so the body is also read as the only item of an
    array and as a field of an object: text behind it breaks one of the two.
    Single quotes around names or values, which readers accept, are not JSON.
    """
    body = F.col(body) if isinstance(body, str) else body
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    closed = F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit("}"))).isNotNull()
    quoted = ~F.contains(body, F.lit("'")) | F.from_json(
        body, "map<string,string>", {"allowSingleQuotes": "false"}).isNotNull()
    return F.coalesce(F.json_object_keys(body).isNotNull() & alone & closed & quoted, F.lit(False))


def json_has_value(body: Column | str, key: str) -> Column:
    """True when the top-level key is present and not JSON null."""
    return F.get_json_object(body, f"$.{key}").isNotNull()


def pack_json(*columns: str) -> Column:
    """One JSON object holding the given columns, nulls written as JSON null."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
