"""Checks of JSON document text against a strict index mapping.

``from_json`` silently ignores keys that its schema does not name, so unknown
fields are found from the key lists themselves: the keys of the top-level
object, and the keys of every object inside the nested lists.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.schemas import ALLOWED_FIELDS, NESTED_ALLOWED_FIELDS


def is_json_object(body: Column) -> Column:
    """True when the text parses as exactly one JSON object (never null).

    ``json_object_keys`` finds the object but reads only the first value;
    parsing the text wrapped in ``[...]`` as an array rejects anything after it
    (a second value makes the array longer, other text makes it invalid).
    Single-quoted names are not JSON. There is no limit on the text's size.
    """
    keys = F.json_object_keys(body)
    wrapped = F.concat(F.lit("["), body, F.lit("]"))
    one_value = F.size(F.from_json(wrapped, "array<string>", {"allowSingleQuotes": "false"})) == 1
    return F.coalesce(keys.isNotNull() & one_value, F.lit(False))


def _allowed_top_level(index_name: Column) -> Column:
    expr = F.array().cast("array<string>")
    for name, fields in ALLOWED_FIELDS.items():
        expr = F.when(index_name == F.lit(name), F.array(*[F.lit(f) for f in fields])).otherwise(expr)
    return expr


def unknown_fields(body: Column, index_name: Column) -> Column:
    """Sorted distinct paths of fields the mapping of ``index_name`` does not declare.

    Top-level fields appear by name; fields inside objects of the movies
    index's nested lists appear as ``parent.child``. Null when the body is not
    a JSON object.
    """
    keys = F.json_object_keys(body)
    top = F.array_except(keys, _allowed_top_level(index_name))
    nested_schema = "struct<" + ",".join(f"{k}:string" for k in NESTED_ALLOWED_FIELDS) + ">"
    parsed = F.from_json(body, nested_schema)
    parts = [top]
    for parent, allowed in NESTED_ALLOWED_FIELDS.items():
        allowed_arr = F.array(*[F.lit(a) for a in allowed])
        # A mapping takes a single object like a list of one.
        elements = F.when(F.ltrim(parsed[parent]).startswith("["), F.from_json(parsed[parent], "array<string>")).otherwise(
            F.array(parsed[parent])
        )
        per_element = F.transform(
            F.coalesce(elements, F.array().cast("array<string>")),
            lambda x: F.transform(
                F.coalesce(F.array_except(F.json_object_keys(x), allowed_arr), F.array().cast("array<string>")),
                lambda k: F.concat(F.lit(parent + "."), k),
            ),
        )
        nested = F.flatten(per_element)
        parts.append(F.when(index_name == F.lit("movies"), nested).otherwise(F.array().cast("array<string>")))
    merged = F.array_sort(F.array_distinct(F.concat(*parts)))
    return F.when(is_json_object(body), merged)
