"""Parse Python-literal list-of-dicts cells (``[{'id': 18, 'name': 'Drama'}]``) with
built-in Spark expressions only.

The cells are close to JSON but not JSON: they use single quotes, ``None``/``True``/
``False`` and ``\\xNN`` escapes.  Two regex passes turn those into JSON outside of
quoted text; the cell is then parsed as an array of raw element texts, and each element
is parsed again as an object.  A cell that is null, truncated or not a list gives an
empty array; elements that are not objects, or lack the requested key, are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python keywords outside quoted text become JSON null; quoted text is skipped over.
_KEYWORDS = r"""\G((?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|[^'"NTF]++)*+)(?:None|True|False)"""
# \xNN escapes (not preceded by an odd number of backslashes) become \u00NN.
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*+)\\x([0-9a-fA-F]{2})"

_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
    "mode": "PERMISSIVE",
}


def to_json_text(cell: Column) -> Column:
    """Rewrite a Python-literal cell into JSON text."""
    fixed = F.regexp_replace(cell, _KEYWORDS, "$1null")
    return F.regexp_replace(fixed, _HEX_ESCAPE, "$1\\\\u00$2")


def is_list_literal(cell: Column) -> Column:
    """True when the cell reads as a list literal; False for a null cell."""
    text = to_json_text(cell)
    parsed = F.from_json(text, T.ArrayType(T.StringType()), _JSON_OPTIONS)
    return parsed.isNotNull() & F.trim(cell).startswith("[")


def parse_entries(cell: Column, fields: list[str]) -> Column:
    """Cell to ``array<struct<fields...>>`` of its dict entries, in list order."""
    text = to_json_text(cell)
    elements = F.from_json(text, T.ArrayType(T.StringType()), _JSON_OPTIONS)
    elements = F.when(F.trim(cell).startswith("["), elements)
    entry_type = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    objects = F.filter(elements, lambda e: F.ltrim(e).startswith("{"))
    parsed = F.transform(objects, lambda e: F.from_json(e, entry_type, _JSON_OPTIONS))
    return F.coalesce(parsed, F.array().cast(T.ArrayType(entry_type)))


def extract_names(cell: Column, key: str = "name") -> Column:
    """The ``key`` values of the cell's dict entries, in order, skipping entries without it."""
    names = F.transform(parse_entries(cell, [key]), lambda e: e[key])
    return F.filter(names, lambda n: n.isNotNull())


def extract_job(cell: Column, job: str = "Director") -> Column:
    """Name of the first entry whose ``job`` equals ``job`` exactly; '' if there is none or it
    has no name."""
    entries = F.filter(parse_entries(cell, ["name", "job"]), lambda e: e["job"] == F.lit(job))
    return F.coalesce(F.get(entries, 0)["name"], F.lit(""))
