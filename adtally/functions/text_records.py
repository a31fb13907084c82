"""Parse a CSV or JSON line into fields, preserving the original text of each value.

Spark's own parsers require a fixed column order, and convert JSON numbers through doubles when
reading them as strings. Landed files vary in column order and write ids and amounts as numbers, so
lines are parsed with built-in string, array and variant functions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    map_entries,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_NEXT_FIELD = rf',({_QUOTED_FIELD}[^,]*+|(?!")[^,]*+)'

# Matches a JSON string (group 1, without its quotes) or a number in value position (group 2).
_STRING_OR_NUMBER = (
    r'(?s)"((?:[^"\\]++|\\.)*+)"?'
    r"|(?<=[:,\[\s])(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"
)
_JSON_OBJECT = "map<string,variant>"
_END_OF_LINE = "end of line"


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, returning null if a quoted field is unterminated."""
    delimited = concat(lit(","), line)
    fields = transform(regexp_extract_all(delimited, lit(_NEXT_FIELD)), _unquote_field)
    return when(~line.contains('"'), split(line, ",")).when(
        delimited.rlike(rf"^(?:{_NEXT_FIELD})++\z"), fields
    )


def _unquote_field(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def flatten_json(line: Column, struct_paths: Column | None = None) -> Column:
    """Flatten a nested JSON object into its leaf fields.

    Returns an array of ``key`` (the dotted path) and ``value`` (the text, null for JSON null), or
    null unless the line is exactly one object with no duplicate keys. If a ``struct_paths`` array
    is given, only those paths are expanded; other objects are treated as leaf values, like arrays.
    """
    # Quote numbers to preserve their digits. The sentinel detects trailing text after the object,
    # which the parser would otherwise ignore.
    quoted = regexp_replace(line, _STRING_OR_NUMBER, '"$1$2"')
    document = try_parse_json(concat(lit("["), quoted, lit(f',"{_END_OF_LINE}"]')))
    elements = try_variant_get(document, "$", "array<variant>")
    validated = F.filter(
        array(elements),
        lambda items: (size(items) == 2)
        & (get(items, 1).cast("string") == _END_OF_LINE),
    )
    top_level = _object_entries(get(get(validated, 0), 0))
    # Each opening brace after the first can add one level of nesting.
    levels = array_repeat(lit(0), regexp_count(line, lit(r"\{")) - 1)

    def flatten_level(acc: Column, _: Column) -> Column:
        return flatten(
            transform(acc, lambda member: _expand_member(member, struct_paths))
        )

    leaves = aggregate(levels, top_level, flatten_level)
    return leaves.cast("array<struct<key:string,value:string>>")


def _object_entries(value: Column) -> Column:
    entries = map_entries(try_variant_get(value, "$", _JSON_OBJECT))
    return entries.cast("array<struct<key:string,value:variant>>")


def _expand_member(member: Column, struct_paths: Column | None) -> Column:
    """Expand an object member into its children, keyed by dotted path. Keep other members as is."""
    children = transform(
        _object_entries(member["value"]),
        lambda child: child.withField(
            "key", concat_ws(".", member["key"], child["key"])
        ),
    )
    if struct_paths is not None:
        children = when(array_contains(struct_paths, member["key"]), children)
    return coalesce(children, array(member))
