"""Column rules shared by the jobs.

Every helper returns a Spark ``Column`` built from built-in functions, so the rules
stay inside whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names that hold a JSON integer or a JSON number with a fraction.
_INTEGRAL_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FRACTIONAL_TYPES = ("DOUBLE", "FLOAT")

# Text that reads as a whole number, surrounding white space allowed.
INTEGRAL_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def sha256_hex(*parts: Column, sep: str = "") -> Column:
    """SHA-256 hex of the parts joined by ``sep``; a null part counts as empty text."""
    cols = [F.coalesce(p.cast("string"), F.lit("")) for p in parts]
    joined = F.concat_ws(sep, *cols) if len(cols) > 1 else cols[0]
    return F.sha2(joined, 256)


def not_blank(text: Column) -> Column:
    """True for text with something other than white space."""
    return text.isNotNull() & ~text.rlike(r"^(?U)\s*$")


def strip(text: Column) -> Column:
    """Trim white space of any kind (tabs and Unicode spaces too) from both ends."""
    return F.regexp_replace(text, r"^(?U)\s+|(?U)\s+$", "")


# ---------------------------------------------------------------- JSON (Variant)
#
# The readers below take the Variant either as a Column or as SQL text naming it
# (a column name, or a lambda variable inside ``transform``). Given text they build
# one SQL expression, which costs one call to the JVM however large the rule is.

_NUMBER_TYPES = "('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT')"


# Stands after the text while it is parsed; it is found again only if the text was one JSON value.
_END = "end of text"


def parse_json(line: Column) -> Column:
    """The text as a Variant; null unless all of it is one JSON value."""
    both = F.try_parse_json(F.concat(F.lit("["), line, F.lit(f',"{_END}"]')))
    ended = F.try_variant_get(both, "$[1]", "string").eqNullSafe(F.lit(_END)) & F.try_variant_get(both, "$[2]", "string").isNull()
    return F.get(F.array(F.try_variant_get(both, "$[0]", "variant")), (~ended).cast("int"))


def iso_time(text: Column) -> Column:
    """Text with a full date, with or without a time and zone, as a timestamp; else null."""
    return F.when(text.rlike(r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("timestamp"))


def decimal_text(text: Column) -> Column:
    """Text that is a decimal number and nothing else as a double; else null."""
    return F.when(text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), text.try_cast("double"))


def _q(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def vget_sql(v: str, path: str, typ: str) -> str:
    return f"try_variant_get({v}, {_q(path)}, {_q(typ)})"


def vtype_sql(v: str, path: str = "$") -> str:
    return f"schema_of_variant({vget_sql(v, path, 'variant')})"


def is_object_sql(v: str, path: str = "$") -> str:
    return f"coalesce(startswith({vtype_sql(v, path)}, 'OBJECT'), false)"


def json_string_sql(v: str, path: str) -> str:
    return f"(CASE WHEN {vtype_sql(v, path)} = 'STRING' THEN {vget_sql(v, path, 'string')} END)"


def nonempty_string_sql(v: str, path: str, trim: bool = False) -> str:
    s = json_string_sql(v, path)
    if trim:
        s = f"regexp_replace({s}, r'^(?U)\\s+|(?U)\\s+$', '')"
    return f"nullif({s}, '')"


def truthy_text_sql(v: str, path: str) -> str:
    t, s, d = vtype_sql(v, path), vget_sql(v, path, "string"), vget_sql(v, path, "double")
    falsy = (f"({t} IS NULL OR {t} = 'VOID' OR ({t} = 'STRING' AND {s} = '') OR ({t} = 'BOOLEAN' AND {s} = 'false')"
             f" OR (({t} IN {_NUMBER_TYPES} OR startswith({t}, 'DECIMAL')) AND {d} = 0)"
             f" OR (startswith({t}, 'OBJECT') AND coalesce(size({vget_sql(v, path, 'map<string,variant>')}), 0) = 0)"
             f" OR (startswith({t}, 'ARRAY') AND coalesce(size({vget_sql(v, path, 'array<variant>')}), 0) = 0))")
    return f"(CASE WHEN NOT {falsy} THEN {s} END)"


def is_number_sql(v: str, path: str) -> str:
    t = vtype_sql(v, path)
    return f"({t} IN {_NUMBER_TYPES} OR coalesce(startswith({t}, 'DECIMAL'), false))"


def number_as_long_sql(v: str, path: str) -> str:
    return f"(CASE WHEN {is_number_sql(v, path)} THEN {vget_sql(v, path, 'bigint')} END)"


def int_or_text_as_long_sql(v: str, path: str) -> str:
    return (f"(CASE WHEN {is_number_sql(v, path)} THEN {vget_sql(v, path, 'bigint')}"
            f" WHEN {vtype_sql(v, path)} = 'STRING' AND {vget_sql(v, path, 'string')} RLIKE r'{INTEGRAL_TEXT}'"
            f" THEN {vget_sql(v, path, 'bigint')} END)")


def counter_sql(v: str, path: str) -> str:
    true = f"CAST({vtype_sql(v, path)} = 'BOOLEAN' AND {vget_sql(v, path, 'string')} = 'true' AS BIGINT)"
    return f"greatest(CAST(0 AS BIGINT), coalesce({int_or_text_as_long_sql(v, path)}, {true}, CAST(0 AS BIGINT)))"


def vget(v, path: str, typ: str) -> Column:
    if isinstance(v, str):
        return F.expr(vget_sql(v, path, typ))
    return F.try_variant_get(v, path, typ)


def vtype(v, path: str = "$") -> Column:
    """Variant type name at ``path`` (``OBJECT<...>``, ``STRING``, ``BIGINT``...), null if missing."""
    if isinstance(v, str):
        return F.expr(vtype_sql(v, path))
    return F.schema_of_variant(vget(v, path, "variant"))


def is_object(v, path: str = "$") -> Column:
    if isinstance(v, str):
        return F.expr(is_object_sql(v, path))
    return F.coalesce(vtype(v, path).startswith("OBJECT"), F.lit(False))


def is_array(v, path: str = "$") -> Column:
    return F.coalesce(vtype(v, path).startswith("ARRAY"), F.lit(False))


def json_string(v, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null."""
    if isinstance(v, str):
        return F.expr(json_string_sql(v, path))
    return F.when(vtype(v, path) == "STRING", vget(v, path, "string"))


def nonempty_string(v, path: str, trim: bool = False) -> Column:
    """A JSON string value that is not empty (after trimming when asked), else null."""
    if isinstance(v, str):
        return F.expr(nonempty_string_sql(v, path, trim))
    s = json_string(v, path)
    if trim:
        s = strip(s)
    return F.when(s != "", s)


def truthy_text(v, path: str) -> Column:
    """A value Python would treat as true, rendered as text (strings as they are).

    Used where a field of any JSON type is turned into text when it is present and
    not empty, zero, false or null.
    """
    if isinstance(v, str):
        return F.expr(truthy_text_sql(v, path))
    t = vtype(v, path)
    s = vget(v, path, "string")
    falsy = (
        t.isNull() | (t == "VOID") | ((t == "STRING") & (s == ""))
        | ((t == "BOOLEAN") & (s == "false"))
        | (t.isin(*_INTEGRAL_TYPES, *_FRACTIONAL_TYPES) & (vget(v, path, "double") == 0))
        | (t.startswith("DECIMAL") & (vget(v, path, "double") == 0))
        | (t.startswith("OBJECT") & (F.coalesce(F.size(vget(v, path, "map<string,variant>")), F.lit(0)) == 0))
        | (t.startswith("ARRAY") & (F.coalesce(F.size(vget(v, path, "array<variant>")), F.lit(0)) == 0))
    )
    return F.when(~falsy, s)


def is_number(v, path: str) -> Column:
    if isinstance(v, str):
        return F.expr(is_number_sql(v, path))
    t = vtype(v, path)
    return t.isin(*_INTEGRAL_TYPES, *_FRACTIONAL_TYPES) | F.coalesce(t.startswith("DECIMAL"), F.lit(False))


def int_or_text_as_long(v, path: str) -> Column:
    """Integers and integral text as they are, other numbers truncated; anything else null."""
    if isinstance(v, str):
        return F.expr(int_or_text_as_long_sql(v, path))
    t = vtype(v, path)
    return F.when(is_number(v, path), vget(v, path, "long")).when(
        (t == "STRING") & vget(v, path, "string").rlike(INTEGRAL_TEXT),
        vget(v, path, "long"),
    )


def counter(v: str, path: str) -> Column:
    """A non-negative token counter: true is 1, unreadable values are 0 and negatives become 0."""
    return F.expr(counter_sql(v, path))


def leading_integer(text: Column) -> Column:
    """The digits that a text starts with; 0 when it starts with none."""
    digits = F.regexp_extract(text, r"^([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("long")).otherwise(F.lit(0).cast("long"))


# ---------------------------------------------------------------- paths

def path_segments(path: Column, separators: str = "/") -> Column:
    """Non-empty segments of a path split on any of the separator characters."""
    pattern = "[" + "".join("\\\\" if c == "\\" else c for c in separators) + "]"
    return F.filter(F.split(path, pattern), lambda s: s != "")


def last_segment(path: Column, separators: str = "/") -> Column:
    """The last non-empty segment of a path, null when it has none."""
    return F.try_element_at(path_segments(path, separators), F.lit(-1))


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def file_stem(path: Column) -> Column:
    """File name without its last extension (a leading dot is not an extension)."""
    name = file_name(path)
    return F.when(name.rlike(r"^.+\.[^.]*$"), F.regexp_replace(name, r"\.[^.]*$", "")).otherwise(name)


def parent_name(path: Column) -> Column:
    """Name of the folder that holds the file."""
    return F.try_element_at(F.split(path, "/"), F.lit(-2))


def home_of(path: Column, marker: str) -> Column:
    """The part of the path before ``/<marker>/`` (the user's home), null if absent."""
    return F.when(path.contains(f"/{marker}/"), F.substring_index(path, f"/{marker}/", 1))


# ---------------------------------------------------------------- quota rules

def severity(used: Column) -> Column:
    """Quota severity: 95 or more is critical, 70 or more a warning (null counts as 0)."""
    u = F.coalesce(used, F.lit(0.0))
    return F.when(u >= 95, "crit").when(u >= 70, "warn").otherwise("ok")


def clamp_percent(x: Column) -> Column:
    """Clamp to [0, 100]; null stays null."""
    return F.when(x.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(100.0), x)))
