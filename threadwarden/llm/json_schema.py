"""Checking JSON values against JSON Schemas that are themselves data, with built-in expressions.

The keywords understood, at any depth, are ``type``, ``enum``, ``minimum``, ``maximum``,
``minLength``, ``maxLength``, ``required``, ``properties``, ``additionalProperties`` and ``items``.
Others are ignored, as the standard asks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    format_string,
    left,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from threadwarden.functions.arrays import bind

_OBJECT_TYPE = "map<string, variant>"
_NODES_TYPE = "array<struct<path: string, value: variant, schema: variant>>"


def find_violations(value: Column, schema: Column) -> Column:
    """What is wrong with a variant under a variant schema, as sorted texts ``path: keyword``.

    The value is walked level by level. A schema has no more levels than opening braces, plus one.
    """

    def descend(state: Column, _: Column) -> Column:
        nodes = state["nodes"]
        found = concat(state["found"], flatten(transform(nodes, _node_violations)))
        return walk(flatten(transform(nodes, _child_nodes)), found)

    def walk(nodes: Column, found: Column) -> Column:
        found = found.cast("array<string>")
        return struct(nodes.cast(_NODES_TYPE).alias("nodes"), found.alias("found"))

    levels = sequence(lit(0), regexp_count(to_json(schema), lit(r"\{")))
    start = walk(array(_make_node(lit("$"), value, schema)), array())
    return aggregate(levels, start, descend, lambda state: sort_array(state["found"]))


def json_type(value: Column) -> Column:
    """A variant's JSON type. A number without a fraction is an ``integer``."""

    def named(text: Column) -> Column:
        first = left(text, lit(1))
        return (
            when(first == "{", "object")
            .when(first == "[", "array")
            .when(first == '"', "string")
            .when(first.isin("t", "f"), "boolean")
            .when(first == "n", "null")
            .when(text.try_cast("double") % 1 == 0, "integer")
            .when(text.isNotNull(), "number")
        )

    return bind(to_json(value), named)


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _get_keyword(node: Column, name: str, data_type: str) -> Column:
    return try_variant_get(node["schema"], f"$.{name}", data_type)


def _node_violations(node: Column) -> Column:
    value = node["value"]

    def checked(kind: Column) -> Column:
        allowed = coalesce(
            _get_keyword(node, "type", "array<string>"),
            array(_get_keyword(node, "type", "string")),
        )
        is_number = kind.isin("integer", "number")
        number = when(is_number, value.try_cast("double"))
        length = when(kind == "string", F.length(value.try_cast("string")))
        choices = transform(
            _get_keyword(node, "enum", "array<variant>"), lambda x: to_json(x)
        )
        broken = {
            "additionalProperties": to_json(node["schema"]) == "false",
            "type": ~exists(
                allowed, lambda t: (t == kind) | (is_number & (t == "number"))
            ),
            "enum": ~array_contains(choices, to_json(value)),
            "minimum": number < _get_keyword(node, "minimum", "double"),
            "maximum": number > _get_keyword(node, "maximum", "double"),
            "minLength": length < _get_keyword(node, "minLength", "long"),
            "maxLength": length > _get_keyword(node, "maxLength", "long"),
        }
        present = map_keys(value.try_cast(_OBJECT_TYPE))
        missing = array_except(_get_keyword(node, "required", "array<string>"), present)
        faults = concat(
            array(
                *(when(is_broken, f": {name}") for name, is_broken in broken.items())
            ),
            transform(
                coalesce(missing, array()),
                lambda name: format_string(".%s: required", name),
            ),
        )
        return transform(
            array_compact(faults), lambda fault: concat(node["path"], fault)
        )

    return bind(json_type(value), checked)


def _child_nodes(node: Column) -> Column:
    """The members or elements that the schema says something about."""
    properties = _get_keyword(node, "properties", _OBJECT_TYPE)
    otherwise = _get_keyword(node, "additionalProperties", "variant")
    members = transform(
        map_entries(node["value"].try_cast(_OBJECT_TYPE)),
        lambda member: _make_node(
            concat_ws(".", node["path"], member["key"]),
            member["value"],
            coalesce(properties[member["key"]], otherwise),
        ),
    )
    elements = transform(
        node["value"].try_cast("array<variant>"),
        lambda element, i: _make_node(
            format_string("%s[%d]", node["path"], i),
            element,
            _get_keyword(node, "items", "variant"),
        ),
    )
    children = coalesce(members, elements, array())
    return F.filter(children, lambda child: child["schema"].isNotNull())
