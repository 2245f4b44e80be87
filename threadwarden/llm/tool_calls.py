"""Turning chat logs with tool use into ordered, validated, canonical training messages.

An assistant turn may hold calls and a tool turn results, each a JSON object between tags::

    <tool_call>{"id": "a", "name": "add", "arguments": {"x": 1}, "depends_on": ["b"]}</tool_call>
    <tool_result>{"id": "a", "content": 3}</tool_result>

Results are hash-joined to calls by conversation and id. The calls of a turn are sorted so that each
follows those it depends on, and their results follow the turn in that order, wherever they were
logged. Everything is built-in expressions. A conversation is never gathered in one task: it is put
together in sections of a few turns. Spoken texts and calls are shuffled once, to their section.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    arrays_overlap,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    lit,
    octet_length,
    parse_json,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

from threadwarden.execution import staged, with_column_once
from threadwarden.functions.arrays import bind
from threadwarden.llm.json_schema import json_type, find_violations

MAX_BROADCAST_TOOL_BYTES = 16 << 20

# A block without its closing tag runs to the end of the turn.
_TOOL_CALL_PATTERN = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"
_TOOL_RESULT_PATTERN = r"(?s)<tool_result>(.*?)(?:</tool_result>|\z)"
_MISSING_NUMBER_SENTINEL = (1 << 63) - 1
# A section has 64 turn numbers. Turns without one are dealt to 1,024 sections by their hash.
_NUMBER_BITS, _HASH_BITS = 6, 10
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def format_conversations(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message: ``conv_id``, ``position`` from 0, ``role``, ``message``, ``problems``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``tools`` has ``name`` and a JSON
    Schema as ``parameters``. A message is JSON with sorted keys and no spare white space. Nothing
    that was logged is dropped for being wrong; ``problems`` names it instead, as
    ``<call id>: <problem>``:

    - ``unreadable``: no JSON object with an id. The block is kept as text.
    - ``duplicate_id``, ``duplicate_result``: an earlier call or result has the id.
    - ``no_result``, ``no_call``: the partner is missing. Such a result stays where it was logged.
    - ``unknown_tool``, or a path in the arguments and the schema keyword that it breaks.
    - ``cycle``, ``unknown_dependency``: no order can satisfy the call, which is then put last or
      left in place. It may depend on calls of its own turn and of earlier ones.

    Copies of a row count once. Different rows with one turn number are ordered by a hash, null
    turns come last, and rows without ``conv_id`` form one conversation. A null text is empty and a
    null role is ``unknown``. The greatest schema stands for a repeated tool name, and one that is
    null or unreadable allows anything. Other columns are ignored.
    """
    turns = _with_turn_key(turns)
    keys = staged(
        turns.groupBy("conv_id", "turn", "role").agg(count("*").alias("n_copies"))
    )
    if not keys.filter("n_copies > 1").isEmpty():
        turns = staged(turns.distinct())
    calls = staged(_validate_calls(_parse_tool_calls(turns), tools))
    linked = staged(_match_results_to_calls(calls, staged(_parse_tool_results(turns))))

    own_slot = _position_key(col("turn"), lit(0))
    spoken = turns.filter("role != 'tool'").select("conv_id", own_slot, "role", "text")
    answers = linked.filter("kind = 'result'")
    slots = _union_by_name(
        keys.filter("role != 'tool'").select("conv_id", own_slot), answers
    )
    note = struct("at.step", "call", "problems").alias("note")
    is_answer = col("kind") == "result"
    slot = when(is_answer, col("at")).otherwise(_position_key(col("at.turn"), lit(0)))
    tool_use = _union_by_name(calls, linked).select(
        "conv_id",
        slot.alias("at"),
        when(is_answer, "tool").alias("role"),
        "message",
        note,
    )
    parts = _union_by_name(spoken, tool_use).withColumn("section", _section_id())
    return _build_messages(_union_by_name(parts, _compute_section_offsets(slots)))


def canonical_json(**members: Column) -> Column:
    """An object with sorted keys at every depth and no spare white space. Nulls are left out."""
    return to_json(struct(*(members[name].alias(name) for name in sorted(members))))


def _with_turn_key(turns: DataFrame) -> DataFrame:
    """``turn`` becomes a key within the conversation that also orders it."""
    role = coalesce(col("role").cast("string"), lit("unknown"))
    text = coalesce(col("text").cast("string"), lit(""))
    number = coalesce(col("turn").cast("long"), lit(_MISSING_NUMBER_SENTINEL))
    key = struct(number.alias("number"), xxhash64(role, text).alias("tie"))
    return turns.select(
        "conv_id", key.alias("turn"), role.alias("role"), text.alias("text")
    )


def _get_json_field(name: str, data_type: str, block: Column | None = None) -> Column:
    return try_variant_get(
        col("json") if block is None else block, f"$.{name}", data_type
    )


def _position_key(turn: Column, step: Column) -> Column:
    """Where something stands in its conversation. Step 0 is the turn's own message."""
    return struct(turn.alias("turn"), step.alias("step")).alias("at")


def _section_id() -> Column:
    """A number that cuts a conversation into short pieces, and never falls along ``at``."""
    number = col("at.turn.number")
    tie = col("at.turn.tie")
    by_hash = shiftright(tie, 64 - _HASH_BITS) + (1 << _HASH_BITS)
    return shiftright(number, _NUMBER_BITS) + when(
        number == _MISSING_NUMBER_SENTINEL, by_hash
    ).otherwise(0)


def _union_by_name(*tables: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def _call_join_key(call_id: Column) -> Column:
    return struct("conv_id", call_id.alias("id")).alias("link")


def _format_problems(call_id: Column, *lists: Column, **flags: Column) -> Column:
    names = array(*(when(flag, name) for name, flag in flags.items()))
    names = array_compact(concat(names, *(coalesce(texts, array()) for texts in lists)))
    return transform(names, lambda name: concat_ws(": ", call_id, name))


def _topological_sort(calls: Column) -> Column:
    """Kahn's algorithm on one turn's calls: each round places those that wait for no other."""

    def state(placed: Column, waiting: Column) -> Column:
        return struct(placed.alias("placed"), waiting.alias("waiting"))

    def place_ready(so_far: Column, _: Column) -> Column:
        def parted(ids: Column) -> Column:
            ready = F.filter(
                waiting, lambda call: ~arrays_overlap(call["depends_on"], ids)
            )
            blocked = F.filter(
                waiting, lambda call: arrays_overlap(call["depends_on"], ids)
            )
            return state(concat(so_far["placed"], ready), blocked)

        waiting = so_far["waiting"]
        waiting_ids = array_compact(waiting["id"])
        return when(F.size(waiting) == 0, so_far).otherwise(bind(waiting_ids, parted))

    def flagged(so_far: Column) -> Column:
        return concat(
            transform(
                so_far["placed"], lambda call: call.withField("cycle", lit(False))
            ),
            transform(
                so_far["waiting"], lambda call: call.withField("cycle", lit(True))
            ),
        )

    return aggregate(calls, state(F.slice(calls, 1, 0), calls), place_ready, flagged)


def _parse_tool_calls(turns: DataFrame) -> DataFrame:
    def parsed(block: Column) -> Column:
        def fields(json: Column) -> Column:
            needs = coalesce(
                _get_json_field("depends_on", "array<string>", json), array()
            )
            return struct(
                _get_json_field("id", "string", json).alias("id"),
                sort_array(array_distinct(array_compact(needs))).alias("depends_on"),
                json.alias("json"),
                block.alias("block"),
            )

        return bind(try_parse_json(block), fields)

    blocks = regexp_extract_all("text", lit(_TOOL_CALL_PATTERN), 1)
    # Some logs hold the arguments as a string of JSON.
    given = coalesce(_get_json_field("arguments", "variant"), parse_json(lit("{}")))
    unquoted = when(json_type(given) == "string", try_parse_json(given.cast("string")))
    arguments = when(col("id").isNull(), col("block").cast("variant"))
    return (
        with_column_once(
            turns.filter("role = 'assistant'"), "calls", transform(blocks, parsed)
        )
        .select("conv_id", "turn", posexplode(_topological_sort(col("calls"))))
        .select("conv_id", _position_key(col("turn"), col("pos") + 1), "col.*")
        .select(
            "conv_id",
            "at",
            "id",
            "depends_on",
            "cycle",
            _get_json_field("name", "string").alias("name"),
            coalesce(arguments, unquoted, given).alias("arguments"),
        )
    )


def _validate_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Serialise each call, and list the problems that it shows on its own."""
    schemas = tools.groupBy("name").agg(F.max("parameters").alias("parameters"))
    size = F.sum(octet_length(concat_ws("", "name", "parameters")))
    if schemas.agg(zeroifnull(size)).first()[0] <= MAX_BROADCAST_TOOL_BYTES:
        schemas = broadcast(schemas)
    schema = coalesce(try_parse_json("parameters"), parse_json(lit("true")))
    readable = col("id").isNotNull()
    problems = _format_problems(
        col("id"),
        when(readable, find_violations(col("arguments"), col("schema"))),
        unreadable=~readable,
        unknown_tool=readable & col("schema").isNull(),
        cycle=col("cycle"),
    )
    call = canonical_json(
        id=col("id"),
        name=col("name"),
        arguments=col("arguments"),
        depends_on=when(F.size("depends_on") > 0, col("depends_on")),
    )
    return calls.join(
        schemas.select("name", schema.alias("schema")), "name", "left"
    ).select(
        "conv_id",
        "at",
        "id",
        "depends_on",
        call.alias("call"),
        problems.alias("problems"),
    )


def _parse_tool_results(turns: DataFrame) -> DataFrame:
    """A tool turn's text outside any block is one more result, and so is a turn without blocks."""
    blocks = regexp_extract_all("text", lit(_TOOL_RESULT_PATTERN), 1)
    rest = _strip_blocks(_TOOL_RESULT_PATTERN)
    only_blocks = (rest == "") & (F.size(blocks) > 0)
    blocks = when(only_blocks, blocks).otherwise(array_append(blocks, rest))
    content = when(col("id").isNull(), col("col").cast("variant"))
    return (
        turns.filter("role = 'tool'")
        .select("conv_id", "turn", posexplode(blocks))
        .withColumn("json", try_parse_json("col"))
        .withColumn("id", _get_json_field("id", "string"))
        .select(
            "conv_id",
            _position_key(col("turn"), col("pos") + 1),
            "id",
            canonical_json(
                role=lit("tool"),
                tool_call_id=col("id"),
                content=coalesce(content, _get_json_field("content", "variant")),
            ).alias("message"),
        )
    )


def _strip_blocks(block_pattern: str) -> Column:
    return btrim(regexp_replace("text", block_pattern, ""), lit(" \t\r\n"))


def _match_results_to_calls(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Every result at the place where it belongs, and the calls whose links have ``problems``.

    The first call and the first result with an id are each other's partners. One more hash join
    tells that to all that mention the id: by ``kind``, a call, a call's need or a result.
    """

    def firsts(rows: DataFrame, name: str) -> DataFrame:
        return (
            rows.dropna(subset="id")
            .groupBy(_call_join_key(col("id")))
            .agg(F.min("at").alias(name))
        )

    def mentions(kind: str, rows: DataFrame, of: str, *others: str) -> DataFrame:
        return rows.select(
            _call_join_key(col(of)), "at", "id", lit(kind).alias("kind"), *others
        )

    answered = firsts(results, "result_at").hint("shuffle_hash")
    partners = firsts(calls, "call_at").join(answered, "link", "full")
    at, call_at, result_at, kind = map(col, ("at", "call_at", "result_at", "kind"))
    is_partner = (kind == "result") & (at == result_at)
    problems = _format_problems(
        col("id"),
        duplicate_id=(kind == "call") & (at != call_at),
        no_result=(kind == "call") & (at == call_at) & result_at.isNull(),
        unknown_dependency=(kind == "need")
        & (call_at.isNull() | (call_at["turn"] > at["turn"])),
        unreadable=(kind == "result") & col("id").isNull(),
        duplicate_result=(kind == "result") & (at != result_at),
        no_call=is_partner & call_at.isNull(),
    )
    return (
        _union_by_name(
            mentions("call", calls, "id"),
            mentions(
                "need", calls.withColumn("needed", explode("depends_on")), "needed"
            ),
            mentions("result", results, "id", "message"),
        )
        .join(partners.hint("shuffle_hash"), "link", "left")
        .withColumns(
            {"problems": problems, "at": coalesce(when(is_partner, call_at), at)}
        )
        .filter((kind == "result") | (F.size("problems") > 0))
        .select("link.conv_id", "at", "kind", "message", "problems")
    )


def _compute_section_offsets(slots: DataFrame) -> DataFrame:
    """For all but a conversation's first section, the number of messages before it."""
    earlier = (
        Window.partitionBy("conv_id").orderBy("section").rowsBetween(*_PRECEDING_ROWS)
    )
    return (
        slots.groupBy("conv_id", _section_id().alias("section"))
        .count()
        .select("conv_id", "section", F.sum("count").over(earlier).alias("n_before"))
        .filter("n_before > 0")
    )


def _build_messages(parts: DataFrame) -> DataFrame:
    """Merge the parts of each message, number it, and serialise it unless it is a result.

    A section's start has no ``at``, so it sorts first, where it counts for all earlier messages.
    """
    notes = sort_array(collect_list("note"))
    earlier = (
        Window.partitionBy("conv_id", "section")
        .orderBy("at")
        .rowsBetween(*_PRECEDING_ROWS)
    )
    has_calls = F.size("calls") > 0
    spoken = canonical_json(
        role=col("role"),
        content=when(has_calls, _strip_blocks(_TOOL_CALL_PATTERN)).otherwise(
            col("text")
        ),
        tool_calls=when(has_calls, transform("calls", lambda call: parse_json(call))),
    )
    return (
        parts.repartition("conv_id", "section")
        .groupBy("conv_id", "section", "at")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("role", "text", "message", "n_before")
            ),
            array_compact(notes["call"]).alias("calls"),
            array_distinct(flatten(notes["problems"])).alias("problems"),
        )
        .withColumn(
            "position", zeroifnull(F.sum(coalesce("n_before", lit(1))).over(earlier))
        )
        .filter(col("at").isNotNull())
        .withColumn("message", coalesce("message", spoken))
        .select("conv_id", "position", "role", "message", "problems")
    )
