"""Convert chat logs with tool calls to canonical training JSON using built-in SQL functions.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may contain ``tool_calls``, an array
of (``id``, ``name``, ``arguments`` as JSON text), or respond to a call via ``tool_call_id``. An
argument references another call's result with ``{{id}}``. Tools have a ``name`` and a JSON Schema
in ``parameters``.

Logs store results in arrival order. This module sorts each message's calls topologically, so every
call follows its dependencies, and moves the results directly after the message in the same order.
All data is keyed by message or call, so even a long conversation is distributed across many tasks.
Linking uses only message metadata. The texts, which make up most of a log, are read a second time
and joined at the end, so the input must be deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.functions.documents import ROOT, at, parse_document
from longshot.functions.numbers import INFINITY
from longshot.llm.json_schema import json_type, schema_errors
from longshot.operators.keyed import join_lookup
from longshot.operators.ordered import ordered_groups, running_max, running_sum
from longshot.operators.reshape import with_computed
from longshot.session import materialize_iteration

_MESSAGE_TYPES = {
    "turn": "long",
    "role": "string",
    "text": "string",
    "tool_calls": "array<struct<id: string, name: string, arguments: string>>",
    "tool_call_id": "string",
}
_REFERENCE = r"\{\{([\w.:-]+)\}\}"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = "[0-9][0-9.eE+-]*"
_CALL_KEY = ["conv_id", "id"]
_MESSAGE_KEY = ["conv_id", "place"]
_ORDER = ["anchor", "step", "place"]


def _fault_names(**checks: Column) -> Column:
    """Return an array of the names whose error condition is true."""
    return F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )


def _json_members(*fields: Column | str) -> Column:
    """Serialise non-null fields as a JSON object without braces, or null if all are null."""
    object_json = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    members = F.transform(
        F.array(object_json), lambda text: text.substr(F.lit(2), F.length(text) - 2)
    )
    return F.get(F.array_remove(members, ""), 0)


def _json_object(*members: Column | str) -> Column:
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def _with_sort_key(messages: DataFrame) -> DataFrame:
    """Add ``place``, a message key that sorts by turn (nulls last), then by content hash."""
    columns = {name: F.col(name) for name in _MESSAGE_TYPES if name in messages.columns}
    if "tool_calls" in columns:
        columns["tool_calls"] = F.transform(
            F.array_compact("tool_calls"),
            lambda c: F.struct(c["id"], c["name"], c["arguments"]),
        )
    typed_columns = (
        columns.get(n, F.lit(None)).cast(dtype).alias(n)
        for n, dtype in _MESSAGE_TYPES.items()
    )
    content_hash = F.xxhash64(F.to_json(F.struct(*_MESSAGE_TYPES))).alias("content")
    sort_key = F.struct(F.isnull("turn").alias("lacks_turn"), "turn", content_hash)
    return messages.select("conv_id", *typed_columns).withColumn("place", sort_key)


def _contents(messages: DataFrame) -> DataFrame:
    """Return each row's message key and its text serialised as the JSON member ``content``."""
    content = _json_members(F.col("text").alias("content"))
    return _with_sort_key(messages).select(*_MESSAGE_KEY, content.alias("content"))


def _topological_levels(calls: Column) -> Column:
    """Compute the topological level of each call in a message using Kahn's algorithm.

    A call is ready once all its dependencies (``needs``) have a level. Calls in or downstream of a
    cycle keep a null level. Each pass visits every call and dependency once.
    """

    def make_state(levels: Column, is_stalled: Column) -> Column:
        return F.struct(levels.alias("levels"), is_stalled.alias("is_stuck"))

    def run_pass(acc: Column, step: Column) -> Column:
        levels = acc["levels"]

        def assign_level(call: Column, current_level: Column) -> Column:
            is_ready = F.forall(
                call["needs"], lambda dep: F.get(levels, dep).isNotNull()
            )
            return F.coalesce(current_level, F.when(is_ready, step))

        is_stalled = F.coalesce(F.array_max(levels), F.lit(-1)) < step - 1
        next_state = make_state(F.zip_with(calls, levels, assign_level), is_stalled)
        return F.when(acc["is_stuck"], acc).otherwise(next_state)

    initial_state = make_state(
        F.array_repeat(F.lit(None).cast("int"), F.size(calls)), F.lit(False)
    )
    return F.aggregate(
        calls["position"], initial_state, run_pass, lambda acc: acc["levels"]
    )


def _overflows(raw_json: Column, canonical_json: Column) -> Column:
    """Check ``raw_json`` for double overflow, which appears as a string in ``canonical_json``."""
    numbers = F.regexp_extract_all(
        F.regexp_replace(raw_json, _STRING, ""), F.lit(_NUMBER), 0
    )
    is_infinite = F.exists(
        numbers, lambda number: number.try_cast("double") == INFINITY
    )
    return canonical_json.contains('Infinity"') & is_infinite


def _link_calls_to_results(calls: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the first call (``issued``) and first result (``answered``) for each call id.

    Both sides are deduplicated on the join key first, so reused ids cannot cause join fan-out.
    """
    first_calls = calls.where(F.isnotnull("id")).groupBy(*_CALL_KEY)
    first_calls = first_calls.agg(F.min(F.struct("place", "position")).alias("issued"))
    results = messages.select("conv_id", F.col("tool_call_id").alias("id"), "place")
    first_results = (
        results.dropna(subset="id")
        .groupBy(*_CALL_KEY)
        .agg(F.min("place").alias("answered"))
    )
    return materialize_iteration(
        join_lookup(first_calls, first_results.hint("shuffle_hash"), _CALL_KEY)
    )


def _validate_calls(calls: DataFrame, links: DataFrame, tools: DataFrame) -> DataFrame:
    """Return each call with canonical arguments, validation errors and in-message dependencies."""
    referenced_ids = F.array_distinct(
        F.regexp_extract_all("arguments", F.lit(_REFERENCE))
    )
    references = calls.select(
        "conv_id", "place", "position", F.explode(referenced_ids).alias("id")
    )
    referenced_key = F.col("issued.place")
    sort_key = F.col("place")
    dependencies = join_lookup(references, links, _CALL_KEY).groupBy(
        "conv_id", "place", "position"
    )
    dependencies = dependencies.agg(
        F.collect_set(
            F.when(referenced_key == sort_key, F.col("issued.position"))
        ).alias("needs"),
        F.bool_or(referenced_key.isNull() | (referenced_key > sort_key)).alias(
            "dangles"
        ),
    )
    schemas = tools.where(F.isnotnull("name")).groupBy(
        F.col("name").cast("string").alias("name")
    )
    schemas = schemas.agg(
        F.coalesce(F.max("parameters"), F.lit("{}")).alias("parameters")
    )
    schemas = schemas.select(
        "name",
        F.lit(True).alias("is_known"),
        at(parse_document(F.col("parameters"), calls.sparkSession), ROOT).alias(
            "schema"
        ),
    )

    linked_calls = join_lookup(
        join_lookup(calls, links, _CALL_KEY),
        dependencies,
        ["conv_id", "place", "position"],
    )
    arguments = F.col("parsed")
    schema = F.col("schema")
    parsed_calls = with_computed(
        join_lookup(linked_calls, schemas, ["name"]),
        parsed=at(parse_document(F.col("arguments")), ROOT),
    )
    is_object = json_type(arguments).eqNullSafe("object")
    has_overflow = _overflows(F.col("arguments"), F.to_json(arguments))
    finite_arguments = F.when(~has_overflow, arguments)
    errors = _fault_names(
        missing_id=F.isnull("id"),
        duplicate_id=F.col("issued") != F.struct("place", "position"),
        missing_result=F.isnull("answered"),
        unknown_reference=F.col("dangles"),
        unknown_tool=F.isnull("is_known"),
        malformed_schema=F.col("is_known") & schema.isNull(),
        malformed_arguments=~is_object,
        number_out_of_range=has_overflow,
    )
    call = F.struct(
        "position",
        "id",
        "name",
        F.to_json(
            F.coalesce(finite_arguments, F.col("arguments").cast("variant"))
        ).alias("arguments"),
        F.coalesce("needs", F.array()).alias("needs"),
        F.concat(errors, schema_errors(arguments, F.when(is_object, schema))).alias(
            "faults"
        ),
    )
    return parsed_calls.select("conv_id", "place", call.alias("call"))


def _sort_calls(validated_calls: DataFrame) -> DataFrame:
    """Collect each message's ``calls`` in topological order, along with their ``call_faults``.

    The sort is stable within each level. Calls blocked by a cycle go last, in their original order.
    """

    def make_sort_key(level: Column, position: Column) -> Column:
        return F.struct(level.isNull(), level, position.alias("position"))

    calls, levels = F.col("calls"), F.col("levels")
    grouped_calls = validated_calls.groupBy("conv_id", "place")
    grouped_calls = grouped_calls.agg(
        F.sort_array(F.collect_list("call")).alias("calls")
    )
    cycle_errors = _fault_names(cyclic_references=F.exists(levels, F.isnull))
    sorted_positions = F.sort_array(F.transform(levels, make_sort_key))["position"]
    sorted_calls = F.transform(
        sorted_positions, lambda position: F.get(calls, position)
    )
    return materialize_iteration(
        with_computed(grouped_calls, levels=_topological_levels(calls)).select(
            "conv_id",
            "place",
            sorted_calls.alias("calls"),
            F.concat(F.flatten(calls["faults"]), cycle_errors).alias("call_faults"),
        )
    )


def _build_message_metadata(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return each distinct message's sort keys, errors and JSON ``members``, excluding its text."""
    messages = materialize_iteration(_with_sort_key(messages).drop("text").distinct())
    calls = messages.select("*", F.posexplode("tool_calls").alias("position", "call"))
    calls = calls.select("conv_id", "place", "position", "call.*")
    links = _link_calls_to_results(calls, messages)
    sorted_calls = _sort_calls(_validate_calls(calls, links, tools))

    steps = sorted_calls.select(
        "conv_id", "place", F.posexplode("calls").alias("step", "call")
    )
    steps = steps.select(
        "conv_id", F.struct("place", "call.position").alias("issued"), "step"
    )
    call_lookup = join_lookup(links, steps, ["conv_id", "issued"]).withColumnRenamed(
        "id", "tool_call_id"
    )
    is_result = F.isnotnull("tool_call_id")
    results = join_lookup(
        messages.where(is_result), call_lookup, ["conv_id", "tool_call_id"]
    )
    all_messages = messages.where(~is_result).unionByName(
        results, allowMissingColumns=True
    )

    def to_canonical_call(call: Column) -> Column:
        arguments = F.parse_json(call["arguments"]).alias("arguments")
        return F.struct(arguments, call["id"].alias("id"), call["name"].alias("name"))

    tool_calls = F.transform("calls", to_canonical_call).alias("tool_calls")
    result_errors = _fault_names(
        orphan_result=is_result & F.isnull("issued"),
        duplicate_result=F.col("answered") != F.col("place"),
    )
    return join_lookup(all_messages, sorted_calls, _MESSAGE_KEY).select(
        "conv_id",
        F.coalesce("issued.place", "place").alias("anchor"),
        F.coalesce("step", F.lit(-1)).alias("step"),
        "place",
        "turn",
        "role",
        F.coalesce(F.array_size("calls"), F.lit(0)).alias("n_calls"),
        F.concat(result_errors, F.coalesce("call_faults", F.array())).alias("faults"),
        _json_members("role", "tool_call_id", tool_calls).alias("members"),
    )


def _with_positions(metadata: DataFrame) -> DataFrame:
    """Add each message's zero-based ``position`` and its parent's position, ``opened``.

    A result's parent is the message that made the call. Any other message is its own parent.
    """
    parent_position = F.when(F.col("step") < 0, F.col("position"))
    numbered = ordered_groups(metadata, ["conv_id"], _ORDER).scan(
        position=running_sum(F.lit(1))
    )
    df = numbered.scan(opened=running_max(parent_position)).rows
    return df.withColumns({name: F.col(name) - 1 for name in ("position", "opened")})


def _assign_overflow_parts(metadata: DataFrame, messages_per_record: int) -> DataFrame:
    """Assign a ``part`` to each message that does not fit in its conversation's first record."""
    oversized = (
        metadata.groupBy("conv_id").count().where(F.col("count") > messages_per_record)
    )
    messages = metadata.select("conv_id", *_ORDER, "faults")
    numbered = _with_positions(join_lookup(messages, oversized, ["conv_id"], "semi"))
    # A call can have any number of duplicate results, so they must not extend its part.
    is_duplicate = F.array_contains("faults", "duplicate_result")
    effective_position = F.when(is_duplicate, F.col("position")).otherwise(
        F.col("opened")
    )
    part = F.floor(effective_position / messages_per_record).alias("part")
    return materialize_iteration(
        numbered.select(*_MESSAGE_KEY, part).where(F.col("part") > 0)
    )


def link_messages(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Link tool calls to their results, validate them and serialise each message as JSON.

    Returns ``conv_id``, zero-based ``position``, ``turn``, ``role``, ``n_calls``, ``faults`` and
    ``json``. The JSON is compact, has sorted keys and omits null fields. Arguments are nested as
    values if their entire text is one JSON value whose numbers fit in a double, and as a string
    otherwise. Invalid rows are kept, with their validation errors listed in ``faults``:

    - Calls: ``missing_id``, ``duplicate_id`` (any use of an id after the first),
      ``missing_result``, ``unknown_reference`` (to a nonexistent call or one in a later message),
      ``cyclic_references`` (these calls sort last), ``unknown_tool``, ``malformed_schema``,
      ``malformed_arguments``, ``number_out_of_range``, and any violations from ``schema_errors``.
    - Results: ``orphan_result`` (left at its original turn) and ``duplicate_result``.

    Rows are deduplicated. Null turns sort last, and ties on turn are broken by content hash. A null
    ``conv_id`` is treated as a regular conversation, and texts are never truncated. If a tool has
    multiple schemas, the lexicographically greatest is used; a null schema accepts anything. The
    two tool columns are optional, other columns are ignored, and empty input returns no rows.
    """
    metadata = _with_positions(
        materialize_iteration(_build_message_metadata(messages, tools))
    )
    return join_lookup(metadata, _contents(messages).distinct(), _MESSAGE_KEY).select(
        "conv_id",
        "position",
        "turn",
        "role",
        "n_calls",
        F.sort_array(F.array_distinct("faults")).alias("faults"),
        _json_object("content", "members").alias("json"),
    )


def format_conversations(
    messages: DataFrame, tools: DataFrame, messages_per_record: int = 1000
) -> DataFrame:
    """Serialise each conversation as one or more ``{"messages":[...]}`` records.

    Returns ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``faults``, ``valid`` and ``json``.
    Message formatting and edge cases match ``link_messages``. Conversations longer than
    ``messages_per_record`` are split into parts to bound row size. A part is extended to include
    the results of its last calls, so part numbers may have gaps. Validation runs on the whole
    conversation.

    Each text is shuffled once, into its record. A second shuffle is needed only if the overflow
    parts contain too many messages for Spark to broadcast their keys.
    """
    metadata = materialize_iteration(_build_message_metadata(messages, tools))
    metadata_struct = F.struct("place", "anchor", "step", "members").alias("outline")
    texts = _contents(messages).select(
        *_MESSAGE_KEY, F.struct("place", "content").alias("text")
    )
    combined = metadata.select(
        *_MESSAGE_KEY, metadata_struct, "n_calls", "faults"
    ).unionByName(texts, allowMissingColumns=True)
    combined = join_lookup(
        combined, _assign_overflow_parts(metadata, messages_per_record), _MESSAGE_KEY
    )

    def build_message(meta: Column, text: Column) -> Column:
        json = _json_object(text["content"], meta["members"]).alias("json")
        return F.struct(*(meta[name].alias(name) for name in _ORDER), json)

    # Sorting both arrays by place puts each message's metadata and text at the same index.
    aligned_arrays = F.sort_array(F.collect_list("outline")), F.sort_array(
        F.collect_set("text")
    )
    sorted_json = F.sort_array(F.zip_with(*aligned_arrays, build_message))["json"]
    errors = F.sort_array(F.array_distinct(F.flatten(F.collect_set("faults"))))
    return combined.groupBy("conv_id", F.coalesce("part", F.lit(0)).alias("part")).agg(
        F.count("outline").alias("n_messages"),
        F.sum("n_calls").alias("n_calls"),
        errors.alias("faults"),
        (F.size(errors) == 0).alias("valid"),
        F.concat(
            F.lit('{"messages":['), F.array_join(sorted_json, ","), F.lit("]}")
        ).alias("json"),
    )
