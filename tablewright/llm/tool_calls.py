"""Format tool-use conversations: link calls to results, then order, validate and serialise them.

An assistant message embeds its calls as ``<tool_call>JSON</tool_call>``, with an ``id``, a
``name``, ``arguments`` (an object or a JSON-encoded object) and optionally ``depends_on``, the ids
of calls that must come first. A message with the role ``tool`` is a JSON object with
``tool_call_id`` and ``content``.

Only built-in functions are used. The join key is conversation *and* call id, and the output has
one row per message, so even a conversation that makes up a third of the table never lands in a
single task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    expr,
    flatten,
    from_json,
    isnotnull,
    isnull,
    lit,
    parse_json,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tablewright.functions.columns import let
from tablewright.llm.json_schema import violations
from tablewright.operators.joins import join_lookup
from tablewright.operators.reshape import with_pushdown_barrier
from tablewright.sources.scratch import stage

_TOOL_CALL_PATTERN = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"
_TOOL_CALL_SCHEMA = "id string, name string, depends_on array<string>"

# A content hash distinguishes rows with the same conversation and turn.
_MESSAGE_KEY = ("conv_id", "turn", "digest")


def format_chats(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Convert each row (``conv_id``, integer ``turn``, ``role``, ``text``) to canonical JSON.

    ``tools`` maps each tool's name to the JSON Schema of its arguments. Returns ``conv_id``,
    ``turn``, ``role``, ``n_calls``, the ``message`` as compact JSON with sorted keys, and its
    ``problems``. Calls within a message are listed after their dependencies, and otherwise in
    their original order. Sorting by ``conv_id``, ``after_turn`` and ``position`` gives the
    transcript, in which results follow their calls in that same order.

    No row is dropped. Calls in or downstream of a cycle come last; malformed calls and results are
    kept as text; an orphan result stays at its own turn, and a result whose id matches several
    calls is linked to the first. Each of these is reported in ``problems``, as is a null turn or
    role. Null text is treated as empty, null ``conv_id`` values form one conversation, and
    duplicate rows are preserved. Text is never truncated, other columns are ignored, and empty
    input gives empty output.
    """
    normalized_df = messages.select(
        "conv_id",
        col("turn").cast("long"),
        col("role").cast("string"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    role, text = col("role"), col("text")
    has_calls = role.eqNullSafe("assistant") & text.contains("<tool_call>")
    is_result = role.eqNullSafe("tool")
    keyed_df = normalized_df.withColumn("digest", xxhash64(role, text))
    calls_df = _with_calls(keyed_df.filter(has_calls))
    results_df = _with_result(keyed_df.filter(is_result))

    links_df = stage(
        _resolve_call_references(stage(_extract_call_references(calls_df, results_df)))
    )
    plain_df = _select_output(
        normalized_df.filter(~has_calls & ~is_result),
        struct(text.alias("content"), role),
    )
    formatted_df = _format_calls(calls_df, tools).unionByName(
        _format_results(results_df)
    )
    linked_df = join_lookup(
        formatted_df, links_df, _MESSAGE_KEY, null_safe=True, balanced=True
    ).withColumns(
        {
            "after_turn": coalesce("place.turn", "turn"),
            "position": coalesce(col("place.position") + 1, lit(0)),
            "problems": concat("problems", coalesce("link_problems", array())),
        }
    )
    return plain_df.unionByName(linked_df.select(plain_df.columns)).withColumn(
        "problems", sort_array(array_distinct("problems"))
    )


def _with_calls(df: DataFrame) -> DataFrame:
    """Add ``calls`` in topological order and an ``unordered`` flag for dependency cycles."""
    df = with_pushdown_barrier(df, {"calls": _parse_calls(col("text"))})
    calls = col("calls")
    df = with_pushdown_barrier(df, {"sorted": _topological_sort(calls)})
    order = concat("sorted.placed", "sorted.waiting.at")
    output_columns = {
        "calls": transform(order, lambda index: calls[index]),
        "unordered": size("sorted.waiting") > 0,
    }
    return with_pushdown_barrier(df, output_columns)


def _parse_calls(text: Column) -> Column:
    """Parse the tool calls in their original order.

    JSON parsing is a separate step because subexpression elimination doesn't apply inside lambdas.
    """

    def parse_body(body: Column) -> Column:
        json = try_parse_json(body)
        fields = from_json(body, _TOOL_CALL_SCHEMA)
        return struct(body.alias("text"), json.alias("json"), fields.alias("fields"))

    def decode_arguments(raw_arguments: Column) -> Column:
        decoded = when(
            to_json(raw_arguments).startswith('"'),
            try_parse_json(raw_arguments.cast("string")),
        )
        return coalesce(decoded, raw_arguments, parse_json(lit("{}")))

    def build_call(body: Column) -> Column:
        call = body.fields
        raw_arguments = try_variant_get(body.json, "$.arguments", "variant")
        return struct(
            call["id"].alias("id"),
            call["name"].alias("name"),
            array_compact(coalesce(call["depends_on"], array())).alias("needs"),
            let(raw_arguments, decode_arguments).alias("arguments"),
            when(isnull(body.json) | isnull(call["name"]), body.text).alias("raw"),
        )

    return transform(
        transform(regexp_extract_all(text, lit(_TOOL_CALL_PATTERN)), parse_body),
        build_call,
    )


def _topological_sort(calls: Column) -> Column:
    """Sort calls with Kahn's algorithm, one level per step.

    Returns a struct of the sorted indices (``placed``) and the calls still blocked (``waiting``).
    Each pending call tracks its unresolved dependencies, so a step is one pass over those calls.
    A dependency on a duplicate id is resolved once all calls with that id have been sorted.
    """

    def build_state(sorted_indices: Column, pending: Column) -> Column:
        return struct(sorted_indices.alias("placed"), pending.alias("waiting"))

    def build_node(index: Column, call: Column, dependencies: Column) -> Column:
        return struct(
            index.alias("at"), call.id.alias("id"), dependencies.alias("needs")
        )

    def is_ready(call: Column) -> Column:
        return size(call.needs) == 0

    def build_initial_nodes(call_ids: Column) -> Column:
        return transform(
            calls,
            lambda c, index: build_node(index, c, array_intersect(call_ids, c.needs)),
        )

    def remove_dependencies(pending: Column, resolved_ids: Column) -> Column:
        return transform(
            pending, lambda c: build_node(c.at, c, array_except(c.needs, resolved_ids))
        )

    def process_level(state: Column, _: Column) -> Column:
        ready = F.filter(state.waiting, is_ready)
        blocked = F.filter(state.waiting, lambda call: ~is_ready(call))
        pending = let(
            array_except(ready.id, blocked.id),
            lambda ids: remove_dependencies(blocked, ids),
        )
        next_state = build_state(concat(state.placed, ready.at), pending)
        return when(exists(state.waiting, is_ready), next_state).otherwise(state)

    return aggregate(
        calls,
        build_state(array().cast("array<int>"), let(calls.id, build_initial_nodes)),
        process_level,
    )


def _with_result(df: DataFrame) -> DataFrame:
    body = try_parse_json("text")
    fields = {
        "call_id": try_variant_get(body, "$.tool_call_id", "string"),
        "content": try_variant_get(body, "$.content", "variant"),
    }
    return with_pushdown_barrier(df, fields)


def _extract_call_references(calls_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return one row per reference to a call ``id``, of kind ``call``, ``need`` or ``result``."""
    exploded_df = calls_df.select(
        *_MESSAGE_KEY, posexplode("calls").alias("position", "call")
    )
    call_expr = "('call' AS kind, call.id AS id)"
    dependency_expr = "('need' AS kind, need AS id)"
    refs_expr = f"inline(concat(array({call_expr}), transform(call.needs, need -> {dependency_expr})))"
    result_refs_df = results_df.selectExpr(
        *_MESSAGE_KEY, "0 AS position", "'result' AS kind", "call_id AS id"
    )
    return (
        exploded_df.selectExpr(*_MESSAGE_KEY, "position", refs_expr)
        .union(result_refs_df)
        .filter("id IS NOT NULL")
    )


def _resolve_call_references(refs_df: DataFrame) -> DataFrame:
    """Return each referencing message's ``link_problems`` and, for a result, its call's ``place``."""
    id_stats_df = refs_df.groupBy("conv_id", "id").agg(
        expr("count_if(kind = 'call') AS calls"),
        expr("count_if(kind = 'result') AS results"),
        expr("min(IF(kind = 'call', (turn, position), NULL)) AS call"),
    )
    problem_expr = """
        CASE kind
        WHEN 'call' THEN
            CASE WHEN calls > 1 THEN 'duplicate_id' WHEN results = 0 THEN 'missing_result' END
        WHEN 'need' THEN
            CASE WHEN calls = 0 THEN 'unknown_dependency'
                 WHEN call.turn > turn THEN 'later_dependency' END
        ELSE
            CASE WHEN calls = 0 THEN 'orphan_result' WHEN results > 1 THEN 'duplicate_result'
                 WHEN call.turn > turn THEN 'early_result' END
        END || ':' || id
    """
    return (
        join_lookup(
            refs_df, id_stats_df.hint("shuffle_hash"), ["conv_id", "id"], null_safe=True
        )
        .groupBy(*_MESSAGE_KEY)
        .agg(
            collect_set(expr(problem_expr)).alias("link_problems"),
            expr("min(IF(kind = 'result', call, NULL)) AS place"),
        )
    )


def _format_calls(df: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    def canonicalize_call(call: Column) -> Column:
        dependencies = sort_array(array_distinct(call.needs))
        return struct(
            when(isnull(call.raw), call.arguments).alias("arguments"),
            when(size(dependencies) > 0, dependencies).alias("depends_on"),
            *(call[name].alias(name) for name in ("id", "name", "raw")),
        )

    def validate_call(call: Column) -> Column:
        errors = when(isnotnull(call.raw), array(lit("malformed_call")))
        for name, schema in tools.items():
            errors = errors.when(
                call["name"] == name, violations(call.arguments, schema, name)
            )
        unknown_tool_error = array(concat(lit("unknown_tool:"), call["name"]))
        return array_append(
            errors.otherwise(unknown_tool_error), when(isnull(call.id), "missing_id")
        )

    message = struct(
        btrim(regexp_replace("text", _TOOL_CALL_PATTERN, ""), lit(" \t\r\n")).alias(
            "content"
        ),
        "role",
        transform("calls", canonicalize_call).alias("tool_calls"),
    )
    cycle_error = when(col("unordered"), "dependency_cycle")
    problems = array_append(flatten(transform("calls", validate_call)), cycle_error)
    return _select_output(df, message, problems, size("calls"), "digest")


def _format_results(df: DataFrame) -> DataFrame:
    is_malformed = isnull("call_id")
    content = when(is_malformed, col("text").cast("variant")).otherwise(col("content"))
    message = struct(
        content.alias("content"), "role", col("call_id").alias("tool_call_id")
    )
    problems = array(when(is_malformed, "malformed_result"))
    return _select_output(df, message, problems, lit(0), "digest")


def _select_output(
    df: DataFrame,
    message: Column,
    problems: Column | None = None,
    n_calls: Column | int = 0,
    *extra_columns: str,
) -> DataFrame:
    null_errors = array(
        *(when(isnull(name), f"missing_{name}") for name in ("turn", "role"))
    )
    return df.select(
        "conv_id",
        "turn",
        "role",
        col("turn").alias("after_turn"),
        lit(0).alias("position"),
        lit(n_calls).alias("n_calls"),
        to_json(message, {"ignoreNullFields": "true"}).alias("message"),
        array_compact(
            null_errors if problems is None else concat(null_errors, problems)
        ).alias("problems"),
        *extra_columns,
    )
