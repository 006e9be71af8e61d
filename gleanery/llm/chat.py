"""Render conversations for training after applying a minimum-cost repair to their role order (``role_repair``).

Long conversations are split into parts of bounded size that are processed in parallel. Each part is reduced to a
cost matrix, the matrices are combined in a tree reduction, and the optimal boundary states are propagated back down.
The total cost is therefore the same as when repairing the conversation as a whole.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    create_map,
    expr,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    sort_array,
    struct,
    trim,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.llm.corpus import valid_utf8_text
from gleanery.llm.role_repair import RepairAction, TurnAutomaton, min_plus_product
from gleanery.operators.numbering import add_row_numbers
from gleanery.operators.sieve import BloomFilter
from gleanery.storage import materialize, materialize_with_metrics

# Maps role names used by some datasets to their canonical names.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "function": "tool",
}

_RENDERED_SCHEMA = """
    conv_id bigint, part bigint, text string, roles array<string>, reply_spans array<struct<start: int, end: int>>,
    n_messages int, n_merged int, n_relabelled int, n_inserted int, cost double"""
_PARTS_PER_BATCH = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the separator between merged messages. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def defused(self, message: str) -> str:
        """Escape each marker by inserting a space after its first character, so a message cannot inject a turn."""
        for marker in self.markers:
            message = message.replace(marker, f"{marker[0]} {marker[1:]}")
        return message


def format_conversations(
    messages_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    automaton: TurnAutomaton = TurnAutomaton(),
    part_size: int = 1_000,
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows into one row per conversation part of up to ``part_size`` messages.

    Concatenating the parts' text in order gives the full conversation. Each row also has the roles of the turns it
    opens, the code point spans of assistant messages (for loss masking), and the repair counts and cost.

    Messages are ordered by turn (nulls last), then by role and text. Duplicate rows are dropped. Roles are trimmed,
    lowercased and mapped through ``ROLE_ALIASES``; null or unknown roles are assigned by the repair. Null text is
    treated as empty, and all rows with a null conv_id form one conversation. Other columns are ignored, and empty
    input produces empty output.
    """
    if part_size < 2:
        raise ValueError("A part holds two messages at least")
    role = lower(trim(make_valid_utf8("role")))
    aliases = create_map(*(lit(name) for pair in ROLE_ALIASES.items() for name in pair))
    message = struct(
        isnull("turn").alias("is_last"),
        "turn",
        coalesce(aliases[role], role).alias("role"),
        valid_utf8_text(),
    )
    conversation_key = struct(col("conv_id").cast("bigint").alias("conv_id"))
    normalized_df = messages_df.select(
        conversation_key.alias("conversation"), message.alias("message")
    )
    long_conversations_df = materialize(
        normalized_df.groupBy("conversation").count().where(col("count") > part_size)
    )
    maybe_long_df, short_df = BloomFilter(long_conversations_df, "conversation").split(
        normalized_df, "conversation"
    )
    numbered_df = add_row_numbers(
        maybe_long_df.distinct(), ["conversation"], ["message"], "number"
    )
    parts_df = materialize(
        _parts(numbered_df.withColumn("part", expr(f"number div {part_size}")))
    )

    @arrow_udf("array<double>")
    def compute_cost_matrices(roles: pa.Array) -> pa.Array:
        return pa.array(
            [automaton.transfer(part).ravel() for part in roles.to_pylist()],
            pa.list_(pa.float64()),
        )

    part_costs_df = parts_df.select(
        "conversation", "part", compute_cost_matrices("messages.role").alias("costs")
    )
    parts_with_states_df = parts_df.join(
        _resolve_boundary_states(part_costs_df, automaton, part_size),
        ["conversation", "part"],
    )
    schema = StructType.fromDDL(_RENDERED_SCHEMA)
    render = partial(
        _render_batches,
        template=template,
        automaton=automaton,
        schema=to_arrow_schema(schema),
    )
    return (
        _with_full_conversation_bounds(_parts(short_df.withColumn("part", lit(0))))
        .unionByName(parts_with_states_df)
        .mapInArrow(render, schema)
    )


def _parts(df: DataFrame) -> DataFrame:
    return df.groupBy("conversation", "part").agg(
        sort_array(collect_set("message")).alias("messages")
    )


def _with_full_conversation_bounds(df: DataFrame) -> DataFrame:
    """Add the boundary states for rows that span an entire conversation."""
    return df.withColumns({"first": lit(0), "last": lit(None).cast("int")})


def _resolve_boundary_states(
    part_costs_df: DataFrame, automaton: TurnAutomaton, fan_in: int
) -> DataFrame:
    """Return the first and last state for each (conversation, part, costs) row. ``last`` is null for the final part."""
    shape = (-1, len(automaton.states), len(automaton.states))

    @arrow_udf("array<double>")
    def combine_cost_matrices(costs: pa.Array) -> pa.Array:
        products = [
            min_plus_product(np.reshape(group, shape)).ravel()
            for group in costs.to_pylist()
        ]
        return pa.array(products, pa.list_(pa.float64()))

    @arrow_udf("array<int>")
    def find_min_cost_paths(
        costs: pa.Array, first_states: pa.Array, last_states: pa.Array
    ) -> pa.Array:
        paths = [
            [
                *automaton.cheapest_states(np.reshape(group, shape), first, last)[:-1],
                last,
            ]
            for group, first, last in zip(
                costs.to_pylist(), first_states.to_pylist(), last_states.to_pylist()
            )
        ]
        return pa.array(paths, pa.list_(pa.int32()))

    groups_df, metrics = materialize_with_metrics(
        part_costs_df.groupBy("conversation", expr(f"part div {fan_in}").alias("group"))
        .agg(sort_array(collect_list(struct("part", "costs"))).alias("steps"))
        .selectExpr("conversation", "group AS part", "steps.costs"),
        highest=F.max("part"),
    )
    if metrics["highest"]:
        group_states_df = _resolve_boundary_states(
            groups_df.withColumn("costs", combine_cost_matrices("costs")),
            automaton,
            fan_in,
        )
        groups_df = groups_df.join(group_states_df, ["conversation", "part"])
    else:
        groups_df = _with_full_conversation_bounds(groups_df)
    paths_df = materialize(
        groups_df.select(
            "conversation",
            "part",
            find_min_cost_paths("costs", "first", "last").alias("path"),
        )
    )
    return paths_df.selectExpr(
        "*", "explode(sequence(0, size(path) - 2)) AS step"
    ).selectExpr(
        "conversation",
        f"part * {fan_in} + step AS part",
        "path[step] AS first",
        "path[step + 1] AS last",
    )


class _TranscriptBuilder:
    """Incrementally builds the rendered text of a conversation part."""

    def __init__(self, template: ChatTemplate, turn_is_open: bool):
        self.template = template
        self.turn_is_open = turn_is_open
        self.pieces = []
        self.length = 0
        self.roles = []
        self.reply_spans = []

    def _write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def close_turn(self) -> None:
        self._write(self.template.closing if self.turn_is_open else "")

    def open_turns(self, roles: Iterable[str]) -> None:
        for role in roles:
            self.close_turn()
            self._write(self.template.opening.format(role=role))
            self.roles.append(role)
            self.turn_is_open = True

    def add(self, action: RepairAction, message: str) -> None:
        if action.merged:
            self._write(self.template.joint)
        else:
            self.open_turns([*action.inserted, action.role])
        start = self.length
        self._write(self.template.defused(message))
        if action.role == "assistant" and message:
            self.reply_spans.append((start, self.length))


def _render_part(part: dict, template: ChatTemplate, automaton: TurnAutomaton) -> dict:
    original_roles = [message["role"] for message in part["messages"]]
    actions, closing_action = automaton.repair(
        original_roles, part["first"], part["last"]
    )
    transcript = _TranscriptBuilder(template, turn_is_open=part["first"] != 0)
    for action, message in zip(actions, part["messages"]):
        transcript.add(action, message["text"])
    if part["last"] is None:
        transcript.open_turns(closing_action.inserted)
        transcript.close_turn()
    return {
        "conv_id": part["conversation"]["conv_id"],
        "part": part["part"],
        "text": "".join(transcript.pieces),
        "roles": transcript.roles,
        "reply_spans": transcript.reply_spans,
        "n_messages": len(original_roles),
        "n_merged": sum(action.merged for action in actions),
        "n_relabelled": sum(
            action.role != role for action, role in zip(actions, original_roles)
        ),
        "n_inserted": sum(
            len(action.inserted) for action in (*actions, closing_action)
        ),
        "cost": sum(action.cost for action in (*actions, closing_action)),
    }


def _render_batches(
    batches: Iterable[pa.RecordBatch],
    template: ChatTemplate,
    automaton: TurnAutomaton,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _PARTS_PER_BATCH):
            parts = batch.slice(offset, _PARTS_PER_BATCH).to_pylist()
            yield pa.RecordBatch.from_pylist(
                [_render_part(part, template, automaton) for part in parts], schema
            )
