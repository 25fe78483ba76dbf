"""Render conversations as training text after a minimum-cost repair of their role sequences.

A conversation too long for one row is split into parts. Each part computes a small matrix of
state-to-state transition costs, the matrices determine the states at the part boundaries, and all
parts are then rendered in parallel. The total repair cost equals that of the unsplit conversation.
"""

import io
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter, ne

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwheel.functions.columns import first_match
from lendwheel.llm.frames import salted_left_join, staged
from lendwheel.llm.role_repair import (
    ASSISTANT,
    ROLES,
    START,
    STATES,
    SYSTEM,
    TOOL,
    UNKNOWN,
    USER,
    RepairCosts,
    find_min_cost_path,
    only,
)
from lendwheel.llm.workers import Batches, Columns, map_batches
from lendwheel.relational.ordered import add_running_totals

# Names that datasets commonly use for each role.
ROLE_ALIASES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human"),
    ASSISTANT: ("assistant", "bot", "model"),
    TOOL: ("tool", "function"),
}
TURNS_PER_PART = 1024

_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "version")
_ROWS_PER_BATCH = 256
_RENDERED_SCHEMA = """conv_id long, part long, text string, roles array<string>,
    assistant_spans array<struct<start: int, end: int>>,
    n_merged int, n_relabelled int, n_inserted int, repair_cost double"""

type Record = dict[str, object]


@dataclass(frozen=True)
class ChatTemplate:
    """Markers and separators used to render turns. Defaults to the ChatML format."""

    start_marker: str = "<|im_start|>"
    end_marker: str = "<|im_end|>"
    between_merged: str = "\n\n"

    def opening(self, role: int) -> str:
        return f"{self.start_marker}{ROLES[role]}\n"

    def closing(self, role: int) -> str:
        return "" if role == START else f"{self.end_marker}\n"

    def defused(self, text: str) -> str:
        """Escape markers in the text by inserting a space, so it cannot inject a fake turn."""
        for marker in (self.start_marker, self.end_marker):
            text = text.replace(marker, f"{marker[:1]} {marker[1:]}")
        return text


def format_conversations(
    turns: DataFrame,
    costs: RepairCosts | None = None,
    template: ChatTemplate | None = None,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render turns (``conv_id``, ``turn``, ``role``, ``text``) as one row per conversation.

    Each row has the rendered ``text``, the repaired ``roles``, the character ranges of assistant
    content as ``assistant_spans``, and the repair counts and cost. A conversation with more than
    ``part_turns`` turns gets one row per ``part``; their texts concatenate to the full text.

    Turns are ordered by turn number (nulls last), then by role and text hash. Duplicate rows are
    dropped. Null text is treated as empty, and a null or unknown role is relabelled. Turns with a
    null ``conv_id`` form a single conversation. Other columns are ignored.
    """
    costs = costs or RepairCosts()
    role_name = F.lower(F.trim("role"))
    text = F.coalesce("text", F.lit(""))
    role = first_match(
        [(role_name.isin(*aliases), role) for role, aliases in ROLE_ALIASES.items()],
        UNKNOWN,
    )
    normalized = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("chat"),
        F.isnull("turn").alias("unnumbered"),
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        F.xxhash64(text).alias("version"),
        F.make_valid_utf8(text).alias("text"),
    )
    long_chats = staged(
        normalized.groupBy("chat").count().filter(F.col("count") > part_turns)
    )
    single_part_columns = {
        "part": F.lit(0).cast("long"),
        "enter": F.lit(START),
        "leave": F.lit(None).cast("int"),
    }
    if long_chats.isEmpty():
        parts = normalized.withColumns(single_part_columns)
    else:
        with_counts = staged(
            salted_left_join(
                normalized, long_chats, "chat", spread_by=F.struct(*_TURN_SORT_COLUMNS)
            )
        )
        short_chat_turns, long_chat_turns = (
            with_counts.filter(predicate("count")).drop("count")
            for predicate in (F.isnull, F.isnotnull)
        )
        parts = short_chat_turns.withColumns(single_part_columns).unionByName(
            _split_into_parts(long_chat_turns, costs, part_turns)
        )
    render = partial(
        _render_conversation, costs=costs, template=template or ChatTemplate()
    )
    return _map_groups(
        parts, ["chat", "part"], _TURN_SORT_COLUMNS, render, _RENDERED_SCHEMA
    )


def _split_into_parts(
    turns: DataFrame, costs: RepairCosts, part_turns: int
) -> DataFrame:
    """Add each turn's ``part`` and that part's entry and exit states in the minimum-cost repair."""
    deduplicated = staged(turns.distinct().select("*", "chat.conv_id"))
    ranked = add_running_totals(
        deduplicated, _TURN_SORT_COLUMNS, within="conv_id", rank="rank"
    )
    part = F.floor((F.col("rank") - 1) / part_turns)
    with_parts = staged(ranked.withColumn("part", part).drop("rank", "conv_id"))

    def compute_cost_matrix(records: list[Record]) -> Iterator[Record]:
        steps = [costs.steps[record["role"]] for record in records]
        cost_matrix = [
            [
                find_min_cost_path(entry_state, steps, only(exit_state))[0]
                for exit_state in STATES
            ]
            for entry_state in STATES
        ]
        yield records[0] | {"step": cost_matrix}

    def assign_boundary_states(records: list[Record]) -> Iterator[Record]:
        _, states = find_min_cost_path(
            START, [record["step"] for record in records], costs.closing_costs
        )
        boundaries = pairwise([START, *states[:-1], None])
        for record, (entry_state, exit_state) in zip(records, boundaries, strict=True):
            yield record | {"enter": entry_state, "leave": exit_state}

    key_schema = "chat struct<conv_id: long>, part long"
    step_schema = f"{key_schema}, step array<array<double>>"
    steps = _map_groups(
        with_parts.drop("text"),
        ["chat", "part"],
        _TURN_SORT_COLUMNS,
        compute_cost_matrix,
        step_schema,
    )
    states = _map_groups(
        steps,
        ["chat"],
        ["part"],
        assign_boundary_states,
        f"{key_schema}, enter int, leave int",
    )
    return with_parts.join(states, ["chat", "part"])


def _render_conversation(
    records: list[Record], costs: RepairCosts, template: ChatTemplate
) -> Iterator[Record]:
    turns = list(dict.fromkeys(map(itemgetter("turn", "role", "text"), records)))
    chat, part, state, exit_state = itemgetter("chat", "part", "enter", "leave")(
        records[0]
    )
    end_costs = costs.closing_costs if exit_state is None else only(exit_state)
    original_roles = [role for _, role, _ in turns]
    cost, repaired_roles = find_min_cost_path(
        state, [costs.steps[role] for role in original_roles], end_costs
    )

    buffer = io.StringIO()
    roles = []
    spans = []
    n_merged = 0

    def open_turns(*new_roles: int) -> None:
        for previous_role, role in pairwise((state, *new_roles)):
            buffer.write(template.closing(previous_role) + template.opening(role))
            roles.append(ROLES[role])

    for (_, _, text), role in zip(turns, repaired_roles, strict=True):
        transition = costs.bridges[state][role]
        if transition.merged:
            buffer.write(template.between_merged)
            n_merged += 1
        else:
            open_turns(*transition.inserted, role)
        state, start = role, buffer.tell()
        if buffer.write(template.defused(text)) and role == ASSISTANT:
            spans.append((start, buffer.tell()))
    if exit_state is None:
        open_turns(*costs.closing_turns(state))
        buffer.write(template.closing(ASSISTANT))

    yield chat | {
        "part": part,
        "text": buffer.getvalue(),
        "roles": roles,
        "assistant_spans": spans,
        "n_merged": n_merged,
        "n_relabelled": sum(map(ne, original_roles, repaired_roles)),
        "n_inserted": len(roles) + n_merged - len(turns),
        "repair_cost": cost,
    }


def _map_groups(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[list[Record]], Iterator[Record]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the sorted records of each group. Many small groups share one batch."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        records = chain.from_iterable(batch.to_pylist() for batch in batches)
        groups = (list(group) for _, group in groupby(records, itemgetter(*key)))
        for results in batched(chain.from_iterable(map(func, groups)), _ROWS_PER_BATCH):
            yield {name: [result[name] for result in results] for name in results[0]}

    return map_batches(
        df.repartition(*key).sortWithinPartitions(*key, *order_by),
        process_partition,
        schema,
    )
