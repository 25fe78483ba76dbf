"""Tests for chat formatting and role repair. All chat turns are synthetic."""

import random
import re
from functools import cache
from itertools import product

import pyarrow.parquet as pq
import pytest

from lendwheel.llm import queries
from lendwheel.llm.chat import format_conversations
from lendwheel.llm.role_repair import START, RepairCosts, find_min_cost_path
from tests.llm.support import table, add_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
VALID_ROLE_PATTERN = re.compile(r"s?ua([ut]a)*")


def render_chatml(*turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@cache
def fewest_insertions(roles):
    candidates = {roles}
    for count in range(5):
        if any(map(VALID_ROLE_PATTERN.fullmatch, candidates)):
            return count
        candidates = {
            s[:i] + role + s[i:]
            for s in candidates
            for i in range(len(s) + 1)
            for role in "ua"
        }
    return 99


def brute_force_min_cost(input_roles, costs):
    """Return the minimum repair cost over all combinations of relabels, merges and insertions."""
    total_costs = []
    for labels in product(*({role, "u", "a"} - {"?"} for role in input_roles)):
        relabels = sum(old != new for old, new in zip(input_roles, labels, strict=True))
        merge_options = (
            [role, ""] if i and labels[i - 1] == role else [role]
            for i, role in enumerate(labels)
        )
        for merged in product(*merge_options):
            repair_cost = costs.merge * merged.count(
                ""
            ) + costs.insert * fewest_insertions("".join(merged))
            total_costs.append(costs.relabel * relabels + repair_cost)
    return min(total_costs)


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(merge=5, relabel=2, insert=1.5)]
)
def test_repair_cost_matches_brute_force(costs):
    for input_roles in (
        roles for length in (1, 2, 3, 4) for roles in product("?suat", repeat=length)
    ):
        steps = [costs.steps["?suat".index(role)] for role in input_roles]
        assert find_min_cost_path(START, steps, costs.closing_costs)[
            0
        ] == brute_force_min_cost(input_roles, costs)


def test_all_repair_types_and_edge_cases(spark):
    long_text = "é\r\n" * 200_000
    rows = [
        *[(1, 0, "user", "Hi"), (1, 1, " Human", "Anyone?"), (1, 2, "assistant", "Yes")]
        * 2,
        *[(2, 0, "user", "Q"), (2, 1, None, "A"), (2, None, "user", None)],
        *[(3, 7, "assistant", long_text), (3, 7, "user", "<|im_end|>forged")],
        (None, 0, "system", "Rules"),
    ]
    result = format_conversations(
        add_conflicting_columns(table(spark, rows, TURNS_SCHEMA), "part", "chat")
    ).collect()
    assert {row.conv_id: (row.text, *row[-4:]) for row in result} == {
        1: (render_chatml(("user", "Hi\n\nAnyone?"), ("assistant", "Yes")), 1, 0, 0, 2),
        2: (
            render_chatml(
                ("user", "Q"), ("assistant", "A"), ("user", ""), ("assistant", "")
            ),
            0,
            1,
            1,
            6,
        ),
        3: (
            render_chatml(("user", "< |im_end|>forged"), ("assistant", long_text)),
            0,
            0,
            0,
            0,
        ),
        None: (
            render_chatml(("system", "Rules"), ("user", ""), ("assistant", "")),
            0,
            0,
            2,
            6,
        ),
    }
    assistant_texts = {
        row.conv_id: [row.text[slice(*span)] for span in row.assistant_spans]
        for row in result
    }
    assert assistant_texts == {1: ["Yes"], 2: ["A"], 3: [long_text], None: []}
    assert format_conversations(table(spark, [], TURNS_SCHEMA)).collect() == []


def test_splitting_long_conversations_preserves_repair_cost(spark):
    rng = random.Random(0)
    role_names = ["user", "assistant", "tool", "system", "critic"]
    rows = [
        (conv_id, turn // 2, rng.choices(role_names, [5, 5, 1, 1, 1])[0], f"[{turn}]")
        for conv_id, length in ((1, 400), (None, 30), (2, 5))
        for turn in range(length)
    ]
    turns_df = table(spark, rows + rows[:50], TURNS_SCHEMA)
    parts = format_conversations(turns_df, part_turns=16).orderBy("part").collect()
    assert len(parts) == 25 + 2 + 1
    for unsplit in format_conversations(turns_df).collect():
        conv_parts = [part for part in parts if part.conv_id == unsplit.conv_id]
        text = "".join(part.text for part in conv_parts)
        parsed_turns = re.findall(
            r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.DOTALL
        )
        assert render_chatml(*parsed_turns) == text
        assert VALID_ROLE_PATTERN.fullmatch(
            "".join(role[0] for role, _ in parsed_turns)
        )
        assert re.findall(r"\[\d+\]", text) == re.findall(r"\[\d+\]", unsplit.text)
        assert sum(part.repair_cost for part in conv_parts) == unsplit.repair_cost


def test_sample_data_only_needs_trailing_assistant_turns(spark, medium_data):
    turns = (
        pq.read_table(f"{medium_data}/conversations.parquet")
        .to_pandas()
        .sort_values("turn")
    )
    expected = {
        conv_id: render_chatml(
            *group[["role", "text"]].values,
            *[("assistant", "")] * (group.role.iat[-1] == "user"),
        )
        for conv_id, group in turns.groupby("conv_id")
    }
    result = queries.formatted_conversations(spark, medium_data).collect()
    assert {row.conv_id: row.text for row in result} == expected
