"""Chat formatting: apply the minimum-cost role repair to each conversation, then render it.

No task holds more than one part of a conversation. The repair is still optimal for multi-part
conversations: each part computes a small state-to-state cost matrix, a Viterbi pass over those
matrices picks the boundary states, and each part is then repaired between its entry and exit states.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from larder.errors import SettingError, require_columns
from larder.llm.role_repair import START, Trellis, TurnAutomaton, TurnRules
from larder.operators.keyed import join_skewed_lookup
from larder.operators.ranking import with_position
from larder.session import enable_skew_join_optimization
from larder.sources.scratch import materialize

_RENDERED_SCHEMA = """text string,
    messages array<struct<role: string, start: long, stop: long, turns: int>>,
    merges int, relabels int, insertions int, repair_cost double"""


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters and the separator between merged turns. Defaults to ChatML.

    ``escapes`` are applied to each turn's text so that it cannot inject a message delimiter.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    escapes: Sequence[tuple[str, str]] = (("<|im_", "<\\|im_"),)


def format_chats(
    turns: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1000,
) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text) as one row per ``conv_id`` and ``part``.

    Conversations are split into parts of up to ``part_turns`` turns, numbered from 0. Concatenating
    the parts' ``text`` in order gives the full conversation. ``messages`` holds the character offsets
    of each message's content, for loss masks, and its turn count (0 for an inserted message). The
    remaining columns count ``merges``, ``relabels`` and ``insertions`` and give their ``repair_cost``.

    No turn is dropped, so a duplicate row is rendered twice. Turns are ordered by number (nulls
    last), then by role and text. Null text is treated as empty, null roles are inferred, and turns
    with a null ``conv_id`` form one conversation. Other columns are ignored. Empty input returns no rows.
    """
    require_columns(turns, ["conv_id", "turn", "role", "text"], "the table of turns")
    if part_turns < 1:
        raise SettingError("a part needs at least one turn")
    enable_skew_join_optimization(turns.sparkSession)
    automaton = TurnAutomaton(rules)
    keyed_turns = turns.selectExpr(
        "struct(conv_id) AS chat",
        """struct(turn IS NULL AS is_unnumbered, turn, CAST(role AS string) AS role,
                  make_valid_utf8(coalesce(CAST(text AS string), '')) AS text) AS said""",
    )
    turn_counts = keyed_turns.groupBy("chat").count()
    long_chats = materialize(
        turn_counts.where(col("count") > part_turns).select("chat")
    )
    short_chat_turns = keyed_turns.join(long_chats, "chat", "left_anti").withColumn(
        "part", lit(0).cast("long")
    )
    parts = _collect_turns(short_chat_turns).selectExpr(
        "*", f"'{START}' AS entry", "CAST(NULL AS string) AS exit"
    )
    if not long_chats.isEmpty():
        long_chat_parts = materialize(
            _collect_turns(
                _assign_parts(keyed_turns.join(long_chats, "chat"), part_turns)
            )
        )
        parts = parts.unionByName(
            long_chat_parts.join(
                _compute_boundary_states(long_chat_parts, automaton), ["chat", "part"]
            )
        )
    rendered = _make_renderer(automaton, template)(
        "turns.role", "turns.text", "entry", "exit"
    )
    return parts.select("chat.conv_id", "part", rendered.alias("rendered")).select(
        "conv_id", "part", "rendered.*"
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    return turns.groupBy("chat", "part").agg(
        expr("sort_array(collect_list(said)) AS turns")
    )


def _assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Assign a ``part`` number to each turn using a distributed sort."""
    numbered = with_position(turns, "chat", "said")
    first_positions = numbered.groupBy("chat").agg(F.min("position").alias("first"))
    part_sql = f"(position - first) DIV {part_turns} AS part"
    return join_skewed_lookup(numbered, first_positions, ["chat"]).selectExpr(
        "chat", "said", part_sql
    )


def _compute_boundary_states(parts: DataFrame, automaton: TurnAutomaton) -> DataFrame:
    """Return each part's entry and exit states in the minimum-cost repair. The last exit is null."""

    @arrow_udf("array<double>")
    def compute_cost_matrices(roles: pa.Array) -> pa.Array:
        matrices = []
        for raw_roles in roles.to_pylist():
            known_roles = [automaton.known_role(role) for role in raw_roles]
            exit_costs = (
                automaton.cheapest(known_roles, entry_state).costs
                for entry_state in automaton.states
            )
            matrices.append(
                [costs[role] for costs in exit_costs for role in automaton.roles]
            )
        return pa.array(matrices, pa.list_(pa.float64()))

    def select_boundary_states(part_costs: pa.Table) -> pa.Table:
        part_costs = part_costs.sort_by("part")
        trellis = Trellis(START)
        for matrix in part_costs["costs"]:
            costs = dict(zip(automaton.steps, matrix.as_py()))
            trellis.advance(
                automaton.roles, lambda entry_state, role: costs[entry_state, role]
            )
        boundary_states = trellis.path_to(automaton.best_exit(trellis))[:-1]
        with_entry = part_costs.drop_columns("costs").append_column(
            "entry", pa.array([START, *boundary_states])
        )
        return with_entry.append_column(
            "exit", pa.array([*boundary_states, None], pa.string())
        )

    costs_df = parts.select(
        "chat", "part", compute_cost_matrices("turns.role").alias("costs")
    )
    schema = f"{costs_df.drop('costs').schema.toDDL()}, entry string, exit string"
    return costs_df.groupBy("chat").applyInArrow(select_boundary_states, schema)


def _make_renderer(automaton: TurnAutomaton, template: ChatTemplate):
    """Build a UDF that renders a part from its roles, texts and boundary states."""
    schema = StructType.fromDDL(_RENDERED_SCHEMA)

    @arrow_udf(schema)
    def render_parts(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        # Cache repairs because most conversations share a few role sequences.
        @lru_cache(maxsize=1024)
        def repair_roles(
            raw_roles: tuple, entry_state: str, exit_state: str | None
        ) -> list[tuple]:
            known_roles = [automaton.known_role(role) for role in raw_roles]
            trellis = automaton.cheapest(known_roles, entry_state)
            return list(
                zip(
                    known_roles,
                    trellis.path_to(exit_state or automaton.best_exit(trellis)),
                )
            )

        for columns in batches:
            rows = []
            for raw_roles, texts, entry_state, exit_state in zip(
                *(c.to_pylist() for c in columns)
            ):
                builder = _ChatTextBuilder(automaton, template, entry_state)
                for (known_role, role), text in zip(
                    repair_roles(tuple(raw_roles), entry_state, exit_state), texts
                ):
                    builder.add_turn(known_role, role, text)
                rows.append(builder.finish(ends_chat=exit_state is None))
            yield pa.array(rows, to_arrow_type(schema))

    return render_parts


class _ChatTextBuilder:
    """Builds one part's text incrementally. A message stays open until the next one starts."""

    def __init__(
        self, automaton: TurnAutomaton, template: ChatTemplate, state: str
    ) -> None:
        self._automaton = automaton
        self._template = template
        self._state = state
        self._pieces: list[str] = []
        self._length = 0
        self._messages: list[dict] = []
        self._repairs = {
            "merges": 0,
            "relabels": 0,
            "insertions": 0,
            "repair_cost": 0.0,
        }

    def add_turn(self, known_role: str | None, role: str, text: str) -> None:
        transition = self._automaton.steps[self._state, role]
        self._repairs["repair_cost"] += transition.cost + self._automaton.label_cost(
            known_role, role
        )
        self._repairs["relabels"] += known_role != role
        self._repairs["merges"] += transition.merges
        self._insert(transition.inserted)
        if not transition.merges:
            self._open(role)
        else:
            self._write(self._template.joiner)
            if not self._messages:
                self._messages.append({"role": role, "start": 0, "turns": 0})
        for marker, replacement in self._template.escapes:
            text = text.replace(marker, replacement)
        self._write(text)
        self._messages[-1]["stop"] = self._length
        self._messages[-1]["turns"] += 1

    def finish(self, ends_chat: bool) -> dict:
        if ends_chat:
            ending = self._automaton.endings[self._state]
            self._repairs["repair_cost"] += ending.cost
            self._insert(ending.inserted)
            self._write(self._template.closing)
        return {
            "text": "".join(self._pieces),
            "messages": self._messages,
            **self._repairs,
        }

    def _insert(self, roles: Sequence[str]) -> None:
        self._repairs["insertions"] += len(roles)
        for role in roles:
            self._open(role)

    def _open(self, role: str) -> None:
        if self._state != START:
            self._write(self._template.closing)
        self._write(self._template.opening.format(role=role))
        self._state, offset = role, self._length
        self._messages.append(
            {"role": role, "start": offset, "stop": offset, "turns": 0}
        )

    def _write(self, text: str) -> None:
        self._pieces.append(text)
        self._length += len(text)
