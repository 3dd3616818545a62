"""Repair conversation roles at minimum cost and render the conversations for training.

A state machine defines the allowed role transitions. Its state is the role of the current message.
Each turn either starts a message or is merged into the current one, with its own role or
relabelled, and empty messages may be inserted. The Viterbi algorithm finds the minimum-cost edits
that the state machine accepts. No text is ever dropped.

Very long conversations are split into parts. Each part's state-to-state cost matrix is computed
independently, and chaining these small matrices gives the global optimum.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm.frames import with_global_rank, with_row_ids
from dewline.runtime import materialize
from dewline.scaling.hot_keys import lookup

_START_STATE = ""
_ROWS_PER_BATCH = 256
_REPAIRED_ARROW_TYPE = pa.struct(
    {
        "cost": pa.float64(),
        "turns": pa.list_(
            pa.struct({"turn": "int64", "role": "string", "edit": "string"})
        ),
        "text": pa.string(),
        "reply_spans": pa.list_(pa.struct({"start": "int64", "end": "int64"})),
    }
)
_REPAIRED_SCHEMA = (
    "cost double, turns array<struct<turn: long, role: string, edit: string>>, text string, "
    "reply_spans array<struct<start: long, end: long>>"
)

CostMatrix = Sequence[Sequence[float]]


class Transition(NamedTuple):
    """The minimum-cost edit by which a turn moves from one state to another."""

    cost: float
    edit: str = ""
    inserted: tuple[str, ...] = ()


@dataclass(frozen=True)
class TurnRules:
    """Allowed role transitions and edit costs. ``follows[""]`` lists the valid first roles."""

    follows: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            _START_STATE: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant",),
        }
    )
    last: str = "assistant"
    merge_cost: float = 1.0
    insert_cost: float = 2.0
    relabel_cost: float = 4.0

    @cached_property
    def states(self) -> list[str]:
        """The start state, followed by one state per role."""
        roles = [role for allowed in self.follows.values() for role in allowed]
        return list(dict.fromkeys([_START_STATE, *roles]))

    @cached_property
    def moves(self) -> dict[str, list[list[Transition]]]:
        """The transition matrix for each turn role. Unknown roles use the start state's key."""
        return {
            role: [
                [self._move(role, src, dst) for dst in self.states]
                for src in self.states
            ]
            for role in self.states
        }

    @cached_property
    def endings(self) -> list[Transition]:
        """The insertions needed to complete a conversation from each state."""
        return [
            (
                Transition(0.0)
                if state == self.last
                else self._insertions(state, self.last)
            )
            for state in self.states
        ]

    def costs(self, roles: Sequence[str]) -> list[CostMatrix]:
        """Return the cost matrix of `moves` for each role in ``roles``."""
        matrices = {
            r: [[move.cost for move in row] for row in self.moves[r]]
            for r in set(roles)
        }
        return [matrices[role] for role in roles]

    def _insertions(self, source: str, target: str) -> Transition:
        """Find the fewest empty messages that lead from ``source`` to a new ``target`` message."""
        paths = [(role,) for role in self.follows.get(source, ())]
        visited = set()
        for path in paths:
            if path[-1] == target:
                return Transition(self.insert_cost * len(path), inserted=path)
            if path[-1] not in visited:
                visited.add(path[-1])
                paths += [(*path, role) for role in self.follows.get(path[-1], ())]
        return Transition(math.inf)

    def _move(self, role: str, source: str, target: str) -> Transition:
        relabelled = role != target
        penalty = self.relabel_cost * relabelled
        insertions = self._insertions(source, target)
        new_message = Transition(
            insertions.cost - self.insert_cost + penalty,
            "relabel" if relabelled else "keep",
        )
        merge = Transition(
            self.merge_cost + penalty, "relabel+merge" if relabelled else "merge"
        )
        if source == target != _START_STATE and merge.cost <= new_message.cost:
            return merge
        return new_message._replace(inserted=insertions.inserted[:-1])


@dataclass(frozen=True)
class ChatTemplate:
    """The message format, ChatML by default. Merged turns are separated by ``joiner``."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    markers: Sequence[str] = ("<|im_start|>", "<|im_end|>")

    def escaped(self, text: str) -> str:
        """Insert a space into every marker in ``text`` to prevent message injection."""
        for marker in self.markers:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


def format_conversations(
    turns: DataFrame,
    rules: TurnRules | None = None,
    template: ChatTemplate | None = None,
    max_turns: int = 1000,
) -> DataFrame:
    """Repair and render the conversations in rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The result has one row per conversation, or per ``max_turns`` turns of a longer one:

    - ``conv_id``, zero-based ``part``, ``n_parts`` and ``n_turns``;
    - ``cost``, ``n_merged``, ``n_relabelled`` and ``n_inserted``;
    - ``turns``: each turn's number, final role and edit; inserted messages have a null number;
    - ``text``: the rendered text. Concatenating the parts in order gives the full conversation;
    - ``reply_spans``: code point offsets in ``text`` of the ``rules.last`` turns, for a loss mask.

    Roles are trimmed and lowercased; null or unknown roles are always relabelled. Null text is
    treated as empty. Turns are ordered by number, nulls last, then by role and text. Duplicate rows
    count as separate turns. Rows with a null ``conv_id`` form one conversation, and other columns
    are ignored. Ties between equal-cost repairs are broken deterministically.
    """
    rules, template = rules or TurnRules(), template or ChatTemplate()
    role = F.lower(F.trim("role"))
    entry = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        F.col("turn").cast("long").alias("turn"),
        F.when(role.isin(rules.states), role).otherwise(_START_STATE).alias("role"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )
    parts_df = _split_conversations(
        turns.select("conv_id", entry.alias("entry")), rules, max_turns
    )

    def repair_parts(
        entries: pa.Array, sources: pa.Array, targets: pa.Array
    ) -> pa.Array:
        rows = pa.record_batch(
            [entries, sources, targets], ["entries", "source", "target"]
        )
        batches = (
            rows.slice(i, _ROWS_PER_BATCH) for i in range(0, len(rows), _ROWS_PER_BATCH)
        )
        repaired = (
            [_repair_and_render(rules, template, **row) for row in b.to_pylist()]
            for b in batches
        )
        return pa.concat_arrays(
            [pa.array(batch, _REPAIRED_ARROW_TYPE) for batch in repaired]
        )

    def count_edits(edit: str, alias: str) -> Column:
        edited_turns = F.filter(
            "repaired.turns", lambda turn: turn["edit"].contains(edit)
        )
        return F.size(edited_turns).cast("long").alias(alias)

    repaired_col = F.arrow_udf(repair_parts, _REPAIRED_SCHEMA)(
        "entries", "source", "target"
    )
    return parts_df.withColumn("repaired", repaired_col).select(
        "conv_id",
        "part",
        "n_parts",
        F.size("entries").cast("long").alias("n_turns"),
        "repaired.cost",
        count_edits("merge", "n_merged"),
        count_edits("relabel", "n_relabelled"),
        count_edits("insert", "n_inserted"),
        "repaired.turns",
        "repaired.text",
        "repaired.reply_spans",
    )


def _split_conversations(
    entries_df: DataFrame, rules: TurnRules, max_turns: int
) -> DataFrame:
    """Return each part's sorted ``entries``, ``source`` state and ``target`` (null if last)."""
    sorted_entries = F.sort_array(F.collect_list("entry")).alias("entries")

    def aggregate_single_part(df: DataFrame) -> DataFrame:
        part_exprs = (
            "0L AS part",
            "1L AS n_parts",
            "0L AS source",
            "bigint(NULL) AS target",
        )
        return df.groupBy("conv_id").agg(sorted_entries).selectExpr("*", *part_exprs)

    # Wrap the nullable ID in a struct to get a join key that is never null.
    entries_df = entries_df.withColumn("conversation", F.struct("conv_id"))
    turn_counts_df = entries_df.groupBy("conversation").count()
    oversized_df = materialize(turn_counts_df.filter(F.col("count") > max_turns))
    if oversized_df.isEmpty():
        return aggregate_single_part(entries_df)

    flagged_df = lookup(entries_df, oversized_df, ["conversation"], "entry", "left")
    ranked_df = with_row_ids(flagged_df.filter(F.col("count").isNotNull()), "row")
    ranked_df = with_global_rank(ranked_df, "rank", "conv_id", "entry", "row")
    min_ranks_df = materialize(
        ranked_df.groupBy("conversation").agg(F.min("rank").alias("first"))
    )
    parts_df = materialize(
        lookup(ranked_df, min_ranks_df, ["conversation"], "rank")
        .groupBy(
            "conversation", "conv_id", F.expr(f"(rank - first) DIV {max_turns} AS part")
        )
        .agg(sorted_entries)
    )
    split_df = parts_df.join(
        _find_boundary_states(parts_df, rules), ["conversation", "part"]
    ).drop("conversation")
    return aggregate_single_part(
        flagged_df.filter(F.col("count").isNull())
    ).unionByName(split_df)


def _find_boundary_states(parts_df: DataFrame, rules: TurnRules) -> DataFrame:
    """Find each part's entry and exit states in the minimum-cost repair of its conversation."""

    def compute_cost_matrices(roles: pa.Array) -> pa.Array:
        steps = (rules.costs(part_roles.as_py()) for part_roles in roles)
        states = range(len(rules.states))
        matrices = [
            [_viterbi_forward(costs, source)[0] for source in states] for costs in steps
        ]
        return pa.array(matrices, pa.list_(pa.list_(pa.float64())))

    def resolve_boundaries(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        *path, _ = _find_min_cost_path(rules, table["costs"].to_pylist(), 0, None)
        columns = {
            "n_parts": [len(path)] * len(path),
            "source": path,
            "target": [*path[1:], None],
        }
        return pa.table(
            {"conversation": table["conversation"], "part": table["part"], **columns}
        )

    costs_col = F.arrow_udf(compute_cost_matrices, "array<array<double>>")(
        "entries.role"
    )
    schema_df = parts_df.selectExpr(
        "conversation", "part", "part n_parts", "part source", "part target"
    )
    costs_df = parts_df.select("conversation", "part", costs_col.alias("costs"))
    return costs_df.groupBy("conversation").applyInArrow(
        resolve_boundaries, schema_df.schema
    )


def _viterbi_forward(
    steps: Sequence[CostMatrix], source: int
) -> tuple[Sequence[float], list[Sequence[int]]]:
    """Return the minimum cost of ending in each state, and the backpointers for each step."""
    states = range(len(steps[0]))
    totals, backpointers = [
        0.0 if state == source else math.inf for state in states
    ], []
    for costs in steps:
        best = [
            min((totals[src] + costs[src][dst], src) for src in states)
            for dst in states
        ]
        totals, predecessors = zip(*best, strict=True)
        backpointers.append(predecessors)
    return totals, backpointers


def _find_min_cost_path(
    rules: TurnRules, steps: Sequence[CostMatrix], source: int, target: int | None
) -> list[int]:
    """Return the optimal state path from ``source`` to ``target``, or the best ending if None."""
    totals, backpointers = _viterbi_forward(steps, source)
    if target is None:
        target = min(
            range(len(totals)), key=lambda end: totals[end] + rules.endings[end].cost
        )
    path = [target]
    for predecessors in reversed(backpointers):
        path.append(predecessors[path[-1]])
    return path[::-1]


def _iter_edits(
    rules: TurnRules, entries: list[dict], path: list[int], is_last: bool
) -> Iterator[tuple[float, int | None, str, str, str]]:
    """Yield (cost, turn number, role, edit, text) for each turn and insertion on a state path."""
    for entry, source, target in zip(entries, path, path[1:], strict=False):
        move = rules.moves[entry["role"]][source][target]
        yield from ((0.0, None, role, "insert", "") for role in move.inserted)
        yield move.cost, entry["turn"], rules.states[target], move.edit, entry["text"]
    for role in rules.endings[path[-1]].inserted if is_last else ():
        yield rules.insert_cost, None, role, "insert", ""


def _repair_and_render(
    rules: TurnRules,
    template: ChatTemplate,
    entries: list[dict],
    source: int,
    target: int | None,
) -> dict:
    """Apply the minimum-cost repair to one part between two states and render the result."""
    path = _find_min_cost_path(
        rules, rules.costs([entry["role"] for entry in entries]), source, target
    )
    total_cost = 0.0
    turns = []
    segments = []
    spans = []
    length = 0
    for cost, turn, role, edit, text in _iter_edits(
        rules, entries, path, is_last=target is None
    ):
        closing = template.closing if turns or source else ""
        prefix = (
            template.joiner
            if "merge" in edit
            else closing + template.opening.format(role=role)
        )
        text = template.escaped(text)
        total_cost = total_cost + cost
        length = length + len(prefix) + len(text)
        turns.append({"turn": turn, "role": role, "edit": edit})
        segments += [prefix, text]
        if role == rules.last and text:
            spans.append({"start": length - len(text), "end": length})
    if target is None:
        segments.append(template.closing)
    return {
        "cost": total_cost,
        "turns": turns,
        "text": "".join(segments),
        "reply_spans": spans,
    }
