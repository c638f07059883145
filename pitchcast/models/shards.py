"""Task-level operations on one shard of a problem too large for a single task: a subset of teams and their pairings.

Each shard owns its teams' strengths. A cross-shard pairing is replicated to both shards, so each can compute its own
teams' gradients once it has received their opponents' strengths. *Hubs*, teams with too many pairings for any shard,
have no owner: like home and rho they are *shared* parameters, whose gradients are summed across shards.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchcast.models.acceleration import MixingCoefficients, IterateHistory
from pitchcast.models.in_task import Problem, solve_subproblem
from pitchcast.models.likelihood import RATE_FLOOR, SufficientStats

_KEY_FIELDS = {"problem": pa.int32(), "shard": pa.int32()}
_FLOAT_LIST_TYPE = pa.list_(pa.float64())
SHARD_SCHEMA = pa.schema(
    _KEY_FIELDS | {"teams": pa.list_(pa.string()), "pairings": pa.binary()}
)
# `totals` are summed across a problem's shards: log-likelihood, team count, offence and defence sums, shared parameter
# sums, and iterate history products. `peaks` are aggregated with max: gap, step size and both maximum rates.
STATE_SCHEMA = pa.schema(
    _KEY_FIELDS
    | {
        "point": _FLOAT_LIST_TYPE,
        "memory": pa.binary(),
        "totals": _FLOAT_LIST_TYPE,
        "peaks": _FLOAT_LIST_TYPE,
    }
)
NUM_MAX_METRICS = 4
MESSAGE_SCHEMA = pa.schema(
    _KEY_FIELDS
    | {"sender": pa.int32(), "strengths": pa.binary(), "memory": pa.binary()}
)


class ShardCommand(NamedTuple):
    """Instructions for all shards of a problem in one iteration. If `mix` is None, they keep their initial estimate."""

    mix: MixingCoefficients | None
    shared: np.ndarray
    tamed: bool
    tolerance: float


class _Shard(NamedTuple):
    """A shard's pairings. Teams are indexed `own` first, then others by shard and name, then those listed in `hubs`.

    A replicated pairing is marked `counted` in only one shard, so the problem's totals include it once. Each row of
    `routes` holds a destination shard and an owned team whose strengths that shard needs.
    """

    own: np.ndarray
    hubs: np.ndarray
    sides: np.ndarray
    sums: np.ndarray
    counted: np.ndarray
    routes: np.ndarray

    def problem(self, tamed: bool) -> Problem:
        problem = Problem(self.sides.max() + 1, *self.sides, self.sums)
        return problem.tamed() if tamed else problem


def index_teams(pairings: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted team names and a 2 x N array of indices into them: home teams, then away teams."""
    names = pa.chunked_array(pairings["host"].chunks + pairings["guest"].chunks)
    teams = names.unique().sort()
    return teams, pc.index_in(names, teams).to_numpy().reshape(2, -1)


def pack_shard(pairings: pa.Table) -> pa.Table:
    """Serialize a shard's pairings into one row. The owner columns hold a shard ID, or -1 minus a hub's index."""
    pairings = pairings.sort_by([("host", "ascending"), ("guest", "ascending")])
    (teams, sides), key = (
        index_teams(pairings),
        pairings.select(list(_KEY_FIELDS)).slice(0, 1).to_pylist()[0],
    )
    owner = np.zeros(len(teams), np.int32)
    owner[sides] = [pairings[f"{role}_owner"].to_numpy() for role in ("host", "guest")]
    is_owned = owner == key["shard"]
    is_hub = owner < 0
    sort_order = np.lexsort((owner, is_hub, ~is_owned))
    local_index = np.argsort(sort_order).astype(np.int32)

    is_cross_shard = is_owned[sides] & ~(is_owned | is_hub)[sides[::-1]]
    shard = _Shard(
        own=is_owned.sum(),
        hubs=-1 - owner[sort_order][is_hub[sort_order]],
        sides=local_index[sides],
        sums=np.array([pairings[name].to_numpy() for name in SufficientStats._fields]),
        counted=(is_owned | is_hub)[sides[0]],
        routes=np.unique(
            np.column_stack(
                [owner[sides[::-1]][is_cross_shard], local_index[sides][is_cross_shard]]
            ),
            axis=0,
        ),
    )
    return pa.Table.from_pylist(
        [
            key
            | {"teams": teams.filter(is_owned), "pairings": _serialize_arrays(*shard)}
        ],
        SHARD_SCHEMA,
    )


def init_states(
    orders: Mapping[int, ShardCommand],
    levels: Mapping[int, float],
    shards: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Initialize strengths from mean goals for and against, assuming all opponents are at the problem's mean level."""
    for row in _iter_rows(shards):
        shard = _Shard(*_deserialize_arrays(row.pop("pairings")))
        weight, *goals = shard.problem(orders[row["problem"]].tamed).sums[:3]
        by_side = [weight, weight], goals, goals[::-1]
        total_weight, *goal_totals = (
            np.bincount(shard.sides.ravel(), np.ravel(values)) for values in by_side
        )
        point = (
            (
                np.log(np.maximum(goal_totals / total_weight, RATE_FLOOR))
                - levels[row["problem"]]
            )
            .T[: shard.own]
            .ravel()
        )
        row |= {
            "point": point,
            "memory": _serialize_arrays(
                shard.routes, *IterateHistory.empty(len(point))
            ),
        }
        yield pa.RecordBatch.from_pylist([row], STATE_SCHEMA)


def update_and_send_strengths(
    orders: Mapping[int, ShardCommand], states: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Update each shard's strengths, then send all of them to itself and the required subsets to other shards."""
    for state in _iter_rows(states):
        (routes, *history), mix = (
            _deserialize_arrays(state["memory"]),
            orders[state["problem"]].mix,
        )
        strengths = (
            np.array(state["point"])
            if mix is None
            else IterateHistory(*history).mixed(mix)
        ).reshape(-1, 2)
        messages = [
            {
                "shard": state["shard"],
                "strengths": strengths.tobytes(),
                "memory": state["memory"],
            }
        ]
        receivers, offsets = np.unique(routes[:, 0], return_index=True)
        for receiver, teams in zip(
            receivers, np.split(routes[:, 1], offsets)[1:], strict=True
        ):
            messages.append(
                {"shard": receiver, "strengths": strengths[teams].tobytes()}
            )
        header = {"problem": state["problem"], "sender": state["shard"]}
        yield pa.RecordBatch.from_pylist(
            [header | message for message in messages], MESSAGE_SCHEMA
        )


def solve_shard(
    orders: Mapping[int, ShardCommand], shard_table: pa.Table, message_table: pa.Table
) -> pa.Table:
    """Evaluate the likelihood at the received strengths and solve for the owned teams, holding all others fixed."""
    if not len(message_table):
        return STATE_SCHEMA.empty_table()
    messages = sorted(
        message_table.to_pylist(),
        key=lambda message: (message["sender"] != message["shard"], message["sender"]),
    )
    shard = _Shard(*_deserialize_arrays(shard_table["pairings"][0].as_py()))
    command = orders[messages[0]["problem"]]
    shared_indices = np.concatenate(
        [[0, 1], (2 + 2 * shard.hubs[:, None] + [0, 1]).ravel()]
    )
    received = [np.frombuffer(message["strengths"]) for message in messages]
    point = np.concatenate(
        [command.shared[:2], *received, command.shared[shared_indices[2:]]]
    )

    solution = solve_subproblem(
        shard.problem(command.tamed), point, shard.own, shard.counted, command.tolerance
    )
    history = IterateHistory(*_deserialize_arrays(messages[0]["memory"])[1:]).extended(
        received[0], solution.slopes, solution.step
    )
    shared_sums = np.zeros((len(solution.shares), len(command.shared)))
    shared_sums[:, shared_indices] = solution.shares[
        :, [0, 1, *range(len(point) - 2 * len(shard.hubs), len(point))]
    ]
    totals = [
        [solution.level, shard.own],
        received[0].reshape(-1, 2).sum(axis=0),
        shared_sums.ravel(),
        history.products(),
    ]
    state = {
        "point": received[0],
        "memory": _serialize_arrays(shard.routes, *history),
        "totals": np.concatenate(totals),
        "peaks": [solution.gap, history.stride(), *solution.top_rates],
    }
    return pa.Table.from_pylist([messages[0] | state], STATE_SCHEMA)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(len(batch)):
            yield batch.slice(index, 1).to_pylist()[0]


def _serialize_arrays(*arrays: np.ndarray) -> bytes:
    np.savez(buffer := io.BytesIO(), *arrays)
    return buffer.getvalue()


def _deserialize_arrays(data: bytes) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(data)).values())
