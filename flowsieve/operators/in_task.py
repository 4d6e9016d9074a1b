"""The array steps that operators run inside a task, always on a bounded share of the rows."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# These functions travel with their tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limits on how many starts are searched from at once. The others wait their turn.
_SEARCH_STEPS_IN_MEMORY = 2_000_000
_MAX_VISITED_FLAGS = 2**27


def _index_accounts(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The accounts in byte order, and both ends of every edge as positions in that list."""
    ends = pa.concat_arrays(
        edges["src"].chunks + edges["dst"].chunks
    ).dictionary_encode()
    order = pc.sort_indices(ends.dictionary)
    src, dst = np.split(np.argsort(order.to_numpy())[ends.indices.to_numpy()], 2)
    return ends.dictionary.take(order), src, dst


def _build_csr_adjacency(
    src: np.ndarray, dst: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Arrays in which account ``a`` pays ``targets[first[a]:first[a + 1]]``."""
    order = np.argsort(src * size + dst)
    return np.searchsorted(src[order], np.arange(size + 1)), dst[order]


def _chunk_batches(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            yield pa.Table.from_batches(held)
            held, count = [], 0
    if count:
        yield pa.Table.from_batches(held)


def _find_component_roots(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    root = np.arange(size)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, jumped := root[root]):
            root = jumped
        apart = root[left] != root[right]
        left = root[left[apart]]
        right = root[right[apart]]
    return root


def block_roots(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Pairs each account of a block of links with the smallest account that the block ties it to."""
    for links in _chunk_batches(batches, block_rows):
        names, left, right = _index_accounts(links)
        yield pa.record_batch(
            {
                "account": names,
                "root": names.take(_find_component_roots(left, right, len(names))),
            }
        )


class _BfsLevel(NamedTuple):
    """The (start, account) pairs at one distance, and the edges that lead to them from the level before.

    A start is given by its ``lane``, its position among the starts of the search. For each edge: the position
    of its pair ``before`` and ``after``, and its ``share`` of the shortest paths of the pair after it.
    """

    lane: np.ndarray
    account: np.ndarray
    before: np.ndarray | None = None
    after: np.ndarray | None = None
    share: np.ndarray | None = None


def _search(
    starts: np.ndarray, first: np.ndarray, targets: np.ndarray, seen: np.ndarray
) -> tuple[list[_BfsLevel], int]:
    """The levels of a breadth-first search from all starts at once, and the number of edges it followed.

    Several starts give no levels if these would take too much memory. ``seen`` has a flag for every pair,
    and is left clear. Paths are counted as logarithms, since their number can grow exponentially.
    """
    width = len(starts)
    lane = np.arange(width)
    account = starts
    log_paths = np.zeros(width)
    levels = [_BfsLevel(lane, starts)]
    marked = []
    steps = 0
    while len(account):
        marked.append(account * width + lane)
        seen[marked[-1]] = True
        fan_out = first[account + 1] - first[account]
        steps += fan_out.sum()
        if steps > _SEARCH_STEPS_IN_MEMORY and width > 1:
            levels = []
            break
        before = np.repeat(np.arange(len(account)), fan_out)
        edge = np.arange(len(before)) + (first[account + 1] - fan_out.cumsum())[before]
        pair = targets[edge] * width + lane[before]
        is_new = ~seen[pair]
        before, (pair, after) = before[is_new], np.unique(
            pair[is_new], return_inverse=True
        )
        arriving = log_paths[before]
        log_paths = np.full(len(pair), -np.inf)
        np.logaddexp.at(log_paths, after, arriving)
        account, lane = np.divmod(pair, width)
        levels.append(
            _BfsLevel(lane, account, before, after, np.exp(arriving - log_paths[after]))
        )
    seen[np.concatenate(marked)] = False
    return levels, steps


def _run_batched_bfs(
    starts: np.ndarray, first: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[list[_BfsLevel], int]]:
    """Covers the starts in order, with searches that are as wide as memory allows."""
    width = widest = max(1, min(len(starts), _MAX_VISITED_FLAGS // len(first)))
    seen = np.zeros(widest * len(first), dtype=bool)
    while len(starts):
        levels, steps = _search(starts[:width], first, targets, seen)
        if levels:
            yield levels, steps
            starts = starts[width:]
        width = max(1, min(widest, width * _SEARCH_STEPS_IN_MEMORY // (2 * steps)))


class _AccountAttributes(NamedTuple):
    """Per account, the columns of its edges that are described in ``path_search``."""

    src_feeders: np.ndarray
    src_feeder_hops: np.ndarray
    dst_drains: np.ndarray
    scale: np.ndarray
    tally: np.ndarray


def _accumulate_path_sums(
    sums: np.ndarray, levels: list[_BfsLevel], accounts: _AccountAttributes
) -> None:
    """Walks a search backwards and hands the accounts ``beyond`` each pair towards its start (Brandes, 2001)."""
    reach, distance, through, onward = sums
    starts, beyond = levels[0].account, np.zeros(0)
    scale = accounts.scale[starts].astype(float)
    first_slot = accounts.tally[starts] * len(accounts.tally)
    feeders = scale * accounts.src_feeders[starts]
    feeder_hops = scale * accounts.src_feeder_hops[starts]
    for hops in range(len(levels) - 1, 0, -1):
        lane, account, before, after, share = levels[hops]
        origins = (scale + feeders)[lane]
        slot = first_slot[lane] + account
        np.add.at(reach, slot, origins)
        np.add.at(distance, slot, origins * hops + feeder_hops[lane])
        np.add.at(through, slot, origins * beyond)
        handed_back = share * (1 + accounts.dst_drains[account] + beyond)[after]
        beyond = np.bincount(before, handed_back, len(levels[hops - 1].lane))
    through[first_slot + starts] += feeders * beyond
    onward[first_slot + starts] = beyond


def compute_region_path_sums(edges: pa.Table, max_steps: float = np.inf) -> pa.Table:
    """What the shortest paths from a region's starts add to each account, by the starts' tallies.

    The starts are the senders with a ``start_lot``. They are taken in its order until ``max_steps`` are
    spent. Exactly the lots below ``searched_to`` have then been done.
    """
    names, src, dst = _index_accounts(edges)
    accounts = _AccountAttributes(
        *np.zeros((len(_AccountAttributes._fields), len(names)), np.int64)
    )
    for name, values in accounts._asdict().items():
        values[dst if name.startswith("dst") else src] = edges[name].to_numpy()
    sums = np.zeros((4, (accounts.tally.max() + 1) * len(names)))
    lot = np.ones(len(names))
    lot[src] = edges["start_lot"].fill_null(1).to_numpy()
    starts = np.argsort(lot)[: np.count_nonzero(lot < 1)]
    lots = np.append(lot[starts], 1.0)
    done = 0
    spent = 0
    for levels, steps in _run_batched_bfs(
        starts, *_build_csr_adjacency(src, dst, len(names))
    ):
        _accumulate_path_sums(sums, levels, accounts)
        done = done + len(levels[0].lane)
        spent = spent + steps
        if spent >= max_steps and lots[done] > lots[done - 1]:
            break
    slots = np.flatnonzero(sums.any(axis=0))
    tally, account = np.divmod(slots, len(names))
    reach, distance, onward = np.rint(sums[[0, 1, 3]][:, slots]).astype(np.int64)
    return pa.table(
        {
            "account": names.take(account),
            "tally": tally,
            "reach_count": reach,
            "distance_sum": distance,
            "path_share": sums[2, slots],
            "onward": onward,
            "region": pa.repeat(edges["region"][0], len(slots)),
            "searched_to": np.full(len(slots), lots[done]),
        }
    )


def describe_networks(edges: pa.Table) -> pa.Table:
    """Per account of some whole networks: its network's name and counts, its degree, and its path sums."""
    names, src, dst = _index_accounts(edges)
    size, is_link = len(names), src != dst
    root = _find_component_roots(src, dst, size)
    degree = np.zeros(size, np.int64)
    np.add.at(degree, np.append(src, dst), np.tile(edges["txn_count"].to_numpy(), 2))
    pairs, directions = np.unique(
        np.minimum(src, dst) * size + np.maximum(src, dst), return_counts=True
    )
    counted = {
        "node_count": root,
        "edge_count": root[src],
        "two_way_pairs": root[pairs[directions == 2] // size],
    }
    return pa.table(
        {"account": names, "component_id": names.take(root), "degree": degree}
        | {
            name: np.bincount(networks, minlength=size)[root]
            for name, networks in counted.items()
        }
        | _compute_path_sums_with_leaves(src[is_link], dst[is_link], size)
    )


def _compute_path_sums_with_leaves(
    src: np.ndarray, dst: np.ndarray, size: int
) -> dict[str, np.ndarray]:
    """Folds leaves as ``centrality`` does. The path share comes as a searched part and a part from the drains."""
    ends = np.append(src, dst)
    others = np.append(dst, src)
    anchor, last = np.full(size, size), np.full(size, -1)
    np.minimum.at(anchor, ends, others)
    np.maximum.at(last, ends, others)
    is_leaf = anchor == last
    anchor = anchor[is_leaf]
    pays, is_paid = (np.bincount(end, minlength=size)[is_leaf] for end in (src, dst))
    feeders, drains, two_way = (
        np.bincount(anchor, kind, size) for kind in (pays, is_paid, pays * is_paid)
    )
    is_core = ~is_leaf[src] & ~is_leaf[dst]
    sums = np.zeros((4, size))
    accounts = _AccountAttributes(
        feeders, feeders, drains, np.ones(size), np.zeros(size, np.int64)
    )
    for levels, _ in _run_batched_bfs(
        np.unique(src[is_core]), *_build_csr_adjacency(src[is_core], dst[is_core], size)
    ):
        _accumulate_path_sums(sums, levels, accounts)
    reach, distance = np.rint(sums[:2] + feeders).astype(np.int64)
    drained = reach * drains.astype(float) - two_way
    distance[is_leaf] = is_paid * (distance[anchor] + reach[anchor] + 1 - 2 * pays)
    reach[is_leaf] = is_paid * (reach[anchor] + 1 - pays)
    return {
        "reach_count": reach,
        "distance_sum": distance,
        "searched_share": sums[2],
        "drained_share": drained,
    }


def _dfs_postorder(
    start: int, first: list[int], targets: list[int], visited: list[bool]
) -> list[int]:
    """The unvisited accounts that ``start`` reaches, in the order that a depth-first search leaves them."""
    order, stack = [], [(start, False)]
    while stack:
        account, is_leaving = stack.pop()
        if is_leaving:
            order.append(account)
        elif not visited[account]:
            visited[account] = True
            stack.append((account, True))
            stack.extend(
                (target, False)
                for target in targets[first[account] : first[account + 1]]
            )
    return order


def region_cycles(edges: pa.Table) -> pa.Table:
    """A region's strongly connected sets of two or more accounts, each named by its smallest (Sharir, 1981)."""
    names, src, dst = _index_accounts(edges)
    size = len(names)
    forward = [
        *(part.tolist() for part in _build_csr_adjacency(src, dst, size)),
        [False] * size,
    ]
    backward = [
        *(part.tolist() for part in _build_csr_adjacency(dst, src, size)),
        [False] * size,
    ]
    finished = [
        account for start in range(size) for account in _dfs_postorder(start, *forward)
    ]
    group = np.full(size, -1)
    for start in reversed(finished):
        members = _dfs_postorder(start, *backward)
        if len(members) > 1:
            group[members] = min(members)
    return pa.table(
        {"account": names.filter(group >= 0), "group_id": names.take(group[group >= 0])}
    )
