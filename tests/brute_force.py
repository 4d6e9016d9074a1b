"""Brute-force reference implementations of graph and model metrics, used to verify the Spark operators."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np


def random_pairs(seed, accounts, edges, prefix="a"):
    rng = random.Random(seed)
    return [
        (f"{prefix}{rng.randrange(accounts)}", f"{prefix}{rng.randrange(accounts)}")
        for _ in range(edges)
    ]


def shortest_paths(pairs):
    """Run BFS from each account, returning the distance and shortest-path count to every reachable account."""
    successors = defaultdict(set)
    for sender, receiver in pairs:
        successors[sender].add(receiver)
    paths = {}
    for source in {account for pair in pairs for account in pair}:
        visited, frontier, hops = {}, Counter([source]), 0
        while frontier:
            visited |= {
                account: (hops, path_count) for account, path_count in frontier.items()
            }
            next_frontier = Counter()
            for account, path_count in frontier.items():
                next_frontier.update(
                    dict.fromkeys(successors[account] - visited.keys(), path_count)
                )
            frontier, hops = next_frontier, hops + 1
        paths[source] = visited
    return paths


def components(pairs):
    undirected_edges = [*pairs, *((receiver, sender) for sender, receiver in pairs)]
    return {
        account: min(reachable)
        for account, reachable in shortest_paths(undirected_edges).items()
    }


def strong_components(pairs):
    paths = shortest_paths(pairs)
    sccs = {
        account: [dst for dst in reachable if account in paths[dst]]
        for account, reachable in paths.items()
    }
    return {
        account: min(members) for account, members in sccs.items() if len(members) > 1
    }


def path_sums(pairs):
    """Return, per account, the number of accounts that reach it, their total distance, and its betweenness."""
    paths, sums = shortest_paths(pairs), {}
    for account, outgoing_paths in paths.items():
        upstream_paths = [
            reachable
            for source, reachable in paths.items()
            if source != account and account in reachable
        ]
        betweenness = sum(
            Fraction(reachable[account][1] * path_count, reachable[target][1])
            for reachable in upstream_paths
            for target, (hops, path_count) in outgoing_paths.items()
            if hops and reachable[account][0] + hops == reachable[target][0]
        )
        sums[account] = (
            len(upstream_paths),
            sum(reachable[account][0] for reachable in upstream_paths),
            float(betweenness),
        )
    return sums


def roc_auc(rows):
    """Return the fraction of (positive, negative) pairs ranked correctly by score, counting ties as half."""
    positives, negatives = (
        Counter(row["score"] for row in rows if row["label"] == label)
        for label in (1, 0)
    )
    concordant_pairs = sum(
        pos_count
        * neg_count
        * (1 if pos_score > neg_score else 0.5 if pos_score == neg_score else 0)
        for pos_score, pos_count in positives.items()
        for neg_score, neg_count in negatives.items()
    )
    return (
        concordant_pairs / (positives.total() * negatives.total())
        if positives and negatives
        else None
    )


def log_loss(margins):
    return np.logaddexp(0, -margins).mean()


def hinge_loss(margins):
    return np.maximum(0, 1 - margins).mean()


def compute_min_loss(loss_fn, x, labels):
    """Return the minimum loss of a linear model. Hinge loss is approximated by increasingly sharp logistic losses."""
    signed_x = (
        np.column_stack([np.ones(len(labels)), x / x.std(0).clip(1e-12)])
        * (2 * labels - 1)[:, None]
    )
    weights = np.zeros(signed_x.shape[1])
    for offset, sharpness in (
        [(0, 1)] if loss_fn is log_loss else [(1, 3**power) for power in range(6)]
    ):
        for _ in range(20):
            weights = _newton_step(signed_x * sharpness, offset * sharpness, weights)
    return loss_fn(signed_x @ weights)


def _newton_step(signed_x, offset, weights):
    error_prob = np.exp(-np.logaddexp(0, signed_x @ weights - offset))
    hessian = signed_x.T @ (signed_x * (error_prob * (1 - error_prob))[:, None])
    neg_gradient = signed_x.T @ error_prob
    damping_terms = (10.0**power * np.eye(len(weights)) for power in range(-4, 10))
    candidates = (
        weights + np.linalg.solve(hessian + damping, neg_gradient)
        for damping in damping_terms
    )
    return min(
        candidates, key=lambda candidate: log_loss(signed_x @ candidate - offset)
    )
