"""Score partners within a task so that only the top candidate pairs are emitted as rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Member IDs are below 2**40, leaving the upper bits for the member's index within a batch.
_MEMBER_BITS = 40
_GROUPS_PER_PRODUCT = 2048


def best_of_lists(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each member's top-``k`` candidates from partner lists sorted by member.

    Each input row has a ``member``, its ``profile``, its ``reach`` (the most that large groups can
    add to a score), a ``weight``, and a ``partners`` list with optional parallel ``priors`` and
    ``profiles`` lists. Partners with a negative total weight are excluded.
    """
    carryover = []
    for batch in batches:
        batch = (
            pa.Table.from_batches([*carryover, batch]).combine_chunks().to_batches()[0]
        )
        members = batch["member"].to_numpy()
        last_member_start = int(np.searchsorted(members, members[-1]))
        carryover = [batch[last_member_start:]]
        if last_member_start:
            yield _top_k_partners(batch[:last_member_start], k)
    yield from (_top_k_partners(batch, k) for batch in carryover)


def best_of_tiles(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``depth`` candidates in ``others`` for each profile in ``owners``.

    Both columns list profiles in a ``group``. A pair is counted only in its first shared group.
    """
    for batch in batches:
        for group, queries, candidates in zip(
            batch["group"], batch["owners"], batch["others"]
        ):
            shared_weights, is_duplicate = _compute_profile_overlaps(
                queries.values, candidates.values, group.as_py()
            )
            scores = np.where(
                is_duplicate,
                -1,
                shared_weights + candidates.values.field("prior").to_numpy(),
            )
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :depth]
            row, rank = np.nonzero(np.take_along_axis(scores, top_indices, 1) >= 0)
            column = top_indices[row, rank]
            yield pa.record_batch(
                {
                    "profile": queries.values.field("profile").take(row),
                    "partner": candidates.values.field("profile").take(column),
                    "score": scores[row, column],
                    "shared": shared_weights[row, column],
                }
            )


def _compute_profile_overlaps(
    queries: pa.Array, candidates: pa.Array, group: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise shared weights and a mask of the pairs sharing a group before ``group``."""
    sides = [
        (
            len(lists),
            lists.value_parent_indices().to_numpy(),
            lists.flatten().to_numpy(),
        )
        for lists in (queries.field("groups"), candidates.field("groups"))
    ]
    common_groups, indices, _ = np.intersect1d(
        sides[0][2], sides[1][2], return_indices=True
    )
    weights = queries.field("weights").flatten().to_numpy()[indices]
    shared_weights, earlier_overlaps = np.zeros((2, len(queries), len(candidates)))
    for start in range(0, len(common_groups), _GROUPS_PER_PRODUCT):
        chunk = common_groups[start : start + _GROUPS_PER_PRODUCT]
        matrices = []
        for size, rows, groups in sides:
            in_chunk = np.isin(groups, chunk)
            matrices.append(np.zeros((size, len(chunk))))
            matrices[-1][rows[in_chunk], np.searchsorted(chunk, groups[in_chunk])] = 1
        left, right = matrices
        shared_weights += (
            left * weights[start : start + _GROUPS_PER_PRODUCT]
        ) @ right.T
        earlier_overlaps += left[:, chunk < group] @ right[:, chunk < group].T
    return shared_weights.astype(np.int64), earlier_overlaps > 0


def _top_k_partners(batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
    rows = np.repeat(
        np.arange(len(batch)), batch["partners"].value_lengths().to_numpy()
    )

    def flatten_column(name: str) -> np.ndarray:
        has_column = name in batch.schema.names
        return (
            batch[name].flatten().to_numpy()
            if has_column
            else np.zeros(len(rows), np.int64)
        )

    partners = flatten_column("partners")
    profiles = flatten_column("profiles")
    member_idx = np.unique(batch["member"].to_numpy(), return_inverse=True)[1][rows]
    pair_keys = member_idx << _MEMBER_BITS | partners
    order = np.argsort(pair_keys)
    starts = np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
    pair_idx = order[starts]
    scores = np.add.reduceat(batch["weight"].to_numpy()[rows[order]], starts)
    pair_idx, scores = (
        pair_idx[scores >= 0],
        (scores + flatten_column("priors")[pair_idx])[scores >= 0],
    )

    # The stable sort keeps ties in partner order. Downcasting the keys enables radix sort.
    keys = [scores.max(initial=0) - scores, member_idx[pair_idx]]
    rank_order = np.lexsort(
        [key.astype(np.min_scalar_type(key.max(initial=0))) for key in keys]
    )
    pair_idx = pair_idx[rank_order]
    scores = scores[rank_order]
    positions = np.arange(len(rank_order))
    kth_position = (
        np.maximum.accumulate(
            positions * (np.diff(member_idx[pair_idx], prepend=-1) != 0)
        )
        + k
        - 1
    )
    max_gain = batch["reach"].to_numpy()[rows[pair_idx]] * (profiles[pair_idx] > 0)
    may_enter_top_k = (max_gain > 0) & (
        scores + max_gain >= scores[np.minimum(kth_position, positions)]
    )
    keep_mask = (positions <= kth_position) | may_enter_top_k
    return pa.record_batch(
        {
            "member": batch["member"].take(rows[pair_idx[keep_mask]]),
            "profile": batch["profile"].take(rows[pair_idx[keep_mask]]),
            "partner": partners[pair_idx[keep_mask]],
            "partner_profile": profiles[pair_idx[keep_mask]],
            "score": scores[keep_mask],
        }
    )
