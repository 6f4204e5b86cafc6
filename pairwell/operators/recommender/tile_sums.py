"""NumPy kernels that compute one tile of the scoring matrix product.

This module has no imports from the package, so it can be pickled by value and sent to executors.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SCHEMA = "user_id bigint, item_id bigint, weighted_sum double, weight double, candidates bigint"
ANSWER_SCHEMA = (
    "user_id bigint, item_id bigint, weighted_sum double, weight bigint, n_contributors bigint,"
    " pref double, via_item_id bigint, via_pref double, via_n bigint"
)

# Tiles are aggregated in batches of users to bound memory regardless of the output size.
# With short profiles, each product becomes its own sum and uses over 100 bytes of working memory.
_STEP_PRODUCTS = 250_000
# The top-k buffer reads this many rows at a time and is pruned when it exceeds this size.
_SHORTLIST_ROWS = 250_000
# A dense matrix is used only if it has at most this many entries per product.
_ROOM_PER_PRODUCT = 4
# Number of dense matrix multiplication operations that take as long as one sparse scalar product.
_DENSE_SPEEDUP = 256
# Scores beyond this many half stars from 0 are treated as ties, which only retains extra rows.
_RANK_RANGE = 1_000


class TopKSpec(NamedTuple):
    """Limits a tile's output to the sums that can rank in the top ``size`` per user or item.

    ``per`` is ``user_id`` or ``item_id``. Sums are ranked by half-star score, rounded with
    ``tie_tolerance``, and then by weight. All ties at the cutoff are kept, unless ``then_by`` names
    the other id column, in which case only the ``size`` tied rows with the smallest ids are kept.
    """

    per: str
    size: int
    tie_tolerance: float
    then_by: str | None = None


class _Entries(NamedTuple):
    """COO entries: ratings ``(user, rated item, pref)`` or cells ``(target, rated item, count)``."""

    ids: np.ndarray
    vias: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, tile: pa.Table, ids: str, value_col: str) -> "_Entries":
        row_indices = pc.list_parent_indices(tile[ids])
        columns = (
            pc.list_flatten(tile[ids]),
            row_indices,
            pc.list_flatten(tile[value_col]),
        )
        return cls(*(column.to_numpy() for column in columns))

    def take(self, indices: np.ndarray) -> "_Entries":
        return _Entries(*(column[indices] for column in self))


class _Rows(NamedTuple):
    """A tile's model rows in a CSR-style layout. ``targets`` are indices into ``item_ids``."""

    item_ids: np.ndarray
    targets: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, tile: pa.Table) -> "_Rows":
        encoded = pc.dictionary_encode(
            pc.list_flatten(tile["targets"])
        ).combine_chunks()
        columns = encoded.dictionary, encoded.indices, pc.list_flatten(tile["counts"])
        lengths = (
            pc.list_value_length(tile["targets"])
            .fill_null(0)
            .to_numpy()
            .astype(np.int64)
        )
        return cls(
            *(column.to_numpy() for column in columns), _offsets(lengths), lengths
        )


def sum_tile(tile: pa.Table, shortlist: TopKSpec | None) -> Iterator[pa.RecordBatch]:
    """Aggregate a tile whose rows pair ``users`` and ``prefs`` with ``targets`` and ``counts``.

    Sums without a positive weight are dropped. Summing ``candidates`` per user (or per item, if
    ``shortlist`` is per item) gives the number of rows before top-k pruning.
    """
    ratings = _Entries.of(tile, "users", "prefs")
    cells = _Rows.of(tile)
    # Free the packed arrays, which would otherwise stay in memory alongside their copies.
    del tile
    _release_memory()
    batches = _iter_sum_batches(ratings, cells)
    del ratings, cells
    yield from _stream_top_k(batches, shortlist) if shortlist else batches
    _release_memory()


def answer_tile(tile: pa.Table) -> Iterator[pa.RecordBatch]:
    """Aggregate a tile for requested pairs only, given as extra ``(askers, item_id)`` rows.

    Requests that match no model cell are dropped. ``pref`` is the user's own rating of the item, if
    any. The ``via_`` columns describe the largest product, with ties broken by the smaller id.
    """
    ratings = _Entries.of(tile, "users", "prefs")
    cells = _Rows.of(tile)
    row_items = tile["item_id"].to_numpy()
    ratings = ratings.take(np.lexsort((row_items[ratings.vias], ratings.ids)))
    targets, starts, lengths = _index_requests(tile, ratings.ids, cells.item_ids)
    del tile
    if not len(targets):
        return
    # Key cells by (target, row) so that each batch searches only the key range of its targets.
    n_rows = len(row_items)
    keys = cells.targets.astype(np.int64) * n_rows + np.repeat(
        np.arange(n_rows), cells.lengths
    )
    item_ids = cells.item_ids
    counts = cells.counts[np.argsort(keys)]
    keys.sort()
    del cells
    split_points = np.flatnonzero(np.diff(_offsets(lengths) // _STEP_PRODUCTS)) + 1
    for batch in np.split(np.arange(len(targets)), split_points):
        request_idx = np.repeat(batch, lengths[batch])
        rating_idx = _expand_ranges(starts[batch], lengths[batch])
        lookup_keys = targets[request_idx] * n_rows + ratings.vias[rating_idx]
        low, high = np.searchsorted(keys, (targets[batch[[0, -1]]] + [0, 1]) * n_rows)
        cell_idx = (
            pc.index_in(lookup_keys, pa.array(keys[low:high])).fill_null(-1).to_numpy()
        )
        if len(matched := np.flatnonzero(cell_idx >= 0)):
            request_idx = request_idx[matched]
            terms = ratings.take(rating_idx[matched])
            group_starts = np.flatnonzero(np.diff(request_idx, prepend=-1))
            items = item_ids[targets[request_idx[group_starts]]]
            terms = terms._replace(vias=row_items[terms.vias])
            yield _aggregate_request_terms(
                items, group_starts, terms, counts[low + cell_idx[matched]]
            )


def _index_requests(
    tile: pa.Table, raters: np.ndarray, item_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each request's target and the start and length of its user's run in sorted ``raters``.

    Requests are sorted by target, and those for items not in ``item_ids`` are dropped.
    """
    users = pc.list_flatten(tile["askers"]).to_numpy()
    row_targets = (
        pc.index_in(tile["item_id"], pa.array(item_ids)).fill_null(-1).to_numpy()
    )
    targets = row_targets[pc.list_parent_indices(tile["askers"]).to_numpy()].astype(
        np.int64
    )
    order = np.lexsort((users, targets))[np.count_nonzero(targets < 0) :]
    starts, ends = (
        np.searchsorted(raters, users[order], side) for side in ("left", "right")
    )
    return targets[order], starts, ends - starts


def _aggregate_request_terms(
    items: np.ndarray, group_starts: np.ndarray, terms: _Entries, counts: np.ndarray
) -> pa.RecordBatch:
    """Aggregate ratings and counts into one row per request, delimited by ``group_starts``."""
    sizes = np.diff(group_starts, append=len(counts))
    products = counts * terms.values
    max_idx = np.flatnonzero(
        products == np.repeat(np.maximum.reduceat(products, group_starts), sizes)
    )
    top_term_idx = max_idx[np.searchsorted(max_idx, group_starts)]
    own_prefs = np.where(terms.vias == np.repeat(items, sizes), terms.values, np.nan)
    return pa.record_batch(
        {
            "user_id": terms.ids[group_starts],
            "item_id": items,
            # Adding 0.0 normalizes a negative zero sum to positive zero.
            "weighted_sum": np.add.reduceat(products, group_starts) + 0.0,
            "weight": np.add.reduceat(counts, group_starts).astype(np.int64),
            "n_contributors": sizes,
            "pref": pa.array(
                np.fmax.reduceat(own_prefs, group_starts), from_pandas=True
            ),
            "via_item_id": terms.vias[top_term_idx],
            "via_pref": terms.values[top_term_idx],
            "via_n": counts[top_term_idx].astype(np.int64),
        }
    )


def _iter_sum_batches(ratings: _Entries, cells: _Rows) -> Iterator[pa.RecordBatch]:
    for batch in _iter_user_batches(
        ratings, cells.lengths, np.minimum.reduceat(cells.targets, cells.starts)
    ):
        aggregate = (
            _sum_single_user if batch.ids[0] == batch.ids[-1] else _sum_user_batch
        )
        users, items, sums, weights = aggregate(batch, cells)
        yield pa.record_batch(
            {
                "user_id": users,
                "item_id": cells.item_ids[items],
                "weighted_sum": sums,
                "weight": weights,
                "candidates": np.ones_like(users),
            }
        )


def _sum_single_user(ratings: _Entries, cells: _Rows) -> tuple[np.ndarray, ...]:
    """Accumulate one user's sums row by row, so memory scales with targets, not profile length."""
    sums, weights = np.zeros((2, len(cells.item_ids)))
    for via, pref in zip(ratings.vias, ratings.values):
        row = slice(cells.starts[via], cells.starts[via] + cells.lengths[via])
        sums[cells.targets[row]] += pref * cells.counts[row]
        weights[cells.targets[row]] += cells.counts[row]
    positive_idx = np.flatnonzero(weights > 0)
    return (
        np.full(len(positive_idx), ratings.ids[0]),
        positive_idx,
        sums[positive_idx],
        weights[positive_idx],
    )


def _sum_user_batch(ratings: _Entries, cells: _Rows) -> tuple[np.ndarray, ...]:
    """Compute the sums for a batch of users as one matrix product with the model rows they need."""
    row_idx, vias = _dictionary_encode(ratings.vias)
    lengths = cells.lengths[row_idx]
    cell_idx = _expand_ranges(cells.starts[row_idx], lengths)
    (user_ids, users), (targets, items) = _dictionary_encode(
        ratings.ids
    ), _dictionary_encode(cells.targets[cell_idx])
    users, items, sums, weights = _multiply(
        _Entries(users, vias, ratings.values),
        _Entries(
            items, np.repeat(np.arange(len(row_idx)), lengths), cells.counts[cell_idx]
        ),
    )
    return user_ids[users], targets[items], sums, weights


def _iter_user_batches(
    ratings: _Entries, lengths: np.ndarray, min_targets: np.ndarray
) -> Iterator[_Entries]:
    """Split the ratings into batches of users, grouping users with the same targets.

    A user with more than ``_STEP_PRODUCTS`` products gets a separate batch.
    """
    user_ranks = _rank_users_by_profile(ratings, min_targets)
    order = np.argsort(user_ranks, kind="stable")
    user_starts = np.flatnonzero(np.diff(user_ranks[order], prepend=-1))
    n_products = np.add.reduceat(lengths[ratings.vias[order]], user_starts)
    is_batch_start = (np.diff(_offsets(n_products) // _STEP_PRODUCTS) > 0) | (
        n_products[1:] > _STEP_PRODUCTS
    )
    return map(ratings.take, np.split(order, user_starts[1:][is_batch_start]))


def _rank_users_by_profile(ratings: _Entries, min_targets: np.ndarray) -> np.ndarray:
    """Return the rank of each rating's user, ordering by targets, then rated items, then prefs.

    Users with the same items have identical weights, and identical sums if their prefs also match.
    Keeping these duplicates adjacent makes output files and shuffle data compress well.
    """
    user_ids, users = _dictionary_encode(ratings.ids)
    target_keys = np.full(len(user_ids), min_targets.max())
    np.minimum.at(target_keys, users, min_targets[ratings.vias])
    item_hashes = np.random.default_rng(0).random(len(min_targets))[ratings.vias]
    item_keys = np.bincount(users, item_hashes)
    pref_keys = np.bincount(users, item_hashes * ratings.values)
    return np.argsort(np.lexsort((pref_keys, item_keys, target_keys)))[users]


def _multiply(ratings: _Entries, cells: _Entries) -> tuple[np.ndarray, ...]:
    """Return ``(users, items, sums, weights)`` for zero-based entries, with cells sorted by vias."""
    n_users, n_vias, n_items = (
        1 + int(codes.max()) for codes in (ratings.ids, cells.vias, cells.ids)
    )
    n_products = np.bincount(cells.vias)[ratings.vias].sum()
    fits_dense = (
        max(n_users * n_vias, n_vias * n_items, n_users * n_items)
        <= _ROOM_PER_PRODUCT * n_products
    )
    if fits_dense and n_users * n_vias * n_items <= _DENSE_SPEEDUP * n_products:
        flat_idx, sums, weights = _dense_product(
            ratings, cells, n_users, n_vias, n_items
        )
    else:
        flat_idx, sums, weights = _sparse_product(ratings, cells, n_users, n_items)
    positive_idx = np.flatnonzero(weights > 0)
    return (
        *np.divmod(flat_idx[positive_idx], n_items),
        sums[positive_idx],
        weights[positive_idx],
    )


def _dense_product(
    ratings: _Entries, cells: _Entries, users: int, vias: int, items: int
) -> tuple[np.ndarray, ...]:
    """Compute sums and weights for every flat index ``user * items + item`` with dense matrices."""
    (prefs, rated_mask), counts = np.zeros((2, users, vias)), np.zeros((vias, items))
    prefs[ratings.ids, ratings.vias] = ratings.values
    rated_mask[ratings.ids, ratings.vias] = 1
    counts[cells.vias, cells.ids] = cells.values
    return (
        np.arange(users * items),
        (prefs @ counts).ravel(),
        (rated_mask @ counts).ravel(),
    )


def _sparse_product(
    ratings: _Entries, cells: _Entries, users: int, items: int
) -> tuple[np.ndarray, ...]:
    """Compute sums and weights for at least the flat indices in use by scatter-adding products."""
    lengths = np.bincount(cells.vias)
    repeats = lengths[ratings.vias]
    cell_idx = _expand_ranges(_offsets(lengths)[ratings.vias], repeats)
    bins = np.repeat(ratings.ids * items, repeats) + cells.ids[cell_idx]
    counts = cells.values[cell_idx]
    if users * items > _ROOM_PER_PRODUCT * len(bins):
        flat_idx, bins = _dictionary_encode(bins)
    else:
        flat_idx = np.arange(users * items)
    sums = np.bincount(bins, np.repeat(ratings.values, repeats) * counts)
    return flat_idx, sums, np.bincount(bins, counts)


def _stream_top_k(
    batches: Iterator[pa.RecordBatch], shortlist: TopKSpec
) -> Iterator[pa.RecordBatch]:
    """Select top-k candidates in bounded memory, flushing if the pruned buffer is nearly full."""
    buffer = []
    for batch in batches:
        for start in range(0, len(batch), _SHORTLIST_ROWS):
            buffer.append(
                _prune_to_top_k(batch.slice(start, _SHORTLIST_ROWS), shortlist)
            )
            if sum(map(len, buffer)) > _SHORTLIST_ROWS:
                _merge(buffer, shortlist)
                if 4 * len(buffer[0]) > 3 * _SHORTLIST_ROWS:
                    yield buffer.pop()
    if buffer:
        _merge(buffer, shortlist)
        yield buffer.pop()


def _merge(buffer: list[pa.RecordBatch], shortlist: TopKSpec) -> None:
    """Merge the buffer into one top-k batch, in place so that each copy is freed immediately."""
    buffer[:] = [pa.concat_batches(buffer)]
    _release_memory()
    buffer[:] = [_prune_to_top_k(buffer[0], shortlist)]
    _release_memory()


def _prune_to_top_k(batch: pa.RecordBatch, shortlist: TopKSpec) -> pa.RecordBatch:
    """Keep each group's top-k candidates. One row per group holds its ``candidates`` total."""
    _, group_ids = _dictionary_encode(batch[shortlist.per].to_numpy())
    top_idx = _top_k_indices(batch, group_ids, shortlist)
    totals = np.bincount(group_ids, batch["candidates"].to_numpy())
    first_idx = np.full(len(totals), len(top_idx))
    candidates = np.zeros_like(top_idx)
    np.minimum.at(first_idx, group_ids[top_idx], np.arange(len(top_idx)))
    candidates[first_idx] = totals
    return (
        batch.drop_columns("candidates")
        .take(top_idx)
        .append_column("candidates", candidates)
    )


def _top_k_indices(
    batch: pa.RecordBatch, owners: np.ndarray, shortlist: TopKSpec
) -> np.ndarray:
    """Return the row indices of the top-k candidates, given zero-based group ids in ``owners``."""
    sums, weights = (batch[name].to_numpy() for name in ("weighted_sum", "weight"))
    half_stars = np.ceil(
        np.floor(sums / weights * 10 + (0.5 + shortlist.tie_tolerance)) / 5
    )
    # Composite sort key: group, then whole half stars, then the weight as the fractional part.
    keys = half_stars + weights / (2 * weights.max(initial=1))
    keys = np.fmax(np.fmin(keys, _RANK_RANGE), -_RANK_RANGE) + 3 * _RANK_RANGE * owners
    group_sizes = np.bincount(owners)
    k = shortlist.size
    cutoffs = np.sort(keys)[np.cumsum(group_sizes) - np.minimum(group_sizes, k)][owners]
    keep_mask = keys >= cutoffs
    if shortlist.then_by:
        # Equal keys imply equal scores only within _RANK_RANGE, and never guarantee equal weights.
        tied = np.flatnonzero((keys == cutoffs) & (np.abs(half_stars) < _RANK_RANGE))
        tied = tied[np.bincount(owners[tied])[owners[tied]] > k]
        ids = batch[shortlist.then_by].to_numpy()
        keep_mask[
            tied[_excess_tie_indices(owners[tied], weights[tied], ids[tied], k)]
        ] = False
    return np.flatnonzero(keep_mask)


def _excess_tie_indices(
    owners: np.ndarray, weights: np.ndarray, ids: np.ndarray, size: int
) -> np.ndarray:
    """Return the indices of rows beyond the ``size`` smallest ids for each group and weight."""
    order = np.lexsort((ids, weights, owners))
    earlier, later = order[:-size], order[size:]
    return later[
        (owners[earlier] == owners[later]) & (weights[earlier] == weights[later])
    ]


def _release_memory() -> None:
    """Return freed memory to the OS; allocators would otherwise hold each worker at its peak usage.

    Arrow allocates from its default pool, and NumPy from the system heap.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each input value's index into them."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def _expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.repeat(starts - _offsets(lengths), lengths) + np.arange(lengths.sum())


def _offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges (the exclusive prefix sum of ``lengths``)."""
    return np.cumsum(lengths) - lengths
