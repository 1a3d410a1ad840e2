"""Partition-local kernels for the iterative graph operators: contract the subgraph held by a single task."""

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce batches to about ``target_rows`` rows each, so memory use does not grow with partition size."""
    pending, row_count = [], 0
    for batch in batches:
        pending.append(batch)
        row_count += batch.num_rows
        if row_count >= target_rows:
            yield pa.concat_batches(pending)
            pending, row_count = [], 0
    if row_count:
        yield pa.concat_batches(pending)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that consecutive rows with the same ``key`` stay in one batch."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if len(other_key_idx := np.flatnonzero(keys != keys[-1])):
            yield pa.concat_batches([*pending, batch[: other_key_idx[-1] + 1]])
            pending = []
            batch = batch[other_key_idx[-1] + 1 :]
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def local_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Label each ``node`` in a batch of edges with the lowest-ranked node in its connected component."""
    ids = np.concatenate([edges["src"], edges["dst"]])
    ranks = np.concatenate([edges["src_rank"], edges["dst_rank"]])
    nodes, first_idx, inverse = np.unique(ids, return_index=True, return_inverse=True)
    by_rank = np.argsort(ranks[first_idx])
    parent = label_connected_components(
        len(nodes), *np.argsort(by_rank)[inverse].reshape(2, -1)
    )
    return pa.record_batch(
        {"node": nodes[by_rank], "component": nodes[by_rank][parent]}
    )


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, given undirected edges between ``src`` and ``dst``."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent


def local_paths(fragments: pa.RecordBatch) -> pa.RecordBatch:
    """Merge path fragments with matching ``head`` or ``tail`` keys, taking other columns from the first fragment.

    Fragment ``i`` has endpoints ``2i`` and ``2i + 1``. A walk enters at one and exits at the other.
    """
    count = fragments.num_rows
    keys = pa.concat_arrays([fragments["head"], fragments["tail"]]).take(
        np.arange(2 * count).reshape(2, -1).T.ravel()
    )
    matches = match_endpoints(keys)
    entries, walk_offsets = trace_walks(matches)
    first = entries[walk_offsets[:-1]]
    last = entries[walk_offsets[1:] - 1] ^ 1

    offsets = fragments["points"].offsets.to_numpy()
    starts = offsets[entries >> 1]
    sizes = np.diff(offsets)[entries >> 1]
    output_offsets = np.concatenate([[0], np.cumsum(sizes)])
    positions = np.arange(output_offsets[-1]) - np.repeat(output_offsets[:-1], sizes)
    is_reversed = entries & 1
    order = (
        np.repeat(starts + is_reversed * (sizes - 1), sizes)
        + np.repeat(1 - 2 * is_reversed, sizes) * positions
    )

    is_ring = matches[last] == first
    merged = {
        "head": keys.take(pa.array(first, mask=is_ring)),
        "tail": keys.take(pa.array(last, mask=is_ring)),
        "points": pa.ListArray.from_arrays(
            output_offsets[walk_offsets], fragments["points"].values.take(order)
        ),
        "is_ring": pa.array(is_ring),
    }
    return pa.record_batch(
        {
            name: merged[name] if name in merged else fragments[name].take(first >> 1)
            for name in fragments.schema.names
        }
    )


def local_reach(seeds: pa.Table, edges: pa.Table) -> pa.Table:
    """Return every ``(node, label)`` reachable from ``seeds`` along ``edges``, traversing one label at a time."""
    nodes = pc.unique(
        pa.chunked_array(
            [*edges["src"].chunks, *edges["dst"].chunks], edges["src"].type
        )
    )
    sources, targets = (
        pc.index_in(edges[column], nodes).to_numpy() for column in ("src", "dst")
    )
    order = np.argsort(sources, kind="stable")
    offsets = np.searchsorted(sources[order], np.arange(len(nodes) + 1)).tolist()
    targets = targets[order].tolist()
    starts = pa.table(
        {"label": seeds["label"], "start": pc.index_in(seeds["node"], nodes)}
    )
    starts = (
        starts.filter(pc.field("start").is_valid())
        .group_by("label")
        .aggregate([("start", "list")])
    )

    node_indices, counts = array("q"), []
    for start_nodes in starts["start_list"]:
        reached, stack = set(), start_nodes.as_py()
        while stack:
            node = stack.pop()
            unvisited = set(targets[offsets[node] : offsets[node + 1]]) - reached
            reached |= unvisited
            stack += unvisited
        node_indices.extend(reached)
        counts.append(len(reached))
    labels = starts["label"].take(np.repeat(np.arange(len(counts)), counts))
    return pa.table(
        {"node": nodes.take(np.frombuffer(node_indices, np.int64)), "label": labels}
    )


def match_endpoints(keys: pa.Array) -> np.ndarray:
    """For each endpoint, return the index of the other endpoint with the same key, or -1 if unmatched."""
    codes = keys.dictionary_encode().indices.fill_null(-1).to_numpy()
    order = np.argsort(codes, kind="stable")
    is_match = (codes[order[1:]] == codes[order[:-1]]) & (codes[order[1:]] >= 0)
    matches = np.full(len(codes), -1)
    matches[order[:-1][is_match]], matches[order[1:][is_match]] = (
        order[1:][is_match],
        order[:-1][is_match],
    )
    return matches


def trace_walks(matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the entry endpoints of all walks in traversal order, and the offsets of the walks.

    Unmatched heads are visited first to preserve direction.
    """
    unmatched = np.flatnonzero(matches < 0)
    starts = np.concatenate(
        [
            unmatched[unmatched % 2 == 0],
            unmatched[unmatched % 2 == 1],
            np.arange(0, len(matches), 2),
        ]
    )
    successors = matches.tolist()
    visited = bytearray(len(matches) // 2)
    entries, offsets = [], [0]
    for endpoint in starts.tolist():
        if not visited[endpoint >> 1]:
            while endpoint >= 0 and not visited[endpoint >> 1]:
                visited[endpoint >> 1] = 1
                entries.append(endpoint)
                endpoint = successors[endpoint ^ 1]
            offsets.append(len(entries))
    return np.array(entries, np.int64), np.array(offsets)
