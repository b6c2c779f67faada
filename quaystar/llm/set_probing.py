"""Per-task logic of the Jaccard join: one pack of sets probes the inverted index of another."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quaystar.llm.arrays import lengths_to_offsets, run_bounds


@dataclass(frozen=True)
class Pack:
    """A block of weighted sets. Set i is `bounds[i]:bounds[i + 1]` of `tokens` and `weights`."""

    doc_ids: np.ndarray
    families: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray
    tokens: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, records: pa.StructArray) -> "Pack":
        doc_ids, families, sizes, tokens, weights = records.flatten()
        offsets = tokens.offsets.to_numpy()
        scalar_columns = (column.to_numpy() for column in (doc_ids, families, sizes))
        flattened_columns = (
            column.flatten().to_numpy() for column in (tokens, weights)
        )
        return cls(*scalar_columns, offsets - offsets[0], *flattened_columns)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), np.diff(self.bounds))

    def reaches(self, percent: int) -> np.ndarray:
        """Return, per set and token, the maximum size of a match that shares no earlier token."""
        set_indices = self.owners()
        cumulative_weights = lengths_to_offsets(self.weights)
        suffix_weights = (
            cumulative_weights[self.bounds[1:]][set_indices] - cumulative_weights[:-1]
        )
        return suffix_weights * (100 + percent) // percent - self.sizes[set_indices]


class SkipIndex:
    """Inverted index from token to sets, with postings sorted by descending maximum match size."""

    def __init__(self, pack: Pack, percent: int):
        neg_max_sizes = -pack.reaches(percent)
        order = np.lexsort((neg_max_sizes, pack.tokens))
        offsets = run_bounds(pack.tokens[order]).tolist()
        self.sets = pack.owners()[order]
        self.shortfalls = neg_max_sizes[order]
        self.lists = dict(
            zip(
                pack.tokens[order[offsets[:-1]]].tolist(),
                map(slice, offsets, offsets[1:]),
            )
        )

    def holding(self, token: int) -> np.ndarray:
        return self.sets[self.lists[token]]

    def reaching(self, token: int, size: int) -> np.ndarray:
        """Return the prefix of the posting list that passes the positional filter for `size`."""
        end = np.searchsorted(self.shortfalls[self.lists[token]], -size, "right")
        return self.holding(token)[:end]


def find_similar_sets(
    probes: Pack, indexed: Pack, percent: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (probe index, indices of similar sets, overlaps) for each probe set with candidates.

    A self-join yields each pair once. Overlaps are updated incrementally from the previous probe
    set, using the posting lists of the tokens in which the two differ, whenever that takes fewer
    tokens than recomputing them.
    """
    index = SkipIndex(indexed, percent)
    max_sizes = probes.reaches(percent)
    overlaps = np.zeros(len(indexed.sizes), np.int64)
    prev_weights = {}
    for probe_idx, size in enumerate(probes.sizes.tolist()):
        probe_slice = slice(probes.bounds[probe_idx], probes.bounds[probe_idx + 1])
        tokens = probes.tokens[probe_slice].tolist()

        candidates = np.zeros(len(indexed.sizes), bool)
        for token, max_size in zip(tokens, max_sizes[probe_slice].tolist()):
            if 100 * max_size < percent * size:
                break
            if token in index.lists:
                postings = index.reaching(token, size)
                candidates[postings[indexed.sizes[postings] <= max_size]] = True
        candidates = np.flatnonzero(
            candidates[:probe_idx] if probes is indexed else candidates
        )
        if not len(candidates):
            continue

        weights = {
            t: w
            for t, w in zip(tokens, probes.weights[probe_slice].tolist())
            if t in index.lists
        }
        changed_tokens = weights.keys() ^ prev_weights.keys()
        if len(changed_tokens) >= len(weights):
            overlaps[:], changed_tokens = 0, weights
        for token in changed_tokens:
            overlaps[index.holding(token)] += weights.get(token) or -prev_weights[token]
        prev_weights = weights

        candidate_overlaps = overlaps[candidates]
        is_similar = 100 * candidate_overlaps >= percent * (
            size + indexed.sizes[candidates] - candidate_overlaps
        )
        yield probe_idx, candidates[is_similar], candidate_overlaps[is_similar]


def find_spanning_links(
    probes: Pack, indexed: Pack, percent: int
) -> Iterator[tuple[int, int]]:
    """Return the edges of a spanning forest of the similarity graph over the packs' families."""
    families, family_indices = np.unique(
        np.append(indexed.families, probes.families), return_inverse=True
    )
    roots = np.arange(len(families))
    for probe_idx, matches, _ in find_similar_sets(probes, indexed, percent):
        merge_mask = np.zeros(len(families), bool)
        merge_mask[
            roots[family_indices[np.append(matches, len(indexed.families) + probe_idx)]]
        ] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    non_roots = np.flatnonzero(roots != np.arange(len(families)))
    return zip(families[roots[non_roots]].tolist(), families[non_roots].tolist())
