"""Sampled segmentations of whole texts into the pieces of a SentencePiece vocabulary.

Training on several segmentations of a text makes a model robust to how
words are split. This job draws ``k`` different segmentations of each text
without replacement, each with the probability that the lattice of pieces
gives it, by Gumbel top-k search: the best perturbed segmentation of a region
is an ordinary random draw; what is left of the region splits by the first
word that is segmented differently, each part with a perturbed bound below
the draw's; the part with the highest bound is opened next. The search needs
only the distribution of each word's segmentations, because no piece crosses
from one word into the next.

A piece's probability follows its rank in the vocabulary (Zipf's law), since
vocabularies built by merges carry ranks and no probabilities. Bytes stand in
for characters without a piece, so every text can be restored exactly.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketlens.llm import texts
from basketlens.llm.texts import TextBlock

_SPACE, _LINE_END = 0x20, 0x0A
_BLOCK_BYTES = 1 << 20
#: Bytes of distinct words whose lattice a worker keeps from block to block before it starts afresh.
_KEPT_BYTES = 1 << 20
#: Highest bits of a piece's key that find its place in the vocabulary.
_SLOT_BITS = 20
_SLOT_SHIFT = np.uint64(64 - _SLOT_BITS)
#: Ranks added before the logarithm, so that the first merges don't take nearly all of the probability.
_RANK_OFFSET = 100


class Vocabulary:
    """Pieces of a SentencePiece model as sorted byte keys; the word mark is a space."""

    def __init__(self, model_path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = model.vocab_size()
        self.byte_ids = np.full(256, -1, np.int64)
        pieces: list[tuple[bytes, int]] = []
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i)):
                pieces.append((piece.replace("▁", " ").encode(), i))
        if (self.byte_ids < 0).any() or any(b"\n" in p or b" " in p.lstrip(b" ") for p, _ in pieces):
            raise ValueError("the vocabulary needs all 256 bytes and no piece that joins words or lines")
        self.bytes: list[bytes] = [b""] * size
        for piece, i in pieces:
            self.bytes[i] = piece
        for byte, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([byte])
        data = np.frombuffer(b"".join(p for p, _ in pieces), np.uint8)
        ends = np.cumsum([len(p) for p, _ in pieces])
        starts = np.concatenate([[0], ends[:-1]])
        keys = texts.span_sums(texts.running_hash(data), starts, ends)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array([i for _, i in pieces])[order]
        self.lengths = np.unique(ends - starts)
        # Where the keys with the same highest bits begin, and how many of them there are at most.
        self.slots = np.full(1 << _SLOT_BITS, -1, np.int32)
        high, heads, sizes = np.unique(self.keys >> _SLOT_SHIFT, return_index=True, return_counts=True)
        self.slots[high] = heads
        self.per_slot = int(sizes.max(initial=0))
        weight = -np.log(np.arange(size) + _RANK_OFFSET)
        self.weight = weight - np.logaddexp.reduce(weight)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key in ``keys``, or -1."""
        place = self.slots[keys >> _SLOT_SHIFT]
        open_ = np.flatnonzero(place >= 0)
        for _ in range(self.per_slot):
            open_ = open_[self.keys[place[open_]] != keys[open_]]
            place[open_] += 1
            place[open_[place[open_] == len(self.keys)]] = -1
            open_ = open_[place[open_] >= 0]
        place[open_] = -1
        return place

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids were made from."""
        joined = b"".join([self.bytes[i] for i in ids.tolist()])
        return joined[1:].decode(errors="replace")


@dataclass
class Lattice:
    """All segmentations of some distinct words.

    Node ``roots[w]`` starts word w, and edges ``first[v]`` to ``first[v + 1]``
    leave node v. Edge e emits ``ids[e]`` and leads to ``targets[e]`` (-1: end
    of the word); ``reach`` rises from edge to edge, by the edge's
    probability, from its node's number to the next one's. ``beside`` is the
    probability of the other edges of its node.
    """

    roots: np.ndarray
    first: np.ndarray
    ids: np.ndarray
    targets: np.ndarray
    reach: np.ndarray
    log_prob: np.ndarray
    beside: np.ndarray


def build_lattice(data: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary) -> Lattice:
    """Lattice of the words ``data[bounds[i]:bounds[i + 1]]``."""
    n = len(data)
    end_of = np.repeat(bounds[1:], np.diff(bounds))
    opens = np.append((data & 0xC0) != 0x80, True)
    opens[bounds] = True
    at = np.flatnonzero(opens[:-1])
    char_end = np.append(at[1:], n)
    char_end = np.minimum(char_end, end_of[at])
    running = texts.running_hash(data)
    sources, targets, ids = [], [], []
    alone = np.zeros(n, bool)
    for length in vocabulary.lengths.tolist():
        at, char_end = at[at + length <= end_of[at]], char_end[at + length <= end_of[at]]
        if not len(at):
            break
        whole = opens[at + length]
        start = at[whole]
        place = vocabulary.find(texts.span_sums(running, start, start + length))
        hit = np.flatnonzero(place >= 0)
        start, last = start[hit], char_end[whole][hit]
        alone[start[last == start + length]] = True
        sources.append(start)
        targets.append(start + length)
        ids.append(vocabulary.ids[place[hit]])
    heads = np.flatnonzero(opens[:-1])
    head = np.repeat(heads, np.diff(np.append(heads, n)))
    spelled = np.flatnonzero(~alone[head])  # bytes of characters that have no piece of their own
    source = np.concatenate([*sources, spelled])
    target = np.concatenate([*targets, spelled + 1])
    piece = np.concatenate([*ids, vocabulary.byte_ids[data[spelled]]])
    order = np.argsort(source, kind="stable")
    source, target, piece = source[order], target[order], piece[order]
    done = target == end_of[source]
    # Total weight of each node's segmentations, from the words' ends backwards.
    total = np.full(n + 1, -np.inf)
    weight = vocabulary.weight[piece]
    level = end_of[source] - source
    longest = int(level.max(initial=0))
    by_level = np.argsort(level.astype(np.uint16) if longest < 1 << 16 else level, kind="stable")
    steps = np.concatenate([[0], np.cumsum(np.bincount(level, minlength=longest + 1))])
    score = np.empty(len(source))
    for a, b in zip(steps[:-1], steps[1:], strict=True):
        if a == b:
            continue
        edges = by_level[a:b]
        own = weight[edges] + np.where(done[edges], 0.0, total[target[edges]])
        node = source[edges]
        head = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
        total[node[head]] = np.logaddexp.reduceat(own, head)
        score[edges] = own
    log_prob = score - total[source]
    chance = np.exp(log_prob)
    share = np.concatenate([[0.0], np.cumsum(chance)])
    heads = np.concatenate([[0], np.cumsum(np.bincount(source, minlength=n + 1))])
    reach = source + np.minimum(share[1:] - share[heads[source]], 1.0)
    last = heads[1:][np.diff(heads) > 0] - 1
    reach[last] = source[last] + 1
    return Lattice(
        bounds[:-1], heads[:-1], piece.astype(np.int32), np.where(done, -1, target).astype(np.int32), reach, log_prob, _beside(source, chance)
    )


class WordLattices:
    """The lattice of all words met so far; most words of a block are in it already."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.keys, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.lattice = build_lattice(np.zeros(0, np.uint8), np.zeros(1, np.int64), self.vocabulary)

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of each word ``data[starts[i]:ends[i]]`` in ``lattice``, which takes in those that are new."""
        if len(self.lattice.first) > _KEPT_BYTES:
            self._forget()
        keys, example, word = np.unique(
            texts.span_keys(texts.running_hash(data), starts, ends), return_index=True, return_inverse=True
        )
        place = np.searchsorted(self.keys, keys)
        new = np.append(self.keys, np.uint64(0))[place] != keys
        new |= place == len(self.keys)
        if new.any():
            begins, sizes = starts[example[new]], (ends - starts)[example[new]]
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            distinct = data[np.arange(bounds[-1]) + np.repeat(begins - bounds[:-1], sizes)]
            numbers = len(self.lattice.roots) + np.arange(len(sizes))
            self.lattice = _joined(self.lattice, build_lattice(distinct, bounds, self.vocabulary))
            self.numbers = np.insert(self.numbers, place[new], numbers)
            self.keys = np.insert(self.keys, place[new], keys[new])
        return self.numbers[np.searchsorted(self.keys, keys)][word]


def _joined(one: Lattice, two: Lattice) -> Lattice:
    """Both lattices as one; the words of ``two`` are numbered after those of ``one``."""
    nodes, edges = len(one.first) - 1, len(one.ids)
    return Lattice(
        np.concatenate([one.roots, two.roots + nodes]),
        np.concatenate([one.first[:-1], two.first + edges]),
        np.concatenate([one.ids, two.ids]),
        np.concatenate([one.targets, np.where(two.targets < 0, -1, two.targets + nodes).astype(np.int32)]),
        np.concatenate([one.reach, two.reach + nodes]),
        np.concatenate([one.log_prob, two.log_prob]),
        np.concatenate([one.beside, two.beside]),
    )


def _beside(source: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Probability of the other edges of each edge's node, exact also where one edge has nearly all of it.

    ``source`` rises, so the edges of a node stand together.
    """
    if not len(source):
        return chance
    heads = np.flatnonzero(np.concatenate([[True], source[1:] != source[:-1]]))
    sizes = np.diff(np.append(heads, len(source)))
    top = np.flatnonzero(chance == np.repeat(np.maximum.reduceat(chance, heads), sizes))
    top = top[np.concatenate([[True], source[top[1:]] != source[top[:-1]]])]  # one of equals
    small = chance.copy()
    small[top] = 0.0
    out = 1 - chance
    out[top] = np.add.reduceat(small, heads)
    return out


def _uniform(seed: np.ndarray, step: int) -> np.ndarray:
    """A number above 0 and below 1 from each seed, another one for each step."""
    bits = texts.mix(seed + np.uint64((step * 0x9E3779B97F4A7C15) % (1 << 64))) >> np.uint64(12)
    return (bits.astype(np.float64) + 0.5) * 2.0**-52


class Draws:
    """A growing pool of drawn word segmentations, with their ids and log probability."""

    def __init__(self, lattice: Lattice):
        self.lattice = lattice
        self.ids, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.log_prob = np.zeros(0)
        self.rest = np.zeros(0)  # probability of the word's other segmentations, where known

    def draw(self, words: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Draw a segmentation of each word; returns their numbers in the pool."""
        n = len(words)
        live = np.argsort(words)  # equal words together, so that neighbours look up neighbouring edges
        node = self.lattice.roots[words[live]]
        log_prob, rest, lengths = np.zeros(n), np.zeros(n), np.zeros(n, np.int64)
        owners, found = [], []
        step = 0
        while len(live):
            edge = self.lattice.first[node]
            aim, passing = node + _uniform(seeds[live], step), np.arange(len(live))
            while len(passing):
                passing = passing[self.lattice.reach[edge[passing]] < aim[passing]]
                edge[passing] += 1
            piece = self.lattice.ids[edge]
            owners.append(live)
            found.append(piece)
            rest[live] += np.exp(log_prob[live]) * self.lattice.beside[edge]
            log_prob[live] += self.lattice.log_prob[edge]
            lengths[live] += 1
            node = self.lattice.targets[edge]
            live, node = live[node >= 0], node[node >= 0]
            step += 1
        begins = np.cumsum(lengths) - lengths
        ids = np.empty(lengths.sum(), np.int64)
        for number, (owner, piece) in enumerate(zip(owners, found, strict=True)):
            ids[begins[owner] + number] = piece
        return self._add(ids, lengths, log_prob, rest)

    def draw_others(self, words: np.ndarray, banned: list[tuple[int, ...]], seeds: np.ndarray) -> np.ndarray:
        """Draw a segmentation of each word that is none of its ``banned`` ones; returns their numbers in the pool.

        Each edge counts with its probability less that of the banned segmentations that it leads to.
        """
        lattice = self.lattice
        ids: list[int] = []
        lengths, log_prob = np.zeros(len(words), np.int64), np.zeros(len(words))
        chances: list[list[float]] = []
        for i, (node, paths) in enumerate(zip(lattice.roots[words].tolist(), self._paths(banned), strict=True)):
            nexts, mass = self._left(node, paths)
            at, step = 0, 0  # the place among the banned segmentations' common beginnings, or -1
            while node >= 0:
                if step == len(chances):
                    chances.append(_uniform(seeds, step).tolist())
                edges = slice(lattice.first[node], lattice.first[node + 1])
                pieces, chance = lattice.ids[edges].tolist(), np.exp(lattice.log_prob[edges]).tolist()
                after = nexts[at] if at >= 0 else {}
                reach = list(accumulate(p * mass[after[x]] if x in after else p for x, p in zip(pieces, chance, strict=True)))
                e = min(bisect_left(reach, chances[step][i] * reach[-1]), len(reach) - 1)
                at = after.get(pieces[e], -1)
                ids.append(pieces[e])
                log_prob[i] += lattice.log_prob[edges][e]
                node = int(lattice.targets[edges][e])
                step += 1
            lengths[i] = step
        return self._add(np.array(ids, np.int64), lengths, log_prob, np.full(len(words), np.nan))

    def others(self, words: np.ndarray, banned: list[tuple[int, ...]]) -> np.ndarray:
        """Probability of all segmentations of each word but its ``banned`` ones; 0 only if there are none."""
        roots = self.lattice.roots[words].tolist()
        return np.array([self._left(node, paths)[1][0] for node, paths in zip(roots, self._paths(banned), strict=True)])

    def _paths(self, banned: list[tuple[int, ...]]) -> Iterator[list[list[int]]]:
        ends = np.cumsum(self.lengths)
        for some in banned:
            yield [self.ids[ends[b] - self.lengths[b] : ends[b]].tolist() for b in some]

    def _left(self, root: int, paths: list[list[int]]) -> tuple[list[dict[int, int]], list[float]]:
        """The common beginnings of ``paths`` as a tree, and the probability, from each on, of what is in no path.

        Adding up the edges that leave the paths keeps probabilities that 1 minus the paths' own would round away.
        """
        lattice = self.lattice
        nodes, nexts = [root], [{}]
        for path in paths:
            at = 0
            for piece in path:
                if piece not in nexts[at]:
                    first, last = lattice.first[nodes[at]], lattice.first[nodes[at] + 1]
                    nexts[at][piece] = len(nodes)
                    nodes.append(int(lattice.targets[first + lattice.ids[first:last].tolist().index(piece)]))
                    nexts.append({})
                at = nexts[at][piece]
        mass = [0.0] * len(nodes)
        for at in range(len(nodes) - 1, -1, -1):
            if nodes[at] >= 0:
                edges = slice(lattice.first[nodes[at]], lattice.first[nodes[at] + 1])
                chance = zip(lattice.ids[edges].tolist(), np.exp(lattice.log_prob[edges]).tolist(), strict=True)
                mass[at] = sum(p * mass[nexts[at][x]] if x in nexts[at] else p for x, p in chance)
        return nexts, mass

    def _add(self, ids: np.ndarray, lengths: np.ndarray, log_prob: np.ndarray, rest: np.ndarray) -> np.ndarray:
        first = len(self.lengths)
        self.ids = np.concatenate([self.ids, ids])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.log_prob = np.concatenate([self.log_prob, np.minimum(log_prob, 0.0)])
        self.rest = np.concatenate([self.rest, rest])
        return np.arange(first, len(self.lengths))

    def flat(self, chosen: np.ndarray) -> np.ndarray:
        """Ids of the chosen segmentations, one after another."""
        ends = np.cumsum(self.lengths)
        sizes = self.lengths[chosen]
        return self.ids[np.arange(sizes.sum()) + np.repeat(ends[chosen] - np.cumsum(sizes), sizes)]


def _bounded_gumbel(log_mass: np.ndarray, bound: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Highest perturbed log probability in a region of the given mass, given that it lies below ``bound``."""
    with np.errstate(invalid="ignore"):
        out = log_mass - np.logaddexp(log_mass - bound, np.log(-np.log(u)))
    return np.where(np.isneginf(log_mass), -np.inf, out)


def _words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The block with a space before each text, where its words start (with their spaces), and each word's text."""
    filled = np.diff(block.bounds) > 0
    data = np.insert(block.data, block.bounds[:-1][filled], _SPACE)
    bounds = block.bounds + np.concatenate([[0], np.cumsum(filled)])
    space, line = data == _SPACE, data == _LINE_END
    first = line.copy()
    first[1:] |= (space[1:] & ~space[:-1]) | line[:-1]
    first[bounds[:-1][filled]] = True
    starts = np.flatnonzero(first)
    return data, starts, np.searchsorted(bounds, starts, "right") - 1


@dataclass
class Samples:
    """Sample after sample: its text, ids, log probability and perturbed score; ``cut`` is the best score left out, per text."""

    text: list[int]
    ids: list[np.ndarray]
    log_prob: list[float]
    score: list[float]
    cut: np.ndarray


def sample_block(block: TextBlock, seeds: np.ndarray, lattices: WordLattices, k: int) -> Samples:
    """Up to ``k`` different segmentations of each text, highest perturbed log probability first."""
    n = len(block)
    data, starts, text = _words(block)
    ends = np.append(starts[1:], len(data))
    word = lattices.find(data, starts, ends)
    pool = Draws(lattices.lattice)
    first = np.searchsorted(text, np.arange(n + 1))
    place = np.arange(len(text)) - first[text]
    own = texts.mix(seeds + np.uint64(1))
    word_seed = own[text] ^ texts.mix(place.astype(np.uint64) + np.uint64(7))

    bound = -np.log(-np.log(_uniform(own, 0)))  # the best perturbed log probability of all segmentations
    chosen: list[np.ndarray] = []
    out = Samples([], [], [], [], np.full(n, -np.inf))
    # Regions per text: bound, sample whose first words they keep, word that must differ, and what it must differ from.
    regions: list[list[tuple[float, int, int, tuple[int, ...]]]] = [[] for _ in range(n)]
    live = np.ones(n, bool)
    differ, kept_from, banned = np.full(n, -1), np.zeros(n, np.int64), [()] * n
    for s in range(k):
        fresh = live[text] & (place >= np.maximum(differ, 0)[text])
        picks = chosen[-1].copy() if chosen else np.zeros(len(text), np.int64)
        for earlier in range(len(chosen)):
            take = live[text] & ~fresh & (kept_from[text] == earlier)
            picks[take] = chosen[earlier][take]
        turn = texts.mix(np.full(1, s + 1, np.uint64))[0]
        again = np.flatnonzero(live & (differ >= 0))  # texts with one word that must be another
        spots = first[again] + differ[again]
        free = fresh.copy()
        free[spots] = False
        at = np.flatnonzero(free)
        picks[at] = pool.draw(word[at], word_seed[at] ^ turn)
        picks[spots] = pool.draw_others(word[spots], [banned[i] for i in again], word_seed[spots] ^ turn)
        chosen.append(picks)
        log_prob = pool.log_prob[picks]
        before = np.concatenate([[0.0], np.cumsum(log_prob)])
        prefix = before[:-1] - before[first[text]]
        total = before[first[1:]] - before[first[:-1]]
        rest = pool.rest[picks]
        rest[spots] = pool.others(word[spots], [(*banned[i], int(picks[spot])) for i, spot in zip(again, spots, strict=True)])
        with np.errstate(divide="ignore"):
            left = np.log(np.minimum(rest, 1.0))
        limit = _bounded_gumbel(prefix + left, bound[text], _uniform(word_seed ^ turn, 1 << 20))
        limit[~fresh] = -np.inf
        order = np.lexsort((-limit, text))
        best = order[place[np.arange(len(order))] <= k - s]  # no more can be opened than samples are still to come
        for j in best[limit[best] > -np.inf].tolist():
            i = text[j]
            stop = (*banned[i], int(picks[j])) if place[j] == differ[i] else (int(picks[j]),)
            regions[i].append((float(limit[j]), s, int(place[j]), stop))
        flat, edges = pool.flat(picks), np.concatenate([[0], np.cumsum(pool.lengths[picks])])
        for i in np.flatnonzero(live).tolist():
            out.text.append(i)
            out.ids.append(flat[edges[first[i]] : edges[first[i + 1]]])
            out.log_prob.append(float(total[i]))
            out.score.append(float(bound[i]))
            regions[i].sort(reverse=True)
            if regions[i]:
                bound[i], kept_from[i], differ[i], banned[i] = regions[i].pop(0)
                out.cut[i] = bound[i]
            else:
                live[i], out.cut[i] = False, -np.inf
    return out


_LATTICES: dict[str, WordLattices] = {}


def _word_lattices(path: str) -> WordLattices:
    """The worker's own vocabulary and lattices, kept from task to task."""
    if path not in _LATTICES:
        _LATTICES[path] = WordLattices(Vocabulary(path))
    return _LATTICES[path]


def sample_pieces(docs: DataFrame, model_path: str, k: int = 2) -> DataFrame:
    """Up to ``k`` different segmentations of each text, drawn without replacement.

    Columns: ``doc_id``; ``sample`` (0 first); ``piece_ids``; ``log_prob``;
    ``log_inclusion``, the log probability that a draw of this size contains
    the segmentation, for weighting; ``restored``, whether decoding gives
    the text back. The draw depends on ``doc_id`` and the text alone, not on
    partitions. A null or empty text has one segmentation, without pieces;
    texts with fewer than ``k`` segmentations give what there is. ``docs``
    needs ``doc_id`` and ``text``; other columns are not read.
    ``model_path`` must be readable on every executor.
    """
    slim = docs.select("doc_id", "text")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = _word_lattices(model_path)
        for batch, block in texts.text_blocks(batches, block_bytes=_BLOCK_BYTES):
            ids = batch.column("doc_id").to_pylist()
            names = np.frombuffer("\n".join(map(str, ids)).encode() + b"\n", np.uint8)
            ends = np.flatnonzero(names == _LINE_END)
            seeds = texts.span_keys(texts.running_hash(names), np.concatenate([[0], ends[:-1] + 1]), ends)
            found = sample_block(block, seeds, lattices, k)
            text = np.array(found.text, np.int64)
            log_prob = np.array(found.log_prob)
            over = np.minimum(log_prob - found.cut[text], 700.0)
            with np.errstate(divide="ignore"):
                inclusion = np.where(over < -30, over, np.log(-np.expm1(-np.exp(over))))
            turn = np.zeros(len(text), np.int32)
            seen: dict[int, int] = {}
            for row, i in enumerate(found.text):
                turn[row] = seen[i] = seen.get(i, -1) + 1
            restored = [lattices.vocabulary.decode(x).encode() == block.text(i) for i, x in zip(found.text, found.ids, strict=True)]
            edges = np.concatenate([[0], np.cumsum([len(x) for x in found.ids])])
            pieces = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.concatenate(found.ids), pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(text)),
                    pa.array(turn),
                    pieces,
                    pa.array(log_prob),
                    pa.array(inclusion),
                    pa.array(restored),
                ],
                ["doc_id", "sample", "piece_ids", "log_prob", "log_inclusion", "restored"],
            )

    id_type = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(
        sample,
        f"doc_id {id_type}, sample int, piece_ids array<int>, log_prob double, log_inclusion double, restored boolean",
    )
