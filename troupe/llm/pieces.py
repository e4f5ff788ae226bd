"""SentencePiece encoding by N-best segmentation, and decoding back to the exact text."""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from troupe.llm.common import filled, read
from troupe.llm.words import BASE, mixed, parts

SPACE_MARK = "▁"
SEGMENTATIONS = 4
PART_BYTES = 1 << 20  # of texts, encoded together
SLICE_CHARS = 1 << 17  # of distinct words, whose lattices are built together
TABLE_BITS = 22
ENCODED = "struct<ids:array<int>,score:double,exact:boolean,alternatives:array<struct<score:double,changes:array<struct<at:int,drop:int,ids:array<int>>>>>>"


class Pieces:
    """The pieces of a SentencePiece model with their log probabilities.

    Unigram models hold these. Scores of a byte-pair model only rank its pieces, so with
    ``ranked`` they become log probabilities by Zipf's law. Characters without a piece are
    written as bytes, each less likely than any piece. Scores are rounded to multiples of
    2^-20, so that sums are exact and equal segmentations tie. No piece goes on with a space
    after another character, so a text can be cut before every run of spaces; should a model
    have such pieces, they are not used.
    """

    def __init__(self, model: bytes, ranked: bool):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(processor.get_piece_size())
        ordinary = [i for i in every if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i))]
        self.ids = {processor.id_to_piece(i).replace(SPACE_MARK, " "): i for i in ordinary}
        self.ids = {piece: i for piece, i in self.ids.items() if " " not in piece.lstrip(" ")}
        self.bytes = {int(processor.id_to_piece(i)[3:5], 16): i for i in every if processor.is_byte(i)}
        self.scores = np.full(len(every), -np.inf)
        stored_scores = np.array([processor.get_score(i) for i in self.ids.values()])
        if ranked:
            ranks = stored_scores.max() - stored_scores + 2
            stored_scores = -np.log(ranks) - np.log(np.sum(1 / ranks))
        stored_scores = np.round(stored_scores * (1 << 20)) / (1 << 20)
        self.scores[list(self.ids.values())] = stored_scores
        self.byte_score = stored_scores.min() - 10
        self.longest = max(map(len, self.ids))
        content = {i: piece.encode() for piece, i in self.ids.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.content = pa.array([content.get(i, b"") for i in every], pa.large_binary())

    def edges(self, text: str, end: int) -> Iterator[tuple[int, float, list[int]]]:
        """Start, score and ids of every piece of ``text`` that ends at ``end``; pieces start at most one word."""
        for start in range(end - 1, max(-1, end - self.longest - 1), -1):
            if (piece := self.ids.get(text[start:end])) is not None:
                yield start, self.scores[piece], [piece]
            elif end - start == 1:
                yield start, self.byte_score * len(text[start].encode()), [self.bytes[b] for b in text[start].encode()]

    def losses(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of ``word``, with what each loses against the best."""
        found = self.segmentations(word, n)
        return [(0.0, found[0][1])] + [(min(score - found[0][0], -1e-300), ids) for score, ids in found[1:]]

    def segmentations(self, text: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best ways to cut ``text`` into pieces, as score and ids.

        A forward Viterbi pass finds the best score up to each place. A search from the end
        then extends the partial path with the best sum of its own score and that of the best
        way to reach its start. As that estimate is exact, complete paths come out in order.
        Of equal sums the path nearest the start goes first, so ties are not all followed at once.
        """
        best = [0.0] + [-np.inf] * len(text)
        edges = [[]] + [list(self.edges(text, end)) for end in range(1, len(text) + 1)]
        for end in range(1, len(text) + 1):
            best[end] = max(best[start] + score for start, score, _ in edges[end])
        paths, found, turn = [(-best[-1], len(text), 0, 0.0, None)], [], 0
        while paths and len(found) < n:
            _, at, _, score, path = heapq.heappop(paths)
            if at == 0:
                pieces = []
                while path:
                    ids, path = path
                    pieces += ids
                found.append((score, pieces))
            for start, step, ids in edges[at]:
                turn += 1
                heapq.heappush(paths, (-(best[start] + step + score), start, turn, score + step, (ids, path)))
        return found


class Lattices:
    """Best segmentations of many short texts at once, with the score of each and the loss of its second best."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        names = sorted(pieces.ids)
        begun = {"": np.uint64(0)}  # hashes of all starts of pieces
        for name in names:
            for end in range(1, len(name) + 1):
                if name[:end] not in begun:
                    begun[name[:end]] = mixed(np.array([begun[name[: end - 1]]]) * BASE + np.uint64(ord(name[end - 1]) + 1))[0]
        hashes = np.array([begun[name] for name in names])
        order = np.argsort(hashes)
        self.hashes, self.piece = hashes[order], np.array([pieces.ids[p] for p in names], dtype=np.int32)[order]
        self.maybe = np.zeros(1 << TABLE_BITS, dtype=bool)
        self.maybe[np.array(list(begun.values())) >> np.uint64(64 - TABLE_BITS)] = True

    def _edges(self, characters: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and id of all pieces; a character without a piece has an edge with id -1."""
        starts, lengths, ids = [], [], []
        at, hashes = np.arange(len(characters), dtype=np.int32), np.zeros(len(characters), dtype=np.uint64)
        for length in range(1, self.pieces.longest + 1):
            fits = room[at] >= length
            at, hashes = at[fits], hashes[fits]
            hashes = mixed(hashes * BASE + characters[at + length - 1] + np.uint64(1))
            if length > 1:  # go on only where a piece may have begun
                begun = self.maybe[hashes >> np.uint64(64 - TABLE_BITS)]
                at, hashes = at[begun], hashes[begun]
            place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            found = np.where(self.hashes[place] == hashes, self.piece[place], np.int32(-1))
            keep = slice(None) if length == 1 else found >= 0
            starts.append(at[keep])
            lengths.append(np.full(len(starts[-1]), length, dtype=np.int32))
            ids.append(found[keep])
        return np.concatenate(starts), np.concatenate(lengths), np.concatenate(ids)

    def best(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For non-empty texts: all ids, where each text's ids end, its score, and by how much the second best falls short."""
        characters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
        sizes = np.array(list(map(len, texts)))
        ends = np.cumsum(sizes)
        own = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
        start, length, piece = self._edges(characters, ends[own] - np.arange(len(characters)))
        width = np.where(characters < 0x80, 1, np.where(characters < 0x800, 2, np.where(characters < 0x10000, 3, 4)))
        score = np.where(piece >= 0, self.pieces.scores[piece], self.pieces.byte_score * width[start])
        first = (ends - sizes).astype(np.int32)[own[start]]
        # Places between characters: text k has one more than characters, so it begins at first + k.
        left = start + own[start]
        right = left + length

        def sweep(by: np.ndarray, source: np.ndarray, target: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            best, via = np.full(len(characters) + len(texts), -np.inf), np.full(len(characters) + len(texts), -1)
            best[seeds] = 0
            order = np.argsort(by.astype(np.int16) if sizes.max() < 1 << 15 else by, kind="stable")  # 16 bits sort fastest
            cuts = np.append(0, np.cumsum(np.bincount(by)))
            for edges in (order[a:b] for a, b in zip(cuts, cuts[1:])):
                reached = best[source[edges]] + score[edges]
                better = reached > best[target[edges]]
                best[target[edges[better]]], via[target[edges[better]]] = reached[better], edges[better]
            return best, via

        roots, tips = ends - sizes + np.arange(len(texts)), ends + np.arange(len(texts))
        forward, via = sweep(start - first, left, right, roots)
        backward, _ = sweep(sizes.max() - (start - first + length), right, left, tips)
        chosen, at = [], tips.copy()
        while len(at):
            edges = via[at]
            chosen.append(edges)
            at = left[edges]
            at = at[via[at] >= 0]
        chosen = np.sort(np.concatenate(chosen)) if chosen else np.zeros(0, dtype=np.int64)
        chosen = chosen[np.argsort(start[chosen], kind="stable")]
        through = forward[left] + score + backward[right]
        through[chosen] = -np.inf
        second = np.full(len(texts), -np.inf)
        np.maximum.at(second, own[start], through)

        ids, owner = piece[chosen], own[start[chosen]]
        unknown = np.flatnonzero(ids < 0)
        written = [[self.pieces.bytes[b] for b in chr(c).encode()] for c in characters[start[chosen[unknown]]].tolist()]
        counts = np.ones(len(ids), dtype=np.int64)
        counts[unknown] = list(map(len, written))
        ids, owner = np.repeat(ids, counts), np.repeat(owner, counts)
        ids[ids < 0] = [i for w in written for i in w]
        return ids, np.searchsorted(owner, np.arange(len(texts)), side="right"), forward[tips], forward[tips] - second


@lru_cache(maxsize=1)
def _lattices(model: bytes, ranked: bool) -> Lattices:
    """Built once per Python process, which serves many tasks."""
    return Lattices(Pieces(model, ranked))


def _units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Each word with the run of spaces before it but for one, and where the units of each text end."""
    words = pc.split_pattern(texts.fill_null(""), " ")
    ends = np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False))
    words = words.flatten()
    inner = pc.equal(words, "").to_numpy(zero_copy_only=False)  # a space followed by another one
    inner[ends - 1] = False
    if not inner.any():
        return words, ends
    whole = np.flatnonzero(~inner)
    spaces = pc.binary_repeat(" ", pa.array(np.diff(whole, prepend=-1) - 1))
    return pc.binary_join_element_wise(spaces, words.take(pa.array(whole)), ""), np.searchsorted(whole, ends)


def _encode(lattices: Lattices, texts: pa.Array, n: int) -> pa.Array:
    pieces = lattices.pieces
    words, word_cuts = _units(texts)
    coded = words.dictionary_encode()
    distinct = [" " + w for w in coded.dictionary.to_pylist()]
    ids, ends, scores, losses, size, slice_ = [], [], [], [], 0, []
    for k, word in enumerate(distinct):
        slice_.append(word)
        size += len(word)
        if size >= SLICE_CHARS or k == len(distinct) - 1:
            found = lattices.best(slice_)
            ends.append(found[1] + sum(map(len, ids)))
            ids.append(found[0])
            scores.append(found[2])
            losses.append(found[3])
            size, slice_ = 0, []
    ways = {}
    ends, scores, losses = map(np.concatenate, (ends, scores, losses))
    order = coded.indices.to_numpy()
    taken = pa.LargeListArray.from_arrays(pa.array(np.append(0, ends)), pa.array(np.concatenate(ids), pa.int32())).take(pa.array(order))
    cuts = np.append(0, word_cuts)
    offsets, word_ends = taken.offsets.to_numpy(), np.append(0, ends)

    alternatives = []
    for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
        own = order[a:b]
        loss = losses[own]
        # Any of the n best differs from the best only in the n - 1 words that lose least by a change.
        near = np.argpartition(loss, n - 1)[: n - 1] if b - a >= n else np.arange(b - a)
        found = [(0.0, [])]
        for k in np.sort(near[np.isfinite(loss[near])]).tolist():
            word = int(own[k])
            if word not in ways:
                ways[word] = pieces.losses(distinct[word], n)
            place, drop = int(offsets[a + k] - offsets[a]), int(word_ends[word + 1] - word_ends[word])
            both = [(x + y, changes + [{"at": place, "drop": drop, "ids": new}] if y else changes) for x, changes in found for y, new in ways[word]]
            found = sorted(both, key=lambda way: -way[0])[:n]
        alternatives.append([{"score": score, "changes": changes} for score, changes in found[1:]])
    totals = np.add.reduceat(scores[order], cuts[:-1])
    lists = pa.ListArray.from_arrays(pa.array(offsets[cuts], pa.int32()), taken.flatten())
    exact = pc.equal(_decode(pieces.content, lists), texts.fill_null(""))
    return pa.StructArray.from_arrays([lists, pa.array(totals), exact, pa.array(alternatives, _ARROW[3].type)], fields=list(_ARROW))


def _decode(content: pa.Array, lists: pa.Array) -> pa.Array:
    """The text of each list of ids, from the bytes of its pieces without the space put before."""
    joined = content.take(lists.flatten())
    places = np.frombuffer(joined.buffers()[1], np.int64)
    data = memoryview(joined.buffers()[2] or b"")
    cuts = places[np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))].tolist()
    known = lists.is_valid().to_pylist()
    return pa.array([str(data[a + 1 : b], "utf-8") if some else None for a, b, some in zip(cuts, cuts[1:], known)], pa.string())


_CHANGE = pa.struct([("at", pa.int32()), ("drop", pa.int32()), ("ids", pa.list_(pa.int32()))])
_ARROW = pa.struct(
    [
        ("ids", pa.list_(pa.int32())),
        ("score", pa.float64()),
        ("exact", pa.bool_()),
        ("alternatives", pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(_CHANGE))]))),
    ]
)


def encode_pieces(text: str | Column, model: bytes, n: int = SEGMENTATIONS, ranked: bool = True) -> Column:
    """The ``n`` best segmentations of each whole text, as one struct; null counts as empty.

    ``ids`` and ``score`` (log probability) are those of the best; ``exact`` tells whether
    decoding these gives back the text. Each of ``alternatives``, in
    order, has the ``score`` that it falls short by and its ``changes``: from place ``at`` of
    the best ids, ``drop`` ids give way to others. As in SentencePiece, a space is put before
    the text, so an empty text is one piece.

    A text can be cut before every run of spaces, so the best segmentation of each distinct word is
    found once. Further ones are searched for in just the words that they can differ in, and
    combined.
    """

    @F.arrow_udf(ENCODED)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattices = _lattices(model, ranked)
        for texts in batches:
            for part in parts(texts, PART_BYTES):  # each leaves the task before the next is encoded
                yield _encode(lattices, part, n)
                pa.default_memory_pool().release_unused()

    return encode(text)


def decode_pieces(ids: str | Column, model: bytes) -> Column:
    """The exact text behind lists of ids, without the space put before it; null stays null."""
    contents = []

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        if not contents:
            contents.append(Pieces(model, ranked=False).content)
        return _decode(contents[0], lists)

    return decode(ids)


def encode_documents(docs: DataFrame, model_file: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: its id, the best ids and score, the alternatives, and whether decoding gives back the text."""
    with open(model_file, "rb") as file:
        model = file.read()
    encoded = docs.select(doc_id, encode_pieces(filled(text), model).alias("_found"))
    return encoded.select(doc_id, F.size("_found.ids").alias("n_pieces"), "_found.*")


def piece_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """The four best segmentations of every document."""
    return encode_documents(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
