"""Score whole texts with an n-gram language model of the corpus.

All words, pairs and triples of words are counted, however rare they are. The
corpus is worked through in blocks of whole texts. The distinct n-grams of a
block are dealt out into shards by the word before the last. A shard builds a
trie of what is learnt, looks up the n-grams of all blocks in it, and sends each
block an answer for each of its n-grams. There they are summed for each text. So
every part stays small, and what is sent grows in step with the corpus, over
however many shards the words of a text are spread.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.frames import checkpointed
from tiffin.llm.ngram_trie import EliasFano, mapped
from tiffin.llm.words import LOWER, mix, text_blocks, word_hashes, word_spans

ORDER = 3
# Tokens for each shard, on average.
SHARD_TOKENS = 1 << 21
# Words that are at least this part of all tokens are known to every executor; the others are joined in.
LEAST_SHARE = 1 / (1 << 22)
DISCOUNT = 0.75
_END = np.uint64(0x0123456789ABCDEF)  # stands for the end of a text
_BEGIN = np.uint64(0x1123456789ABCDEF)  # stands before the first word of a text
_ANY = np.uint64(0x2123456789ABCDEF)  # in place of a word: the count holds for all words there
_STEP = 1 / 4096  # between quantised logarithms
_HELD = 1 << 21  # numbers that a task gathers before it deals them out
_LOOKED_UP = 1 << 18  # n-grams that are looked up at once
_SUMS = ("copies", "n_tokens", "n_known", "base_score", "score")

_Columns = tuple[np.ndarray, ...]


def _streams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The first row of some texts, their token hashes, each text followed by an end, and where each begins."""
    for row, _, data, offsets in text_blocks(texts):
        data = LOWER[data]
        begins, ends, first = word_spans(data, offsets)
        yield row, np.insert(word_hashes(data, begins, ends), first[1:], _END), first + np.arange(len(first))


def _gathered(pieces: Iterator[_Columns]) -> Iterator[_Columns]:
    """The same columns in fewer, larger pieces."""
    held, size = [], 0
    for piece in pieces:
        held.append(piece)
        size += len(piece[0])
        if size > _HELD:
            del piece
            yield _joined(held)
            size = 0
    if size:
        yield _joined(held)


def _joined(held: list[_Columns]) -> _Columns:
    """One piece of those held, which are let go before it is worked on."""
    columns = tuple(map(np.concatenate, zip(*held, strict=True)))
    held.clear()
    return columns


def _tokens(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[_Columns]:
    """For each token: the word two before it, the word before it, itself, and the mark of its text."""
    def pieces():
        for batch in batches:
            marks = batch["mark"].to_numpy().view(np.uint64)
            for row, tokens, first in _streams(batch["text"]):
                sizes = np.diff(first)
                place = np.arange(len(tokens)) - np.repeat(first[:-1], sizes)
                context = np.where(place > 0, np.roll(tokens, 1), _BEGIN)
                before = np.where((place > 1) & (order > 2), np.roll(tokens, 2), _BEGIN)
                yield before, context, tokens, np.repeat(marks[row:row + len(sizes)], sizes)
    return _gathered(pieces())


def _distinct(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct row of the columns first stands, and how often it occurs."""
    return np.unique(_joint(*columns), return_index=True, return_counts=True)[1:]


def _joint(*columns: np.ndarray) -> np.ndarray:
    """One hash for each row of the columns."""
    key = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        key = mix(key + column)
    return key


class _Shards:
    """Deals tokens out by the word before them. Where a word comes before more
    tokens than a shard should have, they are dealt on by the word before that,
    and those after a frequent pair by their text."""

    def __init__(self, number: int, frequent: list[tuple[int, int]]):
        self.number = number
        self.words = np.array([w for w, _ in frequent], dtype=np.int64).view(np.uint64)
        order = np.argsort(self.words)
        self.words, self.parts = self.words[order], np.array([n for _, n in frequent], dtype=np.uint64)[order]
        self.pairs = np.zeros(0, np.uint64)

    def split_pairs(self, pairs: list[tuple[int, int]]) -> None:
        self.pairs = _joint(*np.array(pairs, dtype=np.int64).reshape(-1, 2).T.copy().view(np.uint64))

    def is_split(self, word: np.ndarray) -> np.ndarray:
        return np.isin(word, self.words) if len(self.words) else np.zeros(len(word), bool)

    def is_split_pair(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        return np.isin(_joint(before, word), self.pairs) if len(self.pairs) else np.zeros(len(word), bool)

    def of(self, before: np.ndarray, context: np.ndarray, word: np.ndarray, text: np.ndarray) -> np.ndarray:
        context = np.where(context == _BEGIN, word, context)  # first words follow nothing, so any shard will do
        part, at = np.zeros(len(word), np.uint64), np.flatnonzero(self.is_split(context))
        by_text = (before[at] == _BEGIN) | self.is_split_pair(before[at], context[at])
        part[at] = mix(np.where(by_text, text[at], before[at])) % self.parts[np.searchsorted(self.words, context[at])]
        return self._place(context, part)

    def all_of(self, word: np.uint64) -> np.ndarray:
        """Every shard that a split word is dealt to."""
        parts = np.arange(self.parts[np.searchsorted(self.words, word)], dtype=np.uint64)
        return np.unique(self._place(np.full(len(parts), word), parts))

    def _place(self, word: np.ndarray, part: np.ndarray) -> np.ndarray:
        return (mix(word + mix(part + np.uint64(1))) % np.uint64(self.number)).astype(np.int32)


def _packed(values: np.ndarray) -> tuple[str, tuple[int, ...], bytes]:
    """Whole numbers in as few bytes as will do, compressed with like bytes side by side."""
    values = np.ascontiguousarray(values, dtype=np.min_scalar_type(values.max(initial=0)))
    raw = b"".join((values >> values.dtype.type(8 * i)).astype(np.uint8).tobytes() for i in range(values.itemsize))
    return values.dtype.str, values.shape, pa.compress(raw, codec="zstd", asbytes=True)


def _unpacked(kind: str, shape: tuple[int, ...], data: bytes) -> np.ndarray:
    size = np.dtype(kind).itemsize
    raw = np.frombuffer(pa.decompress(data, math.prod(shape) * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(size, -1).T).view(kind).reshape(shape)


def _places(common: np.ndarray, words: np.ndarray, find: Callable[[np.ndarray], np.ndarray] | None = None) -> np.ndarray:
    """One more than the index of each word in the sorted common words, or 0. Many
    words in no order are found sooner by a ``find`` of the common words' hashes."""
    at = find(words) if find else np.searchsorted(common, words)
    known = at < len(common)
    known[known] = common[at[known]] == words[known]
    return np.where(known, at + 1, 0)


def _hash_finder(hashes: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Tells the place of each value among the sorted hashes, like a binary search.
    As hashes are spread evenly, their first bits nearly tell the place."""
    shift = np.uint64(62 - len(hashes).bit_length())
    begins = np.searchsorted(hashes, np.arange(1 << (64 - int(shift)), dtype=np.uint64) << shift).astype(np.uint32)
    hashes = np.append(hashes, ~np.uint64(0))

    def find(values: np.ndarray) -> np.ndarray:
        at = begins[values >> shift]
        off = np.flatnonzero(hashes[at] < values)
        while len(off):
            at[off] += np.uint32(1)
            off = off[hashes[at[off]] < values[off]]
        return at

    return find


def _numbers(columns: list[np.ndarray], order: np.ndarray, every: np.ndarray, by_rank: np.ndarray, hashes: bool) -> np.ndarray:
    """For each column, put in order, the ranks of its values. ``every`` holds these
    ascending, and ``by_rank`` their places there, from the first rank on."""
    rank = np.empty(len(every), np.uint32)
    rank[by_rank] = np.arange(len(every))
    ranks, find = np.empty((len(columns), len(order)), np.uint32), _hash_finder(every) if hashes else every.searchsorted
    for i in range(0, len(order), _LOOKED_UP):
        on = slice(i, i + _LOOKED_UP)
        for own, column in zip(ranks, columns, strict=True):
            own[on] = rank[find(column[order[on]])]
    return ranks


def _once(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending. np.unique would take far longer for many of them."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def _ranked(values: np.ndarray, kind: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, ascending, and the place of each value among them. np.unique would take twice the
    memory. Values that are mostly in order already are sorted soonest by the ``kind`` stable."""
    order = np.argsort(values, kind=kind)
    values = values[order]
    new = np.append(True, values[1:] != values[:-1])[:len(values)]
    values = values[new]
    place = np.cumsum(new, dtype=np.uint32)
    place -= np.uint32(1)
    at = np.empty_like(place)
    at[order] = place
    return values, at


def _keys(parent: np.ndarray, child: np.ndarray, size: int) -> np.ndarray:
    """One number for each parent and child, where children are below ``size``."""
    keys = parent.astype(np.int64)
    keys *= size
    keys += child
    return keys


def _parts(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The parents and children of such numbers. np.divmod would take far longer."""
    parent = keys // size
    return parent.astype(np.uint32), (keys - parent * size).astype(np.uint32)


def _present(numbers: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of some numbers below ``size``, ascending, and the place of each number among them."""
    if size > 8 * numbers.size:
        return np.unique(numbers, return_inverse=True)
    there = np.zeros(size, bool)
    there[numbers] = True
    return np.flatnonzero(there), (np.cumsum(there) - 1)[numbers]


def _decoded(data: bytes, common: np.ndarray) -> _Columns:
    """Distinct words, the n-grams as indexes in these, distinct values, and each n-gram's index in these."""
    rare, steps, index, distinct, at = pickle.loads(data)
    words = np.append(rare, common[np.cumsum(_unpacked(*steps), dtype=np.int64) - 1])
    return words, _unpacked(*index), distinct, _unpacked(*at)


def _dealt(common: np.ndarray, shard: np.ndarray, before: np.ndarray, context: np.ndarray, word: np.ndarray,
           value: np.ndarray, summed: bool, counts: np.ndarray | None = None) -> pa.RecordBatch:
    """One row for each shard, with its n-grams and their counts. These are the
    values, summed over all texts, or else the values are the marks of the texts
    where the n-grams occur. One of the rows then tells which n-grams each text has,
    and what its common words add to its sums, by their ``counts``."""
    # N-grams of one context together take less room, and equal ones become neighbours.
    order = np.argsort(shard.astype(np.uint64) << np.uint64(40) | mix(context) >> np.uint64(46) << np.uint64(22)
                       | mix(before) >> np.uint64(53) << np.uint64(11) | mix(word) >> np.uint64(53))
    shard = shard[order]
    # Rare words come first. Common ones are known by the steps between their places and need no hash.
    words, texts = _once(np.concatenate([_once(column) for column in (before, context, word)])), None
    by_rank = np.argsort(_places(common, words) > 0, kind="stable")
    grams, words = _numbers([before, context, word], order, words, by_rank, True), words[by_rank]
    values, times = np.unique(value, return_counts=True)
    by_rank = np.argsort(-times, kind="stable")
    (value,), values, places = _numbers([value], order, values, by_rank, not summed), values[by_rank], _places(common, words)
    if not summed:
        copies = np.bincount(value[(context == _BEGIN)[order]], minlength=len(values))
        del order
        new = np.append(True, shard[1:] != shard[:-1])
        for column in grams:
            new[1:] |= column[1:] != column[:-1]
        new = np.flatnonzero(new)
        known = np.append(0, np.zeros(len(common)) if counts is None else counts)[places]
        n_known, logs = (np.bincount(value, weights=x[grams[2]], minlength=len(values)) for x in (known > 0, np.log10(known + 1)))
        texts = pickle.dumps((values, copies, n_known, logs, _packed(value), _packed(np.diff(new, append=len(value)))))
        learnt = np.add.reduceat((values & np.uint64(1)).astype(np.uint8)[value], new, dtype=np.int64)
        shard, grams = shard[new], grams[:, new]
        values, value = np.unique(learnt, return_inverse=True)
    edges, parts = [0, *(np.flatnonzero(np.diff(shard)) + 1), len(shard)] if len(shard) else [0], []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        (own, index), (distinct, at) = _present(grams[:, a:b], len(words)), _present(value[a:b], len(values))
        rare, common_places = words[own[places[own] == 0]], places[own[places[own] > 0]]
        parts.append(pickle.dumps((rare, _packed(np.diff(common_places, prepend=0)), _packed(index), values[distinct], _packed(at))))
    # The shards take turns to pass on what belongs to the texts.
    turn = zlib.crc32(texts) % len(parts) if texts else None
    return pa.record_batch({"shard": pa.array(shard[edges[:-1]]), "summed": pa.array([summed] * len(parts), pa.bool_()),
                            "grams": pa.array(parts, pa.binary()), "part": pa.array(range(len(parts)), pa.int32()),
                            "texts": pa.array([texts if i == turn else None for i in range(len(parts))], pa.binary())})


_DEALT = "shard int, summed boolean, grams binary, part int, texts binary"


def _quantised(chance: np.ndarray) -> np.ndarray:
    return np.round(np.log10(np.maximum(chance, 1e-15)) / -_STEP).astype(np.uint16)


class _Trie:
    """The learnt n-grams of a shard, smoothed by absolute discounting: what is
    taken from the n-grams of a context falls to the shorter context. Words are
    numbers below ``len(base)``, the chances of the words by themselves."""

    def __init__(self, pairs: _Columns, triples: _Columns, base: np.ndarray):
        """``pairs`` and ``triples`` hold the words, nearest to the predicted one first, that one, and counts."""
        size = self.size = len(base)
        context, word, n = pairs
        keys, at = _ranked(_keys(context, word, size))
        n_pairs, (first, word) = np.bincount(at, weights=n, minlength=len(keys)), _parts(keys, size)
        total = np.maximum(np.bincount(first, weights=n_pairs, minlength=size), 1)
        types = np.bincount(first, minlength=size)
        back = np.where(types, DISCOUNT * types / total, 1)
        chance = (n_pairs - DISCOUNT) / total[first] + back[first] * base[word]
        del n_pairs, first

        context, before, word, n = triples
        contexts, at = _ranked(_keys(context, before, size), "stable")
        long_keys, at = _ranked(_keys(at, word, size), "stable")
        n_triples, (first, word) = np.bincount(at, weights=n, minlength=len(long_keys)), _parts(long_keys, size)
        del at
        total = np.bincount(first, weights=n_triples, minlength=len(contexts))
        long_back = DISCOUNT * np.bincount(first, minlength=len(contexts)) / total
        long_chance = n_triples - DISCOUNT
        long_chance /= total[first]
        shorter = np.searchsorted(keys, _keys((contexts // size)[first], word, size))
        long_chance += long_back[first] * chance[shorter]
        del n_triples, first, shorter

        levels = [EliasFano.of(x).parts for x in (keys, contexts, long_keys)]
        names = [(i, name) for i, level in enumerate(levels) for name in level]
        *arrays, self.back, self.chance, self.long_back, self.long_chance = mapped(
            [levels[i][name] for i, name in names] + [_quantised(x) for x in (back, chance, long_back, long_chance)])
        levels = [{name: a for (j, name), a in zip(names, arrays, strict=True) if i == j} for i in range(3)]
        self.pairs, self.contexts, self.triples = map(EliasFano, levels)

    def steps(self, context: np.ndarray, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The negative log10 probability of each word after the two others, in
        steps, and whether that of the word by itself is to be added."""
        pair, longer = self.pairs.find(_keys(context, word, self.size)), self.contexts.find(_keys(context, before, self.size))
        steps, alone = self.back[context].astype(np.uint32), pair < 0
        steps[~alone] = self.chance[pair[~alone]]
        on = np.flatnonzero(longer >= 0)
        triple = self.triples.find(_keys(longer[on], word[on], self.size))
        steps[on] += self.long_back[longer[on]]
        on, triple = on[triple >= 0], triple[triple >= 0]
        steps[on], alone[on] = self.long_chance[triple], False
        return steps, alone


def _numbered(parts: list[_Columns], words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all parts by the places of their words in ``words``, and their values. Empties ``parts``."""
    grams, values, end = np.empty((3, sum(len(part[3]) for part in parts)), np.uint32), [np.zeros(0, np.int64)] * (not parts), 0
    while parts:
        own, index, distinct, at = parts.pop(0)
        begin, end = end, end + len(at)
        grams[:, begin:end] = np.searchsorted(words, own)[index]
        values.append(distinct[at])
    return grams, np.concatenate(values)


def _score_shard(asked: list[bytes], sums: list[bytes], common: np.ndarray, counts: np.ndarray, base_total: int) -> list[bytes]:
    """For each n-gram of each part that is asked about: how often its last word is
    learnt, if that is not a common one, its probability in steps, and one more than
    the count of its last word where the probability of that is to be added."""
    asked, sums = ([_decoded(g, common) for g in grams] for grams in (asked, sums))
    words = _once(np.concatenate([[_ANY, _BEGIN], *(part[0] for part in asked + sums)]))
    size, (any_word, begin) = len(words), np.searchsorted(words, [_ANY, _BEGIN])

    (before, context, word), n = _numbered(sums, words)
    single, places, known = context == any_word, _places(common, words), np.zeros(size, np.int64)
    known[places > 0] = counts[places[places > 0] - 1]
    known[word[single]] = n[single]
    pair, triple = ~single & (before == any_word), before != any_word
    all_pairs, all_triples = (context[pair], word[pair], n[pair]), (context[triple], before[triple], word[triple], n[triple])

    ends = np.cumsum([len(part[3]) for part in asked], dtype=np.int64)
    (before, context, word), n = _numbered(asked, words)
    contexts, at = _ranked(_keys(context, before, size))
    grams, at = _ranked(_keys(at, word, size))
    n = np.bincount(at, weights=n, minlength=len(grams))
    first, word = _parts(grams, size)
    context, before = (x[first] for x in _parts(contexts, size))
    del contexts, grams, first

    # What this shard counts itself, but for words and pairs whose texts are dealt to several shards.
    own = (n > 0) & (context != begin)
    pair = own & ~np.isin(context, all_pairs[0])
    triple = own & (before != begin) & (_places(_once(_keys(*all_triples[:2], size)), _keys(context, before, size)) == 0)
    trie = _Trie(tuple(map(np.append, all_pairs, (context[pair], word[pair], n[pair]))),
                 tuple(map(np.append, all_triples, (context[triple], before[triple], word[triple], n[triple]))), (known + 1) / base_total)
    steps, alone = np.empty(len(word), np.uint32), np.empty(len(word), bool)
    for i in range(0, len(word), _LOOKED_UP):
        on = slice(i, i + _LOOKED_UP)
        steps[on], alone[on] = trie.steps(context[on], before[on], word[on])
    found = np.where(places == 0, known, 0)[word], steps, np.where(alone, known[word] + 1, 0)
    return [pickle.dumps([_packed(x[at[a:b]]) for x in found]) for a, b in zip(np.append(0, ends), ends, strict=False)]


def _score_block(texts: list[bytes], answers: list[bytes], base_total: int) -> pa.Table:
    """The sums for each text of a block, from the answers of all shards in the order of its parts."""
    rare, steps, alone = (np.concatenate([_unpacked(*x) for x in column]) for column in zip(*map(pickle.loads, answers), strict=True))
    marks, copies, n_known, logs, text, times = pickle.loads(texts[0]) if texts else [None] * 6
    if not texts or times[1] != steps.shape:
        raise RuntimeError("the texts came in another order when a task was repeated: checkpoint them first")
    text, times, log_total = _unpacked(*text), _unpacked(*times), np.log10(base_total)

    def summed(x: np.ndarray) -> np.ndarray:
        return np.bincount(text, weights=np.repeat(x, times), minlength=len(marks))

    n_tokens = np.bincount(text, minlength=len(marks))
    sums = {"copies": copies, "n_tokens": n_tokens, "n_known": n_known + summed(rare > 0),
            "base_score": logs + summed(np.log10(rare + 1.0)) - n_tokens * log_total,
            "score": summed(np.where(alone > 0, np.log10(np.maximum(alone, 1.0)) - log_total, 0) - steps * _STEP)}
    return pa.table({"mark": marks.view(np.int64)} | {k: sums[k] if "score" in k else sums[k].astype(np.int64) for k in _SUMS})


def _count_words(texts: DataFrame) -> DataFrame:
    """(key, n, met): how often each token occurs in the learnt texts, and in all."""

    def count(batches):
        for _, _, word, text in _tokens(batches, 2):
            keys, met = np.unique(word, return_counts=True)
            known, times = np.unique(word[(text & np.uint64(1)).astype(bool)], return_counts=True)
            n = np.zeros(len(keys), np.int64)
            n[np.searchsorted(keys, known)] = times
            yield pa.record_batch({"key": keys.view(np.int64), "n": n, "met": met})

    return texts.mapInArrow(count, "key long, n long, met long").groupBy("key").agg(F.sum("n").alias("n"), F.sum("met").alias("met"))


def _frequent_pairs(texts: DataFrame, shards: _Shards, least: int) -> list[tuple[int, int]]:
    """Pairs of split words that come before more than ``least`` tokens."""

    def count(batches):
        for before, context, _, _ in _tokens(batches, ORDER):
            on = shards.is_split(context)
            on[on] = shards.is_split(before[on])
            before, context = before[on], context[on]
            at, n = _distinct(before, context)
            yield pa.record_batch({"before": before[at].view(np.int64), "context": context[at].view(np.int64), "n": n})

    pairs = texts.mapInArrow(count, "before long, context long, n long").groupBy("before", "context").agg(F.sum("n").alias("n"))
    return [(r.before, r.context) for r in pairs.where(F.col("n") > least).collect()]


def _summed_words(texts: DataFrame, counts: DataFrame, shards: _Shards, order: int, common: Broadcast) -> DataFrame:
    """The counts of words that are not common, for each shard where they occur."""

    def places(batches):
        find = _hash_finder(common.value[0])
        for columns in _tokens(batches, order):
            rare = _places(common.value[0], columns[2], find) == 0
            columns = [c[rare] for c in columns]
            shard, word = shards.of(*columns), columns[2]
            at, _ = _distinct(shard.astype(np.uint64), word)
            yield pa.record_batch({"key": word[at].view(np.int64), "shard": shard[at]})

    def deal(batches):
        for shard, key, n in _gathered(tuple(b[c].to_numpy() for c in ("shard", "key", "n")) for b in batches):
            at, _ = _distinct(shard.astype(np.uint64), key.view(np.uint64))
            shard, key, n, blank = shard[at], key[at].view(np.uint64), n[at], np.full(len(at), _ANY)
            dealt = _dealt(common.value[0], shard, blank, blank, key, n, True)
            del shard, key, n, blank  # before the next ones are gathered
            yield dealt

    return texts.mapInArrow(places, "key long, shard int").join(counts.where("n > 0"), "key") \
        .select("shard", "key", "n").mapInArrow(deal, _DEALT)


def _summed_pairs(texts: DataFrame, shards: _Shards, order: int, common: Broadcast) -> DataFrame:
    """The counts of what follows split words and split pairs, for each of their shards."""

    def count(batches):
        for before, context, word, text in _tokens(batches, order):
            on = shards.is_split(context) & (text & np.uint64(1) > 0)
            before, context, word = before[on], context[on], word[on]
            pair = shards.is_split_pair(before, context)
            columns = [np.append(np.full(len(word), _ANY), before[pair]), np.append(context, context[pair]), np.append(word, word[pair])]
            at, n = _distinct(*columns)
            yield pa.record_batch({k: c[at].view(np.int64) for k, c in zip(("before", "context", "word"), columns, strict=True)} | {"n": n})

    def deal(batches):
        names = ("before", "context", "word", "n")
        for before, context, word, n in _gathered(tuple(b[c].to_numpy() for c in names) for b in batches):
            before, context, word = (c.view(np.uint64) for c in (before, context, word))
            for one in np.unique(context):
                on = np.flatnonzero(context == one)
                for shard in shards.all_of(one):
                    yield _dealt(common.value[0], np.full(len(on), shard), before[on], context[on], word[on], n[on], True)

    return texts.mapInArrow(count, "before long, context long, word long, n long") \
        .groupBy("before", "context", "word").agg(F.sum("n").alias("n")).mapInArrow(deal, _DEALT)


def score_texts(docs: DataFrame, learnt: Column, order: int = ORDER, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Learn from the column text of the rows of ``docs`` where ``learnt`` is true, and score all rows.

    Returns ``doc`` (each row as a struct, without its text), n_tokens (words and
    the end), n_known (of these, in the learnt texts), train_tokens (tokens of the
    learnt texts), base_score (log10 probability by add-one smoothed word counts)
    and score (log10 probability by the model). A null text is an empty one, and
    a null ``learnt`` is false. With ``order`` 2 the model knows no triples.
    """
    if order not in (2, 3):
        raise ValueError("the model knows pairs, or pairs and triples: order must be 2 or 3")
    # The last bit of a text's mark tells whether it is learnt. Equal texts share a mark, and later the sum of their scores.
    mark = F.xxhash64("text").bitwiseAND(F.lit(-2)).bitwiseOR(F.coalesce(learnt, F.lit(False)).cast("long"))
    texts = docs.select("text", mark.alias("mark"))
    counts = checkpointed(_count_words(texts))
    total, distinct, met = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in (F.col("n"), F.when(F.col("n") > 0, 1), F.col("met")))).first()
    base_total = total + distinct + 1
    frequent = counts.where(F.col("met") > shard_tokens).select("key", F.ceil(F.col("met") / shard_tokens)).collect()
    shards = _Shards(1 + met // shard_tokens, frequent)
    table = counts.where(F.col("met") >= met * LEAST_SHARE).select("key", "n").toArrow()
    keys, n = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()
    by_key = np.argsort(keys)
    common = docs.sparkSession.sparkContext.broadcast((keys[by_key], n[by_key]))

    if frequent and order > 2:
        shards.split_pairs(_frequent_pairs(texts, shards, shard_tokens))

    def deal(batches):
        for i, columns in enumerate(_tokens(batches, order)):
            dealt = _dealt(common.value[0], shards.of(*columns), *columns, False, common.value[1])
            del columns  # before the next ones are gathered
            # Texts that come in another order when a task is repeated make another block.
            block = f"{TaskContext.get().partitionId()} {i} {zlib.crc32(dealt['texts'].drop_null()[0].as_buffer())}"
            yield dealt.append_column("block", pa.array([block] * len(dealt)))

    parts = texts.mapInArrow(deal, _DEALT + ", block string")
    summed = _summed_words(texts, counts, shards, order, common)
    if frequent:
        summed = summed.unionAll(_summed_pairs(texts, shards, order, common))
    parts = parts.unionAll(summed.withColumn("block", F.lit(None).cast("string")))

    def answer(table: pa.Table) -> pa.Table:
        asked, sums = (table.filter(x) for x in (pc.invert(table["summed"]), table["summed"]))
        answers = _score_shard(asked["grams"].to_pylist(), sums["grams"].to_pylist(), *common.value, base_total)
        return asked.select(["block", "part", "texts"]).append_column("answers", pa.array(answers, pa.binary()))

    def score(table: pa.Table) -> pa.Table:
        answers = table["answers"].take(pc.sort_indices(table["part"])).to_pylist()
        return _score_block(table["texts"].drop_null().to_pylist(), answers, base_total)

    sums = parts.groupBy("shard").applyInArrow(answer, "block string, part int, texts binary, answers binary") \
        .groupBy("block").applyInArrow(score, "mark long, copies long, n_tokens long, n_known long, base_score double, score double") \
        .groupBy("mark").agg(*(F.sum(c).alias(c) for c in _SUMS))
    each = {c: F.col(c) / F.col("copies") for c in _SUMS[1:]}
    rows = docs.select(mark.alias("mark"), F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"))
    return rows.join(sums, "mark").select(
        "doc", each["n_tokens"].cast("long").alias("n_tokens"), each["n_known"].cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), each["base_score"].alias("base_score"), each["score"].alias("score"))
