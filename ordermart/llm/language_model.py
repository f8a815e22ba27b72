"""A nested Pitman-Yor language model of word contexts, words and their spelling.

Each preceding word has a restaurant of its own, which seats the training tokens that
follow it at tables that serve their word. The tables of all these restaurants are the
customers of one word restaurant, their shared parent. A table's word there is, with equal
chance, any known word or the one unknown word, or it is spelled by a hierarchy of letter
restaurants: one per context of up to three preceding letters, where contexts that differ
only in their farthest letter share a parent. So frequent pairs of words are remembered as
such, other pairs get the probability of their second word, and an unseen word still gets
that of its spelling.

Seating is sampled by Gibbs sweeps: the customers of each pair, word and letter leave their
tables, and sit down again one after the other among the tables that all others had after
the previous sweep. Chance is drawn from a hash of the pair or word, so a corpus gives the
same model however it is partitioned. The models of the last sweeps are averaged.

Texts are handled in blocks of bounded size. A block names its distinct words and pairs by
64-bit hashes and sends them with their numbers to the tasks that add them up, each for a
range of names; the totals come back in the order asked. One of the blocks that asked owns
the word or pair and seats it for all. Letter contexts use 32 groups of bytes, so the letter
counts have at most 32^3 * 257 cells whatever the corpus size, and can be fitted on the
driver and sent to all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.words import BASE, hash_words, scramble, split_words
from ordermart.session import materialize, shuffles_freed
from ordermart.sources.raw import source_path

ORDER = 3  # preceding letters in a context
GROUPS = 32  # groups of bytes that contexts tell apart
SYMBOLS = 257  # all bytes and the end of a word
# Discount (by context length) and strength of the letter restaurants, and strengths of the
# word restaurant and of those of preceding words. The discounts of the latter come from the
# shares of words and pairs seen once and twice.
LETTER_DISCOUNT = (0.1, 0.3, 0.4, 0.5)
LETTER_STRENGTH = 1.0
WORD_STRENGTH = 10.0
CONTEXT_STRENGTH = 1.0
SWEEPS = 3  # sweeps over all restaurants
KEPT = 2  # of them, the last ones whose models are averaged
BLOCK_BYTES = 8_000_000  # texts are handled in blocks of about this size
Spelled = tuple[np.ndarray, np.ndarray]  # what ``letters`` returns
END = ""  # the token after the last word of a text


def seat(
    customers: np.ndarray, opening: np.ndarray, dish: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Number of tables of each dish after its ``customers`` have left and come back in turn.

    ``opening`` is the weight of a new table that serves the dish, given everybody else. Each
    table that these customers open adds ``discount`` times ``dish``, the chance that a new table serves it.
    After the first sixteen customers, groups of an eighth of those seated arrive together and open
    the expected number of tables, rounded up or down by chance. ``keys`` are the 64-bit seeds of the dishes.
    """
    order = np.argsort(-customers, kind="stable")
    n, weight, more, key = customers[order], opening[order], discount * dish[order], keys[order]
    tables = np.minimum(n, 1).astype(np.int64)
    seated = 1
    while len(n) and n[0] > seated:
        active = int(np.searchsorted(-n, -seated, side="left"))
        step = max(1, seated // 8) if seated >= 16 else 1
        arriving = np.minimum(n[:active] - seated, step)
        stay = np.maximum(seated - discount * tables[:active], 1e-12)
        new = weight[:active] + more[:active] * tables[:active]
        luck = (scramble(key[:active] + np.uint64(seated)) >> np.uint64(11)) * 2.0**-53
        tables[:active] += (arriving * new / (new + stay) + luck).astype(np.int64)
        seated += step
    out = np.empty_like(tables)
    out[order] = tables
    return out


def seeds(names: np.ndarray, sweep: int) -> np.ndarray:
    """A seed for each 64-bit name in one sweep."""
    return scramble(names + np.array([sweep + 1], np.uint64) * BASE)


@dataclass
class Spelling:
    """Seated letter restaurants: one (cells, customers, tables) triple per context length."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    def log_table(self) -> np.ndarray:
        """Log probability of each letter in each full context."""
        table = np.full((1, SYMBOLS), 1 / SYMBOLS, np.float32)
        for order, (cells, customers, tables) in enumerate(self.levels):
            if order:
                table = np.tile(table, (GROUPS, 1))
            table *= self._backoff(order).astype(np.float32)[:, None]
            total = np.bincount(cells // SYMBOLS, customers, len(table)) + LETTER_STRENGTH
            seated = customers - LETTER_DISCOUNT[order] * tables
            table.reshape(-1)[cells] += seated / total[cells // SYMBOLS]
        return np.log(table, out=table)

    def _backoff(self, order: int) -> np.ndarray:
        cells, customers, tables = self.levels[order]
        room, size = cells // SYMBOLS, GROUPS**order
        opened = LETTER_STRENGTH + LETTER_DISCOUNT[order] * np.bincount(room, tables, size)
        return opened / (LETTER_STRENGTH + np.bincount(room, customers, size))


def fit_spelling(cells: np.ndarray, customers: np.ndarray, seed: int, sweeps: int = 4) -> Spelling:
    """Gibbs sweeps over all letter restaurants, from full contexts up to the shared root."""
    names, parent = [cells], []
    for order in range(ORDER, 0, -1):
        room = names[-1] // SYMBOLS % GROUPS ** (order - 1)
        upper, index = np.unique(room * SYMBOLS + names[-1] % SYMBOLS, return_inverse=True)
        names.append(upper)
        parent.append(index)
    chance = [np.full(len(x), 1 / SYMBOLS) for x in names]
    opened = [np.ones(len(x)) for x in names]
    for sweep in range(sweeps):
        present, seated = customers, []
        for depth, order in enumerate(range(ORDER, -1, -1)):
            room = names[depth] // SYMBOLS
            base = chance[depth + 1][parent[depth]] if order else np.full(len(room), 1 / SYMBOLS)
            others = np.bincount(room, opened[depth], GROUPS**order)[room] - opened[depth]
            weight = (LETTER_STRENGTH + LETTER_DISCOUNT[order] * others) * base
            keys = seeds(names[depth].astype(np.uint64), seed * sweeps + sweep)
            opened[depth] = seat(present, weight, base, LETTER_DISCOUNT[order], keys)
            seated.append((names[depth], present, opened[depth]))
            if order:
                present = np.bincount(parent[depth], opened[depth], len(names[depth + 1])).astype(np.int64)
        model = Spelling(seated[::-1])
        for depth, order in reversed(list(enumerate(range(ORDER, -1, -1)))):
            _, present, tables = seated[depth]
            room = names[depth] // SYMBOLS
            total = np.bincount(room, present, GROUPS**order)[room] + LETTER_STRENGTH
            base = chance[depth + 1][parent[depth]] if order else 1 / SYMBOLS
            chance[depth] = (present - LETTER_DISCOUNT[order] * tables) / total
            chance[depth] += model._backoff(order)[room] * base
    return model


def letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Cell (context and letter) of every letter of all words, with each word's first index."""
    size = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(size + 1)])
    ended = pc.binary_join_element_wise(words.cast(pa.binary()), b"", b"\n")
    symbol = np.frombuffer(ended.buffers()[2] or b"", np.uint8)[: starts[-1]].astype(np.int32)
    symbol[starts[1:] - 1] = SYMBOLS - 1
    group = symbol % GROUPS
    context = np.zeros(starts[-1], np.int32)
    for back in range(1, ORDER + 1):
        shifted = np.zeros_like(group)
        shifted[back:] = group[:-back]
        for place in range(back):  # the first letters of a word have shorter contexts
            shifted[starts[:-1][size >= place] + place] = 0
        context += shifted * GROUPS ** (back - 1)
    return context * SYMBOLS + symbol, starts


@dataclass
class Sizes:
    """Sums over all training tokens, and the discounts that follow from them."""

    tokens: int
    kinds: int
    discount: float
    pair_discount: float


def estimated_discount(once: int, twice: int) -> float:
    return min(max(once / max(1, once + 2 * twice), 0.1), 0.9)


def dish_log_probability(spelled: Spelled, table: np.ndarray, kinds: int) -> np.ndarray:
    """Chance that a new table serves each word, given the ``letters`` of the words."""
    return np.logaddexp(-math.log(kinds + 1), spelling_log_probability(spelled, table)) - math.log(2)


def spelling_log_probability(spelled: Spelled, table: np.ndarray) -> np.ndarray:
    cells, starts = spelled
    if len(starts) < 2:
        return np.zeros(0)
    return np.add.reduceat(table.reshape(-1)[cells].astype(float), starts[:-1])


@dataclass
class Sweep:
    """What one sweep leaves to the next: the spelling, and the word restaurant's tables and customers."""

    spelling: Spelling
    tables: int
    customers: int


class Seating:
    """Some words and pairs of them, seated sweep by sweep.

    ``pairs`` holds the index of the first word, that of the second, and the number of training tokens.
    ``sums`` of a sweep hold, for each word, the tables in its own restaurant and those that serve it elsewhere.
    """

    def __init__(self, words: pa.Array, names: np.ndarray, pairs: np.ndarray, sizes: Sizes):
        self.names, self.spelled, self.sizes = names, letters(words), sizes
        self.before, self.after, self.n = pairs
        self.pair_tables = np.minimum(self.n, 1)
        self.more = np.flatnonzero(self.n > 1)  # a single customer always has one table
        self.pair_names = name_pairs(names[self.before[self.more]], names[self.after[self.more]])
        self.sweep = 0

    def seat_words(self, sums: np.ndarray) -> None:
        self.own, self.customers = sums[:2]
        if not self.sweep:
            self.tables = np.minimum(self.customers, 1)
            return
        opening = WORD_STRENGTH + self.sizes.discount * (self.last.tables - self.tables)
        keys = seeds(self.names, self.sweep)
        self.tables = seat(self.customers, opening * self.dish, self.dish, self.sizes.discount, keys)

    def learn(self, sweep: Sweep) -> None:
        """Take over the spelling of a sweep, which gives each word its ``chance``."""
        self.dish = np.exp(dish_log_probability(self.spelled, sweep.spelling.log_table(), self.sizes.kinds))
        opening = WORD_STRENGTH + self.sizes.discount * sweep.tables
        self.chance = self.customers - self.sizes.discount * self.tables + opening * self.dish
        self.chance /= WORD_STRENGTH + sweep.customers
        self.last = sweep
        self.sweep += 1

    def seat_pairs(self) -> None:
        more, discount = self.more, self.sizes.pair_discount
        chance, others = self.chance[self.after[more]], self.own[self.before[more]] - self.pair_tables[more]
        opening = (CONTEXT_STRENGTH + discount * others) * chance
        keys = seeds(self.pair_names, self.sweep)
        self.pair_tables[more] = seat(self.n[more], opening, chance, discount, keys)

    def pair_probability(self, followed: np.ndarray) -> np.ndarray:
        """Chance of the second word of each pair after the first, which ``followed`` training tokens follow."""
        discount = self.sizes.pair_discount
        opening = CONTEXT_STRENGTH + discount * self.own[self.before]
        found = self.n - discount * self.pair_tables + opening * self.chance[self.after]
        return found / (CONTEXT_STRENGTH + followed[self.before])


def distinct(names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct names, one place of each, and for every place the index of its name."""
    order = np.argsort(names)
    ordered = names[order]
    new = np.ones(len(names), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    index = np.empty(len(names), np.int64)
    index[order] = np.cumsum(new) - 1
    return ordered[new], order[new], index


def name_pairs(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return scramble(scramble(before) * BASE + after)


@dataclass
class Block:
    """The tokens of some texts. Distinct words and pairs of neighbours are in the order of their names."""

    size: np.ndarray  # tokens of each text
    words: pa.Array
    names: np.ndarray
    tokens: np.ndarray  # index of each token's word
    pair_names: np.ndarray
    pairs: np.ndarray  # indexes of both words of each pair
    places: np.ndarray  # index of the pair that each token ends


def read_block(texts: pa.ChunkedArray) -> Block:
    """Every text is followed by an end, which is also what precedes the first word of a text."""
    starts, found = split_words(pa.concat_arrays(texts.chunks), lower=True)
    coded = pa.concat_arrays([found, pa.array([END], found.type)]).dictionary_encode()
    names = hash_words(coded.dictionary)
    order = np.argsort(names)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    codes, size = rank[coded.indices.to_numpy()], np.diff(starts) + 1
    inside = np.ones(size.sum(), bool)
    inside[np.cumsum(size) - 1] = False
    tokens = np.full(len(inside), codes[-1])
    tokens[inside] = codes[:-1]
    before, names = np.concatenate([codes[-1:], tokens[:-1]]), names[order]
    pair_names, first, places = distinct(name_pairs(names[before], names[tokens]))
    pairs = np.stack([before[first], tokens[first]])
    return Block(size, coded.dictionary.take(pa.array(order)), names, tokens, pair_names, pairs, places)


def pack(rows: np.ndarray) -> bytes:
    """Compress 64-bit numbers, with their bytes of equal weight side by side."""
    planes = np.ascontiguousarray(rows).view(np.uint8).reshape(*rows.shape, 8)
    data = np.moveaxis(planes, -1, 1).tobytes()
    return np.array(rows.shape, np.int64).tobytes() + pa.compress(data, codec="zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    rows, n = np.frombuffer(data[:16], np.int64)
    planes = np.frombuffer(pa.decompress(data[16:], int(rows * n * 8), codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(np.moveaxis(planes.reshape(rows, 8, n), 1, -1)).view(np.int64)[..., 0]


MESSAGE = "step int, range int, block long, data binary"
MESSAGES = pa.schema({"step": pa.int32(), "range": pa.int32(), "block": pa.int64(), "data": pa.binary()})
WORD_COUNTS, PAIR_COUNTS, TABLES = 0, 1, 2  # steps; each sweep has a further one for its tables


def ask(step: int, block: int, names: np.ndarray, values: np.ndarray, ranges: int) -> pa.Table:
    """Messages with the ``values`` of sorted ``names``, one for each range of names."""
    edges = np.arange(1, ranges, dtype=np.uint64) * np.uint64((2**64 - 1) // ranges)
    cuts = [0, *np.searchsorted(names, edges), len(names)]
    rows = []
    for at, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if end > start:
            gaps = np.diff(names[start:end], prepend=np.uint64(0)).view(np.int64)
            data = pack(np.vstack([gaps, values[:, start:end]]))
            rows.append({"step": step, "range": at, "block": block, "data": data})
    return pa.Table.from_pylist(rows, MESSAGES)


def _add_up(asked: pa.Table) -> pa.Table:
    """Answer each message with the totals of its names, and whether its block owns them."""
    parts = [unpack(data) for data in asked["data"].to_pylist()]
    names = np.concatenate([np.cumsum(part[0].view(np.uint64)) for part in parts])
    kinds, first, place = distinct(names)
    owned = np.zeros(len(names), np.int64)
    owned[first] = 1
    values = np.concatenate([part[1:] for part in parts], axis=1)
    totals = [np.bincount(place, row, len(kinds)).astype(np.int64)[place] for row in values]
    ends = np.cumsum([part.shape[1] for part in parts])[:-1]
    answers = [pack(part) for part in np.split(np.stack([*totals, owned]), ends, axis=1)]
    return asked.set_column(asked.schema.get_field_index("data"), "data", pa.array(answers, pa.binary()))


def answered(asked: DataFrame) -> DataFrame:
    return materialize(asked.groupBy("step", "range").applyInArrow(_add_up, MESSAGE))


def read_answers(messages: pa.Table) -> dict[int, np.ndarray]:
    """Totals and ownership by step, in the order in which a block asked for them."""
    found: dict[int, list[np.ndarray]] = {}
    for row in messages.sort_by([("step", "ascending"), ("range", "ascending")]).to_pylist():
        found.setdefault(row["step"], []).append(unpack(row["data"]))
    return {step: np.concatenate(parts, axis=1) for step, parts in found.items()}


def _counts(ranges: int) -> Callable:
    """Ask for the training tokens of each word, and of each pair of neighbours."""

    def count(documents: pa.Table) -> pa.Table:
        block, number = read_block(documents["text"]), documents["block"][0].as_py()
        trained = np.repeat(~documents["held_out"].to_numpy(), block.size)
        words = np.bincount(block.tokens[trained], minlength=len(block.names))
        pairs = np.bincount(block.places[trained], minlength=len(block.pair_names))
        return pa.concat_tables(
            [
                ask(WORD_COUNTS, number, block.names, words[None], ranges),
                ask(PAIR_COUNTS, number, block.pair_names, pairs[None], ranges),
            ]
        )

    return count


OWNED = (
    "block long, words array<string>, names binary, n binary, once binary, pairs binary, "
    "tokens long, kinds long, word_once long, word_twice long, pair_once long, pair_twice long"
)


def _owned(documents: pa.Table, messages: pa.Table) -> pa.Table:
    """Words of a block, and the pairs it owns: those seen once as numbers by word, others one by one."""
    block, answers = read_block(documents["text"]), read_answers(messages)
    n, n_pairs = (answers[step][0] * answers[step][1] for step in (WORD_COUNTS, PAIR_COUNTS))
    once = [np.bincount(side[n_pairs == 1], minlength=len(n)) for side in block.pairs]
    more = n_pairs > 1
    return pa.table(
        {
            "block": documents["block"][:1],
            "words": pa.ListArray.from_arrays([0, len(n)], block.words),
            "names": [pack(block.names[None])],
            "n": [pack(n[None])],
            "once": [pack(np.stack(once))],
            "pairs": [pack(np.vstack([block.pairs[:, more], n_pairs[more]]))],
            "tokens": [int(n.sum())],
            "kinds": [int((n > 0).sum())],
            "word_once": [int((n == 1).sum())],
            "word_twice": [int((n == 2).sum())],
            "pair_once": [int((n_pairs == 1).sum())],
            "pair_twice": [int((n_pairs == 2).sum())],
        }
    )


def read_owned(owned: pa.Table, *columns: str) -> tuple:
    """Words and their names, and the numbers of further ``columns``."""
    numbers = [unpack(owned[name][0].as_py()) for name in columns]
    return owned["words"].combine_chunks().flatten(), unpack(owned["names"][0].as_py())[0].view(np.uint64), *numbers


def sizes_of(owned: DataFrame) -> Sizes:
    names = ("tokens", "kinds", "word_once", "word_twice", "pair_once", "pair_twice")
    tokens, kinds, *seen = (x or 0 for x in owned.agg(*(F.sum(name) for name in names)).first())
    return Sizes(tokens, kinds, estimated_discount(*seen[:2]), estimated_discount(*seen[2:]))


def _tables(sizes: Sizes, sweeps: list[Sweep], ranges: int) -> Callable:
    """Seat the pairs that a block owns, and ask for the tables by first and by second word."""

    def tables(owned: pa.Table, messages: pa.Table) -> pa.Table:
        words, names, once, pairs = read_owned(owned, "once", "pairs")
        answers, seating = read_answers(messages), Seating(words, names, pairs, sizes)
        for at, sweep in enumerate(sweeps):
            seating.seat_words(answers[TABLES + at])
            seating.learn(sweep)
            seating.seat_pairs()
        more = [np.bincount(side, seating.pair_tables, len(names)).astype(np.int64) for side in pairs[:2]]
        return ask(TABLES + len(sweeps), owned["block"][0].as_py(), names, once + np.stack(more), ranges)

    return tables


def _letter_counts(sizes: Sizes, sweeps: list[Sweep]) -> Callable:
    """Letters of the word restaurant's tables; cells -1 and -2 count its tables and customers."""

    def count(owned: pa.Table, messages: pa.Table) -> pa.Table:
        words, names, n = read_owned(owned, "n")
        answers, mine = read_answers(messages), n[0] > 0
        seating = Seating(words.filter(pa.array(mine)), names[mine], np.zeros((3, 0), np.int64), sizes)
        for at, sweep in enumerate(sweeps):
            seating.seat_words(answers[TABLES + at][:, mine])
            seating.learn(sweep)
        seating.seat_words(answers[TABLES + len(sweeps)][:, mine])
        cells, starts = seating.spelled
        n = np.bincount(cells, np.repeat(seating.tables, np.diff(starts))).astype(np.int64)
        kinds = np.flatnonzero(n)
        sums = [seating.tables.sum(), seating.customers.sum()]
        return pa.table({"cell": np.append(kinds, [-1, -2]), "n": np.append(n[kinds], sums).astype(np.int64)})

    return count


def _scorer(sizes: Sizes, sweeps: list[Sweep]) -> Callable:
    """Score one block of documents, given the counts and tables of its words and pairs."""

    def score(documents: pa.Table, messages: pa.Table) -> pa.Table:
        block, answers = read_block(documents["text"]), read_answers(messages)
        n = answers[WORD_COUNTS][0]
        seating = Seating(block.words, block.names, np.vstack([block.pairs, answers[PAIR_COUNTS][0]]), sizes)
        chances = []
        for at, sweep in enumerate(sweeps):
            if at:
                seating.seat_pairs()
            seating.seat_words(answers[TABLES + at])
            seating.learn(sweep)
            if at >= len(sweeps) - KEPT:
                chances.append(seating.pair_probability(n))
        model = np.log10(np.mean(chances, axis=0))
        base = np.log10((n + 0.1) / (sizes.tokens + 0.1 * (sizes.kinds + 1)))
        owner = np.repeat(np.arange(len(block.size)), block.size)

        def total(values: np.ndarray) -> np.ndarray:
            return np.bincount(owner, values, len(block.size))

        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "held_out": documents["held_out"],
                "n_tokens": block.size,
                "n_known": total(n[block.tokens] > 0).astype(np.int64),
                "train_tokens": np.full(len(block.size), sizes.tokens),
                "base_score": total(base[block.tokens]),
                "score": total(model[block.places]),
            }
        )

    return score


def train(blocked: DataFrame, blocks: int) -> tuple[DataFrame, Sizes, list[Sweep]]:
    """Seat all training tokens: the answers to each ``block`` of texts, the sums and the sweeps."""
    answers = [answered(blocked.groupBy("block").applyInArrow(_counts(blocks), MESSAGE))]
    owned = materialize(
        blocked.groupBy("block").cogroup(answers[0].groupBy("block")).applyInArrow(_owned, OWNED)
    )
    sizes, sweeps = sizes_of(owned), []

    def with_answers(function: Callable, schema: str) -> DataFrame:
        tables = reduce(DataFrame.union, answers[1:], answers[0].limit(0))
        return owned.groupBy("block").cogroup(tables.groupBy("block")).applyInArrow(function, schema)

    for seed in range(SWEEPS):
        answers.append(answered(with_answers(_tables(sizes, sweeps, blocks), MESSAGE)))
        cells = (
            with_answers(_letter_counts(sizes, sweeps), "cell long, n long")
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toPandas()  # at most GROUPS**ORDER * SYMBOLS rows
            .sort_values("cell")
        )
        real = cells[cells["cell"] >= 0]
        tables, customers = (int(cells.loc[cells["cell"] == cell, "n"].sum()) for cell in (-1, -2))
        spelling = fit_spelling(real["cell"].to_numpy(np.int64), real["n"].to_numpy(np.int64), seed)
        sweeps.append(Sweep(spelling, tables, customers))
    return reduce(DataFrame.union, answers), sizes, sweeps


def language_model_scores(documents: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text under a model trained on rows that are not held out.

    Tokens are the words of a text (A-Z in lower case) and one end. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (unigram counts with 0.1 added to each) and ``score``, in which the chance of
    a token depends on the one before it. Null and empty texts consist of the end alone. Rows
    with a null ``held_out`` count as held out. Without training rows the score is that of a
    uniform spelling.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(True)).alias("held_out")
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    blocked = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks))).repartition(
        max(blocks, texts.sparkSession.sparkContext.defaultParallelism), "block"
    )
    with shuffles_freed(texts.sparkSession):
        answers, sizes, sweeps = train(blocked, blocks)
    return (
        blocked.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(
            _scorer(sizes, sweeps),
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double",
        )
    )


def language_model_scores_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents, learning from nine tenths of them."""
    documents = spark.read.parquet(source_path(sf_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return language_model_scores(documents, held_out)
